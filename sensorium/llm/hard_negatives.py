"""Hard negatives for contrastive training, by exact inner products of packed integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.common import apart, stored

# Vectors of a block, and the anchors that one task compares with them.
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 16384
# Anchors scored at once within a task.
AT_ONCE = 256
# Doubles hold integers below this many bits exactly.
EXACT_BITS = 53
FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "id", "score")])


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id``, ``label`` and ``vector``, an array of whole numbers.  A score is
    the inner product with the anchor; the higher one comes first, then the smaller id.  The
    positives of an anchor are its first other rows with the same label.  The negatives for
    each of them are the first rows of another label whose score lies between the two
    percentages of the positive's.

    Rows with a null id, label, vector or component take no part.  Of rows that share an id,
    the one with the smallest label and vector counts.  Shorter vectors count as filled up
    with zeros.  Scores must fit 64 bits.  Other columns are ignored.  Each block of anchors
    meets each block of rows, and only the best few of a block leave it.
    """
    whole = vectors.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    first = F.min(F.struct("label", F.col("vector").cast("array<long>").alias("vector"))).alias("first")
    rows = stored(whole.withColumn("anchor", is_anchor).groupBy("id", "anchor").agg(first).select("id", "anchor", "first.*"))
    anchors = rows.where("anchor").select(F.col("id").alias("anchor_id"), "label", "vector")
    unknown = [F.lit(None).cast(t).alias(c) for c, t in (("positive_id", "long"), ("positive_score", "long"))]
    same = _ranked(_best_of_blocks(anchors.select("*", *unknown), rows, positives, None), ["anchor_id"], positives)
    same = stored(same.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    other = _best_of_blocks(anchors.join(same, "anchor_id"), rows, negatives, (least_percent, most_percent))
    return _ranked(other, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _best_of_blocks(anchors: DataFrame, rows: DataFrame, count: int, percent: tuple[int, int] | None) -> DataFrame:
    """The best ``count`` rows of each block for each of ``anchors``.

    They have its label if ``percent`` is None, and another label and a score within
    ``percent`` of ``positive_score`` otherwise.
    """
    blocks, queries = rows.count() // BLOCK_ROWS + 1, anchors.count() // BLOCK_ANCHORS + 1

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return FOUND.empty_table()
        right = right.sort_by("id")
        width = max(_longest(left), _longest(right))
        others, ids, labels = _matrix(right, width), right["id"].to_numpy(), right["label"].to_numpy()
        found = []
        for start in range(0, left.num_rows, AT_ONCE):
            some = left.slice(start, AT_ONCE)
            scores = inner_products(_matrix(some, width), others)
            same = some["label"].to_numpy()[:, None] == labels
            if percent is None:
                fits = same & (some["anchor_id"].to_numpy()[:, None] != ids)
            else:
                base = some["positive_score"].to_numpy()[:, None]
                fits = ~same & (100 * scores >= percent[0] * base) & (100 * scores <= percent[1] * base)
            at, nth = highest(scores, fits, count)
            met = some.select(FOUND.names[:3]).take(at)
            found.append(pa.table([*met.columns, ids[nth], scores[at, nth].astype(np.int64)], FOUND))
        return pa.concat_tables(found)

    left = anchors.withColumn("query", F.pmod(F.xxhash64("anchor_id"), F.lit(queries)))
    right = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    left = left.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    right = right.withColumn("query", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(queries - 1).cast("long"))))
    return left.groupBy("query", "block").cogroup(apart(right).groupBy("query", "block")).applyInArrow(
        best, ", ".join(f"{name} long" for name in FOUND.names)
    )


def highest(scores: np.ndarray, fits: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest ``scores`` of each row that ``fits``; of equal ones, the first."""
    if scores.shape[1] > count:
        masked = np.where(fits, scores, scores.min() - 1)
        fits = fits & (masked >= np.partition(masked, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(fits)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    return row[nth < count], column[nth < count]


def inner_products(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The exact inner product of each row of ``anchors`` with each row of ``others``.

    Both are biased to be positive, and several of ``others`` are packed into the fields of
    one integer, wide enough that sums never reach the next field.  One multiplication per
    component then serves them all.  Doubles hold the packed integers as long as these fit
    exactly, so that the matrix product is fast; beyond that, they are Python's integers.
    """
    low, base = int(anchors.min(initial=0)), int(others.min(initial=0))
    size = anchors.shape[1]
    widest = size * (int(anchors.max(initial=0)) - low) * (int(others.max(initial=0)) - base)
    bits = max(1, widest.bit_length())
    fields, kind = max(1, EXACT_BITS // bits), float if bits <= EXACT_BITS else object
    left, right = anchors.astype(kind) - low, others.astype(kind) - base
    packed = np.zeros((-(-len(right) // fields), size), kind)
    for field in range(fields):
        part = right[field::fields]
        packed[: len(part)] += part * 2 ** (bits * field)
    products = left @ packed.T
    exact = products.astype(np.int64) if kind is float else products
    scores = np.empty((len(left), len(right)), exact.dtype)
    for field in range(fields):
        part = (exact >> (bits * field)) & ((1 << bits) - 1)
        scores[:, field::fields] = part[:, : len(right[field::fields])]
    # (a - low)(b - base) summed up, less what the two biases add.
    added = base * left.sum(1)[:, None] + low * right.sum(1) + size * low * base
    return scores + (added.astype(np.int64) if kind is float else added)


def _longest(table: pa.Table) -> int:
    return max((len(v) for v in table["vector"]), default=0)


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors of ``table`` as rows of whole numbers, filled up with zeros."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(lengths), width), np.int64)
    filled[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return filled
