"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.common import ROW, numbered, stored, word_chunks
from sensorium.llm.components import connected_components

BITS = 64
SEED = 42
ONE = np.uint64(1)
# Fingerprints compared with each other in one go; larger buckets are split into tiles.
TILE = 4096
# (query, block) pairs held at once: eight 8-byte arrays of this length.
PAIRS = 1 << 18


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``row, doc_id, fingerprint, component_id, kept``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and
    linked documents form components.  ``component_id`` is the smallest doc_id of the
    component, and ``kept`` marks the one row with it (the first, where ids repeat; null
    ids come last).  Null and empty texts have fingerprint zero and are linked like any
    other.  ``docs`` must read the same each time, as stored tables do; ``row`` is the
    number that ``numbered`` gives.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    texts = stored(prints.groupBy("print").agg(first))
    roots = connected_components(near_links(texts.select("print"), radius))
    rooted = stored(
        texts.join(roots, F.col("print") == F.col("node"), "left")
        .select("print", "first", F.coalesce("root", "print").alias("root"))
    )
    firsts = stored(rooted.groupBy("root").agg(F.min("first").alias("first")))
    groups = stored(rooted.select("print", "root").join(firsts, "root").select("print", "first"))
    return prints.join(groups, "print").select(
        "row",
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.row") == F.col("row")).alias("kept"),
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``row, doc_id, print``: the SimHash of each text as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")]
            found = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), found], ["row", "doc_id", "print"])

    texts = numbered(docs.select("doc_id", "text")).select("row", "doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(hashed, f"{ROW}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bits that are set in over half of the text's shingle hashes, repeats included.

    A-Z are lower-cased.  A text with fewer words than a shingle is one shingle, and one
    without words has fingerprint zero.
    """
    counts, total, carried = np.zeros(BITS, np.int64), 0, []
    for words in word_chunks(text.lower()):
        words = carried + words
        if len(words) >= shingle_words:
            hashes = _shingle_hashes(words, shingle_words)
            counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
            total += len(hashes)
        carried = words[1 - shingle_words :] if shingle_words > 1 else []
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED) if carried else 0
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def _shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    spans = zip(starts, ends[width - 1 :].tolist())
    return np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - width + 1)


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct ``print`` values within ``radius`` bits.

    The bits are cut into ``radius + 2`` parts.  Two fingerprints within the radius agree
    in at least two whole parts, so they share the bucket of some pair of parts, and only
    buckets are searched.  A bucket of more than ``TILE`` values is cut into tiles of
    chunk pairs, each a group of its own.  Within a group, edges join each connected set
    in the form of a star, so their number never exceeds that of its members.
    """
    cuts = np.linspace(0, BITS, radius + 3).astype(int)
    parts = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:])]
    masks = [int(np.array(x | y, np.uint64).view(np.int64)) for x, y in combinations(parts, 2)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    filed = prints.select("print", F.explode(keys).alias("bucket"))
    large = stored(filed.groupBy("bucket").count().where(F.col("count") > TILE))
    chunks = F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1))
    own = F.pmod(F.xxhash64("print"), chunks)
    tiles = F.transform(
        F.sequence(F.lit(0).cast("long"), chunks - 1),
        lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)),
    )
    grouped = filed.join(large, "bucket", "left").select("print", F.explode(tiles).alias("tile"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, found in _whole_groups(batches):
            a, b = links_within(tile, found.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return grouped.repartition("tile").sortWithinPartitions("tile", "print").mapInArrow(linked, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Columns ``tile`` and ``print`` of sorted batches, cut so that no tile is divided."""
    tile = found = np.empty(0, np.int64)
    for batch in batches:
        tile = np.concatenate((tile, batch.column("tile").to_numpy()))
        found = np.concatenate((found, batch.column("print").to_numpy()))
        cut = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
        if cut:
            yield tile[:cut], found[:cut]
            tile, found = tile[cut:], found[cut:]
    if len(tile):
        yield tile, found


def links_within(groups: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Star edges that connect the members of each group that differ in few bits.

    ``groups`` is sorted.  Members lie in blocks of 64 lanes, one word per bit plane, so one
    operation on a word advances 64 distances.
    """
    _, group, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    shared = sizes[group] > 1
    prints, sizes = prints[shared], sizes[sizes > 1]
    if not len(prints):
        return prints, prints
    begins = np.cumsum(sizes) - sizes
    place = np.arange(len(prints)) - np.repeat(begins, sizes)
    lane = (place % BITS).astype(np.uint64)
    heads = np.flatnonzero(place % BITS == 0)
    block = np.cumsum(place % BITS == 0) - 1
    planes = np.stack([np.bitwise_or.reduceat(((prints >> np.uint64(b)) & ONE) << lane, heads) for b in range(BITS)])
    used = np.bitwise_or.reduceat(ONE << lane, heads)
    last = np.repeat(block[begins + sizes - 1], sizes)
    todo = np.cumsum(last - block + 1)
    parent, start = np.arange(len(prints)), 0
    while start < len(prints):
        end = max(start + 1, int(np.searchsorted(todo, (todo[start - 1] if start else 0) + PAIRS, "right")))
        spans = (last - block + 1)[start:end]
        query = np.repeat(np.arange(start, end), spans)
        other = block[query] + np.arange(len(query)) - np.repeat(np.cumsum(spans) - spans, spans)
        query, other, near = _within(planes, used, prints, query, other, radius)
        earlier = np.where(other == block[query], (ONE << lane[query] << ONE) - ONE, np.uint64(0))
        near &= ~earlier
        while (open_ := near != 0).any():
            query, other, near = query[open_], other[open_], near[open_]
            lowest = near & (~near + ONE)
            parent = _unite(parent, query, heads[other] + np.bitwise_count(lowest - ONE))
            near ^= lowest
        start = end
    tied = np.flatnonzero(parent != np.arange(len(parent)))
    return prints[tied], prints[parent[tied]]


def _within(planes, used, prints, query, other, radius):
    """The pairs of a query and a block with lanes left in the radius, and these lanes.

    Mismatches are added up by carry-save counters that start so high that they overflow
    just beyond the radius.  Blocks whose lanes have all overflowed are abandoned.
    """
    width = max(1, radius.bit_length())
    offset = 2**width - 1 - radius
    full = ~np.uint64(0)
    counters = [np.full(len(query), full if offset >> i & 1 else np.uint64(0)) for i in range(width)]
    near = used[other]
    for bit in range(0, BITS, 2):
        first, second = (
            planes[b, other] ^ (np.uint64(0) - ((prints[query] >> np.uint64(b)) & ONE)) for b in (bit, bit + 1)
        )
        half = counters[0] ^ first
        carry = (counters[0] & first) | (half & second)
        counters[0] = half ^ second
        for i in range(1, width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        near = near & ~carry
        if bit % 16 == 14:
            left = near != 0
            query, other, near, counters = query[left], other[left], near[left], [c[left] for c in counters]
    return query, other, near


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent``, each member's smallest known relative, after linking ``a`` and ``b``."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != (above := parent[parent])).any():
            parent = above
