"""How far the word use of sources differs, by segment trees that share equal parts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.common import apart, consecutive, slices, stored, word_chunks

# Letters make up terms: ASCII ones, lower-cased, and all bytes of other signs.
LETTERS = bytes(ord(" ") if b < 0x80 and not chr(b).isalpha() else b for b in range(256)).lower()
# Distinct terms of all sources that a task gathers before it passes them on.
TERMS_AT_ONCE = 1 << 20
# Counts that a task holds at once: the sources of a language times the terms of a block.
CELLS = 1 << 22
MOST_TERMS = 4096
SCALE = 1_000_000_000
# Value of the places of a block that hold no term.
NO_TERM = -1


def source_divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from others of its language.

    A term is a run of ASCII letters, lower-cased, and of signs beyond ASCII.  Each language
    keeps the terms of at least ``min_docs`` documents.  A source gives each of them the share
    ``1 + floor(SCALE * (count + smoothing) / (total + smoothing * terms))``.  Part ``pair``
    has the sum of the differences of shares from each other source, and part ``term`` the
    ``top_terms`` terms that a source uses more than its language does, with the difference.
    Ranks count from 1 by falling value and rising item.

    Null texts, languages and sources count as empty ones.  A source without terms is
    compared like any other.  Other columns are ignored.
    """
    counted = term_counts(docs)
    counted = stored(counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    each = F.collect_list(F.struct("source", "count")).alias("counts")
    terms = counted.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), each)
    # Neighbours in this order get neighbouring numbers, so a block keeps the order of terms.
    terms = terms.where(F.col("docs") >= min_docs).orderBy("lang", "term")
    terms = consecutive(terms.select("lang", "term", "counts"), "id")
    groups = stored(_totals(counted, terms, smoothing))

    found = stored(_priced_blocks(terms, groups, smoothing, top_terms))
    sources = groups.where("source is not null").select("lang", "source")
    others = sources.join(sources.withColumnRenamed("source", "item"), "lang").where("source <> item")
    pairs = others.withColumn("value", F.lit(0).cast("long")).unionByName(found.where("part = 'pair'").drop("part"))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    first_terms = found.where("part = 'term'").select(*columns, rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("part", F.lit("pair")).select(*columns, rank).unionByName(first_terms)


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs``: partial counts of terms and of documents that hold them.

    Each source also has a row without a term.
    """

    def rows(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, holders) in groups.items():
            terms = [None, *counts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array([0, *counts.values()], pa.int64()), pa.array([0, *(holders[t] for t in counts)], pa.int64()),
                ],
                ["lang", "source", "term", "count", "docs"],
            )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = {}
        for batch in slices(batches):
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                counts, holders = groups.setdefault((lang, source), (Counter(), Counter()))
                seen: set = set()
                for words in word_chunks(text.translate(LETTERS)):
                    counts.update(words)
                    seen.update(words)
                holders.update(seen)
            if sum(len(counts) for counts, _ in groups.values()) > TERMS_AT_ONCE:
                yield from rows(groups)
                groups = {}
        yield from rows(groups)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        counted, "lang string, source string, term string, count long, docs long"
    )


def _totals(counted: DataFrame, terms: DataFrame, smoothing: int) -> DataFrame:
    """``lang, source, total``: what counts are divided by, also for each language, as source null."""
    uses = terms.select("lang", "term", F.inline("counts"))
    used = uses.groupBy("lang", "source").agg(F.sum("count").alias("used"))
    kept = terms.groupBy("lang").agg((F.count("*") * smoothing).alias("added"))
    groups = counted.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
    groups = groups.unionByName(groups.groupBy("lang").agg(F.lit(None).cast("string").alias("source"), F.sum("used").alias("used")))
    zero = F.lit(0).cast("long")
    return groups.join(kept, "lang", "left").select(
        "lang", "source", (F.coalesce("used", zero) + F.coalesce("added", zero)).alias("total")
    )


def _priced_blocks(terms: DataFrame, groups: DataFrame, smoothing: int, top_terms: int) -> DataFrame:
    """``lang, source, part, item, value``: differences between sources, summed up for each block of terms."""
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    width = min(MOST_TERMS, 1 << max(0, (CELLS // most).bit_length() - 1))
    blocks = terms.withColumn("block", F.floor(F.col("id") / width))

    def priced(left: pa.Table, right: pa.Table) -> pa.Table:
        left, right = left.sort_by("id"), right.sort_by([("source", "ascending")])
        names, totals = right["source"].to_pylist(), right["total"].to_numpy()
        nth, words = {name: i for i, name in enumerate(names)}, left["term"].to_pylist()
        counts = np.full((len(names), 1 << (len(words) - 1).bit_length()), NO_TERM, np.int64)
        counts[:, : len(words)] = 0
        for place, holders in enumerate(left["counts"].to_pylist()):
            for holder in holders:
                counts[nth[holder["source"]], place] = holder["count"]
        whole = nth[None]
        counts[whole, : len(words)] = counts[:, : len(words)].sum(0)
        trees, found = Trees(counts, smoothing), []
        for a, source in enumerate(names):
            if a == whole:
                continue
            for b in range(a):
                value = trees.difference(a, b, totals)
                found += [(source, "pair", names[b], value), (names[b], "pair", source, value)]
            surplus = trees.surplus(a, whole, totals)
            places = np.flatnonzero((counts[a] > 0) & (surplus > 0))
            places = places[np.argsort(-surplus[places], kind="stable")[:top_terms]]
            found += [(source, "term", words[p], int(surplus[p])) for p in places]
        columns = list(zip(*found)) or [[]] * 4
        lang = pa.array([left["lang"][0].as_py()] * len(found), pa.string())
        return pa.table([lang, *(pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()]))], ["lang", "source", "part", "item", "value"])

    met = blocks.select("lang", "block").distinct().join(groups, "lang")
    return blocks.groupBy("lang", "block").cogroup(apart(met).groupBy("lang", "block")).applyInArrow(
        priced, "lang string, source string, part string, item string, value long"
    )


class Trees:
    """Segment trees over the same terms, one for each row of ``counts``.

    A node stands for the counts below it.  Equal ones are the same node, in all trees.
    """

    def __init__(self, counts: np.ndarray, smoothing: int):
        self.smoothing = smoothing
        self.counts, nodes = np.unique(counts, return_inverse=True)
        self.leaves = nodes = nodes.reshape(counts.shape)
        self.children = []
        while nodes.shape[1] > 1:
            keys = nodes[:, ::2] * (nodes.max() + 1) + nodes[:, 1::2]
            distinct, inner = np.unique(keys, return_inverse=True)
            self.children.append(np.divmod(distinct, nodes.max() + 1))
            nodes = inner.reshape(keys.shape)
        self.roots = nodes[:, 0]

    def difference(self, a: int, b: int, totals: np.ndarray) -> int:
        """The sum of the differences between two trees' shares.

        Both are walked down together, and each pair of nodes is priced once, however often
        it comes up.
        """
        left, right, met = self.roots[[a]], self.roots[[b]], []
        for first, second in reversed(self.children):
            left = np.concatenate([first[left], second[left]])
            right = np.concatenate([first[right], second[right]])
            left, right, back = _distinct(left, right)
            met.append(back)
        prices = np.abs(self._surplus(left, right, totals[a], totals[b]))
        for back in reversed(met):
            prices = prices[back].reshape(2, -1).sum(0)
        return int(prices[0])

    def surplus(self, a: int, b: int, totals: np.ndarray) -> np.ndarray:
        """By how much the share of each term in one tree exceeds that in the other."""
        left, right, back = _distinct(self.leaves[a], self.leaves[b])
        return self._surplus(left, right, totals[a], totals[b])[back]

    def _surplus(self, left: np.ndarray, right: np.ndarray, total: int, other: int) -> np.ndarray:
        own, others = self.counts[left], self.counts[right]
        found = shares(own + self.smoothing, total) - shares(others + self.smoothing, other)
        return np.where(own == NO_TERM, 0, found)


def _distinct(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays, and which of them stands at each place."""
    size = right.max() + 1
    pairs, back = np.unique(left * size + right, return_inverse=True)
    return pairs // size, pairs % size, back


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(SCALE * counts / total)``, three digits at a time, so that no product overflows."""
    found, rest = np.divmod(counts, max(int(total), 1))
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, max(int(total), 1))
        found = found * 1000 + more
    return found + 1
