"""Repeated and similar lines across documents, by an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.common import ROW, WHITE, let, likely_in, numbered, slices, stored
from sensorium.llm.components import connected_components
from sensorium.llm.word_hashes import hashed_words

# Words are counted by this many buckets of their hashes, whatever the size of the corpus.
BUCKET_BITS = 18
# Each set of words has this many times 64 bits to tell how far two sets lie apart at least.
PARITIES = 2
# Holders of a rare word are compared in pairs up to this number; more of them are grouped first.
CROWD = 500
# So many holders are compared at once.
PART_ROWS = 100_000
# Columns of a holder of a rare word, and their names where it is the other one of a pair.
HOLDER = ["size", "key", "parity", "parity_2"]
OTHER = {"size": "other_size", "key": "other", "parity": "bits", "parity_2": "bits_2", "group": "other_group"}


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``row, doc_id, text, removed`` for each document: its text without the lines of ``repeated_lines``.

    The other lines stay in order, and a text without repeated lines stays as it is.
    ``removed`` lists ``line, first_row, first_line`` of the lines taken out.
    """
    each = F.struct("line", "first_row", "first_line")
    removed = stored(repeated_lines(docs, similarity).groupBy("row").agg(F.sort_array(F.collect_list(each)).alias("removed")))
    rest = let(F.split("text", "\n"), lambda lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed.line")), lambda i: F.get(lines, i)), "\n"
    ))
    return numbered(docs.select("doc_id", "text")).join(removed, "row", "left").select(
        "row",
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.coalesce("removed", F.array().cast(removed.schema["removed"].dataType)).alias("removed"),
    )


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``row, line, first_row, first_line`` for each line that is not the first of its group.

    Lines match when the Jaccard similarity of their sets of words is at least
    ``similarity``; equal sets always do.  Lines that match directly or through others form a
    group, and its first line, by ``row`` and ``line``, stays.  ``line`` counts from 0.  Lines
    without words are in no group; null and empty texts have none.  ``row`` is the number that
    ``numbered`` gives.  Other columns are ignored.
    """
    profile = stored(line_profiles(docs, word_ranks(docs), similarity))
    groups = set_groups(text_lines(docs), profile, similarity)
    # Sets without a match are told apart by their parities as well.
    alone = F.when(F.col("root").isNull(), F.col("parity"))
    lines = profile.join(groups, "key", "left").select("row", "line", F.coalesce("root", "key").alias("group"), F.coalesce(alone, F.lit(0)).alias("alone"))
    lines = stored(lines)
    firsts = lines.groupBy("group", "alone").agg(F.min(F.struct("row", "line")).alias("first"), F.count("*").alias("n"))
    return lines.join(stored(firsts.where("n > 1").drop("n")), ["group", "alone"]).where(F.struct("row", "line") != F.col("first")).select(
        "row", "line", F.col("first.row").alias("first_row"), F.col("first.line").alias("first_line")
    )


def text_lines(docs: DataFrame) -> DataFrame:
    """``row, line, words`` for each line of the texts."""
    return numbered(docs.select("text")).select("row", F.posexplode(F.split("text", "\n")).alias("line", "words"))


def word_ranks(docs: DataFrame) -> np.ndarray:
    """Four times the logarithm of the number of words in each hash bucket, at most 127."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in slices(batches):
            hashes = hashed_words(_joined(batch.column("text")))[1]
            counts += np.bincount((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    ranks = np.zeros(1 << BUCKET_BITS, np.uint64)
    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    found = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    ranks[found["bucket"].to_numpy()] = np.minimum(127, 4 * np.log2(found["n"].to_numpy()) + 1)
    return ranks


def line_profiles(docs: DataFrame, ranks: np.ndarray, similarity: float) -> DataFrame:
    """``row, line`` with what tells sets of words apart, and the hashes of their rarest words.

    Two sets that match share a word among these.  ``parities`` are bits that each tell
    whether an odd number of words falls on it, so sets that differ in n words differ in at
    most n of these bits.  ``rarest`` has 32 bits of each hash.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _profiled(batch, ranks, similarity)

    texts = numbered(docs.select(F.col("text").cast("binary").alias("text")))
    return texts.mapInArrow(profile, f"{ROW}, line int, size int, key long, parity long, parity_2 long, rarest array<int>")


def _joined(texts: pa.Array) -> bytes:
    return b"\n".join(text or b"" for text in texts.to_pylist())


def _profiled(batch: pa.RecordBatch, ranks: np.ndarray, similarity: float) -> pa.RecordBatch:
    texts = _joined(batch.column("text"))
    starts, hashes = hashed_words(texts)
    breaks = np.flatnonzero(np.frombuffer(texts, np.uint8) == 10)
    line = np.searchsorted(breaks, starts)
    ids = ranks[(hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)] << np.uint64(57) | hashes & np.uint64((1 << 57) - 1)
    order = np.lexsort((ids, line))
    line, ids = line[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = (line[1:] != line[:-1]) | (ids[1:] != ids[:-1])
    line, ids = line[new], ids[new]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(first, append=len(ids))
    # Of the words of a set, so many may be missing from one that matches, and one more may not.
    early = size - np.ceil(size * similarity - 1e-9).astype(np.int64) + 1
    rarest = ids[np.arange(len(ids)) - np.repeat(first, size) < np.repeat(early, size)]

    # The documents that the lines are in, and the lines' numbers there.
    lengths = np.array([len(text or b"") + 1 for text in batch.column("text").to_pylist()], np.int64)
    doc_line = np.searchsorted(breaks, np.cumsum(lengths) - lengths)
    doc = np.searchsorted(doc_line, line[first], side="right") - 1
    bits, part = np.uint64(1) << (ids & np.uint64(63)), ids >> np.uint64(6) & np.uint64(PARITIES - 1)
    mixed = (ids ^ ids >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    columns = [
        batch.column("row").take(pa.array(doc)),
        pa.array((line[first] - doc_line[doc]).astype(np.int32)),
        pa.array(size.astype(np.int32)),
        pa.array(_by_line(np.add, mixed ^ mixed >> np.uint64(29), first)),
        *[pa.array(_by_line(np.bitwise_xor, bits * (part == n), first)) for n in range(PARITIES)],
        _lists(rarest.astype(np.uint32).view(np.int32), early),
    ]
    return pa.RecordBatch.from_arrays(columns, ["row", "line", *HOLDER, "rarest"])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def _by_line(combine: np.ufunc, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return (combine.reduceat(values, first) if len(first) else values).view(np.int64)


def set_groups(lines: DataFrame, profile: DataFrame, similarity: float) -> DataFrame:
    """``key, root`` for each set of words that matches another: the group that they form.

    Where few sets hold a rare word, all of them meet.  Where many do, each first meets one of
    them, which puts most of a large group together.  Then those of different groups meet,
    so no connection is lost, while those already together are not compared in pairs.
    """
    met = stored(shared_words(profile, similarity))
    pairs, crowded = met.where("other is not null").select("key", "other"), met.where("other is null").drop("other")
    crowds = not crowded.isEmpty()
    if crowds:
        one = F.min_by(F.struct(*HOLDER), F.xxhash64("key")).alias("one")
        ones = stored(crowded.groupBy("word").agg(one).select("word", "one.*")).withColumnsRenamed(OTHER)
        pairs = pairs.unionByName(crowded.join(ones, "word").where((F.col("key") != F.col("other")) & _may_match(similarity)).select("key", "other"))
    links = matches(lines, profile, pairs.distinct(), similarity)
    groups = _grouped(links)
    if crowds:
        known = stored(crowded.join(groups, "key", "left").withColumn("group", F.coalesce("root", "key")).drop("root"))
        mixed = stored(known.groupBy("word").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a <> b").select("word"))
        known = known.join(mixed, "word", "left_semi")
        pairs = known.join(known.withColumnsRenamed(OTHER), "word").where((F.col("group") < F.col("other_group")) & _may_match(similarity))
        groups = _grouped(links.unionByName(matches(lines, profile, pairs.select("key", "other").distinct(), similarity)))
    return groups


def _grouped(links: DataFrame) -> DataFrame:
    return stored(connected_components(links.toDF("a", "b")).select(F.col("node").alias("key"), "root"))


def shared_words(profile: DataFrame, similarity: float) -> DataFrame:
    """``key, other`` of sets that share a rare word and may match.

    Where more than ``CROWD`` sets hold a word, its holders are returned instead, without ``other``.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, crowded = np.empty((0, 1 + len(HOLDER)), np.int64), None
        for part in _gathered(batches):
            rows = np.concatenate([rows, part])
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
            rows = rows[new]
            # The last word may go on in the next part.
            word = rows[-1, 0]
            last = np.searchsorted(rows[:, 0], word)
            yield from _met(rows[:last], crowded, similarity)
            rows = rows[last:]
            if len(rows) > CROWD or word == crowded:
                yield _holders(rows[:-1])
                rows, crowded = rows[-1:], word
        yield from _met(rows, crowded, similarity)

    holders = profile.select(F.explode(F.col("rarest").cast("array<long>")).alias("word"), *[F.col(c).cast("long").alias(c) for c in HOLDER])
    holders = holders.repartition("word").sortWithinPartitions("word", *HOLDER)
    return holders.mapInArrow(meet, "word long, size long, key long, parity long, parity_2 long, other long")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of ``batches`` as arrays of at least ``PART_ROWS`` rows, and the rest."""
    parts, size = [], 0
    for batch in batches:
        parts.append(np.stack([column.to_numpy() for column in batch.columns], axis=1))
        size += batch.num_rows
        if size >= PART_ROWS:
            yield np.concatenate(parts)
            parts, size = [], 0
    if size:
        yield np.concatenate(parts)


def _holders(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, rows.T), pa.nulls(len(rows), pa.int64())], ["word", *HOLDER, "other"])


def _pairs(keys: list[np.ndarray], others: list[np.ndarray]) -> pa.RecordBatch:
    known = {"key": pa.array(np.concatenate(keys)), "other": pa.array(np.concatenate(others))}
    names = ["word", *HOLDER, "other"]
    return pa.RecordBatch.from_arrays([known.get(name, pa.nulls(len(known["key"]), pa.int64())) for name in names], names)


def _met(rows: np.ndarray, crowded: int | None, similarity: float) -> Iterator[pa.RecordBatch]:
    """What ``shared_words`` gives for all holders of some words, in the order of word and size.

    ``crowded`` is a word that had many holders before these.
    """
    word, count = np.unique(rows[:, 0], return_counts=True)
    many = np.repeat((count > CROWD) | (word == crowded), count)
    yield _holders(rows[many])
    word, size, key, *parities = np.ascontiguousarray(rows[~many].T)
    at, step, keys, others = np.arange(len(word)), 1, [key[:0]], [key[:0]]
    while len(at := at[at + step < len(word)]):
        # Later holders of the word are larger still, so the first that is too large ends the search.
        at = at[(word[at] == word[at + step]) & (size[at] >= size[at + step] * similarity - 1e-9)]
        both = size[at] + size[at + step]
        differ = sum(np.bitwise_count((bits[at] ^ bits[at + step]).view(np.uint64)).astype(np.int64) for bits in parities)
        near = at[differ <= both - 2 * np.ceil(both * (similarity / (1 + similarity)) - 1e-9)]
        keys.append(key[near])
        others.append(key[near + step])
        if sum(map(len, keys)) > 10 * PART_ROWS:
            yield _pairs(keys, others)
            keys, others = [key[:0]], [key[:0]]
        step += 1
    yield _pairs(keys, others)


def _may_match(similarity: float) -> Column:
    """Whether the sizes and parities of two sets allow the similarity."""
    size, other = F.col("size"), F.col("other_size")
    least = F.ceil((size + other) * (similarity / (1 + similarity)) - 1e-9)
    differ = F.bit_count(F.col("parity").bitwiseXOR(F.col("bits"))) + F.bit_count(F.col("parity_2").bitwiseXOR(F.col("bits_2")))
    return (other >= size * similarity - 1e-9) & (size >= other * similarity - 1e-9) & (differ <= size + other - 2 * least)


def matches(lines: DataFrame, profile: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs (key, other)`` whose lines have words that match."""
    pairs = stored(pairs)
    needed = stored(pairs.select(F.explode(F.array("key", "other")).alias("key")).distinct())
    found = likely_in(profile.select("key", "row", "line"), F.col("key"), needed).join(needed, "key", "left_semi")
    needed = stored(found.groupBy("key").agg(F.min(F.struct("row", "line")).alias("first")).select("key", "first.*"))
    place = F.xxhash64("row", "line")
    words = F.array_remove(F.array_distinct(F.split("words", WHITE + "+")), "").alias("words")
    texts = stored(likely_in(lines, place, needed.select(place)).join(needed, ["row", "line"]).select("key", words))
    met = pairs.join(texts, "key").join(texts.toDF("other", "others"), "other")
    least = F.ceil((F.size("words") + F.size("others")) * (similarity / (1 + similarity)) - 1e-9)
    return stored(met.where(F.size(F.array_intersect("words", "others")) >= least).select("key", "other"))
