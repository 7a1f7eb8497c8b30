"""Helpers shared by the corpus operators: stored intermediates, row numbers and words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.operators.materialize import stored

# ASCII white space, as a Java regular expression class; everything else makes up words.
WHITE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# How ``numbered`` identifies a row, as a column of a schema.
ROW = "row struct<file:bigint,at:bigint>"

# Bits that tell which hashes of a table may be in another, and how many share a broadcast row.
MARKS = 1 << 26
# Spark's own row numbers hold the partition above these bits.
PART_BITS = 33
CHUNK_BYTES = 1 << 20
_WHITE_BYTE = re.compile(rb"[\x20\x09-\x0D]")


def numbered(docs: DataFrame, name: str = "row") -> DataFrame:
    """``docs`` with the file of each row and its place there, since ids may be null or repeated.

    ``docs`` must read Parquet files.  Each scan then gives a row the same number, also when
    executors come or go in between and Spark splits the files elsewhere.
    """
    file = F.xxhash64("_metadata.file_path").alias("file")
    return docs.withColumn(name, F.struct(file, F.col("_metadata.row_index").alias("at")))


def likely_in(df: DataFrame, hashed: Column, known: DataFrame) -> DataFrame:
    """Rows of ``df`` whose hash is in the only column of ``known``, and few others.

    It spares the others a shuffle as long as ``known`` has far fewer rows than ``MARKS``;
    what it broadcasts has at most one row for 64 of them.
    """
    mark = F.pmod(hashed, F.lit(MARKS))
    place, bit = F.shiftright(mark, 6), mark.bitwiseAND(63).cast("int")
    hashes = known.select(F.col(known.columns[0]).alias("hashed"))
    marked = F.pmod("hashed", F.lit(MARKS))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), marked.bitwiseAND(63).cast("int"))
    marks = hashes.groupBy(F.shiftright(marked, 6).alias("marks_at")).agg(F.bit_or(one).alias("marks"))
    met = df.join(F.broadcast(marks), place == F.col("marks_at"))
    return met.where(F.call_function("shiftright", F.col("marks"), bit).bitwiseAND(1) == 1).drop("marks_at", "marks")


def consecutive(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored with a running number for its rows, in their order and without gaps.

    Only the sizes of the partitions are summed up in one place.
    """
    table = stored(df.withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, PART_BITS)
    before = F.sum("part_rows").over(Window.orderBy("part")) - F.col("part_rows")
    parts = table.groupBy(part.alias("part")).agg(F.count("*").alias("part_rows")).select("part", before.alias("part_start"))
    within = F.col(name).bitwiseAND((1 << PART_BITS) - 1)
    return table.join(F.broadcast(parts), part == F.col("part")).withColumn(name, within + F.col("part_start")).drop("part", "part_start")


def apart(df: DataFrame) -> DataFrame:
    """``df`` with columns of its own, so that it can be grouped with a table it comes from."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, also where a lambda uses it."""
    return F.transform(F.array(value), body)[0]


def word_chunks(text: bytes, size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists that each cover about ``size`` bytes."""
    start = 0
    while start < len(text):
        cut = _WHITE_BYTE.search(text, start + size)
        end = cut.start() if cut else len(text)
        if words := text[start:end].split():
            yield words
        start = end


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in small steps, so that few texts are worked on at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
