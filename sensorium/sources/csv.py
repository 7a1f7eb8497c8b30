"""Landed sensor CSV files: typed reads bound by header name, and exact writes.

Landed files carry a header that names ``time``, ``site``, ``device``, ``metric``, ``unit``
and ``value`` in any order, among other columns or not.  Files with the same header are read
together, every field as text; then missing-value tokens become NULL and text is typed.
"""

from __future__ import annotations

import csv
import re
import urllib.parse
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sensorium.functions.columns import MISSING_TOKENS, clean_value, null_if_token, parse_number, parse_reading_time
from sensorium.sources.listing import lists_in_groups

READING_FIELDS: tuple[str, ...] = ("time", "site", "device", "metric", "unit", "value")
READINGS_SCHEMA_DDL = (
    "time timestamp, site string, device string, metric string, unit string, value double, source_file string"
)
READINGS_SCHEMA_DDL_COLUMNS: tuple[str, ...] = (*READING_FIELDS, "source_file")

# Layout of times written by this library: the instant with its offset, which any
# reader (this one included) turns back into the same instant.
WRITE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

ROWS_PER_FILE = 1_000_000

# Marker never present in data, used so that an empty unquoted field reads as NULL
# while a quoted empty field ("") reads as the empty string.
_NO_NULL_TEXT = "\u0001"


def text_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(f, StringType(), True) for f in fields])


@lists_in_groups
def file_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file, header``: the first line with text of each CSV file under ``path``.

    Large files are read only as far as their header.  A part that ends before its file does
    fills a task of its own, so the task stops there; small files share a task and are read
    whole.  Files without text are left out.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    start, length = F.col("_metadata.file_block_start"), F.col("_metadata.file_block_length")
    header = F.when((start == 0) & F.col("value").rlike(r"\S"), F.col("value"))
    fills_task = start + length < F.col("_metadata.file_size")
    lines = text.select(
        F.col("_metadata.file_path").alias("file"), header.alias("header"), (fills_task & ((start > 0) | header.isNotNull())).alias("done")
    )

    def first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[str] = set()
        for batch in batches:
            named = batch.filter(batch.column("header").is_valid()).select(["file", "header"])
            files, places = np.unique(named.column("file").to_numpy(zero_copy_only=False).astype(str), return_index=True)
            yield named.take(pa.array([p for f, p in zip(files, places) if f not in known], pa.int64()))
            known.update(files)
            if pc.any(batch.column("done")).as_py():
                return

    return lines.mapInArrow(first_lines, "file string, header string")


def file_pattern(url: str) -> str:
    """The path pattern that matches just the file that Spark reports as ``url``.

    Spark writes local files now as ``file:/`` and now as ``file:///``.
    """
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", urllib.parse.unquote(re.sub("^file:/+", "file:/", url)))


@lists_in_groups
def read_text_csv(
    spark: SparkSession,
    path: str | list[str],
    fields: Sequence[str] = READING_FIELDS,
    line_breaks: bool = False,
    file_name: Column | None = None,
) -> DataFrame:
    """The columns ``fields`` of CSV files as text, bound by each file's header.

    Files may order their columns differently and hold further ones.  A file lacking a
    column, or a line with another number of fields than its header, fails the read.  An
    empty field and a quoted empty field both read as the empty string.

    Many tasks share a large file.  With ``line_breaks``, quoted fields may hold line breaks
    and one task reads a whole file; without, such a field fails the read.  ``file_name``, a
    column made from ``_metadata``, is added to each line.  File names come to the driver only
    where headers differ.
    """
    parts = []
    headers = file_headers(spark, path)
    groups = headers.groupBy("header").agg(F.min("file")).collect()
    for header, example in groups:
        names = [name or _NO_NULL_TEXT for name in next(csv.reader([header.rstrip("\r")]))]
        if missing := [f for f in fields if f not in names]:
            raise ValueError(f"the header of {example} lacks the columns {', '.join(missing)}")
        reader = (
            spark.read.schema(text_schema(names))
            .option("header", True)
            .option("enforceSchema", False)
            .option("columnPruning", False)
            .option("recursiveFileLookup", True)
            .option("multiLine", line_breaks)
            .option("escape", '"')
            .option("nullValue", _NO_NULL_TEXT)
            .option("emptyValue", "")
            .option("mode", "FAILFAST")
        )
        if not header.endswith("\r"):
            reader = reader.option("lineSep", "\n")
        alike = headers.where(F.col("header") == header).select("file")
        lines = reader.csv(path if len(groups) == 1 else [file_pattern(f) for f, in alike.collect()])
        parts.append(lines.select(*fields, *([] if file_name is None else [file_name])))
    if not parts:
        return spark.createDataFrame([], text_schema([*fields, *([] if file_name is None else ["source_file"])]))
    return reduce(DataFrame.unionByName, parts)


def typed_readings(lines: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Readings typed from text columns: tokens become NULL; a bad value or time raises.

    Every line is checked, also where a job needs neither its value nor its time.  The
    check depends on the row's position, which keeps later filters from moving before it.
    """
    fields = {c: null_if_token(F.col(c)) if tokens else F.col(c) for c in READING_FIELDS}
    typed = fields | {"time": parse_reading_time(fields["time"]), "value": parse_number(fields["value"])}
    readable = F.monotonically_increasing_id() >= 0
    for name in ("time", "value"):
        problem = F.raise_error(F.concat(F.lit(f"unparseable {name}: "), fields[name]))
        readable = F.when(fields[name].isNotNull() & typed[name].isNull(), problem).otherwise(readable)
    extra = [c for c in lines.columns if c not in READING_FIELDS]
    return lines.where(readable).select(*[typed[c].alias(c) for c in READING_FIELDS], *extra)


def scan_csv(spark: SparkSession, path: str | list[str], line_breaks: bool = False) -> DataFrame:
    """Typed readings ``time, site, device, metric, unit, value`` from landed CSV files.

    Missing-value tokens become NULL in every column, other text is kept exactly,
    ``value`` is the number its text denotes and ``time`` the instant its text
    denotes with the numeric offset applied.  A missing column fails the call; a value
    that is not a number or a time that does not parse fails the job that reads it.
    ``line_breaks`` is explained at :func:`read_text_csv`.
    """
    return typed_readings(read_text_csv(spark, path, line_breaks=line_breaks))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a folder of CSV part files, each with a header, replacing ``path``.

    NULL is an empty field, the empty string ``""``; NaN values are written as missing;
    spaces, quotes, line breaks and non-ASCII text are kept; times carry their offset.
    An empty table still gets a header-only file.  A file with line breaks inside fields
    is read by one task, so files are kept to ``ROWS_PER_FILE``.
    """
    out = df
    for name, dtype in df.dtypes:
        if dtype in ("double", "float"):
            out = out.withColumn(name, clean_value(name))
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", WRITE_TIME_FORMAT)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )


def read_written_csv(spark: SparkSession, path: str | list[str], schema_ddl: str = READINGS_SCHEMA_DDL) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with its typed schema.

    Names are bound by header; an empty unquoted field is NULL and ``""`` the empty
    string, exactly as written.
    """
    schema = StructType.fromDDL(schema_ddl)
    text = (
        spark.read.schema(text_schema(schema.fieldNames()))
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TEXT)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        t = field.dataType.simpleString()
        if t == "timestamp":
            text_col = F.when(c != "", c)
            cols.append(F.to_timestamp(text_col, WRITE_TIME_FORMAT).alias(field.name))
        elif t == "string":
            cols.append(c.alias(field.name))
        else:
            cols.append(F.when(c != "", c).cast(t).alias(field.name))
    return text.select(*cols)
