"""Stored Parquet tables: partition replacement, load-once appends and upserts.

Tables live in folders on shared storage.  Updates never rewrite a whole table when
only part of it changes: tables are partitioned (by UTC day, or by load), and an
update replaces just the partitions it touches with dynamic partition overwrite.
Data that is read from a table and written back to it is stored apart first, so
the write never reads the files it replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sensorium.operators.materialize import checkpointed, sized_for_join, stored
from sensorium.sources.listing import lists_in_groups

LOAD_COLUMN = "load_id"


@lists_in_groups
def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, whose files are listed just once, or None if nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def table_exists(spark: SparkSession, path: str) -> bool:
    return existing_table(spark, path) is not None


# Partition values that a filter lists one by one: over 25 years of days.
MAX_LISTED_PARTITIONS = 10_000


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The rebalance hint lets adaptive execution pack small partitions into few files
    and split a large one (a busy day) over several tasks, so neither tiny files nor
    one oversized task result.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the whole table at ``path``, replacing what was there."""
    writer = rebalanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for; others stay."""
    (
        rebalanced(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def partitions_touched(table: DataFrame, updates: DataFrame, partition_col: str) -> DataFrame:
    """The rows of ``table`` in partitions that ``updates`` has rows for.

    The partition values, one for each day, are fetched and become a filter of the scan,
    so that no other partition is read.  Beyond ``MAX_LISTED_PARTITIONS`` values a
    semi-join takes its place.  A NULL value (rows without a day) matches the NULL partition.
    """
    touched = checkpointed(updates.select(F.col(partition_col).alias("__part")).distinct())
    values = [r[0] for r in touched.limit(MAX_LISTED_PARTITIONS + 1).collect()]
    if len(values) > MAX_LISTED_PARTITIONS:
        return table.join(touched, table[partition_col].eqNullSafe(touched["__part"]), "left_semi")
    listed = F.col(partition_col).isin([v for v in values if v is not None])
    return table.where(listed | F.col(partition_col).isNull() if None in values else listed)


def upsert_partitions(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    partition_col: str,
    resolve,
    touched: DataFrame | None = None,
) -> None:
    """Merge ``updates`` into the partitioned table at ``path``.

    ``resolve(existing_rows, update_rows)`` returns the new content of the touched
    partitions; the result is stored apart and written with dynamic partition
    overwrite, so untouched partitions are neither read nor rewritten.  Where ``updates``
    takes long to compute, ``touched`` can give all its values of ``partition_col`` sooner.
    """
    cols = updates.columns
    table = existing_table(spark, path)
    existing = updates.limit(0) if table is None else partitions_touched(
        table.select(*cols), updates if touched is None else touched, partition_col
    )
    merged = stored(resolve(existing, updates).select(*cols))
    replace_partitions(merged, path, [partition_col])


def append_files_once(
    spark: SparkSession,
    batch: DataFrame,
    table_path: str,
    ledger_path: str,
    file_col: str = "source_file",
    partition_by: Sequence[str] = (),
) -> int:
    """Append the rows of files not loaded before; return how many files were new.

    The ledger at ``ledger_path`` records every loaded file with the load that
    stored it.  Rows of new files are written as partition ``load_id=<id>`` of the
    table, where the id is a hash of the set of new files, and only then are the files
    added to the ledger: the ledger append commits the load.  A retried load of the
    same files rewrites the same partition, and readers see only committed loads
    (:func:`read_loaded`), so no file is ever counted twice.  ``partition_by`` adds
    outer partition columns (such as ``day``) so readers can prune by them.
    """
    if table_exists(spark, ledger_path):
        done = sized_for_join(spark.read.parquet(ledger_path).select(file_col).distinct())
        fresh = batch.join(done, file_col, "left_anti")
    else:
        fresh = batch
    files = checkpointed(fresh.select(file_col).distinct())
    summary = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(file_col)).alias("h")).first()
    if not summary["n"]:
        return 0
    load_id = f"{summary['h'] & 0xFFFFFFFFFFFFFFFF:016x}-{summary['n']}"
    replace_partitions(fresh.withColumn(LOAD_COLUMN, F.lit(load_id)), table_path, [*partition_by, LOAD_COLUMN])
    files.withColumn(LOAD_COLUMN, F.lit(load_id)).write.mode("append").parquet(ledger_path)
    return int(summary["n"])


@lists_in_groups
def read_loaded(spark: SparkSession, table_path: str, ledger_path: str) -> DataFrame:
    """The rows of committed loads of a table filled by :func:`append_files_once`."""
    table = spark.read.parquet(table_path)
    committed = sized_for_join(spark.read.parquet(ledger_path).select(LOAD_COLUMN).distinct())
    return table.join(committed, LOAD_COLUMN, "left_semi").drop(LOAD_COLUMN)


SEQUENCE_COLUMN = "merge_seq"


def merge_into_partitions(
    spark: SparkSession,
    path: str,
    fresh: DataFrame,
    partition_col: str,
    seq: int,
    merge,
    touched: DataFrame | None = None,
) -> None:
    """Merge ``fresh`` rows into the touched partitions of the table at ``path``.

    ``merge(rows)`` combines stored and fresh rows of the same key.  Every stored row
    carries the sequence number of the last merge that rewrote its partition; fresh
    rows of a partition already rewritten by merge ``seq`` are dropped, so a merge
    repeated after a failure counts nothing twice.  ``touched`` is explained at
    :func:`upsert_partitions`.
    """
    cols = fresh.columns

    def resolve(existing: DataFrame, new: DataFrame) -> DataFrame:
        done = existing.filter(F.col(SEQUENCE_COLUMN) >= seq).select(partition_col).distinct()
        todo = new.join(done, partition_col, "left_anti")
        merged = merge(existing.select(*cols).unionByName(todo.select(*cols)))
        return merged.withColumn(SEQUENCE_COLUMN, F.lit(seq))

    upsert_partitions(spark, path, fresh.withColumn(SEQUENCE_COLUMN, F.lit(seq)), partition_col, resolve, touched)


def new_files(spark: SparkSession, batch: DataFrame, ledger_path: str, file_col: str = "source_file") -> DataFrame:
    """Rows of ``batch`` from files that the ledger does not list yet."""
    if not table_exists(spark, ledger_path):
        return batch
    done = sized_for_join(spark.read.parquet(ledger_path).select(file_col).distinct())
    return batch.join(done, file_col, "left_anti")


def next_sequence(spark: SparkSession, ledger_path: str) -> int:
    """The sequence number of the next load recorded in a ledger (1 for the first)."""
    if not table_exists(spark, ledger_path):
        return 1
    last = spark.read.parquet(ledger_path).agg(F.max(SEQUENCE_COLUMN)).first()[0]
    return int(last or 0) + 1


def record_files(batch: DataFrame, ledger_path: str, seq: int, file_col: str = "source_file") -> None:
    """Add the files of ``batch`` to the ledger under load ``seq``."""
    batch.select(file_col).distinct().withColumn(SEQUENCE_COLUMN, F.lit(seq)).write.mode("append").parquet(ledger_path)
