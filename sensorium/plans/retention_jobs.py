"""Recent readings in full, older ones as daily summaries.

A store is a folder with the tables ``readings`` and ``daily``, both partitioned by UTC day.
Loads and archiving runs are numbered steps: ``steps`` tells which one has begun, and its
rows in ``files`` end it.  A step that failed must be repeated before the next one; what it
had already done is not done twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.stats import SERIES_KEYS, STAT_COLUMNS, merge_stat_columns
from sensorium.operators.materialize import checkpointed, sized_for_join
from sensorium.operators.profiles import file_day
from sensorium.operators.summaries import group_stats, merge_summary_frames
from sensorium.plans.load_jobs import DAILY_KEYS, READING_COLUMNS, daily_summary_of, normalized_days
from sensorium.sources import store
from sensorium.sources.tables import output_folder, readings

# Readings from before this day are archived.
ARCHIVE_BEFORE = dt.date(2025, 10, 1)
STEP = store.SEQUENCE_COLUMN


def readings_retention(spark: SparkSession, tables_dir: str, before: dt.date = ARCHIVE_BEFORE) -> DataFrame:
    """All-time summary of each series, after old readings gave way to daily summaries and late files arrived."""
    base = output_folder(spark, "readings_retention")
    rows = readings(spark, tables_dir)
    early = F.coalesce(file_day() < F.lit(before), F.lit(False))
    load_files(spark, base, rows.where(early))
    archive(spark, base, before)
    load_files(spark, base, rows.where(~early))
    return all_time_summary(spark, base)


def load_files(spark: SparkSession, base: str, batch: DataFrame) -> int:
    """Add the readings of files not loaded before; those of archived days join the daily summaries.

    Returns the number of new files.
    """
    fresh = checkpointed(store.new_files(spark, batch, f"{base}/files"))
    files = fresh.select("source_file").distinct().agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("source_file")).alias("hash")).first()
    if not files["n"]:
        return 0
    step = _begin(spark, base, f"load {files['n']} files {files['hash']}")
    archived = F.lit(False)
    if before := _archived_before(spark, base):
        archived = F.col("day") < F.lit(before)
        _merge_into_days(spark, base, normalized_days(fresh).where(archived), step)
    kept = normalized_days(fresh).dropna(subset=list(SERIES_KEYS)).where(~archived)
    store.replace_partitions(kept.select(*READING_COLUMNS, "day", F.lit(step).alias(STEP)), f"{base}/readings", ["day", STEP])
    store.record_files(fresh, f"{base}/files", step)
    return files["n"]


def archive(spark: SparkSession, base: str, before: dt.date) -> None:
    """Summarise the readings from before the day ``before`` by day, then delete them.

    Their partitions are overwritten with a single row without a site.
    """
    step = _begin(spark, base, f"archive before {before}", before)
    old = stored_readings(spark, base).where(F.col("day") < F.lit(before))
    _merge_into_days(spark, base, old, step)
    nothing = [F.lit(None).cast(old.schema[c].dataType).alias(c) for c in READING_COLUMNS]
    emptied = checkpointed(old.select("day", STEP).distinct()).select(*nothing, "day", STEP)
    store.replace_partitions(emptied, f"{base}/readings", ["day", STEP])
    store.record_files(spark.createDataFrame([(None,)], "source_file string"), f"{base}/files", step)


def stored_readings(spark: SparkSession, base: str) -> DataFrame:
    """The readings kept in full."""
    return spark.read.parquet(f"{base}/readings").where("site is not null")


def all_time_summary(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of each series over all values ever loaded, and how many of them are archived.

    Days with a summary count by it alone, so the result is also right while an archiving run
    has yet to delete their readings.
    """
    kept = stored_readings(spark, base)
    if not store.table_exists(spark, f"{base}/daily"):
        return group_stats(kept).select(*SERIES_KEYS, F.lit(0).cast("long").alias("archived_count"), *STAT_COLUMNS[:-1])
    daily = spark.read.parquet(f"{base}/daily")
    kept = kept.join(sized_for_join(daily.select("day").distinct()), "day", "left_anti")
    counts = daily.groupBy(*SERIES_KEYS).agg(F.sum("value_count").alias("archived_count"))
    total = merge_summary_frames([daily, group_stats(kept)]).join(counts, list(SERIES_KEYS), "left")
    return total.select(*SERIES_KEYS, F.coalesce("archived_count", F.lit(0)).alias("archived_count"), *STAT_COLUMNS[:-1])


def _merge_into_days(spark: SparkSession, base: str, rows: DataFrame, step: int) -> None:
    store.merge_into_partitions(
        spark, f"{base}/daily", daily_summary_of(rows), "day", step, lambda parts: merge_stat_columns(parts, DAILY_KEYS)
    )


def _begin(spark: SparkSession, base: str, name: str, before: dt.date | None = None) -> int:
    """The number of the step ``name``; the same again if it began before and did not end."""
    step = store.next_sequence(spark, f"{base}/files")
    path = f"{base}/steps"
    begun = spark.read.parquet(path).where(F.col(STEP) == step).first() if store.table_exists(spark, path) else None
    if begun is None:
        spark.createDataFrame([(step, name, before)], f"{STEP} int, name string, archived_before date").write.mode("append").parquet(path)
    elif begun["name"] != name:
        raise RuntimeError(f"repeat the interrupted step first: {begun['name']}")
    return step


def _archived_before(spark: SparkSession, base: str) -> dt.date | None:
    return spark.read.parquet(f"{base}/steps").agg(F.max("archived_before")).first()[0]
