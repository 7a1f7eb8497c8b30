"""Load jobs: landed lines into typed tables, deduplication, upserts and restatements.

Each job writes its tables into a new folder under the session's checkpoint folder
(shared storage on a cluster) and returns what it stored, read back.  Later files
are merged in monthly batches of their landing date: each batch is one Spark job,
and a batch touches only the day partitions its rows fall on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.columns import null_if_token, parse_reading_time, utc_day
from sensorium.functions.normalize import normalize_metrics
from sensorium.functions.stats import SERIES_KEYS, STAT_COLUMNS, WEIGHT_COLUMN, merge_stat_columns
from sensorium.operators import ingest
from sensorium.operators.dedupe import dedupe_measurements, latest_per_key
from sensorium.operators.materialize import checkpointed, sized_for_join
from sensorium.operators.profiles import file_day
from sensorium.operators.summaries import group_stats
from sensorium.sources import csv, store
from sensorium.sources.listing import lists_in_groups
from sensorium.sources.tables import load_table, output_folder, readings

READING_COLUMNS = ("time", "site", "device", "metric", "unit", "value", "source_file")
DAILY_KEYS = ("day", *SERIES_KEYS)
# Files dated before this day form the initial load; later files arrive as updates.
INITIAL_LOAD_BEFORE = dt.date(2025, 7, 1)
# Stands for the landing month of the initial load.
INITIAL_BATCH = dt.date(1970, 1, 1)
# Stored daily summaries before this day form the initial total.
SUMMARY_CUTOFF = dt.date(2024, 7, 1)


def parse_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instants of the raw time text of landed lines; missing-value tokens give NULL."""
    lines = load_table(spark, tables_dir, "reading_lines")
    return lines.select("line_id", parse_reading_time(null_if_token("time")).alias("time"))


def load_lines(spark: SparkSession, lines: DataFrame, readings_path: str, quarantine_path: str) -> int:
    """Load landed lines: accepted ones as typed readings, rejected ones with their reason.

    Each landed file is loaded once (see :func:`store.append_files_once`), so a rerun
    adds no line twice.  Returns the number of newly loaded files.
    """
    new_files = store.append_files_once(
        spark, ingest.accepted_readings(lines), readings_path, f"{readings_path}/_ledger"
    )
    store.append_files_once(spark, ingest.quarantined_lines(lines), quarantine_path, f"{quarantine_path}/_ledger")
    return new_files


def read_ingested(spark: SparkSession, readings_path: str, quarantine_path: str) -> DataFrame:
    """Every loaded line with its verdict: accepted readings and revalidated quarantine."""
    good = store.read_loaded(spark, readings_path, f"{readings_path}/_ledger").select(
        "line_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
        "time", "site", "device", "metric", "unit", "value", "source_file",
    )
    bad = ingest.revalidate_quarantine(store.read_loaded(spark, quarantine_path, f"{quarantine_path}/_ledger"))
    return good.unionByName(bad.select(*ingest.VALIDATED_COLUMNS))


def ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the landed lines, store good and quarantined lines, and read both back."""
    base = output_folder(spark, "ingest_lines")
    lines = load_table(spark, tables_dir, "reading_lines")
    load_lines(spark, lines, f"{base}/readings", f"{base}/quarantine")
    return read_ingested(spark, f"{base}/readings", f"{base}/quarantine")


def load_collector_files(spark: SparkSession, landing: str, file_name: Column, base: str) -> DataFrame:
    """Load collectors' CSV files from ``landing`` into tables under ``base``, and read them back.

    The files name a ``line_id`` beside the reading fields and may have more columns, which
    are ignored.  ``file_name`` makes ``source_file`` from ``_metadata``.
    """
    lines = csv.read_text_csv(spark, landing, ("line_id", *csv.READING_FIELDS), True, file_name.alias("source_file"))
    load_lines(spark, lines.withColumn("line_id", F.col("line_id").cast("long")), f"{base}/readings", f"{base}/quarantine")
    return read_ingested(spark, f"{base}/readings", f"{base}/quarantine")


def admit_files(spark: SparkSession, landing: str, file_name: Column, readings_path: str) -> DataFrame:
    """Load the files of ``landing`` that can be read in full; the verdict on every file.

    The lines of admitted files become the table of typed readings at ``readings_path``.  A
    file with an unreadable value or time is held back whole, for its sender to mend.
    """
    lines = csv.read_text_csv(spark, landing, line_breaks=True, file_name=file_name.alias("source_file"))
    verdicts = checkpointed(ingest.file_verdicts(lines))
    admitted = sized_for_join(verdicts.where("admitted").select("source_file"))
    store.write_table(csv.typed_readings(lines.join(admitted, "source_file", "left_semi")), readings_path)
    return verdicts


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings without repeats, each measurement from its earliest file, stored as a table."""
    path = output_folder(spark, "dedupe_readings")
    store.write_table(dedupe_measurements(readings(spark, tables_dir)), path)
    return spark.read.parquet(path).select(*READING_COLUMNS)


def daily_summary_of(df: DataFrame) -> DataFrame:
    """Summary per UTC day and normalised series; rows without a time are dropped."""
    dated = normalize_metrics(df).filter(F.col("time").isNotNull()).withColumn("day", utc_day("time"))
    return group_stats(dated, DAILY_KEYS).select(*DAILY_KEYS, *STAT_COLUMNS)


@lists_in_groups
def daily_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series summaries stored as a table partitioned by day, read back."""
    path = output_folder(spark, "daily_summaries")
    store.write_table(daily_summary_of(readings(spark, tables_dir)), path, ["day"])
    return spark.read.parquet(path).select(*DAILY_KEYS, *STAT_COLUMNS)


def landing_batches(df: DataFrame, initial_before: dt.date = INITIAL_LOAD_BEFORE) -> list[DataFrame]:
    """The initial load (files dated before ``initial_before``) and one batch per later month.

    The rows are written once, by batch, so that each batch reads only its own.  Only the list
    of landing months reaches the driver (a few dozen values).
    """
    path, landed = output_folder(df.sparkSession, "landing_batches"), file_day()
    month = F.when(landed >= F.lit(initial_before), F.trunc(landed, "month")).otherwise(F.lit(INITIAL_BATCH))
    store.write_table(df.withColumn("landing_month", month), path, ["landing_month"])
    batches = df.sparkSession.read.parquet(path)
    months = [r[0] for r in batches.select("landing_month").distinct().orderBy("landing_month").collect()]
    return [batches.where(F.col("landing_month") == F.lit(m)).select(*df.columns) for m in months]


def normalized_days(df: DataFrame) -> DataFrame:
    """Normalised readings with their UTC ``day``; rows without a time are left out."""
    return normalize_metrics(df).filter(F.col("time").isNotNull()).withColumn("day", utc_day("time"))


@lists_in_groups
def partitioned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised readings stored by UTC day; a reload replaces only the days it holds.

    The table is written whole, then the days that received files in the last
    landing month are reloaded from the source: those partitions are replaced and
    every other day is left untouched.
    """
    path = output_folder(spark, "partitioned_readings")
    source = readings(spark, tables_dir)
    days = normalized_days(source)
    store.write_table(days, path, ["day"])
    last_batch = landing_batches(source)[-1]
    reload = store.partitions_touched(days, normalized_days(last_batch), "day")
    store.replace_partitions(reload, path, ["day"])
    return spark.read.parquet(path).select(*READING_COLUMNS, "day")


# Which stored row wins for one (site, device, metric, time): the latest file, then
# the greatest value (NULL lowest, NaN highest), then the greatest unit.
UPSERT_KEYS = ("site", "device", "metric", "time")
UPSERT_PRECEDENCE = ("source_file", "value", "unit")


def upsert_readings(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge a batch of readings into the day-partitioned table at ``path`` by key."""
    keyed = batch.dropna(subset=list(UPSERT_KEYS)).select(*READING_COLUMNS).withColumn("day", utc_day("time"))

    def resolve(existing: DataFrame, updates: DataFrame) -> DataFrame:
        both = existing.unionByName(updates)
        return latest_per_key(both, [*UPSERT_KEYS, "day"], UPSERT_PRECEDENCE)

    store.upsert_partitions(spark, path, keyed, "day", resolve)


@lists_in_groups
def reading_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings kept as one row per series and instant, later files replacing earlier ones."""
    path = output_folder(spark, "reading_upsert")
    for batch in landing_batches(readings(spark, tables_dir)):
        upsert_readings(spark, path, batch)
    return spark.read.parquet(path).select(*READING_COLUMNS)


def restate_days(spark: SparkSession, summary_path: str, ledger_path: str, batch: DataFrame) -> int:
    """Merge a batch of files into the daily summaries of the days its rows fall on.

    Files already in the ledger are skipped.  The batch's own daily summaries are
    merged exactly into the stored rows of the touched days, so only those day
    partitions are read and rewritten and the readings of earlier files are never
    read again.  The ledger is written last; a load repeated after a failure keeps
    its sequence number, and the days it had already rewritten are not merged twice.
    Returns the number of newly loaded files.
    """
    fresh = checkpointed(store.new_files(spark, batch, ledger_path))
    count = fresh.select("source_file").distinct().count()
    if not count:
        return 0
    seq = store.next_sequence(spark, ledger_path)
    daily = daily_summary_of(fresh)
    store.merge_into_partitions(
        spark, summary_path, daily, "day", seq, lambda rows: merge_stat_columns(rows, DAILY_KEYS)
    )
    store.record_files(fresh, ledger_path, seq)
    return count


@lists_in_groups
def late_day_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summaries kept correct as late files arrive, rewriting only touched days."""
    base = output_folder(spark, "late_day_restatement")
    for batch in landing_batches(readings(spark, tables_dir)):
        restate_days(spark, f"{base}/summary", f"{base}/ledger", batch)
    return spark.read.parquet(f"{base}/summary").select(*DAILY_KEYS, *STAT_COLUMNS)


def upsert_summary(spark: SparkSession, path: str, arrivals: DataFrame) -> None:
    """Merge newly arrived summaries into the stored total at ``path``, one row per series.

    Existing series are updated and new ones inserted.  The stored total keeps the
    weight of its mean, so repeated merges equal one merge of all parts.  The merged
    total is checkpointed before it replaces the stored files it was computed from.
    """
    if store.table_exists(spark, path):
        union = spark.read.parquet(path).unionByName(arrivals.withColumn(WEIGHT_COLUMN, F.lit(None).cast("long")).select(
            *SERIES_KEYS, *STAT_COLUMNS, WEIGHT_COLUMN))
    else:
        union = arrivals
    merged = merge_stat_columns(union, SERIES_KEYS, keep_weight=True)
    store.write_table(checkpointed(merged), path)


def summary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored total summary built from early daily summaries, then updated by later ones."""
    path = output_folder(spark, "summary_upsert")
    days = load_table(spark, tables_dir, "day_summaries")
    upsert_summary(spark, path, days.filter(F.col("day") < F.lit(SUMMARY_CUTOFF)))
    upsert_summary(spark, path, days.filter(F.col("day") >= F.lit(SUMMARY_CUTOFF)))
    return spark.read.parquet(path).select(*SERIES_KEYS, *STAT_COLUMNS)



def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings written as a CSV folder with a header, then read back."""
    path = output_folder(spark, "write_csv")
    csv.write_csv(readings(spark, tables_dir), path)
    return csv.read_written_csv(spark, path)
