"""Jobs for upkeep of the sensor fleet and for daily charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.functions.columns import clean_value, utc_day
from sensorium.functions.normalize import normalize_metrics
from sensorium.functions.stats import SERIES_KEYS, STAT_COLUMNS
from sensorium.operators.outliers import flag_outliers, readings_with_series_stats
from sensorium.operators.summaries import group_stats
from sensorium.sources.tables import readings

LATE_DAYS = 2


def common_unit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per site, metric and unit, with Fahrenheit as Celsius and hectopascal as kilopascal."""
    keys = ["site", "metric", "unit"]
    value, unit = F.col("value"), F.col("unit")
    converted = normalize_metrics(readings(spark, tables_dir)).select(
        "site", "metric",
        F.when(unit == "degF", "Cel").when(unit == "hPa", "kPa").otherwise(unit).alias("unit"),
        F.when(unit == "degF", (value - 32) * 5 / 9).when(unit == "hPa", value / 10).otherwise(value).alias("value"),
    )
    return group_stats(converted, keys).select(*keys, *STAT_COLUMNS)


def late_data_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of a series that late files changed: count and mean without and with their values."""
    dated = _daily_values(readings(spark, tables_dir))
    file_day = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1))
    late = F.coalesce(F.datediff(file_day, F.col("day")) >= LATE_DAYS, F.lit(False))
    prompt = F.when(~late, F.col("value"))
    return (
        dated.groupBy("day", *SERIES_KEYS)
        .agg(
            F.count(prompt).alias("prompt_count"), F.avg(prompt).alias("prompt_mean"),
            F.count("value").alias("final_count"), F.avg("value").alias("final_mean"),
        )
        .where("final_count > prompt_count")
        .withColumn("mean_change", F.col("final_mean") - F.col("prompt_mean"))
    )


def daily_gap_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and mean of each series; days without values repeat the mean of the last day before.

    Each day with values spans the days up to the next one, so gaps are filled without a calendar.
    """
    daily = _daily_values(readings(spark, tables_dir)).groupBy("day", *SERIES_KEYS).agg(
        F.count("value").alias("n"), F.avg("value").alias("value_mean")
    )
    following = F.lead("day").over(Window.partitionBy(*SERIES_KEYS).orderBy("day"))
    last = F.coalesce(F.date_sub(following, 1), F.col("day"))
    spread = daily.withColumn("last", last).withColumn("date", F.explode(F.sequence("day", "last")))
    filled = F.col("date") > F.col("day")
    return spread.select(
        F.col("date").alias("day"), *SERIES_KEYS,
        F.when(filled, F.lit(0)).otherwise(F.col("n")).cast("long").alias("value_count"), "value_mean", filled.alias("filled"),
    )


def device_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: rows, missing values, last time, longest silence, outliers and constant series."""
    rows = readings(spark, tables_dir).where(F.col("device").isNotNull())
    sent = rows.groupBy("device").agg(
        F.count("*").alias("row_count"),
        F.count(F.when(clean_value("value").isNull(), 1)).alias("missing_count"),
        F.max("time").alias("last_time"),
    )
    joined = readings_with_series_stats(normalize_metrics(rows))
    series = joined.groupBy(*SERIES_KEYS).agg(
        F.count(F.when(flag_outliers(joined), 1)).alias("outliers"),
        ((F.count("value") > 1) & (F.min("value") == F.max("value"))).cast("long").alias("constant"),
    )
    faults = series.groupBy("device").agg(F.sum("outliers").alias("outlier_count"), F.sum("constant").alias("constant_series"))
    return sent.join(longest_silences(rows), "device", "left").join(faults, "device", "left").select(
        "device", "row_count", "missing_count", "last_time", "longest_silence_seconds",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("outlier_count", "constant_series")],
    )


def longest_silences(rows: DataFrame) -> DataFrame:
    """``device, longest_silence_seconds`` between consecutive times; NULL with fewer than two.

    Times are ordered within each day, and the days are then put in a row by their first and
    last times, so that no task orders all rows of a busy device.
    """
    times = rows.where(F.col("time").isNotNull()).select("device", utc_day("time").alias("day"), F.unix_seconds("time").alias("at"))
    before = F.lag("at").over(Window.partitionBy("device", "day").orderBy("at"))
    days = times.withColumn("gap", F.col("at") - before).groupBy("device", "day").agg(
        F.max("gap").alias("gap"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    overnight = F.col("first") - F.lag("last").over(Window.partitionBy("device").orderBy("day"))
    longest = days.withColumn("gap", F.greatest("gap", overnight)).groupBy("device").agg(F.max("gap").alias("gap"))
    return longest.select("device", F.when(F.col("gap") > 0, F.col("gap")).alias("longest_silence_seconds"))


def _daily_values(rows: DataFrame) -> DataFrame:
    """Readings with a value, normalised and with their UTC day."""
    return (
        normalize_metrics(rows)
        .withColumn("value", clean_value("value"))
        .dropna(subset=["time", *SERIES_KEYS, "value"])
        .withColumn("day", utc_day("time"))
    )
