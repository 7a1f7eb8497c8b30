"""Summary jobs over the readings and the stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.columns import clean_value, utc_hour
from sensorium.functions.normalize import canonical_metric, normalize_metrics, normalize_metrics_with_table
from sensorium.functions.timebounds import parse_bound
from sensorium.functions.stats import SERIES_KEYS, STAT_COLUMNS, SUMMARY_COLUMNS, merge_in_parts, value_stat_aggs
from sensorium.operators.filters import filter_equals, filter_time_range
from sensorium.operators.materialize import sized_for_join
from sensorium.operators.summaries import (
    group_stats,
    merge_summaries as merge_summary_rows,
    merge_summary_frames,
    series_summary,
    summary_rollup as rollup_levels,
    summary_sorted as sort_summary,
    top_k,
    top_k_per_group,
)
from sensorium.sources.tables import load_table, readings


def group_stats_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per series with metric names as stored (no normalisation)."""
    return group_stats(readings(spark, tables_dir)).select(*SUMMARY_COLUMNS)


def summary_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_summary(series_summary(readings(spark, tables_dir))).select(*SUMMARY_COLUMNS)


def top10_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_k(series_summary(readings(spark, tables_dir)), "value_mean", 10).select(*SUMMARY_COLUMNS)


def top10_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_k(series_summary(readings(spark, tables_dir)), "value_std", 10).select(*SUMMARY_COLUMNS)


def sensor_summary_of(
    df: DataFrame,
    site: str | None = None,
    device: str | None = None,
    metric: str | None = None,
    time_start: str | None = None,
    time_end: str | None = None,
) -> DataFrame:
    """Filter (on raw names), normalise, summarise and sort by key."""
    return (
        df.transform(filter_equals, site=site, device=device, metric=metric)
        .transform(filter_time_range, time_start=time_start, time_end=time_end)
        .transform(series_summary)
        .transform(sort_summary)
        .select(*SUMMARY_COLUMNS)
    )


def filtered_normalized(
    df: DataFrame,
    site: str | None = None,
    device: str | None = None,
    metric: str | None = None,
    time_start: str | None = None,
    time_end: str | None = None,
) -> DataFrame:
    """The readings the summary job keeps, with normalised metric names."""
    return (
        df.transform(filter_equals, site=site, device=device, metric=metric)
        .transform(filter_time_range, time_start=time_start, time_end=time_end)
        .transform(normalize_metrics)
    )


def sensor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship summary: site ``site_00`` during 2025 (inclusive date bounds)."""
    return sensor_summary_of(readings(spark, tables_dir), site="site_00", time_start="2025-01-01", time_end="2025-12-31")


def site_metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = ["site", "metric"]
    return group_stats(normalize_metrics(readings(spark, tables_dir)), keys).select(*keys, *STAT_COLUMNS)


def metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = ["metric"]
    return group_stats(normalize_metrics(readings(spark, tables_dir)), keys).select(*keys, *STAT_COLUMNS)


def unit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = ["site", "device", "metric", "unit"]
    return group_stats(normalize_metrics(readings(spark, tables_dir)), keys).select(*keys, *STAT_COLUMNS)


def summary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_levels(readings(spark, tables_dir))


def top10_avg_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = series_summary(readings(spark, tables_dir))
    ranked = top_k_per_group(summary, ["site"], "value_mean", 10)
    return ranked.select("site", F.col("rank").cast("int"), "device", "metric", "value_count", "value_mean")


def hourly_series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary per UTC hour and normalised series; rows without a time are dropped.

    Most series send a few readings an hour, so grouping them before the shuffle would fill
    each task's memory with about as many groups as it reads rows.
    """
    df = normalize_metrics(readings(spark, tables_dir)).filter(F.col("time").isNotNull())
    keys = ["hour", *SERIES_KEYS]
    hours = df.select(utc_hour("time").alias("hour"), *SERIES_KEYS, "value").dropna(subset=keys)
    return group_stats(hours.repartition(*keys), keys).select(*keys, *STAT_COLUMNS)


def file_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file and normalised series: partial summaries that merge into the total."""
    keys = ["source_file", *SERIES_KEYS]
    return group_stats(normalize_metrics(readings(spark, tables_dir)), keys).select(*keys, *STAT_COLUMNS)


def merge_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored daily summaries merged into one summary per series."""
    return merge_summary_rows(load_table(spark, tables_dir, "day_summaries")).select(*SUMMARY_COLUMNS)


def archive_metric_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily summaries merged per series, then across sites and devices per metric."""
    per_series = merge_summary_rows(load_table(spark, tables_dir, "day_summaries"), keep_weight=True)
    return merge_in_parts(per_series, ["metric"]).select("metric", *STAT_COLUMNS)


def summary_with_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last year's stored daily summaries and the current readings' summary, merged per series."""
    current = series_summary(readings(spark, tables_dir))
    archive = load_table(spark, tables_dir, "day_summaries")
    return merge_summary_frames([archive, current]).select(*SUMMARY_COLUMNS)


def year_over_year_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' 2024 mean (stored summaries) against its 2025 mean (readings)."""
    archive = load_table(spark, tables_dir, "day_summaries").filter(F.year("day") == 2024)
    y2024 = merge_summary_rows(archive).select(
        *SERIES_KEYS, F.col("value_count").alias("count_2024"), F.col("value_mean").alias("mean_2024")
    )
    current = normalize_metrics(readings(spark, tables_dir)).filter(
        (F.col("time") >= F.lit(parse_bound("2025-01-01"))) & (F.col("time") < F.lit(parse_bound("2026-01-01")))
    )
    y2025 = group_stats(current).select(
        *SERIES_KEYS, F.col("value_count").alias("count_2025"), F.col("value_mean").alias("mean_2025")
    )
    joined = y2024.join(y2025, list(SERIES_KEYS), "full")
    return joined.select(
        *SERIES_KEYS,
        F.coalesce("count_2024", F.lit(0)).cast("long").alias("count_2024"),
        "mean_2024",
        F.coalesce("count_2025", F.lit(0)).cast("long").alias("count_2025"),
        "mean_2025",
        (F.col("mean_2025") - F.col("mean_2024")).alias("mean_change"),
    )


def silent_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series that send rows but never a usable value."""
    df = normalize_metrics(readings(spark, tables_dir)).dropna(subset=list(SERIES_KEYS))
    agg = df.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).cast("long").alias("row_count"), F.count(clean_value("value")).alias("n")
    )
    return agg.filter(F.col("n") == 0).select(*SERIES_KEYS, "row_count")


def constant_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with at least two values, all equal; these can never have outliers."""
    summary = series_summary(readings(spark, tables_dir))
    return summary.filter((F.col("value_count") >= 2) & (F.col("value_min") == F.col("value_max"))).select(
        *SERIES_KEYS, "value_count", "value_min"
    )


def normalize_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with metric aliases replaced, using the stored alias table."""
    return normalize_metrics_with_table(readings(spark, tables_dir), load_table(spark, tables_dir, "metric_aliases"))


def canonical_metric_filter(spark: SparkSession, tables_dir: str, metric: str = "temperature") -> DataFrame:
    """Readings of one metric under all its spellings: normalise first, then filter."""
    return normalize_metrics(readings(spark, tables_dir)).filter(F.col("metric") == F.lit(metric))


def metric_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw metric spelling, its row count and the name it normalises to."""
    counts = readings(spark, tables_dir).filter(F.col("metric").isNotNull()).groupBy("metric").agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    )
    named = normalize_metrics_with_table(
        counts.withColumn("canonical", F.col("metric")), load_table(spark, tables_dir, "metric_aliases"),
        metric_col="canonical",
    )
    return named.select("metric", "row_count", "canonical", (F.col("canonical") != F.col("metric")).alias("renamed"))


def prefix_metric_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series summaries where metric names that are prefixes of one another count as one.

    The documented matching rule: two names match when one is a prefix of the other.
    Each raw name maps to the shortest name in the data that is a prefix of it, so
    ``temp``, ``tempe`` and ``temperature`` summarise together under ``temp``, and the
    group is labelled by its canonical alias name where one exists (``temperature``).
    Each distinct name is expanded into its own prefixes and those are equi-joined
    with the distinct names, so no pairs of names are enumerated.
    """
    df = readings(spark, tables_dir)
    names = df.select("metric").filter(F.col("metric").isNotNull()).distinct()
    prefixes = names.select(
        F.col("metric").alias("raw"),
        F.explode(F.sequence(F.lit(1), F.length("metric"))).alias("k"),
    ).withColumn("prefix", F.expr("substring(raw, 1, k)"))
    roots = (
        prefixes.join(names.withColumnRenamed("metric", "prefix"), "prefix", "inner")
        .groupBy("raw")
        .agg(F.min_by("prefix", "k").alias("root"))
        .withColumn("merged_metric", canonical_metric("root"))
    )
    mapped = df.join(sized_for_join(roots.select("raw", "merged_metric")), df.metric == F.col("raw"), "inner")
    summary = group_stats(mapped.withColumn("metric", F.col("merged_metric")))
    return summary.select(*SUMMARY_COLUMNS)
