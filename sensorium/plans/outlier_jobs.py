"""Outlier jobs: readings far from the statistics of their series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.columns import clean_value
from sensorium.functions.normalize import normalize_metrics
from sensorium.functions.stats import SERIES_KEYS
from sensorium.operators import outliers as ops
from sensorium.operators.rolling import rolling_outliers as rolling_window_outliers
from sensorium.operators.summaries import drop_null_keys, group_stats, merge_summaries
from sensorium.sources.tables import load_table, readings


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_metrics(readings(spark, tables_dir))


def outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.outliers(_normalized(spark, tables_dir))


def outlier_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.outlier_count(ops.outliers(_normalized(spark, tables_dir)))


def outlier_counts_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.outlier_counts_by_series(_normalized(spark, tables_dir))


def outliers_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.outliers_by_file(_normalized(spark, tables_dir))


def top_outliers_by_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_outliers_by_deviation(_normalized(spark, tables_dir), 100)


def attach_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalised reading with its series' mean and sample deviation."""
    df = drop_null_keys(_normalized(spark, tables_dir)).withColumn("value", clean_value("value"))
    joined = ops.attach_stats(df, group_stats(df))
    return joined.select("time", *SERIES_KEYS, "unit", "value", "value_mean", "value_std")


def sigma_clipped_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sigma_clipped_outliers(_normalized(spark, tables_dir))


def archive_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last year's baseline per series: all stored daily summaries merged."""
    return merge_summaries(load_table(spark, tables_dir, "day_summaries"))


def outliers_vs_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.outliers_against_baseline(_normalized(spark, tables_dir), archive_baseline(spark, tables_dir))


def rolling_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_window_outliers(_normalized(spark, tables_dir))
