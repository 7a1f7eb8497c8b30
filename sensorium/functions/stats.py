"""Summary statistics of the ``value`` measure.

A summary row holds ``value_count`` (non-missing values), ``value_mean``,
``value_min``, ``value_max``, the sample deviation ``value_std`` (NULL below two
values) and ``value_sum_sq`` (0 without values).  Summaries of disjoint readings
merge exactly into the summary of their union (see :func:`merge_stat_columns`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.columns import clean_value

SERIES_KEYS: tuple[str, ...] = ("site", "device", "metric")
STAT_COLUMNS: tuple[str, ...] = (
    "value_count", "value_mean", "value_min", "value_max", "value_std", "value_sum_sq",
)
SUMMARY_COLUMNS: tuple[str, ...] = SERIES_KEYS + STAT_COLUMNS


def value_stat_aggs(value: str | Column = "value") -> list[Column]:
    """The six aggregate expressions of a summary over raw values (NaN counts as missing)."""
    v = clean_value(value)
    return [
        F.count(v).cast("long").alias("value_count"),
        F.avg(v).alias("value_mean"),
        F.min(v).alias("value_min"),
        F.max(v).alias("value_max"),
        F.stddev_samp(v).alias("value_std"),
        F.coalesce(F.sum(v * v), F.lit(0.0)).alias("value_sum_sq"),
    ]


# Optional column of a stored summary: how many of its values the mean and deviation
# stand for.  It equals value_count except where a merged part had a count but no mean.
WEIGHT_COLUMN = "mean_weight"
PARTS = 1024


def merge_stat_columns(df: DataFrame, keys: Sequence[str], keep_weight: bool = False) -> DataFrame:
    """Merge summary rows that cover disjoint readings into one row per key.

    Counts and sums of squares add up, extremes take the extremes of non-NULL
    inputs, the mean is count-weighted and the deviation follows the pairwise
    update of Chan, Golub and LeVeque: the within-part sums of squared deviations
    ``(n - 1) * s^2`` (0 when ``s`` is NULL) plus ``n * (m - M)^2``.  The merged mean
    ``M`` comes from a window over the same keys, so the window and the group-by share
    one shuffle.  Differences ``m - M`` are taken directly, which keeps large, close
    values (such as meter readings near 1e9) accurate.

    A part with values but no mean still adds to ``value_count``; its values cannot
    be placed, so they are left out of the mean and deviation.  ``keep_weight`` adds
    ``mean_weight``, the number of values those two stand for, which makes later
    merges of the result exact as well.
    """
    keys = list(keys)
    n = F.coalesce(F.col("value_count"), F.lit(0)).cast("double")
    m = F.col("value_mean")
    s = F.col("value_std")
    if WEIGHT_COLUMN in df.columns:
        w = F.when(m.isNotNull(), F.coalesce(F.col(WEIGHT_COLUMN).cast("double"), n)).otherwise(F.lit(0.0))
    else:
        w = F.when(m.isNotNull(), n).otherwise(F.lit(0.0))
    by_key = Window.partitionBy(*keys)
    total_w = F.sum(w).over(by_key)
    weighted = F.sum(F.when(w > 0, w * m)).over(by_key)
    parts = (
        df.select(*keys, *STAT_COLUMNS, *([WEIGHT_COLUMN] if WEIGHT_COLUMN in df.columns else []))
        .withColumn("__n", n)
        .withColumn("__w", w)
        .withColumn("__m_all", F.when(total_w > 0, weighted / total_w))
        .withColumn(
            "__ss",
            F.when(
                F.col("__w") > 0,
                F.coalesce((F.col("__w") - 1) * s * s, F.lit(0.0))
                + F.col("__w") * (m - F.col("__m_all")) * (m - F.col("__m_all")),
            ),
        )
    )
    total_weight = F.sum("__w")
    merged = parts.groupBy(*keys).agg(
        F.sum("__n").cast("long").alias("value_count"),
        F.first("__m_all", ignorenulls=True).alias("value_mean"),
        F.min("value_min").alias("value_min"),
        F.max("value_max").alias("value_max"),
        F.sum("__ss").alias("__ss"),
        F.sum("value_sum_sq").alias("value_sum_sq"),
        total_weight.alias("__weight"),
    )
    out = [
        *keys,
        "value_count",
        F.when(F.col("__weight") > 0, F.col("value_mean")).alias("value_mean"),
        "value_min",
        "value_max",
        F.when(
            F.col("__weight") > 1,
            F.sqrt(F.greatest(F.col("__ss"), F.lit(0.0)) / (F.col("__weight") - 1)),
        ).alias("value_std"),
        F.coalesce(F.col("value_sum_sq"), F.lit(0.0)).alias("value_sum_sq"),
    ]
    if keep_weight:
        out.append(F.col("__weight").cast("long").alias(WEIGHT_COLUMN))
    return merged.select(*out)


def merge_in_parts(df: DataFrame, keys: Sequence[str], keep_weight: bool = False) -> DataFrame:
    """:func:`merge_stat_columns` for coarse keys, of which one may hold a large share of all rows.

    Rows are first merged within ``PARTS`` parts of each key, so that the last merge sees
    no more than that many rows of a key.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS))
    merged = merge_stat_columns(df.withColumn("__part", part), [*keys, "__part"], keep_weight=True)
    return merge_stat_columns(merged, keys, keep_weight)
