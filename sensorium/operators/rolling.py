"""Readings far from the recent behaviour of their series.

For a reading at time ``t`` the window is the other readings of its series in
``[t - 24 h, t)``.  Rows are bucketed by UTC day; each reading also joins the next
day's bucket as context, so every window lies inside one ``(series, day)`` bucket and
no task holds more than two days of one series.

Midnight divides each window into the end of one day and the start of the next.  Both
parts are running statistics, which take one pass however many readings a window holds;
the window's own follow from the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from sensorium.functions.columns import clean_value
from sensorium.functions.stats import SERIES_KEYS

DAY_SECONDS = 86400
MICROS = 1_000_000


def rolling_outliers(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    window_seconds: int = DAY_SECONDS,
    min_count: int = 10,
    k: float = 3.0,
) -> DataFrame:
    if window_seconds > DAY_SECONDS:
        raise ValueError("windows longer than one day are not supported")
    keys = list(keys)
    width = window_seconds * MICROS
    kept = (
        readings.dropna(subset=[*keys, "time"])
        .withColumn("value", clean_value("value"))
        .filter(F.col("value").isNotNull())
        .withColumn("__t", F.unix_micros("time"))
        .withColumn("__bucket", F.floor(F.col("__t") / width))
    )
    own = kept.withColumn("__own", F.lit(True))
    # A context row stands at the last time whose window still holds it.
    context = kept.withColumns({"__bucket": F.col("__bucket") + 1, "__t": F.col("__t") + width, "__own": F.lit(False)})
    bucket = Window.partitionBy(*keys, "__bucket")
    started = bucket.orderBy("__t").rangeBetween(Window.unboundedPreceding, -1)
    not_left = bucket.orderBy(F.col("__t").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = own.unionByName(context).withColumns(
        {
            "__new": _part_stats(F.when(F.col("__own"), F.col("value")), started),
            "__old": _part_stats(F.when(~F.col("__own"), F.col("value")), not_left),
        }
    )
    scored = parts.filter("__own").withColumn("__window", _joined_stats(F.col("__old"), F.col("__new"))).select(
        "time", *keys, "value", "unit",
        F.col("__window.mean").alias("window_mean"),
        F.col("__window.std").alias("window_std"),
        F.col("__window.n").alias("window_count"),
    )
    return scored.filter(
        (F.col("window_count") >= min_count)
        & (F.col("window_std") > 0)
        & (F.abs(F.col("value") - F.col("window_mean")) > F.lit(k) * F.col("window_std"))
    )


def _part_stats(value: Column, part: WindowSpec) -> Column:
    """Count, mean, sum of squared deviations and minimum of ``value`` over ``part``."""
    return F.struct(
        F.count(value).over(part).alias("n"),
        F.coalesce(F.avg(value).over(part), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop(value).over(part) * F.count(value).over(part), F.lit(0.0)).alias("ss"),
        F.min(value).over(part).alias("low"),
    )


def _joined_stats(a: Column, b: Column) -> Column:
    """Count, mean and sample deviation of two parts together; equal values deviate by exactly 0."""
    n = a["n"] + b["n"]
    apart = b["mean"] - a["mean"]
    mean = F.when(a["n"] == 0, b["mean"]).otherwise(a["mean"] + apart * b["n"] / n)
    between = F.when((a["n"] > 0) & (b["n"] > 0), apart * apart * a["n"] * b["n"] / n).otherwise(0.0)
    same = (a["ss"] + b["ss"] == 0) & (F.least(a["low"], b["low"]) == F.greatest(a["low"], b["low"]))
    std = F.when(same, 0.0).when(n > 1, F.sqrt((a["ss"] + b["ss"] + between) / (n - 1)))
    return F.struct(n.alias("n"), mean.alias("mean"), std.alias("std"))
