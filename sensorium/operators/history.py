"""What came before each instant of a key: running sums and the latest other reading.

Rows are ordered within ``(key, UTC day)`` buckets, and one row per day carries the state
over to later days, so no task orders all rows of a busy key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.columns import utc_day


def sums_before(points: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``{column}_before`` and ``{column}_total`` for each of ``columns``.

    They are its sums over the earlier times of the key and over all of them.  ``points`` has
    one row per key and ``time``.
    """
    points, days = points.withColumn("__day", utc_day("time")), [*keys, "__day"]
    earlier = Window.unboundedPreceding, -1
    in_day = Window.partitionBy(*days).orderBy("time").rowsBetween(*earlier)
    before_day = Window.partitionBy(*keys).orderBy("__day").rowsBetween(*earlier)
    daily = points.groupBy(*days).agg(*[F.sum(c).alias(c) for c in columns]).select(
        *days,
        *[F.sum(c).over(before_day).alias(f"__{c}_carried") for c in columns],
        *[F.sum(c).over(Window.partitionBy(*keys)).alias(f"{c}_total") for c in columns],
    )
    for c in columns:
        points = points.withColumn(f"{c}_before", F.sum(c).over(in_day))
    joined = points.join(daily, days)
    for c in columns:
        none = F.lit(0).cast(points.schema[c].dataType)
        joined = joined.withColumn(f"{c}_before", F.coalesce(f"{c}_before", none) + F.coalesce(f"__{c}_carried", none))
    return joined.drop("__day", *[f"__{c}_carried" for c in columns])


def with_latest(rows: DataFrame, others: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``rows`` with a column ``name``: the latest of ``others`` at or before their ``time``.

    It holds the whole row of ``others``, which has one per key and time, or NULL if none came
    before.  Keys and times are never NULL.
    """
    kept = [c for c in rows.columns if c not in keys and c != "time"]
    both = rows.select(*keys, "time", F.struct(F.lit(True).alias("__own"), *kept).alias("__row")).unionByName(
        others.select(*keys, "time", F.struct("*").alias(name)), allowMissingColumns=True
    ).withColumn("__day", utc_day("time"))
    days = [*keys, "__day"]
    # At the same instant the other row comes first, so that it counts.
    in_day = Window.partitionBy(*days).orderBy("time", F.col("__row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    before_day = Window.partitionBy(*keys).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    daily = both.groupBy(*days).agg(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("time"))).alias("__last"))
    carried = daily.select(*days, F.last("__last", ignorenulls=True).over(before_day).alias("__carried"))
    met = both.withColumn(name, F.last(name, ignorenulls=True).over(in_day)).where("__row is not null").join(carried, days)
    return met.select(*keys, "time", *[F.col(f"__row.{c}").alias(c) for c in kept], F.coalesce(name, "__carried").alias(name))
