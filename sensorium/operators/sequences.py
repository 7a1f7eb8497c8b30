"""Ordered-sequence analysis per key (gaps, sessions, runs) without one task per key.

A window over a whole series or device would put all of a hot key's rows into one
task.  Instead, rows are ordered within ``(key, UTC day)`` buckets, and only small
per-bucket boundary rows (first and last position, last island start) are ordered
per key to stitch buckets together.  Results equal those of one window per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.columns import utc_day


def with_previous(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``prev``, the position before ``pos`` within its key (NULL for the first).

    ``points`` holds one row per ``(keys, pos)``; ``pos`` is a struct whose first field
    is ``time``, and rows are ordered by ``pos``.
    """
    keys = list(keys)
    points = points.withColumn("__day", utc_day(F.col("pos.time")))
    in_day = Window.partitionBy(*keys, "__day").orderBy("pos")
    points = points.withColumn("prev", F.lag("pos").over(in_day))
    days = points.groupBy(*keys, "__day").agg(F.max("pos").alias("__last"))
    days = days.withColumn("__prev_day_last", F.lag("__last").over(Window.partitionBy(*keys).orderBy("__day")))
    points = points.join(days.select(*keys, "__day", "__prev_day_last"), [*keys, "__day"])
    return points.withColumn("prev", F.coalesce("prev", "__prev_day_last")).drop("__prev_day_last")


def assign_islands(
    points: DataFrame, keys: Sequence[str], starts_new: Callable[[Column, Column], Column]
) -> DataFrame:
    """Label each row with ``island``, the position where its run of rows began.

    A run begins at the first row of a key and wherever ``starts_new(prev, pos)`` holds.
    """
    keys = list(keys)
    points = with_previous(points, keys)
    points = points.withColumn("__start", F.col("prev").isNull() | starts_new(F.col("prev"), F.col("pos")))
    in_day = Window.partitionBy(*keys, "__day").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.withColumn("__local", F.max(F.when(F.col("__start"), F.col("pos"))).over(in_day))
    day_starts = points.groupBy(*keys, "__day").agg(F.max(F.when(F.col("__start"), F.col("pos"))).alias("__day_start"))
    earlier = Window.partitionBy(*keys).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    day_starts = day_starts.withColumn("__carry", F.max("__day_start").over(earlier))
    points = points.join(day_starts.select(*keys, "__day", "__carry"), [*keys, "__day"])
    return points.withColumn("island", F.coalesce("__local", "__carry")).drop("__local", "__carry", "__start", "__day")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, sub-second parts included."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def gaps(df: DataFrame, keys: Sequence[str], min_seconds: int = 3600) -> DataFrame:
    """Pairs of consecutive distinct times per key more than ``min_seconds`` apart."""
    keys = list(keys)
    points = df.select(*keys, F.struct(F.col("time").alias("time")).alias("pos")).distinct()
    paired = with_previous(points, keys).filter(F.col("prev").isNotNull())
    gap = seconds_between(F.col("prev.time"), F.col("pos.time"))
    return paired.filter(gap > min_seconds).select(
        *keys,
        F.col("prev.time").alias("gap_start"),
        F.col("pos.time").alias("gap_end"),
        gap.cast("long").alias("gap_seconds"),
    )


def sessions(df: DataFrame, keys: Sequence[str], max_silence_seconds: int = 1800) -> DataFrame:
    """Runs of rows per key with no silence longer than ``max_silence_seconds``."""
    keys = list(keys)
    points = df.groupBy(*keys, F.struct(F.col("time").alias("time")).alias("pos")).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    labelled = assign_islands(
        points, keys, lambda prev, pos: seconds_between(prev["time"], pos["time"]) > max_silence_seconds
    )
    return labelled.groupBy(*keys, "island").agg(
        F.max("pos.time").alias("session_end"), F.sum("__rows").cast("long").alias("row_count")
    ).select(*keys, F.col("island.time").alias("session_start"), "session_end", "row_count")


def equal_value_runs(df: DataFrame, keys: Sequence[str], min_length: int = 10) -> DataFrame:
    """Maximal runs of equal values per key, ordered by time then value, of at least ``min_length`` rows."""
    keys = list(keys)
    points = df.groupBy(
        *keys, F.struct(F.col("time").alias("time"), F.col("value").alias("value")).alias("pos")
    ).agg(F.count(F.lit(1)).alias("__rows"))
    labelled = assign_islands(points, keys, lambda prev, pos: prev["value"] != pos["value"])
    runs = labelled.groupBy(*keys, "island").agg(
        F.max("pos.time").alias("run_end"), F.sum("__rows").cast("long").alias("run_length")
    )
    return runs.filter(F.col("run_length") >= min_length).select(
        *keys, F.col("island.time").alias("run_start"), "run_end", "run_length", F.col("island.value").alias("value")
    )
