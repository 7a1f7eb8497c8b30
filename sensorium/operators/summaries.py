"""Series summaries: grouping, merging, ordering and ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.normalize import DEFAULT_ALIASES, normalize_metrics
from sensorium.functions.stats import SERIES_KEYS, STAT_COLUMNS, merge_in_parts, merge_stat_columns, value_stat_aggs


def drop_null_keys(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return df.dropna(subset=list(keys))


def group_stats(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Six statistics of ``value`` per observed key combination.

    Rows with a NULL key are dropped; a group whose values are all missing stays, with
    count 0, sum of squares 0 and NULL for the other statistics.  Spark aggregates
    partially before the shuffle, so a hot key costs one partial row per task.
    """
    keys = list(keys)
    return drop_null_keys(df, keys).groupBy(*keys).agg(*value_stat_aggs())


def series_summary(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS, aliases: Mapping[str, str] = DEFAULT_ALIASES
) -> DataFrame:
    """Summary of normalised readings per series."""
    return group_stats(normalize_metrics(readings, aliases=aliases), keys)


def merge_summaries(summaries: DataFrame, keys: Sequence[str] = SERIES_KEYS, keep_weight: bool = False) -> DataFrame:
    """Combine stored summaries of disjoint readings into one summary per key."""
    return merge_stat_columns(summaries, keys, keep_weight)


def merge_summary_frames(frames: Sequence[DataFrame], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Merge any number of summary tables (for example an archive and a current summary)."""
    cols = list(keys) + list(STAT_COLUMNS)
    union = frames[0].select(*cols)
    for other in frames[1:]:
        union = union.unionByName(other.select(*cols))
    return merge_stat_columns(union, keys)


def summary_sorted(summary: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Summary ordered by its keys, ascending by code point."""
    return summary.orderBy(*[F.col(k).asc() for k in keys])


def top_k(summary: DataFrame, by: str, k: int = 10, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The ``k`` rows with the largest ``by``; NULL last, ties broken by the keys ascending."""
    return summary.orderBy(F.col(by).desc_nulls_last(), *[F.col(c).asc() for c in keys]).limit(k)


def top_k_per_group(
    summary: DataFrame,
    group: Sequence[str],
    by: str,
    k: int = 10,
    tie_keys: Sequence[str] = ("device", "metric"),
    rank_col: str = "rank",
) -> DataFrame:
    """Rank rows within each group by ``by`` descending (NULL last) and keep ranks 1 to ``k``.

    Catalyst turns the rank filter into a window group limit that runs before the
    shuffle as well as after it, so each task sends at most ``k`` rows per group and
    a group with very many rows never lands whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(F.col(by).desc_nulls_last(), *[F.col(c).asc() for c in tie_keys])
    return summary.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def summary_rollup(readings: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """Summaries per metric (level 1), per metric and site (2) and per series (3).

    Only the series level reads the readings; the coarser levels merge series
    summaries, which are small, instead of expanding every reading into three rows.
    """
    series = series_summary(readings, SERIES_KEYS, aliases)
    by_site = merge_in_parts(series, ["metric", "site"], keep_weight=True)
    by_metric = merge_stat_columns(by_site, ["metric"])
    cols = ["level", "site", "device", "metric", *STAT_COLUMNS]
    lvl3 = series.withColumn("level", F.lit(3))
    lvl2 = by_site.withColumn("level", F.lit(2)).withColumn("device", F.lit(None).cast("string"))
    lvl1 = (
        by_metric.withColumn("level", F.lit(1))
        .withColumn("device", F.lit(None).cast("string"))
        .withColumn("site", F.lit(None).cast("string"))
    )
    return lvl1.select(*cols).unionByName(lvl2.select(*cols)).unionByName(lvl3.select(*cols))
