"""Which series of a group move most alike, by the correlation of their daily values.

All series of a group are compared, block by block: each task correlates two blocks of
bounded size as matrices and returns only the best partners of each series.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.operators.materialize import checkpointed, sized_for_join

BLOCK_SERIES = 500
# Correlations this close count as equal.
TIE = 1e-9
# Where a series varies by less than this share of its variance on the shared days, sums over all days are too coarse.
COARSE = 1e-4


def closest_series(daily: DataFrame, group: Sequence[str], name: str, least_days: int = 30, block: int = BLOCK_SERIES) -> DataFrame:
    """``group, name, stand_in, correlation, shared_days``: the best partner of each series.

    ``daily`` has one ``value`` per ``day``, ``group`` and ``name``.  Partners share at least
    ``least_days`` days, on which neither's values are all equal; series without one are left
    out.  Of equally good partners the first by name counts.
    """
    group = list(group)
    points = F.array_sort(F.collect_list(F.struct(F.unix_date("day").alias("day"), "value")))
    series = daily.groupBy(*group, name).agg(points.alias("points"), F.min("value").alias("low"), F.max("value").alias("high"))
    series = checkpointed(series.where((F.size("points") >= least_days) & (F.col("low") < F.col("high"))).drop("low", "high"))
    blocks = sized_for_join(series.groupBy(*group).agg(F.ceil(F.count("*") / block).alias("blocks")))
    own, other = F.col("own"), F.col("other")
    met = series.join(blocks, group).withColumn("own", F.pmod(F.xxhash64(name), "blocks")).select(
        *group, F.col(name).alias("name"), "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
        F.col("points.day").alias("days"), F.col("points.value").alias("values"),
    ).withColumns({"first": F.least(own, other), "second": F.greatest(own, other)}).drop("other")
    columns = [f"`{c}` {met.schema[c].dataType.simpleString()}" for c in group]
    schema = ", ".join([*columns, "name string, stand_in string, correlation double, shared_days long"])
    found = met.groupBy(*group, "first", "second").applyInPandas(lambda pair: _best_of_blocks(pair, group, least_days), schema)
    best = F.max("correlation").over(Window.partitionBy(*group, "name"))
    first = F.min(F.struct("stand_in", "correlation", "shared_days")).alias("found")
    ties = found.withColumn("best", best).where(F.col("correlation") >= F.col("best") - TIE)
    return ties.groupBy(*group, F.col("name").alias(name)).agg(first).select(*group, name, "found.*")


def _best_of_blocks(series: pd.DataFrame, group: list[str], least_days: int) -> pd.DataFrame:
    """The best partners of each series of two blocks in the other one, or within a single block."""
    key = series[group].iloc[0]
    first, second = series["first"].iloc[0], series["second"].iloc[0]
    rows, others = series[series["own"] == first], series[series["own"] == second]
    found = []
    if len(rows) and len(others):
        names, other_names = rows["name"].tolist(), others["name"].tolist()
        related, shared = correlations(rows, others, least_days)
        if first == second:
            np.fill_diagonal(related, np.nan)
        else:
            found += _best_partners(other_names, names, related.T, shared.T)
        found += _best_partners(names, other_names, related, shared)
    result = pd.DataFrame(found, columns=["name", "stand_in", "correlation", "shared_days"])
    for place, column in enumerate(group):
        result.insert(place, column, key[column])
    return result


def correlations(rows: pd.DataFrame, others: pd.DataFrame, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation over the shared ``days`` of each row with each of the others (NaN: not comparable), and their number."""
    days = np.unique(np.concatenate([*rows["days"], *others["days"]]))
    a, known_a = _by_day(rows, days)
    b, known_b = _by_day(others, days)
    shared = known_a @ known_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_a, sum_b = a @ known_b.T, known_a @ b.T
        spread_a = (a * a) @ known_b.T - sum_a * sum_a / shared
        spread_b = known_a @ (b * b).T - sum_b * sum_b / shared
        related = (a @ b.T - sum_a * sum_b / shared) / np.sqrt(spread_a * spread_b)
    enough = shared >= least_days
    related[~enough] = np.nan
    for i, j in np.argwhere(enough & (np.minimum(spread_a, spread_b) < COARSE * shared)):
        related[i, j] = _correlation(rows.iloc[i], others.iloc[j])
    return related, shared.astype(np.int64)


def _by_day(series: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values by day as multiples of the deviation of their series, 0 where there is none, and which days have one."""
    values, known = np.zeros((len(series), len(days))), np.zeros((len(series), len(days)))
    for i, (at, found) in enumerate(zip(series["days"], series["values"])):
        place = np.searchsorted(days, at)
        values[i, place] = (found - np.mean(found)) / np.std(found)
        known[i, place] = 1
    return values, known


def _correlation(one: pd.Series, other: pd.Series) -> float:
    _, at, other_at = np.intersect1d(one["days"], other["days"], assume_unique=True, return_indices=True)
    a, b = one["values"][at], other["values"][other_at]
    if a.min() == a.max() or b.min() == b.max():
        return np.nan
    a, b = a - a.mean(), b - b.mean()
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def _best_partners(names: list[str], others: list[str], related: np.ndarray, shared: np.ndarray) -> Iterator[tuple]:
    """Partners that may be the best of all blocks: close to the best here, each earlier by name than the better ones."""
    for i, name in enumerate(names):
        row, lowest = np.nan_to_num(related[i], nan=-np.inf), None
        near = np.flatnonzero((row >= row.max() - TIE) & np.isfinite(row))
        for j in near[np.argsort(-row[near], kind="stable")]:
            if lowest is None or others[j] < lowest:
                lowest = others[j]
                yield name, lowest, float(row[j]), int(shared[i, j])
