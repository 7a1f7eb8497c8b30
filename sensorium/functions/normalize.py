"""Metric name normalisation.

Feeds spell some metrics in short form.  A name that equals an alias as a whole,
case-sensitively, is replaced by its canonical name; every other name, NULL included,
is left as it is.  Replacing is idempotent because no canonical name is an alias.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metric aliases and the canonical names they stand for.
DEFAULT_ALIASES: Mapping[str, str] = {"temp": "temperature", "hum": "humidity", "press": "pressure"}


def canonical_metric(c: str | Column = "metric", aliases: Mapping[str, str] = DEFAULT_ALIASES) -> Column:
    """Expression giving the canonical name of a metric column (a CASE WHEN chain)."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for alias, canonical in aliases.items():
        cond = c == F.lit(alias)
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return c if out is None else out.otherwise(c)


def normalize_metrics(
    df: DataFrame, metric_col: str = "metric", aliases: Mapping[str, str] = DEFAULT_ALIASES
) -> DataFrame:
    """Replace aliases in ``metric_col``; a table without that column is returned unchanged."""
    if metric_col not in df.columns:
        return df
    return df.withColumn(metric_col, canonical_metric(metric_col, aliases))


def normalize_metrics_with_table(
    df: DataFrame,
    alias_table: DataFrame,
    metric_col: str = "metric",
    broadcast_max_rows: int = 100_000,
) -> DataFrame:
    """Replace aliases listed in a table with columns ``alias`` and ``canonical``.

    The alias table is joined on the metric name.  It is broadcast only when its row
    count is within ``broadcast_max_rows``; otherwise the join shuffles and adaptive
    execution splits hot metric names.
    """
    if metric_col not in df.columns:
        return df
    table = alias_table.select(F.col("alias").alias("__alias"), F.col("canonical").alias("__canonical"))
    table = table.dropDuplicates(["__alias"])
    if table.count() <= broadcast_max_rows:
        table = F.broadcast(table)
    joined = df.join(table, F.col(metric_col) == F.col("__alias"), "left")
    return joined.withColumn(metric_col, F.coalesce(F.col("__canonical"), F.col(metric_col))).select(*df.columns)
