"""Connected components of a large edge list, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; root is the smallest node reached.

    Each step ties the neighbours of a node to the smallest of them, first the larger
    neighbours and then the smaller ones, until the edges form stars (Kiveris et al.,
    "Connected Components in MapReduce and Beyond").  The number of steps grows with the
    logarithm of the graph.  Minima are combined before the shuffle and stored, so the
    join that follows can split a node with very many neighbours.  No edges: no rows.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = _tie(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), larger=True)
        edges = _tie(edges, larger=False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(hashed.cast("decimal(38,0)")), F.bit_xor(hashed)).first())


def _tie(edges: DataFrame, larger: bool) -> DataFrame:
    smallest = stored(edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")))
    met = edges.join(smallest, "a")
    if larger:
        tied = met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        tied = met.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b"))
        )
    return stored(tied.where("a <> b").distinct())
