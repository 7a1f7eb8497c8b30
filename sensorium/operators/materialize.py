"""Materialising small intermediate results and choosing join strategies by size.

Intermediate results that are reused or joined (series statistics, clipped sets)
are checkpointed into the folder the session names in ``spark.checkpoint.dir``.
That cuts lineage, survives the loss of executors and gives an exact row count,
which is the size bound used before broadcasting anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default largest row count of a side that may be broadcast to every executor.  A
# series-statistics row is roughly 100-150 bytes, so this keeps broadcasts under
# about 75 MB.
BROADCAST_MAX_ROWS = 500_000


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the session's ``spark.checkpoint.dir``; raise if the session names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` into the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read from there.

    Later jobs neither repeat its work nor depend on the executors that did it, and Spark
    knows its size when it picks a join.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_for_join(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Checkpoint the small side of a join and mark it for broadcast if its count allows.

    Above ``max_rows`` the side is left unhinted, so the join shuffles on its keys and
    adaptive execution splits skewed partitions.
    """
    df = checkpointed(df)
    return F.broadcast(df) if df.count() <= max_rows else df
