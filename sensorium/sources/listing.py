"""Listing the files of tables and landing folders that consist of very many folders."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# So many tasks for each core, which evens out folders that take longer.
TASKS_PER_CORE = 2


def lists_in_groups(job: Callable) -> Callable:
    """Let each task list many folders while ``job``, whose first argument is the session, runs.

    Spark starts a task for each folder otherwise, up to 10,000 every time.  Starting
    them and sending their answers to the driver takes far longer than the listing itself.
    A session that asks for fewer tasks keeps its own number.
    """

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get(LISTING_TASKS)
        tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        spark.conf.set(LISTING_TASKS, str(min(int(before), tasks)))
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(LISTING_TASKS, before)

    return run
