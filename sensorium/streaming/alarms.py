"""Alarms for devices that stop sending, raised from the live feed while they are silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.operators.materialize import checkpointed
from sensorium.operators.profiles import file_day
from sensorium.sources import store
from sensorium.sources.listing import lists_in_groups
from sensorium.streaming.jobs import landing_stream, read_output, run_until_caught_up, write_batch_partition


@lists_in_groups
def silent_device_alarms(
    spark: SparkSession, landing: str, output: str, files_per_batch: int = 1, silent_days: int = 3
) -> DataFrame:
    """``device, last_date, resumed_date`` for each time that a device was silent for over ``silent_days`` dates.

    Files arrive in the order of the dates in their names, and a device sends on the dates of
    the files that hold rows of it.  A table keeps the last date of each device, and an alarm
    is raised once files of later dates are there.  ``resumed_date`` is NULL until the
    device is back.  The table of events has one row when an alarm is raised and one when it
    is closed; an alarm found only afterwards, within one batch of files, has just the latter.
    """
    dated = landing_stream(spark, landing, files_per_batch=files_per_batch).select("device", file_day().alias("date"))
    table, last_dates = f"{output}/alarm_events", f"{output}/last_dates"

    def apply(batch: DataFrame, batch_id: int) -> None:
        sent = batch.where("date is not null").select("device", "date", F.lit(False).alias("known"), F.lit(False).alias("raised"))
        # Batches write the two slots in turn, so one that is repeated finds what the last one left.
        before = store.existing_table(spark, last_dates)
        if before is not None:
            before = before.where(F.col("slot") == (batch_id + 1) % 2)
            sent = sent.unionByName(before.select("device", "date", F.lit(True).alias("known"), "raised"))
        dates = sent.groupBy("device", "date").agg(F.max("known").alias("known"), F.max("raised").alias("raised"))
        since = F.max(F.when(F.col("known"), F.col("date"))).over(Window.partitionBy("device"))
        dates = dates.withColumn("since", since).where("since is null or date >= since")
        in_order = Window.partitionBy("device").orderBy("date")
        dates = dates.withColumns({"last_date": F.lag("date").over(in_order), "newest": F.lead("date").over(in_order).isNull()})
        resumed = F.coalesce(F.datediff("date", "last_date") > silent_days, F.lit(False))
        dates = checkpointed(dates.select("device", "date", "last_date", "newest", "raised", resumed.alias("resumed")).where("newest or resumed"))

        # Rows without a device count here too, since their files are later ones as well.
        latest = dates.agg(F.max("date")).first()[0]
        silent = F.datediff(F.lit(latest), "date") > silent_days
        closed = dates.where("resumed").select("device", "last_date", F.col("date").alias("resumed_date"))
        opened = dates.where(F.col("newest") & silent & ~F.col("raised"))
        opened = opened.select("device", F.col("date").alias("last_date"), F.lit(None).cast("date").alias("resumed_date"))
        write_batch_partition(closed.unionByName(opened).where("device is not null"), table, batch_id)
        last = dates.where("newest").select("device", "date", (F.col("raised") | silent).alias("raised"))
        store.replace_partitions(last.withColumn("slot", F.lit(batch_id % 2)), last_dates, ["slot"])

    run_until_caught_up(dated.writeStream.foreachBatch(apply), output)
    found = read_output(spark, table, "device string, last_date date, resumed_date date")
    return found.groupBy("device", "last_date").agg(F.max("resumed_date").alias("resumed_date"))
