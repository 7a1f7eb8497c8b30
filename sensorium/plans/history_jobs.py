"""Jobs on the history of series: pairs, level shifts, held values, outages, stand-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.columns import clean_value, utc_day
from sensorium.functions.normalize import normalize_metrics
from sensorium.functions.stats import SERIES_KEYS
from sensorium.operators.history import sums_before, with_latest
from sensorium.operators.materialize import checkpointed, sized_for_join
from sensorium.operators.sequences import gaps, with_previous
from sensorium.operators.similarity import closest_series
from sensorium.sources import store
from sensorium.sources.tables import output_folder, readings

# Values a day's sketch keeps at its widest level; the rank error is about 2.3 / SKETCH_SIZE.
SKETCH_SIZE = 1000
DAY_MICROS = 86_400_000_000
# A silence of a device is longer than this.
SILENCE_SECONDS = 86_400


def _values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised readings that have a time, a series and a value."""
    found = normalize_metrics(readings(spark, tables_dir)).withColumn("value", clean_value("value"))
    return found.dropna(subset=["time", *SERIES_KEYS, "value"])


def asof_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each humidity reading with the latest temperature that its device reported until then.

    Of several temperatures at that instant the largest counts.
    """
    values, device = _values(spark, tables_dir), ["site", "device"]
    latest = F.max(F.struct("value", "unit")).alias("latest")
    temperatures = values.where("metric = 'temperature'").groupBy(*device, "time").agg(latest)
    humidities = values.where("metric = 'humidity'").select(*device, "time", F.col("value").alias("humidity"))
    return with_latest(humidities, temperatures, device, "met").select(
        "time", *device, "humidity", F.col("met.time").alias("temperature_time"),
        F.col("met.latest.value").alias("temperature"), F.col("met.latest.unit").alias("temperature_unit"),
    )


def level_shifts(spark: SparkSession, tables_dir: str, least: int = 10) -> DataFrame:
    """The instant that best parts each series into two levels, with at least ``least`` values on either side.

    ``explained`` is the share of the squared deviations that vanishes when each part has a
    mean of its own.  Values are taken relative to the mean of their series, so that large
    meter readings keep their precision.
    """
    values = _values(spark, tables_dir)
    series = values.groupBy(*SERIES_KEYS).agg(
        F.avg("value").alias("level"), (F.var_pop("value") * F.count("value")).alias("squares"),
        F.count("value").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"),
    )
    series = sized_for_join(series.where((F.col("low") < F.col("high")) & (F.col("n") >= 2 * least)).drop("n", "low", "high"))
    points = values.join(series, list(SERIES_KEYS)).groupBy(*SERIES_KEYS, "time", "level", "squares").agg(
        F.count("*").alias("n"), F.sum(F.col("value") - F.col("level")).alias("off")
    )
    n, before = F.col("n_total"), F.col("n_before")
    off, off_before = F.col("off_total"), F.col("off_before")
    parted = off_before**2 / before + (off - off_before) ** 2 / (n - before) - off**2 / n
    splits = checkpointed(
        sums_before(points, SERIES_KEYS, ["n", "off"]).where((before >= least) & (n - before >= least)).select(
            *SERIES_KEYS, "time", before.alias("count_before"), (F.col("level") + off_before / before).alias("mean_before"),
            (n - before).alias("count_after"), (F.col("level") + (off - off_before) / (n - before)).alias("mean_after"),
            (parted / F.col("squares")).alias("explained"),
        )
    )
    best = sized_for_join(splits.groupBy(*SERIES_KEYS).agg(F.max("explained").alias("best")))
    parts = ["count_before", "mean_before", "count_after", "mean_after", "explained"]
    first = F.min(F.struct(F.col("time").alias("shift_time"), *parts)).alias("first")
    return splits.join(best, list(SERIES_KEYS)).where("explained >= best - 1e-9").groupBy(*SERIES_KEYS).agg(first).select(*SERIES_KEYS, "first.*")


def time_weighted_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means of each series in which a value counts for as long as it held.

    It holds until the next reading, also over days without one.
    """
    points = _values(spark, tables_dir).groupBy(*SERIES_KEYS, "time").agg(F.avg("value").alias("value"))
    held = with_previous(points.select(*SERIES_KEYS, F.struct("time", "value").alias("pos")), SERIES_KEYS).where("prev is not null")
    start, end, day = F.col("start"), F.col("end"), F.col("nth_day")
    spans = held.select(
        *SERIES_KEYS, F.col("prev.value").alias("value"),
        F.unix_micros("prev.time").alias("start"), F.unix_micros("pos.time").alias("end"),
    ).withColumn("nth_day", F.explode(F.sequence(F.floor(start / DAY_MICROS), F.floor((end - 1) / DAY_MICROS))))
    seconds = (F.least(end, (day + 1) * DAY_MICROS) - F.greatest(start, day * DAY_MICROS)) / 1e6
    return (
        spans.withColumn("seconds", seconds)
        .groupBy(F.date_from_unix_date(day.cast("int")).alias("day"), *SERIES_KEYS)
        .agg(F.sum("seconds").alias("held_seconds"), (F.sum(F.col("value") * F.col("seconds")) / F.sum("seconds")).alias("weighted_mean"))
    )


def outage_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of over a day of each device, with the rows that others at its site sent meanwhile.

    None means that the whole site was silent.  A device that has not come back has an open
    silence, whose end is NULL.
    """
    rows = readings(spark, tables_dir).select("site", "device", "time").dropna()
    last = rows.groupBy("site", "device").agg(F.max("time").alias("silence_start"))
    newest = last.agg(F.max("silence_start").alias("newest"))
    lasting = F.unix_micros("newest") - F.unix_micros("silence_start") > SILENCE_SECONDS * 1_000_000
    still_open = last.join(F.broadcast(newest), lasting).select("site", "device", "silence_start", F.lit(None).cast("timestamp").alias("silence_end"))
    ended = gaps(rows, ["site", "device"], SILENCE_SECONDS).select(
        "site", "device", F.col("gap_start").alias("silence_start"), F.col("gap_end").alias("silence_end")
    )
    sent = checkpointed(sums_before(rows.groupBy("site", "time").agg(F.count("*").alias("n")), ["site"], ["n"]))
    at_start = sent.select("site", F.col("time").alias("silence_start"), (F.col("n_before") + F.col("n")).alias("until_start"), "n_total")
    at_end = sent.select("site", F.col("time").alias("silence_end"), F.col("n_before").alias("until_end"))
    silences = ended.unionByName(still_open).join(at_start, ["site", "silence_start"]).join(at_end, ["site", "silence_end"], "left")
    return silences.select(
        "site", "device", "silence_start", "silence_end", (F.coalesce("until_end", "n_total") - F.col("until_start")).alias("other_rows")
    )


def similar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each sensor the one at its site whose daily means move most like its own, as a stand-in."""
    equal = F.min("value") == F.max("value")
    daily = _values(spark, tables_dir).groupBy("site", "metric", "device", utc_day("time").alias("day")).agg(
        F.when(equal, F.min("value")).otherwise(F.avg("value")).alias("value")
    )
    return closest_series(daily, ["site", "metric"], "device").select(*SERIES_KEYS, "stand_in", "correlation", "shared_days")


def stored_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly percentiles of each site's metrics, from stored sketches of single days."""
    path = output_folder(spark, "day_distributions")
    values = normalize_metrics(readings(spark, tables_dir)).withColumn("value", clean_value("value"))
    write_day_distributions(values, path)
    return period_percentiles(spark.read.parquet(path), F.trunc("day", "month").alias("month"))


def write_day_distributions(values: DataFrame, path: str) -> None:
    """Store one row per UTC day, site and metric: ``value_count`` and a sketch of bounded size."""
    daily = values.dropna(subset=["time", "site", "metric", "value"]).groupBy(utc_day("time").alias("day"), "site", "metric").agg(
        F.count("value").alias("value_count"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    store.write_table(daily, path)


def period_percentiles(days: DataFrame, period) -> DataFrame:
    """Count and 5th, 50th and 95th percentile per ``period`` of ``day``, site and metric."""
    merged = days.groupBy(period, "site", "metric").agg(
        F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))]
    return merged.select(*[c for c in merged.columns if c != "sketch"], *found)
