"""Input that jobs must refuse, and input that they must not lose."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from sensorium.functions.stats import STAT_COLUMNS, merge_in_parts, merge_stat_columns
from sensorium.operators.ingest import validate_lines
from sensorium.operators.summaries import group_stats
from sensorium.plans import request_jobs, summary_jobs
from sensorium.plans.request_jobs import REPORTS, read_request_reports, write_request_reports
from sensorium.sources import store
from sensorium.sources.tables import output_folder
from tests.conftest import assert_same_rows, rows_of

HEADER = "time,site,device,metric,unit,value\n2025-01-02 08:00:00 +0000 UTC,s,d,m,u,1\n"
READING = "time timestamp, site string, device string, metric string, unit string, value double, source_file string"


def test_only_decimal_numbers_are_values(spark):
    texts = ["12d", "12f", "0x1p3", "21.37", "+.5", "4.6986E+00", "20.", "1e", ".", "err"]
    lines = spark.createDataFrame(
        [(i, "f", "2025-01-02 08:00:00 +0000 UTC", "s", "d", "m", "u", v) for i, v in enumerate(texts)],
        "line_id long, source_file string, time string, site string, device string, metric string, unit string, value string",
    )
    accepted = {r["line_id"]: r["value"] for r in validate_lines(lines).where("accepted").collect()}
    assert accepted == {3: 21.37, 4: 0.5, 5: 4.6986, 6: 20.0}


def test_upserts_read_only_the_partitions_they_touch(spark):
    path = output_folder(spark, "pruned") + "/table"
    days = [dt.date(2025, 1, d) for d in range(1, 6)] + [None]
    store.write_table(spark.createDataFrame([(d, 1) for d in days], "day date, n int"), path, ["day"])
    updates = spark.createDataFrame([(days[0], 5), (None, 7)], "day date, n int")
    touched = store.partitions_touched(spark.read.parquet(path), updates, "day")
    assert "PartitionFilters: []" not in touched._jdf.queryExecution().executedPlan().toString()
    assert len(touched.inputFiles()) == 6 and touched.count() == 2

    def add(old, new):
        return old.unionByName(new).groupBy("day").agg(F.sum("n").cast("int").alias("n"))

    store.upsert_partitions(spark, path, updates.select("n", "day"), "day", add)
    assert {r["day"]: r["n"] for r in spark.read.parquet(path).collect()} == {d: 1 for d in days} | {days[0]: 6, None: 8}


def test_merging_in_parts_gives_the_same_summary(spark):
    values = spark.range(4000).select(
        (F.col("id") % 2).cast("string").alias("metric"), (F.col("id") % 97).alias("part"),
        (1.2e9 + F.col("id") % 13).alias("value"),
    )
    parts = group_stats(values, ["metric", "part"])
    whole = rows_of(group_stats(values, ["metric"]).select("metric", *STAT_COLUMNS))
    for merge in (merge_stat_columns, merge_in_parts):
        assert_same_rows(rows_of(merge(parts, ["metric"]).select("metric", *STAT_COLUMNS)), whole)


def test_reports_find_their_request_by_its_whole_path(spark):
    summary = "request_id long, site string, device string, metric string, value_count long, value_mean double, " \
        "value_min double, value_max double, value_std double, value_sum_sq double"
    prefixes = {1: "r_", 2: "x/r_", 3: "my reports/r_", 4: "ü+%20/r_"}
    one = spark.createDataFrame([(i, f"site{i}", "d", "m", 1, 1.0, 1.0, 1.0, None, 1.0) for i in prefixes], summary)
    outlier = "request_id long, time timestamp, site string, device string, metric string, value double, unit string"
    reports = dict.fromkeys(REPORTS[:3], one) | {"outliers": spark.createDataFrame([], outlier)}
    targets = write_request_reports(spark, reports, prefixes, output_folder(spark, "prefixes"))
    found = read_request_reports(spark, targets)
    expected = sorted((i, name, f"site{i}") for i in prefixes for name in REPORTS[:3])
    assert sorted(map(tuple, found.select("request_id", "report", "site").collect())) == expected


def _readings_folder(spark, rows) -> str:
    folder = output_folder(spark, "small-tables")
    spark.createDataFrame(rows, READING).write.parquet(f"{folder}/readings.parquet")
    return folder


def test_names_that_begin_alike_are_summarised_together(spark):
    day = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    names = ["temp", "tempe", "temperature", "te2", "hum", "humidity", "co2", None]
    folder = _readings_folder(spark, [(day, "s", "d", n, "u", 1.0, "f") for n in names])
    found = summary_jobs.prefix_metric_merge(spark, folder)
    name = next(c for c in found.columns if "metric" in c)
    assert {r[name]: r["value_count"] for r in found.collect()} == {"temperature": 3, "te2": 1, "humidity": 2, "co2": 1}


def test_every_stored_request_gets_its_reports(spark, tables):
    found = {r["request_id"] for r in request_jobs.request_reports(spark, tables).select("request_id").distinct().collect()}
    expected = request_jobs.request_summaries(spark, tables).select("request_id").distinct().collect()
    assert found == {r["request_id"] for r in expected}
