"""Small hand-built cases for the operators, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from sensorium.functions.normalize import normalize_metrics
from sensorium.functions.stats import SUMMARY_COLUMNS, WEIGHT_COLUMN, merge_stat_columns
from sensorium.operators.ingest import validate_lines
from sensorium.operators.rolling import rolling_outliers
from sensorium.operators.summaries import group_stats, merge_summaries, top_k
from sensorium.plans.summary_jobs import hourly_series_stats
from sensorium.sources import csv, store
from sensorium.sources.tables import output_folder

UTC = dt.timezone.utc
SCHEMA = "time timestamp, site string, device string, metric string, unit string, value double, source_file string"


def t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


@pytest.fixture()
def odd_readings(spark):
    rows = [
        (t(1), "site_1", "dev-1", "temp", "Cel", 20.0, "f1"),
        (t(1), "site_1", "dev-1", "temp", "Cel", 20.0, "f2"),  # re-sent copy
        (t(2), "site_1", "dev-1", "temperature", "Cel", 22.0, "f2"),
        (t(3), "site_1", "dev-1", "temp", "Cel", float("nan"), "f3"),
        (t(3), "site_1", "dev-1", "temp", "Cel", None, "f3"),
        (t(4), None, "dev-1", "temp", "Cel", 50.0, "f3"),  # no site
        (None, "site_1", "dev-2", "hum", "pct", 40.0, "f4"),  # no time
        (t(5), "Site_1", "dev-2", "HUM", "pct", 41.0, "f4"),
        (t(5), "site_1 ", "dev-3", "co2", None, None, "f5"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def summary_of(df):
    return {tuple(r[:3]): r for r in group_stats(normalize_metrics(df)).collect()}


def test_summary_treats_nan_and_null_as_missing_and_normalises_names(odd_readings):
    s = summary_of(odd_readings)
    row = s[("site_1", "dev-1", "temperature")]
    assert row["value_count"] == 3
    assert math.isclose(row["value_mean"], 62.0 / 3)
    assert row["value_min"] == 20.0 and row["value_max"] == 22.0
    assert math.isclose(row["value_sum_sq"], 20.0**2 * 2 + 22.0**2)
    assert ("Site_1", "dev-2", "HUM") in s  # only whole, exact aliases are renamed
    empty = s[("site_1 ", "dev-3", "co2")]
    assert empty["value_count"] == 0 and empty["value_sum_sq"] == 0.0
    assert empty["value_mean"] is None and empty["value_std"] is None
    assert all(k[0] is not None for k in s)


def test_one_value_has_no_deviation(spark):
    df = spark.createDataFrame([(t(1), "s", "d", "m", "u", 1.5, "f")], SCHEMA)
    assert group_stats(df).first()["value_std"] is None


def test_merged_parts_equal_direct_summary(spark, odd_readings):
    parts = group_stats(normalize_metrics(odd_readings), ["source_file", "site", "device", "metric"])
    merged = {tuple(r[:3]): r for r in merge_summaries(parts).collect()}
    direct = summary_of(odd_readings)
    assert merged.keys() == direct.keys()
    for key, want in direct.items():
        got = merged[key]
        for col in SUMMARY_COLUMNS[3:]:
            a, b = got[col], want[col]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (key, col)


def test_merge_is_accurate_for_large_close_values(spark):
    # Made-up meter readings near 1.2e9 with a spread of about 40, split into three parts.
    values = [1.2e9 + ((i * 37) % 101) - 50 for i in range(300)]
    rows = [(t(1 + i % 3), "s", "d", "energy_total", "Wh", v, f"f{i % 3}") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, SCHEMA)
    parts = group_stats(df, ["source_file", "site", "device", "metric"])
    got = merge_summaries(parts).first()
    mean = sum(values) / len(values)
    std = math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1))
    assert math.isclose(got["value_mean"], mean, rel_tol=1e-12)
    assert math.isclose(got["value_std"], std, rel_tol=1e-9)


def test_merge_in_stages_equals_one_merge_with_a_part_lacking_its_mean(spark):
    parts = spark.createDataFrame(
        [("s", "d", "m", 3, 2.0, 1.0, 3.0, 1.0, 14.0),
         ("s", "d", "m", 5, None, 0.0, 9.0, 2.0, 100.0),  # a damaged part: values but no mean
         ("s", "d", "m", 2, 6.0, 5.0, 7.0, 1.4142135623730951, 74.0),
         ("s", "d", "m", 1, 4.0, 4.0, 4.0, None, 16.0)],
        "site string, device string, metric string, value_count bigint, value_mean double, value_min double, "
        "value_max double, value_std double, value_sum_sq double",
    )
    once = merge_stat_columns(parts, ["site", "device", "metric"]).first()
    first = merge_stat_columns(parts.limit(2), ["site", "device", "metric"], keep_weight=True)
    rest = parts.subtract(parts.limit(2)).withColumn(WEIGHT_COLUMN, F.lit(None).cast("long"))
    twice = merge_stat_columns(first.unionByName(rest), ["site", "device", "metric"]).first()
    assert once["value_count"] == twice["value_count"] == 11
    assert math.isclose(once["value_mean"], twice["value_mean"])
    assert math.isclose(once["value_std"], twice["value_std"])
    # Weighted by the six values that have a mean: 3 * 2 + 2 * 6 + 1 * 4 = 22.
    assert math.isclose(once["value_mean"], 22.0 / 6)


def test_top_k_puts_missing_last_and_breaks_ties_by_key(spark):
    summary = spark.createDataFrame(
        [("b", "d", "m", 1.0), ("a", "d", "m", 1.0), ("c", "d", "m", None), ("d", "d", "m", 0.5)],
        "site string, device string, metric string, value_mean double",
    )
    assert [r["site"] for r in top_k(summary, "value_mean", 3).collect()] == ["a", "b", "d"]


def test_line_validation_reasons(spark):
    # Made-up landed lines covering each verdict.
    lines = spark.createDataFrame(
        [(1, "f", "2025-3-4 7:05:09 +0530 UTC", "s", "d", "m", "u", "4.6986E+00"),
         (2, "f", "2025-03-04 07:05:09 +0000 UTC", "s", "d", "m", "u", "abc"),
         (3, "f", "yesterday", "s", "d", "m", "u", "1"),
         (4, "f", "NA", "s", "d", "m", "u", "1"),
         (5, "f", "2025-03-04 07:05:09 +0000 UTC", "N/A", "d", "m", "u", ""),
         (6, "f", "2025-03-04 07:05:09 -0500 UTC", " s ", "d", "m", "u", "nan")],
        "line_id long, source_file string, time string, site string, device string, metric string, unit string, "
        "value string",
    )
    got = {r["line_id"]: r for r in validate_lines(lines).collect()}
    assert got[1]["accepted"] and got[1]["time"] == dt.datetime(2025, 3, 4, 1, 35, 9)
    assert math.isclose(got[1]["value"], 4.6986)
    assert [got[i]["reason"] for i in range(2, 6)] == ["bad_value", "bad_time", "missing_time", "missing_key"]
    assert got[6]["accepted"] and got[6]["site"] == " s " and got[6]["value"] is None
    assert got[6]["time"] == dt.datetime(2025, 3, 4, 12, 5, 9)


def _write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_binds_columns_by_header_name(spark, tmp_path):
    _write_text(str(tmp_path / "a" / "one.csv"),
                "time,site,device,metric,unit,value\n2025-01-02 08:00:00 +0800 UTC,s1,d1,temp,Cel,21.5\n")
    _write_text(str(tmp_path / "b" / "two.csv"),
                'value,unit,metric,device,site,time\nNA,pct,hum,d2,"Lager ""Nord"", Halle 2",'
                "2025-1-2 3:04:05 +0000 UTC\n")
    rows = {r["device"]: r for r in csv.scan_csv(spark, str(tmp_path)).collect()}
    assert rows["d1"]["time"] == dt.datetime(2025, 1, 2, 0, 0) and rows["d1"]["value"] == 21.5
    assert rows["d2"]["site"] == 'Lager "Nord", Halle 2' and rows["d2"]["value"] is None
    assert rows["d2"]["metric"] == "hum" and rows["d2"]["unit"] == "pct"


def test_csv_ignores_further_columns_and_keeps_line_breaks(spark, tmp_path):
    time = "2025-01-02 08:00:00 +0800 UTC"
    _write_text(str(tmp_path / "a [1].csv"), f',time,site,device,metric,unit,value,note\n0,{time},"s\r\n1",d1,m,u,1,"a\n\nb"\n')
    with open(tmp_path / "windows.csv", "w", newline="\r\n") as file:
        file.write(f"site,device,metric,unit,time,value\ns,d2,m,u,{time},2\n")
    _write_text(str(tmp_path / "empty.csv"), "")
    rows = csv.scan_csv(spark, str(tmp_path), line_breaks=True).collect()
    assert {(r["site"], r["device"], r["value"]) for r in rows} == {("s\r\n1", "d1", 1.0), ("s", "d2", 2.0)}


def test_csv_fails_where_only_a_later_line_names_the_columns(spark, tmp_path):
    _write_text(str(tmp_path / "one.csv"), "a,b,c,d,e,f\ntime,site,device,metric,unit,value\n")
    with pytest.raises(Exception, match="header"):
        csv.scan_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("text", [
    "time,site,device,metric,value\n2025-01-02 08:00:00 +0000 UTC,s,d,m,1\n",
    "time,site,device,metric,unit,value\n2025-01-02 08:00:00 +0000 UTC,s,d,m,u,one\n",
    "time,site,device,metric,unit,value\n2025-01-02 08:00:00 +0000 UTC,s,d,m,u,12d\n",
    "time,site,device,metric,unit,value\n2025-01-02 08:00:00 +0000 UTC,s,d,m,u,0x1p3\n",
    "time,site,device,metric,unit,value\n2025-01-02T08:00:00,s,d,m,u,1\n",
])
def test_csv_fails_on_missing_column_or_bad_field(spark, tmp_path, text):
    _write_text(str(tmp_path / "bad.csv"), text)
    with pytest.raises(Exception):
        csv.scan_csv(spark, str(tmp_path)).collect()


def test_csv_round_trip_keeps_every_character(spark):
    rows = [
        (t(1), " lead", "trail ", 'quo"te,comma', "", 1.0000000000000002, "f"),
        (None, "Café-Lab", "Café-Lab", None, None, None, "f"),
        (t(2, 5), "s", "d", "m", "u", float("nan"), "f"),
        (t(2, 5), "s", "d", "m", "u", -1.5e-300, "f"),
        (t(3), "two\nlines", "cr\r\nlf", "m", "u", 1.0, "f"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = output_folder(spark, "round-trip")
    csv.write_csv(df, path)
    back = sorted(csv.read_written_csv(spark, path).collect(), key=lambda r: (str(r["time"]), str(r["value"])))
    want = sorted(df.collect(), key=lambda r: (str(r["time"]), str(r["value"])))
    for a, b in zip(back, want):
        for x, y in zip(a, b):
            if isinstance(y, float) and math.isnan(y):
                assert x is None
            else:
                assert x == y


def test_empty_table_writes_header_only(spark):
    path = output_folder(spark, "empty")
    csv.write_csv(spark.createDataFrame([], SCHEMA), path)
    assert csv.read_written_csv(spark, path).count() == 0
    local = path.removeprefix("file:")
    parts = [f for f in os.listdir(local) if f.endswith(".csv")]
    assert parts and open(os.path.join(local, parts[0])).read().startswith("time,site,device")


def test_files_are_appended_once(spark, odd_readings):
    base = output_folder(spark, "append-once")
    table, ledger = f"{base}/table", f"{base}/ledger"
    first = odd_readings.filter(F.col("source_file") <= "f3")
    assert store.append_files_once(spark, first, table, ledger) == 3
    assert store.append_files_once(spark, first, table, ledger) == 0
    assert store.append_files_once(spark, odd_readings, table, ledger) == 2
    loaded = store.read_loaded(spark, table, ledger)
    assert loaded.count() == odd_readings.count()
    assert loaded.exceptAll(odd_readings.select(*loaded.columns)).count() == 0


def test_restating_a_file_twice_changes_nothing(spark, odd_readings):
    from sensorium.plans.load_jobs import daily_summary_of, restate_days

    base = output_folder(spark, "restate")
    summary, ledger = f"{base}/summary", f"{base}/ledger"
    early = odd_readings.filter(F.col("source_file") <= "f2")
    assert restate_days(spark, summary, ledger, early) == 2
    assert restate_days(spark, summary, ledger, odd_readings) == 3
    assert restate_days(spark, summary, ledger, odd_readings) == 0
    cols = ["day", "site", "device", "metric", "value_count", "value_sum_sq"]
    got = {tuple(r[:4]): r for r in spark.read.parquet(summary).select(*cols).collect()}
    want = {tuple(r[:4]): r for r in daily_summary_of(odd_readings).select(*cols).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k]["value_count"] == w["value_count"] and got[k]["value_sum_sq"] == w["value_sum_sq"]


def test_replayed_merge_is_not_counted_twice(spark):
    from sensorium.functions.stats import merge_stat_columns as merge

    path = output_folder(spark, "replay")
    rows = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "s", "d", "m", 2, 1.0, 0.0, 2.0, 1.4142135623730951, 4.0)],
        "day date, site string, device string, metric string, value_count bigint, value_mean double, "
        "value_min double, value_max double, value_std double, value_sum_sq double",
    )
    keys = ["day", "site", "device", "metric"]
    for seq in (1, 2, 2):
        store.merge_into_partitions(spark, path, rows, "day", seq, lambda r: merge(r, keys))
    got = spark.read.parquet(path).first()
    assert got["value_count"] == 4 and got["value_sum_sq"] == 8.0


def test_silences_count_sub_second_parts(spark):
    """A silence of 3600.5 s is a gap and one of 1800.5 s splits a session; 3600 s and 1800 s do not."""
    import datetime as dt

    from sensorium.operators.sequences import gaps, sessions

    t0 = dt.datetime(2025, 3, 1, 0, 0, 0)
    times = [
        t0,
        t0 + dt.timedelta(seconds=3600),
        t0 + dt.timedelta(seconds=7200, microseconds=500_000),
        t0 + dt.timedelta(seconds=9000, microseconds=500_000),
        t0 + dt.timedelta(seconds=10801),
    ]
    df = spark.createDataFrame([("s", "d", "m", t) for t in times], "site string, device string, metric string, time timestamp")
    found = gaps(df, ["site", "device", "metric"], 3600).collect()
    assert [(r.gap_start, r.gap_end, r.gap_seconds) for r in found] == [(times[1], times[2], 3600)]
    split = sorted(sessions(df, ["device"], 1800).collect(), key=lambda r: r.session_start)
    assert [(r.session_start, r.session_end, r.row_count) for r in split] == [
        (times[0], times[0], 1),
        (times[1], times[1], 1),
        (times[2], times[3], 2),
        (times[4], times[4], 1),
    ]


def test_rolling_windows_are_not_summed_anew_for_each_reading(spark):
    # Values made up for the test: series a varies around midnight, series b repeats one value until it jumps.
    start = dt.datetime(2025, 1, 1, 18, tzinfo=UTC)
    values = {"a": [1.0, 2.0] * 6 + [9.0], "b": [0.1] * 12 + [5.0]}
    rows = [(start + dt.timedelta(hours=i), "s", d, "co2", None, v, "f") for d, vs in values.items() for i, v in enumerate(vs)]
    found = rolling_outliers(spark.createDataFrame(rows, SCHEMA))
    [(device, mean, std, n)] = found.select("device", "window_mean", "window_std", "window_count").collect()
    assert (device, n) == ("a", 12) and math.isclose(mean, 1.5) and math.isclose(std, math.sqrt(3 / 11))
    # A frame that moves at both ends is summed anew for every row.
    frames = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", found._jdf.queryExecution().optimizedPlan().toString())
    assert frames and set(frames) == {"unboundedpreceding$()"}


def test_hours_are_grouped_after_the_shuffle_only(spark, odd_readings, tmp_path):
    odd_readings.write.parquet(f"{tmp_path}/readings.parquet")
    hours = hourly_series_stats(spark, str(tmp_path))
    counts = {(r["hour"].day, r["device"]): r["value_count"] for r in hours.collect()}
    assert counts == {(1, "dev-1"): 2, (2, "dev-1"): 1, (3, "dev-1"): 0, (5, "dev-2"): 1, (5, "dev-3"): 0}
    plan = hours._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan and "Aggregate" not in plan.split("Exchange", 1)[1]
