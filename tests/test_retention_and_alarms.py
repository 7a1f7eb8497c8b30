"""Stand-ins for sensors, archived readings, and alarms for silent devices."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from sensorium.operators.similarity import closest_series
from sensorium.plans import reference_sql as sql
from sensorium.plans import retention_jobs
from sensorium.sources import store
from sensorium.sources.tables import output_folder
from sensorium.streaming.alarms import silent_device_alarms
from tests.conftest import assert_same_rows, norm_value, rows_of

CUTOFF = dt.date(2025, 3, 1)


def reading(day, device, value, file_date=None, metric="m"):
    time = dt.datetime.combine(day, dt.time(8))
    return (time, "s", device, metric, "u", value, f"ingest/{file_date or day}/node-0001.csv")


def frame(spark, rows):
    columns = "time timestamp, site string, device string, metric string, unit string, value double, source_file string"
    return spark.createDataFrame(rows, columns)


@pytest.mark.parametrize("block", [3, 500])
def test_closest_series_across_blocks(spark, block):
    """Copies tie, a series that is constant on the shared days has no partner, and large values keep their precision."""
    rng = np.random.default_rng(5)
    base, rows = rng.normal(size=80), []
    for i in range(20):
        values = 1e9 * (i % 2) + base * (i % 3 - 1) + rng.normal(size=80)
        rows += [("g", f"d{i:02}", day, float(v)) for day, v in enumerate(values) if rng.random() < 0.8]
    rows += [("g", name, day, float(v)) for name in ("copy b", "copy a", "copy c") for day, v in enumerate(base)]
    rows += [("g", "late", day, 5.0 if day < 80 else float(day)) for day in range(40, 120)]
    rows += [("g", "short", day, float(day)) for day in range(29)] + [("alone", "x", day, float(day)) for day in range(60)]
    table = pd.DataFrame(rows, columns=["site", "device", "day", "value"])
    table["day"] = [dt.date(2025, 1, 1) + dt.timedelta(days=d) for d in table["day"]]
    found = closest_series(spark.createDataFrame(table), ["site"], "device", block=block).collect()
    partners = {r["device"]: r["stand_in"] for r in found}
    assert (partners["copy a"], partners["copy b"], partners["copy c"]) == ("copy b", "copy a", "copy a")
    assert len(found) == 23
    wide = table[table["site"] == "g"].pivot(index="day", columns="device", values="value")
    for row in found:
        related = {}
        for other in wide.columns.drop(row["device"]):
            both = wide[[row["device"], other]].dropna()
            if len(both) >= 30 and both.nunique().min() > 1:
                related[other] = both.corr().iloc[0, 1]
        assert row["correlation"] == pytest.approx(max(related.values()), abs=1e-6)
        assert related[row["stand_in"]] == pytest.approx(max(related.values()), abs=1e-6)


@pytest.fixture
def arrivals():
    """Readings of some months, of which later files also bring old ones."""
    rng, days = random.Random(3), [dt.date(2025, 2, 1) + dt.timedelta(days=d) for d in range(60)]
    early = [reading(d, f"d{i}", rng.gauss(1e6, 1)) for d in days if d < CUTOFF for i in range(3)]
    late = [reading(rng.choice(days), f"d{i}", rng.gauss(1e6, 1), d) for d in days if d >= CUTOFF for i in range(4)]
    return early, late + [reading(days[0], "d0", None, days[-1]), (None, *reading(days[0], "d0", 1.0, days[-1])[1:])]


def expected_summary(rows):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("found", pd.DataFrame(rows, columns=["time", "site", "device", "metric", "unit", "value", "source_file"]))
    con.execute("CREATE TABLE readings AS SELECT * REPLACE (CAST(time AS TIMESTAMPTZ) AS time) FROM found")
    statement = sql.READINGS_RETENTION_SQL.replace("2025-10-01", str(CUTOFF))
    return [tuple(map(norm_value, r)) for r in con.execute(statement).fetchall()]


def test_retention_steps_can_be_repeated(spark, arrivals):
    early, late = arrivals
    base = output_folder(spark, "retention")
    for _ in range(2):
        retention_jobs.load_files(spark, base, frame(spark, early))
    assert_same_rows(rows_of(retention_jobs.all_time_summary(spark, base).drop("archived_count")), [r[:3] + r[4:] for r in expected_summary(early)])
    for _ in range(2):
        retention_jobs.archive(spark, base, CUTOFF)
    assert retention_jobs.stored_readings(spark, base).count() == 0
    for _ in range(2):
        retention_jobs.load_files(spark, base, frame(spark, late))
        assert_same_rows(rows_of(retention_jobs.all_time_summary(spark, base)), expected_summary(early + late))
    assert retention_jobs.stored_readings(spark, base).where(f"day < DATE '{CUTOFF}'").count() == 0


@pytest.mark.parametrize("broken", ["replace_partitions", "record_files"])
def test_interrupted_archiving_is_finished_first(spark, arrivals, monkeypatch, broken):
    """It stops before the readings are deleted or before the step is recorded; nothing counts twice."""
    early, late = arrivals
    base = output_folder(spark, "retention")
    retention_jobs.load_files(spark, base, frame(spark, early))
    original = getattr(store, broken)

    def stop(df, path, *rest):
        if path.endswith("/daily"):
            return original(df, path, *rest)
        raise OSError("interrupted")

    with monkeypatch.context() as patched:
        patched.setattr(store, broken, stop)
        with pytest.raises(OSError):
            retention_jobs.archive(spark, base, CUTOFF)
    assert_same_rows(rows_of(retention_jobs.all_time_summary(spark, base)), expected_summary(early))
    with pytest.raises(RuntimeError):
        retention_jobs.load_files(spark, base, frame(spark, late))
    retention_jobs.archive(spark, base, CUTOFF)
    retention_jobs.load_files(spark, base, frame(spark, late))
    assert_same_rows(rows_of(retention_jobs.all_time_summary(spark, base)), expected_summary(early + late))


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_alarms_are_raised_while_a_device_is_silent(spark, tmp_path, files_per_batch):
    sent = {1: ["a", "b", None], 2: ["a"], 4: ["a", "c"], 5: [None], 6: ["b", "a"], 9: ["a"], 10: [None], 14: ["a"]}
    out = output_folder(spark, "alarms")

    def land(dates):
        for date in dates:
            day = dt.date(2025, 1, date)
            rows = [reading(day, device, None) for device in sent[date] for _ in range(2)]
            path = tmp_path / f"{date:02}.parquet"
            pq.write_table(frame(spark, rows).toArrow(), path)
            os.utime(path, (1_700_000_000 + date,) * 2)
        found = silent_device_alarms(spark, str(tmp_path), out, files_per_batch)
        return {(r["device"], r["last_date"].day, r["resumed_date"] and r["resumed_date"].day) for r in found.collect()}

    assert land([1, 2, 4]) == set()
    assert land([5]) == {("b", 1, None)}
    assert land([6]) == {("b", 1, 6)}
    assert land([9, 10]) == {("b", 1, 6), ("c", 4, None), ("b", 6, None)}
    assert land([14]) == {("b", 1, 6), ("c", 4, None), ("b", 6, None), ("a", 9, 14)}
