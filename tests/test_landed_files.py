"""Large CSV files, the whole report on one, and landed lines that do not fit their header."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pandas as pd
import pytest

from sensorium.plans import reference_sql as sql
from sensorium.plans.history_jobs import period_percentiles, write_day_distributions
from sensorium.sources import csv
from sensorium.sources.tables import output_folder

HEADER = "time,site,device,metric,unit,value"
TIME = "2025-01-02 08:00:00 +0000 UTC"


@pytest.fixture
def small_splits(spark):
    """Files are split every 16 kB, as if they were large."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(scope="module")
def large_file(tmp_path_factory):
    """One file with outliers, missing values and aliases, and its rows as a table."""
    rng, rows = random.Random(2), []
    for i in range(6000):
        value = rng.gauss(20, 1) + 40 * (i % 997 == 0)
        time = dt.datetime(2025, 1, 1) + dt.timedelta(seconds=61 * i)
        rows.append((time, f"site {i % 3}", f"d{i % 7}", rng.choice(["temp", "temperature", "hum"]), "u", None if i % 50 == 0 else value))
    folder = tmp_path_factory.mktemp("large")
    with open(folder / "one.csv", "w") as file:
        file.write(HEADER + "\n")
        file.writelines(f"{t:%Y-%m-%d %H:%M:%S} +0000 UTC,{s},{d},{m},{u},{'NA' if v is None else repr(v)}\n" for t, s, d, m, u, v in rows)
    return str(folder), pd.DataFrame(rows, columns=HEADER.split(",")).assign(source_file="one.csv")


def test_many_tasks_read_one_large_file(spark, small_splits, large_file):
    path, table = large_file
    found = csv.scan_csv(spark, path)
    assert found.rdd.getNumPartitions() > 10 and found.count() == len(table)
    assert csv.scan_csv(spark, path, line_breaks=True).rdd.getNumPartitions() == 1


def test_headers_are_found_in_large_and_small_files(spark, small_splits, tmp_path):
    line = f"s,d,m,u,{TIME},1\n"
    for i in range(5):
        (tmp_path / f"small {i}.csv").write_text("\n \n" * (i % 2) + "site,device,metric,unit,time,value\n" + line)
    (tmp_path / "large.csv").write_text(HEADER + "\n" + f"{TIME},s,d,m,u,2\n" * 3000)
    (tmp_path / "empty.csv").write_text("")
    found = {r["file"].rsplit("/")[-1]: r["header"] for r in csv.file_headers(spark, str(tmp_path)).collect()}
    assert len(found) == 6 and found["large.csv"] == HEADER


@pytest.mark.parametrize("line", [f"{TIME},s,d,m", f"{TIME},s,d,m,u,1,7,8", f'{TIME},"s\nt",d,m,u,1'])
def test_unsplit_reads_take_only_whole_lines(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{TIME},s,d,m,u,1\n{line}\n")
    with pytest.raises(Exception):
        csv.scan_csv(spark, str(tmp_path)).collect()


def test_stored_percentiles_are_close_in_rank(spark):
    rng = random.Random(4)
    values = {("a", "m"): [rng.expovariate(1) for _ in range(30_000)], ("b", "m"): [1.0] * 500 + [2.0] * 3, ("c", "m"): [5.0]}
    rows = [(dt.datetime(2025, 1, 1 + i % 28), *key, v) for key, found in values.items() for i, v in enumerate(found)]
    rows += [(dt.datetime(2025, 2, 1), "a", "m", 7.0), (None, "a", "m", 1.0), (dt.datetime(2025, 1, 1), None, "m", 1.0), (dt.datetime(2025, 3, 1), "a", "m", None)]
    path = output_folder(spark, "sketches")
    write_day_distributions(spark.createDataFrame(rows, "time timestamp, site string, metric string, value double"), path)
    days = spark.read.parquet(path)
    found = {(r["month"].month, r["site"]): r for r in period_percentiles(days, csv.F.trunc("day", "month").alias("month")).collect()}
    assert set(found) == {(1, "a"), (1, "b"), (1, "c"), (2, "a")}
    for (site, _), known in values.items():
        row, known = found[1, site], sorted(known)
        assert row["value_count"] == len(known)
        for name, share in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            ranks = [i for i, v in enumerate(known, 1) if v == row[name]]
            target = -(-share * len(known) // 1)
            assert ranks and min(abs(r - target) for r in (ranks[0], ranks[-1], min(max(target, ranks[0]), ranks[-1]))) <= 1 + 0.01 * len(known)
