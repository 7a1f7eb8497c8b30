"""Shared fixtures: one local Spark session, the table folder and result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("sensorium-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sensorium-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """The smallest scale of the test tables."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def tables_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("readings", "day_summaries", "reading_lines", "report_requests", "predicates", "metric_aliases"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(norm_value(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, abs_tol: float = 1e-6):
    """Compare two row lists as multisets (or in order), floats within a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def sort_key(r):
        return tuple((x is None, "" if x is None else (f"{x:.4f}" if isinstance(x, float) else str(x))) for x in r)

    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        assert all(_close(x, y, abs_tol=abs_tol) for x, y in zip(a, e)), f"{a} != {e}"
