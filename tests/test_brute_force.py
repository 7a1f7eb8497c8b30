"""Ordered and iterative jobs against plain pandas loops over the whole table."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from sensorium.plans import outlier_jobs

ALIASES = {"temp": "temperature", "hum": "humidity", "press": "pressure"}
SERIES = ["site", "device", "metric"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    return os.path.join(data_root, request.param)


def _readings(tables: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(tables, "readings.parquet"))
    df["time"] = pd.to_datetime(df["time"], utc=True).dt.tz_localize(None)
    return df


def _normalized(tables: str) -> pd.DataFrame:
    df = _readings(tables)
    df["metric"] = df["metric"].replace(ALIASES)
    return df


def _spark_rows(df, columns) -> list[tuple]:
    out = df.select(*columns).toPandas()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None) if out[c].dt.tz is None else out[c].dt.tz_localize(None)
    return sorted(map(tuple, out.itertuples(index=False)))


def test_sigma_clipping_rounds(spark, scale):
    got = outlier_jobs.sigma_clipped_outliers(spark, scale).toPandas()
    df = _normalized(scale).dropna(subset=[*SERIES, "value"])
    df = df[~np.isnan(df["value"])].copy()
    df["round"] = 0
    rnd = 0
    while True:
        rnd += 1
        rem = df[df["round"] == 0]
        g = rem.groupby(SERIES)["value"]
        m, s, lo, hi = g.transform("mean"), g.transform("std"), g.transform("min"), g.transform("max")
        out = (lo < hi) & s.notna() & ((rem["value"] - m).abs() > 3 * s)
        if not out.any():
            break
        df.loc[rem.index[out.values], "round"] = rnd
    want = df[df["round"] > 0]
    assert len(got) == len(want)
    assert got["round"].value_counts().to_dict() == want["round"].value_counts().to_dict()
