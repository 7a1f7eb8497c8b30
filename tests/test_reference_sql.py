"""Jobs against their reference SQL on the test tables."""

from __future__ import annotations

import os

import pytest

from sensorium.plans import filter_jobs
from sensorium.plans import reference_sql as sql
from tests.conftest import norm_value, assert_same_rows, duck, rows_of


def test_every_stored_predicate_set(spark, data_root):
    """Each valid stored set keeps the rows its SQL keeps; each invalid set fails before returning rows."""
    tables = os.path.join(data_root, "odd")
    con = duck(tables)
    verdicts = con.execute(
        "SELECT set_id, valid FROM (" + sql.PREDICATE_SET_COUNTS_SQL + ") s ORDER BY set_id"
    ).fetchall()
    assert any(not ok for _, ok in verdicts)
    for set_id, ok in verdicts:
        if not ok:
            with pytest.raises(ValueError):
                filter_jobs.filter_by_predicate_set(spark, tables, set_id).collect()
            continue
        actual = rows_of(filter_jobs.filter_by_predicate_set(spark, tables, set_id))
        expected = [tuple(norm_value(v) for v in r) for r in con.execute(sql.filter_set_sql(set_id)).fetchall()]
        assert_same_rows(actual, expected)
