"""Filter jobs: fixed filters and stored predicate sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators.filters import COMPARISONS, Condition, comparison, filter_all, typed_literal
from sensorium.operators import filters as ops
from sensorium.sources.tables import load_table, readings

READING_COLUMNS = ("time", "site", "device", "metric", "unit", "value", "source_file")


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of site ``site_00`` spelled ``temp``, before normalisation."""
    return ops.filter_equals(readings(spark, tables_dir), site="site_00", device=None, metric="temp")


def filter_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_time_range(
        readings(spark, tables_dir), time_start="2025-01-02 08:00:00 +0800 UTC", time_end="2025-12-31"
    )


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_compare(readings(spark, tables_dir), "value", ">", 5.0)


def predicate_sets(spark: SparkSession, tables_dir: str) -> dict[int, list[tuple[int, str, str | None, str, str]]]:
    """The stored predicate sets, keyed by set id, each condition in position order.

    Predicate sets are a small configuration table read by the driver to build the
    filter expressions; the readings never leave the executors.
    """
    rows = load_table(spark, tables_dir, "predicates").dropDuplicates(["set_id", "position"]).collect()
    sets: dict[int, list] = {}
    for r in rows:
        sets.setdefault(r["set_id"], []).append((r["position"], r["column_name"], r["op"], r["literal"], r["literal_type"]))
    return {k: sorted(v) for k, v in sets.items()}


def conditions_of(df: DataFrame, rows) -> list[Condition]:
    """Typed conditions of one stored set; raises ``ValueError`` for an invalid set."""
    conds = []
    for _, column, op, literal, literal_type in rows:
        if column not in df.columns:
            raise ValueError(f"unknown column: {column!r}")
        if op not in COMPARISONS:
            raise ValueError(f"unsupported comparison: {op!r}")
        conds.append(Condition(column, typed_literal(literal, literal_type), op))
    return conds


def filter_by_predicate_set(spark: SparkSession, tables_dir: str, set_id: int) -> DataFrame:
    """Readings meeting every stored condition of one set; an invalid set raises before any row."""
    df = readings(spark, tables_dir)
    rows = predicate_sets(spark, tables_dir).get(set_id, [])
    return filter_all(df, conditions_of(df, rows))


def filter_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predicate set 1 applied to the readings."""
    return filter_by_predicate_set(spark, tables_dir, 1)


def predicate_set_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by every stored predicate set, counted in one scan of the readings.

    Each valid set becomes one conditional count in a single aggregation, so the
    readings are read once however many sets there are.  Invalid sets get
    ``valid = false`` and no count.
    """
    df = readings(spark, tables_dir)
    sets = predicate_sets(spark, tables_dir)
    valid: dict[int, F.Column] = {}
    invalid: list[int] = []
    for set_id, rows in sorted(sets.items()):
        try:
            conds = conditions_of(df, rows)
        except ValueError:
            invalid.append(set_id)
            continue
        pred = F.lit(True)
        for c in conds:
            pred = pred & comparison(df, c)
        valid[set_id] = pred
    entries = []
    if valid:
        counts = df.agg(*[F.count(F.when(p, 1)).alias(f"set_{i}") for i, p in valid.items()])
        structs = [
            F.struct(F.lit(i).cast("long").alias("set_id"), F.lit(True).alias("valid"), F.col(f"set_{i}").cast("long").alias("rows_kept"))
            for i in valid
        ]
        entries.append(counts.select(F.explode(F.array(*structs)).alias("s")).select("s.*"))
    if invalid:
        bad = spark.createDataFrame([(i,) for i in invalid], "set_id long").select(
            "set_id", F.lit(False).alias("valid"), F.lit(None).cast("long").alias("rows_kept")
        )
        entries.append(bad)
    if not entries:
        return spark.createDataFrame([], "set_id long, valid boolean, rows_kept long")
    out = entries[0]
    for e in entries[1:]:
        out = out.unionByName(e)
    return out
