"""Jobs over the stored report requests: per-request summaries, rankings, outliers.

All requests are answered from one scan of the readings (see
:mod:`sensorium.operators.requests`); results carry the ``request_id``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.columns import clean_value
from sensorium.functions.normalize import normalize_metrics
from sensorium.functions.stats import SERIES_KEYS, STAT_COLUMNS, SUMMARY_COLUMNS
from sensorium.operators.materialize import checkpointed, sized_for_join
from sensorium.operators.outliers import OUTLIER_COLUMNS, flag_outliers
from sensorium.operators.requests import parsed_requests, readings_per_request
from sensorium.operators.summaries import drop_null_keys, group_stats, top_k_per_group
from sensorium.sources.csv import read_written_csv, write_csv
from sensorium.sources.tables import load_table, output_folder, readings

REQUEST_SERIES = ("request_id", *SERIES_KEYS)
REPORTS = ("aggregated", "top10_avg", "top10_std", "outliers")
REPORT_COLUMNS = (
    "request_id", "report", *SERIES_KEYS, *STAT_COLUMNS, "time", "value", "unit",
)


def requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_requests(load_table(spark, tables_dir, "report_requests"))


def matched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised readings of every request, NULL keys dropped and NaN as missing."""
    matched = readings_per_request(readings(spark, tables_dir), requests_table(spark, tables_dir))
    return drop_null_keys(normalize_metrics(matched)).withColumn("value", clean_value("value"))


def request_summaries_of(matched: DataFrame) -> DataFrame:
    return group_stats(matched, REQUEST_SERIES).select(*REQUEST_SERIES, *STAT_COLUMNS)


def request_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the summary of each normalised series among the readings it keeps."""
    return request_summaries_of(matched_readings(spark, tables_dir))


def request_top(summaries: DataFrame, by: str, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(summaries, ["request_id"], by, k, tie_keys=SERIES_KEYS)
    return ranked.select(*REQUEST_SERIES, *STAT_COLUMNS)


def request_top10_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, its ten series with the highest mean."""
    return request_top(request_summaries(spark, tables_dir), "value_mean")


def request_outliers_of(matched: DataFrame, summaries: DataFrame, k: float = 3.0) -> DataFrame:
    """Readings of each request far from their series' statistics within that request."""
    stats = sized_for_join(
        summaries.select(*REQUEST_SERIES, "value_mean", "value_std", "value_min", "value_max")
    )
    joined = matched.join(stats, list(REQUEST_SERIES))
    return joined.filter(flag_outliers(joined, k)).select("request_id", *OUTLIER_COLUMNS)


def request_outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, how many of its kept readings are outliers (0 included)."""
    matched = matched_readings(spark, tables_dir)
    counts = request_outliers_of(matched, request_summaries_of(matched)).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("outlier_count")
    )
    every = requests_table(spark, tables_dir).select("request_id")
    return every.join(counts, "request_id", "left").select(
        "request_id", F.coalesce("outlier_count", F.lit(0)).cast("long").alias("outlier_count")
    )


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each request can run: bounds parse, start is not after end, rows match."""
    reqs = requests_table(spark, tables_dir)
    matched = readings_per_request(readings(spark, tables_dir), reqs)
    counts = matched.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    checked = reqs.join(counts, "request_id", "left")
    reason = (
        F.when(F.col("bad_bound"), F.lit("bad_bound"))
        .when(F.col("req_start") > F.col("req_end"), F.lit("start_after_end"))
        .when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit("no_rows"))
    )
    return checked.select(
        "request_id",
        F.col("req_start").alias("start_time"),
        F.col("req_end").alias("end_time"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def report_tables(matched: DataFrame) -> dict[str, DataFrame]:
    """The four reports of every request, each keyed by ``request_id``.

    The per-request summary is checkpointed once and feeds the rankings and the
    outlier join, so the readings are scanned once for statistics and once for
    outliers.
    """
    summaries = checkpointed(request_summaries_of(matched))
    return {
        "aggregated": summaries,
        "top10_avg": request_top(summaries, "value_mean"),
        "top10_std": request_top(summaries, "value_std"),
        "outliers": request_outliers_of(matched, summaries),
    }


def write_request_reports(
    spark: SparkSession, reports: dict[str, DataFrame], prefixes: dict[int, str], base: str, threads: int = 8
) -> dict[tuple[int, str], str]:
    """Write ``{base}/{prefix}{report}.csv`` for every request and report, empty ones included.

    Each report is checkpointed once; the per-request writes then only filter that
    small materialised table, and run concurrently as independent Spark jobs.
    """
    stored = {name: checkpointed(df) for name, df in reports.items()}
    targets = {
        (rid, name): f"{base.rstrip('/')}/{prefix}{name}.csv" for rid, prefix in prefixes.items() for name in REPORTS
    }

    def write_one(item):
        (rid, name), path = item
        write_csv(stored[name].filter(F.col("request_id") == F.lit(rid)).drop("request_id"), path)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(write_one, targets.items()))
    return targets


def read_request_reports(spark: SparkSession, targets: dict[tuple[int, str], str]) -> DataFrame:
    """All written reports read back as one table with ``request_id`` and ``report``.

    Reports of one shape are read in a single scan; each row finds its request and
    report by the whole path of the folder its file lies in, spelt as in file URIs.
    """
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    index = spark.createDataFrame(
        [(rid, name, to_path(path).toUri().getRawPath()) for (rid, name), path in targets.items()],
        "request_id long, report string, folder string",
    )
    summary_ddl = ", ".join(
        [f"{k} string" for k in SERIES_KEYS] + ["value_count bigint"] + [f"{c} double" for c in STAT_COLUMNS[1:]]
    )
    outlier_ddl = "time timestamp, site string, device string, metric string, value double, unit string"
    out = None
    for names, ddl in ((REPORTS[:3], summary_ddl), (REPORTS[3:], outlier_ddl)):
        paths = [p for (rid, name), p in targets.items() if name in names]
        if not paths:
            continue
        rows = read_written_csv(spark, paths, ddl).withColumn(
            "folder", F.regexp_extract(F.col("_metadata.file_path"), r"^[^:/]+:(?://[^/]*)?(/.*)/[^/]*$", 1)
        )
        tagged = rows.join(index.filter(F.col("report").isin(*names)), "folder")
        shaped = tagged.select(
            *[F.col(c) if c in tagged.columns else F.lit(None).alias(c) for c in REPORT_COLUMNS]
        )
        out = shaped if out is None else out.unionByName(shaped)
    typed = [
        F.col(c).cast(t).alias(c)
        for c, t in zip(REPORT_COLUMNS, ["bigint", "string", "string", "string", "string", "bigint", "double",
                                         "double", "double", "double", "double", "timestamp", "double", "string"])
    ]
    return out.select(*typed)


def request_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the report job for every stored request and read all reports back."""
    base = output_folder(spark, "request_reports")
    reqs = requests_table(spark, tables_dir)
    prefixes = {r["request_id"]: r["output_prefix"] for r in reqs.select("request_id", "output_prefix").collect()}
    targets = write_request_reports(spark, report_tables(matched_readings(spark, tables_dir)), prefixes, base)
    return read_request_reports(spark, targets)
