"""Stored report requests: optional filters evaluated for many requests in one scan.

A request names optional site, device and raw metric values and optional inclusive
time bounds as text.  Rather than scanning the readings once per request, the
readings are joined with the request table on the values that a request names: each
reading meets the requests it passes, so one scan serves them all and the per-request
results come from ordinary grouped aggregation keyed by ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.columns import blank_to_null
from sensorium.functions.timebounds import parse_bound_column
from sensorium.operators.materialize import sized_for_join

FILTERED = ("site", "device", "metric")


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with filter values (NULL for no filter) and parsed bounds.

    ``bad_bound`` marks a non-empty bound that does not parse; such a request matches
    no reading.
    """
    start_text, end_text = blank_to_null(F.col("time_start")), blank_to_null(F.col("time_end"))
    start, end = parse_bound_column(start_text), parse_bound_column(end_text)
    return requests.select(
        "request_id",
        blank_to_null(F.col("site")).alias("req_site"),
        blank_to_null(F.col("device")).alias("req_device"),
        blank_to_null(F.col("metric")).alias("req_metric"),
        start.alias("req_start"),
        end.alias("req_end"),
        ((start_text.isNotNull() & start.isNull()) | (end_text.isNotNull() & end.isNull())).alias("bad_bound"),
        *[c for c in ("output_prefix",) if c in requests.columns],
    )


def readings_per_request(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Each reading once for every request it passes, tagged with ``request_id``.

    ``requests`` must come from :func:`parsed_requests`.  Filtering happens on raw
    metric names, before any normalisation.

    Requests differ in which of the three values they name, in at most eight ways.  Each
    reading looks up its values once for every such way in use, so the work does not grow
    with the number of requests that it fails.
    """
    runnable = requests.where(~F.col("bad_bound"))
    named = F.concat(*[F.when(F.col(f"req_{c}").isNull(), "-").otherwise("x") for c in FILTERED])
    asked = sized_for_join(runnable.select("request_id", "req_start", "req_end", named.alias("req_named"), *[f"req_{c}" for c in FILTERED]))
    ways = [F.lit(r[0]) for r in asked.select("req_named").distinct().collect()]
    tried = readings.withColumn("__named", F.explode(F.array(*ways).cast("array<string>")))
    match = F.col("__named") == F.col("req_named")
    for i, c in enumerate(FILTERED, 1):
        value = F.when(F.substring("__named", i, 1) == "x", tried[c])
        match &= value.eqNullSafe(F.col(f"req_{c}"))
    match &= F.col("req_start").isNull() | (tried["time"] >= F.col("req_start"))
    match &= F.col("req_end").isNull() | (tried["time"] <= F.col("req_end"))
    return tried.join(asked, match).select("request_id", *readings.columns)
