"""Validation of landed CSV lines into typed readings and quarantined lines.

Every line gets a verdict.  A field equal to a missing-value token is missing; a
value that is neither missing nor a number is ``bad_value``, then a time that is
neither missing nor parseable is ``bad_time``, then a missing time is
``missing_time`` and a missing site, device or metric is ``missing_key``.  Lines
without a reason are accepted.  Checks are column expressions, so validation runs
in the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions.columns import null_if_token, parse_number, parse_reading_time

RAW_FIELDS = ("time", "site", "device", "metric", "unit", "value")
VALIDATED_COLUMNS = (
    "line_id", "accepted", "reason", "time", "site", "device", "metric", "unit", "value", "source_file",
)


def _fields() -> dict[str, Column]:
    return {c: null_if_token(F.col(c)) for c in RAW_FIELDS}


def line_reason() -> Column:
    """Why a line is rejected, or NULL when it is accepted."""
    f = _fields()
    value = parse_number(f["value"])
    time = parse_reading_time(f["time"])
    return (
        F.when(f["value"].isNotNull() & value.isNull(), F.lit("bad_value"))
        .when(f["time"].isNotNull() & time.isNull(), F.lit("bad_time"))
        .when(f["time"].isNull(), F.lit("missing_time"))
        .when(f["site"].isNull() | f["device"].isNull() | f["metric"].isNull(), F.lit("missing_key"))
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``accepted``, ``reason`` and typed fields (NULL where missing or bad)."""
    f = _fields()
    reason = line_reason()
    return lines.select(
        "line_id",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        parse_reading_time(f["time"]).alias("time"),
        f["site"].alias("site"),
        f["device"].alias("device"),
        f["metric"].alias("metric"),
        f["unit"].alias("unit"),
        parse_number(f["value"]).alias("value"),
        "source_file",
    )


def accepted_readings(lines: DataFrame) -> DataFrame:
    """Typed readings of the accepted lines, with their line id."""
    return validate_lines(lines).filter("accepted").drop("accepted", "reason")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with their verbatim fields and reason."""
    raw = lines.select("line_id", "source_file", *RAW_FIELDS)
    return raw.withColumn("reason", line_reason()).filter(F.col("reason").isNotNull())


def revalidate_quarantine(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines in the validated layout (typed fields NULL where bad)."""
    return validate_lines(quarantine.drop("reason"))


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Per file its number of lines, of unreadable values and of unreadable times.

    A file is ``admitted`` when it has neither; missing fields do not count against it.
    """
    f = _fields()
    bad_value = f["value"].isNotNull() & parse_number(f["value"]).isNull()
    bad_time = f["time"].isNotNull() & parse_reading_time(f["time"]).isNull()
    counts = lines.groupBy("source_file").agg(
        F.count("*").alias("line_count"), F.count_if(bad_value).alias("bad_values"), F.count_if(bad_time).alias("bad_times")
    )
    return counts.withColumn("admitted", (F.col("bad_values") == 0) & (F.col("bad_times") == 0))
