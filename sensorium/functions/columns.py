"""Column-level helpers shared by the operators.

All time bucketing is done on epoch seconds, so results do not depend on the
session time zone: a UTC day or hour is the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the CSV reader treats as a missing value, in any column (the missing-value
# tokens of common CSV writers, plus the empty field).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Text layout of a reading's time, e.g. "2025-01-02 08:00:00 +0800 UTC".  Single
# pattern letters accept padded and unpadded fields; the numeric offset counts and
# "UTC" is literal text.
READING_TIME_PATTERN = "yyyy-M-d H:m:s Z 'UTC'"
# The same as a regular expression, since a single pattern letter takes any number of digits.
READING_TIME_SHAPE = r"^([0-9]{4}(?:-[0-9]{1,2}){2} [0-9]{1,2}(?::[0-9]{1,2}){2} [+-][0-9]{2}):?([0-9]{2} UTC)\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_value(c: str | Column = "value") -> Column:
    """The value with NaN turned into NULL, so aggregates skip it as missing."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_missing_value(c: str | Column = "value") -> Column:
    c = col_of(c)
    return c.isNull() | F.isnan(c)


# Decimal numbers only: a cast alone would also take type suffixes and hexadecimal text.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def null_if_token(c: str | Column) -> Column:
    """NULL when the text is a missing-value token, else the text unchanged."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_reading_time(c: str | Column) -> Column:
    """Instants from reading time text, its offset as +0800 or +08:00; NULL where it does not parse."""
    c = col_of(c)
    plain = F.regexp_replace(c, READING_TIME_SHAPE, "$1$2")
    return F.when(c.rlike(READING_TIME_SHAPE), F.try_to_timestamp(plain, F.lit(READING_TIME_PATTERN)))


def parse_number(c: str | Column) -> Column:
    """Double from number text such as ``21.37``, ``20`` or ``4.6986E+00``; NULL if not a finite number."""
    c = col_of(c)
    number = c.try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def epoch_seconds(c: str | Column = "time") -> Column:
    return F.unix_seconds(col_of(c))


def utc_day(c: str | Column = "time") -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_seconds(c) / 86400).cast("int"))


def utc_hour(c: str | Column = "time") -> Column:
    """The start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(epoch_seconds(c) / 3600) * 3600)


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL or empty text, used for optional filter settings stored in tables."""
    c = col_of(c)
    return F.when(c != "", c)
