"""Sensor telemetry analytics on Spark DataFrames.

Readings are long-format measurements ``(time, site, device, metric, unit, value)``.
The library filters them, normalises metric names, summarises each series, merges
stored summaries, ranks series and finds outlier readings.  Every operator takes and
returns a DataFrame, so they chain with ``DataFrame.transform`` and leave planning to
Catalyst.
"""

from sensorium.functions.normalize import DEFAULT_ALIASES, normalize_metrics
from sensorium.functions.stats import SERIES_KEYS, SUMMARY_COLUMNS

__all__ = ["DEFAULT_ALIASES", "SERIES_KEYS", "SUMMARY_COLUMNS", "normalize_metrics"]
