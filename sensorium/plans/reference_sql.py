"""Reference SQL (DuckDB dialect) stating what core jobs return, used by the tests.

Each statement reads the tables as views named after them (``readings``,
``day_summaries``).  They state results in the plainest way, one aggregate or join
per step, so a test can compare the distributed jobs with them.
"""

# Readings with metric aliases replaced and NaN values turned into NULL.
NORMALIZED_READINGS = """
    SELECT time, site, device,
           CASE metric WHEN 'temp' THEN 'temperature' WHEN 'hum' THEN 'humidity'
                       WHEN 'press' THEN 'pressure' ELSE metric END AS metric,
           unit,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           source_file
    FROM readings
"""

_STATS = """
    count(value) AS value_count, avg(value) AS value_mean, min(value) AS value_min,
    max(value) AS value_max, stddev_samp(value) AS value_std,
    coalesce(sum(value * value), 0.0) AS value_sum_sq
"""

SERIES_SUMMARY_SQL = f"""
WITH r AS ({NORMALIZED_READINGS})
SELECT site, device, metric, {_STATS}
FROM r WHERE site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL
GROUP BY site, device, metric
"""

RAW_SERIES_SUMMARY_SQL = f"""
WITH r AS (SELECT site, device, metric, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM readings)
SELECT site, device, metric, {_STATS}
FROM r WHERE site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL
GROUP BY site, device, metric
"""

TOP10_AVG_SQL = f"""
SELECT * FROM ({SERIES_SUMMARY_SQL}) s
ORDER BY value_mean DESC NULLS LAST, site, device, metric LIMIT 10
"""

TOP10_STD_SQL = f"""
SELECT * FROM ({SERIES_SUMMARY_SQL}) s
ORDER BY value_std DESC NULLS LAST, site, device, metric LIMIT 10
"""

SENSOR_SUMMARY_SQL = f"""
WITH r AS ({NORMALIZED_READINGS.replace("FROM readings", '''FROM readings
    WHERE site = 'site_00'
      AND time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND time <= TIMESTAMPTZ '2025-12-31 00:00:00+00' ''')})
SELECT site, device, metric, {_STATS}
FROM r WHERE site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL
GROUP BY site, device, metric
ORDER BY site, device, metric
"""

SITE_METRIC_SUMMARY_SQL = f"""
WITH r AS ({NORMALIZED_READINGS})
SELECT site, metric, {_STATS}
FROM r WHERE site IS NOT NULL AND metric IS NOT NULL
GROUP BY site, metric
"""

OUTLIERS_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
k AS (SELECT * FROM r WHERE site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL),
s AS (SELECT site, device, metric, avg(value) AS m, stddev_samp(value) AS sd,
             min(value) AS lo, max(value) AS hi
      FROM k GROUP BY site, device, metric)
SELECT k.time, k.site, k.device, k.metric, k.value, k.unit
FROM k JOIN s USING (site, device, metric)
WHERE k.value IS NOT NULL AND s.lo < s.hi AND abs(k.value - s.m) > 3 * s.sd
"""

OUTLIER_COUNT_SQL = f"SELECT count(*) AS outlier_count FROM ({OUTLIERS_SQL}) o"

# Merged stored summaries: the mean weighted by the counts of parts that have a mean,
# and the pooled sum of squared deviations around it.
MERGED_DAY_SUMMARIES_SQL = """
WITH p AS (SELECT *, CASE WHEN value_mean IS NOT NULL THEN value_count ELSE 0 END AS w FROM day_summaries),
d AS (SELECT *, sum(CASE WHEN w > 0 THEN w * value_mean END) OVER (PARTITION BY site, device, metric)
                / nullif(sum(w) OVER (PARTITION BY site, device, metric), 0) AS mm
      FROM p)
SELECT site, device, metric,
       sum(value_count) AS value_count,
       CASE WHEN sum(w) > 0 THEN any_value(mm) END AS value_mean,
       min(value_min) AS value_min, max(value_max) AS value_max,
       CASE WHEN sum(w) > 1 THEN sqrt(greatest(sum(CASE WHEN w > 0 THEN
            coalesce((w - 1) * value_std * value_std, 0)
            + w * (value_mean - mm) * (value_mean - mm) END), 0) / (sum(w) - 1)) END
         AS value_std,
       sum(value_sum_sq) AS value_sum_sq
FROM d GROUP BY site, device, metric
"""

SILENT_SERIES_SQL = f"""
WITH r AS ({NORMALIZED_READINGS})
SELECT site, device, metric, count(*) AS row_count
FROM r WHERE site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL
GROUP BY site, device, metric HAVING count(value) = 0
"""

CONSTANT_SERIES_SQL = f"""
SELECT site, device, metric, value_count, value_min FROM ({SERIES_SUMMARY_SQL}) s
WHERE value_count >= 2 AND value_min = value_max
"""

OUTLIER_COUNTS_BY_SERIES_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
k AS (SELECT * FROM r WHERE site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL),
s AS (SELECT site, device, metric, avg(value) AS m, stddev_samp(value) AS sd,
             min(value) AS lo, max(value) AS hi
      FROM k GROUP BY site, device, metric)
SELECT k.site, k.device, k.metric, count(k.value) AS value_count,
       count(*) FILTER (WHERE k.value IS NOT NULL AND s.lo < s.hi AND abs(k.value - s.m) > 3 * s.sd)
         AS outlier_count
FROM k JOIN s USING (site, device, metric)
GROUP BY k.site, k.device, k.metric
"""

OUTLIERS_BY_FILE_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
k AS (SELECT * FROM r WHERE site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL),
s AS (SELECT site, device, metric, avg(value) AS m, stddev_samp(value) AS sd,
             min(value) AS lo, max(value) AS hi
      FROM k GROUP BY site, device, metric)
SELECT k.source_file, count(*) AS row_count,
       count(*) FILTER (WHERE k.value IS NOT NULL AND s.lo < s.hi AND abs(k.value - s.m) > 3 * s.sd)
         AS outlier_count
FROM k JOIN s USING (site, device, metric)
GROUP BY k.source_file
"""

FILTER_EQUALS_SQL = "SELECT * FROM readings WHERE site = 'site_00' AND metric = 'temp'"

FILTER_TIME_RANGE_SQL = """
SELECT * FROM readings
WHERE time >= TIMESTAMPTZ '2025-01-02 00:00:00+00' AND time <= TIMESTAMPTZ '2025-12-31 00:00:00+00'
"""

FILTER_COMPARE_SQL = "SELECT * FROM readings WHERE value > 5.0 AND NOT isnan(value)"

DEVICE_SITE_MOVES_SQL = """
WITH p AS (SELECT device, site, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time
           FROM readings WHERE device IS NOT NULL AND site IS NOT NULL GROUP BY device, site)
SELECT *, count(*) OVER (PARTITION BY device) AS site_count FROM p
QUALIFY count(*) OVER (PARTITION BY device) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT *, CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_day,
       CAST(CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
            - CAST(timezone('UTC', time) AS DATE) AS INTEGER) AS lateness_days
FROM readings
WHERE time IS NOT NULL
  AND CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
      - CAST(timezone('UTC', time) AS DATE) >= 2
"""

SERIES_ACTIVITY_SQL = f"""
WITH r AS ({NORMALIZED_READINGS})
SELECT site, device, metric, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT CAST(timezone('UTC', time) AS DATE)) AS active_days, count(*) AS row_count
FROM r WHERE site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL
GROUP BY site, device, metric
"""

DEDUPE_READINGS_SQL = """
SELECT time, site, device, metric, unit, value, min(source_file) AS source_file
FROM readings GROUP BY time, site, device, metric, unit, value
"""

# Each usable reading against the other readings of its series in the previous 24 hours
# (readings at exactly the same instant excluded).
ROLLING_OUTLIERS_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
k AS (SELECT * FROM r WHERE time IS NOT NULL AND site IS NOT NULL AND device IS NOT NULL
        AND metric IS NOT NULL AND value IS NOT NULL),
w AS (SELECT time, site, device, metric, value, unit,
        avg(value) OVER win AS window_mean, stddev_samp(value) OVER win AS window_std,
        count(value) OVER win AS window_count
      FROM k
      WINDOW win AS (PARTITION BY site, device, metric ORDER BY time
                     RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT * FROM w
WHERE window_count >= 10 AND window_std > 0 AND abs(value - window_mean) > 3 * window_std
"""

_KEYED = "site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL"

METRIC_SUMMARY_SQL = f"""
WITH r AS ({NORMALIZED_READINGS})
SELECT metric, {_STATS} FROM r WHERE metric IS NOT NULL GROUP BY metric
"""

UNIT_SUMMARY_SQL = f"""
WITH r AS ({NORMALIZED_READINGS})
SELECT site, device, metric, unit, {_STATS} FROM r WHERE {_KEYED} AND unit IS NOT NULL
GROUP BY site, device, metric, unit
"""

HOURLY_SERIES_STATS_SQL = f"""
WITH r AS ({NORMALIZED_READINGS})
SELECT date_trunc('hour', time) AS hour, site, device, metric, {_STATS}
FROM r WHERE time IS NOT NULL AND {_KEYED} GROUP BY ALL
"""

DAILY_SUMMARIES_SQL = f"""
WITH r AS ({NORMALIZED_READINGS})
SELECT CAST(time AS DATE) AS day, site, device, metric, {_STATS}
FROM r WHERE time IS NOT NULL AND {_KEYED} GROUP BY ALL
"""

FILE_SUMMARIES_SQL = f"""
WITH r AS ({NORMALIZED_READINGS})
SELECT source_file, site, device, metric, {_STATS} FROM r WHERE {_KEYED} GROUP BY ALL
"""

# Raw readings with metric aliases replaced, values untouched.
NORMALIZE_METRICS_SQL = """
SELECT time, site, device,
       CASE metric WHEN 'temp' THEN 'temperature' WHEN 'hum' THEN 'humidity'
                   WHEN 'press' THEN 'pressure' ELSE metric END AS metric,
       unit, value, source_file
FROM readings
"""

PARTITIONED_READINGS_SQL = f"""
SELECT *, CAST(time AS DATE) AS day FROM ({NORMALIZE_METRICS_SQL}) n WHERE time IS NOT NULL
"""

# The readings as a CSV round trip returns them: NaN comes back as missing.
WRITE_CSV_SQL = """
SELECT time, site, device, metric, unit, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source_file
FROM readings
"""

_TOKENS = """('', 'NA', 'N/A', 'n/a', '<NA>', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan',
              '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""


def _field(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


PARSE_TIME_SQL = f"""
SELECT line_id, try_strptime({_field('time')}, '%Y-%m-%d %H:%M:%S %z UTC') AS time FROM reading_lines
"""

INGEST_LINES_SQL = f"""
WITH f AS (
  SELECT line_id, source_file, {_field('time')} AS t, {_field('site')} AS site, {_field('device')} AS device,
         {_field('metric')} AS metric, {_field('unit')} AS unit, {_field('value')} AS v
  FROM reading_lines),
p AS (SELECT *, try_strptime(t, '%Y-%m-%d %H:%M:%S %z UTC') AS time, try_cast(v AS DOUBLE) AS value FROM f),
c AS (SELECT *, CASE WHEN v IS NOT NULL AND value IS NULL THEN 'bad_value'
                     WHEN t IS NOT NULL AND time IS NULL THEN 'bad_time'
                     WHEN t IS NULL THEN 'missing_time'
                     WHEN site IS NULL OR device IS NULL OR metric IS NULL THEN 'missing_key' END AS reason
      FROM p)
SELECT line_id, reason IS NULL AS accepted, reason, time, site, device, metric, unit, value, source_file FROM c
"""

# Collectors' files hold numbers and times that DuckDB's own casts would read differently.
_COLLECTOR_FIELDS = INGEST_LINES_SQL.replace("FROM reading_lines", "FROM collector_lines").replace(
    "try_strptime(t, '%Y-%m-%d %H:%M:%S %z UTC')",
    r"""CASE WHEN regexp_full_match(t, '\d{4}(-\d{1,2}){2} \d{1,2}(:\d{1,2}){2} [+-]\d{2}:?\d{2} UTC')
         THEN try_strptime(t, '%Y-%m-%d %H:%M:%S %z UTC') END""",
).replace(
    "try_cast(v AS DOUBLE)",
    r"""CASE WHEN regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(try_cast(trim(v) AS DOUBLE))
         THEN try_cast(trim(v) AS DOUBLE) END""",
)
LOAD_COLLECTOR_FILES_SQL = _COLLECTOR_FIELDS

FILE_ADMISSION_SQL = f"""
{_COLLECTOR_FIELDS[: _COLLECTOR_FIELDS.rindex("SELECT line_id")]}
SELECT source_file, count(*) AS line_count, count(*) FILTER (v IS NOT NULL AND value IS NULL) AS bad_values,
       count(*) FILTER (t IS NOT NULL AND time IS NULL) AS bad_times,
       count(*) FILTER ((v IS NOT NULL AND value IS NULL) OR (t IS NOT NULL AND time IS NULL)) = 0 AS admitted
FROM p GROUP BY source_file
"""

SCAN_CSV_SQL = """
SELECT time, site, device, metric, unit, value FROM ({ingest}) i
""".format(ingest=INGEST_LINES_SQL)

# Per key the row from the latest file, then the greatest value (NULL lowest, NaN
# highest), then the greatest unit (NULL lowest).
READING_UPSERT_SQL = """
SELECT time, site, device, metric, unit, value, source_file FROM readings
WHERE time IS NOT NULL AND site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, device, metric, time
                           ORDER BY source_file DESC, value DESC NULLS LAST, unit DESC NULLS LAST) = 1
"""

STREAM_QUALITY_COUNTS_SQL = """
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (WHERE time IS NULL OR site IS NULL OR device IS NULL OR metric IS NULL) AS missing_key,
       count(*) FILTER (WHERE NOT (time IS NULL OR site IS NULL OR device IS NULL OR metric IS NULL)
                          AND (value IS NULL OR isnan(value))) AS missing_value,
       count(*) FILTER (WHERE NOT (time IS NULL OR site IS NULL OR device IS NULL OR metric IS NULL)
                          AND NOT (value IS NULL OR isnan(value))) AS usable
FROM readings GROUP BY source_file
"""

STREAM_DEVICE_LAST_SEEN_SQL = """
SELECT device, min(time) AS first_time, max(time) AS last_time, count(*) AS row_count,
       count(DISTINCT site) AS site_count
FROM readings WHERE device IS NOT NULL GROUP BY device
"""

_BASELINE = MERGED_DAY_SUMMARIES_SQL

OUTLIERS_VS_ARCHIVE_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
b AS ({_BASELINE})
SELECT r.time, r.site, r.device, r.metric, r.value, r.unit, b.value_mean, b.value_std
FROM r JOIN b USING (site, device, metric)
WHERE r.value IS NOT NULL AND b.value_min < b.value_max AND b.value_std IS NOT NULL
  AND abs(r.value - b.value_mean) > 3 * b.value_std
"""

STREAM_OUTLIER_COUNTS_SQL = f"""
SELECT CAST(time AS DATE) AS day, metric, count(*) AS outlier_count
FROM ({OUTLIERS_VS_ARCHIVE_SQL}) o WHERE time IS NOT NULL GROUP BY ALL
"""

# Report requests with filter values (NULL for none) and parsed bounds.
_REQUESTS = """
SELECT request_id, output_prefix, nullif(site, '') AS req_site, nullif(device, '') AS req_device,
       nullif(metric, '') AS req_metric, nullif(trim(time_start), '') AS s_text, nullif(trim(time_end), '') AS e_text,
       coalesce(try_strptime(s_text, '%Y-%m-%d %H:%M:%S %z UTC'), try_strptime(s_text, '%Y-%m-%dT%H:%M:%S%z'),
                try_strptime(s_text || ' +0000', '%Y-%m-%d %H:%M:%S %z'),
                try_strptime(s_text || ' 00:00:00 +0000', '%Y-%m-%d %H:%M:%S %z')) AS req_start,
       coalesce(try_strptime(e_text, '%Y-%m-%d %H:%M:%S %z UTC'), try_strptime(e_text, '%Y-%m-%dT%H:%M:%S%z'),
                try_strptime(e_text || ' +0000', '%Y-%m-%d %H:%M:%S %z'),
                try_strptime(e_text || ' 00:00:00 +0000', '%Y-%m-%d %H:%M:%S %z')) AS req_end
FROM report_requests
"""

_MATCHED = f"""
SELECT q.request_id, r.* FROM readings r JOIN ({_REQUESTS}) q
  ON (q.req_site IS NULL OR r.site = q.req_site) AND (q.req_device IS NULL OR r.device = q.req_device)
 AND (q.req_metric IS NULL OR r.metric = q.req_metric)
 AND (q.s_text IS NULL OR r.time >= q.req_start) AND (q.e_text IS NULL OR r.time <= q.req_end)
 AND NOT (q.s_text IS NOT NULL AND q.req_start IS NULL) AND NOT (q.e_text IS NOT NULL AND q.req_end IS NULL)
"""

_MATCHED_NORMALIZED = f"""
SELECT request_id, time, site, device,
       CASE metric WHEN 'temp' THEN 'temperature' WHEN 'hum' THEN 'humidity'
                   WHEN 'press' THEN 'pressure' ELSE metric END AS metric,
       unit, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM ({_MATCHED}) m WHERE site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL
"""

REQUEST_SUMMARIES_SQL = f"""
SELECT request_id, site, device, metric, {_STATS} FROM ({_MATCHED_NORMALIZED}) m GROUP BY ALL
"""

REQUEST_TOP10_AVG_SQL = f"""
SELECT * FROM ({REQUEST_SUMMARIES_SQL}) s
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY value_mean DESC NULLS LAST, site, device, metric) <= 10
"""

REQUEST_OUTLIER_COUNTS_SQL = f"""
WITH m AS ({_MATCHED_NORMALIZED}),
s AS (SELECT request_id, site, device, metric, avg(value) AS mu, stddev_samp(value) AS sd,
             min(value) AS lo, max(value) AS hi FROM m GROUP BY ALL),
o AS (SELECT m.request_id, count(*) AS n FROM m JOIN s USING (request_id, site, device, metric)
      WHERE m.value IS NOT NULL AND s.lo < s.hi AND abs(m.value - s.mu) > 3 * s.sd GROUP BY ALL)
SELECT q.request_id, coalesce(o.n, 0) AS outlier_count FROM report_requests q LEFT JOIN o USING (request_id)
"""

REQUEST_VALIDATION_SQL = f"""
WITH q AS ({_REQUESTS}),
n AS (SELECT request_id, count(*) AS n FROM ({_MATCHED}) m GROUP BY ALL),
c AS (SELECT q.*, CASE WHEN (s_text IS NOT NULL AND req_start IS NULL) OR (e_text IS NOT NULL AND req_end IS NULL)
                         THEN 'bad_bound'
                       WHEN req_start > req_end THEN 'start_after_end'
                       WHEN coalesce(n.n, 0) = 0 THEN 'no_rows' END AS reason
      FROM q LEFT JOIN n USING (request_id))
SELECT request_id, req_start AS start_time, req_end AS end_time, reason IS NULL AS valid, reason FROM c
"""


def _merged_parts(parts: str, keys: str) -> str:
    """Merge summary rows of disjoint readings per ``keys``: counts and sums of squares add,
    the mean is weighted by the counts of parts that have one, and the deviation pools each
    part's spread with the spread of its mean around the merged mean."""
    return f"""
WITH p AS (SELECT *, CASE WHEN value_mean IS NOT NULL THEN value_count ELSE 0 END AS w FROM {parts}),
d AS (SELECT *, sum(CASE WHEN w > 0 THEN w * value_mean END) OVER (PARTITION BY {keys})
                / nullif(sum(w) OVER (PARTITION BY {keys}), 0) AS mm
      FROM p)
SELECT {keys},
       sum(value_count) AS value_count,
       CASE WHEN sum(w) > 0 THEN any_value(mm) END AS value_mean,
       min(value_min) AS value_min, max(value_max) AS value_max,
       CASE WHEN sum(w) > 1 THEN sqrt(greatest(sum(CASE WHEN w > 0 THEN
            coalesce((w - 1) * value_std * value_std, 0)
            + w * (value_mean - mm) * (value_mean - mm) END), 0) / (sum(w) - 1)) END
         AS value_std,
       sum(value_sum_sq) AS value_sum_sq
FROM d GROUP BY {keys}
"""


_SUMMARY_COLUMNS = "site, device, metric, value_count, value_mean, value_min, value_max, value_std, value_sum_sq"

ARCHIVE_METRIC_TOTALS_SQL = _merged_parts("day_summaries", "metric")

SUMMARY_WITH_ARCHIVE_SQL = _merged_parts(
    f"""(SELECT {_SUMMARY_COLUMNS} FROM ({SERIES_SUMMARY_SQL}) cur
         UNION ALL SELECT {_SUMMARY_COLUMNS} FROM day_summaries) AS parts""",
    "site, device, metric",
)

YEAR_OVER_YEAR_MEANS_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
a AS (SELECT site, device, metric, sum(value_count) AS n,
             sum(CASE WHEN value_mean IS NOT NULL THEN value_count * value_mean END)
               / nullif(sum(CASE WHEN value_mean IS NOT NULL THEN value_count ELSE 0 END), 0) AS m
      FROM day_summaries WHERE day >= DATE '2024-01-01' AND day < DATE '2025-01-01'
      GROUP BY site, device, metric),
c AS (SELECT site, device, metric, count(value) AS n, avg(value) AS m
      FROM r WHERE {_KEYED}
        AND time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND time < TIMESTAMPTZ '2026-01-01 00:00:00+00'
      GROUP BY site, device, metric)
SELECT coalesce(a.site, c.site) AS site, coalesce(a.device, c.device) AS device,
       coalesce(a.metric, c.metric) AS metric,
       coalesce(a.n, 0) AS count_2024, CASE WHEN a.n > 0 THEN a.m END AS mean_2024,
       coalesce(c.n, 0) AS count_2025, CASE WHEN c.n > 0 THEN c.m END AS mean_2025,
       (CASE WHEN c.n > 0 THEN c.m END) - (CASE WHEN a.n > 0 THEN a.m END) AS mean_change
FROM a FULL OUTER JOIN c ON a.site = c.site AND a.device = c.device AND a.metric = c.metric
"""

TOP10_AVG_PER_SITE_SQL = f"""
SELECT site, rank, device, metric, value_count, value_mean FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY value_mean DESC NULLS LAST, device, metric)
                 AS INTEGER) AS rank
  FROM ({SERIES_SUMMARY_SQL}) s) t
WHERE rank <= 10
"""

ATTACH_STATS_SQL = f"""
WITH r AS ({NORMALIZED_READINGS})
SELECT time, site, device, metric, unit, value,
       avg(value) OVER w AS value_mean, stddev_samp(value) OVER w AS value_std
FROM r WHERE {_KEYED}
WINDOW w AS (PARTITION BY site, device, metric)
"""

SUMMARY_ROLLUP_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
k AS (SELECT * FROM r WHERE {_KEYED})
SELECT 1 AS level, NULL AS site, NULL AS device, metric, {_STATS} FROM k GROUP BY metric
UNION ALL
SELECT 2 AS level, site, NULL AS device, metric, {_STATS} FROM k GROUP BY metric, site
UNION ALL
SELECT 3 AS level, site, device, metric, {_STATS} FROM k GROUP BY metric, site, device
"""

TOP_OUTLIERS_BY_DEVIATION_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
k AS (SELECT * FROM r WHERE {_KEYED}),
s AS (SELECT site, device, metric, avg(value) AS m, stddev_samp(value) AS sd,
             min(value) AS lo, max(value) AS hi
      FROM k GROUP BY site, device, metric),
o AS (SELECT k.time, k.site, k.device, k.metric, k.value, k.unit, abs(k.value - s.m) / s.sd AS z
      FROM k JOIN s USING (site, device, metric)
      WHERE k.value IS NOT NULL AND s.lo < s.hi AND abs(k.value - s.m) > 3 * s.sd)
SELECT CAST(row_number() OVER (ORDER BY z DESC, time, site, device, metric, value) AS INTEGER) AS rank,
       time, site, device, metric, value, unit, z
FROM o ORDER BY rank LIMIT 100
"""

METRIC_SPELLINGS_SQL = """
SELECT r.metric, count(*) AS row_count, coalesce(any_value(a.canonical), r.metric) AS canonical,
       coalesce(any_value(a.canonical), r.metric) <> r.metric AS renamed
FROM readings r LEFT JOIN metric_aliases a ON r.metric = a.alias
WHERE r.metric IS NOT NULL GROUP BY r.metric
"""

CANONICAL_METRIC_FILTER_SQL = """
SELECT time, site, device, 'temperature' AS metric, unit, value, source_file
FROM readings WHERE metric IN ('temp', 'temperature')
"""

SERIES_GAPS_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
t AS (SELECT DISTINCT site, device, metric, time FROM r WHERE time IS NOT NULL AND {_KEYED}),
l AS (SELECT *, lag(time) OVER (PARTITION BY site, device, metric ORDER BY time) AS prev FROM t)
SELECT site, device, metric, prev AS gap_start, time AS gap_end,
       CAST((epoch_us(time) - epoch_us(prev)) // 1000000 AS BIGINT) AS gap_seconds
FROM l WHERE prev IS NOT NULL AND epoch_us(time) - epoch_us(prev) > 3600000000
"""

DEVICE_SESSIONS_SQL = """
WITH t AS (SELECT device, time FROM readings WHERE device IS NOT NULL AND time IS NOT NULL),
l AS (SELECT *, lag(time) OVER (PARTITION BY device ORDER BY time) AS prev FROM t),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY device ORDER BY time) AS session
      FROM l)
SELECT device, min(time) AS session_start, max(time) AS session_end, count(*) AS row_count
FROM s GROUP BY device, session
"""

STUCK_RUNS_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
k AS (SELECT site, device, metric, time, value FROM r WHERE time IS NOT NULL AND {_KEYED} AND value IS NOT NULL),
l AS (SELECT *, lag(value) OVER (PARTITION BY site, device, metric ORDER BY time, value) AS prev FROM k),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> value THEN 1 ELSE 0 END)
                  OVER (PARTITION BY site, device, metric ORDER BY time, value) AS run
      FROM l)
SELECT site, device, metric, min(time) AS run_start, max(time) AS run_end, count(*) AS run_length,
       any_value(value) AS value
FROM g GROUP BY site, device, metric, run HAVING count(*) >= 10
"""

SERIES_TREND_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
k AS (SELECT site, device, metric, time, value,
             (epoch_us(time) - epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00')) / 86400000000.0 AS x
      FROM r WHERE time IS NOT NULL AND {_KEYED} AND value IS NOT NULL)
SELECT site, device, metric, regr_slope(value, x) AS slope_per_day, regr_intercept(value, x) AS intercept,
       count(*) AS point_count
FROM k GROUP BY site, device, metric HAVING min(time) < max(time)
"""

DATA_QUALITY_PROFILE_SQL = """
SELECT 'time' AS column_name, count(*) AS row_count, count(*) - count(time) AS null_count,
       0 AS nan_count, count(DISTINCT time) AS distinct_count FROM readings
UNION ALL SELECT 'site', count(*), count(*) - count(site), 0, count(DISTINCT site) FROM readings
UNION ALL SELECT 'device', count(*), count(*) - count(device), 0, count(DISTINCT device) FROM readings
UNION ALL SELECT 'metric', count(*), count(*) - count(metric), 0, count(DISTINCT metric) FROM readings
UNION ALL SELECT 'unit', count(*), count(*) - count(unit), 0, count(DISTINCT unit) FROM readings
UNION ALL SELECT 'value', count(*), count(*) - count(value), count(*) FILTER (WHERE isnan(value)),
       count(DISTINCT value) FROM readings
UNION ALL SELECT 'source_file', count(*), count(*) - count(source_file), 0, count(DISTINCT source_file) FROM readings
"""

VALUE_HISTOGRAM_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
k AS (SELECT metric, value FROM r WHERE metric IS NOT NULL AND value IS NOT NULL),
b AS (SELECT metric, min(value) AS lo, max(value) AS hi FROM k GROUP BY metric),
c AS (SELECT k.metric,
             CASE WHEN b.hi = b.lo THEN 0
                  ELSE least(CAST(floor(20 * (k.value - b.lo) / (b.hi - b.lo)) AS INTEGER), 19) END AS bin,
             count(*) AS n
      FROM k JOIN b USING (metric) GROUP BY ALL),
g AS (SELECT b.metric, b.lo, b.hi, CAST(t.i AS INTEGER) AS bin FROM b CROSS JOIN range(20) AS t(i))
SELECT g.metric, g.bin, g.lo + g.bin * (g.hi - g.lo) / 20 AS bin_low,
       g.lo + (g.bin + 1) * (g.hi - g.lo) / 20 AS bin_high, coalesce(c.n, 0) AS row_count
FROM g LEFT JOIN c USING (metric, bin)
"""

METRIC_CORRELATION_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}),
k AS (SELECT * FROM r WHERE time IS NOT NULL AND {_KEYED} AND value IS NOT NULL
        AND metric IN ('temperature', 'humidity')),
h AS (SELECT site, device, date_trunc('hour', time) AS hour,
             avg(value) FILTER (WHERE metric = 'temperature') AS x,
             avg(value) FILTER (WHERE metric = 'humidity') AS y
      FROM k GROUP BY ALL),
p AS (SELECT * FROM h WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT site, count(*) AS pair_count,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM p GROUP BY site
"""


def _compare(column: str, literal: str) -> str:
    """One stored condition on ``column``; missing values meet only ``!=``."""
    return f"""CASE p.op WHEN '==' THEN coalesce({column} = {literal}, false)
                WHEN '!=' THEN {column} IS NULL OR {column} <> {literal}
                WHEN '>' THEN coalesce({column} > {literal}, false)
                WHEN '>=' THEN coalesce({column} >= {literal}, false)
                WHEN '<' THEN coalesce({column} < {literal}, false)
                WHEN '<=' THEN coalesce({column} <= {literal}, false) END"""


_TEXT_COLUMN = """CASE p.column_name WHEN 'site' THEN r.site WHEN 'device' THEN r.device
                      WHEN 'metric' THEN r.metric WHEN 'unit' THEN r.unit
                      WHEN 'source_file' THEN r.source_file END"""

# Per stored set: whether it can run, and for each reading whether it meets every condition.
_PREDICATE_MATCHES = f"""
WITH p AS (SELECT DISTINCT set_id, position, column_name, op, literal, literal_type FROM predicates),
v AS (SELECT set_id,
             bool_and(column_name IN ('time', 'site', 'device', 'metric', 'unit', 'value', 'source_file')
                      AND coalesce(op IN ('==', '!=', '>', '>=', '<', '<='), false)) AS valid
      FROM p GROUP BY set_id),
r AS (SELECT row_number() OVER () AS rid, time, site, device, metric, unit,
             CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source_file, value AS raw_value
      FROM readings),
c AS (SELECT p.set_id, r.rid,
             CASE p.column_name
               WHEN 'time' THEN {_compare("r.time", "strptime(p.literal, '%Y-%m-%d %H:%M:%S %z UTC')")}
               WHEN 'value' THEN {_compare("r.value", "CAST(p.literal AS DOUBLE)")}
               ELSE {_compare(_TEXT_COLUMN, "p.literal")} END AS ok
      FROM p JOIN v USING (set_id) CROSS JOIN r WHERE v.valid),
m AS (SELECT set_id, rid FROM c GROUP BY set_id, rid HAVING bool_and(ok))
"""

PREDICATE_SET_COUNTS_SQL = f"""
{_PREDICATE_MATCHES}
SELECT v.set_id, v.valid, CASE WHEN v.valid THEN count(m.rid) END AS rows_kept
FROM v LEFT JOIN m USING (set_id) GROUP BY v.set_id, v.valid
"""

def filter_set_sql(set_id: int) -> str:
    """The readings rows kept by stored predicate set ``set_id``, values as stored."""
    return f"""
{_PREDICATE_MATCHES}
SELECT r.time, r.site, r.device, r.metric, r.unit, r.raw_value AS value, r.source_file
FROM m JOIN r USING (rid) WHERE m.set_id = {int(set_id)}
"""


FILTER_ALL_SQL = filter_set_sql(1)

# Repeated three-sigma clipping: every step carries all readings with the round that
# removed them (NULL while they remain); statistics use the remaining readings only.
# The recursion ends after the first step that removes nothing.
SIGMA_CLIPPED_OUTLIERS_SQL = f"""
WITH RECURSIVE
base AS (SELECT row_number() OVER () AS rid, time, site, device, metric, value, unit
         FROM ({NORMALIZED_READINGS}) n WHERE {_KEYED} AND value IS NOT NULL),
clip(rid, time, site, device, metric, value, unit, removed, step, changed) AS (
  SELECT rid, time, site, device, metric, value, unit, CAST(NULL AS INTEGER), 0, true FROM base
  UNION ALL
  SELECT rid, time, site, device, metric, value, unit, removed, step, bool_or(removed = step) OVER () FROM (
    SELECT rid, time, site, device, metric, value, unit, step + 1 AS step,
           CASE WHEN removed IS NULL AND lo < hi AND sd IS NOT NULL AND abs(value - m) > 3 * sd THEN step + 1
                ELSE removed END AS removed
    FROM (SELECT *,
                 avg(value) FILTER (WHERE removed IS NULL) OVER w AS m,
                 stddev_samp(value) FILTER (WHERE removed IS NULL) OVER w AS sd,
                 min(value) FILTER (WHERE removed IS NULL) OVER w AS lo,
                 max(value) FILTER (WHERE removed IS NULL) OVER w AS hi
          FROM clip WHERE changed
          WINDOW w AS (PARTITION BY site, device, metric)) x) y
)
SELECT time, site, device, metric, value, unit, removed AS round
FROM clip WHERE step = (SELECT max(step) FROM clip) AND removed IS NOT NULL
"""

COMMON_UNIT_SUMMARY_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}), c AS (
    SELECT site, metric, CASE unit WHEN 'degF' THEN 'Cel' WHEN 'hPa' THEN 'kPa' ELSE unit END AS unit,
           CASE unit WHEN 'degF' THEN (value - 32) * 5 / 9 WHEN 'hPa' THEN value / 10 ELSE value END AS value
    FROM r WHERE site IS NOT NULL AND metric IS NOT NULL AND unit IS NOT NULL
)
SELECT site, metric, unit, {_STATS} FROM c GROUP BY site, metric, unit
"""

# Readings with a value, and the UTC day of their series.
_DAILY_VALUES = f"""
    SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM ({NORMALIZED_READINGS}) n
    WHERE time IS NOT NULL AND site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL AND value IS NOT NULL
"""

LATE_DATA_IMPACT_SQL = f"""
WITH d AS (
    SELECT *, CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) - day >= 2 AS late
    FROM ({_DAILY_VALUES}) v
)
SELECT day, site, device, metric, count(*) FILTER (NOT late) AS prompt_count, avg(value) FILTER (NOT late) AS prompt_mean,
       count(*) AS final_count, avg(value) AS final_mean, avg(value) - avg(value) FILTER (NOT late) AS mean_change
FROM d GROUP BY day, site, device, metric HAVING bool_or(late)
"""

DAILY_GAP_FILLED_SQL = f"""
WITH d AS (
    SELECT site, device, metric, day, count(*) AS n, avg(value) AS m FROM ({_DAILY_VALUES}) v GROUP BY site, device, metric, day
), calendar AS (
    SELECT site, device, metric, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM d GROUP BY site, device, metric
)
SELECT c.day, c.site, c.device, c.metric, CASE WHEN d.day = c.day THEN d.n ELSE 0 END AS value_count, d.m AS value_mean,
       d.day < c.day AS filled
FROM calendar c ASOF JOIN d ON c.site = d.site AND c.device = d.device AND c.metric = d.metric AND c.day >= d.day
"""

DEVICE_HEALTH_SQL = f"""
WITH r AS ({NORMALIZED_READINGS}), sent AS (
    SELECT device, count(*) AS row_count, count(*) - count(value) AS missing_count, max(time) AS last_time
    FROM r WHERE device IS NOT NULL GROUP BY device
), gaps AS (
    SELECT device, epoch(time) - epoch(lag(time) OVER (PARTITION BY device ORDER BY time)) AS gap
    FROM (SELECT DISTINCT device, time FROM r WHERE time IS NOT NULL) t
), stats AS (
    SELECT site, device, metric, {_STATS} FROM r
    WHERE site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL GROUP BY site, device, metric
), far AS (
    SELECT r.device, count(*) AS n FROM r JOIN stats s USING (site, device, metric)
    WHERE value_min < value_max AND abs(value - value_mean) > 3 * value_std GROUP BY r.device
)
SELECT device, row_count, missing_count, last_time,
       (SELECT CAST(max(gap) AS BIGINT) FROM gaps g WHERE g.device = sent.device) AS longest_silence_seconds,
       coalesce((SELECT n FROM far f WHERE f.device = sent.device), 0) AS outlier_count,
       (SELECT count(*) FROM stats s WHERE s.device = sent.device AND value_count > 1 AND value_min = value_max) AS constant_series
FROM sent
"""

# Normalised readings with a time, a series and a value.
_VALUES = f"""
    SELECT time, site, device, metric, unit, value FROM ({NORMALIZED_READINGS})
    WHERE time IS NOT NULL AND site IS NOT NULL AND device IS NOT NULL AND metric IS NOT NULL AND value IS NOT NULL
"""

ASOF_PAIRS_SQL = f"""
WITH v AS ({_VALUES}),
t AS (
    SELECT site, device, time, value, unit FROM v WHERE metric = 'temperature'
    QUALIFY row_number() OVER (PARTITION BY site, device, time ORDER BY value DESC, unit DESC NULLS LAST) = 1
)
SELECT h.time, h.site, h.device, h.value AS humidity, t.time AS temperature_time, t.value AS temperature, t.unit AS temperature_unit
FROM (SELECT * FROM v WHERE metric = 'humidity') h
ASOF LEFT JOIN t ON h.site = t.site AND h.device = t.device AND h.time >= t.time
"""

LEVEL_SHIFTS_SQL = f"""
WITH v AS (SELECT *, value - avg(value) OVER (PARTITION BY site, device, metric) AS off FROM ({_VALUES})),
p AS (SELECT site, device, metric, time, count(*) AS n, sum(off) AS s, sum(value) AS total, sum(off * off) AS q FROM v GROUP BY ALL),
w AS (
    SELECT *, sum(n) OVER b AS n1, sum(s) OVER b AS s1, sum(total) OVER b AS t1,
           sum(n) OVER a AS n_all, sum(s) OVER a AS s_all, sum(total) OVER a AS t_all, sum(q) OVER a AS q_all
    FROM p
    WINDOW a AS (PARTITION BY site, device, metric),
           b AS (PARTITION BY site, device, metric ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
e AS (
    SELECT *, (s1 * s1 / n1 + (s_all - s1) * (s_all - s1) / (n_all - n1) - s_all * s_all / n_all) / q_all AS explained
    FROM w
    WHERE n1 >= 10 AND n_all - n1 >= 10
      AND (site, device, metric) IN (SELECT (site, device, metric) FROM v GROUP BY site, device, metric HAVING min(value) < max(value))
)
SELECT site, device, metric, time AS shift_time, n1 AS count_before, t1 / n1 AS mean_before,
       n_all - n1 AS count_after, (t_all - t1) / (n_all - n1) AS mean_after, explained
FROM (SELECT *, max(explained) OVER (PARTITION BY site, device, metric) AS best FROM e)
WHERE explained >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY site, device, metric ORDER BY time) = 1
"""

TIME_WEIGHTED_MEANS_SQL = f"""
WITH p AS (SELECT site, device, metric, time, avg(value) AS value FROM ({_VALUES}) GROUP BY ALL),
h AS (SELECT *, lead(time) OVER (PARTITION BY site, device, metric ORDER BY time) AS until FROM p),
d AS (SELECT *, unnest(generate_series(date_trunc('day', time), until, INTERVAL 1 DAY)) AS day FROM h WHERE until IS NOT NULL),
s AS (
    SELECT *, epoch(least(until, day + INTERVAL 1 DAY)) - epoch(greatest(time, day)) AS seconds FROM d
)
SELECT day::DATE AS day, site, device, metric, sum(seconds) AS held_seconds, sum(value * seconds) / sum(seconds) AS weighted_mean
FROM s WHERE seconds > 0 GROUP BY ALL
"""

OUTAGE_CAUSES_SQL = """
WITH r AS (SELECT site, device, time FROM readings WHERE site IS NOT NULL AND device IS NOT NULL AND time IS NOT NULL),
t AS (SELECT DISTINCT * FROM r),
n AS (SELECT *, lead(time) OVER (PARTITION BY site, device ORDER BY time) AS until FROM t),
s AS (
    SELECT site, device, time AS silence_start, until AS silence_end FROM n
    WHERE coalesce(until, (SELECT max(time) FROM r)) - time > INTERVAL 86400 SECONDS
)
SELECT s.site, s.device, silence_start, silence_end, count(r.time) AS other_rows
FROM s LEFT JOIN r ON r.site = s.site AND r.device <> s.device AND r.time > silence_start
    AND (silence_end IS NULL OR r.time < silence_end)
GROUP BY ALL
"""

SIMILAR_SERIES_SQL = f"""
WITH d AS (
    SELECT site, device, metric, CAST(timezone('UTC', time) AS DATE) AS day,
           CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS value
    FROM ({_VALUES}) GROUP BY ALL
),
p AS (
    SELECT a.site, a.device, a.metric, b.device AS stand_in, corr(a.value, b.value) AS correlation, count(*) AS shared_days
    FROM d a JOIN d b ON a.site = b.site AND a.metric = b.metric AND a.day = b.day AND a.device <> b.device
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT site, device, metric, stand_in, correlation, shared_days
FROM (SELECT *, max(correlation) OVER (PARTITION BY site, device, metric) AS best FROM p)
WHERE correlation >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY site, device, metric ORDER BY stand_in) = 1
"""

READINGS_RETENTION_SQL = f"""
WITH r AS ({NORMALIZED_READINGS})
SELECT site, device, metric, count(value) FILTER (time < TIMESTAMPTZ '2025-10-01 00:00:00+00') AS archived_count,
       count(value) AS value_count, avg(value) AS value_mean, min(value) AS value_min, max(value) AS value_max,
       stddev_samp(value) AS value_std
FROM r WHERE time IS NOT NULL AND {_KEYED}
GROUP BY site, device, metric
"""

SILENT_DEVICE_ALARMS_SQL = """
WITH f AS (SELECT device, CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS date FROM readings),
n AS (
    SELECT device, date, lead(date) OVER (PARTITION BY device ORDER BY date) AS resumed_date
    FROM (SELECT DISTINCT device, date FROM f WHERE device IS NOT NULL)
)
SELECT device, date AS last_date, resumed_date FROM n
WHERE coalesce(resumed_date, (SELECT max(date) FROM f)) - date > 3
"""
