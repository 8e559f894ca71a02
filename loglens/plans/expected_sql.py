"""Expected results of the catalogued-table jobs, as DuckDB SQL, for checking them.

Each constant is a standalone DuckDB query over views named after the
tables (``log_files``, ``access_lines``, ``parsed_log``) and states what the
job of the same name in ``loglens.plans.catalog`` returns, written
independently of the Spark code. Streaming and incremental jobs, once all
input has arrived, return what their batch counterparts return, so they
share those statements. Sketch-based jobs have no exact answer and no
statement here.
"""

from __future__ import annotations

# Seven fields of every line, found independently (RE2 classes are ASCII, as in Spark).
_PARSED_LINES = r"""
parsed_lines AS (
    SELECT
        path, line_no, value,
        regexp_extract(value, '^(\S+\.\S{2,})\s', 1) AS host,
        regexp_extract(value, '\[(\d\d/\w{3}/\d{4}:\d\d:\d\d:\d\d -\d{4})\]', 1) AS time,
        regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 1) AS method,
        regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 2) AS endpoint,
        regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 3) AS protocol,
        TRY_CAST(NULLIF(regexp_extract(value, '\s(\d{3})\s', 1), '') AS INTEGER) AS status,
        TRY_CAST(NULLIF(regexp_extract(value, '\s(\d+)$', 1), '') AS INTEGER) AS content_size
    FROM access_lines
)"""

_SELECTED_LINES = r"""
selected_lines AS (
    SELECT p.* FROM parsed_lines p
    WHERE p.path IN (SELECT path FROM log_files WHERE folder = 'logs' AND suffix(file_name, '.gz'))
)"""


def _log_ts(t: str) -> str:
    """Wall-clock timestamp read from fixed positions of a time text, NULL when unreadable."""
    month = (
        f"CASE substr({t}, 4, 3) WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4 "
        f"WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8 WHEN 'Sep' THEN 9 "
        f"WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END"
    )
    shape = (
        f"regexp_matches({t}, '^[0-9]{{2}}(?s:.){{5}}[0-9]{{4}}(?s:.)[0-9]{{2}}(?s:.)[0-9]{{2}}(?s:.)[0-9]{{2}}')"
    )
    text = (
        f"printf('%s-%02d-%s %s:%s:%s', substr({t}, 8, 4), {month}, substr({t}, 1, 2), "
        f"substr({t}, 13, 2), substr({t}, 16, 2), substr({t}, 19, 2))"
    )
    return (
        f"(CASE WHEN {shape} AND ({month}) IS NOT NULL AND CAST(substr({t}, 13, 2) AS INTEGER) < 24 "
        f"AND CAST(substr({t}, 16, 2) AS INTEGER) < 60 AND CAST(substr({t}, 19, 2) AS INTEGER) < 60 "
        f"THEN TRY_CAST({text} AS TIMESTAMP) END)"
    )


def _clean_from(source: str, name: str, extra: str = "") -> str:
    return f"""
{name} AS (
    SELECT {extra} host, method, endpoint, protocol, status, COALESCE(content_size, 0) AS content_size,
           CAST({_log_ts('time')} AS DATE) AS date, {_log_ts('time')} AS log_ts
    FROM {source}
    WHERE host IS NOT NULL AND host <> '' AND time IS NOT NULL AND time <> ''
      AND method IS NOT NULL AND method <> '' AND endpoint IS NOT NULL AND endpoint <> ''
      AND protocol IS NOT NULL AND protocol <> '' AND status IS NOT NULL
)"""


_CLEAN_PARSED_LOG = _clean_from("parsed_log", "clean")
_CLEAN_LINES = _clean_from("selected_lines", "clean", "path, line_no,")
_LINES_PREFIX = "WITH " + _PARSED_LINES + "," + _SELECTED_LINES + "," + _CLEAN_LINES
_PARSED_LOG_PREFIX = "WITH " + _CLEAN_PARSED_LOG


def _top_per_day(source: str, key: str, k: int, key_alias: str | None = None, where: str = "") -> str:
    alias = key_alias or key
    return f"""
, hits AS (SELECT date, CAST({key} AS VARCHAR) AS {alias}, count(*) AS hits FROM {source} {where} GROUP BY ALL)
, ranked AS (SELECT *, dense_rank() OVER (PARTITION BY date ORDER BY hits DESC) AS rnk FROM hits)
SELECT date, {alias}, hits FROM ranked WHERE rnk <= {k}
ORDER BY date NULLS FIRST, hits DESC, {alias}"""


FILL_NULLS_SQL = """
SELECT host, time, method, endpoint, protocol, status, COALESCE(content_size, 0) AS content_size FROM parsed_log
"""

BLANK_TO_NULL_SQL = """
SELECT NULLIF(host, '') AS host, NULLIF(time, '') AS time, NULLIF(method, '') AS method,
       NULLIF(endpoint, '') AS endpoint, NULLIF(protocol, '') AS protocol, status, content_size
FROM parsed_log
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM parsed_log
WHERE host IS NOT NULL AND time IS NOT NULL AND method IS NOT NULL AND endpoint IS NOT NULL
  AND protocol IS NOT NULL AND status IS NOT NULL AND content_size IS NOT NULL
"""

LOG_TIMESTAMP_SQL = f"SELECT time, {_log_ts('time')} AS log_ts FROM parsed_log"

LOG_DATE_SQL = f"""
SELECT host, method, endpoint, protocol, status, content_size, CAST({_log_ts('time')} AS DATE) AS date
FROM parsed_log
"""

CLEAN_ACCESS_LOG_SQL = _PARSED_LOG_PREFIX + """
SELECT host, method, endpoint, protocol, status, CAST(content_size AS BIGINT) AS content_size, date FROM clean
"""

NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE host IS NULL) AS host, count(*) FILTER (WHERE time IS NULL) AS time,
       count(*) FILTER (WHERE method IS NULL) AS method, count(*) FILTER (WHERE endpoint IS NULL) AS endpoint,
       count(*) FILTER (WHERE protocol IS NULL) AS protocol, count(*) FILTER (WHERE status IS NULL) AS status,
       count(*) FILTER (WHERE content_size IS NULL) AS content_size
FROM parsed_log
"""

ROW_AUDIT_SQL = _PARSED_LOG_PREFIX + """
SELECT (SELECT count(*) FROM parsed_log) AS rows_in, (SELECT count(*) FROM clean) AS rows_kept,
       (SELECT count(*) FROM parsed_log) - (SELECT count(*) FROM clean) AS rows_dropped
"""

DAILY_HITS_SQL = _PARSED_LOG_PREFIX + """
SELECT date, CAST(host AS VARCHAR) AS key, count(*) AS hits FROM clean GROUP BY ALL
"""

DAILY_DENSE_RANK_SQL = _PARSED_LOG_PREFIX + """
, hits AS (SELECT date, host, count(*) AS hits FROM clean GROUP BY ALL)
SELECT date, host, hits, CAST(dense_rank() OVER (PARTITION BY date ORDER BY hits DESC) AS INTEGER) AS rank
FROM hits
"""

TOP_K_PER_DAY_SQL = _PARSED_LOG_PREFIX + _top_per_day("clean", "host", 3, "key")
TOP_HOSTS_PER_DAY_SQL = _PARSED_LOG_PREFIX + _top_per_day("clean", "host", 3)
TOP_URLS_PER_DAY_SQL = _PARSED_LOG_PREFIX + _top_per_day("clean", "endpoint", 3)
TOP_ERROR_URLS_PER_DAY_SQL = _PARSED_LOG_PREFIX + _top_per_day(
    "clean", "endpoint", 3, where="WHERE status BETWEEN 400 AND 599")


def _top_overall(key: str, k: int) -> str:
    return _PARSED_LOG_PREFIX + f"""
, hits AS (SELECT {key}, count(*) AS hits FROM clean GROUP BY ALL)
, ranked AS (SELECT *, dense_rank() OVER (ORDER BY hits DESC) AS rnk FROM hits)
SELECT {key}, hits FROM ranked WHERE rnk <= {k} ORDER BY hits DESC, {key}
"""


TOP_HOSTS_OVERALL_SQL = _top_overall("host", 3)
TOP_URLS_OVERALL_SQL = _top_overall("endpoint", 3)

DAILY_DISTINCT_VISITORS_SQL = _PARSED_LOG_PREFIX + """
SELECT date, count(DISTINCT host) AS hosts, count(DISTINCT endpoint) AS endpoints FROM clean GROUP BY ALL
"""

PARSE_ACCESS_LOG_SQL = "WITH " + _PARSED_LINES + """
SELECT path, line_no, host, time, method, endpoint, protocol, status, content_size FROM parsed_lines
"""
EXTRACT_HOST_SQL = "WITH " + _PARSED_LINES + " SELECT path, line_no, host FROM parsed_lines"
EXTRACT_TIME_SQL = "WITH " + _PARSED_LINES + " SELECT path, line_no, time FROM parsed_lines"
EXTRACT_REQUEST_SQL = "WITH " + _PARSED_LINES + " SELECT path, line_no, method, endpoint, protocol FROM parsed_lines"
EXTRACT_STATUS_SQL = "WITH " + _PARSED_LINES + " SELECT path, line_no, status FROM parsed_lines"
EXTRACT_CONTENT_SIZE_SQL = "WITH " + _PARSED_LINES + " SELECT path, line_no, content_size FROM parsed_lines"

_KEPT = """(host <> '' AND time <> '' AND method <> '' AND endpoint <> '' AND protocol <> ''
            AND status IS NOT NULL)"""

ROW_AUDIT_PER_FILE_SQL = "WITH " + _PARSED_LINES + f"""
SELECT path, count(*) AS rows_in, count(*) FILTER (WHERE {_KEPT}) AS rows_kept,
       count(*) FILTER (WHERE NOT {_KEPT}) AS rows_dropped
FROM parsed_lines GROUP BY path
"""

INPUT_FILE_SELECTION_SQL = """
SELECT path, (folder = 'logs' AND suffix(file_name, '.gz')) AS selected,
       CASE WHEN folder = 'logs' AND suffix(file_name, '.gz') THEN 'read'
            WHEN folder <> 'logs' THEN 'subfolder' ELSE 'not gz' END AS reason
FROM log_files
"""

SCAN_GZIP_LOGS_SQL = """
SELECT a.path, a.line_no, a.value FROM access_lines a
WHERE a.path IN (SELECT path FROM log_files WHERE folder = 'logs' AND suffix(file_name, '.gz'))
"""

TOP_HOSTS_REPORT_SQL = _LINES_PREFIX + _top_per_day("clean", "host", 3)
TOP_URLS_REPORT_SQL = _LINES_PREFIX + _top_per_day("clean", "endpoint", 3)

TOP_HOSTS_AND_URLS_REPORT_SQL = _LINES_PREFIX + """
, hits AS (
    SELECT 'hosts' AS report, date, host AS key, count(*) AS hits FROM clean GROUP BY ALL
    UNION ALL
    SELECT 'urls' AS report, date, endpoint AS key, count(*) AS hits FROM clean GROUP BY ALL)
, ranked AS (SELECT *, dense_rank() OVER (PARTITION BY report, date ORDER BY hits DESC) AS rnk FROM hits)
SELECT report, date, key, hits FROM ranked WHERE rnk <= 3
"""

BUILD_CLEAN_LOG_TABLE_SQL = _LINES_PREFIX + """
SELECT host, method, endpoint, protocol, status, content_size, date FROM clean
"""

CLEAN_LINES_WITH_IDS_SQL = _LINES_PREFIX + """
SELECT path, line_no, host, method, endpoint, protocol, status, content_size, date FROM clean
"""

LOG_QUALITY_REPORT_SQL = "WITH " + _PARSED_LINES + "," + _SELECTED_LINES + f"""
SELECT count(*) AS rows_in, count(*) FILTER (WHERE {_KEPT}) AS rows_kept,
       count(*) FILTER (WHERE NOT {_KEPT}) AS rows_dropped,
       count(*) FILTER (WHERE host = '') AS null_host, count(*) FILTER (WHERE time = '') AS null_time,
       count(*) FILTER (WHERE method = '') AS null_method, count(*) FILTER (WHERE endpoint = '') AS null_endpoint,
       count(*) FILTER (WHERE protocol = '') AS null_protocol,
       count(*) FILTER (WHERE status IS NULL) AS null_status, CAST(0 AS BIGINT) AS null_content_size
FROM selected_lines
"""

_MISSING = """list_filter([CASE WHEN host = '' THEN 'host' END, CASE WHEN time = '' THEN 'time' END,
                CASE WHEN method = '' THEN 'method' END, CASE WHEN endpoint = '' THEN 'endpoint' END,
                CASE WHEN protocol = '' THEN 'protocol' END, CASE WHEN status IS NULL THEN 'status' END],
               lambda x: x IS NOT NULL)"""

REJECTED_LINES_SQL = "WITH " + _PARSED_LINES + "," + _SELECTED_LINES + f"""
SELECT path, line_no, value, {_MISSING} AS missing FROM selected_lines WHERE NOT {_KEPT}
"""

REJECTION_SUMMARY_SQL = "WITH " + _PARSED_LINES + "," + _SELECTED_LINES + f"""
SELECT array_to_string({_MISSING}, ',') AS reasons, count(*) AS lines
FROM selected_lines WHERE NOT {_KEPT} GROUP BY 1
"""

DAILY_TRAFFIC_SQL = _LINES_PREFIX + """
SELECT date, count(*) AS hits, CAST(sum(content_size) AS BIGINT) AS bytes FROM clean GROUP BY ALL
"""

HOURLY_HITS_SQL = _LINES_PREFIX + """
SELECT date_trunc('hour', log_ts) AS hour_start, count(*) AS hits FROM clean WHERE log_ts IS NOT NULL GROUP BY ALL
"""

DAILY_HOST_HITS_SQL = _LINES_PREFIX + """
SELECT date, host, count(*) AS hits FROM clean GROUP BY ALL
"""

STATUS_CLASSES_PER_DAY_SQL = _LINES_PREFIX + """
SELECT date, CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END
           AS status_class, count(*) AS hits
FROM clean GROUP BY ALL
"""

HITS_PER_SERVER_PER_DAY_SQL = _LINES_PREFIX + """
SELECT c.date, f.server, count(*) AS hits, CAST(sum(c.content_size) AS BIGINT) AS bytes
FROM clean c LEFT JOIN log_files f ON c.path = f.path GROUP BY ALL
"""

_REQUESTS = "WITH " + _PARSED_LINES + "," + _SELECTED_LINES + "," + _clean_from("selected_lines", "timed", "path, line_no, time,") + """
, requests AS (
    SELECT *, log_ts + to_minutes(60 * CAST(substr(time, 23, 2) AS INTEGER) + CAST(substr(time, 25, 2) AS INTEGER)) AS utc_ts
    FROM timed WHERE log_ts IS NOT NULL)
"""

VISITS_PER_DAY_SQL = _REQUESTS + """
, instants AS (SELECT host, utc_ts, min(date) AS date FROM requests GROUP BY host, utc_ts)
, gaps AS (SELECT *, utc_ts - lag(utc_ts) OVER (PARTITION BY host ORDER BY utc_ts) AS gap FROM instants)
SELECT date, host, count(*) AS visits FROM gaps WHERE gap IS NULL OR gap >= INTERVAL 30 MINUTE GROUP BY ALL
"""

BROKEN_URLS_SQL = _REQUESTS + """
, worked AS (SELECT endpoint, max(utc_ts) AS last_success FROM requests WHERE status BETWEEN 200 AND 399 GROUP BY ALL)
SELECT endpoint, last_success, count(*) AS failures
FROM requests JOIN worked USING (endpoint) WHERE status BETWEEN 400 AND 599 AND utc_ts > last_success GROUP BY ALL
"""

PROBING_HOSTS_SQL = _LINES_PREFIX + """
, served AS (SELECT DISTINCT endpoint FROM clean WHERE status BETWEEN 200 AND 399)
, marked AS (SELECT host, endpoint, endpoint NOT IN (FROM served) AS probe FROM clean)
SELECT host, count(DISTINCT endpoint) FILTER (WHERE probe) AS probed_urls, count(*) FILTER (WHERE probe) AS probes,
       count(*) AS hits
FROM marked GROUP BY host HAVING count(*) FILTER (WHERE probe) > 0
"""

VISITOR_RETENTION_SQL = _LINES_PREFIX + """
, firsts AS (SELECT host, min(date) AS first_date FROM clean WHERE date IS NOT NULL GROUP BY host)
, cohorts AS (SELECT first_date, count(*) AS size FROM firsts GROUP BY first_date)
SELECT first_date, date, count(DISTINCT host) AS hosts, count(DISTINCT host) / any_value(size) AS share
FROM clean JOIN firsts USING (host) JOIN cohorts USING (first_date) WHERE date IS NOT NULL GROUP BY first_date, date
"""

LATE_LINES_PER_FILE_SQL = "WITH " + _PARSED_LINES + f"""
, dated AS (SELECT path, CAST({_log_ts('time')} AS DATE) AS date FROM parsed_lines)
, named AS (
    SELECT path, CAST(try_strptime(regexp_extract(file_name, '-([0-9]{{8}})-', 1), '%Y%m%d') AS DATE) AS file_date
    FROM log_files WHERE folder = 'logs' AND suffix(file_name, '.gz'))
SELECT path, file_date, count(date) AS dated_lines,
       CASE WHEN file_date IS NOT NULL THEN count(*) FILTER (WHERE date < file_date) END AS late_lines,
       CASE WHEN file_date IS NOT NULL THEN COALESCE(max(file_date - date) FILTER (WHERE date < file_date), 0) END AS max_days_late
FROM named LEFT JOIN dated USING (path) GROUP BY path, file_date
"""

URL_TRANSITIONS_SQL = _REQUESTS + """
, gaps AS (SELECT *, utc_ts - lag(utc_ts) OVER (PARTITION BY host ORDER BY utc_ts, path, line_no) AS gap FROM requests)
, visits AS (
    SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap >= INTERVAL 30 MINUTE)
              OVER (PARTITION BY host ORDER BY utc_ts, path, line_no ROWS UNBOUNDED PRECEDING) AS visit
    FROM gaps)
, steps AS (
    SELECT endpoint, lag(endpoint) OVER visit AS previous, lead(endpoint) OVER visit AS next
    FROM visits WINDOW visit AS (PARTITION BY host, visit ORDER BY utc_ts, path, line_no))
SELECT from_endpoint, to_endpoint, count(*) AS times
FROM (SELECT previous AS from_endpoint, endpoint AS to_endpoint FROM steps UNION ALL SELECT endpoint, NULL FROM steps WHERE next IS NULL)
GROUP BY ALL
"""

ERROR_BURSTS_SQL = _REQUESTS + """
, marked AS (SELECT host, date_trunc('minute', utc_ts) AS minute, status BETWEEN 400 AND 599 AS failed FROM requests)
, whole AS (SELECT avg(CAST(failed AS INTEGER)) AS share FROM marked)
, troubled AS (
    SELECT minute FROM marked GROUP BY minute
    HAVING count(*) FILTER (WHERE failed) >= 3 AND avg(CAST(failed AS INTEGER)) >= 2 * (SELECT share FROM whole))
, runs AS (SELECT minute, minute - to_minutes(CAST(row_number() OVER (ORDER BY minute) AS INTEGER)) AS run FROM troubled)
, bursts AS (SELECT min(minute) AS burst_start, max(minute) + INTERVAL 1 MINUTE AS burst_end FROM runs GROUP BY run)
SELECT burst_start, burst_end, host, count(*) AS requests, count(*) FILTER (WHERE failed) AS failures
FROM marked JOIN bursts ON minute >= burst_start AND minute < burst_end GROUP BY ALL
"""

RECOVERY_TIMES_SQL = _REQUESTS + """
, instants AS (
    SELECT endpoint, utc_ts, count(*) FILTER (WHERE status BETWEEN 200 AND 399) > 0 AS up,
           count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS failures
    FROM requests GROUP BY ALL)
, placed AS (
    SELECT *, max(CASE WHEN up THEN utc_ts END) OVER (PARTITION BY endpoint ORDER BY utc_ts) AS last_up,
           min(CASE WHEN up THEN utc_ts END) OVER (PARTITION BY endpoint ORDER BY utc_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_up
    FROM instants)
SELECT endpoint, min(utc_ts) AS started_at, next_up AS recovered_at, date_diff('second', min(utc_ts), next_up) AS seconds,
       CAST(sum(failures) AS BIGINT) AS failures
FROM placed WHERE NOT up AND failures > 0 AND last_up IS NOT NULL GROUP BY endpoint, last_up, next_up
"""

HOURLY_ANOMALIES_SQL = _LINES_PREFIX + """
, hits AS (SELECT date_trunc('hour', log_ts) AS hour_start, count(*) AS hits FROM clean WHERE log_ts IS NOT NULL GROUP BY ALL)
, every AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM hits)
, judged AS (SELECT hour_start, COALESCE(hits, 0) AS hits FROM every LEFT JOIN hits USING (hour_start))
, usual AS (SELECT hour(hour_start) AS hour, median(hits) AS expected FROM judged GROUP BY ALL)
, distances AS (SELECT *, abs(hits - expected) AS distance FROM judged JOIN usual ON hour = hour(hour_start))
, spreads AS (SELECT hour, median(distance) AS spread FROM distances GROUP BY ALL)
SELECT hour_start, hits, expected, spread FROM distances JOIN spreads USING (hour) WHERE distance > 3 * spread
"""

VISITS_SQL = _REQUESTS + """
, gaps AS (SELECT *, utc_ts - lag(utc_ts) OVER (PARTITION BY host ORDER BY utc_ts) AS gap FROM requests)
, visits AS (
    SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap >= INTERVAL 30 MINUTE) OVER (PARTITION BY host ORDER BY utc_ts) AS visit FROM gaps)
SELECT host, min(utc_ts) AS started_at, max(utc_ts) AS ended_at, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM visits GROUP BY host, visit
"""

PEAK_VISITS_PER_DAY_SQL = _REQUESTS + """
, gaps AS (SELECT *, utc_ts - lag(utc_ts) OVER (PARTITION BY host ORDER BY utc_ts, path, line_no) AS gap FROM requests)
, visits AS (
    SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap >= INTERVAL 30 MINUTE)
              OVER (PARTITION BY host ORDER BY utc_ts, path, line_no ROWS UNBOUNDED PRECEDING) AS visit
    FROM gaps)
, spans AS (SELECT min(utc_ts) AS started_at, max(utc_ts) AS ended_at FROM visits GROUP BY host, visit)
, instants AS (
    SELECT DISTINCT started_at AS instant FROM spans
    UNION SELECT unnest(generate_series(date_trunc('day', started_at) + INTERVAL 1 DAY, ended_at, INTERVAL 1 DAY)) FROM spans)
, counted AS (SELECT instant, count(*) AS visits FROM instants JOIN spans ON instant BETWEEN started_at AND ended_at GROUP BY instant)
SELECT CAST(instant AS DATE) AS date, max(visits) AS peak_visits, arg_max(instant, (visits, -epoch(instant))) AS peak_at FROM counted GROUP BY ALL
"""

LOG_GAPS_SQL = "WITH " + _PARSED_LINES + "," + _SELECTED_LINES + f"""
, instants AS (
    SELECT DISTINCT server, {_log_ts('time')} + to_minutes(60 * CAST(substr(time, 23, 2) AS INTEGER) + CAST(substr(time, 25, 2) AS INTEGER)) AS instant
    FROM selected_lines JOIN log_files USING (path) WHERE {_log_ts('time')} IS NOT NULL)
, gaps AS (SELECT server, instant AS last_before, lead(instant) OVER (PARTITION BY server ORDER BY instant) AS first_after FROM instants)
SELECT *, date_diff('second', last_before, first_after) AS seconds FROM gaps WHERE first_after >= last_before + INTERVAL 1 HOUR
"""
