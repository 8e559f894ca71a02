"""Every catalogued-table job against the DuckDB statement of what it returns, on real-shaped tables."""

import pytest

from loglens.plans import catalog, expected_sql
from loglens.plans import workspace
from tests.helpers import bag, duck

CASES = {
    "fill_nulls": (catalog.fill_nulls, expected_sql.FILL_NULLS_SQL),
    "blank_to_null": (catalog.blank_to_null, expected_sql.BLANK_TO_NULL_SQL),
    "drop_incomplete_rows": (catalog.drop_incomplete_rows, expected_sql.DROP_INCOMPLETE_ROWS_SQL),
    "log_timestamp": (catalog.log_timestamp, expected_sql.LOG_TIMESTAMP_SQL),
    "log_date": (catalog.log_date, expected_sql.LOG_DATE_SQL),
    "clean_access_log": (catalog.clean_access_log, expected_sql.CLEAN_ACCESS_LOG_SQL),
    "null_profile": (catalog.null_profile, expected_sql.NULL_PROFILE_SQL),
    "row_audit": (catalog.row_audit, expected_sql.ROW_AUDIT_SQL),
    "daily_hits": (catalog.daily_hits, expected_sql.DAILY_HITS_SQL),
    "daily_dense_rank": (catalog.daily_dense_rank, expected_sql.DAILY_DENSE_RANK_SQL),
    "top_k_per_day": (catalog.top_k_per_day, expected_sql.TOP_K_PER_DAY_SQL),
    "top_hosts_per_day": (catalog.top_hosts_per_day, expected_sql.TOP_HOSTS_PER_DAY_SQL),
    "top_urls_per_day": (catalog.top_urls_per_day, expected_sql.TOP_URLS_PER_DAY_SQL),
    "top_hosts_overall": (catalog.top_hosts_overall, expected_sql.TOP_HOSTS_OVERALL_SQL),
    "top_urls_overall": (catalog.top_urls_overall, expected_sql.TOP_URLS_OVERALL_SQL),
    "top_error_urls_per_day": (catalog.top_error_urls_per_day, expected_sql.TOP_ERROR_URLS_PER_DAY_SQL),
    "daily_distinct_visitors": (catalog.daily_distinct_visitors, expected_sql.DAILY_DISTINCT_VISITORS_SQL),
    "parse_access_log": (catalog.parse_access_log, expected_sql.PARSE_ACCESS_LOG_SQL),
    "extract_host": (catalog.extract_host, expected_sql.EXTRACT_HOST_SQL),
    "extract_time": (catalog.extract_time, expected_sql.EXTRACT_TIME_SQL),
    "extract_request": (catalog.extract_request, expected_sql.EXTRACT_REQUEST_SQL),
    "extract_status": (catalog.extract_status, expected_sql.EXTRACT_STATUS_SQL),
    "extract_content_size": (catalog.extract_content_size, expected_sql.EXTRACT_CONTENT_SIZE_SQL),
    "row_audit_per_file": (catalog.row_audit_per_file, expected_sql.ROW_AUDIT_PER_FILE_SQL),
    "input_file_selection": (catalog.input_file_selection, expected_sql.INPUT_FILE_SELECTION_SQL),
    "scan_gzip_logs": (catalog.scan_gzip_logs, expected_sql.SCAN_GZIP_LOGS_SQL),
    "top_hosts_report": (catalog.top_hosts_report, expected_sql.TOP_HOSTS_REPORT_SQL),
    "top_urls_report": (catalog.top_urls_report, expected_sql.TOP_URLS_REPORT_SQL),
    "top_hosts_and_urls_report": (catalog.top_hosts_and_urls_report, expected_sql.TOP_HOSTS_AND_URLS_REPORT_SQL),
    "build_clean_log_table": (catalog.build_clean_log_table, expected_sql.BUILD_CLEAN_LOG_TABLE_SQL),
    "log_quality_report": (catalog.log_quality_report, expected_sql.LOG_QUALITY_REPORT_SQL),
    "rejected_lines": (catalog.rejected_lines, expected_sql.REJECTED_LINES_SQL),
    "rejection_summary": (catalog.rejection_summary, expected_sql.REJECTION_SUMMARY_SQL),
    "daily_traffic": (catalog.daily_traffic, expected_sql.DAILY_TRAFFIC_SQL),
    "hourly_hits": (catalog.hourly_hits, expected_sql.HOURLY_HITS_SQL),
    "access_log_report": (catalog.access_log_report, expected_sql.TOP_HOSTS_REPORT_SQL),
    "status_classes_per_day": (catalog.status_classes_per_day, expected_sql.STATUS_CLASSES_PER_DAY_SQL),
    "hits_per_server_per_day": (catalog.hits_per_server_per_day, expected_sql.HITS_PER_SERVER_PER_DAY_SQL),
    "visits_per_day": (catalog.visits_per_day, expected_sql.VISITS_PER_DAY_SQL),
    "broken_urls": (catalog.broken_urls, expected_sql.BROKEN_URLS_SQL),
    "probing_hosts": (catalog.probing_hosts, expected_sql.PROBING_HOSTS_SQL),
    "visitor_retention": (catalog.visitor_retention, expected_sql.VISITOR_RETENTION_SQL),
    "url_transitions": (catalog.url_transitions, expected_sql.URL_TRANSITIONS_SQL),
    "error_bursts": (catalog.error_bursts, expected_sql.ERROR_BURSTS_SQL),
    "recovery_times": (catalog.recovery_times, expected_sql.RECOVERY_TIMES_SQL),
    "hourly_anomalies": (catalog.hourly_anomalies, expected_sql.HOURLY_ANOMALIES_SQL),
    "peak_visits_per_day": (catalog.peak_visits_per_day, expected_sql.PEAK_VISITS_PER_DAY_SQL),
    "log_gaps": (catalog.log_gaps, expected_sql.LOG_GAPS_SQL),
    "late_lines_per_file": (catalog.late_lines_per_file, expected_sql.LATE_LINES_PER_FILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_expected_sql(spark, sf_dir, odd_dir, name, which):
    tables_dir = sf_dir if which == "sf" else odd_dir
    job, sql = CASES[name]
    assert bag(job(spark, tables_dir).collect()) == bag(duck(sql, tables_dir))


def test_csv_report_round_trip_matches_expected_sql(spark, sf_dir):
    target = workspace.fresh_dir(spark, "top3hostsperday.csv")
    back = catalog.write_report_csv_roundtrip(spark, sf_dir, target)
    assert bag(back.collect()) == bag(duck(expected_sql.TOP_HOSTS_PER_DAY_SQL, sf_dir))


def test_ordered_reports_come_sorted(spark, sf_dir):
    rows = catalog.top_hosts_per_day(spark, sf_dir).collect()
    keys = [((r.date is not None, r.date), -r.hits, r.host) for r in rows]
    assert keys == sorted(keys)
    assert [tuple(r) for r in rows] == [tuple(r) for r in duck(expected_sql.TOP_HOSTS_PER_DAY_SQL, sf_dir)]


def test_folder_without_logs_fails(spark, sf_dir):
    from loglens.sources.logfiles import NoLogFilesError
    with pytest.raises(NoLogFilesError):
        catalog.top_hosts_report(spark, sf_dir, folder="no-such-folder")
    with pytest.raises(ValueError):
        catalog.top_urls_report(spark, sf_dir, k=0)


def test_cached_clean_log_matches_clean_table(spark, sf_dir):
    cached = catalog.cache_clean_log(spark, sf_dir)
    try:
        assert cached.is_cached
        assert bag(cached.collect()) == bag(duck(expected_sql.BUILD_CLEAN_LOG_TABLE_SQL, sf_dir))
    finally:
        cached.unpersist()


def test_reports_do_not_depend_on_partitions_or_time_zone(spark, sf_dir):
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    results = []
    try:
        for parts, zone in [("8", "UTC"), ("1", "Asia/Kolkata"), ("3", "America/Los_Angeles")]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append((
                bag(catalog.top_hosts_and_urls_report(spark, sf_dir).collect()),
                bag(catalog.hourly_hits(spark, sf_dir).collect()),
                bag(catalog.daily_dense_rank(spark, sf_dir).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])
    assert results[0] == results[1] == results[2]
