from loglens.operators import quality
from loglens.plans import pipeline
from tests.helpers import PARSED_SCHEMA, lines_df

# Log lines made up for the test; most are damaged on purpose.
GOOD = 'a.example.org - - [05/Mar/2024:23:59:59 -0400] "GET /a HTTP/1.0" 200 -'
LINES = [
    GOOD,
    GOOD,  # repeated lines each count
    GOOD.replace("a.example.org", "intranet"),
    GOOD.replace("-0400", "+0000"),
    GOOD.replace(" HTTP/1.0", ""),
    GOOD.replace("200 -", "5 -"),
    "",
    "binary \x01\x02 junk",
]


def test_null_profile_counts_nulls_and_zero_on_empty(spark):
    df = spark.createDataFrame([(None, "", None, "/a", "x", None, None), ("h", "t", "m", "/", "p", 1, 2)],
                               PARSED_SCHEMA)
    row = quality.null_profile(df).collect()[0]
    assert tuple(row) == (1, 0, 1, 0, 0, 1, 1)
    assert quality.null_profile(df).columns == df.columns
    empty = quality.null_profile(df.limit(0)).collect()[0]
    assert tuple(empty) == (0,) * 7


def test_quality_report_counts(spark):
    parsed = pipeline.parse_lines(lines_df(spark, LINES))
    row = quality.log_quality_report(parsed).collect()[0].asDict()
    assert row == {
        "rows_in": 8, "rows_kept": 2, "rows_dropped": 6,
        "null_host": 3, "null_time": 3, "null_method": 2, "null_endpoint": 2, "null_protocol": 3,
        "null_status": 3, "null_content_size": 0,
    }
    empty = quality.log_quality_report(parsed.limit(0)).collect()[0]
    assert all(v == 0 for v in empty.asDict().values())


def test_rejected_lines_and_summary(spark):
    lines = lines_df(spark, LINES)
    rejected = quality.rejected_lines(pipeline.parse_lines(lines, keep_line=True))
    got = {r.line_no: (r.value, r.missing) for r in rejected.collect()}
    assert got == {
        3: (LINES[2], ["host"]),
        4: (LINES[3], ["time"]),
        5: (LINES[4], ["protocol"]),
        6: (LINES[5], ["status"]),
        7: ("", ["host", "time", "method", "endpoint", "protocol", "status"]),
        8: (LINES[7], ["host", "time", "method", "endpoint", "protocol", "status"]),
    }
    summary = {r.reasons: r.lines for r in quality.rejection_summary(rejected).collect()}
    assert summary == {"host": 1, "time": 1, "protocol": 1, "status": 1,
                       "host,time,method,endpoint,protocol,status": 2}
    clean = pipeline.clean_lines(lines)
    assert clean.count() + rejected.count() == lines.count()


def test_row_audit_per_file(spark):
    lines = lines_df(spark, LINES, "logs/a.gz").unionByName(lines_df(spark, [GOOD, ""], "logs/b.txt"))
    out = {r.path: (r.rows_in, r.rows_kept, r.rows_dropped) for r in pipeline.row_audit_per_file(lines).collect()}
    assert out == {"logs/a.gz": (8, 2, 6), "logs/b.txt": (2, 1, 1)}


def test_report_observation_equals_quality_report(spark, sf_dir):
    from pyspark.sql import Observation

    from loglens.plans import catalog

    lines = catalog.read_table(spark, sf_dir, "access_lines")
    files = catalog.read_table(spark, sf_dir, "log_files")
    obs = Observation("figures")
    report = pipeline.top_report(lines, files, "logs", "hosts", 3, observation=obs)
    report.collect()
    expected = pipeline.log_quality_report(lines, files, "logs").collect()[0].asDict()
    assert {k: int(v) for k, v in obs.get.items()} == expected


def test_cached_clean_table_serves_two_reports(spark, sf_dir):
    from loglens.operators import ranking
    from loglens.plans import catalog

    lines = catalog.read_table(spark, sf_dir, "access_lines")
    with pipeline.cached(pipeline.clean_lines(lines)) as clean:
        hosts = ranking.top_hosts_per_day(clean, 3).count()
        urls = ranking.top_urls_per_day(clean, 3).count()
        assert clean.storageLevel.useMemory
    assert hosts > 0 and urls > 0
    assert not clean.is_cached
