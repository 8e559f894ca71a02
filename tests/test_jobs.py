"""Jobs that write: what they store, log and replace; and limits of streams and stored tables."""

import logging
import os
import time

import pytest
from pyspark.sql import functions as F

from loglens.operators import approx
from loglens.plans import catalog, jobs, pipeline
from loglens.sources import logfiles
from loglens.sources.report_csv import read_report_csv
from loglens.streaming import streams
from tests.helpers import LINE_SCHEMA, bag, lines_df

# Log lines made up for these tests.
GOOD = 'a.example.com - - [01/Mar/2026:00:00:01 -0500] "GET /x HTTP/1.1" 200 512'


@pytest.mark.parametrize(("job", "plain"), [
    (jobs.top_hosts_report, catalog.top_hosts_report), (jobs.top_urls_report, catalog.top_urls_report),
    (jobs.access_log_report, catalog.access_log_report), (jobs.build_clean_log_table, catalog.build_clean_log_table),
    (jobs.rejected_lines, catalog.rejected_lines)])
def test_jobs_return_the_stored_rows(spark, sf_dir, caplog, job, plain):
    with caplog.at_level(logging.INFO):
        got = job(spark, sf_dir)
    assert bag(got.collect()) == bag(plain(spark, sf_dir).collect())
    assert "access_lines" not in str(got.inputFiles())
    assert ("rows_kept" in caplog.text) == (job is not jobs.rejected_lines)


def test_both_reports_are_written_as_csv_from_one_result(spark, sf_dir, tmp_path):
    for _ in range(2):
        both = catalog.top_hosts_and_urls_report(spark, sf_dir, csv_root=str(tmp_path), replace=True)
    assert "access_lines" not in str(both.inputFiles())
    for report, key in (("hosts", "host"), ("urls", "endpoint")):
        csv = read_report_csv(spark, f"{tmp_path}/top3{report}perday.csv", f"date date, {key} string, hits bigint")
        assert bag(csv.collect()) == bag(both.where(F.col("report") == report).select("date", "key", "hits").collect())


def test_access_log_report_is_read_back_from_its_csv_and_replaced(spark, sf_dir, tmp_path):
    catalog.access_log_report(spark, sf_dir, k=1, csv_root=str(tmp_path), replace=True)
    for k in (3, 3):  # the second run replaces what the first wrote
        report = catalog.access_log_report(spark, sf_dir, k=k, csv_root=str(tmp_path), replace=True)
    csv = read_report_csv(spark, f"{tmp_path}/top3hostsperday.csv", "date date, host string, hits bigint")
    assert bag(csv.collect()) == bag(report.collect()) == bag(catalog.top_hosts_report(spark, sf_dir).collect())


@pytest.mark.parametrize("line", [
    'a.example.com - - [01/Mar/2026:00:00:01 -0500] "GET /' + "x" * 50_000, "a." * 25_000, "a.b" * 16_000 + " -", '{"k":"v",' * 5_500,
    '"a ' * 16_000, '" ' * 25_000, '"a' + " " * 50_000, "[01/Mar/" * 6_000, " 12" * 16_000, "7" * 50_000])
def test_long_lines_of_any_content_are_parsed_quickly(spark, line):
    rows = lines_df(spark, [line])
    pipeline.parse_lines(lines_df(spark, [GOOD])).collect()
    began = time.time()
    assert len(pipeline.parse_lines(rows).collect()) == 1
    assert time.time() - began < 1.5


@pytest.mark.parametrize("end", ["\r", "\x85", " ", " "])
def test_a_size_must_end_the_line(spark, end):
    assert pipeline.parse_lines(lines_df(spark, [GOOD, GOOD + end])).select("content_size").collect() == [(512,), (None,)]


def test_rankings_do_not_look_for_sizes(spark, sf_dir):
    text = catalog.top_hosts_report(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert r"\s(\d+)\z" not in text
    assert "RepartitionByExpression" not in catalog.scan_gzip_logs(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()


def test_streams_read_files_with_old_dates(spark, tmp_path):
    def land(name, age_days):
        folder = tmp_path / "in" / name
        spark.createDataFrame([(name, 1, GOOD)], LINE_SCHEMA).coalesce(1).write.parquet(str(folder))
        for f in folder.iterdir():
            os.utime(f, (time.time() - age_days * 86400,) * 2)

    for name, age in (("new", 0), ("old", 10)):
        land(name, age)
        lines = streams.read_line_stream(spark, f"{tmp_path}/in/*")
        streams.stream_clean_log(lines, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert {r.path for r in streams.read_clean_log(spark, f"{tmp_path}/out").collect()} == {"new", "old"}


def test_gzip_streams_read_files_with_old_dates(spark, tmp_path):
    import gzip
    (tmp_path / "in").mkdir()
    for name, age in (("new", 0), ("old", 10)):
        path = tmp_path / "in" / f"{name}.gz"
        path.write_bytes(gzip.compress(GOOD.encode()))
        os.utime(path, (time.time() - age * 86400,) * 2)
        query = (logfiles.read_gzip_stream(spark, f"{tmp_path}/in").writeStream.format("parquet").trigger(availableNow=True)
                 .option("checkpointLocation", f"{tmp_path}/checkpoint").start(f"{tmp_path}/out"))
        query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_heavy_hitters_refuse_a_share_beyond_the_candidates(spark):
    with pytest.raises(ValueError, match="candidates"):
        approx.approx_heavy_hitters_per_day(spark.sql("select date'2026-03-01' date, 'a' host"), "host", share=0.0001)
