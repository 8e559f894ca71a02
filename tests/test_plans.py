"""The physical plans: no Python in the hot path, one scan, pushed filters, bounded windows."""

from loglens.plans import catalog


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_evaluation(spark, sf_dir):
    for job in [catalog.top_hosts_report, catalog.log_quality_report, catalog.daily_traffic,
                catalog.top_hosts_and_urls_report, catalog.parse_access_log]:
        text = plan(job(spark, sf_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_uses_group_limit(spark, sf_dir):
    text = catalog.top_hosts_per_day(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_both_reports_scan_lines_once(spark, sf_dir):
    df = catalog.top_hosts_and_urls_report(spark, sf_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan parquet" in line and "access_lines" in line]
    assert len(scans) == 1
    assert "ReusedExchange" in final


def test_scan_reads_only_needed_columns(spark, sf_dir):
    from loglens.plans import pipeline
    lines = catalog.read_table(spark, sf_dir, "access_lines")
    files = catalog.read_table(spark, sf_dir, "log_files")
    text = pipeline.daily_traffic(lines, files, "logs")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<path:string,value:string>" in text
    parsed = catalog.top_hosts_per_day(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "content_size" not in parsed.split("ReadSchema:")[1].split("\n")[0]
    files_scan = catalog.input_file_selection(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "size_bytes" not in files_scan.split("ReadSchema:")[1].split("\n")[0]
