import datetime as dt
import gzip
import os

import pytest

from loglens.sources import logfiles
from loglens.sources.report_csv import read_report_csv, write_report_csv
from tests.helpers import LINE_SCHEMA

# A log line made up for the test.
LINE = 'h{}.example.org - - [05/Mar/2024:23:59:59 -0400] "GET /a HTTP/1.0" 200 {}'


def write_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_read_gzip_folder_numbers_lines_and_skips_other_files(spark, tmp_path):
    root = tmp_path / "logs"
    a = [LINE.format(i, i) for i in range(1, 6)] + ["", LINE.format(1, 1)]
    b = [LINE.format(i, 100 + i) for i in range(1, 4)]
    write_gz(str(root / "access-1.gz"), a)
    write_gz(str(root / "access-2.gz"), b)
    write_gz(str(root / "archive" / "old.gz"), ["x.example.org - - ignored"])
    write_gz(str(root / "half.gz.tmp"), ["y.example.org - - ignored"])
    (root / "README.txt").write_text("notes, not a log\n")
    out = logfiles.read_gzip_folder(spark, str(root)).collect()
    by_file = {}
    for r in out:
        by_file.setdefault(r.path.rsplit("/", 1)[-1], []).append((r.line_no, r.value))
    assert sorted(by_file) == ["access-1.gz", "access-2.gz"]
    assert sorted(by_file["access-1.gz"]) == list(enumerate(a, 1))
    assert sorted(by_file["access-2.gz"]) == list(enumerate(b, 1))


def test_read_gzip_folder_without_logs_raises(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "notes.txt").write_text("nothing here\n")
    with pytest.raises(logfiles.NoLogFilesError):
        logfiles.read_gzip_folder(spark, str(tmp_path / "empty"))


FILES_SCHEMA = "path string, folder string, file_name string, server string, size_bytes bigint, modified_at timestamp"


def catalog(spark):
    t = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([
        ("logs/a.gz", "logs", "a.gz", "www01", 10, t),
        ("logs/y.gz", "logs", "y.gz", "www03", 10, t),
        ("logs/b.GZ", "logs", "b.GZ", "www01", 10, t),
        ("logs/c.gz.tmp", "logs", "c.gz.tmp", "www02", 10, t),
        ("logs/notes.txt", "logs", "notes.txt", None, 10, t),
        ("logs/archive/d.gz", "logs/archive", "d.gz", "www01", 10, t),
        ("logsx/e.gz", "logsx", "e.gz", "www01", 10, t),
    ], FILES_SCHEMA)


def test_file_selection_reasons(spark):
    out = {r.path: (r.selected, r.reason) for r in logfiles.input_file_selection(catalog(spark), "logs").collect()}
    assert out == {
        "logs/a.gz": (True, "read"),
        "logs/y.gz": (True, "read"),
        "logs/b.GZ": (False, "not gz"),
        "logs/c.gz.tmp": (False, "not gz"),
        "logs/notes.txt": (False, "not gz"),
        "logs/archive/d.gz": (False, "subfolder"),
        "logsx/e.gz": (False, "subfolder"),
    }


@pytest.mark.parametrize("limit", [0, 1, 10])
def test_lines_in_folder_same_with_or_without_broadcast(spark, limit):
    # limit 10: selected paths broadcast; 1: selection too large, the excluded paths are not;
    # 0: neither, a shuffled semi join. A line whose file is not catalogued is never read.
    lines = spark.createDataFrame(
        [(p, n, f"line {n}") for p in ["logs/a.gz", "logs/c.gz.tmp", "logs/archive/d.gz", "logs/z.gz"]
         for n in (1, 2)]
        + [("logs/a.gz", 2, "line 2")], LINE_SCHEMA)
    out = logfiles.lines_in_folder(lines, catalog(spark), "logs", broadcast_limit=limit)
    assert sorted(map(tuple, out.collect())) == [("logs/a.gz", 1, "line 1"), ("logs/a.gz", 2, "line 2"),
                                                 ("logs/a.gz", 2, "line 2")]
    with pytest.raises(logfiles.NoLogFilesError):
        logfiles.lines_in_folder(lines, catalog(spark), "nowhere")


REPORT_SCHEMA = "date date, host string, hits bigint"


def test_report_csv_round_trip(spark, tmp_path):
    rows = [(dt.date(2024, 3, 5), 'a,b"c', 3), (None, " padded ", 2), (dt.date(2024, 3, 5), "line\nbreak", 9),
            (dt.date(2024, 3, 4), "plain.example.org", 1)]
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    target = str(tmp_path / "top3hostsperday.csv")
    order = ["date", "hits"]
    write_report_csv(report.limit(1), target, order)
    with pytest.raises(Exception):
        write_report_csv(report, target, order)
    from pyspark.sql import functions as F
    write_report_csv(report, target, [F.col("date").asc_nulls_first(), F.col("hits").desc(), "host"], replace=True)
    data_files = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert len(data_files) == 1
    text = open(os.path.join(target, data_files[0]), encoding="utf-8").read()
    assert text.startswith("date,host,hits\n,")
    back = read_report_csv(spark, target, REPORT_SCHEMA).collect()
    assert [tuple(r) for r in back] == [
        (None, " padded ", 2),
        (dt.date(2024, 3, 4), "plain.example.org", 1),
        (dt.date(2024, 3, 5), "line\nbreak", 9),
        (dt.date(2024, 3, 5), 'a,b"c', 3),
    ]


def test_empty_report_writes_header(spark, tmp_path):
    target = str(tmp_path / "empty.csv")
    write_report_csv(spark.createDataFrame([], REPORT_SCHEMA), target, ["date"])
    data_files = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert len(data_files) == 1
    assert open(os.path.join(target, data_files[0])).read().strip() == "date,host,hits"
    assert read_report_csv(spark, target, REPORT_SCHEMA).count() == 0


def test_folder_report_from_gzip_files(spark, tmp_path):
    from loglens.plans import pipeline

    root = tmp_path / "logs"
    write_gz(str(root / "a.gz"), [LINE.format(1, 1), LINE.format(1, 2), LINE.format(2, 3), "garbage"])
    write_gz(str(root / "b.gz"), [LINE.format(2, 4), LINE.format(2, 5), LINE.format(3, 6)])
    out = [(r.host, r.hits) for r in pipeline.folder_report(spark, str(root), "hosts", 1).collect()]
    assert out == [("h2.example.org", 3)]
    pipeline.folder_report(spark, str(root), "urls", 2, csv_root=str(tmp_path / "out"))
    assert os.path.isdir(tmp_path / "out" / "top2urlsperday.csv")
    with pytest.raises(ValueError):
        pipeline.folder_report(spark, str(root), "hosts", 0)


def test_lines_in_folder_anti_join_tier(spark):
    t = dt.datetime(2026, 3, 1)
    selected = [f"logs/s{i}.gz" for i in range(6)]
    files = spark.createDataFrame(
        [(p, "logs", p.split("/")[1], "www01", 1, t) for p in selected]
        + [("logs/n.txt", "logs", "n.txt", None, 1, t)], FILES_SCHEMA)
    lines = spark.createDataFrame(
        [(p, 1, p) for p in selected + ["logs/n.txt", "logs/uncatalogued.gz"]], LINE_SCHEMA)
    out = logfiles.lines_in_folder(lines, files, "logs", broadcast_limit=3)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan
    assert sorted(r.path for r in out.collect()) == selected


def test_spread_only_when_the_scan_has_few_splits(spark, tmp_path):
    many = str(tmp_path / "many")
    spark.range(4000).selectExpr("CAST(id AS STRING) AS path", "id AS line_no", "'x' AS value") \
        .repartition(16).write.parquet(many)
    scan = spark.read.parquet(many)
    assert scan.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert logfiles.spread_scan(scan, keys=["path", "line_no"]) is scan  # no shuffle added
    one = str(tmp_path / "one")
    spark.range(4000).selectExpr("CAST(id AS STRING) AS path", "id AS line_no", "'x' AS value") \
        .coalesce(1).write.parquet(one)
    spread = logfiles.spread_scan(spark.read.parquet(one), keys=["path", "line_no"])
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread.count() == 4000
