import datetime as dt

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from loglens.plans import pipeline, workspace
from loglens.streaming import streams
from loglens.streaming.daily_hits import DailyKeyHits, merge_new_files
from loglens.streaming.ingest import CleanLogTable
from tests.helpers import LINE_SCHEMA, bag

FILES_SCHEMA = "path string, folder string, file_name string, server string, size_bytes bigint, modified_at timestamp"


def line(host, day, hour=10, endpoint="/a", month="Mar"):
    return f'{host} - - [{day:02d}/{month}/2026:{hour:02d}:00:00 -0400] "GET {endpoint} HTTP/1.1" 200 10'


# Log files and lines made up for the test, with a broken line and a late one on purpose.
FILES = {
    "logs/a.gz": [line("a.example.org", 1), line("b.example.org", 1), line("a.example.org", 1), "broken"],
    "logs/b.gz": [line("a.example.org", 2), line("c.example.org", 1, 23)],  # a late line for day 1
    "logs/c.gz": [line("c.example.org", 2), line("c.example.org", 2), line("d.example.org", 30, month="Feb")],
    "logs/archive/x.gz": [line("z.example.org", 1)],
}


def tables(spark):
    lines = spark.createDataFrame([(p, i + 1, v) for p, vs in FILES.items() for i, v in enumerate(vs)], LINE_SCHEMA)
    t0 = dt.datetime(2026, 3, 1)
    files = spark.createDataFrame([
        (p, p.rsplit("/", 1)[0], p.rsplit("/", 1)[1], "www01", 1, t0 + dt.timedelta(hours=i))
        for i, p in enumerate(FILES)], FILES_SCHEMA)
    return lines, files


def expected_clean(spark):
    lines, files = tables(spark)
    from loglens.sources import logfiles
    return pipeline.clean_lines(logfiles.lines_in_folder(lines, files, "logs")).select(*pipeline.CLEAN_TABLE_COLUMNS)


def test_incremental_ingest_survives_a_stop(spark):
    lines, files = tables(spark)
    table = CleanLogTable(spark, workspace.fresh_dir(spark, "ingest-test"))
    first = files.where(F.col("path") == "logs/a.gz")
    counts = table.ingest(lines, first, "logs")
    assert counts["files"] == 1 and counts["rows_in"] == 4 and counts["rows_kept"] == 3
    table.stage(lines, files, "logs")  # stopped before its commit: must leave no trace in the table
    assert table.read().count() == 3
    counts = table.ingest(lines, files, "logs")
    assert counts["files"] == 2
    assert table.ingest(lines, files, "logs")["files"] == 0
    assert bag(table.read().collect()) == bag(expected_clean(spark).collect())


class _Stopped(RuntimeError):
    pass


class _StopsBeforeCommit(DailyKeyHits):
    def _commit(self, *args):
        raise _Stopped()


def test_daily_hits_merge_late_lines_exactly_once(spark):
    lines, files = tables(spark)
    root = workspace.fresh_dir(spark, "hits-test")
    merge_new_files(DailyKeyHits(spark, root), lines, files.where(F.col("path") == "logs/a.gz"), "logs")
    with pytest.raises(_Stopped):
        merge_new_files(_StopsBeforeCommit(spark, root), lines, files, "logs")
    table = DailyKeyHits(spark, root)
    merge_new_files(table, lines, files, "logs")
    merge_new_files(table, lines, files, "logs")
    got = {(r.date, r.host): r.hits for r in table.read().collect()}
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert got == {(d1, "a.example.org"): 2, (d1, "b.example.org"): 1, (d1, "c.example.org"): 1,
                   (d2, "a.example.org"): 1, (d2, "c.example.org"): 2, (None, "d.example.org"): 1}


def _land(spark, landing, paths, first):
    lines, _ = tables(spark)
    for i, p in enumerate(paths):
        lines.where(F.col("path") == p).coalesce(1).write.parquet(f"{landing}/{first + i:04d}")


def test_streams_resume_without_loss_or_repeats(spark):
    root = workspace.fresh_dir(spark, "stream-test")
    landing = f"{root}/landing"
    table = DailyKeyHits(spark, f"{root}/daily", report_k=1)
    order = ["logs/a.gz", "logs/b.gz", "logs/c.gz"]
    for wave, first in ([order[:1], 0], [order[1:], 1]):
        _land(spark, landing, wave, first)
        for start in (
            lambda src: streams.stream_clean_log(src, f"{root}/clean", f"{root}/ck-clean"),
            lambda src: streams.stream_hourly_hits(src, f"{root}/hourly", f"{root}/ck-hourly"),
            lambda src: streams.stream_log_quality(src, f"{root}/quality", f"{root}/ck-quality"),
            lambda src: streams.stream_top_per_day(src, table, f"{root}/ck-top"),
        ):
            q = start(streams.read_line_stream(spark, f"{landing}/*"))
            q.awaitTermination()
            assert q.exception() is None
    assert bag(streams.read_clean_log(spark, f"{root}/clean").collect()) == bag(expected_clean(spark).collect())
    hourly = {r.hour_start: r.hits for r in
              streams.read_latest_version(spark, f"{root}/hourly", streams.HOURLY_SCHEMA).collect()}
    assert hourly == {dt.datetime(2026, 3, 1, 10): 3, dt.datetime(2026, 3, 1, 23): 1,
                      dt.datetime(2026, 3, 2, 10): 3}
    quality = streams.read_latest_version(spark, f"{root}/quality", streams.QUALITY_SCHEMA).collect()[0]
    assert (quality.rows_in, quality.rows_kept, quality.rows_dropped) == (9, 8, 1)
    report = {(r.date, r.host, r.hits) for r in table.read_report().collect()}
    assert report == {(dt.date(2026, 3, 1), "a.example.org", 2), (dt.date(2026, 3, 2), "c.example.org", 2),
                      (None, "d.example.org", 1)}


def test_gzip_stream_appends_each_line_once(spark, tmp_path):
    import gzip
    import os

    from loglens.sources import logfiles

    landing = tmp_path / "logs"
    os.makedirs(landing / "archive")

    def land(name, rows):
        with gzip.open(landing / name, "wt", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")

    land("a.gz", FILES["logs/a.gz"])
    land("archive/x.gz", FILES["logs/archive/x.gz"])
    (landing / "notes.txt").write_text("not a log\n")
    root = workspace.fresh_dir(spark, "gzip-stream-test")
    table = CleanLogTable(spark, f"{root}/table")

    def run():
        q = streams.stream_gzip_clean_log(logfiles.read_gzip_stream(spark, str(landing)), table, f"{root}/ck")
        q.awaitTermination()
        assert q.exception() is None

    run()
    land("b.gz", FILES["logs/b.gz"])
    land("c.gz", FILES["logs/c.gz"])
    run()
    got = bag((r.path.rsplit("/", 1)[-1], *list(r)[1:]) for r in table.read().collect())
    want = bag((r.path.rsplit("/", 1)[-1], *list(r)[1:]) for r in expected_clean(spark).collect())
    assert got == want


def test_replayed_micro_batches_change_nothing(spark):
    lines, _ = tables(spark)
    batch = lines.where(F.col("path") == "logs/a.gz")
    root = workspace.fresh_dir(spark, "replay-test")
    table = DailyKeyHits(spark, f"{root}/daily", report_k=1)
    assert streams.merge_line_batch(table, batch, 0)
    assert not streams.merge_line_batch(table, batch, 0)  # the same batch again, as after a restart
    got = {(r.date, r.host): r.hits for r in table.read().collect()}
    assert got == {(dt.date(2026, 3, 1), "a.example.org"): 2, (dt.date(2026, 3, 1), "b.example.org"): 1}
    assert table.read_report().count() == 1
    result = spark.createDataFrame([(1, 2)], "rows_in bigint, rows_kept bigint")
    assert streams.publish_version(result, 0, f"{root}/quality")
    assert not streams.publish_version(result, 0, f"{root}/quality")
    assert streams.read_latest_version(spark, f"{root}/quality", "rows_in bigint, rows_kept bigint").count() == 1
    ingest = CleanLogTable(spark, f"{root}/clean")
    from loglens.streaming.ledger import Run
    ingest.append_lines(batch, Run(0, "first"))
    ingest.append_lines(batch, Run(0, "again"))
    assert ingest.read().count() == 3


def test_a_published_result_is_made_by_many_tasks(spark):
    def task(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64())], ["task"])

    root = workspace.fresh_dir(spark, "publish-test")
    assert streams.publish_version(spark.range(0, 8, 1, 4).mapInArrow(task, "task bigint"), 0, root)
    published = streams.read_latest_version(spark, root, "task bigint")
    assert len(published.inputFiles()) == 1
    assert sorted({r.task for r in published.collect()}) == [0, 1, 2, 3]


def test_late_line_is_added_to_its_day(spark):
    table = DailyKeyHits(spark, workspace.fresh_dir(spark, "late-test"), report_k=2)
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    schema = "date date, host string, hits bigint"
    first = [(d1, f"h{i}.example.org", i + 1) for i in range(40)] + [(None, "h1.example.org", 7), (d2, "h2.example.org", 5)]
    table.merge(spark.createDataFrame(first, schema), table.ledger.start())
    late = [(d1, "h3.example.org", 100), (None, "h2.example.org", 9)]
    run = table.ledger.start()
    table.merge(spark.createDataFrame(late, schema), run)
    republished = table.ledger.read("report", table.schema).where(F.col("run") == run.name.split("=")[1])
    assert {r.date for r in republished.collect()} == {d1, None}  # the day without new lines keeps its report
    got = {r.host: r.hits for r in table.read().where(F.col("date") == d1).collect()}
    assert got["h3.example.org"] == 104 and len(got) == 40 and sum(got.values()) == sum(range(1, 41)) + 100
    report = {(r.date, r.host, r.hits) for r in table.read_report().collect()}
    assert report == {(d1, "h3.example.org", 104), (d1, "h39.example.org", 40), (d2, "h2.example.org", 5),
                      (None, "h2.example.org", 9), (None, "h1.example.org", 7)}


def test_runs_continue_after_a_reopened_table(spark):
    lines, files = tables(spark)
    root = workspace.fresh_dir(spark, "reopen-test")
    CleanLogTable(spark, root).ingest(lines, files.where(F.col("path") == "logs/a.gz"), "logs")
    CleanLogTable(spark, root).ingest(lines, files.where(F.col("path") != "logs/c.gz"), "logs")
    table = CleanLogTable(spark, root)
    assert table.ledger.run_ids() == [1, 2]
    assert table.ingest(lines, files, "logs")["run_id"] == 3
    assert table.ingest(lines, files, "logs")["files"] == 0
    assert bag(table.read().collect()) == bag(expected_clean(spark).collect())
