"""Structured Streaming jobs over log lines as they land.

Lines arrive as files in a landing folder, each file holding the lines of
one log file as (path, line_no, value). Spark's file source takes the files
oldest first, a bounded number per micro-batch, and records in the
checkpoint which files it has taken; every job below resumes from that
checkpoint after a stop without losing or repeating a file.

* ``stream_clean_log`` appends clean rows through the Parquet file sink,
  whose own commit log makes each micro-batch land exactly once.
* ``stream_hourly_hits`` and ``stream_log_quality`` keep running aggregates
  in the checkpointed state store, with no watermark, so no late line is
  ever discarded; both results are small (one row per hour, one row) and
  each micro-batch publishes the whole result as a new version.
* ``stream_top_per_day`` merges each micro-batch's counts into a
  ``DailyKeyHits`` table, numbered by the batch id, so a replayed batch is
  recognised and skipped, and republishes the report of the days it touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import quality, ranking
from loglens.plans import pipeline
from loglens.sources import logfiles
from loglens.streaming.daily_hits import DailyKeyHits
from loglens.streaming.ingest import CleanLogTable
from loglens.streaming.ledger import Run, committed_folders, committed_run_ids

LINE_SCHEMA = "path string, line_no bigint, value string"
HOURLY_SCHEMA = "hour_start timestamp_ntz, hits bigint"


def read_line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stream the line files of ``landing`` (a folder or glob), oldest first."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", logfiles.MAX_FILE_AGE)
        .parquet(landing)
    )


def start_stream(writer, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Clean rows ----------------------------------------------------------------------------------

def stream_clean_log(lines: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append the clean rows (path, line_no and the clean columns) of arriving lines to ``out_dir``."""
    clean = pipeline.clean_lines(lines).select(*pipeline.CLEAN_TABLE_COLUMNS)
    writer = clean.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return start_stream(writer, checkpoint, available_now, "stream_clean_log")


def stream_gzip_clean_log(gzip_lines: DataFrame, table: CleanLogTable, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append the clean rows of gzip log files as they land, numbering each file's lines.

    ``gzip_lines`` comes from ``logfiles.read_gzip_stream``. Each micro-batch
    numbers its files' lines, then appends them to ``table`` as run number
    ``batch_id``; the run ledger makes a replayed batch a no-op.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        table.append_lines(logfiles.number_lines(batch), table.ledger.start_at(batch_id))

    writer = gzip_lines.writeStream.foreachBatch(append)
    return start_stream(writer, checkpoint, available_now, "stream_gzip_clean_log")


def read_clean_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows the clean-log stream committed (the sink's log skips unfinished batches)."""
    return spark.read.parquet(out_dir)


# Versioned small results -----------------------------------------------------------------------

def publish_version(batch: DataFrame, batch_id: int, out_root: str, files: int | None = 1) -> bool:
    """Store a micro-batch's result as version ``batch_id`` under ``out_root``, in ``files`` files at most.

    A replayed batch (after a stop between the write and the checkpoint
    commit) finds its version already complete and writes nothing; returns
    whether it wrote. Only the finished rows come together in these files; the tasks
    that make them stay apart, each with the memory of its own part.
    """
    if batch_id in committed_run_ids(batch.sparkSession, out_root):
        return False
    run = Run(batch_id, uuid.uuid4().hex[:12])
    batch = batch.repartition(files) if files else batch
    batch.write.mode("errorifexists").parquet(f"{out_root}/{run.name}")
    return True


def _publish_versions(out_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch, batch_id, out_root)

    return write


def read_latest_version(spark: SparkSession, out_root: str, schema: str) -> DataFrame:
    """The latest completely written version of a published result."""
    versions = committed_folders(spark, out_root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[-1])


def stream_hourly_hits(lines: DataFrame, out_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep requests per clock hour (as written) current; late lines count in their hour."""
    clean = pipeline.clean_lines(lines, keep_log_ts=True).where(F.col("log_ts").isNotNull())
    hourly = clean.groupBy(F.date_trunc("hour", "log_ts").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("hits")
    )
    writer = hourly.writeStream.outputMode("complete").foreachBatch(_publish_versions(out_root))
    return start_stream(writer, checkpoint, available_now, "stream_hourly_hits")


def stream_log_quality(lines: DataFrame, out_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the quality figures of all lines so far current: one row, as log_quality_report."""
    figures = quality.log_quality_report(pipeline.parse_lines(lines))
    writer = figures.writeStream.outputMode("complete").foreachBatch(_publish_versions(out_root))
    return start_stream(writer, checkpoint, available_now, "stream_log_quality")


QUALITY_SCHEMA = ", ".join(f"{c} bigint" for c in quality.QUALITY_COLUMNS)


# Daily top-K ------------------------------------------------------------------------------------

def merge_line_batch(table: DailyKeyHits, batch: DataFrame, batch_id: int) -> bool:
    """Merge the clean-line counts of one micro-batch into ``table`` as merge ``batch_id``.

    A batch that a completed merge already holds is skipped; returns whether it merged.
    """
    if batch_id in table.ledger.run_ids():
        return False
    delta = ranking.daily_hits(pipeline.clean_lines(batch), table.key)
    table.merge(delta, table.ledger.start_at(batch_id))
    return True


def stream_top_per_day(lines: DataFrame, table: DailyKeyHits, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep a daily top-K report of ``table.key`` current while lines arrive.

    Each micro-batch counts its clean lines per (date, key) and adds them
    to ``table`` as run number ``batch_id``; the table republishes the
    report of the days the batch touched. Late lines count toward the date
    written in them.
    """
    if table.report_k is None:
        raise ValueError("the table needs a report K to publish a top-K report")
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: merge_line_batch(table, batch, batch_id))
    return start_stream(writer, checkpoint, available_now, f"stream_top_{table.key}_per_day")

