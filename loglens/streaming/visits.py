"""Visits kept current while log lines stream in, late lines included.

Each micro-batch adds one short row per host and half hour to a table that only grows: when its first and last request
came, how many there were, and their bytes. Such rows of one half hour add up in any order, so a late
line can begin a visit, extend one or join two. After that, all visits of the hosts in the batch are published
anew; of each host, the latest ones count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.visitors import half_hours, visits
from loglens.plans import pipeline
from loglens.streaming.ledger import committed_folders
from loglens.streaming.streams import publish_version, start_stream

SLOTS = "host string, slot timestamp_ntz, first timestamp_ntz, last timestamp_ntz, requests bigint, bytes bigint"
VISITS = "host string, started_at timestamp_ntz, ended_at timestamp_ntz, requests bigint, bytes bigint"


def _table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    folders = committed_folders(spark, root)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def add_lines(lines: DataFrame, batch_id: int, root: str) -> None:
    """Add one batch of lines to the tables below ``root``. A batch that is there already changes nothing."""
    spark = lines.sparkSession
    publish_version(half_hours(pipeline.timed_requests(lines)), batch_id, f"{root}/half-hours", files=None)
    known = _table(spark, f"{root}/half-hours", SLOTS)
    touched = spark.read.schema(SLOTS).parquet(committed_folders(spark, f"{root}/half-hours")[-1]).select("host").distinct()
    updated = visits(known.join(touched, "host", "left_semi")).withColumn("batch", F.lit(batch_id).cast("bigint"))
    publish_version(updated, batch_id, f"{root}/visits", files=None)


def read_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every visit so far: host, started_at, ended_at, requests and bytes."""
    updates = _table(spark, f"{root}/visits", f"{VISITS}, batch bigint")
    latest = updates.groupBy("host").agg(F.max("batch").alias("batch"))
    return updates.join(latest, ["host", "batch"]).drop("batch")


def stream_visits(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the visits below ``root`` current while lines arrive; no line is too late."""
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: add_lines(batch, batch_id, root))
    return start_stream(writer, checkpoint, available_now, "stream_visits")
