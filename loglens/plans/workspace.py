"""Where jobs keep state and intermediate tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that keep durable state or cut lineage write below it. A session in local mode that
    names none gets a new temporary folder, because all its tasks run on this machine. On a
    cluster a missing setting is an error: a machine-local folder would lose data there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext.setCheckpointDir adds a folder of its own below the one given.
        return current.rstrip("/").rsplit("/", 1)[0]
    if spark.sparkContext.master.split("[")[0] == "local":
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _stored_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage on storage that outlives executors. It also tells Spark the table's
    true size, so a join ships it to every task only when it is small, and shuffles otherwise.
    """
    return _stored_at(df, fresh_dir(df.sparkSession, name))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a `stored` for tables that only serve a job on its way, and removes them when the block ends.

    What the job returns must not read them any more: store it with `stored` inside the block.
    """
    folder = fresh_dir(spark, "scratch")
    try:
        yield lambda df, name: _stored_at(df, f"{folder}/{name}-{uuid.uuid4().hex[:8]}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
