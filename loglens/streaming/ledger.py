"""Which files the completed runs of a table took.

Every run appends folders of its own (named by run number and a random attempt id) and writes the
list of its files last. Spark marks a finished write with ``_SUCCESS``, so a run with that mark on its list
is complete. Anything else is the leftover of an attempt that stopped: it is never read and never
removed. A run stopped at any point and started again therefore neither loses nor repeats work.

One writer per table at a time is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loglens.sources import logfiles

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders of ``folder`` holding a completed Spark write, sorted by name."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        if status.isDirectory():
            sub = status.getPath()
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sub, SUCCESS_MARKER)
            if fs.exists(marker):
                out.append(sub.toString())
    return sorted(out)


def run_id_of(folder: str) -> int:
    """Run number of a folder named ``run=NNNNNNNNNN-attempt``."""
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    return int(name.split("=", 1)[1].split("-", 1)[0])


def committed_run_ids(spark: SparkSession, folder: str) -> list[int]:
    """Run numbers of the completed run folders directly inside ``folder``, ascending."""
    return sorted(run_id_of(p) for p in committed_folders(spark, folder))


@dataclass(frozen=True)
class Run:
    """One attempt at a run: its number and the folder name that marks its outputs."""

    run_id: int
    attempt: str

    @property
    def name(self) -> str:
        return f"run={self.run_id:010d}-{self.attempt}"


class RunLedger:
    """The completed runs of the table below ``root``, each with the files it took."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_ids(self) -> list[int]:
        """Numbers of the completed runs, ascending."""
        return committed_run_ids(self.spark, f"{self.root}/files")

    def start(self) -> Run:
        """A new attempt at the next run number."""
        return self.start_at(max(self.run_ids(), default=0) + 1)

    def start_at(self, run_id: int) -> Run:
        """A new attempt at a given run number (for runs numbered by a stream's batch id)."""
        return Run(run_id, uuid.uuid4().hex[:12])

    def read(self, part: str, schema: str, *others: Run) -> DataFrame:
        """What completed runs, and the ``others``, wrote below ``part``, with the folder name of each run as ``run``."""
        names = [path.rsplit("/", 1)[-1] for path in committed_folders(self.spark, f"{self.root}/files")] + [r.name for r in others]
        schema = f"{schema}, run string"
        if not names:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{part}"
        return self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{name}" for name in names])

    def new_files(self, files: DataFrame, folder: str, run: Run) -> DataFrame:
        """Paths of the log files in ``folder`` that no completed run took.

        They are written and read back, so all steps of the run see the same files while the folder grows.
        """
        listed = f"{self.root}/listed/{run.name}"
        taken = self.read("files", "path string").select("path")
        logfiles.selected_files(files, folder).select("path").join(taken, "path", "left_anti").write.parquet(listed)
        return self.spark.read.schema("path string").parquet(listed)

    def commit(self, run: Run, files: DataFrame | None = None) -> None:
        """Record ``run`` as complete, with the paths it took. This is the run's last write."""
        files = self.spark.createDataFrame([], "path string") if files is None else files.select("path")
        files.coalesce(1).write.parquet(f"{self.root}/files/{run.name}")
