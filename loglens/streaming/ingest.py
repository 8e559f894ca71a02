"""Append the clean rows of newly arrived log files to a stored table.

Each run takes every selected file whose path no completed run took, parses and cleans its lines, and
appends them as the run's own folder of the table. The list of files it took is written last. The
stored table is the union of the row folders of completed runs, so it is appended to, never
rewritten, and a stopped run leaves nothing that a reader or the next run would count.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import cleaning
from loglens.plans import pipeline
from loglens.sources import logfiles
from loglens.streaming.ledger import Run, RunLedger

log = logging.getLogger(__name__)

CLEAN_TABLE_SCHEMA = (
    "path string, line_no bigint, host string, method string, endpoint string, protocol string, "
    "status int, content_size int, date date"
)


@dataclass
class PendingRun:
    """A run whose rows are written but not yet recorded as complete."""

    run: Run
    taken: DataFrame
    files: int
    rows_in: int
    rows_kept: int


class CleanLogTable:
    """An append-only clean request table fed one run of new log files at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = RunLedger(spark, self.root)

    def stage(self, lines: DataFrame, files: DataFrame, folder: str) -> PendingRun | None:
        """Write the clean rows of the files not taken yet; None when there is none."""
        run = self.ledger.start()
        batch = self.ledger.new_files(files, folder, run)
        n_files = batch.count()
        if n_files == 0:
            return None
        batch_lines = lines.join(logfiles.bounded_broadcast(batch, logfiles.BROADCAST_FILE_LIMIT), "path",
                                 "left_semi")
        return self._append(batch_lines, run, batch, n_files)

    def _append(self, lines: DataFrame, run: Run, taken: DataFrame, n_files: int) -> PendingRun:
        parsed, obs = pipeline.quality_observation(pipeline.parse_lines(lines), f"ingest-{run.name}")
        clean = cleaning.clean_access_log(parsed).select(*pipeline.CLEAN_TABLE_COLUMNS)
        clean.write.mode("errorifexists").parquet(f"{self.root}/rows/{run.name}")
        figures = obs.get
        return PendingRun(run, taken, n_files, int(figures.get("rows_in", 0)), int(figures.get("rows_kept", 0)))

    def commit(self, pending: PendingRun) -> dict:
        """Record a staged run as complete and return its row counts."""
        self.ledger.commit(pending.run, pending.taken)
        counts = {
            "run_id": pending.run.run_id,
            "files": pending.files,
            "rows_in": pending.rows_in,
            "rows_kept": pending.rows_kept,
            "rows_dropped": pending.rows_in - pending.rows_kept,
        }
        log.info("clean log table %s: %s", self.root, counts)
        return counts

    def ingest(self, lines: DataFrame, files: DataFrame, folder: str) -> dict:
        """One run: take the new files of ``folder`` and append their clean rows."""
        pending = self.stage(lines, files, folder)
        if pending is None:
            return {"run_id": None, "files": 0, "rows_in": 0, "rows_kept": 0, "rows_dropped": 0}
        return self.commit(pending)

    def append_lines(self, lines: DataFrame, run: Run) -> dict:
        """Append the clean rows of ``lines`` (path, line_no, value) as run ``run``.

        For a stream's micro-batch numbered by its batch id: a batch that a
        completed run already holds is skipped, so a replay adds nothing.
        """
        if run.run_id in self.ledger.run_ids():
            return {"run_id": run.run_id, "files": 0, "rows_in": 0, "rows_kept": 0, "rows_dropped": 0}
        files = lines.select("path").distinct()
        return self.commit(self._append(lines, run, files, files.count()))

    def read(self) -> DataFrame:
        """The stored table: clean rows of every completed run."""
        return self.ledger.read("rows", CLEAN_TABLE_SCHEMA).drop("run")
