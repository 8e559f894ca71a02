"""A stored table of hits per (date, key) that grows as log lines arrive.

Every run appends its own counts as Parquet, partitioned by date, and reading adds them up. Late lines thus count toward
older days without rewriting them. With a report, each run also publishes the top K of the days
it touched; of each day, the latest report counts. NULL dates form a day of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import ranking
from loglens.plans import pipeline
from loglens.sources import logfiles
from loglens.streaming.ledger import Run, RunLedger


class DailyKeyHits:
    """Hits per (date, ``key``) kept current by repeated runs, with a daily top-K report if ``report_k`` is given."""

    def __init__(self, spark: SparkSession, root: str, key: str = "host", report_k: int | None = None):
        self.spark = spark
        self.key = key
        self.schema = f"`{key}` string, hits bigint, date date"
        self.report_k = ranking.check_k(report_k) if report_k is not None else None
        self.ledger = RunLedger(spark, root)

    def read(self) -> DataFrame:
        """The stored table: date, key, hits."""
        return self._added_up(self.ledger.read("hits", self.schema))

    def _added_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy("date", self.key).agg(F.sum("hits").alias("hits"))

    def read_report(self) -> DataFrame:
        """The latest top-K report of every day: date, key, hits."""
        reports = self.ledger.read("report", self.schema)
        latest = reports.groupBy(F.col("date").alias("day")).agg(F.max("run").alias("latest"))
        same_day = F.col("date").eqNullSafe(F.col("day")) & (F.col("run") == F.col("latest"))
        return reports.join(latest, same_day, "left_semi").select("date", self.key, "hits")

    def merge(self, counts: DataFrame, run: Run, taken: DataFrame | None = None) -> None:
        """Add ``counts`` (date, key, hits) to the table as run ``run``; ``taken`` lists the files they come from."""
        self._append("hits", counts, run)
        if self.report_k is not None:
            known = self.ledger.read("hits", self.schema, run)
            days = known.where(F.col("run") == run.name.split("=")[1]).select(F.col("date").alias("day")).distinct()
            touched = known.join(days, F.col("date").eqNullSafe(F.col("day")), "left_semi")
            self._append("report", ranking.top_ranked(self._added_up(touched), self.report_k), run)
        self._commit(run, taken)

    def _append(self, part: str, rows: DataFrame, run: Run) -> None:
        # Rebalancing gives about one file per day, and lets adaptive execution split a heavy day over several tasks.
        rows = rows.select("date", self.key, F.col("hits").cast("bigint").alias("hits")).hint("rebalance", "date")
        rows.write.partitionBy("date").parquet(f"{self.ledger.root}/{part}/{run.name}")

    def _commit(self, run: Run, taken: DataFrame | None) -> None:
        self.ledger.commit(run, taken)


def merge_new_files(table: DailyKeyHits, lines: DataFrame, files: DataFrame, folder: str) -> dict:
    """One run: count the clean lines of the files that no run took yet, and add them."""
    run = table.ledger.start()
    batch = table.ledger.new_files(files, folder, run)
    n_files = batch.count()
    if n_files == 0:
        return {"run_id": None, "files": 0}
    batch_lines = lines.join(logfiles.bounded_broadcast(batch, logfiles.BROADCAST_FILE_LIMIT), "path", "left_semi")
    table.merge(ranking.daily_hits(pipeline.clean_lines(batch_lines), table.key), run, taken=batch)
    return {"run_id": run.run_id, "files": n_files}
