"""The log jobs as a scheduler runs them: each keeps what it makes and logs the quality of its input.

Outputs go to new folders below the cluster's shared folder. The functions return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.plans import catalog, pipeline
from loglens.plans.workspace import fresh_dir


def _report(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    lines, files = catalog.log_tables(spark, tables_dir)
    return pipeline.top_report(lines, files, catalog.LOG_FOLDER, report, catalog.DEFAULT_K, run=True)


def top_hosts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily top hosts of the log folder."""
    return _report(spark, tables_dir, "hosts")


def top_urls_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily top URLs of the log folder."""
    return _report(spark, tables_dir, "urls")


def access_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily top hosts of the log folder, also written as one CSV file."""
    return catalog.access_log_report(spark, tables_dir, csv_root=fresh_dir(spark, "access-log-report"))


def build_clean_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean request table of the log folder, written as Parquet."""
    return catalog.build_clean_log_table(spark, tables_dir, target=fresh_dir(spark, "clean-log"))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table: lines that cleaning drops, with the fields each lacks."""
    return catalog.rejected_lines(spark, tables_dir, target=fresh_dir(spark, "rejected-lines"))
