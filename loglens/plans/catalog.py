"""Log jobs over a folder of catalogued log tables.

A table folder holds one Parquet table per name:

* ``log_files``: one row per file under the log root (path, folder,
  file_name, server, size_bytes, modified_at);
* ``access_lines``: one row per text line of each file (path, line_no, value);
* ``parsed_log``: log records already split into the seven fields by an
  upstream parser (host, time, method, endpoint, protocol, status,
  content_size).

Each function takes the session and the table folder and returns a lazy
DataFrame; only a write that a job exists for runs eagerly. Jobs over the
log root read the ``*.gz`` files directly inside folder ``logs`` unless told
otherwise.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import cleaning, parsing, quality, ranking, traffic
from loglens.plans import pipeline
from loglens.sources import logfiles
from loglens.sources.report_csv import read_report_csv, write_report_csv

LOG_FOLDER = "logs"
DEFAULT_K = 3


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a table folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _parsed_log(spark, tables_dir):
    # Cleaning parsed rows is cheap per row, so a single-split scan is not worth a shuffle.
    return read_table(spark, tables_dir, "parsed_log")


def _lines(spark, tables_dir):
    # Regex parsing dominates line jobs: spread a single-split scan over the cores first.
    return logfiles.spread_scan(read_table(spark, tables_dir, "access_lines"), keys=["path", "line_no"])


def _files(spark, tables_dir):
    return read_table(spark, tables_dir, "log_files")


def _clean(spark, tables_dir):
    return cleaning.clean_access_log(_parsed_log(spark, tables_dir))


# Building blocks over the upstream parsed table -------------------------------------------

def fill_nulls(spark: SparkSession, tables_dir: str, column: str = "content_size", value=0) -> DataFrame:
    """parsed_log with NULL in ``column`` replaced by ``value``."""
    return cleaning.fill_nulls(_parsed_log(spark, tables_dir), column, value)


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """parsed_log with '' turned into NULL in every text column."""
    return cleaning.blank_to_null(_parsed_log(spark, tables_dir))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """parsed_log rows without a NULL in any column."""
    return cleaning.drop_incomplete_rows(_parsed_log(spark, tables_dir))


def log_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed_log time text with the wall-clock date-time it names: time, log_ts."""
    return cleaning.with_log_timestamp(_parsed_log(spark, tables_dir).select("time"))


def log_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """parsed_log with its time text replaced by the calendar date, as the last column."""
    return cleaning.log_date(_parsed_log(spark, tables_dir))


def clean_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests of parsed_log."""
    return _clean(spark, tables_dir)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every parsed_log column, in one pass."""
    return quality.null_profile(_parsed_log(spark, tables_dir))


def row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """parsed_log rows before cleaning, after it, and dropped."""
    return quality.row_audit(_parsed_log(spark, tables_dir))


def daily_hits(spark: SparkSession, tables_dir: str, column: str = "host") -> DataFrame:
    """Clean requests per day and value of ``column``: date, key, hits."""
    return ranking.daily_hits(_clean(spark, tables_dir), column, key_name="key")


def daily_dense_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts of each day with hits and dense rank: date, host, hits, rank."""
    return ranking.daily_dense_rank(_clean(spark, tables_dir), "host")


def top_k_per_day(spark: SparkSession, tables_dir: str, column: str = "host", k: int = DEFAULT_K) -> DataFrame:
    """Keys of ``column`` among the K highest distinct hit counts of each day: date, key, hits."""
    return ranking.top_k_per_day(_clean(spark, tables_dir), column, k, key_name="key")


def top_hosts_per_day(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top K hosts of each day, ties included."""
    return ranking.top_hosts_per_day(_clean(spark, tables_dir), k)


def top_urls_per_day(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top K URLs of each day, ties included."""
    return ranking.top_urls_per_day(_clean(spark, tables_dir), k)


def top_hosts_overall(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top K hosts over the whole log, ties included."""
    return ranking.top_overall(_clean(spark, tables_dir), "host", k)


def top_urls_overall(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top K URLs over the whole log, ties included."""
    return ranking.top_overall(_clean(spark, tables_dir), "endpoint", k)


def top_error_urls_per_day(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top K URLs of each day by 4xx and 5xx responses, ties included."""
    return ranking.top_error_urls_per_day(_clean(spark, tables_dir), k)


def daily_distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts and URLs per day."""
    return traffic.daily_distinct_visitors(_clean(spark, tables_dir))


def write_report_csv_roundtrip(spark: SparkSession, tables_dir: str, target: str,
                               k: int = DEFAULT_K, replace: bool = False) -> DataFrame:
    """Write the daily top-K hosts report of parsed_log as one CSV file in ``target``.

    Returns the file read back with its header as date, host, hits.
    """
    report = ranking.top_hosts_per_day(_clean(spark, tables_dir), k)
    write_report_csv(report, target, [F.col("date").asc_nulls_first(), F.col("hits").desc(), F.col("host")],
                     replace)
    return read_report_csv(spark, target, "date date, host string, hits bigint")


# Field extraction over raw lines -----------------------------------------------------------

def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of access_lines split into its seven fields, keyed by path and line_no."""
    return parsing.parse_access_log(_lines(spark, tables_dir))


def extract_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client host of every line: path, line_no, host."""
    return parsing.extract_host(_lines(spark, tables_dir))


def extract_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request time text of every line: path, line_no, time."""
    return parsing.extract_time(_lines(spark, tables_dir))


def extract_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method, endpoint and protocol of every line."""
    return parsing.extract_request(_lines(spark, tables_dir))


def extract_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP status of every line."""
    return parsing.extract_status(_lines(spark, tables_dir))


def extract_content_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response size of every line."""
    return parsing.extract_content_size(_lines(spark, tables_dir))


def row_audit_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, kept and dropped for every file under the log root."""
    return pipeline.row_audit_per_file(_lines(spark, tables_dir))


# Jobs over the log folder ---------------------------------------------------------------------

def input_file_selection(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Every file under the log root with whether a job over ``folder`` reads it."""
    return logfiles.input_file_selection(_files(spark, tables_dir), folder)


def scan_gzip_logs(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Lines of the ``*.gz`` files directly inside ``folder``: path, line_no, value."""
    return logfiles.lines_in_folder(read_table(spark, tables_dir, "access_lines"), _files(spark, tables_dir), folder)


def log_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The line table, spread for parsing, and the file catalog."""
    return _lines(spark, tables_dir), _files(spark, tables_dir)


def top_hosts_report(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, folder: str = LOG_FOLDER,
                     csv_root: str | None = None, replace: bool = False) -> DataFrame:
    """Daily top-K hosts of the log folder, optionally written as one CSV file."""
    return pipeline.top_report(_lines(spark, tables_dir), _files(spark, tables_dir), folder, "hosts", k,
                               csv_root, replace)


def top_urls_report(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, folder: str = LOG_FOLDER,
                    csv_root: str | None = None, replace: bool = False) -> DataFrame:
    """Daily top-K URLs of the log folder, optionally written as one CSV file."""
    return pipeline.top_report(_lines(spark, tables_dir), _files(spark, tables_dir), folder, "urls", k,
                               csv_root, replace)


def top_hosts_and_urls_report(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                              folder: str = LOG_FOLDER, csv_root: str | None = None,
                              replace: bool = False) -> DataFrame:
    """Both daily top-K reports of the log folder from one pass."""
    return pipeline.top_hosts_and_urls_report(_lines(spark, tables_dir), _files(spark, tables_dir), folder, k,
                                              csv_root, replace)


def build_clean_log_table(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER,
                          target: str | None = None, replace: bool = False) -> DataFrame:
    """The clean request table of the log folder, optionally written as Parquet."""
    return pipeline.build_clean_log_table(_lines(spark, tables_dir), _files(spark, tables_dir), folder,
                                          target, replace)


def access_log_report(spark: SparkSession, tables_dir: str, report: str = "hosts", k: int = DEFAULT_K,
                      folder: str = LOG_FOLDER, csv_root: str | None = None, replace: bool = False) -> DataFrame:
    """The log job of a folder: the chosen daily top-K report ('hosts' or 'urls'), optionally as CSV."""
    return pipeline.top_report(_lines(spark, tables_dir), _files(spark, tables_dir), folder, report, k,
                               csv_root, replace)


def cache_clean_log(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """The clean request table of the log folder, kept in memory (spilling to disk) for later queries.

    The caller releases it with ``unpersist()``; ``pipeline.cached`` does both
    around a block of queries.
    """
    return pipeline.build_clean_log_table(_lines(spark, tables_dir), _files(spark, tables_dir), folder).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def log_quality_report(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Lines read, kept, dropped and missing per field for the log folder."""
    return pipeline.log_quality_report(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def rejected_lines(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER,
                   target: str | None = None, replace: bool = False) -> DataFrame:
    """Lines of the log folder that cleaning drops, with the fields each lacks."""
    return pipeline.rejected_lines(_lines(spark, tables_dir), _files(spark, tables_dir), folder, target, replace)


def rejection_summary(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Dropped lines of the log folder per combination of missing fields."""
    return pipeline.rejection_summary(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def daily_traffic(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Requests and bytes per day for the log folder."""
    return pipeline.daily_traffic(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def status_classes_per_day(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Responses per day and status class for the log folder."""
    return pipeline.status_classes_per_day(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def hits_per_server_per_day(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Requests and bytes per day and server for the log folder."""
    return pipeline.hits_per_server_per_day(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def hourly_hits(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Requests per clock hour as written, for the log folder."""
    return pipeline.hourly_hits(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def approx_distinct_hosts_per_day(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Estimated distinct hosts per day for the log folder."""
    return pipeline.approx_distinct_hosts_per_day(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def approx_top_hosts_per_day(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Heavy-hitter hosts per day with estimated hits."""
    return pipeline.approx_top_per_day(_lines(spark, tables_dir), _files(spark, tables_dir), folder, "hosts")


def approx_top_urls_per_day(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Heavy-hitter URLs per day with estimated hits."""
    return pipeline.approx_top_per_day(_lines(spark, tables_dir), _files(spark, tables_dir), folder, "urls")


def visits_per_day(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Visits per day and host for the log folder; a visit ends after 30 minutes without a request."""
    return pipeline.visits_per_day(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def broken_urls(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """URLs of the log folder that once answered but have only failed since."""
    return pipeline.broken_urls(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def probing_hosts(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Hosts of the log folder that ask for URLs never served to anyone."""
    return pipeline.probing_hosts(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def visitor_retention(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """How many hosts first seen on a day come back on each later day, for the log folder."""
    return pipeline.visitor_retention(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def late_lines_per_file(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Lines written before the day in the name of their file, per file of the log folder."""
    return pipeline.late_lines_per_file(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def url_transitions(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Which URL visitors of the log folder request next after each URL."""
    return pipeline.url_transitions(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def url_rank(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """How important each URL of the log folder is on the ways of its visitors."""
    return pipeline.url_rank(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def detect_crawlers(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Every host of the log folder with a crawler's signs, a score and a verdict."""
    return pipeline.detect_crawlers(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def error_bursts(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Periods of many failures in the log folder, with the hosts active in them."""
    return pipeline.error_bursts(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def recovery_times(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Outages of the URLs in the log folder, and how long each lasted."""
    return pipeline.recovery_times(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def hourly_anomalies(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Hours of the log folder with far more or far less traffic than usual."""
    return pipeline.hourly_anomalies(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def url_templates(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """The URLs of the log folder, grouped by their fixed parts."""
    return pipeline.url_templates(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def size_quantiles_per_url(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Quantiles of the response sizes per day and URL of the log folder."""
    return pipeline.size_quantiles_per_url(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def frequent_paths(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Sequences of URLs that many visits of the log folder take one directly after another."""
    return pipeline.frequent_paths(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def peak_visits_per_day(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """The most visits under way at once on each day of the log folder, and when."""
    return pipeline.peak_visits_per_day(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def log_gaps(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Periods of an hour or more in which a server of the log folder logged nothing."""
    return pipeline.log_gaps(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def heavy_networks(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """Networks that send at least 1 % of all requests in the log folder."""
    return pipeline.heavy_networks(_lines(spark, tables_dir), _files(spark, tables_dir), folder)


def publishable_log(spark: SparkSession, tables_dir: str, folder: str = LOG_FOLDER) -> DataFrame:
    """The clean requests of the log folder in a form that can be given away."""
    return pipeline.publishable_log(_lines(spark, tables_dir), _files(spark, tables_dir), folder)
