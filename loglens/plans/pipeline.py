"""End-to-end log jobs: from selected log lines to reports and tables.

Every job is one lazy plan over the line table: scan, one parsing pass,
one cleaning filter, then the job's own aggregation. Nothing is cached
unless the caller asks (``cached``); the only actions are the ones a job
exists to perform (a CSV or table write), plus a small check on the file
catalog that fails fast when the folder holds no log file and bounds what
is broadcast.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loglens.functions import fields
from loglens.operators import approx, cleaning, crawlers, journeys, networks, outages, parsing, publishing, quality, ranking, traffic, urls, visitors
from loglens.sources import logfiles
from loglens.plans.workspace import stored
from loglens.sources.report_csv import write_report_csv

log = logging.getLogger(__name__)

REPORT_KEYS = {"hosts": "host", "urls": "endpoint"}
CLEAN_TABLE_COLUMNS = ["path", "line_no", *fields.CLEAN_FIELDS]


def parse_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Parse (path, line_no, value) lines; keep ``value`` too when asked."""
    if keep_line:
        return parsing.parse_keeping_line(lines)
    return parsing.parse_access_log(lines)


def clean_lines(lines: DataFrame, keep_log_ts: bool = False) -> DataFrame:
    """Clean request rows of a line table, with their path and line_no."""
    return cleaning.clean_access_log(parse_lines(lines), keep_log_ts=keep_log_ts)


def quality_observation(parsed: DataFrame, name: str = "log_quality",
                        observation: Observation | None = None) -> tuple[DataFrame, Observation]:
    """Attach the quality figures to a parsed table as an observation.

    The figures (rows in, kept, dropped and missing per field, as
    ``log_quality_report`` defines them) are gathered while the job that
    consumes ``parsed`` runs, so they cost no extra scan. Read them with
    ``observation.get`` after that job's action.
    """
    obs = observation or Observation(name)
    kept = F.count_if(fields.is_complete())
    exprs = [
        F.count(F.lit(1)).alias("rows_in"),
        kept.alias("rows_kept"),
        (F.count(F.lit(1)) - kept).alias("rows_dropped"),
        *[F.count_if(fields.field_missing(n)).alias(f"null_{n}") for n in fields.REQUIRED_FIELDS],
        F.lit(0).cast("bigint").alias("null_content_size"),
    ]
    return parsed.observe(obs, *exprs), obs


def top_report(lines: DataFrame, files: DataFrame, folder: str, report: str, k: int,
               csv_root: str | None = None, replace: bool = False,
               observation: Observation | None = None, run: bool = False) -> DataFrame:
    """Top K hosts ('hosts') or URLs ('urls') of each day from the logs in ``folder``.

    Fails when the folder holds no log file or when K < 1. With ``run`` the
    report is computed at once and stored, and the quality figures of the
    same pass are logged. With ``csv_root`` that happens too, and the report is written
    as one CSV file into ``{csv_root}/top{K}{report}perday.csv``. A caller's
    ``observation`` receives those figures when the report is computed.
    """
    ranking.check_k(k)
    if report not in REPORT_KEYS:
        raise ValueError(f"report must be one of {sorted(REPORT_KEYS)}, got {report!r}")
    selected = logfiles.lines_in_folder(lines, files, folder)
    parsed, obs = quality_observation(parse_lines(selected), observation=observation)
    result = ranking.top_k_per_day(cleaning.clean_access_log(parsed), REPORT_KEYS[report], k)
    if csv_root is None and not run:
        return result
    return _finished(result, obs, folder, report, k, csv_root, replace)


def _finished(result: DataFrame, obs: Observation, folder: str, report: str, k: int,
              csv_root: str | None, replace: bool) -> DataFrame:
    """Compute a report once, log the quality figures of that pass, and write it as CSV when asked."""
    result = stored(result, f"top-{report}")
    log.info("log quality of %s: %s", folder, obs.get)
    if csv_root is not None:
        write_report_csv(result, f"{csv_root.rstrip('/')}/top{k}{report}perday.csv",
                         [F.col("date").asc_nulls_first(), F.col("hits").desc(), F.col(REPORT_KEYS[report])], replace)
    return result


def folder_report(spark, folder: str, report: str, k: int,
                  csv_root: str | None = None, replace: bool = False) -> DataFrame:
    """Top K hosts or URLs of each day from every ``*.gz`` file directly inside ``folder``.

    The job of a plain log folder: no file catalog, the folder is listed by
    Spark. Fails when the folder holds no ``.gz`` file or when K < 1; with
    ``csv_root`` the report is written as ``{csv_root}/top{K}{report}perday.csv``.
    """
    ranking.check_k(k)
    if report not in REPORT_KEYS:
        raise ValueError(f"report must be one of {sorted(REPORT_KEYS)}, got {report!r}")
    key = REPORT_KEYS[report]
    lines = logfiles.read_gzip_folder(spark, folder, line_numbers=False)
    parsed, obs = quality_observation(parse_lines(lines))
    result = ranking.top_k_per_day(cleaning.clean_access_log(parsed), key, k)
    return result if csv_root is None else _finished(result, obs, folder, report, k, csv_root, replace)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` (for example a clean table) stored while several outputs read it, then release it.

    Use it only to share one input between separate actions; a single report
    needs no cache, and both daily reports together are one pass anyway.
    """
    stored = df.persist(level)
    try:
        yield stored
    finally:
        stored.unpersist()


def top_hosts_and_urls_report(lines: DataFrame, files: DataFrame, folder: str, k: int,
                              csv_root: str | None = None, replace: bool = False) -> DataFrame:
    """Both daily top-K reports from one pass: report, date, key, hits.

    With ``csv_root`` each report is written as its own single CSV file,
    ``top{K}hostsperday.csv`` and ``top{K}urlsperday.csv``.
    """
    ranking.check_k(k)
    selected = logfiles.lines_in_folder(lines, files, folder)
    both = ranking.top_hosts_and_urls(clean_lines(selected), k)
    if csv_root is not None:
        both = stored(both, "top-hosts-and-urls")
        for report, key in REPORT_KEYS.items():
            rows = both.where(F.col("report") == report).select("date", F.col("key").alias(key), "hits")
            write_report_csv(rows, f"{csv_root.rstrip('/')}/top{k}{report}perday.csv",
                             [F.col("date").asc_nulls_first(), F.col("hits").desc(), F.col(key)], replace)
    return both


def build_clean_log_table(lines: DataFrame, files: DataFrame, folder: str,
                          target: str | None = None, replace: bool = False,
                          with_line_ids: bool = False) -> DataFrame:
    """The clean request table of the logs in ``folder``.

    With ``target`` the table is written as Parquet (``replace`` lets Spark
    replace earlier output) and the quality figures gathered during the
    write are logged. The result keeps one row per clean line, repeats
    included; ``with_line_ids`` keeps path and line_no in front.
    """
    selected = logfiles.lines_in_folder(lines, files, folder)
    parsed, obs = quality_observation(parse_lines(selected))
    clean = cleaning.clean_access_log(parsed)
    cols = CLEAN_TABLE_COLUMNS if with_line_ids else fields.CLEAN_FIELDS
    clean = clean.select(*cols)
    if target is not None:
        clean.write.mode("overwrite" if replace else "errorifexists").parquet(target)
        log.info("log quality of %s: %s", folder, obs.get)
        return clean.sparkSession.read.schema(clean.schema).parquet(target)
    return clean


def log_quality_report(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """One row of quality figures for the logs in ``folder``."""
    selected = logfiles.lines_in_folder(lines, files, folder)
    return quality.log_quality_report(parse_lines(selected))


def rejected_lines(lines: DataFrame, files: DataFrame, folder: str,
                   target: str | None = None, replace: bool = False) -> DataFrame:
    """Lines of ``folder`` that cleaning drops, with the fields each lacks.

    With ``target`` they are written as a Parquet quarantine table.
    """
    selected = logfiles.lines_in_folder(lines, files, folder)
    rejected = quality.rejected_lines(parse_lines(selected, keep_line=True))
    if target is not None:
        rejected.write.mode("overwrite" if replace else "errorifexists").parquet(target)
        return rejected.sparkSession.read.schema(rejected.schema).parquet(target)
    return rejected


def rejection_summary(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Dropped lines per combination of missing fields."""
    return quality.rejection_summary(rejected_lines(lines, files, folder))


def row_audit_per_file(lines: DataFrame) -> DataFrame:
    """Lines read, kept and dropped for every file of a line table, whatever its folder."""
    return quality.row_audit_per_file(parse_lines(lines))


def daily_traffic(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Requests and bytes per day for the logs in ``folder``."""
    return traffic.daily_traffic(clean_lines(logfiles.lines_in_folder(lines, files, folder)))


def status_classes_per_day(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Responses per day and status class for the logs in ``folder``."""
    return traffic.status_classes_per_day(clean_lines(logfiles.lines_in_folder(lines, files, folder)))


def hits_per_server_per_day(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Requests and bytes per day and server for the logs in ``folder``."""
    clean = clean_lines(logfiles.lines_in_folder(lines, files, folder))
    return traffic.hits_per_server_per_day(clean, files)


def hourly_hits(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Requests per clock hour as written, for the logs in ``folder``."""
    clean = clean_lines(logfiles.lines_in_folder(lines, files, folder), keep_log_ts=True)
    return traffic.hourly_hits(clean)


def timed_requests(lines: DataFrame) -> DataFrame:
    """Clean requests that have a readable time, with their instant in UTC as ``utc_ts``."""
    parsed = parse_lines(lines).withColumn("utc_ts", fields.utc_timestamp("time"))
    return cleaning.clean_access_log(parsed).where(F.col("utc_ts").isNotNull())


def visits_per_day(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Visits per day and host for the logs in ``folder``."""
    return visitors.visits_per_day(timed_requests(logfiles.lines_in_folder(lines, files, folder)))


def broken_urls(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """URLs of the logs in ``folder`` that have only failed since their last success."""
    return visitors.broken_urls(timed_requests(logfiles.lines_in_folder(lines, files, folder)))


def probing_hosts(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Hosts of the logs in ``folder`` that ask for URLs never served to anyone."""
    return visitors.probing_hosts(clean_lines(logfiles.lines_in_folder(lines, files, folder)))


def visitor_retention(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Hosts first seen on a day that come back on later days, for the logs in ``folder``."""
    return visitors.visitor_retention(clean_lines(logfiles.lines_in_folder(lines, files, folder)))


def late_lines_per_file(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Lines written before the day in the name of their file, for every log file in ``folder``."""
    selected = logfiles.lines_in_folder(lines, files, folder)
    dated = selected.select("path", fields.log_date(fields.time("value")).alias("date"))
    named = logfiles.selected_files(files, folder).select("path", fields.file_date("file_name").alias("file_date"))
    return visitors.late_lines_per_file(dated, named)


def approx_distinct_hosts_per_day(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Estimated distinct hosts per day from a theta sketch: date, hosts_estimate."""
    clean = clean_lines(logfiles.lines_in_folder(lines, files, folder))
    return approx.approx_distinct_per_day(clean, "host")


def approx_top_per_day(lines: DataFrame, files: DataFrame, folder: str, report: str) -> DataFrame:
    """Heavy-hitter hosts ('hosts') or URLs ('urls') per day with estimated hits."""
    clean = clean_lines(logfiles.lines_in_folder(lines, files, folder))
    return approx.approx_heavy_hitters_per_day(clean, REPORT_KEYS[report])


def url_transitions(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """How often each URL follows another in the visits of the logs in ``folder``."""
    return journeys.url_transitions(timed_requests(logfiles.lines_in_folder(lines, files, folder)))


def url_rank(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """The importance of each URL in the logs of ``folder``, by the URLs that lead to it."""
    return journeys.url_rank(url_transitions(lines, files, folder))


def detect_crawlers(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Every host of the logs in ``folder`` with a crawler's signs, a score and a verdict."""
    return crawlers.detect_crawlers(timed_requests(logfiles.lines_in_folder(lines, files, folder)))


def error_bursts(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Periods of many failures in the logs of ``folder``, with the hosts active in them."""
    return outages.error_bursts(timed_requests(logfiles.lines_in_folder(lines, files, folder)))


def recovery_times(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Outages of the URLs in the logs of ``folder``, and how long each lasted."""
    return outages.recovery_times(timed_requests(logfiles.lines_in_folder(lines, files, folder)))


def hourly_anomalies(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Hours with far more or far less traffic than usual in the logs of ``folder``."""
    return outages.hourly_anomalies(hourly_hits(lines, files, folder))


def url_templates(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """The URLs of the logs in ``folder``, grouped by their fixed parts."""
    return urls.url_templates(clean_lines(logfiles.lines_in_folder(lines, files, folder)))


def size_quantiles_per_url(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Quantiles of the response sizes per day and URL of the logs in ``folder``."""
    return urls.size_quantiles_per_url(clean_lines(logfiles.lines_in_folder(lines, files, folder)))


def frequent_paths(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Sequences of URLs that many visits in the logs of ``folder`` take."""
    return journeys.frequent_paths(timed_requests(logfiles.lines_in_folder(lines, files, folder)))


def peak_visits_per_day(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """The most visits under way at once on each day, in the logs of ``folder``."""
    requests = timed_requests(logfiles.lines_in_folder(lines, files, folder))
    return visitors.peak_visits_per_day(visitors.visits(visitors.half_hours(requests)))


def log_gaps(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Periods of an hour or more without a line of a server, in the logs of ``folder``."""
    selected = logfiles.lines_in_folder(lines, files, folder)
    return outages.log_gaps(selected.select("path", fields.utc_timestamp(fields.time("value")).alias("utc_ts")), files)


def heavy_networks(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Networks that send at least 1 % of all requests in the logs of ``folder``."""
    return networks.heavy_networks(clean_lines(logfiles.lines_in_folder(lines, files, folder)))


def publishable_log(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """The clean requests in the logs of ``folder``, with pseudonyms and without rare URLs."""
    return publishing.publishable_log(clean_lines(logfiles.lines_in_folder(lines, files, folder)))
