"""Log line sources: a folder of gzipped files, or a catalogued line table.

Two shapes of input carry the same lines:

* a folder of ``*.gz`` access logs, read with Spark's text source
  (``read_gzip_folder``), or streamed as the files land (``read_gzip_stream``
  with ``number_lines`` per micro-batch);
* a file catalog (one row per file: path, folder, file_name, ...) with a
  line table (path, line_no, value), as an ingestion layer delivers them
  (``lines_in_folder``).

Both give a table of (path, line_no, value). A log job reads the ``*.gz``
files directly inside one folder: files in subfolders, notes and
half-written ``*.gz.tmp`` files are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ["path", "line_no", "value"]
LOG_SUFFIX = ".gz"
# File streams forget files older than this against the newest one seen, and then skip late arrivals
# with old dates. A century keeps every file; the stream remembers one path per file for it.
MAX_FILE_AGE = "36500d"

# Largest file list that is shipped to every task to filter lines by file.
# A path is well under 1 KB, so this bounds the broadcast below 256 MB;
# beyond it the filter becomes a shuffled semi join.
BROADCAST_FILE_LIMIT = 250_000


class NoLogFilesError(FileNotFoundError):
    """The folder holds no ``*.gz`` log file."""


def is_log_file(folder: str) -> Column:
    """True for a catalogued file directly inside ``folder`` whose name ends ``.gz``."""
    return (F.col("folder") == F.lit(folder)) & F.col("file_name").endswith(LOG_SUFFIX)


def input_file_selection(files: DataFrame, folder: str) -> DataFrame:
    """Every catalogued file with whether a log job over ``folder`` reads it, and why.

    reason is 'read' when selected, 'subfolder' when the file lies in
    another folder, otherwise 'not gz'.
    """
    selected = is_log_file(folder)
    reason = (
        F.when(selected, F.lit("read"))
        .when(F.col("folder") != F.lit(folder), F.lit("subfolder"))
        .otherwise(F.lit("not gz"))
    )
    return files.select("path", selected.alias("selected"), reason.alias("reason"))


def selected_files(files: DataFrame, folder: str) -> DataFrame:
    """Catalog rows of the files a log job over ``folder`` reads."""
    return files.where(is_log_file(folder))


def require_log_files(files: DataFrame, folder: str) -> None:
    """Raise ``NoLogFilesError`` when ``folder`` holds no ``*.gz`` file.

    Runs a job over the file catalog only (one row per file), never over lines.
    """
    if selected_files(files, folder).select("path").limit(1).count() == 0:
        raise NoLogFilesError(f"no {LOG_SUFFIX} log file directly inside folder {folder!r}")


def bounded_broadcast(small: DataFrame, limit: int) -> DataFrame:
    """Broadcast ``small`` when it has at most ``limit`` rows, else leave it to a shuffle join."""
    if small.limit(limit + 1).count() <= limit:
        return F.broadcast(small)
    return small


def lines_in_folder(lines: DataFrame, files: DataFrame, folder: str,
                    broadcast_limit: int = BROADCAST_FILE_LIMIT,
                    require: bool = True) -> DataFrame:
    """Lines of the ``*.gz`` files directly inside ``folder``: path, line_no, value.

    The filter never ships lines across the cluster when it can avoid it:

    1. few selected files: their paths are broadcast and the lines semi-joined;
    2. many selected files, few others: the paths to leave out (catalogued
       files that are not selected, plus line paths the catalog lacks, found
       from the path column alone) are broadcast and the lines anti-joined;
    3. otherwise the lines are semi-joined through a shuffle by path.

    Each broadcast follows a count that proves it within ``broadcast_limit``
    paths. With ``require`` an empty selection raises ``NoLogFilesError``.
    """
    chosen = selected_files(files, folder).select("path")
    # One small job over the catalog answers both questions: any file at all, and few enough to broadcast.
    n_files = chosen.limit(broadcast_limit + 1).count()
    if require and n_files == 0:
        raise NoLogFilesError(f"no {LOG_SUFFIX} log file directly inside folder {folder!r}")
    if n_files <= broadcast_limit:
        return lines.join(F.broadcast(chosen), "path", "left_semi").select(*LINE_COLUMNS)
    others = files.where(~is_log_file(folder)).select("path")
    uncatalogued = lines.select("path").distinct().join(files.select("path"), "path", "left_anti")
    excluded = others.unionByName(uncatalogued)
    if excluded.limit(broadcast_limit + 1).count() <= broadcast_limit:
        return lines.join(F.broadcast(excluded), "path", "left_anti").select(*LINE_COLUMNS)
    return lines.join(chosen, "path", "left_semi").select(*LINE_COLUMNS)


def spread_scan(scan: DataFrame, min_partitions: int | None = None,
                keys: list[str] | None = None) -> DataFrame:
    """Spread a plain file scan over at least ``min_partitions`` tasks before heavy per-row work.

    A gzip file, or a Parquet file written as one row group, is read by a
    single task, so a handful of large inputs would leave most cores idle
    while their lines are parsed. When the scan yields fewer splits than half of
    ``min_partitions`` (default: the session's default parallelism) its rows
    are hash-partitioned by ``keys``, or dealt round-robin without keys, which
    lets the optimizer still prune every column the job does not use. A scan
    that keeps at least half of them busy is returned untouched, with no shuffle.
    Call it on a scan, not on a plan with exchanges.
    """
    spark = scan.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if 2 * scan.rdd.getNumPartitions() >= target:
        return scan
    return scan.repartition(target, *keys) if keys else scan.repartition(target)


def read_gzip_folder(spark: SparkSession, folder: str,
                     broadcast_limit: int = BROADCAST_FILE_LIMIT, line_numbers: bool = True) -> DataFrame:
    """Read every ``*.gz`` file directly inside ``folder`` as (path, line_no, value).

    Not recursive; a folder without a ``.gz`` file raises ``NoLogFilesError``.
    ``path`` is the file's full URI and ``line_no`` its 1-based line number.
    Numbering reads the files twice (see ``number_lines``); jobs that never
    use line numbers, such as the reports, pass ``line_numbers=False`` and
    get (path, value) from a single read.
    """
    try:
        raw = spark.read.text(gzip_glob(folder))
    except Exception as err:  # Spark raises an AnalysisException for an unmatched glob
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise NoLogFilesError(f"no {LOG_SUFFIX} log file directly inside folder {folder!r}") from err
        raise
    text = raw.select(F.col("_metadata.file_path").alias("path"), "value")
    out = number_lines(text, broadcast_limit) if line_numbers else text
    # Few files mean few tasks; spread the lines before they are parsed.
    target = spark.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < target:
        out = out.repartition(target)
    return out


def gzip_glob(folder: str) -> str:
    """The glob of the ``*.gz`` files directly inside ``folder``."""
    return folder.rstrip("/") + "/*" + LOG_SUFFIX


def number_lines(text: DataFrame, broadcast_limit: int = BROADCAST_FILE_LIMIT) -> DataFrame:
    """Add each line's 1-based number within its file to (path, value) rows read from gzip files.

    A gzip file cannot be split, so each file is read whole, in order, by one
    task. Line numbers come from the row position inside the task: one small
    aggregate finds where each file starts, and that per-file table (one row
    per file read) is joined back, broadcast when within ``broadcast_limit``.
    Works on a batch read and on each micro-batch of a file stream.
    """
    positioned = text.select("path", F.monotonically_increasing_id().alias("_pos"), "value")
    starts = positioned.groupBy("path").agg(F.min("_pos").alias("_start"))
    starts = bounded_broadcast(starts, broadcast_limit)
    return positioned.join(starts, "path").select(
        "path", (F.col("_pos") - F.col("_start") + 1).alias("line_no"), "value"
    )


def read_gzip_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stream the ``*.gz`` files landing directly inside ``folder`` as (path, value), oldest first.

    Number the lines of each micro-batch with ``number_lines``.
    """
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(gzip_glob(folder))
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
