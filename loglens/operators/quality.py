"""Data-quality figures: missing values, kept and dropped rows, rejected lines.

Each figure is one aggregate over the rows it describes, so it costs one
pass, and partial aggregation keeps the shuffle to a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import fields

QUALITY_COLUMNS = [
    "rows_in", "rows_kept", "rows_dropped",
    "null_host", "null_time", "null_method", "null_endpoint", "null_protocol",
    "null_status", "null_content_size",
]


def _count_if(cond):
    # count_if over an empty input is 0, which is what every figure here wants.
    return F.count_if(cond)


def null_profile(df: DataFrame) -> DataFrame:
    """One row: for every column, under its own name, the number of NULL values."""
    return df.agg(*[_count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])


def row_audit(parsed: DataFrame) -> DataFrame:
    """One row: rows_in, rows_kept (rows cleaning keeps) and rows_dropped."""
    kept = _count_if(fields.is_complete())
    return parsed.agg(
        F.count(F.lit(1)).alias("rows_in"),
        kept.alias("rows_kept"),
        (F.count(F.lit(1)) - kept).alias("rows_dropped"),
    )


def log_quality_report(parsed: DataFrame) -> DataFrame:
    """Lines read, kept and dropped, and missing values per field, in one pass.

    The null_* figures describe the rows after the size default and the
    blank-to-NULL step and before the drop, so one line may count under
    several fields and null_content_size is always 0.
    """
    kept = _count_if(fields.is_complete())
    nulls = [_count_if(fields.field_missing(name)).alias(f"null_{name}") for name in fields.REQUIRED_FIELDS]
    return parsed.agg(
        F.count(F.lit(1)).alias("rows_in"),
        kept.alias("rows_kept"),
        (F.count(F.lit(1)) - kept).alias("rows_dropped"),
        *nulls,
        F.lit(0).cast("bigint").alias("null_content_size"),
    )


def rejected_lines(parsed_with_line: DataFrame, line_col: str = "value") -> DataFrame:
    """Lines that cleaning drops, each with the names of the fields it lacks.

    ``parsed_with_line`` holds the line identifiers, the raw line and its parsed
    fields. Output: the identifier columns, the line, and ``missing`` (array of
    field names in the order host, time, method, endpoint, protocol, status).
    """
    ids = [c for c in parsed_with_line.columns if c not in fields.PARSED_FIELDS and c != line_col]
    return parsed_with_line.where(~fields.is_complete()).select(
        *ids, line_col, fields.missing_fields().alias("missing")
    )


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Rejected lines per combination of missing fields, joined by ','."""
    return rejected.groupBy(F.array_join("missing", ",").alias("reasons")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def row_audit_per_file(parsed: DataFrame, file_col: str = "path") -> DataFrame:
    """Lines read, kept and dropped for every file that has lines."""
    kept = _count_if(fields.is_complete())
    return parsed.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows_in"),
        kept.alias("rows_kept"),
        (F.count(F.lit(1)) - kept).alias("rows_dropped"),
    )
