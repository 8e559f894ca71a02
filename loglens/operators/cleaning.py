"""Turn parsed log rows into accepted requests.

The building blocks work on any schema; ``clean_access_log`` chains them in
the order that defines a clean request: default the size, blank text to
NULL, drop incomplete rows, then date each request from its time text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loglens.functions import fields


def fill_nulls(df: DataFrame, column: str, value=0) -> DataFrame:
    """Replace NULL in one column by a constant; every other column is untouched."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType)))


def blank_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn '' into NULL in the given text columns (all string columns by default).

    White space is not trimmed; non-text columns are left alone.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def drop_incomplete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop every row holding a NULL in any of the columns (all columns by default)."""
    return df.dropna(how="any", subset=columns)


def with_log_timestamp(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Add ``log_ts``, the wall-clock date-time written in the time text."""
    return df.withColumn("log_ts", fields.log_timestamp(time_col))


def log_date(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Replace the time text by its calendar date, appended as the last column."""
    return df.withColumn("date", fields.log_date(time_col)).drop(time_col)


def clean_access_log(parsed: DataFrame, keep_log_ts: bool = False) -> DataFrame:
    """Accepted requests of a parsed table.

    A row survives exactly when host, time, method, endpoint and protocol are
    neither NULL nor '' and status is not NULL. Surviving rows get a size of 0
    where none was logged and the calendar date written in their time text
    (NULL when that text names no real date). Columns other than the seven
    parsed fields pass through in front, so line identifiers can ride along.

    The result equals fill_nulls -> blank_to_null -> drop_incomplete_rows ->
    log_date; it is written as one filter and one projection so the optimizer
    sees a single predicate over the parsed fields.
    """
    extra = [c for c in parsed.columns if c not in fields.PARSED_FIELDS]
    size_type = parsed.schema["content_size"].dataType
    out = [
        *extra,
        "host",
        "method",
        "endpoint",
        "protocol",
        "status",
        F.coalesce(F.col("content_size"), F.lit(0).cast(size_type)).alias("content_size"),
    ]
    if keep_log_ts:
        ts = fields.log_timestamp("time")
        return parsed.where(fields.is_complete()).select(*out, ts.cast("date").alias("date"), ts.alias("log_ts"))
    return parsed.where(fields.is_complete()).select(*out, fields.log_date("time").alias("date"))
