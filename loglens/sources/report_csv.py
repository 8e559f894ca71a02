"""Write a report as one CSV file with a header, and read it back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Standard CSV quoting: a field holding a comma, a quote or a line break is
# quoted, and a quote inside it is doubled. Text is kept as written: no
# leading or trailing white space is trimmed, on write or on read.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(report: DataFrame, target: str, order_by: list[str | Column],
                     replace: bool = False) -> None:
    """Write ``report`` into folder ``target`` as exactly one CSV data file.

    Rows are sorted by ``order_by`` inside the single output task; the
    header is written even for an empty report. Meant for reports (a few
    rows per day), never for row-level tables.

    With ``replace`` the caller asks Spark to replace what ``target`` held;
    without it an existing ``target`` is an error and nothing is removed.
    """
    (
        report.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode("overwrite" if replace else "errorifexists")
        .options(**CSV_OPTIONS)
        .csv(target)
    )


def read_report_csv(spark: SparkSession, target: str, schema: StructType | str) -> DataFrame:
    """Read a report written by ``write_report_csv`` with the given schema."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(target)
