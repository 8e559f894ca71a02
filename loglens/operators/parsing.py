"""Split raw log lines into typed fields.

Parsing is one pass over the line table: every field is a regex
extraction evaluated per row inside generated code. No line is dropped;
a field that is not found is '' for text and NULL for numbers.

The seven fields are emitted by a one-row generator (``inline`` of a
one-element array of structs). A filter on parsed fields, such as the
cleaning predicate, cannot be pushed below a generator, so each regex runs
once per line; over a plain projection the optimizer would copy every
regex into the pushed-down filter and evaluate it twice. The size, which
cleaning never tests, stays outside the generator, so that jobs without
sizes skip its regex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import fields


def _replace_line(lines: DataFrame, new_columns: dict, line_col: str) -> DataFrame:
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*keep, *[col.alias(name) for name, col in new_columns.items()])


def parse_access_log(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Replace the raw line by its seven fields; other columns pass through.

    Output: the input's other columns, then host, time, method, endpoint,
    protocol (strings, '' when absent), status and content_size (int, NULL
    when absent).
    """
    keep = [c for c in lines.columns if c != line_col]
    return _with_request(lines, line_col).select(*keep, _field_row(line_col), _size(line_col))


def parse_keeping_line(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Like ``parse_access_log`` but keeps the raw line as well."""
    return _with_request(lines, line_col).select(*lines.columns, _field_row(line_col), _size(line_col))


_REQUEST = "_request"


def _with_request(lines: DataFrame, line_col: str) -> DataFrame:
    return lines.withColumn(_REQUEST, fields.request(line_col))


def _field_row(line_col: str):
    parsed = fields.parsed_fields(line_col, request_text=_REQUEST)
    return F.inline(F.array(F.struct(*[col.alias(name) for name, col in parsed.items() if name != "content_size"])))


def _size(line_col: str):
    return fields.content_size(line_col).alias("content_size")


def extract_host(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Replace the line by its client host ('' when the first token is not a dotted name)."""
    return _replace_line(lines, {"host": fields.host(line_col)}, line_col)


def extract_time(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Replace the line by its bracketed request time text ('' when absent)."""
    return _replace_line(lines, {"time": fields.time(line_col)}, line_col)


def extract_request(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Replace the line by the method, endpoint and protocol of its quoted request."""
    keep = [c for c in lines.columns if c != line_col]
    return _with_request(lines, line_col).select(
        *keep,
        fields.method(_REQUEST).alias("method"),
        fields.endpoint(_REQUEST).alias("endpoint"),
        fields.protocol(_REQUEST).alias("protocol"),
    )


def extract_status(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Replace the line by its HTTP status (int, NULL when absent)."""
    return _replace_line(lines, {"status": fields.status(line_col)}, line_col)


def extract_content_size(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Replace the line by its response size (int, NULL for '-' or when absent)."""
    return _replace_line(lines, {"content_size": fields.content_size(line_col)}, line_col)
