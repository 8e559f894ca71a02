"""Column expressions for log fields.

Everything here is a plain ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation with no Python
worker in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.patterns import (
    CONTENT_SIZE_PATTERN,
    HOST_PATTERN,
    MONTHS,
    REQUEST_PATTERN,
    STATUS_PATTERN,
    TIME_PATTERN,
    TIME_SHAPE_PATTERN,
)

# The seven parsed fields, in table order.
TEXT_FIELDS = ["host", "time", "method", "endpoint", "protocol"]
PARSED_FIELDS = TEXT_FIELDS + ["status", "content_size"]
# Fields whose absence makes a line unusable, in the order they are reported.
REQUIRED_FIELDS = TEXT_FIELDS + ["status"]
# Columns of a clean request row.
CLEAN_FIELDS = ["host", "method", "endpoint", "protocol", "status", "content_size", "date"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host(line: str | Column = "value") -> Column:
    """Client host: the first token when it looks like a dotted name or address, else ''."""
    return F.regexp_extract(_col(line), HOST_PATTERN, 1)


def time(line: str | Column = "value") -> Column:
    """Bracketed request time with its offset, as text, else ''."""
    return F.regexp_extract(_col(line), TIME_PATTERN, 1)


def request(line: str | Column = "value") -> Column:
    """The quoted request the request pattern finds, from the start of its first token, else ''.

    Applying the request pattern again to this short text yields the same
    groups as applying it to the whole line: the first successful match
    never looks past its own end. Parsing finds the request once per line
    and splits it three ways from there.
    """
    return F.regexp_extract(_col(line), REQUEST_PATTERN, 0)


def method(line: str | Column = "value") -> Column:
    """First token of the quoted request, else ''."""
    return F.regexp_extract(_col(line), REQUEST_PATTERN, 1)


def endpoint(line: str | Column = "value") -> Column:
    """Second token of the quoted request, verbatim, else ''."""
    return F.regexp_extract(_col(line), REQUEST_PATTERN, 2)


def protocol(line: str | Column = "value") -> Column:
    """Third token of the quoted request, '' when the request has two tokens."""
    return F.regexp_extract(_col(line), REQUEST_PATTERN, 3)


def status(line: str | Column = "value") -> Column:
    """HTTP status as int, NULL when no three-digit token stands between white space."""
    return F.regexp_extract(_col(line), STATUS_PATTERN, 1).try_cast("int")


def content_size(line: str | Column = "value") -> Column:
    """Response size in bytes as int; NULL for '-', for trailing text and above 2^31 - 1."""
    return F.regexp_extract(_col(line), CONTENT_SIZE_PATTERN, 1).try_cast("int")


def parsed_fields(line: str | Column = "value", request_text: str | Column | None = None) -> dict[str, Column]:
    """All seven fields of a line, keyed by name in table order.

    ``request_text``, when given, is the line's ``request`` match computed
    once, from which method, endpoint and protocol are split.
    """
    req = line if request_text is None else request_text
    return {
        "host": host(line),
        "time": time(line),
        "method": method(req),
        "endpoint": endpoint(req),
        "protocol": protocol(req),
        "status": status(line),
        "content_size": content_size(line),
    }


def log_timestamp(time_text: str | Column = "time") -> Column:
    """Wall-clock date-time written in a log time text, as ``timestamp_ntz``.

    Reads fixed positions: day 1-2, month 4-6 (``Jan`` .. ``Dec``, exact
    case), year 8-11, hour 13-14, minute 16-17, second 19-20. The UTC offset
    is ignored, so the result does not depend on the session time zone.
    NULL when the text is NULL, too short, holds a non-digit where a digit is
    read, names another month, or names no real date-time.
    """
    t = _col(time_text)

    def num(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).try_cast("int")

    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(t, 4, 3))
    seconds = num(19, 2)
    valid_shape = t.rlike(TIME_SHAPE_PATTERN) & (month_no > 0) & (seconds < 60)
    stamp = F.try_make_timestamp_ntz(
        years=num(8, 4),
        months=month_no.cast("int"),
        days=num(1, 2),
        hours=num(13, 2),
        mins=num(16, 2),
        secs=seconds,
    )
    return F.when(valid_shape, stamp)


def log_date(time_text: str | Column = "time") -> Column:
    """Calendar date written in a log time text, offset ignored; NULL when unreadable."""
    return log_timestamp(time_text).cast("date")


def utc_timestamp(time_text: str | Column = "time") -> Column:
    """The instant of a log time text in UTC: its wall-clock time plus the hours and minutes of its offset -hhmm."""
    t = _col(time_text)
    hours, minutes = (F.substring(t, at, 2).try_cast("int") for at in (23, 25))
    return log_timestamp(t) + F.make_dt_interval(hours=hours, mins=minutes)


def file_date(file_name: str | Column = "file_name") -> Column:
    """The date yyyymmdd between hyphens in a log file's name; NULL without one or when it is no real date."""
    digits = F.regexp_extract(_col(file_name), "-([0-9]{8})-", 1)
    year, month, day = (F.substring(digits, at, n).try_cast("int") for at, n in ((1, 4), (5, 2), (7, 2)))
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(years=year, months=month, days=day, hours=zero, mins=zero, secs=zero).cast("date")


def field_missing(name: str) -> Column:
    """True when a parsed field counts as missing: '' or NULL for text, NULL for numbers."""
    c = F.col(name)
    if name in TEXT_FIELDS:
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def is_complete() -> Column:
    """True for a parsed row that cleaning keeps: no required field missing.

    The size never decides (a missing size becomes 0) and neither do the
    values of method or status.
    """
    cond = None
    for name in REQUIRED_FIELDS:
        present = ~field_missing(name)
        cond = present if cond is None else cond & present
    return cond


def missing_fields() -> Column:
    """Names of the missing required fields, in field order; empty when complete."""
    return F.array_compact(
        F.array(*[F.when(field_missing(name), F.lit(name)) for name in REQUIRED_FIELDS])
    )
