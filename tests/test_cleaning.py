import datetime as dt

import pytest

from loglens.functions import fields
from loglens.operators import cleaning, quality
from tests.helpers import PARSED_SCHEMA

# Parsed rows made up for the test.
GOOD = ("web1.example.org", "05/Mar/2024:23:59:59 -0400", "GET", "/a", "HTTP/1.0", 200, 512)


def parsed(spark, rows):
    return spark.createDataFrame(rows, PARSED_SCHEMA)


def test_fill_nulls_touches_one_column(spark):
    df = parsed(spark, [(None, "", "GET", "/a", "HTTP/1.0", None, None), GOOD, GOOD[:6] + (None,)])
    out = cleaning.fill_nulls(df, "content_size", 0).collect()
    assert [r.content_size for r in out] == [0, 512, 0]
    assert out[0].host is None and out[0].time == "" and out[0].status is None
    assert cleaning.fill_nulls(df, "content_size", 0).schema.simpleString() == df.schema.simpleString()


def test_blank_to_null_keeps_white_space_and_numbers(spark):
    df = parsed(spark, [("", " ", "", "/a", "", None, 5), GOOD])
    out = cleaning.blank_to_null(df).collect()
    assert (out[0].host, out[0].time, out[0].method, out[0].endpoint, out[0].protocol) == (None, " ", None, "/a", None)
    assert out[0].content_size == 5 and tuple(out[1]) == GOOD


def test_drop_incomplete_rows_drops_any_null_not_blank(spark):
    df = parsed(spark, [GOOD, GOOD[:1] + ("",) + GOOD[2:], GOOD[:6] + (None,), (None,) + GOOD[1:], GOOD])
    out = cleaning.drop_incomplete_rows(df).collect()
    assert len(out) == 3 and out[1].time == ""


@pytest.mark.parametrize("text,expected", [
    ("05/Mar/2024:23:59:59 -0400", dt.datetime(2024, 3, 5, 23, 59, 59)),
    ("05/Mar/2024:23:59:59 +0900", dt.datetime(2024, 3, 5, 23, 59, 59)),
    ("29/Feb/2024:00:00:00 -0400", dt.datetime(2024, 2, 29, 0, 0, 0)),
    ("05-Dec-2024 01:02:03", dt.datetime(2024, 12, 5, 1, 2, 3)),
    ("29/Feb/2026:00:00:00 -0400", None),
    ("30/Feb/2026:12:00:00 -0400", None),
    ("05/MAR/2024:23:59:59 -0400", None),
    ("05/Mrz/2026:23:59:59 -0400", None),
    ("05/Mar/2024:24:00:00 -0400", None),
    ("05/Mar/2024:23:60:00 -0400", None),
    ("05/Mar/2024:23:59:60 -0400", None),
    ("5/Mar/2024:23:59:59 -0400", None),
    ("05/Mar/2024:23:59:5", None),
    ("0x/Mar/2024:23:59:59 -0400", None),
    ("05/Mar/+024:23:59:59 -0400", None),
    ("", None),
    (None, None),
])
def test_log_timestamp_reads_fixed_positions(spark, text, expected):
    df = spark.createDataFrame([(text,)], "time string")
    row = cleaning.with_log_timestamp(df).collect()[0]
    assert row.log_ts == expected


def test_log_timestamp_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("05/Mar/2024:23:59:59 -0400",), ("10/Mar/2024:02:30:00 -0400",)], "time string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/New_York", "Asia/Tokyo", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([(r.log_ts, r.date) for r in
                            cleaning.log_date(cleaning.with_log_timestamp(df), "time").collect()])
        assert all(r == results[0] for r in results)
        assert results[0][0] == (dt.datetime(2024, 3, 5, 23, 59, 59), dt.date(2024, 3, 5))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_log_date_appends_date_last(spark):
    out = cleaning.log_date(parsed(spark, [GOOD]))
    assert out.columns == ["host", "method", "endpoint", "protocol", "status", "content_size", "date"]
    assert out.collect()[0].date == dt.date(2024, 3, 5)


def test_clean_order_defaults_size_drops_blanks_then_dates(spark):
    rows = [
        GOOD,
        GOOD[:6] + (None,),  # no size: kept with 0
        ("",) + GOOD[1:],
        (None,) + GOOD[1:],
        GOOD[:1] + ("",) + GOOD[2:],
        GOOD[:2] + ("",) + GOOD[3:],
        GOOD[:3] + ("",) + GOOD[4:],
        GOOD[:4] + ("",) + GOOD[5:],
        GOOD[:5] + (None, 5),
        GOOD[:1] + ("31/Feb/2024:23:59:59 -0400",) + GOOD[2:],  # kept, date NULL
        GOOD[:1] + ("05/MAR/2024:23:59:59 -0400",) + GOOD[2:],  # kept, date NULL
        (" ",) + GOOD[1:],  # white space is not blank
        GOOD,
    ]
    df = parsed(spark, rows)
    out = cleaning.clean_access_log(df).collect()
    assert [(r.host, r.content_size, r.date) for r in out] == [
        ("web1.example.org", 512, dt.date(2024, 3, 5)),
        ("web1.example.org", 0, dt.date(2024, 3, 5)),
        ("web1.example.org", 512, None),
        ("web1.example.org", 512, None),
        (" ", 512, dt.date(2024, 3, 5)),
        ("web1.example.org", 512, dt.date(2024, 3, 5)),
    ]
    chained = cleaning.log_date(cleaning.drop_incomplete_rows(
        cleaning.blank_to_null(cleaning.fill_nulls(df, "content_size", 0))))
    assert sorted(map(tuple, chained.collect()), key=str) == sorted(map(tuple, out), key=str)
    audit = quality.row_audit(df).collect()[0]
    assert (audit.rows_in, audit.rows_kept, audit.rows_dropped) == (13, 6, 7)


def test_missing_fields_in_order(spark):
    df = parsed(spark, [("", "", "GET", "", "x", None, None), GOOD])
    out = df.select(fields.missing_fields().alias("m")).collect()
    assert out[0].m == ["host", "time", "endpoint", "status"] and out[1].m == []
