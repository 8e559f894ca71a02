from pyspark.sql import functions as F

from loglens.operators import parsing
from loglens.plans import pipeline
from tests.helpers import lines_df

# Log lines here are made up for the test, damaged ones on purpose.
BASE = 'web1.example.org - - [05/Mar/2024:23:59:59 -0400] "GET /a HTTP/1.0" 200 512'
FIELDS = ["host", "time", "method", "endpoint", "protocol", "status", "content_size"]
FULL = ("web1.example.org", "05/Mar/2024:23:59:59 -0400", "GET", "/a", "HTTP/1.0", 200, 512)


def parse_one(spark, line):
    row = parsing.parse_access_log(lines_df(spark, [line])).collect()[0]
    return tuple(row[f] for f in FIELDS)


def with_fields(**changes):
    values = dict(zip(FIELDS, FULL))
    values.update(changes)
    return tuple(values[f] for f in FIELDS)


# Each case changes one part of BASE; the expected fields follow the field rules.
CASES = [
    (BASE, with_fields()),
    (BASE.replace("web1.example.org", "192.0.2.7"), with_fields(host="192.0.2.7")),
    (BASE.replace("200 512", "404 -"), with_fields(status=404, content_size=None)),
    (BASE.replace("web1.example.org", "intranet"), with_fields(host="")),
    (BASE.replace("web1.example.org", "a.b"), with_fields(host="")),
    (BASE.replace("web1.example.org", "a.bc"), with_fields(host="a.bc")),
    (BASE.replace("web1.example.org", "..."), with_fields(host="")),
    (" " + BASE, with_fields(host="")),
    (BASE.replace("web1.example.org", "2001:db8::1"), with_fields(host="")),
    (BASE.replace("web1.example.org", "host.example.org."), with_fields(host="host.example.org.")),
    (BASE.replace("web1.example.org", "WEB1.EXAMPLE.ORG"), with_fields(host="WEB1.EXAMPLE.ORG")),
    (BASE.replace("23:59:59 -0400", "23:59: -0400"), with_fields(time="")),
    (BASE.replace("-0400", "+0100"), with_fields(time="")),
    (BASE.replace("05/Mar", "31/Feb"), with_fields(time="31/Feb/2024:23:59:59 -0400")),
    (BASE.replace("Mar", "Xyz"), with_fields(time="05/Xyz/2024:23:59:59 -0400")),
    (BASE.replace("Mar", "MAR"), with_fields(time="05/MAR/2024:23:59:59 -0400")),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET  HTTP/1.0"'), with_fields(method="", endpoint="", protocol="")),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET /a"'), with_fields(protocol="")),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET /a b HTTP/1.0"'), with_fields(method="", endpoint="", protocol="")),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET /a b"'), with_fields(protocol="b")),
    (BASE.replace("/a", "/a?x=1"), with_fields(endpoint="/a?x=1")),
    (BASE.replace("/a", "/wiki/%C3%A9t%C3%A9/日本"), with_fields(endpoint="/wiki/%C3%A9t%C3%A9/日本")),
    (BASE.replace("200 512", "5 -"), with_fields(status=None, content_size=None)),
    (BASE.replace(" 200 512", " 200"), with_fields(status=None, content_size=200)),
    (BASE.replace("- - [", "- 123 ["), with_fields(status=123)),
    (BASE.replace("512", "3000000000"), with_fields(content_size=None)),
    (BASE.replace("512", "007"), with_fields(content_size=7)),
    (BASE + ' "-" "agent"', with_fields(content_size=None)),
    (BASE + " ", with_fields(content_size=None)),
    ('"-" "x"', ("", "", '-"', '"x', "", None, None)),
    ("", ("", "", "", "", "", None, None)),
]


def test_field_rules(spark):
    lines = lines_df(spark, [c[0] for c in CASES])
    rows = parsing.parse_access_log(lines).orderBy("line_no").collect()
    assert len(rows) == len(CASES)
    for row, (line, expected) in zip(rows, CASES):
        assert tuple(row[f] for f in FIELDS) == expected, line


def test_later_quoted_field_stands_in_for_a_broken_request(spark):
    # A request of four tokens does not match; a referrer and short agent may match instead.
    line = 'h.example.org - - [05/Mar/2024:23:59:59 -0400] "GET /a b c" 200 5 "x" "y"'
    assert parse_one(spark, line)[2:5] == ('x"', '"y', "")


def test_every_line_kept_and_other_columns_pass_through(spark):
    lines = lines_df(spark, [BASE, "", "junk \x00\x01 bytes", BASE])
    parsed = parsing.parse_access_log(lines)
    assert parsed.columns == ["path", "line_no", *FIELDS]
    assert parsed.count() == 4
    assert [r.line_no for r in parsed.orderBy("line_no").collect()] == [1, 2, 3, 4]


def test_single_field_extractors_agree_with_full_parse(spark):
    lines = lines_df(spark, [c[0] for c in CASES])
    full = {r.line_no: r for r in parsing.parse_access_log(lines).collect()}
    for fn, cols in [
        (parsing.extract_host, ["host"]),
        (parsing.extract_time, ["time"]),
        (parsing.extract_request, ["method", "endpoint", "protocol"]),
        (parsing.extract_status, ["status"]),
        (parsing.extract_content_size, ["content_size"]),
    ]:
        out = fn(lines)
        assert out.columns == ["path", "line_no", *cols]
        for r in out.collect():
            assert tuple(r[c] for c in cols) == tuple(full[r.line_no][c] for c in cols)


def test_parse_keeps_line_when_asked(spark):
    lines = lines_df(spark, [BASE])
    parsed = pipeline.parse_lines(lines, keep_line=True)
    assert parsed.columns == ["path", "line_no", "value", *FIELDS]
    assert parsed.where(F.col("value") == BASE).count() == 1
