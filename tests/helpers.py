"""Shared helpers for the tests: building line tables and comparing rows as bags."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

LINE_SCHEMA = "path string, line_no bigint, value string"
PARSED_SCHEMA = ("host string, time string, method string, endpoint string, protocol string, "
                 "status int, content_size bigint")
TABLES = ["log_files", "access_lines", "parsed_log"]


def lines_df(spark, values, path="logs/a.gz"):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(values)], LINE_SCHEMA)


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(sql, tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()
