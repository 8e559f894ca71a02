import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.operators import ranking

D1, D2 = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
CLEAN_SCHEMA = ("host string, method string, endpoint string, protocol string, status int, "
                "content_size bigint, date date")


def clean_rows(spark, counts, key="host", day=D1, status=200):
    rows = []
    for value, n in counts.items():
        for _ in range(n):
            host = value if key == "host" else "h.example.org"
            endpoint = value if key == "endpoint" else "/"
            rows.append((host, "GET", endpoint, "HTTP/1.0", status, 10, day))
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def hits_of(df):
    return sorted((r.hits for r in df.collect()), reverse=True)


@pytest.mark.parametrize("key,counts,k,expected", [
    ("endpoint", {"/a": 4, "/b": 2, "/c": 1, "/d": 1, "/e": 1}, 2, [4, 2]),
    ("endpoint", {"/a": 4, "/b": 2, "/c": 2, "/d": 1, "/e": 1}, 2, [4, 2, 2]),
    ("endpoint", {"/a": 4, "/b": 2, "/c": 2, "/d": 1, "/e": 1}, 20, [4, 2, 2, 1, 1]),
    ("host", {"a.bc": 4, "b.bc": 3, "c.bc": 2}, 2, [4, 3]),
    ("host", {"a.bc": 4, "b.bc": 4, "c.bc": 2, "d.bc": 1}, 2, [4, 4, 2]),
    ("host", {"a.bc": 4, "b.bc": 4, "c.bc": 2, "d.bc": 1}, 20, [4, 4, 2, 1]),
])
def test_top_k_keeps_ties(spark, key, counts, k, expected):
    df = clean_rows(spark, counts, key)
    assert hits_of(ranking.top_k_per_day(df, key, k)) == expected


def test_per_day_ranking_with_null_day_and_order(spark):
    df = (clean_rows(spark, {"a.bc": 3, "b.bc": 1, "c.bc": 1}, day=D2)
          .unionByName(clean_rows(spark, {"x.bc": 1, "y.bc": 2}, day=D1))
          .unionByName(clean_rows(spark, {"n.bc": 2, "m.bc": 2, "o.bc": 1}, day=None)))
    out = [(r.date, r.host, r.hits) for r in ranking.top_hosts_per_day(df, 1).collect()]
    assert out == [(None, "m.bc", 2), (None, "n.bc", 2), (D1, "y.bc", 2), (D2, "a.bc", 3)]
    two = [(r.date, r.host, r.hits) for r in ranking.top_hosts_per_day(df, 2).collect()]
    assert two[:4] == [(None, "m.bc", 2), (None, "n.bc", 2), (None, "o.bc", 1), (D1, "y.bc", 2)]
    assert two[-3:] == [(D2, "a.bc", 3), (D2, "b.bc", 1), (D2, "c.bc", 1)]


def test_top_k_is_subset_of_top_k_plus_one(spark):
    df = clean_rows(spark, {f"h{i}.bc": (i % 7) + 1 for i in range(40)})
    for k in range(1, 8):
        small = set(map(tuple, ranking.top_hosts_per_day(df, k).collect()))
        big = set(map(tuple, ranking.top_hosts_per_day(df, k + 1).collect()))
        assert small <= big


@pytest.mark.parametrize("k", [0, -1, 1.5, True])
def test_bad_k_rejected(spark, k):
    df = clean_rows(spark, {"a.bc": 1})
    with pytest.raises(ValueError):
        ranking.top_hosts_per_day(df, k)


def test_dense_rank_join_matches_window(spark):
    df = (clean_rows(spark, {f"h{i}.bc": (i * 7) % 5 + 1 for i in range(30)}, day=D1)
          .unionByName(clean_rows(spark, {f"g{i}.bc": i % 3 + 1 for i in range(12)}, day=None)))
    ranked = ranking.daily_dense_rank(df, "host")
    from pyspark.sql import Window
    w = Window.partitionBy("date").orderBy(F.desc("hits"))
    brute = ranking.daily_hits(df, "host").withColumn("rank", F.dense_rank().over(w))
    assert sorted(map(tuple, ranked.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)
    assert ranked.schema["rank"].dataType.simpleString() == "int"


def test_daily_hits_key_as_text(spark):
    df = clean_rows(spark, {"a.bc": 2}).unionByName(clean_rows(spark, {"a.bc": 1}, status=404))
    out = sorted((r.key, r.hits) for r in ranking.daily_hits(df, "status", key_name="key").collect())
    assert out == [("200", 2), ("404", 1)]


def test_overall_and_error_reports(spark):
    df = (clean_rows(spark, {"/a": 3, "/b": 1}, key="endpoint", day=D1)
          .unionByName(clean_rows(spark, {"/b": 3, "/c": 1}, key="endpoint", day=None))
          .unionByName(clean_rows(spark, {"/x": 2, "/y": 2, "/z": 1}, key="endpoint", day=D2, status=503))
          .unionByName(clean_rows(spark, {"/x": 9}, key="endpoint", day=D2, status=399)))
    overall = [(r.endpoint, r.hits) for r in ranking.top_overall(df, "endpoint", 1).collect()]
    assert overall == [("/x", 11)]
    errors = [(r.date, r.endpoint, r.hits) for r in ranking.top_error_urls_per_day(df, 1).collect()]
    assert errors == [(D2, "/x", 2), (D2, "/y", 2)]


def test_both_reports_equal_separate_reports(spark):
    df = (clean_rows(spark, {"a.bc": 3, "b.bc": 1}, day=D1)
          .unionByName(clean_rows(spark, {"/p": 2, "/q": 2, "/r": 1}, key="endpoint", day=None)))
    both = ranking.top_hosts_and_urls(df, 1)
    hosts = {(r.date, r.host, r.hits) for r in ranking.top_hosts_per_day(df, 1).collect()}
    urls = {(r.date, r.endpoint, r.hits) for r in ranking.top_urls_per_day(df, 1).collect()}
    assert {(r.date, r.key, r.hits) for r in both.where("report = 'hosts'").collect()} == hosts
    assert {(r.date, r.key, r.hits) for r in both.where("report = 'urls'").collect()} == urls
