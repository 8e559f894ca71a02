import datetime as dt

from pyspark.sql import functions as F

from loglens.operators import approx

D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def clean_hosts(spark, day_counts):
    """Clean rows made up for the test: per day, a list of (host, hits)."""
    rows = [(day, host) for day, counts in day_counts.items() for host, n in counts for _ in range(n)]
    return spark.createDataFrame(rows, "date date, host string").withColumn("endpoint", F.col("host"))


def test_distinct_estimate_exact_when_small_and_close_when_large(spark):
    big = [(f"h{i}.example.org", 1) for i in range(20000)]
    small = [(f"s{i}.example.org", 2) for i in range(99)] + [("S0.EXAMPLE.ORG", 1)]
    df = clean_hosts(spark, {D1: big, D2: small, None: [("x.bc", 3)]})
    out = {r.date: r.hosts_estimate for r in approx.approx_distinct_per_day(df, "host").collect()}
    assert out[D2] == 100 and out[None] == 1
    assert abs(out[D1] - 20000) <= 0.10 * 20000


def test_heavy_hitters_bounds(spark):
    # One crawler with a tenth of the day, a few mid hosts and a long tail.
    counts = [("crawler.example.net", 3000), ("mid1.example.org", 400), ("mid2.example.org", 300),
              ("edge.example.org", 200)]
    counts += [(f"tail{i}.example.org", 1 + i % 3) for i in range(13000)]
    df = clean_hosts(spark, {D1: counts, None: [("solo.example.org", 5), ("duo.example.org", 1)]})
    exact = {(r.date, r.host): r.hits for r in df.groupBy("date", "host").count().withColumnRenamed(
        "count", "hits").collect()}
    n_day = {d: sum(v for (dd, _), v in exact.items() if dd == d) for d in (D1, None)}
    got = {(r.date, r.host): r.est_hits for r in approx.approx_heavy_hitters_per_day(df, "host").collect()}
    for (day, host), h in exact.items():
        n = n_day[day]
        if h >= 0.01 * n:
            assert (day, host) in got
        if h < 0.005 * n:
            assert (day, host) not in got
        if (day, host) in got:
            assert h - 0.005 * n <= got[(day, host)] <= h + 0.005 * n
