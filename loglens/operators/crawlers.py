"""Tell crawlers from people by how hosts behave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.workspace import stored

#: What sets crawlers apart: many requests a minute, on many different URLs, through many hours of the day, without a pause.
SIGNS = ("pace", "breadth", "hours", "stretch")


def host_behaviour(requests: DataFrame) -> DataFrame:
    """One row per host: requests, and the four signs on a logarithmic scale (needs ``utc_ts``).

    pace: requests per minute with one; breadth: distinct URLs; hours: distinct hours of the day;
    stretch: distinct half hours per day with one. Everything is counted by host, minute and URL before hosts come together.
    """
    minutes = (requests.groupBy("host", F.date_trunc("minute", "utc_ts").alias("minute")).agg(F.count(F.lit(1)).alias("n"))
               .groupBy("host", F.window("minute", "30 minutes").start.alias("half_hour")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("minutes"))
               .groupBy("host").agg(F.sum("n").alias("requests"), F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("half_hours"),
                                    F.count_distinct(F.hour("half_hour")).alias("hours"), F.count_distinct(F.to_date("half_hour")).alias("days")))
    urls = requests.select("host", "endpoint").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("urls"))
    return minutes.join(urls, "host").select(
        "host", "requests", F.log2(F.col("requests") / F.col("minutes")).alias("pace"), F.log2("urls").alias("breadth"),
        F.log2("hours").alias("hours"), F.log2(F.col("half_hours") / F.col("days")).alias("stretch"))


def detect_crawlers(requests: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Every host with its requests, the signs of a crawler, a score and the verdict.

    What is usual is learned from the log itself: of each sign, the median over all hosts and the distance from there to the
    90 % quantile, at least half a doubling. The score is the mean over the signs of how many such distances
    a host lies above the median, each counted up to 10. A host is a crawler from ``threshold`` on, or not at all in a log of hosts that all behave alike.
    """
    hosts = stored(host_behaviour(requests), "host-behaviour")
    usual = hosts.agg(*(F.percentile_approx(sign, [0.5, 0.9], 10_000).alias(sign) for sign in SIGNS)).first()
    if usual[0] is None:
        return hosts.select("*", F.lit(0.0).alias("score"), F.lit(False).alias("crawler"))
    above = [F.least(F.greatest((F.col(s) - usual[s][0]) / max(0.5, usual[s][1] - usual[s][0]), F.lit(0.0)), F.lit(10.0)) for s in SIGNS]
    score = sum(above[1:], above[0]) / len(SIGNS)
    return hosts.withColumn("score", score).withColumn("crawler", F.col("score") >= threshold)
