"""Requests by network, to see crawlers that spread over many hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.plans.workspace import stored

NETWORK_SCHEMA = "network string, hosts bigint, requests bigint, rest bigint"
#: Four groups of up to three digits.
ADDRESS = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"


def network(dots: int) -> Column:
    """The network with so many dots that ``host`` lies in: the first groups of an address, or the end of a name; else NULL."""
    address = F.when(F.lit(dots < 4), F.concat(F.substring_index("host", ".", dots), F.lit(".")))
    name = F.when(F.length("host") - F.length(F.replace("host", F.lit("."), F.lit(""))) >= dots,
                  F.concat(F.lit("."), F.substring_index("host", ".", -dots)))
    return F.when(F.col("host").rlike(ADDRESS), address).otherwise(name)


def heavy_networks(clean: DataFrame, percent: int = 1) -> DataFrame:
    """Networks with at least ``percent`` of all requests besides those of heavy networks within them.

    Returns network, hosts, requests, and rest: its requests without those of hosts in a heavy network with more dots.
    A network within one that is too small is too small itself. So the search goes from wide networks to narrow ones, and
    the driver gets at most 100 / ``percent`` networks for each number of dots.
    """
    hosts = stored(clean.groupBy("host").agg(F.count(F.lit(1)).alias("requests")), "host-requests")
    total = hosts.agg(F.sum("requests")).first()[0] or 0
    levels, here = [], hosts.withColumn("network", F.lit(""))
    while True:
        inner = here.select("host", "requests", F.col("network").alias("around"), network(len(levels) + 1).alias("network"))
        found = (inner.where("network is not null").groupBy("around", "network")
                 .agg(F.count(F.lit(1)).alias("hosts"), F.sum("requests").alias("requests"))
                 .where(F.col("requests") * 100 >= percent * total).collect())
        if not found:
            break
        levels.append(found)
        here = inner.where(F.col("network").isin([r.network for r in found]))

    heavy, within = [], {}  # requests of the heavy networks inside each network
    for level in reversed(levels):
        for r in level:
            rest = r.requests - within.get(r.network, 0)
            counts = r.network != "." and rest * 100 >= percent * total
            if counts:
                heavy.append((r.network, r.hosts, r.requests, rest))
            within[r.around] = within.get(r.around, 0) + (r.requests if counts else within.get(r.network, 0))
    return clean.sparkSession.createDataFrame(heavy, NETWORK_SCHEMA)
