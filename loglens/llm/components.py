"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.workspace import scratch, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach: columns node, root.

    `links` has the columns a and b, of one orderable type. Each round ties every node's larger
    neighbours to its smallest one, and then its smaller neighbours to the smallest of them, until
    only stars are left. A round moves one row per link, whatever the size of a component. Roots
    themselves and nodes without links are not listed.
    """
    with scratch(links.sparkSession) as keep:
        pairs = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a <> b").distinct(), "links")
        seen = None
        while True:
            state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
            if state == seen:
                return stored(pairs.select(F.col("a").alias("node"), F.col("b").alias("root")), "components")
            seen = state
            both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
            lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
            tied = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
            lowest = tied.groupBy("a").agg(F.min("b").alias("low"))
            pairs = keep(tied.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                         .unionAll(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
