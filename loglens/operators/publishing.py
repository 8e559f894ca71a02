"""A copy of the request log that can be given away."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.workspace import stored

PUBLISHED = ["path", "line_no", "visitor", "date", "method", "endpoint", "protocol", "status", "content_size"]


def publishable_log(clean: DataFrame, least_hosts: int = 5) -> DataFrame:
    """Clean requests without hosts, query strings, or URLs that fewer than ``least_hosts`` hosts asked for.

    ``visitor`` stands for the host: a hash keyed twice with secrets that are drawn for this call and kept nowhere, so
    nobody can find a host by trying names out, and two published tables can't be joined on it. The table is
    written before it is returned, so that what is handed on holds neither hosts nor secrets.
    """
    inner, outer = secrets.token_hex(32), secrets.token_hex(32)
    clean = clean.withColumn("endpoint", F.substring_index("endpoint", "?", 1))
    common = stored(clean.select("endpoint", "host").distinct().groupBy("endpoint").agg(F.count(F.lit(1)).alias("hosts"))
                    .where(F.col("hosts") >= least_hosts).select("endpoint", F.col("endpoint").alias("shown")), "common-urls")
    visitor = F.sha2(F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), "host"), 256)), 256)
    return stored(clean.withColumn("visitor", visitor).join(common, "endpoint", "left")
                  .withColumn("endpoint", F.col("shown")).select(*PUBLISHED), "publishable-log")
