"""The ways visitors take through the site: steps from URL to URL, and how important each URL is on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.visitors import VISIT_GAP
from loglens.plans.workspace import scratch, stored

#: Share of its importance that a URL passes on to the URLs requested after it.
PASSED_ON = 0.85

#: Steps of a visit that are numbered together.
NUMBERED_TOGETHER = 10_000


def visit_steps(requests: DataFrame) -> DataFrame:
    """Each request with its visit and the URL that follows: host, visit, nr, endpoint, next_endpoint.

    ``requests`` needs host, endpoint, path, line_no and ``utc_ts``. A visit is named by the second it
    begins in, nr counts its requests from 0 (by instant, then path and line), and its last request leads to NULL.

    Requests in one slot of 30 minutes share a visit, so visits are put together from one short row per
    host and slot. The requests of a slot are ordered among themselves, and its last one leads to the first of
    the next slot. No task needs all requests of a host, nor a visit that never ends. Requests are shuffled once, for both uses.
    """
    seconds = (F.col("utc_ts") - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second").cast("bigint")
    timed = (requests.select("host", "endpoint", "path", "line_no", seconds.alias("at"))
             .withColumn("slot", F.floor(F.col("at") / VISIT_GAP))
             .where("host is not null and slot is not null").repartition("host", "slot"))
    by_slot = Window.partitionBy("host").orderBy("slot")
    gap = F.col("first.at") - F.lag("last").over(by_slot)
    slots = (
        timed.groupBy("host", "slot")
        .agg(F.min(F.struct("at", "path", "line_no", "endpoint")).alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
        .withColumn("begins", F.coalesce(gap >= VISIT_GAP, F.lit(True)))
        .select("host", "slot", "n", F.last(F.when(F.col("begins"), F.col("first.at")), ignorenulls=True).over(by_slot).alias("visit"),
                F.lead(F.when(~F.col("begins"), F.col("first.endpoint"))).over(by_slot).alias("first_of_next"))
    )
    earlier = Window.partitionBy("host", "visit").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    within = Window.partitionBy("host", "slot").orderBy("at", "path", "line_no")
    return timed.join(slots, ["host", "slot"]).select(
        "host", "visit", (F.col("before") + F.row_number().over(within) - 1).alias("nr"), "endpoint",
        F.coalesce(F.lead("endpoint").over(within), "first_of_next").alias("next_endpoint"))


def url_transitions(requests: DataFrame) -> DataFrame:
    """How often each URL is requested directly after another in a visit; from NULL where visits begin, to NULL where they end."""
    step = F.struct(F.col("endpoint").alias("from_endpoint"), F.col("next_endpoint").alias("to_endpoint"))
    begin = F.struct(F.lit(None).cast("string").alias("from_endpoint"), F.col("endpoint").alias("to_endpoint"))
    steps = visit_steps(requests).select(F.inline(F.when(F.col("nr") == 0, F.array(begin, step)).otherwise(F.array(step))))
    return steps.groupBy("from_endpoint", "to_endpoint").agg(F.count(F.lit(1)).alias("times"))


def url_rank(transitions: DataFrame, precision: float = 1e-6, rounds_at_once: int = 5) -> DataFrame:
    """The importance of each URL, from the URLs that lead to it: endpoint and rank; ranks sum to 1.

    A URL passes 85 % of its rank on, in proportion to how often each URL follows it. What is left, and
    what goes where visits end, is spread evenly over all URLs. So ranks are in proportion to a sum over ever longer ways: one
    for the URL itself, plus what arrives there over one step, over two, and so on. Rounds add one step each, until
    the last one adds less than ``precision`` of its sum to every URL. Each table stored on the way holds several rounds.
    Rounds move the number of a URL instead of its text.
    """
    with scratch(transitions.sparkSession) as keep:
        transitions = keep(transitions, "transitions")
        urls = transitions.select(F.explode(F.array("from_endpoint", "to_endpoint")).alias("endpoint")).where("endpoint is not null").distinct()
        urls = keep(urls.withColumn("url", F.monotonically_increasing_id()), "urls")
        source, target = (urls.select(F.col("endpoint").alias(f"{side}_endpoint"), F.col("url").alias(name)) for side, name in (("from", "url"), ("to", "to_url")))
        steps = keep(transitions.join(source, "from_endpoint").select("url", "to_endpoint", "times")
                     .join(target, "to_endpoint", "left").select("url", "to_url", "times"), "steps")
        total = steps.groupBy("url").agg(F.sum("times").alias("total"))
        links = keep(steps.where("to_url is not null").join(total, "url")
                     .select("url", "to_url", (PASSED_ON * F.col("times") / F.col("total")).alias("share")), "links")
        ranks = urls.select("url", F.lit(1.0).alias("weight"), F.lit(1.0).alias("added"))
        while not ranks.where(F.col("added") > precision * F.col("weight")).isEmpty():
            for _ in range(rounds_at_once):
                arriving = (links.join(ranks, "url").groupBy(F.col("to_url").alias("url"))
                            .agg(F.sum(F.col("share") * F.col("added")).alias("arriving")))
                added = F.coalesce("arriving", F.lit(0.0))
                ranks = ranks.join(arriving, "url", "left").select("url", (F.col("weight") + added).alias("weight"), added.alias("added"))
            ranks = keep(ranks, "ranks")
        whole = ranks.agg(F.sum("weight")).first()[0]
        return stored(ranks.join(urls, "url").select("endpoint", (F.col("weight") / F.lit(whole)).alias("rank")), "url-rank")


def url_steps(requests: DataFrame) -> DataFrame:
    """The URLs of each visit in order, a URL requested again at once counting as one step: host, visit, nr, endpoint.

    nr counts the steps of a visit from 0. Steps are numbered in blocks, so a visit that never ends is shared by many tasks.
    """
    left = ~F.col("endpoint").eqNullSafe(F.col("next_endpoint"))
    steps = stored(visit_steps(requests).where(left)
                   .select("host", "visit", "nr", "endpoint", F.floor(F.col("nr") / NUMBERED_TOGETHER).alias("block")), "steps")
    earlier = Window.partitionBy("host", "visit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (steps.groupBy("host", "visit", "block").agg(F.count(F.lit(1)).alias("n"))
              .select("host", "visit", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("host", "visit", "block").orderBy("nr"))
    return steps.join(blocks, ["host", "visit", "block"]).select("host", "visit", (F.col("before") + within - 1).alias("nr"), "endpoint")


def frequent_paths(requests: DataFrame, least: int = 2, one_in: int = 2000) -> DataFrame:
    """Sequences of two or more URLs that many visits take one directly after another: urls and visits.

    A path is frequent when at least ``least`` visits take it, and at least one in ``one_in`` of those with two or more steps.
    Every part of a frequent path is frequent, so each round looks for longer ones only where two frequent paths
    overlap by all but one step. Paths can have any length; the rounds end with the longest.
    """
    with scratch(requests.sparkSession) as keep:
        steps = keep(url_steps(requests), "steps")
        needed = max(least, -(-steps.where("nr = 1").count() // one_in))
        places = steps.select("host", "visit", "nr", F.array("endpoint").alias("urls"))
        paths = keep(_taken_by(places, needed), "paths")
        found = [paths.limit(0)]
        while not paths.isEmpty():
            places = places.join(paths, "urls", "left_semi")
            following = places.select("host", "visit", (F.col("nr") - 1).alias("nr"), F.element_at("urls", -1).alias("then"))
            places = keep(places.join(following, ["host", "visit", "nr"])
                          .select("host", "visit", "nr", F.array_append("urls", F.col("then")).alias("urls")), "places")
            paths = keep(_taken_by(places, needed), "paths")
            found.append(paths)
        return stored(reduce(DataFrame.unionAll, found), "frequent-paths")


def _taken_by(places: DataFrame, needed: int) -> DataFrame:
    """Paths found in at least ``needed`` visits, with the number of those visits."""
    return (places.select("urls", "host", "visit").distinct().groupBy("urls").agg(F.count(F.lit(1)).alias("visits"))
            .where(F.col("visits") >= needed))
