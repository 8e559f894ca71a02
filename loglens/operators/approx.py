"""Sketch-based daily figures for logs too large to count exactly.

Sketches are built per task and merged, so a day's figures never need its
distinct keys in one place: the shuffle carries one small sketch per
(task, day) instead of one row per (day, key). Sketches of a day are merged
in two steps, by a few tasks and then by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketch size: 2^14 retained hashes. Counts below that are exact, above
# it the relative standard error is about 1 / sqrt(2^14), under 1%.
DISTINCT_LG_NOM_ENTRIES = 14

# Frequent-items sketch: items tracked per sketch and candidates read back.
# The count error of the sketch is at most about 3.5 / tracked of the day's
# rows (well under 0.1% here); a day can hold at most 1 / share keys at a
# given share, so candidates comfortably cover every key above 0.5%.
HEAVY_HITTER_TRACKED = 10000
HEAVY_HITTER_CANDIDATES = 1000
# A key is reported when its estimated share of the day's rows reaches this
# cut, midway between the share that must be reported (1%) and the share
# that must not (0.5%), so the sketch error can push it neither way.
HEAVY_HITTER_SHARE = 0.0075
# Tasks that share in merging one day's sketches.
MERGERS = 64


def _by_task(clean: DataFrame, mergers: int) -> DataFrame:
    """Group rows by day and task, so that a task builds one sketch per day and ``mergers`` tasks merge them."""
    return clean.withColumn("_merger", F.pmod(F.spark_partition_id(), F.lit(mergers))).groupBy("date", "_merger")


def approx_distinct_per_day(clean: DataFrame, key: str = "host",
                            lg_nom_entries: int = DISTINCT_LG_NOM_ENTRIES, mergers: int = MERGERS) -> DataFrame:
    """Estimated distinct values of ``key`` per day, from mergeable theta sketches.

    Exact while a day holds fewer distinct keys than the sketch retains.
    """
    sketches = _by_task(clean, mergers).agg(F.theta_sketch_agg(F.col(key), lg_nom_entries).alias("_sketch"))
    estimate = F.theta_sketch_estimate(F.theta_union_agg("_sketch", lg_nom_entries))
    return sketches.groupBy("date").agg(estimate.cast("bigint").alias(f"{key}s_estimate"))


def approx_heavy_hitters_per_day(clean: DataFrame, key: str,
                                 share: float = HEAVY_HITTER_SHARE,
                                 tracked: int = HEAVY_HITTER_TRACKED,
                                 candidates: int = HEAVY_HITTER_CANDIDATES, mergers: int = MERGERS) -> DataFrame:
    """Keys holding a large share of each day's rows, with estimated hits.

    Frequent-items sketches are built per task and day and then merged. A
    day's top candidates whose estimate reaches ``share`` of its rows are
    reported as (date, key, est_hits). A share that more than ``candidates``
    keys can reach is an error, because some of them would be lost.
    """
    if share * candidates < 1:
        raise ValueError(f"a share of {share} needs more than {candidates} candidates")
    sketches = _by_task(clean, mergers).agg(
        F.count(F.lit(1)).alias("_rows"), F.expr(f"approx_top_k_accumulate(`{key}`, {int(tracked)})").alias("_sketch"))
    days = sketches.groupBy("date").agg(
        F.sum("_rows").alias("_rows"), F.expr(f"approx_top_k_combine(_sketch, {int(tracked)})").alias("_sketch"))
    items = days.select("date", "_rows", F.explode(F.expr(f"approx_top_k_estimate(_sketch, {int(candidates)})")).alias("_item"))
    return items.where(F.col("_item.count") >= F.lit(share) * F.col("_rows")).select(
        "date",
        F.col("_item.item").alias(key),
        F.col("_item.count").cast("bigint").alias("est_hits"),
    )
