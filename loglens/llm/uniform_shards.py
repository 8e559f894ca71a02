"""Shuffle documents uniformly into shards of exact sizes."""

from __future__ import annotations

import json
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.plans.workspace import stored


def draw_hypergeometric(rng: random.Random, wanted: int, others: int, draws: int) -> int:
    """How many of `draws` rows taken without replacement fall among the `wanted` ones.

    Weighs every outcome against the likeliest one and stops where outcomes no longer count in a double.
    """
    mode = (draws + 1) * (wanted + 1) // (wanted + others + 2)
    values, weights = [mode], [1.0]
    k, weight = mode, 1.0
    while weight > 1e-18:
        weight *= (wanted - k) * (draws - k) / ((k + 1) * (others - draws + k + 1))
        k += 1
        values.append(k)
        weights.append(weight)
    k, weight = mode, 1.0
    while weight > 1e-18:
        weight *= k * (others - draws + k) / ((wanted - k + 1) * (draws - k + 1))
        k -= 1
        values.append(k)
        weights.append(weight)
    return rng.choices(values, weights)[0]


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard, as a uniform shuffle would deal them.

    Shard sizes are at most one apart. Row i sums to rows[i].
    """
    rng, total = random.Random(seed), sum(rows)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for left in rows:
        free, sent = sum(room), []
        for k in range(shards):
            free -= room[k]
            sent.append(draw_hypergeometric(rng, room[k], free, left))
            left -= sent[-1]
        room = [a - b for a, b in zip(room, sent, strict=True)]
        matrix.append(sent)
    return matrix


def uniform_shards(docs: DataFrame, shards: int = 8, seed: int = 1, task_rows: int = 10_000) -> DataFrame:
    """Every row of `docs` with its shard (0 to shards - 1) and its slot there (gapless from 0).

    Each order of all rows is equally likely, and shard sizes are at most one apart. Each partition
    is permuted where it lies and stored. The driver gets one count per partition and draws how many
    rows go from each to each shard. After that one exchange, a second permutation orders each shard
    in pieces of about `task_rows` rows, so that no task holds a shard. Values play no part: nulls,
    empty texts and repeated rows are dealt like any other row. Columns named shard or slot are replaced.
    """
    spark = docs.sparkSession
    local = (docs.drop("shard", "slot").select(F.struct("*").alias("doc"), F.rand(seed).alias("at")).sortWithinPartitions("at")
             .select("doc", F.monotonically_increasing_id().alias("place")))
    local = stored(local, "permuted")
    source, rank = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    counts = sorted(local.groupBy(source.alias("source")).count().collect())
    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    ends = [{"source": r.source, "ends": [sum(sent[:k + 1]) for k in range(shards)]} for r, sent in zip(counts, matrix, strict=True)]
    ends = stored(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(ends)), "array<struct<source:bigint,ends:array<bigint>>>"))),
                  "matrix")

    pieces = max(1, -(-sum(r["count"] for r in counts) // (shards * task_rows)))
    mixed = F.xxhash64("place", F.lit(seed))
    dealt = (local.withColumn("source", source).withColumn("rank", rank).join(ends, "source")
             .select("doc", "place", F.expr("size(filter(ends, e -> e <= rank))").alias("shard"),
                     F.pmod(mixed, F.lit(pieces)).alias("piece")))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(dealt.groupBy("shard", "piece").count()
                    .select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin")), "pieces")
    within = Window.partitionBy("shard", "piece").orderBy(F.xxhash64("place", F.lit(seed + 1)), "place")
    return (dealt.join(begins, ["shard", "piece"])
            .select("doc.*", "shard", (F.col("begin") + F.row_number().over(within) - 1).alias("slot")))
