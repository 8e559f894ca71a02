"""A prefix tree of conversations: which begin alike, how far, and what sharing those beginnings saves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.plans.workspace import scratch, stored

#: How many blocks of one conversation are summed up in one task.
SPAN = 1024

#: Every prefix of the rows' turns: one group for each block, the node it hangs from, and each number of leading turns.
PREFIXES_SQL = """
SELECT block, a, b, {turns}, {width} - bit_count(grouping_id()) AS taken, {measures}
FROM {{rows}} GROUP BY block, a, b, ROLLUP ({turns})
"""


def _before(rows: DataFrame, at: str, combine, *values: str) -> DataFrame:
    """`combine` of each value over the earlier rows of the same conversation, as <value>_before.

    Long conversations are cut into spans, which are combined first, so that no task holds one whole.
    """
    earlier = (Window.unboundedPreceding, -1)
    rows = rows.withColumn("span", F.floor(F.col(at) / SPAN))
    within = Window.partitionBy("conv_id", "span").orderBy(at).rowsBetween(*earlier)
    spans = rows.groupBy("conv_id", "span").agg(*(combine(v).alias(f"{v}_span") for v in values))
    over = Window.partitionBy("conv_id").orderBy("span").rowsBetween(*earlier)
    spans = spans.select("conv_id", "span", *(F.coalesce(combine(f"{v}_span").over(over), F.lit(0)).alias(f"{v}_outer") for v in values))
    rows = rows.select("*", *(F.coalesce(combine(v).over(within), F.lit(0)).alias(f"{v}_inner") for v in values)).join(spans, ["conv_id", "span"])
    merged = {f"{v}_before": F.col(f"{v}_inner").bitwiseXOR(F.col(f"{v}_outer")) if combine is F.bit_xor
              else F.col(f"{v}_inner") + F.col(f"{v}_outer") for v in values}
    return rows.withColumns(merged).drop("span", *(f"{v}_{part}" for v in values for part in ("inner", "outer")))


def _prefixes(rows: DataFrame, width: int, measures: str) -> DataFrame:
    """Roll the turn columns up, and name each prefix by its depth and the combined hashes of its turns."""
    names = [f"t{k}" for k in range(width)]
    found = rows.sparkSession.sql(PREFIXES_SQL.format(turns=", ".join(names), width=width, measures=measures), rows=rows)
    last = F.array(*names)[F.col("taken") - 1]

    def name(part: str) -> Column:
        joined = F.col(part)
        for turn in names:
            joined = joined.bitwiseXOR(F.coalesce(F.col(f"{turn}.{part}"), F.lit(0)))
        return joined

    # A prefix longer than its conversation ends in null. A later block's empty prefix is the last one of the block before.
    return (found.where((F.col("taken") > 0) | (F.col("block") == 0)).withColumn("last", F.when(F.col("taken") > 0, last))
            .where("taken = 0 or last is not null")
            .select((F.col("block") * width + F.col("taken")).alias("depth"), name("a").alias("node_a"), name("b").alias("node_b"), "last",
                    *(c for c in found.columns if c not in ("block", "a", "b", "taken", *names))))


def conversation_trie(conversations: DataFrame, turns: DataFrame, width: int = 8) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings that conversations have, and where each conversation ends in it.

    `conversations` has conv_id, also of those without a turn; null ids are left out. `turns` has conv_id, nr (its place
    there, gapless from 0), role and text; nulls count as empty. Other columns are ignored. Conversations with equal
    first turns (role and text) share the node of that depth; the root, of depth 0, is shared by all.

    Returns one row for each node: conv_id (the smallest that shares it) and depth, which identify it, parent_conv_id, n_convs,
    n_children, n_leaves (nodes without children at or below it), and saved_tokens, the words that need
    not be read again for conversations that share a turn: for each node at or below it, the words of its
    last turn times the conversations but one. The second table has, for each conversation, the node
    it ends in: node_conv_id, depth, conv_id.

    Turns stand in `width` columns, and one ROLLUP over them finds all prefixes. A longer conversation goes on in further
    rows, each named by the node that the row before ends in. A node's name combines hashes of its turns and their places.
    """
    with scratch(conversations.sparkSession) as keep:
        ids = keep(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct(), "ids")
        role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
        words = F.size(F.array_remove(F.split(text, r"[ \t-\r]+"), "")).cast("long")
        turn = F.struct(F.xxhash64("nr", role, text).alias("a"), F.xxhash64(text, F.lit("turn"), role, "nr").alias("b"), words.alias("words"))
        placed = (turns.join(ids, "conv_id", "left_semi").select(F.col("conv_id").cast("long"), "nr", turn.alias("turn"))
                  .select("conv_id", F.floor(F.col("nr") / width).alias("block"), (F.col("nr") % width).alias("slot"), "turn"))
        blocks = placed.groupBy("conv_id", "block").agg(
            *(F.max(F.when(F.col("slot") == k, F.col("turn"))).alias(f"t{k}") for k in range(width)),
            F.bit_xor("turn.a").alias("own_a"), F.bit_xor("turn.b").alias("own_b"))
        blocks = keep(blocks, "blocks")
        rows = _before(blocks, "block", F.bit_xor, "own_a", "own_b").withColumnsRenamed({"own_a_before": "a", "own_b_before": "b"})
        rows = keep(ids.join(rows, "conv_id", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("block", "a", "b", "own_a", "own_b")}), "rows")

        nodes = _prefixes(rows, width, "min(conv_id) AS conv_id, count(*) AS n_convs")
        parent = {f"parent_{c}": F.col(f"node_{c}").bitwiseXOR(F.col(f"last.{c}")) for c in ("a", "b")}
        nodes = keep(nodes.withColumns(parent).withColumn("saved", F.coalesce((F.col("n_convs") - 1) * F.col("last.words"), F.lit(0))).drop("last"), "nodes")
        node = ["depth", "node_a", "node_b"]
        children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b"))
                    .agg(F.count("*").alias("n_children")))
        nodes = keep(nodes.join(children, node, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

        # What lies below a node is the sum over its conversations, when each brings the nodes it is the smallest of.
        brought = nodes.groupBy("conv_id").agg(F.count_if(F.col("n_children") == 0).alias("leaves"), F.sum("saved").alias("brought"))
        below = _prefixes(rows.join(brought, "conv_id", "left"), width, "sum(leaves) AS n_leaves, sum(brought) AS brought").drop("last")
        above = _before(nodes, "depth", F.sum, "saved")
        parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                               F.col("conv_id").alias("parent_conv_id"))
        tree = (above.join(below, node).join(parents, ["depth", "parent_a", "parent_b"], "left")
                .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        (F.coalesce("brought", F.lit(0)) - F.col("saved_before")).alias("saved_tokens"), "node_a", "node_b"))
        tree = stored(tree, "conversation-trie")

        last = F.col("block") * width + F.size(F.array_compact(F.array(*(f"t{k}" for k in range(width)))))
        ends = rows.groupBy("conv_id").agg(F.max(F.struct(last.alias("depth"), F.col("a").bitwiseXOR(F.col("own_a")).alias("node_a"),
                                                          F.col("b").bitwiseXOR(F.col("own_b")).alias("node_b"))).alias("end")).select("conv_id", "end.*")
        ends = ends.join(tree.select(F.col("conv_id").alias("node_conv_id"), *node), node).select("node_conv_id", "depth", "conv_id")
        return tree.drop("node_a", "node_b"), stored(ends, "conversation-ends")
