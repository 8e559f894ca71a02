"""Find faults in conversations and repair them with the cheapest edits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import numbered
from loglens.plans.workspace import scratch, stored

WHITE = " \t\n\x0b\x0c\r"
#: States of a conversation that is told so far: nothing yet, after a system turn, after a user turn, after an assistant turn.
#: NEXT has the state that follows a turn of a role (by its initial), for each state where one may stand.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The role that a state lets a new or changed turn have.
FITTING = {0: "user", 1: "user", 2: "assistant", 3: "user"}
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
NEVER = 1 << 40

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    """The cheapest way on from each state when turns may be inserted first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[FITTING[state][0]][state]]) for state, cost in enumerate(costs)]
    return tuple(min(cost, NEVER) for cost in costs)


#: What it costs to end in each state: a conversation ends before its first turn or after an assistant's.
END = _with_inserts([0, NEVER, NEVER, 0])


def edits(code: str, state: int) -> list[tuple[str, int, int]]:
    """The edits that a turn allows in a state: initial, cost and the next state, in the order of their initials.

    `code` is x for a turn that must go, else the initial of its role, in capitals when its text is cut short.
    """
    if code == "x":
        return [("D", DELETE, state)]
    extra, role = TRUNCATED * code.isupper(), code.lower()
    kept = [("K", extra, NEXT[role][state])] if state in NEXT.get(role, {}) else []
    return [("D", DELETE, state), *kept, ("R", REROLE + extra, NEXT[FITTING[state][0]][state])]


@cache
def _before(code: str, after: Costs) -> Costs:
    return _with_inserts([min(cost + after[then] for _, cost, then in edits(code, state)) for state in range(4)])


def costs_before(code: str, after: Costs) -> Costs:
    """The cheapest cost from each state to the end, before a turn, given that after it."""
    low = min(after)  # what is left when the lowest is taken off takes few values, each worked out once
    return tuple(min(cost + low, NEVER) for cost in _before(code, tuple(min(cost - low, NEVER) for cost in after)))


def walk(codes: str, after: Costs, state: int, last: bool) -> tuple[list[tuple[int, str, str | None, int]], int]:
    """The ASCII-least of the cheapest edits of one block, from a state on, and the state it ends in.

    `after` is the checkpoint behind the block; the costs within it are worked out anew. An edit is
    (turn, initial, role of a new or changed turn, cost). The last block also gets the turns that are missing at its end.
    """
    costs = [after]
    for code in reversed(codes):
        costs.append(costs_before(code, costs[-1]))
    costs.reverse()
    found = []
    for at, code in enumerate(codes):
        while True:
            left, role = costs[at][state], FITTING[state]
            choices = [(initial, cost, then, at + 1) for initial, cost, then in edits(code, state)]
            choices.append(("I", INSERT, NEXT[role[0]][state], at))
            initial, cost, then, to = min(c for c in choices if c[1] + costs[c[3]][c[2]] == left)
            found.append((at, initial, role if initial in "IR" else None, cost))
            state = then
            if to > at:
                break
    while last and state in (1, 2):
        role = FITTING[state]
        found.append((len(codes), "I", role, INSERT))
        state = NEXT[role[0]][state]
    return found, state


def _each(kind: str, names: str, make):
    """A function for mapInArrow that makes any number of rows (as dicts) from each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                rows = [made for row in batch.slice(at, 2000).to_pylist() for made in make(row)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    types = {"long": pa.int64(), "string": pa.string(), "costs": pa.list_(pa.int64())}
    schema = pa.schema([(name, types[t]) for name, t in zip(names.split(), kind.split(), strict=True)])
    return run


def _matrix(row: dict) -> Iterator[dict]:
    """What it costs to get from each state before a block to each state behind it."""
    columns = []
    for end in range(4):
        costs = _with_inserts([0 if state == end else NEVER for state in range(4)])
        for code in reversed(row["codes"]):
            costs = costs_before(code, costs)
        columns.append(costs)
    yield {"conv_id": row["conv_id"], "block": row["block"], "costs": [columns[end][state] for state in range(4) for end in range(4)]}


def _checkpoints(row: dict) -> Iterator[dict]:
    """The costs from each state to the conversation's end, behind each of its blocks."""
    after = END
    for block in reversed(row["blocks"]):
        yield {"conv_id": row["conv_id"], "block": block["block"], "after": after}
        costs = block["costs"]
        after = tuple(min(costs[4 * state + end] + after[end] for end in range(4)) for state in range(4))


def _ends(row: dict) -> Iterator[dict]:
    yield {"conv_id": row["conv_id"], "block": row["block"], "ends": [walk(row["codes"], tuple(row["after"]), state, False)[1] for state in range(4)]}


def _starts(row: dict) -> Iterator[dict]:
    state = 0
    for block in row["blocks"]:
        yield {"conv_id": row["conv_id"], "block": block["block"], "state": state}
        state = block["ends"][state]


def _steps(spacing: int):
    def make(row: dict) -> Iterator[dict]:
        found, _ = walk(row["codes"], tuple(row["after"] or END), row["state"] or 0, row["last"])
        for step, (at, edit, role, cost) in enumerate(found):
            yield {"conv_id": row["conv_id"], "nr": row["block"] * spacing + at, "step": row["block"] * 3 * spacing + step,
                   "edit": edit, "new_role": role, "cost": cost}

    return make


def _faults(turns: DataFrame, keep) -> DataFrame:
    """One short row for each numbered turn: its fault, the code that `edits` reads, and whether it may follow the turn before."""
    text = F.rtrim("text", F.lit(WHITE))
    short = keep(turns.select(
        "conv_id", "nr", F.left("role", F.lit(1)).alias("initial"), (text == "").alias("blank"),
        (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("cut"), F.md5(F.to_json(F.struct("role", "text"))).alias("same")), "turn-facts")
    repeated = keep(short.groupBy("conv_id", "same").agg(F.min("nr").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    before = short.select("conv_id", (F.col("nr") + 1).alias("nr"), F.col("initial").alias("initial_before"))
    fault = F.expr("case when blank then 'blank' when nr > first then 'duplicate' when cut then 'truncated' end")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").otherwise(
        F.when(~F.col("initial").isin("s", "u", "a"), "o").otherwise(F.col("initial")))
    pair = F.concat("initial_before", "initial")
    return keep(short.join(repeated, ["conv_id", "same"], "left").withColumn("fault", fault).join(before, ["conv_id", "nr"], "left")
                .select("conv_id", "nr", "fault", F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code).alias("code"),
                        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal")), "faults")


def repaired_conversations(turns: DataFrame, spacing: int | None = None) -> DataFrame:
    """Every turn with its fault and its part in the cheapest repair of its conversation, inserted turns included.

    A turn is `blank` without a visible character, a `duplicate` when its role and text stood earlier in
    the conversation, and `truncated` when it does not end in `.`, `!` or `?`; the first that holds is
    its fault. A repaired conversation is empty, or user and assistant take turns, the user first
    and the assistant last, after one system turn or none. Edits and costs: K keep 0, R give it the
    role user or assistant 2, D delete 3 (always for blank turns and duplicates), I insert an empty turn 2; a truncated
    turn that stays adds 1. Of equally cheap repairs the one whose initials come first in ASCII is taken.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by turn,
    nulls first, and those of one number by role and text. Turns without a conv_id are left out. A null role or text is empty, and a role that is
    none of the three can't be kept. Returns conv_id, step (order within the conversation), turn (null when
    inserted), edit, role and text (as repaired), cost, fault, and illegal (this turn may not follow the one before, as they came).

    The costs are known only from the end of a conversation back. They are kept at checkpoints, about
    as many as the turns between two of them in the longest conversation (or `spacing` turns apart), and worked out
    again block by block on the way forward. Blocks are worked on apart, so a conversation of any length is shared by many tasks.
    """
    with scratch(turns.sparkSession) as keep:
        turns = numbered(turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")),
                         "conv_id", ["turn", "role"], keep, ties="text")
        faults = _faults(turns, keep)
        longest = (faults.agg(F.max("nr")).first()[0] or 0) + 1
        spacing = spacing or max(256, 1 << ((longest - 1).bit_length() + 1) // 2)
        block = F.floor(F.col("nr") / spacing)
        blocks = faults.groupBy("conv_id", block.alias("block")).agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("nr", "code"))), lambda t: t.code), "").alias("codes"))
        blocks = keep(blocks, "blocks")
        sizes = blocks.groupBy("conv_id").agg(F.max("block").alias("last_block"))
        blocks = keep(blocks.join(sizes, "conv_id"), "blocks")

        several = blocks.where("last_block > 0")
        costs = several.mapInArrow(_each("long long costs", "conv_id block costs", _matrix), "conv_id long, block long, costs array<long>")
        after = (costs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "costs"))).alias("blocks"))
                 .mapInArrow(_each("long long costs", "conv_id block after", _checkpoints), "conv_id long, block long, after array<long>"))
        several = keep(several.join(after, ["conv_id", "block"]), "checkpoints")
        starts = (several.mapInArrow(_each("long long costs", "conv_id block ends", _ends), "conv_id long, block long, ends array<long>")
                  .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "ends"))).alias("blocks"))
                  .mapInArrow(_each("long long long", "conv_id block state", _starts), "conv_id long, block long, state long"))
        known = several.select("conv_id", "block", "after").join(starts, ["conv_id", "block"])
        steps = (blocks.withColumn("last", F.col("block") == F.col("last_block")).join(known, ["conv_id", "block"], "left")
                 .mapInArrow(_each("long long long string string long", "conv_id nr step edit new_role cost", _steps(spacing)),
                             "conv_id long, nr long, step long, edit string, new_role string, cost long"))
        own = turns.join(faults.drop("code"), ["conv_id", "nr"]).withColumn("inserted", F.lit(False))
        steps = steps.withColumn("inserted", F.col("edit") == "I").join(own, ["conv_id", "nr", "inserted"], "left")
        return stored(steps.select("conv_id", "step", "turn", "edit", F.coalesce("new_role", "role").alias("role"),
                                   F.coalesce("text", F.lit("")).alias("text"), "cost", "fault", F.coalesce("illegal", F.lit(False)).alias("illegal")),
                      "repaired-conversations")
