"""Repair and prefix tree of conversations against plain versions, on turns made up for these tests."""

import random
from collections import defaultdict

import pytest

from loglens.llm.conversation_repair import repaired_conversations
from loglens.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, cost string, nr long, step string"
WHITE = " \t\n\x0b\x0c\r"
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def conversations(sizes, seed=3):
    """Turns with nulls, blanks, repeats, unknown roles, repeated turn numbers and one long conversation."""
    rng, rows = random.Random(seed), []
    for conv_id, size in enumerate(sizes):
        for turn in range(size):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "And then", "Why? ", "", " \t", None, f"word {turn}.", "日本。"])
            rows.append((conv_id, rng.choice([turn, turn, None]), role, text))
    return rows


def table(spark, rows):
    """With columns whose names clash with those the operators add."""
    return spark.createDataFrame([(*row, "x", -1, "y") for row in rows], SCHEMA)


def in_order(rows):
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [row[2:] for row in sorted(turns)] for conv_id, turns in found.items()}


def cheapest_repair(turns):
    """Cost, initials and result of the best edits, found by carrying whole repairs forward."""
    def inserted(best):
        for _ in range(4):
            for state, (cost, audit, told) in list(best.items()):
                for role in ("user", "assistant"):
                    then = FOLLOWS.get((state, role[0]))
                    if then is not None and (cost + 2, audit + "I") < best.get(then, (9e9,))[:2]:
                        best[then] = cost + 2, audit + "I", [*told, (role, "")]
        return best

    best, seen = inserted({0: (0, "", [])}), set()
    for role, text in turns:
        core, new = text.strip(WHITE), {}
        options = [("D", 3, None)]
        if core and (role, text) not in seen:
            extra = core[-1] not in ".!?"
            options += [("K", extra, role), ("R", 2 + extra, "user"), ("R", 2 + extra, "assistant")]
        seen.add((role, text))
        for state, (cost, audit, told) in best.items():
            for edit, more, as_role in options:
                then = FOLLOWS.get((state, as_role[:1])) if as_role is not None else state
                if then is not None and (cost + more, audit + edit) < new.get(then, (9e9,))[:2]:
                    new[then] = cost + more, audit + edit, told + [(as_role, text)] * (as_role is not None)
        best = inserted(new)
    return min((best[state] for state in (0, 3) if state in best), key=lambda found: found[:2])


@pytest.mark.parametrize("spacing", [1, 7, None])
def test_repairs_are_the_cheapest_and_do_not_depend_on_the_checkpoints(spark, spacing):
    rows = conversations([1, 2, 3, 150, *[9] * 60])
    found = defaultdict(list)
    for row in repaired_conversations(table(spark, rows), spacing).orderBy("conv_id", "step").collect():
        found[row.conv_id].append(row)
    for conv_id, turns in in_order(rows).items():
        steps = found.pop(conv_id)
        told = [(s.role, s.text) for s in steps if s.edit != "D"]
        assert (sum(s.cost for s in steps), "".join(s.edit for s in steps), told) == cheapest_repair(turns)
    assert not found


def test_faults_of_turns(spark):
    rows = [(1, 1, "user", "Hi"), (1, 2, "user", "Hi"), (1, 3, "assistant", " "), (1, 4, "assistant", "Hi.\n"), (1, 5, None, "Hi."),
            (None, 1, "user", "Hi")]
    steps = repaired_conversations(table(spark, rows)).where("turn is not null").orderBy("turn").collect()
    assert [s.fault for s in steps] == ["truncated", "duplicate", "blank", None, None]
    assert [s.illegal for s in steps] == [False, True, False, True, True]


def test_tree_of_shared_beginnings(spark):
    rng = random.Random(4)
    told = {k: [(rng.choice(["user", "assistant"]), rng.choice(["a b", "a", ""])) for _ in range(rng.randint(0, 6))] for k in range(80)}
    told[90] = [("user", f"turn {k}") for k in range(50)]
    told[91] = told[90][:33] + [("user", "other words here")] * 9
    told[92] = told[91]
    turns = [(k, None, role, text, "x", nr, "y") for k, said in told.items() for nr, (role, text) in enumerate(said)]
    nodes, ends = conversation_trie(spark.createDataFrame([(k,) for k in [*told, None, 90]], "conv_id long"), spark.createDataFrame(turns, SCHEMA), width=4)

    members, children, below = defaultdict(list), defaultdict(int), defaultdict(lambda: [0, 0])
    for k, said in told.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(k)
    for prefix in members:
        children[prefix[:-1]] += bool(prefix)
    for prefix in members:
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1].split()) if prefix else 0
        for depth in range(len(prefix) + 1):
            below[prefix[:depth]][0] += not children[prefix]
            below[prefix[:depth]][1] += saved
    expected = {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], *below[p]) for p, m in members.items()}
    assert {tuple(row) for row in nodes.collect()} == expected
    assert {tuple(row) for row in ends.collect()} == {(min(members[tuple(said)]), len(said), k) for k, said in told.items()}


def test_no_conversations(spark):
    none = table(spark, [])
    assert repaired_conversations(none).collect() == []
    nodes, ends = conversation_trie(none, none)
    assert nodes.collect() == [] and ends.collect() == []
