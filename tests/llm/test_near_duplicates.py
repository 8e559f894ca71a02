"""Near duplicates against all pairs compared in full, on texts made up for these tests."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from loglens.llm.near_duplicates import half_keys, near_duplicates
from loglens.llm.shingle_sets import whole_sets

SCHEMA = "doc_id long, text string, n_shingles string, component_id string, set_id string"


def expected(rows, size, percent):
    """doc_id, n_shingles and component_id by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if root[a] != root[b] and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    lowest = {r: min(doc_id for (doc_id, _), own in zip(rows, root, strict=True) if own == r) for r in root}
    return sorted((doc_id, len(s), lowest[r]) for (doc_id, _), s, r in zip(rows, sets, root, strict=True))


def texts(seed):
    """Prose of rare words, copies that lose or change some of them, chains of ever different texts, and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(900)]
    found = [None, "", " \n", "one", "ONE", "one two", "two one", " ".join(rng.choices(words, k=30_000))]
    found.append(found[-1] + " end")
    for n in (8, 30, 120):
        for _ in range(15):
            text = rng.choices(words, k=n)
            for _ in range(rng.choice([1, 1, 2, 12])):
                found.append(" ".join(text))
                text = [w for w in text if rng.random() > 0.02] if rng.random() < 0.5 else [w if rng.random() > 0.03 else rng.choice(words) for w in text]
    passage = " ".join(rng.choices(words, k=60))
    return found + [f"{passage} {' '.join(rng.choices(words, k=12))}" for _ in range(60)]


@pytest.mark.parametrize(("size", "percent"), [(2, 80), (5, 80), (3, 60)])
def test_groups_are_those_of_all_pairs(spark, size, percent):
    rows = [(900 - k, text) for k, text in enumerate(texts(size))]
    rows += rows[-3:]
    docs = spark.createDataFrame([(k, t, "x", "y", None) for k, t in rows], SCHEMA)
    found = near_duplicates(docs, size, percent, hashes=2 if percent < 80 else 3, keys=16)
    assert sorted(map(tuple, found.collect())) == expected(rows, size, percent)


def test_rows_without_id_or_table_without_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", "", "", ""), (4, "a b c", "", "", ""), (None, "d e f", "", "", ""), (None, None, "", "", "")], SCHEMA)
    assert sorted(map(repr, map(tuple, near_duplicates(docs, 2).collect()))) == sorted(map(repr, [(None, 2, 4), (4, 2, 4), (None, 2, None), (None, 0, None)]))
    assert near_duplicates(docs.limit(0)).collect() == []


def test_half_keys_agree_as_often_as_sets_do():
    rng = np.random.default_rng(2)
    equal = 0
    for _ in range(60):
        tokens = rng.integers(0, 1 << 63, 3000, np.uint64)
        equal += np.mean(half_keys(tokens[:2600], 50, 1) == half_keys(tokens[400:], 50, 1))
    assert abs(equal / 60 - 2200 / 3000) < 0.02


def test_memory_does_not_grow_with_the_texts_of_a_batch():
    words = [f"w{k}" for k in range(5000)]
    rng = random.Random(5)
    batch = pa.RecordBatch.from_arrays([pa.array([" ".join(rng.choices(words, k=1000)).encode() for _ in range(4000)])], ["text"])
    tracemalloc.start()
    rows = sum(len(sets) for sets in whole_sets(3)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 4000
    assert peak < batch.nbytes  # all sets together take more
