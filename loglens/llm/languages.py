"""Tell the language of texts: first the family of related languages, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from loglens.llm.hashed_text import character_ngrams, learning_sample, plain, shares
from loglens.llm.tables import limit_batches, small_batches

SIZES, BITS = (1, 2, 3), 16
UNKNOWN = "und"


def _profile(text: str) -> tuple[np.ndarray, np.ndarray]:
    at, share = shares(character_ngrams(plain(text), SIZES), BITS)
    return at, np.sqrt(share)


def families(profiles: dict[str, np.ndarray]) -> list[list[str]]:
    """Group languages by how alike their mean profiles are, into about the square root of their number."""
    groups = [[name] for name in sorted(profiles)]
    unit = {name: p / max(np.linalg.norm(p), 1e-9) for name, p in profiles.items()}
    while len(groups) > round(len(profiles) ** 0.5):
        a, b = max(combinations(range(len(groups)), 2),
                   key=lambda ab: np.mean([unit[x] @ unit[y] for x in groups[ab[0]] for y in groups[ab[1]]]))
        groups[a] += groups.pop(b)
    return groups


def support_vector_machine(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, passes: int = 6, decay: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine, averaged over the last half of a stochastic descent."""
    weights, mean, rng, turn = np.zeros(1 << BITS), np.zeros(1 << BITS), np.random.default_rng(1), 0
    scale, even = 1.0, 0.5 / np.maximum(1, [(signs < 0).mean() * len(signs), (signs > 0).mean() * len(signs)])
    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            turn += 1
            at, x = rows[k]
            rate = 1 / (1 + decay * turn)
            scale *= 1 - decay * rate
            if signs[k] * scale * (weights[at] @ x) < 1:
                weights[at] += rate * signs[k] * x / scale * even[int(signs[k] > 0)] * len(rows)
        mean += scale * weights
    return (mean / passes).astype(np.float32)


def fit(sample: list[tuple[str, np.ndarray, np.ndarray]]) -> tuple[list[list[str]], np.ndarray]:
    """The families, and one column of weights for each machine.

    First one machine for each pair of families, then for each family one for each pair of its languages.
    """
    names = np.array([name for name, _, _ in sample])
    rows = [(at, x) for _, at, x in sample]
    profiles = {str(name): np.zeros(1 << BITS) for name in np.unique(names)}
    for name, at, x in sample:
        profiles[name][at] += x
    groups = families(profiles)
    columns = []
    for level in ([*groups], *([[name] for name in group] for group in groups)):
        for a, b in combinations(level, 2):
            used = np.flatnonzero(np.isin(names, a + b))
            columns.append(support_vector_machine([rows[k] for k in used], np.where(np.isin(names[used], a), 1, -1)))
    return groups, np.stack(columns, axis=1) if columns else np.zeros((1 << BITS, 0), np.float32)


def _vote(count: int, margins: np.ndarray) -> tuple[int, float]:
    """The winner of one-versus-one margins (ties go to the larger sum), and how sure its closest win is."""
    wins, sums, closest = np.zeros(count), np.zeros(count), np.full(count, 30.0)
    for (a, b), margin in zip(combinations(range(count), 2), margins, strict=True):
        for k, m in ((a, margin), (b, -margin)):
            wins[k] += m > 0
            sums[k] += m
            closest[k] = min(closest[k], m)
    best = max(range(count), key=lambda k: (wins[k], sums[k]))
    return best, float(1 / (1 + np.exp(-2 * np.clip(closest[best], -15, 15))))


def languages(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> DataFrame:
    """`docs` with two more columns: lang_pred, a language of `labels`, and score (0 to 1).

    Learns from about `sample` rows of `labels` (doc_id, label). Every row of `docs` is returned. A
    null text, or one without a letter, is "und" with score 0, and so is every text if there are no
    labels. Existing columns lang_pred and score are replaced; no others are read than text.
    """
    limit_batches(docs.sparkSession)
    found = learning_sample(docs, labels, sample, _profile)
    model = docs.sparkSession.sparkContext.broadcast(fit(found) if found else ([], np.zeros((1 << BITS, 0), np.float32)))
    docs = docs.drop("lang_pred", "score")

    def predict(text: str | None) -> tuple[str, float]:
        groups, weights = model.value
        if not groups or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        at, x = _profile(text)
        margins = x @ weights[at]
        first = len(groups) * (len(groups) - 1) // 2
        family, sure = _vote(len(groups), margins[:first])
        first += sum(len(g) * (len(g) - 1) // 2 for g in groups[:family])
        size = len(groups[family])
        member, surely = _vote(size, margins[first:first + size * (size - 1) // 2])
        return groups[family][member], min(sure, surely)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
