"""Grade text quality with an ordinal regression over hashed text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from loglens.llm.hashed_text import learning_sample, shares

BITS = 18
#: A word counts as repeated if it is among this many words before it.
RECENT = 5
LETTERS = bytes(97 if 97 <= b < 123 or b > 127 else 65 if 65 <= b < 91 else 48 if 48 <= b < 58 else b for b in range(256))


def _features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Words, their shapes (runs of small and capital letters, digits and signs) and repetitions."""
    words = (text or "").encode().split()
    shapes: dict[bytes, int] = {}
    codes = [xxhash.xxh32_intdigest(w.lower()) for w in words]
    again = [xxhash.xxh32_intdigest(b"again" if c in codes[max(0, k - RECENT):k] else b"new") for k, c in enumerate(codes)]
    for w in words:
        if w not in shapes:
            shape = w.translate(LETTERS)
            shapes[w] = xxhash.xxh32_intdigest(b"shape" + bytes(b for k, b in enumerate(shape) if not k or b != shape[k - 1]))
    at, share = shares(np.array([*codes, *again, *(shapes[w] for w in words)], np.uint32), BITS)
    return at, np.sqrt(share)


def _chances(total: float, thresholds: np.ndarray) -> np.ndarray:
    """For each threshold the probability that the grade lies above it."""
    return 1 / (1 + np.exp(-np.clip(total - thresholds, -30, 30)))


def fit(sample: list[tuple[str, np.ndarray, np.ndarray]], grades: int, passes: int = 10, rate: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of a cumulative-link model with a logistic link.

    One weight vector serves all grades. The chance of a grade above k falls with threshold k, so
    a text's chances are always in order.
    """
    labels = np.array([int(label) for label, _, _ in sample], int)
    above = np.array([(np.sum(labels > k) + 1) / (len(labels) + 2) for k in range(grades - 1)])
    weights, thresholds, rng = np.zeros(1 << BITS), -np.log(above / (1 - above)), np.random.default_rng(1)
    for turn in range(passes):
        for k in rng.permutation(len(sample)):
            _, at, x = sample[k]
            miss = (labels[k] > np.arange(grades - 1)) - _chances(weights[at] @ x, thresholds)
            step = rate / (1 + turn)
            weights[at] += step * miss.sum() * x
            thresholds = np.maximum.accumulate(thresholds - 0.1 * step * miss)
    return weights.astype(np.float32), thresholds


def grades(docs: DataFrame, ratings: DataFrame, highest: int = 2, sample: int = 6000) -> DataFrame:
    """The grade to expect of each text: doc_id, expected_grade (0 to `highest`) and at_least.

    `at_least` holds, for each grade from 1 on, the probability that the text deserves it or a higher one.
    Learns from about `sample` rows of `ratings` (doc_id, label from 0 to `highest`). Returns one row
    for each row of `docs`. A null text is graded like an empty one. Without ratings all grades are
    equally likely to be passed. Other columns of `docs` are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(learning_sample(docs, ratings, sample, _features), highest + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = model.value
        for batch in batches:
            chances = []
            for text in batch.column("text").to_pylist():
                at, x = _features(text)
                chances.append(_chances(weights[at] @ x, thresholds))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([c.sum() for c in chances], pa.float64()), pa.array([c.tolist() for c in chances], pa.list_(pa.float64()))],
                ["doc_id", "expected_grade", "at_least"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, expected_grade double, at_least array<double>")
