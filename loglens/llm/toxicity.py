"""Score texts for toxicity with a linear classifier over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.hashed_text import character_ngrams, learning_sample, plain

SIZES = (4, 6)


def _present(text: str) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(character_ngrams(plain(text), SIZES)), np.zeros(0)


def _chance(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(sample: list[tuple[str, np.ndarray, np.ndarray]], most: int = 20_000, passes: int = 20, rate: float = 0.2,
        toxic_weight: float = 3.0) -> tuple[np.ndarray, np.ndarray, float]:
    """N-grams (sorted), their weights and the bias of a logistic classifier.

    Each n-gram's feature is its naive Bayes log-count ratio: how much likelier toxic texts hold it
    than others. Only the (at most `most`) n-grams whose ratio is clearly above 0 take part, so that
    a long harmless text around a toxic passage doesn't hide it.
    """
    toxic = np.array([label == "1" for label, _, _ in sample], bool)
    none = np.zeros(0, np.uint32), np.zeros(0)
    if toxic.all() or not toxic.any():
        return *none, 9.0 if toxic.any() else -9.0
    grams, total = np.unique(np.concatenate([at for _, at, _ in sample]), return_counts=True)
    among, counts = np.unique(np.concatenate([at for (_, at, _), y in zip(sample, toxic, strict=True) if y]), return_counts=True)
    held = np.zeros(len(grams))
    held[np.searchsorted(grams, among)] = counts
    others = total - held
    ratio = np.log((held + .5) / (toxic.sum() + 1)) - np.log((others + .5) / ((~toxic).sum() + 1))
    clear = ratio - 2.5 * np.sqrt(1 / (held + .5) + 1 / (others + .5))
    chosen = np.sort(np.argsort(-clear, kind="stable")[:min(most, int((clear > 0).sum()))])
    grams, ratio = grams[chosen], ratio[chosen]

    texts = [np.flatnonzero(np.isin(grams, at, assume_unique=True)) for _, at, _ in sample]
    weights, bias, rng = np.zeros(len(grams)), -2.0, np.random.default_rng(1)
    for turn in range(passes):
        for k in rng.permutation(len(sample)):
            at = texts[k]
            x = ratio[at]
            step = rate / (1 + turn) * (toxic[k] - _chance(weights[at] @ x + bias)) * (toxic_weight if toxic[k] else 1)
            weights[at] += step * x / max(1.0, np.sqrt(x @ x))
            bias += step
    return grams, weights * ratio, float(bias)


def toxicity(docs: DataFrame, labels: DataFrame, sample: int = 5000) -> DataFrame:
    """The probability that a text is toxic: doc_id and score, one row for each row of `docs`.

    Learns from about `sample` rows of `labels` (doc_id, label 0 or 1). A null text scores like an
    empty one. If all labels are of one kind, every text scores near that kind; without labels, near 0.
    Other columns of `docs` are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(learning_sample(docs, labels, sample, _present)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, weights, bias = model.value
        maybe = np.zeros(1 << 20, bool)
        maybe[grams >> np.uint32(12)] = True
        for batch in batches:
            scores = []
            for text in batch.column("text").to_pylist():
                codes = character_ngrams(plain(text), SIZES)
                codes = np.unique(codes[maybe[codes >> np.uint32(12)]])
                scores.append(_chance(weights[np.isin(grams, codes, assume_unique=True)].sum() + bias))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, score double")
