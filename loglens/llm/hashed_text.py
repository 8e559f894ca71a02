"""Hashed text features and the bounded samples that models are fitted on."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.workspace import stored


def plain(text: str | None) -> str:
    """A text's letters in lower case, with one space for whatever stands between words."""
    return re.sub(r"[\W\d_]+", " ", f" {text or ''} ").lower()


def character_ngrams(text: str, sizes: tuple[int, ...]) -> np.ndarray:
    """The 32-bit hashes of a text's character n-grams, one for each place and size."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes, out = np.zeros(len(points) + 1, np.uint64), [np.zeros(0, np.uint32)]
    for n in range(1, min(max(sizes), len(points)) + 1):
        codes = codes[:len(points) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1:] + np.uint64(n)
        if n in sizes:
            out.append(((codes ^ codes >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32))
    return np.concatenate(out)


def shares(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of 2 ** bits features a text has, and the share of each."""
    at, counts = np.unique(codes >> np.uint32(32 - bits), return_counts=True)
    return at, counts / max(1, len(codes))


def learning_sample(docs: DataFrame, labels: DataFrame, limit: int,
                    features: Callable[[str], tuple[np.ndarray, np.ndarray]]) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(label, feature numbers, values) of about `limit` labelled texts, computed where the texts lie.

    `labels` has the columns doc_id and label. Rows are chosen by a hash of doc_id; with fewer than
    `limit`, all are. Null labels and null texts are left out, and a doc_id labelled twice counts
    with its higher label.
    """
    known = labels.where("label is not null and doc_id is not null")
    total = max(1, known.count())
    chosen = stored(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < min(1 << 30, (limit << 30) // total))
                    .groupBy("doc_id").agg(F.max("label").cast("string").alias("label")), "sample")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("label"), pa.array([i.astype(np.uint32).tobytes() for i, _ in found], pa.binary()),
                pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary())], ["label", "at", "value"])

    rows = (docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").select("label", "text")
            .mapInArrow(run, "label string, at binary, value binary").collect())
    return sorted(((r.label, np.frombuffer(r["at"], np.uint32), np.frombuffer(r.value, np.float32)) for r in rows),
                  key=lambda x: (x[0], len(x[1]), x[1].tobytes()))
