"""Pack token ids into training sequences without padding and without mixing documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from loglens.llm.tokens import worker_encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to `tokens`: `longest` as often as it fits, then the binary digits of the rest."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if rest >> k & 1]


def packed_sequences(docs: DataFrame, tokenizer_json: str, longest: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut every document into pieces whose lengths are powers of two, up to `longest`.

    Each piece is a whole sequence, so no sequence crosses documents or needs padding, and
    sequences of one length form full batches. Write the result partitioned by length to get one
    bucket for each. Returns one row for each piece: doc_id, start (ids of its document before
    it), length, ids (unsigned 32-bit, little-endian), doc_tokens (with the end id), sequence_id
    and offset (always 0). Sequence ids are unique, and ascend with the length.

    `longest` must be a power of two. A null or empty text is one piece with the end id alone.
    Repeated rows are packed each on their own. Other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, used, task = worker_encoder(vocabulary.value), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist(), end_id), strict=True):
                    start = 0
                    for length in binary_lengths(len(ids), longest):
                        sequence = length.bit_length() - 1 << 57 | task << 32 | used[length]
                        used[length] += 1
                        rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids), sequence, 0))
                        start += length
                kinds = [pa.binary() if k == 3 else pa.int64() for k in range(7)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, PIECES)
