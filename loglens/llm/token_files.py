"""Write tokenized documents as wavelet matrix files, in order, and read them back."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.plans.workspace import stored
from loglens.llm.tokens import worker_encoder
from loglens.llm.wavelet import WaveletMatrix


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 2,
                      partition_bytes: int = 32 << 20, file_tokens: int = 8 << 20) -> DataFrame:
    """Encode every text and write the ids below `folder` in ascending doc_id order.

    Returns one row for each file: path, base (ids in all files before it), n_tokens, n_docs and unnamed (how many of
    its documents have no doc_id; they come first).
    Texts of about `partition_bytes` go to one task. It starts a new file after `file_tokens` ids, which bounds its memory
    whatever the lengths of the documents. Attempts that are repeated write files of their own,
    and only those of the one that succeeded are listed. `end_id` follows each document. A null
    text is empty, null doc_ids come first, and rows that repeat a doc_id stand together.
    Other columns are ignored.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, nr = worker_encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal doc_ids, ids, size, nr
            matrix = WaveletMatrix.build(np.concatenate(ids), np.array([d or 0 for d in doc_ids], np.int64),
                                         np.cumsum([len(x) for x in ids]))
            path = f"{folder}/{task:06d}-{nr:04d}-{uuid.uuid4().hex}.tokens"
            system, name = _open(path)
            system.create_dir(name.rsplit("/", 1)[0], recursive=True)
            with system.open_output_stream(name) as out:
                out.write(matrix.to_bytes())
            row = [task, nr, path, size, len(doc_ids), doc_ids.count(None)]
            doc_ids, ids, size, nr = [], [], 0, nr + 1
            return pa.RecordBatch.from_pylist([dict(zip(("task", "nr", "path", "n_tokens", "n_docs", "unnamed"), row, strict=True))])

        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                for doc_id, found in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist(), end_id), strict=True):
                    doc_ids.append(doc_id)
                    ids.append(found)
                    size += len(found)
                    if size >= file_tokens:
                        yield flush()
        if ids:
            yield flush()

    files = stored(docs.repartitionByRange(max(1, -(-total // partition_bytes)), "doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(run, "task long, nr long, path string, n_tokens long, n_docs long, unnamed long"), "token-files")
    before = F.sum("n_tokens").over(Window.orderBy("task", "nr").rowsBetween(Window.unboundedPreceding, -1))
    return stored(files.select("path", F.coalesce(before, F.lit(0)).alias("base"), "n_tokens", "n_docs", "unnamed"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (ids before it, over all files), n_tokens and ids_crc32.

    The checksum covers its ids as unsigned 32-bit little-endian numbers. A null doc_id comes back as null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base, unnamed in zip(*(batch.column(name).to_pylist() for name in ("path", "base", "unnamed")), strict=True):
                system, name = _open(path)
                with system.open_input_stream(name) as data:
                    matrix = WaveletMatrix.from_bytes(data.read())
                ids, ends = matrix.ids().astype("<u4"), matrix.ends
                begins = np.concatenate([np.zeros(1, np.int64), ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(matrix.doc_ids, mask=np.arange(len(ends)) < unnamed), pa.array(begins + base), pa.array(ends - begins),
                    pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends, strict=True)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "base", "unnamed").repartition(max(1, files.count()))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
