"""Find texts that share nearly all their word shingles, by a join on several token orders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.shingle_sets import (
    PARITY, confirmed, full_parity, mixed, named_components, near_pairs, set_id, shingles, without_distant, word_hashes)
from loglens.llm.tables import limit_batches, possible, small_batches
from loglens.plans.workspace import scratch, stored

#: Counters of the word frequency sketch (a power of two) and how many travel in one row.
COUNTERS, BLOCK = 1 << 20, 1 << 14
#: Seeds of the token orders; each puts shingles with a rare word first, and orders equals by a hash of its own.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def _set_ids(size: int, id_type: str):
    """Rows of two kinds: each document's set, and after them the task's word counters in blocks."""

    no_id = pa.string() if id_type == "string" else pa.int64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.uint32)
        for batch in small_batches(batches):
            texts = [word_hashes(t) for t in batch.column("text").to_pylist()]
            if texts:
                counters += np.bincount(np.concatenate(texts) & np.uint64(COUNTERS - 1), minlength=COUNTERS).astype(np.uint32)
            sets = [shingles(w, size)[0] for w in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_id, sets), pa.binary()),
                pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], ["doc_id", "n_shingles", "set_id", "block", "counts"])
        blocks = [(k, part) for k, part in enumerate(counters.reshape(-1, BLOCK)) if part.any()]
        yield pa.RecordBatch.from_arrays([
            pa.nulls(len(blocks), no_id), pa.nulls(len(blocks), pa.int64()), pa.nulls(len(blocks), pa.binary()),
            pa.array([k for k, _ in blocks], pa.int32()), pa.array([part.tobytes() for _, part in blocks], pa.binary())],
            ["doc_id", "n_shingles", "set_id", "block", "counts"])

    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, content in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            total[k] = total.get(k, 0) + np.frombuffer(content, np.uint32).astype(np.uint64)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())],
                                     ["block", "counts"])


def _frequency_classes(counts: DataFrame) -> np.ndarray:
    """How frequent the words of each counter are, on a logarithmic scale, one byte each: a table of fixed size."""
    classes = np.zeros(COUNTERS, np.uint8)
    rows = counts.select("block", "counts").repartition("block").mapInArrow(_summed, "block int, counts binary").collect()
    for row in rows:
        totals = np.frombuffer(row.counts, np.uint64)
        classes[row.block * BLOCK:(row.block + 1) * BLOCK] = np.round(4 * np.log2(totals + 1.0))
    return classes


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, kind.to_pandas_dtype()), *parts]), kind))


def _first_tokens(words: np.ndarray, tokens: np.ndarray, begins: np.ndarray, rank: np.ndarray, size: int, percent: int,
                  orders: tuple[int, ...]) -> list[np.ndarray]:
    """The first tokens of a set under each order, as many as a similar set must share one of."""
    length = len(tokens) + percent * len(tokens) // -100 + 1
    common = rank[words & np.uint64(COUNTERS - 1)]
    common = np.min([common[np.minimum(begins + k, len(words) - 1)] for k in range(size)], axis=0).astype(np.uint64) << np.uint64(56)
    return [tokens[np.argpartition(common | (mixed(tokens, seed) >> np.uint64(8)), length - 1)[:length]] for seed in orders]


def _prefixes(classes, size: int, percent: int):
    """Every set with its first tokens under the first order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [word_hashes(t) for t in batch.column("text").to_pylist()]
            batch = batch.filter(pa.array([len(w) > 0 for w in texts], pa.bool_()))
            texts = [w for w in texts if len(w)]
            sets = [shingles(words, size) for words in texts]
            firsts = [_first_tokens(words, *found, classes.value, size, percent, ORDERS[:1])[0] for words, found in zip(texts, sets, strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array([set_id(s) for s, _ in sets], pa.binary()), batch.column("text_hash"), pa.array([len(s) for s, _ in sets], pa.int64()),
                _lists([x.view(np.int64) for x in firsts], pa.int64()), pa.array([full_parity(s) for s, _ in sets], pa.binary())],
                ["set_id", "text_hash", "n_shingles", "first", "parity"])

    return run


def _whole_sets(classes, size: int, percent: int):
    """The content of a few sets, with their first tokens under the second and the third order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [w for w in map(word_hashes, batch.column("text").to_pylist()) if len(w)]
            sets = [shingles(words, size) for words in texts]
            firsts = [_first_tokens(words, *found, classes.value, size, percent, ORDERS[1:]) for words, found in zip(texts, sets, strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array([set_id(s) for s, _ in sets], pa.binary()), pa.array([s.tobytes() for s, _ in sets], pa.binary()),
                *(_lists([x[k].astype(np.int32) for x in firsts], pa.int32()) for k in range(2))], ["set_id", "content", "second", "third"])

    return run


def similar_texts(docs: DataFrame, shingle: int = 3, percent: int = 90) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` of their shingle sets.

    Returns one row for each row of `docs`: doc_id, n_shingles (size of its set) and component_id
    (the smallest doc_id it can reach over links, itself included). A null text, or one without
    words, has no shingles and links with nothing. Equal sets are one node of the link graph, so
    copies cost one comparison however many there are. A doc_id is a whole number or a string. Columns
    other than doc_id and text are ignored.

    Similar sets must share a token among the first few of each under any order of all tokens.
    Candidates share such a token under the first order, and as many as their sizes demand; those that
    differ too much by a map of their tokens, or share none under the second or the third order, are dropped; the sets of the rest are compared in full. All orders put shingles with a
    rare word first (by a frequency sketch of fixed size, which affects speed alone), so passages that
    many texts hold make no candidates. A first round links every text to few partners. The second looks
    at all candidates that are still in different components, so no link between components is lost.
    """
    limit_batches(docs.sparkSession)
    id_type = "string" if docs.schema["doc_id"].dataType.typeName() == "string" else "long"
    docs = docs.select(F.col("doc_id").cast(id_type), F.col("text").cast("binary").alias("text"))
    with scratch(docs.sparkSession) as keep:
        read = keep(docs.mapInArrow(_set_ids(shingle, id_type), f"doc_id {id_type}, n_shingles long, set_id binary, block int, counts binary"), "shingle-sets")
        sets = read.where("block is null").select("doc_id", "n_shingles", "set_id")
        classes = docs.sparkSession.sparkContext.broadcast(_frequency_classes(read.where("block is not null")))
        texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("text_hash"))
        firsts = keep(texts.mapInArrow(_prefixes(classes, shingle, percent), "set_id binary, text_hash long, n_shingles long, first array<long>, parity binary")
                      .dropDuplicates(["set_id"]), "prefixes")

        # Nearly all tokens belong to one set alone. Only their count is shuffled, and the sets of the others.
        postings = firsts.select("set_id", "n_shingles", F.explode("first").alias("token"))
        shared = keep(postings.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token"), "shared-tokens")
        postings = keep(possible(postings, shared, "token").where("possible").drop("possible"), "shared-postings")
        # A token matters to sets of one size if another set of that size has it, or one of a size near enough.
        by_size = Window.partitionBy("token").orderBy("n_shingles")
        sizes = postings.groupBy("token", "n_shingles").agg(F.count("*").alias("n")).select(
            "*", F.lag("n_shingles").over(by_size).alias("smaller"), F.lead("n_shingles").over(by_size).alias("larger"),
            F.sum("n").over(Window.partitionBy("token")).alias("sharing"))
        sizes = keep(sizes.where(f"n > 1 or 100 * smaller >= {percent} * n_shingles or 100 * n_shingles >= {percent} * larger")
                     .select("token", "n_shingles", "sharing"), "sizes")
        postings = keep(postings.join(sizes, ["token", "n_shingles"]).select("token", "sharing", "set_id", "n_shingles"), "postings")
        # Large sets have many postings, too many to give each a map that tells anything of such a set.
        grouped = postings.join(firsts.select("set_id", F.expr(f"if(octet_length(parity) * 8 = {PARITY}, parity, null)").alias("parity")), "set_id")

        def links(rows: DataFrame, one_each: bool) -> DataFrame:
            pairs = without_distant(near_pairs(rows, percent, one_each), firsts, percent)
            return confirmed(pairs, firsts, texts, _whole_sets(classes, shingle, percent),
                             "set_id binary, content binary, second array<int>, third array<int>", percent, keep, share=("second", "third"))

        first = links(grouped.withColumn("root", F.col("set_id")), one_each=True)
        roots = connected_components(first)
        rest = links(grouped.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                     .withColumn("root", F.coalesce("root", "set_id")), one_each=False)
        if not rest.isEmpty():
            roots = connected_components(first.unionAll(rest))
        return stored(named_components(sets, roots, keep), "similar-texts")
