"""Find near-duplicate texts by MinHash, with table keys that combine pairs from two small hash collections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.shingle_sets import confirmed, mixed, named_components, near_pairs, parity, set_id, shingles, whole_sets, word_hashes
from loglens.llm.tables import limit_batches, possible, small_batches
from loglens.plans.workspace import scratch, stored

#: Tokens hashed at a time, which bounds the memory that a long text takes.
PIECE = 1024


def half_keys(tokens: np.ndarray, keys: int, hashes: int) -> np.ndarray:
    """Both collections of half keys of a set, one after the other: 2 x `keys`, each from `hashes` minimum hash values."""
    rng = np.random.default_rng(1)
    factors, shifts = rng.integers(0, 1 << 63, (2, 2 * keys * hashes, 1), np.uint64)
    factors = factors << np.uint64(1) | np.uint64(1)
    lowest = np.full(2 * keys * hashes, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(tokens), PIECE):
        lowest = np.minimum(lowest, (tokens[at:at + PIECE] * factors + shifts).min(axis=1))
    joined = np.arange(2 * keys, dtype=np.uint64)
    for k, values in enumerate(lowest.reshape(2 * keys, hashes).T):
        joined = mixed(joined ^ values, k)
    return joined


def _signatures(size: int, keys: int, hashes: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingles(word_hashes(t), size)[0] for t in batch.column("text").to_pylist()]
            halves = [half_keys(s, keys, hashes).view(np.int64).tolist() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(id_type), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_id, sets), pa.binary()),
                batch.column("text_hash"), pa.array([parity(s) for s in sets], pa.binary()), pa.array(halves, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "text_hash", "parity", "halves"])

    return run


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, keys: int = 16, hashes: int = 3) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` of their shingle sets.

    Returns one row for each row of `docs`: doc_id, n_shingles (size of its set) and component_id
    (the smallest doc_id it can reach over links, itself included). A null text, or one without
    words, has no shingles and links with nothing. Equal sets are one node of the link graph. A doc_id is a whole
    number or a string; a null one has a null component_id unless its text is linked with others. Other columns are ignored.

    Each set gets two collections of `keys` half keys, and each half key joins `hashes` minimum hashes. Every pair of a half key from
    the first and one from the second is the key of a table, so `keys` squared tables need only 2 x `keys` x `hashes`
    minimum hashes. Sets that meet in a table are compared in full. At similarity s a link is missed with a probability of
    about 2 (1 - s^hashes)^keys: 1 in 50,000 at 80 % as set, and far fewer above.

    First, each set is compared with one other of each table on the diagonal. After that, only half keys that
    join different components can matter, which leaves few sets. Those are paired up in all tables, without a limit.
    """
    limit_batches(docs.sparkSession)
    id_type = pa.string() if docs.schema["doc_id"].dataType.typeName() == "string" else pa.int64()
    docs = docs.select(F.col("doc_id").cast("string" if pa.types.is_string(id_type) else "long"), F.col("text").cast("binary").alias("text"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    with scratch(docs.sparkSession) as keep:
        read = keep(texts.mapInArrow(_signatures(shingle, keys, hashes, id_type), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, "
                                     "set_id binary, text_hash long, parity binary, halves array<long>"), "signatures")
        sets = keep(read.where("set_id is not null").drop("doc_id").dropDuplicates(["set_id"]), "sets")

        def links(pairs: DataFrame) -> DataFrame:
            return confirmed(pairs, sets, texts.drop("doc_id"), whole_sets(shingle), "set_id binary, content binary", percent, keep)

        diagonal = sets.select("set_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(keys - 1)), lambda k: F.xxhash64(
            F.col("halves")[k], F.col("halves")[k + keys]))).alias("token"))
        leads = keep(diagonal.groupBy("token").agg(F.min("set_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n"), "leads")
        met = possible(diagonal, leads, "token").where("possible").join(leads, "token").where("a <> set_id")
        first = links(met.select("a", F.col("set_id").alias("b")).distinct())
        roots = connected_components(first)

        members = keep(sets.select("set_id", "halves").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                       .withColumn("root", F.coalesce("root", "set_id")), "members")
        component = F.xxhash64("root")  # a number is combined faster than an id
        several = (F.min("component") != F.max("component")).alias("several")
        half = members.select("set_id", component.alias("component"), F.posexplode("halves").alias("nr", "half"))
        open_halves = keep(half.groupBy("half").agg(several).where("several").select("half"), "open-halves")
        half = possible(half, open_halves, "half").where("possible").join(open_halves, "half").groupBy("set_id", "component").agg(
            *(F.collect_list(F.when(side, F.struct("nr", "half"))).alias(name) for name, side in (("one", F.col("nr") < keys), ("two", F.col("nr") >= keys))))
        tables = (half.withColumn("one", F.explode("one")).withColumn("two", F.explode("two"))
                  .select("set_id", "component", F.xxhash64("one.half", "two.half").alias("token"), (F.col("one.nr") * keys + F.col("two.nr") - keys).alias("table")))
        tables = keep(tables, "tables")
        shared = keep(tables.groupBy("token").agg(several, F.count("*").alias("sharing")).where("several").drop("several"), "shared")
        tables = keep(tables.join(shared, "token").drop("component"), "shared-tables")
        compared = keep(sets.select("set_id", "n_shingles", "parity").join(members, "set_id").join(tables.select("set_id").distinct(), "set_id"), "compared")
        rest = links(near_pairs(tables.join(compared, "set_id"), percent, one_each=False))
        if not rest.isEmpty():
            roots = connected_components(first.unionAll(rest))
        return stored(named_components(read.select("doc_id", "n_shingles", "set_id"), roots, keep), "near-duplicates")
