"""Sets of word shingles: how texts become sets, and how candidates among them are compared."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import possible, small_batches

#: Bits of the parity map that bounds how much two sets of up to as many tokens differ.
PARITY = 1024
#: Sets that share one key are compared in blocks of about this many.
GROUP = 2000
#: Pairs are passed on about this many at a time, however many a group gives.
PAIRS = 1 << 17

MIX = np.uint64(0xFF51AFD7ED558CCD)


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    values = (values ^ np.uint64(seed)) * MIX
    return (values ^ (values >> np.uint64(32))) * MIX


def word_hashes(text: bytes | None) -> np.ndarray:
    """The 64-bit hashes of a text's words in their order, A-Z lower-cased."""
    return np.array([xxhash.xxh3_64_intdigest(w) for w in (text or b"").lower().split()], np.uint64)


def shingles(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, distinct hashes of a text's word shingles, and where each first begins.

    A text of fewer words than `size` has one shingle, the whole sequence; without words it has none.
    """
    size = min(size, len(words))
    found = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
    for k in range(size):
        found = mixed(found, k) + words[k:len(words) - size + 1 + k]
    return np.unique(mixed(found, size), return_index=True)


def set_id(tokens: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None


def parity(tokens: np.ndarray, bits: int = PARITY) -> bytes:
    """One bit for each part of the hash range: whether the set has an odd number of tokens there."""
    odd = np.bincount((tokens >> np.uint64(24)) % np.uint64(bits), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def full_parity(tokens: np.ndarray) -> bytes:
    """A parity map that grows with the set. One of fixed size says nothing of a set with many more tokens than bits."""
    return parity(tokens, max(PARITY, 1 << (len(tokens) - 1).bit_length()))


def least_shared(size: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """How many of their first tokens two similar sets of these sizes share at least, if tokens have one order.

    The first tokens of a set are all but `percent` of it, rounded up, and one more.
    """
    both = -(-percent * (size + other) // (100 + percent))
    return both + -percent * np.maximum(size, other) // 100 + 1


def _pairs_in_groups(percent: int, one_each: bool, tables: bool):
    """Pairs within each group whose sizes and parity maps allow the wanted similarity.

    Rows come sorted by group. Row i is compared with row i + 1, then i + 2 and so on, all groups
    at once. With `one_each`, a row is done once it has found a partner, so that a group of n rows
    gives fewer than n pairs. With `tables`, sets may meet in several groups: halves has both collections of a set's half keys,
    and table tells which two of them make this group. Only the first group that a pair meets in reports it.
    With neither, a similar pair is reported by `least` groups or more (see `least_shared`).
    """

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = [rows.column(c).to_numpy() for c in ("token", "low", "high")]
        size, own, low, high = (rows.column(c).to_numpy() for c in ("n_shingles", "own", "low", "high"))
        group = np.concatenate([[0], np.cumsum(np.any([k[1:] != k[:-1] for k in keys], axis=0))])
        told = rows.column("parity").is_valid().to_numpy()
        odd = np.frombuffer(b"".join(rows.column("parity").fill_null(bytes(PARITY // 8)).to_pylist()), np.uint64).reshape(len(rows), -1)
        root = np.frombuffer(b"".join(rows.column("root").to_pylist()), np.uint64).reshape(len(rows), -1)
        if tables:
            table = rows.column("table").to_numpy()
            halves = rows.column("halves").combine_chunks().flatten().to_numpy().reshape(len(rows), 2, -1)
        sets = rows.column("set_id").combine_chunks()

        def found(left: list[np.ndarray], right: list[np.ndarray]) -> pa.RecordBatch:
            left, right = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (left, right))
            least = np.ones(len(left), np.int64) if one_each or tables else least_shared(size[left], size[right], percent)
            return pa.RecordBatch.from_arrays([sets.take(pa.array(left)), sets.take(pa.array(right)), pa.array(least)], ["a", "b", "least"])

        left, right, i, step = [], [], np.arange(len(rows)), 1
        while True:
            i = i[i < len(rows) - step]
            i = i[group[i] == group[i + step]]
            if not len(i):
                break
            j = i + step
            fits = (root[i] != root[j]).any(axis=1) & ((low[i] == high[i]) | (own[i] != own[j]))
            fits &= 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
            at = np.flatnonzero(fits)
            apart = np.bitwise_count(odd[i[at]] ^ odd[j[at]]).sum(axis=1, dtype=np.int64)
            at = at[(apart * (100 + percent) <= (100 - percent) * (size[i[at]] + size[j[at]])) | ~told[i[at]] | ~told[j[at]]]
            if tables:
                first = (halves[i[at]] == halves[j[at]]).argmax(axis=2)
                at = at[first[:, 0] * halves.shape[2] + first[:, 1] == table[i[at]]]
            left.append(i[at])
            right.append(j[at])
            if one_each:
                i = np.delete(i, at)
            step += 1
            if sum(map(len, left)) >= PAIRS:
                yield found(left, right)
                left, right = [], []
        yield found(left, right)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            keys = [rows.column(c).to_numpy() for c in ("token", "low", "high")]
            last = len(rows) - int(np.argmin(np.append(np.all([k[::-1] == k[-1] for k in keys], axis=0), False)))
            if last:
                yield from pairs(rows.slice(0, last))
            rest = rows.slice(last)
        if rest is not None:
            yield from pairs(rest)

    return run


def near_pairs(rows: DataFrame, percent: int, one_each: bool) -> DataFrame:
    """Pairs (a, b) of sets that share a token, are in different components, and may be similar enough.

    `rows` has token, sharing (about how many sets share it), set_id, n_shingles, parity (null to do without) and root
    (the set's component). Sets of one token are dealt into blocks, and each two blocks are compared in a task of their own.
    Rows of combined half keys also have halves and table (see `_pairs_in_groups`).
    """
    more = [c for c in ("halves", "table") if c in rows.columns]
    dealt = (rows.withColumn("blocks", F.ceil(F.col("sharing") / GROUP).cast("int"))
             .withColumn("own", F.pmod(F.hash("set_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("token", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "set_id", "n_shingles", "parity", "root", *more))
    return (dealt.repartition("token", "low", "high").sortWithinPartitions("token", "low", "high", "set_id")
            .mapInArrow(_pairs_in_groups(percent, one_each, bool(more)), "a binary, b binary, least long")
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "least").agg(F.count("*").alias("met"))
            .where("met >= least").select("a", "b"))


def _near_enough(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keep = []
            for x, y, tokens in zip(*(batch.column(c).to_pylist() for c in ("parity_a", "parity_b", "tokens")), strict=True):
                if x and y:
                    # A map folds into one of half its size.
                    x, y = (np.bitwise_xor.reduce(np.frombuffer(m, np.uint8).reshape(-1, min(len(x), len(y)))) for m in (x, y))
                    keep.append(int(np.bitwise_count(x ^ y).sum(dtype=np.int64)) * (100 + percent) <= (100 - percent) * tokens)
                else:
                    keep.append(True)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def without_distant(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """`pairs` without those of large sets whose full parity maps rule out the wanted similarity.

    `sets` has set_id, n_shingles and parity, a full map. Large sets are few, and a map is a small part of a set.
    """
    large = sets.where(f"100 * n_shingles >= {percent * PARITY}")
    for side in ("a", "b"):
        pairs = pairs.join(large.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}")), side, "left")
    return (pairs.select("a", "b", "parity_a", "parity_b", (F.col("n_a") + F.col("n_b")).alias("tokens"))
            .mapInArrow(_near_enough(percent), "a binary, b binary"))


def _verified(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keep = []
            for x, y in zip(batch.column("content_a").to_pylist(), batch.column("content_b").to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def whole_sets(size: int):
    """For mapInArrow: the set_id and the content (all tokens, sorted) of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingles(word_hashes(t), size)[0] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(map(set_id, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["set_id", "content"])

    return run


def confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, made, schema: str, percent: int,
              keep: Callable[[DataFrame, str], DataFrame], share: tuple[str, ...] = ()) -> DataFrame:
    """The pairs whose whole sets are similar enough.

    `sets` names a text_hash for each set_id, and `texts` has text and text_hash. `made`, for mapInArrow, turns texts into rows
    of `schema`: set_id, content and the array columns `share`, in each of which a pair must have an entry in common.
    Only texts of sets in `pairs` are read, and only sets travel.
    """
    pairs = keep(pairs, "pairs")
    members = keep(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "members")
    wanted = possible(sets.select("set_id", "text_hash"), members, "set_id").where("possible").join(members, "set_id", "left_semi")
    wanted = keep(wanted.select("text_hash"), "wanted")
    members = keep(possible(texts, wanted, "text_hash").where("possible").select("text").mapInArrow(made, schema)
                   .dropDuplicates(["set_id"]), "member-sets")
    for side in ("a", "b"):
        pairs = pairs.join(members.select(*(F.col(c).alias(side if c == "set_id" else f"{c}_{side}") for c in members.columns)), side)
    for column in share:
        pairs = pairs.where(F.arrays_overlap(f"{column}_a", f"{column}_b"))
    return keep(pairs.select("a", "b", "content_a", "content_b").mapInArrow(_verified(percent), "a binary, b binary"), "links")


def named_components(sets: DataFrame, roots: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id of all documents whose sets have one root.

    `sets` has doc_id, n_shingles and set_id (null for a document that links with nothing), `roots` a node and its root.
    """
    named = keep(sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("lowest"))
                 .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                 .withColumn("root", F.coalesce("root", "set_id")), "named")
    smallest = keep(named.groupBy("root").agg(F.min("lowest").alias("component_id")), "smallest")
    return (sets.join(named.join(smallest, "root").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
