"""What the text operators share: keys of rows, their numbers in order, and joins that move few texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits of the map that `possible` broadcasts (8 MB), and how many of them travel in one row.
MAP_BITS, ROW_BITS = 1 << 26, 1 << 15
#: Bytes of rows that `small_batches` gives at a time, on average, and that Spark hands to Python at a time (see `limit_batches`).
BATCH_BYTES = 1 << 21


def limit_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python `BATCH_BYTES` at a time from now on, unless the session sets a limit of its own.

    Spark's default is 64 MB. Every task holds a batch outside the heap while it fills it, and Python
    holds it again, so long texts would take hundreds of MB of an executor. Results don't depend on it.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH_BYTES))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task makes of one batch takes little memory, however long its texts are."""
    for batch in batches:
        rows = max(1, len(batch) * BATCH_BYTES // max(1, batch.nbytes))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def document_key() -> Column:
    """Tells rows apart whatever their doc_id: rows of one key are copies and get one result."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def possible(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """`rows` with the column `possible`: false only where `key` is not among `keys`.

    A bit map of fixed size goes to every task, so rows that a join would drop anyway need not be
    shuffled to find that out. The more keys there are, the more rows without a partner pass as possible. Null keys don't.
    """
    spot = F.pmod(F.xxhash64(F.lit("spot"), key), F.lit(MAP_BITS))
    bits = (keys.where(F.col(key).isNotNull()).select(spot.alias("spot"))
            .groupBy(F.floor(F.col("spot") / ROW_BITS).alias("map_row")).agg(F.bitmap_construct_agg(F.col("spot") % ROW_BITS).alias("map")))
    at = spot % ROW_BITS
    byte = F.conv(F.hex(F.substring("map", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    return (rows.withColumn("map_row", F.when(F.col(key).isNotNull(), F.floor(spot / ROW_BITS)))
            .join(F.broadcast(bits), "map_row", "left")
            .withColumn("possible", F.coalesce(is_set, F.lit(False))).drop("map_row", "map"))


def with_matches(docs: DataFrame, key: Column, found: DataFrame) -> DataFrame:
    """Each row of `docs` as `doc`, with its `key` and what `found` has for that key, or nulls.

    `found` has at most one row for each key, and no column named doc. Only rows that may have one are shuffled.
    """
    marked = possible(docs.select(F.struct("*").alias("doc"), key.alias("key")), found, "key")
    return (marked.where("possible").join(found, "key", "left")
            .unionByName(marked.where("not possible"), allowMissingColumns=True).drop("possible"))


def numbered(rows: DataFrame, key: str, order: list[str], keep: Callable[[DataFrame, str], DataFrame], ties: str | None = None) -> DataFrame:
    """`rows` with their number within their key as `nr`, gapless from 0 in the given order, nulls first.

    A long text can order rows that are equal otherwise: name it as `ties`.

    Rows are sorted over the whole cluster, so a key that holds most of them is spread over many tasks.
    Each task numbers its own stretch. Only keys that cross from one task into the next are corrected,
    at most one for each task. `keep` stores the rows on the way.
    """
    schema = rows.withColumns({"task": F.lit(0), "nr": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last, nr = TaskContext.get().partitionId(), object(), 0
        for batch in batches:
            found = []
            for value in batch.column(key).to_pylist():
                nr = nr + 1 if value == last else 0
                last = value
                found.append(nr)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([task] * len(found), pa.int32()), pa.array(found, pa.int64())],
                                             [*batch.schema.names, "task", "nr"])

    begin = [F.left(ties, F.lit(32))] if ties else []
    placed = keep(rows.repartitionByRange(key, *order, *begin).sortWithinPartitions(key, *order, *([ties] if ties else []))
                  .mapInArrow(run, schema), "numbered")
    before = F.sum("n").over(Window.partitionBy(key).orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    crossing = (placed.groupBy(key, "task").agg((F.max("nr") + 1).alias("n"))
                .select(F.col(key).alias("crossing"), F.col("task").alias("into"), before.alias("before")).where("before > 0"))
    return (placed.join(F.broadcast(crossing), F.col(key).eqNullSafe(F.col("crossing")) & (F.col("task") == F.col("into")), "left")
            .withColumn("nr", F.col("nr") + F.coalesce("before", F.lit(0))).drop("crossing", "into", "before", "task"))
