"""Each text operator applied to the tables of one folder: documents, benchmark and labels.

Every function takes (spark, tables_dir) and returns one row for each document, or each piece of one.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import grades, languages, near_duplicates, packing, personal_data, phrase_index, similar_texts, token_files, toxicity, uniform_shards
from loglens.llm import quality_rules as rules
from loglens.plans.workspace import fresh_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json() -> str:
    """The tokenizer that token files and packed sequences use, from the folder TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def fold(parts: int) -> Column:
    """A fixed part of the documents, by their ids, to hold some out from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and a verdict: fixed limits on length and repetition first, then the learned rules."""
    found, _ = rules.quality_rules(table(spark, tables_dir, "documents"),
                                   table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", *rules.COUNTS, failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = phrase_index.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near_items")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, then read from them where each document lies and its checksum."""
    files = token_files.write_token_files(table(spark, tables_dir, "documents"), tokenizer_json(), fresh_dir(spark, "tokens"))
    return token_files.read_token_files(files)


def text_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of each document: 0 poor, 1 good but toxic, 2 good. Poor ones are not kept."""
    graded = "case quality when 1 then 2 - toxic when 0 then 0 end label"
    ratings = table(spark, tables_dir, "labels").selectExpr("doc_id", graded).where("label is not null")
    found = grades.grades(table(spark, tables_dir, "documents"), ratings)
    return found.select("doc_id", "expected_grade", F.col("at_least")[0].alias("p_good"), F.col("at_least")[1].alias("p_best"),
                        (F.col("at_least")[0] >= 0.5).alias("kept"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name theirs."""
    docs, held_out = table(spark, tables_dir, "documents"), fold(4) == 2
    found = languages.languages(docs.select("doc_id", "text"), docs.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with its checksum."""
    pieces = packing.packed_sequences(table(spark, tables_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    return uniform_shards.uniform_shards(table(spark, tables_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from two thirds of the labels."""
    held_out = fold(3) == 1
    labels = table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    found = toxicity.toxicity(table(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: ~s.learned)
    found = personal_data.personal_data(table(spark, tables_dir, "documents"))
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links of at least 90 % shared three-word shingles."""
    return similar_texts.similar_texts(table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links of at least 80 % shared pairs of words; the first of each group is kept."""
    found = near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), shingle=2, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
