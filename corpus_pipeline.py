"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), where docs has the columns of the table documents.
All but the last return those columns again. `run` applies them in turn, and writes what each
returns to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.languages import UNKNOWN, languages
from loglens.llm.packing import packed_sequences
from loglens.llm.personal_data import masked, personal_data
from loglens.llm.phrase_index import contamination
from loglens.llm.queries import table, tokenizer_json
from loglens.llm.similar_texts import similar_texts
from loglens.llm.tables import document_key, with_matches
from loglens.plans.workspace import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no known language (null, or without letters), and name the language where it was missing."""
    found = languages(docs, docs.select("doc_id", F.col("lang").alias("label")))
    return (found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def row_id() -> Column:
    """Tells rows apart as `document_key` does, and sorts them by doc_id, those without one last."""
    number = F.lpad(F.hex(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-2**63))), 16, "0")
    return F.concat(F.coalesce(number, F.lit("none")), F.lit(":"), F.hex(F.xxhash64("text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar texts.

    Texts are similar when they share 80 % of their runs of five words. Of repeated rows one stays.
    """
    found = similar_texts(docs.select(row_id().alias("doc_id"), "text"), shingle=5, percent=80)
    copies = (found.groupBy("doc_id", "component_id").agg(F.count("*").alias("rows")).where("doc_id <> component_id or rows > 1")
              .select(F.col("doc_id").alias("key"), F.expr("doc_id = component_id").alias("first")))
    rows = with_matches(docs, row_id(), stored(copies, "near-duplicates"))
    repeated = rows.where("first").dropDuplicates(["key"])
    return rows.where("first is null").unionByName(repeated).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats the benchmark."""
    found = contamination(docs, table(spark, tables_dir, "benchmark")).where("contaminated").select("key", "contaminated").distinct()
    return with_matches(docs, document_key(), stored(found, "contaminated")).where("contaminated is null").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind. Every document stays."""
    return masked(docs, personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and cut them into sequences whose lengths are powers of two. A null text is an empty one."""
    return packed_sequences(docs, tokenizer_json())


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mask_personal_data", mask_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
