"""Find benchmark passages in training texts with a positional inverted index."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.tables import document_key, possible
from loglens.plans.workspace import scratch, stored

#: What stands between words. A word holds ASCII letters and digits, and any character beyond ASCII.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """A text's words, A-Z lower-cased; none for null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, BREAKS), ""), F.array().cast("array<string>"))


def counted_words(docs: DataFrame, items: DataFrame, keep) -> DataFrame:
    """Each word of each item: item, n (the item's words), offset, word, n_docs (how often `docs` hold the word)."""
    spots = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("offset", "word"))
    wanted = keep(spots.select("word").distinct(), "test-terms")
    counts = keep(docs.select(F.explode(words("text")).alias("word")).join(wanted, "word")
                    .groupBy("word").agg(F.count("*").alias("n_docs")), "term-counts")
    return spots.join(counts, "word", "left").withColumn("n_docs", F.coalesce("n_docs", F.lit(0)))


def _windows(spots: DataFrame, window: int) -> DataFrame:
    """`spots` once for each window of `window` consecutive words (or all of a shorter item) that holds them, with its begin."""
    last = F.greatest(F.col("n") - window, F.lit(0))
    begins = F.sequence(F.greatest(F.col("offset") - (window - 1), F.lit(0)), F.least("offset", last))
    return spots.withColumn("begin", F.explode(begins))


def rarest_terms(spots: DataFrame, window: int, terms: int) -> DataFrame:
    """The terms that find whole windows: item, offset, word and needed.

    These are the `terms` rarest words of every window of `window` consecutive words of an item,
    by their count in the documents. Windows with a word that no document holds are left out, as they
    occur nowhere. `needed` is how many of an item's terms must line up where one of its windows occurs.
    """
    ranked = (_windows(spots, window).groupBy("item", "begin", "n")
              .agg(F.min("n_docs").alias("fewest"),
                   F.slice(F.sort_array(F.collect_list(F.struct("n_docs", "offset", "word"))), 1, terms).alias("rare")))
    return (ranked.where("fewest > 0").select("item", F.least("n", F.lit(min(terms, window))).alias("needed"),
                                              F.inline("rare")).drop("n_docs").distinct())


def near_terms(spots: DataFrame, within: int, near: int) -> DataFrame:
    """The terms that find an item's words in any order: item, word and needed.

    These are the rarest different words of every `within` consecutive words of an item, among the words
    that documents hold: twice `near`, so that a passage is still found when some were altered. `needed` is how many of them must stand close together: `near`, or
    all different words of an item that never has so many within that distance.
    """
    ranked = (_windows(spots, within).groupBy("item", "begin")
              .agg(F.sort_array(F.collect_set(F.struct("n_docs", "word"))).alias("different")))
    needed = ranked.groupBy("item").agg(F.least(F.max(F.size("different")), F.lit(near)).alias("needed"))
    held = F.slice(F.filter("different", lambda term: term["n_docs"] > 0), 1, 2 * near)
    return ranked.select("item", F.explode(held["word"]).alias("word")).distinct().join(needed, "item")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index: one row (word, key, position) for each place where a training text has one of `terms`."""
    return (docs.select(document_key().alias("key"), F.posexplode(words("text")).alias("position", "word"))
            .join(terms.select("word").distinct(), "word"))


def phrase_matches(docs: DataFrame, items: DataFrame, index: DataFrame, terms: DataFrame, window: int, keep) -> DataFrame:
    """Where whole windows of the items occur: key, item and hits, the positions of the words hit.

    Each posting of a rare term, moved back by the term's offset, says where its item would begin.
    Places on which enough terms agree are compared with the item word by word.
    """
    begins = (index.join(terms, "word").groupBy("key", "item", (F.col("position") - F.col("offset")).alias("begin"), "needed")
              .agg(F.count("*").alias("found")).where("found >= needed").select("key", "item", "begin"))
    begins = keep(begins, "alignments")
    texts = (possible(docs.withColumn("key", document_key()), begins, "key").where("possible")
             .select("key", words("text").alias("text_words")).dropDuplicates(["key"]))
    size = F.least(F.size("words"), F.lit(window))
    same = ("filter(sequence(0, size(words) - size), i -> begin + i >= 0 and "
            "slice(text_words, greatest(begin + i, 0) + 1, size) = slice(words, i + 1, size))")
    return (texts.join(begins, "key").join(items, "item").withColumn("size", size)
            .select("key", "item", F.expr(f"array_distinct(flatten(transform({same}, "
                                             "i -> sequence(begin + i, begin + i + size - 1))))").alias("hits"))
            .where("size(hits) > 0"))


def proximity_matches(index: DataFrame, terms: DataFrame, within: int) -> DataFrame:
    """Items whose rare terms stand close together in a text, in any order: key, item, near_terms.

    `near_terms` is the largest number of different terms of the item within any `within` consecutive
    words of the text.
    """
    stretch = Window.partitionBy("key", "item").orderBy("position").rangeBetween(0, within - 1)
    return (index.join(terms.select("word", "item").distinct(), "word")
            .select("key", "item", F.size(F.collect_set("word").over(stretch)).alias("near_terms"))
            .groupBy("key", "item").agg(F.max("near_terms").alias("near_terms")))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5,
                  terms: int = 2, within: int = 26, near: int = 4) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark.

    A passage is any `window` consecutive words of an item, or all of a shorter one. Returns one
    row for each row of `docs`: doc_id, key (see `document_key`), n_words, n_hit (words inside passages), items (ids of the
    items with passages here, sorted as text), contaminated (hits make up at least `percent` percent
    of the words), and n_near_items (items of which at least `near` rare terms, or all words of one with
    fewer, stand within `within` consecutive words, passages included; for review, not part of the
    verdict). A null text has no words. Items without words match nothing. Different texts under one
    item_id are items of their own; those without an item_id count in all figures but have no id to
    list in items. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with scratch(docs.sparkSession) as keep:
        items = keep(benchmark.select("item_id", words("text").alias("words")).where("size(words) > 0").distinct()
                     .withColumn("item", F.monotonically_increasing_id()), "items")
        spots = keep(counted_words(docs, items, keep), "item-words")
        lookup = keep(rarest_terms(spots, window, terms), "rare-terms")
        loose = keep(near_terms(spots, within, near), "near-terms")
        index = keep(postings(docs, lookup.select("word").union(loose.select("word"))), "postings")
        found = phrase_matches(docs, items, index, lookup, window, keep)
        hits = (found.join(items.select("item", "item_id"), "item").select("key", "item_id", F.explode("hits").alias("hit")).groupBy("key")
                .agg(F.count_distinct("hit").alias("n_hit"),
                     F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
        close = (proximity_matches(index, loose, within).join(loose.select("item", "needed").distinct(), "item")
                 .where("near_terms >= needed"))
        close = close.groupBy("key").agg(F.count("*").alias("n_near_items"))
        marks = keep(hits.join(close, "key", "full"), "contamination")
        n_hit = F.coalesce("n_hit", F.lit(0))
        counted = F.size(F.array_remove(F.split("text", BREAKS), ""))
        marked = docs.select("doc_id", document_key().alias("key"), F.coalesce(counted, F.lit(0)).cast("long").alias("n_words")).join(marks, "key", "left")
        return stored(marked.select(
            "doc_id", "key", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"),
            F.coalesce("n_near_items", F.lit(0)).alias("n_near_items")), "contamination")
