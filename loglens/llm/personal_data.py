"""Find personal data by its form, and further identifiers by the words that introduce them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.tables import document_key, with_matches
from loglens.plans.workspace import scratch, stored

KINDS = ("email", "ip", "card", "phone")
#: What each kind looks like. Possessive quantifiers and the check of the character before keep the
#: search linear in texts made of one long run; they change no match.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Any other word with a digit or a sign within it may be an identifier, if its context says so.
    "other": r"(?<!\S)\S*[0-9@#_()\[\]{}][\p{L}0-9]*+(?:[.-][\p{L}0-9]++)*+",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
LUHN = ("aggregate(sequence(1, length(digits)), 0L, (sum, i) -> sum + "
        "(int(substr(digits, -i, 1)) * (2 - i % 2)) div 10 + (int(substr(digits, -i, 1)) * (2 - i % 2)) % 10) % 10 = 0")
#: The last two words of a text, found in linear time.
CONTEXT = r"(?<!\S)(\S++\s++\S++)\s*+\z"


def _matches(docs: DataFrame) -> DataFrame:
    """Each match of each form: key, kind, start, end (in characters), value, context (the two words before)."""
    forms = [F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all("text", F.lit(form), F.lit(0)).alias("found"),
                      F.split("text", form).alias("between")) for kind, form in FORMS.items()]
    found = (docs.where(F.col("text").rlike(r"[0-9@#_()\[\]{}]")).select(document_key().alias("key"), F.inline(F.array(*forms)))
             .where("size(found) > 0")
             .select("key", "kind", F.posexplode(F.arrays_zip("found", "between")).alias("nr", "pair")).where("pair.found is not null")
             .select("key", "kind", "nr", F.col("pair.found").alias("value"), F.length("pair.between").alias("gap"),
                     F.lower(F.regexp_extract("pair.between", CONTEXT, 1)).alias("context"))
             .dropDuplicates(["key", "kind", "nr"]))
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("key", "kind").orderBy("nr"))
    digits = F.regexp_replace("value", "[^0-9]", "")
    valid = (F.when(F.col("kind") == "ip", F.col("value").rlike(f"^{BYTE}(?:\\.{BYTE}){{3}}$"))
             .when(F.col("kind") == "card", F.length("digits").between(16, 19) & F.expr(f"if(length(digits) between 16 and 19, {LUHN}, false)"))
             .when(F.col("kind") == "phone", F.length("digits").between(8, 15)).otherwise(True))
    return (found.withColumn("end", end).withColumn("digits", digits).where(valid)
            .select("key", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value", "context"))


def _outside_known() -> Column:
    """Whether a row's span touches no span of a known form in the same text."""
    order = Window.partitionBy("key").orderBy("start", "end")
    known = F.col("kind") != "other"
    earlier = F.max(F.when(known, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(known, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    return (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))


def telling_contexts(spans: DataFrame, support: int, trust: float, keep) -> DataFrame:
    """Contexts that introduce identifiers of one kind: context, kind.

    Values and the contexts they follow form a graph. Matches of the known forms are the seeds,
    sure members of their kind. In each round a context is as reliable for a kind as the mean
    membership of its different values, given at least `support` members among them. A value belongs
    to a kind as surely as its most reliable context, and counts as a member from `trust` on. Rounds
    end when one finds no new member.
    """
    edges = keep(spans.where("context <> ''").select("context", "value", "kind").distinct(), "contexts")
    sizes = keep(edges.groupBy("context").agg(F.count_distinct("value").alias("values")), "context-sizes")
    seeds = edges.where("kind <> 'other'").select("value", "kind").distinct()
    unknown = edges.where("kind = 'other'").select("context", "value")
    members, known = seeds.withColumn("surety", F.lit(1.0)), 0
    while True:
        reliable = (edges.select("context", "value").distinct().join(members, "value").groupBy("context", "kind")
                    .agg(F.sum("surety").alias("sure"), F.count("*").alias("members")).where(F.col("members") >= support)
                    .join(sizes, "context").select("context", "kind", (F.col("sure") / F.col("values")).alias("surety"))
                    .where(F.col("surety") >= trust))
        best = F.max_by("kind", F.struct("surety", "kind")).alias("kind"), F.max("surety").alias("surety")
        reliable = keep(reliable.groupBy("context").agg(*best), "reliable")
        learned = keep(unknown.join(reliable, "context").groupBy("value").agg(*best), "learned")
        found = learned.count()
        if found <= known:
            return reliable.select("context", "kind")
        members, known = seeds.withColumn("surety", F.lit(1.0)).unionByName(learned), found


def personal_data(docs: DataFrame, support: int = 5, trust: float = 0.8) -> DataFrame:
    """All personal data of each text: doc_id, key and spans, an array of (nr, kind, start, end, learned).

    Returns one row for each row of `docs`. Spans are sorted by kind (in the order of KINDS, whose
    index is nr) and start; start and end count characters, end exclusive. `learned` marks spans found by context alone,
    each after words that introduce known data of its kind (see `telling_contexts`); they never overlap the others. A null or empty text has no spans.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with scratch(docs.sparkSession) as keep:
        found = keep(_matches(docs), "matches")
        found = keep(found.withColumn("free", (F.col("kind") != "other") | _outside_known()).where("free").drop("free"), "spans")
        known = found.where("kind <> 'other'").select("key", "kind", "start", "end", F.lit(False).alias("learned"))
        added = (found.where("kind = 'other'").drop("kind").join(telling_contexts(found, support, trust, keep), "context")
                 .select("key", "kind", "start", "end", F.lit(True).alias("learned")))
        nr = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
        spans = stored(known.unionByName(added).groupBy("key")
                       .agg(F.sort_array(F.collect_list(F.struct(nr.alias("nr"), "start", "end", "kind", "learned"))).alias("spans")), "personal")
    none = F.array().cast(spans.schema["spans"].dataType)
    return (docs.select("doc_id", document_key().alias("key")).join(spans, "key", "left")
            .select("doc_id", "key", F.coalesce("spans", none).alias("spans")))


def masked(docs: DataFrame, found: DataFrame) -> DataFrame:
    """`docs` with each stretch of personal data replaced by its kind, as in "[email]"; n_chars follows.

    `found` is what `personal_data` returns for `docs`. Overlapping spans make one stretch, named by the first.
    """
    spans = found.where("size(spans) > 0").dropDuplicates(["key"]).select("key", F.inline("spans"))
    order = Window.partitionBy("key").orderBy("start", "end", "nr")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (spans.withColumn("new", (F.coalesce(reached, F.lit(0)) <= F.col("start")).cast("int"))
                 .withColumn("stretch", F.sum("new").over(order)).groupBy("key", "stretch")
                 .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", "end", "nr")).alias("kind"))
                 .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("cuts")))
    stretches = stored(stretches, "stretches")
    text = F.expr("concat(array_join(transform(cuts, (c, i) -> concat(substr(doc.text, if(i = 0, 0, cuts[greatest(i - 1, 0)].end) + 1, "
                  "c.start - if(i = 0, 0, cuts[greatest(i - 1, 0)].end)), '[', c.kind, ']')), ''), substr(doc.text, cuts[size(cuts) - 1].end + 1))")
    out = (with_matches(docs, document_key(), stretches)
           .withColumn("doc", F.when(F.col("cuts").isNull(), F.col("doc")).otherwise(F.col("doc").withField("text", text))).select("doc.*"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
