"""The pipeline from raw documents to packed sequences."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_the_columns(spark, sf_dir):
    docs = corpus_pipeline.table(spark, sf_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, sf_dir), name)
        assert after.columns == docs.columns
        assert 0.7 * docs.count() < after.count() <= docs.count(), name
        docs = after
    assert docs.where("text rlike '[a-z]@[a-z0-9]+[.][a-z]'").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_near_copies_with_a_changed_end_are_dropped(spark, sf_dir):
    # Made-up words. The first two texts share 86 of 106 runs of five words, the third shares 76 of 116 with the first.
    texts = [" ".join([f"w{k}" for k in range(100 - n)] + [f"end{n}x{k}" for k in range(n)]) for n in (0, 10, 20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, sf_dir).collect()) == [0, 2]


def test_rows_with_shared_or_missing_ids_are_told_apart(spark, sf_dir):
    # Made-up words; the passage is an item of the benchmark.
    a, b, c = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    passage = corpus_pipeline.table(spark, sf_dir, "benchmark").first().text
    rows = [(9, a), (10, a), (10, b), (10, b), (None, c), (None, c), (None, a), (-1, passage), (-1, "short"), (None, passage + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf_dir)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(9, a), (10, b), (None, c), (-1, passage), (-1, "short")]))
    clean = corpus_pipeline.drop_contaminated(spark, docs, sf_dir)
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(map(str, [*rows[:7], rows[8]]))


def test_columns_of_any_name_and_empty_tables_pass_through(spark, sf_dir):
    # Made-up rows with columns named like those that the stages use themselves.
    schema = "doc_id long, text string, lang string, row_id string, key string, cuts string, possible string, doc string, map string, first string"
    rows = [(k, f"mail me at user{k}@example.com {'abc'[k]}", "en", *"tuvwxyz") for k in range(3)]
    docs = spark.createDataFrame(rows, schema)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated, corpus_pipeline.mask_personal_data):
        after = stage(spark, docs, sf_dir)
        assert after.columns == docs.columns
        assert sorted(tuple(r)[2:] for r in after.collect()) == [tuple(r)[2:] for r in rows]
        assert stage(spark, docs.limit(0), sf_dir).collect() == []
