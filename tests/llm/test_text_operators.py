"""Text operators against plain versions of what they return, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loglens.llm import components, grades, languages, near_duplicates, packing, personal_data, phrase_index, quality_rules, queries
from loglens.llm import shingle_sets, similar_texts, token_files, toxicity, uniform_shards, wavelet
from loglens.llm.tables import BATCH_BYTES
from loglens.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, score string, shard string, spans string, label string"
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 7))) for _ in range(400)]


def prose(words, rng=RNG):
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


LONG = prose(20_000)
ODD = [None, "", " \n\t", "a", "one two", "...", "\x00\x1c\x85 é É", "1" * 3000, "a" * 5000, "ß,ü. Ünï 日本語", LONG, LONG, LONG + " end"]


def documents(spark, texts, first=0):
    """Documents with columns whose names clash with those the operators add, a repeated row and a null id."""
    rows = [(first + k, t, "x", None, "y", "z") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


# Similar texts -----------------------------------------------------------------------------------

def groups_by_brute_force(texts):
    sets = []
    for text in texts:
        w = re.findall("[^ \t-\r]+", lower(text))
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if root[a] != root[b] and both and 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                    low = min(root[a], root[b])
                    root = [low if r in (root[a], root[b]) else r for r in root]
                    changed = True
    return {k: (len(s), r) for k, (s, r) in enumerate(zip(sets, root, strict=True))}


def test_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "GROUP", 7)
    texts = list(ODD)
    for size in (12, 40, 90, 200):
        base = prose(size).split()
        for _ in range(25):
            copy = list(base)
            for _ in range(RNG.randint(0, max(1, size // 30))):
                copy[RNG.randrange(size)] = RNG.choice(VOCABULARY)
            texts.append(" ".join(copy).upper() if RNG.random() < .3 else " ".join(copy))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_texts(documents(spark, texts)).collect()}
    assert got == groups_by_brute_force(texts)


def test_long_texts_that_share_a_passage_are_not_compared_in_full(spark, monkeypatch):
    """Made-up texts: all hold one passage of rare words, and some are copies with changed words, near the limit on both sides."""
    passage = " ".join(f"rare{k}" for k in range(80))
    texts = [f"{prose(size)} {passage}" for size in (900, 1000, 1100, 3000, 6000, 6300, 6500, 7000)]
    originals = len(texts)
    for text in texts[:6]:
        for changed in (.005, .016, .018, .03):
            words = text.split()
            for at in RNG.sample(range(len(words)), int(changed * len(words))):
                words[at] = f"new{at}"
            texts.append(" ".join(words[:-RNG.randrange(1, 9)]))
    compared, confirmed = set(), similar_texts.confirmed

    def counted(pairs, *rest, **named):
        compared.update((bytes(r.a), bytes(r.b)) for r in pairs.collect())
        return confirmed(pairs, *rest, **named)

    monkeypatch.setattr(similar_texts, "confirmed", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_texts(documents(spark, texts)).collect()}
    assert got == groups_by_brute_force(texts)
    ids = [similar_texts.set_id(shingle_sets.shingles(shingle_sets.word_hashes(t.encode()), 3)[0]) for t in texts]
    family = {key: k if k < originals else (k - originals) // 4 for k, key in enumerate(ids)}
    assert compared and all(family[a] == family[b] for a, b in compared)


@pytest.mark.parametrize("find", [
    similar_texts.similar_texts, near_duplicates.near_duplicates, lambda docs: languages.languages(docs, docs.selectExpr("doc_id", "'en' label"))])
def test_long_texts_reach_python_a_few_at_a_time(spark, find):
    docs = spark.newSession().range(0, 2000, 1, 1).selectExpr("id doc_id", "repeat('word ', 1000) text")
    assert find(docs).count() == 2000
    read = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"bytes": [b.nbytes]}) for b in batches), "bytes long").collect()
    assert sum(r.bytes for r in read) > 4 * BATCH_BYTES and max(r.bytes for r in read) < 2 * BATCH_BYTES


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(5, 5)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(101, 141)} | {k: 7 for k in range(200, 260)}


# Benchmark passages ------------------------------------------------------------------------------

def test_contamination(spark):
    items = [prose(n) for n in (3, 13, 14, 40)] + ["", None, "the the the the", prose(30)]
    texts = list(ODD)
    for item in filter(None, items):
        w = item.split()
        texts += [prose(20) + " " + item.upper() + ", " + prose(5), " ".join(w[1:14]), item + " " + item, " ".join(w[:12] + ["zz"] + w[12:]), prose(400) + "\n" + item]
    benchmark = spark.createDataFrame(list(enumerate(items, 9)), "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in phrase_index.contamination(documents(spark, texts), benchmark).collect()}
    word = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    for k, text in enumerate(texts):
        w, hits, found = re.findall(word, lower(text)), set(), set()
        for nr, item in enumerate(items, 9):
            q = re.findall(word, lower(item))
            size = min(13, len(q))
            windows = {tuple(q[j:j + size]) for j in range(len(q) - size + 1)} if q else set()
            for j in range(len(w) - size + 1 if q else 0):
                if tuple(w[j:j + size]) in windows:
                    hits.update(range(j, j + size))
                    found.add(str(nr))
        assert got[k] == (len(w), len(hits), sorted(found), bool(hits) and 20 * len(hits) >= len(w)), text


def test_words_that_stand_close_together(spark):
    docs = documents(spark, ["alpha x beta y gamma", "alpha " + "x " * 100 + "beta " + "x " * 100 + "gamma"])
    terms = spark.createDataFrame([(1, 3, k, w) for k, w in enumerate(["gamma", "beta", "alpha"])], "item long, needed int, offset int, word string")
    found = phrase_index.proximity_matches(phrase_index.postings(docs, terms), terms, within=10).collect()
    assert sorted(r.near_terms for r in found) == [1, 3]


def test_items_are_near_wherever_they_stand(spark):
    # Made-up words, "u..." for those that no document holds.
    long, short, altered = [f"a{k}" for k in range(26)], ["b0", "b1", "b2"], [f"c{k}" if k % 6 else f"u{k}" for k in range(26)]
    apart = ["d0", "d1", "d2", "d3"]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate((long, short, altered, apart))], "item_id long, text string")
    texts = [" ".join(["x"] * k + w + ["x"] * 30) for w in (long, long[::-1], short, short[::-1], [w.replace("u", "v") for w in altered], ["x", "x", *long[2:]]) for k in range(27)]
    texts += [" ".join(["x"] * k + ["d3", "d1", "d0"] + ["x"] * gap + ["d2"]) for k in range(27) for gap in (22, 23)]
    got = {r.doc_id: r.n_near_items for r in phrase_index.contamination(documents(spark, texts), benchmark).collect()}
    assert [got[k] for k in range(len(texts))] == [1] * 162 + [1, 0] * 27


def test_items_with_shared_or_missing_ids(spark):
    # Made-up words. The second item's rare words stand where the first has common ones.
    one, two, unnamed = ([f"{c}{k}" for k in range(14)] for c in "pqr")
    one[:2], two[2:4] = ["common", "frequent"], ["common", "frequent"]
    benchmark = spark.createDataFrame([(1, " ".join(one)), (1, " ".join(two)), (None, " ".join(unnamed))], "item_id long, text string")
    texts = [" ".join(w) for w in (one, two, unnamed)] + ["common frequent"] * 9
    rows = {r.doc_id: r for r in phrase_index.contamination(documents(spark, texts), benchmark).collect()}
    assert [(rows[k].n_hit, rows[k]["items"], rows[k].n_near_items) for k in range(4)] == [(14, ["1"], 1), (14, ["1"], 1), (14, [], 1), (0, [], 0)]


# Personal data -----------------------------------------------------------------------------------

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def known_spans(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
            if {"email": True, "ip": all(int(x) < 256 for x in m.group().split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and total % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_personal_data_by_form(spark):
    # Made-up addresses and numbers.
    pieces = ["a.b@c.de", "x@y", "@", "a@b@c.d.e_f@g.h", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+1 (724) 555-7058", "+49 1", "+1 ((", "é日", "\n", " ", ".", "7", "0000.1.2.3"]
    texts = [*ODD, *("".join(RNG.choice(pieces) for _ in range(RNG.randint(1, 9))) for _ in range(200))]
    docs = documents(spark, texts)
    found = personal_data.personal_data(docs)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if not s.learned] for r in found.collect()}
    assert got == {k: known_spans(t) for k, t in enumerate(texts)}
    clean = personal_data.masked(docs, found)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    for r in clean.collect():
        hidden = set()
        for _, a, b in got[r.doc_id]:
            hidden.update(range(a, b))
        if texts[r.doc_id] is not None:
            kept = "".join(c for k, c in enumerate(texts[r.doc_id]) if k not in hidden)
            assert re.sub(r"\[(email|ip|card|phone)\]", "", r.text) == kept


def test_identifiers_learned_from_context(spark):
    # Made-up numbers: the words before them tell that the last two are phone numbers as well.
    texts = [f"{prose(5)} please call +1 555 01{k}23 45 now" for k in range(10, 30)] + ["please call 555-0199 today", "we please call ext55512", "version of 3.0 and 2 of 7"]
    rows = personal_data.personal_data(documents(spark, texts)).collect()
    assert {texts[r.doc_id][s.start:s.end]: s.kind for r in rows for s in r.spans if s.learned} == {"555-0199": "phone", "ext55512": "phone"}


def test_identifiers_are_marked_only_after_telling_words(spark):
    # Made-up data. "write to" introduces addresses and six names, and only those names tell what "answer from" introduces.
    texts = [f"{prose(2)} write to user{k}@mail.example now" for k in range(120)]
    texts += [f"{words} jane{k}(at)corp again" for k in range(6) for words in ("write to", "answer from")] + ["answer from bob(at)corp again"]
    texts += [f"{prose(5)} please call +1 555 01{k}23 45 now" for k in range(10, 30)]
    plain = ["see chapter 2 of the book", "please call 2 friends", "no jane1(at)corp here"]
    docs = documents(spark, texts + plain)
    found = personal_data.personal_data(docs)
    clean = {r.doc_id: r.text for r in personal_data.masked(docs, found).collect()}
    assert [clean[len(texts) + k] for k in (0, 2)] == [plain[0], plain[2]]
    assert not [t for t in clean.values() if re.match("(write|answer) .*corp", t)]


# Tokens ------------------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def tokenizer():
    return queries.tokenizer_json()


def encoded(tokenizer, texts):
    return [[*x.ids, 2] for x in Tokenizer.from_str(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_words_encode_like_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr("loglens.llm.tokens.REMEMBERED", 50)
    texts = [*ODD, "It's  'll\x1c x <|endoftext|> <|ENDOFTEXT|>", "é ́ ΑΣ ΑΣ."]
    encoder = TextEncoder(tokenizer)
    assert encoder.by_word
    assert [x.tolist() for part in (texts[:5], texts[5:]) for x in encoder.encode(part, 2)] == encoded(tokenizer, texts)


def test_token_files(spark, tokenizer, tmp_path):
    texts = [*ODD, *(prose(RNG.randint(0, 300)) for _ in range(60))]
    files = token_files.write_token_files(documents(spark, texts).repartition(5), tokenizer, f"file://{tmp_path}/t", partition_bytes=100_000, file_tokens=9000)
    assert files.count() > 3
    want, start = [], 0
    for k, ids in enumerate(encoded(tokenizer, texts)):
        want.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(files).collect())) == want


def test_token_files_tell_missing_ids_from_others(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([(0, "a"), (None, "b c"), (-1, "d"), (None, None), (-1, "e f g")], "doc_id long, text string")
    files = token_files.write_token_files(docs, tokenizer, f"file://{tmp_path}/t", file_tokens=2)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, -1, -1, 0]
    assert sum(r.n_tokens for r in rows) == 12 and rows[0].start == 0


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 3000])
def test_wavelet_matrix(size):
    ids = np.random.default_rng(size).integers(0, 40, size).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(ids, np.array([4]), np.array([size])).to_bytes())
    assert matrix.ids().tolist() == ids.tolist()
    for token in (0, 7, 39, 40, 1000):
        places = np.flatnonzero(ids == token)
        assert matrix.rank(token, size) == len(places) and matrix.rank(token, size // 2) == (places < size // 2).sum()
        assert [matrix.select(token, k) for k in range(len(places))] == places.tolist()
        with pytest.raises(IndexError):
            matrix.select(token, len(places))
    assert [matrix.access(i) for i in range(0, size, 37)] == ids[::37].tolist()


def test_packing(spark, tokenizer):
    texts = [*ODD, *(prose(n) for n in range(1, 40))]
    rows = packing.packed_sequences(documents(spark, texts), tokenizer, longest=1024).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for k, ids in enumerate(encoded(tokenizer, texts)):
        mine = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert b"".join(r.ids for r in mine) == np.array(ids, "<u4").tobytes()
        assert all(r.length.bit_count() == 1 and r.length <= 1024 and r.doc_tokens == len(ids) for r in mine)
        assert len({r.length for r in mine if r.length < 1024}) == sum(r.length < 1024 for r in mine)
    with pytest.raises(ValueError, match="power of two"):
        packing.packed_sequences(documents(spark, texts), tokenizer, longest=1000)


# Shards ------------------------------------------------------------------------------------------

def test_uniform_shards(spark):
    docs = documents(spark, [*ODD, *(["same"] * 300), *map(str, range(700))]).repartition(6)
    rows = uniform_shards.uniform_shards(docs, shards=7, task_rows=40).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD) + 1000))
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_draws_follow_the_hypergeometric_law():
    rng = random.Random(3)
    draws = [uniform_shards.draw_hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(draws) - 6) < .05 and abs(np.var(draws) - 20 * .3 * .7 * 80 / 99) < .12
    matrix = uniform_shards.communication_matrix([0, 5, 100, 1], 3, 1)
    assert [sum(r) for r in matrix] == [0, 5, 100, 1] and sorted(map(sum, zip(*matrix, strict=True))) == [35, 35, 36]


# Learned models ----------------------------------------------------------------------------------

def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_quality_rules(spark):
    texts = [*ODD, *(prose(60) for _ in range(150)), *(" ".join(w + "##" for w in prose(60).split()) for _ in range(80)), "x y z v w\nx y z v w\n\na a a a a a a"]
    bad = [163 <= k < 243 for k in range(len(texts))]
    table, rules = quality_rules.quality_rules(documents(spark, texts), labelled(spark, [(k, int(not b)) for k, b in enumerate(bad) if 13 <= k < 243]))
    rows = {r.doc_id: r for r in table.collect()}
    assert rules and np.mean([rows[k].passes != bad[k] for k in range(13, 243)]) > .98
    for k, text in enumerate(texts):
        w, covered, lines = re.findall("[^ \t-\r]+", text or ""), set(), [x for x in (text or "").split("\n") if re.search("[^ \t-\r]", x)]
        if len(w) < 1000:
            for a in range(len(w) - 4):
                if any(w[a:a + 5] == w[b:b + 5] for b in range(len(w) - 4) if a != b):
                    covered.update(range(a, a + 5))
            assert rows[k].n_repeat_words == len(covered)
        assert (rows[k].n_words, rows[k].word_chars, rows[k].n_dup_lines) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        assert rows[k].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_toxicity_and_grades_on_held_out_texts(spark):
    # "blorkface" stands for an insult.
    texts = [prose(80) + (" you blorkface " if k % 4 == 0 else " ") + prose(80) if k % 3 else "!! ## " * 40 for k in range(600)] + ODD
    docs = documents(spark, texts)
    toxic = [int("blorkface" in (t or "")) for t in texts]
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, labelled(spark, list(enumerate(toxic[:400])))).collect()}
    assert len(scores) == len(texts) and [int(scores[k] >= .7) for k in range(400, 600)] == toxic[400:600]
    ratings = labelled(spark, [(k, 0 if k % 3 == 0 else 2) for k in range(400)])
    rows = {r.doc_id: r for r in grades.grades(docs, ratings).collect()}
    assert [rows[k].expected_grade > 1 for k in range(400, 600)] == [k % 3 != 0 for k in range(400, 600)]
    assert all(r.at_least == sorted(r.at_least, reverse=True) for r in rows.values())


def test_languages(spark):
    # Four made-up languages, two and two alike.
    sounds = {"aa": "ba be bi da de", "ab": "ba be bi du do", "xa": "schr krt ptz gno gni", "xb": "schr krt ptz wumm wapp"}
    texts, names = [], []
    for k in range(400):
        names.append(sorted(sounds)[k % 4])
        texts.append(" ".join("".join(RNG.choices(sounds[names[-1]].split(), k=3)) for _ in range(40)))
    docs = documents(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(k, names[k]) for k in range(300)] + [(300, None)], "doc_id long, label string")
    out = languages.languages(docs, labels)
    assert set(out.columns) == {*docs.columns, "lang_pred", "score"}
    rows = {r.doc_id: r for r in out.collect()}
    assert [rows[k].lang_pred for k in range(300, 400)] == names[300:] and all(0 <= r.score <= 1 for r in rows.values())
    assert [rows[400 + k].lang_pred == "und" for k in range(len(ODD))] == [not any(map(str.isalpha, t or "")) for t in ODD]
    assert {frozenset(g) for g in languages.families({n: np.array([n[0] == "a", n[0] == "x", .1]) for n in sounds})} == {frozenset(("aa", "ab")), frozenset(("xa", "xb"))}


# Empty tables, repeated rows and the registered tables ---------------------------------------------

def test_empty_tables(spark, tokenizer, tmp_path):
    docs, labels = documents(spark, []), labelled(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [similar_texts.similar_texts(docs), phrase_index.contamination(docs, benchmark), personal_data.personal_data(docs),
               token_files.read_token_files(token_files.write_token_files(docs, tokenizer, f"file://{tmp_path}/t")),
               packing.packed_sequences(docs, tokenizer), uniform_shards.uniform_shards(docs), quality_rules.quality_rules(docs, labels)[0],
               toxicity.toxicity(docs, labels), grades.grades(docs, labels), languages.languages(docs, labels)]
    assert [r.count() for r in results] == [0] * len(results)


def test_null_and_repeated_ids(spark, tokenizer):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (3, "a b c d"), (3, "call a@b.cd"), (3, "call a@b.cd"), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    labels = labelled(spark, [(3, 1), (3, 0), (None, 1)])
    for rows in (similar_texts.similar_texts(docs), phrase_index.contamination(docs, benchmark), personal_data.personal_data(docs),
                 uniform_shards.uniform_shards(docs), toxicity.toxicity(docs, labels), grades.grades(docs, labels), languages.languages(docs, labels)):
        assert rows.count() == 6
    assert sorted(r.n_hit for r in phrase_index.contamination(docs, benchmark).collect()) == [0, 0, 0, 2, 2, 2]
    assert sorted(len(r.spans) for r in personal_data.personal_data(docs).collect()) == [0, 0, 0, 0, 1, 1]


def test_items_are_listed_by_hash(spark, sf_dir):
    rows = queries.benchmark_contamination(spark, sf_dir).collect()
    assert len(rows) == queries.table(spark, sf_dir, "documents").count()
    assert all((r.n_items == 0) == (r.items_sha256 == hashlib.sha256(b"").hexdigest()) for r in rows)
    assert os.path.isdir(sf_dir)
