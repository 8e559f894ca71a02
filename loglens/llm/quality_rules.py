"""Learn a short, readable list of quality rules from text statistics and labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.plans.workspace import stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What rules may test, as shares that don't depend on a text's length, except for the number of words.
FEATURES = {
    "n_words": "n_words", "word_length": "word_chars / greatest(n_words, 1)", "symbols": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)", "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)", "digits": "n_digits / greatest(word_chars, 1)",
    "signs": "n_signs / greatest(word_chars, 1)", "different_words": "n_different / greatest(n_words, 1)",
}
Rule = list[tuple[str, str, float]]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of WINDOW words that the text holds at least twice."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    single = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    code = single
    for k in range(1, WINDOW):
        # Number the windows of k + 1 words by those of k words and the word that follows.
        found, code = np.unique(code[:-1] * len(numbers) + single[k:], return_inverse=True)
        if len(found) == len(code):
            return 0
    starts = np.flatnonzero(np.bincount(code)[code] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [*COUNTS, "n_lines", "n_capitals", "n_digits", "n_signs", "n_different"]
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or b""
            words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
            counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            chars = counts[:128].sum() + counts[192:].sum() - counts[9:14].sum() - counts[32]
            capitals, small, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
            signs = counts[33:127].sum() - capitals - small - digits
            rows.append((len(words), chars, counts[list(SYMBOLS)].sum(), len(lines) - len(set(lines)), repeated_words(words),
                         len(lines), capitals, digits, signs, len(set(words))))
        columns = np.array(rows, np.int64).reshape(-1, len(names)).T
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *names])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, one row for each row of `docs`; all 0 for a null text.

    Words are separated by ASCII white space. n_dup_lines counts lines with a word that equal an
    earlier line.
    """
    kinds = ", ".join(f"{c} long" for c in ("doc_id", *COUNTS, "n_lines", "n_capitals", "n_digits", "n_signs", "n_different"))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(_statistics, kinds)


def _covers(rule: Rule, table: dict[str, np.ndarray], size: int) -> np.ndarray:
    found = np.ones(size, bool)
    for name, sign, limit in rule:
        found &= table[name] >= limit if sign == ">=" else table[name] <= limit
    return found


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, most: int = 12, conditions: int = 4, precision: float = 0.8) -> list[Rule]:
    """Ordered rules for bad texts, by sequential covering.

    Two thirds of the rows grow a rule: it takes the threshold that gains the most information about
    bad rows, until it covers no good ones. The other third prunes it from its end. Rows that a rule
    covers are set aside before the next one is grown. Learning ends when a rule is wrong too often.
    """
    size, rules = len(bad), []
    grow = np.random.default_rng(1).permutation(size) % 3 != 0
    left = np.ones(size, bool)
    limits = {name: np.unique(np.quantile(values, np.linspace(0, 1, 65))) for name, values in table.items()} if size else {}
    while len(rules) < most and (left & bad & grow).any():
        rule, inside = [], left & grow
        while len(rule) < conditions and (inside & ~bad).any():
            share, best = np.log2((inside & bad).sum() / inside.sum()), (0.0, None)
            for name, values in table.items():
                order = np.argsort(values[inside], kind="stable")
                ordered, hits = values[inside][order], np.concatenate([[0], np.cumsum(bad[inside][order])])
                for sign, at in ((">=", np.searchsorted(ordered, limits[name])), ("<=", np.searchsorted(ordered, limits[name], "right"))):
                    kept, good = (len(ordered) - at, hits[-1] - hits[at]) if sign == ">=" else (at, hits[at])
                    gain = good * (np.log2(np.maximum(good, 1e-9) / np.maximum(kept, 1)) - share)
                    k = int(np.argmax(gain))
                    if gain[k] > best[0] + 1e-9:
                        best = float(gain[k]), (name, sign, float(limits[name][k]))
            if best[1] is None:
                break
            rule.append(best[1])
            inside &= _covers(rule[-1:], table, size)

        def worth(part: Rule) -> float:
            found = _covers(part, table, size) & left & ~grow
            return ((found & bad).sum() - (found & ~bad).sum()) / max(1, found.sum()) if part else -1.0

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])
        found = _covers(rule, table, size) & left
        if not rule or worth(rule) < 2 * precision - 1 or (found & bad).sum() < precision * found.sum():
            break
        rules.append(rule)
        left &= ~found
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as a conditional expression over FEATURES: false at the first rule that applies, else true."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(F.expr(" and ".join(f"{FEATURES[name]} {sign} {limit!r}D" for name, sign, limit in rule)), F.lit(False))
    return out.otherwise(F.lit(True))


def quality_rules(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> tuple[DataFrame, list[Rule]]:
    """Statistics of every text with the verdict of rules learned from `labels`, and the rules.

    Learns from about `sample` rows of `labels` (doc_id, label: 1 good, 0 bad), chosen by a hash of
    doc_id. The table has one row for each row of `docs`: doc_id, the counts of `text_statistics`
    and passes (true unless a rule rejects the text). Without labels nothing is rejected. Other
    columns of `docs` are ignored.
    """
    found = stored(text_statistics(docs), "statistics")
    known = labels.where("label is not null and doc_id is not null")
    share = min(1 << 30, (sample << 30) // max(1, known.count()))
    rows = (found.join(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share).select("doc_id", "label"), "doc_id")
            .select("label", *(F.expr(f"double({e})").alias(n) for n, e in FEATURES.items())).orderBy("label", *FEATURES).toArrow())
    rules = learn_rules({name: rows.column(name).to_numpy() for name in FEATURES}, rows.column("label").to_numpy() == 0)
    return found.withColumn("passes", verdict(rules)), rules
