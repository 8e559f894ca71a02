"""Turn texts into token ids with a public tokenizer, inside Spark tasks."""

from __future__ import annotations

import re
import sys
from itertools import chain, islice
from types import ModuleType

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Distinct words whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_200_000
#: Most words: plain letters, perhaps with punctuation after them. Tokenizers tell the two parts apart.
PLAIN_WORD = re.compile("([a-zß-öø-ÿ]*)([-.,;:!?#*$%&|<>]*)").fullmatch
#: How tokenizers that work on bytes write the letters above that aren't ASCII.
AS_BYTES = str.maketrans({c: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]
                          for c in map(chr, range(ord("ß"), ord("ÿ") + 1))})


class WordNumbers(dict):
    """Numbers each word by the order in which it was first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class TextEncoder:
    """Encodes many texts with one tokenizer, looking each distinct word up once.

    Words can be encoded one by one only if the tokenizer drops white space. If it doesn't, whole
    texts are encoded.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        apart = [x.ids for x in self.tokenizer.encode_batch(["one", "two's", "(3)"], add_special_tokens=False)]
        together = self.tokenizer.encode("one two's\n\n (3) ", add_special_tokens=False).ids
        self.by_word = sum(apart, []) == together
        self.caseless = self.tokenizer.encode("ONE Two").ids == self.tokenizer.encode("one two").ids
        self.plain = all(self._parts(*PLAIN_WORD(w).groups()) == self.tokenizer.encode(w, add_special_tokens=False).ids
                         for w in ("one", "two,", "façade?!", "straßen", "...", "unquestionably.;", ":"))
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known = WordNumbers()
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _words(self, text: str) -> list[str]:
        if self.caseless:
            small = text.encode().lower().decode()  # A-Z alone; the tokenizer sees to other letters
            text = text if any(x in small for x in self.special) else small
        return re.split("[ \n\t\r]+", text)

    def _parts(self, letters: str, signs: str) -> list[int]:
        """The ids of a plain word, straight from the tokenizer's model, which is much faster."""
        return [x.id for part in (letters.translate(AS_BYTES), signs) if part for x in self.model.tokenize(part)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words: plain ones each, others as texts of many, where an id's place tells its word."""
        found: list[list[int]] = [[]] * len(words)
        others = []
        for i, word in enumerate(words):
            if self.plain and (parts := PLAIN_WORD(word)):
                found[i] = self._parts(*parts.groups())
            else:
                others.append(i)
        for at in range(0, len(others), 1000):
            part = others[at:at + 1000]
            text = self.tokenizer.encode(" ".join(words[i] for i in part), add_special_tokens=False)
            ends = np.searchsorted([a for a, _ in text.offsets], np.cumsum([len(words[i]) + 1 for i in part])).tolist()
            ids = text.ids
            for i, first, last in zip(part, [0, *ends], ends, strict=False):
                found[i] = ids[first:last]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([*map(len, found)])])

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """The ids of each text, followed by `end_id`. A null text has only that."""
        if not self.by_word:
            found = self.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
            return [np.array([*x.ids, end_id], np.uint32) for x in found]
        if len(self.known) > REMEMBERED:
            self.forget()
        known, before, numbers = self.known, len(self.known), []
        for text in texts:
            numbers.append(np.fromiter(map(known.__getitem__, self._words(text or "")), np.int64))
        if len(known) > before:
            self._learn([*islice(reversed(known), len(known) - before)][::-1])
        out = []
        for words in numbers:
            begins, sizes = self.ends[words], self.ends[words + 1] - self.ends[words]
            places = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
            out.append(np.append(self.ids[places], np.uint32(end_id)))
        return out


def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """This worker process's encoder. Spark reuses workers, so one task's words serve the next."""
    kept = sys.modules.setdefault("text_encoders_of_this_worker", ModuleType("text_encoders_of_this_worker"))
    if getattr(kept, "source", None) != tokenizer_json:
        kept.source, kept.encoder = tokenizer_json, TextEncoder(tokenizer_json)
    return kept.encoder
