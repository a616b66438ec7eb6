"""Token ids of texts, with each distinct word tokenized once per worker.

A tokenizer file whose words never span white space (a split by a pattern, then
byte-level BPE) is applied word by word; the result is the same as for the whole
text.  Corpora repeat their words, so most of the work is a numpy look-up.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from wearline.llm.words import BY_SPACE, hash_spans, word_bounds

#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(other)}


class WordTokenizer:
    """Token ids by word.  ``definition`` is the text of a ``tokenizers`` file."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        steps = (json.loads(definition)["pre_tokenizer"] or {}).get("pretokenizers", [])
        if [step["type"] for step in steps] != ["Split", "ByteLevel"] or not steps[0]["invert"] or steps[1]["add_prefix_space"]:
            raise ValueError("the tokenizer must split texts by a pattern into byte-level words")
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        if any(self.pattern.fullmatch(x) for x in ("a b", " a", "a ")):
            raise ValueError("the tokenizer's words may span white space")
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.lowers = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.empty(1 << 20, np.uint32)
        self.ends = np.zeros(REMEMBERED_WORDS + 1, np.int64)

    def word_ids(self, word: str) -> list[int]:
        if any(mark in word for mark in self.special):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        if word.isascii():
            pieces = self.pattern.findall(word.lower() if self.lowers else word)
        else:
            normal = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
            pieces = [piece.encode().decode("latin-1").translate(self.letters) for piece in self.pattern.findall(normal)]
        return [token.id for piece in pieces for token in self.tokenizer.model.tokenize(piece)]

    def _remember(self, hashes: np.ndarray, words: list[bytes]) -> None:
        for key, word in zip(hashes.tolist(), words, strict=True):
            if key in self.place:
                continue
            found, k = self.word_ids(word.decode()), len(self.place)
            end = self.ends[k] + len(found)
            if end > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty(max(len(self.ids), len(found)), np.uint32)])
            self.ids[self.ends[k] : end] = found
            self.ends[k + 1] = end
            self.place[key] = k

    def encode(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text in order, without special tokens."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size > 1 << 20:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[bytes]) -> list[np.ndarray]:
        data = b"\n".join(group)
        starts, ends = word_bounds(data, BY_SPACE)
        if not len(starts):
            return [np.empty(0, np.uint32) for _ in group]
        distinct, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.place) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
            self.ends = np.zeros(max(REMEMBERED_WORDS, len(distinct)) + 1, np.int64)
        self._remember(distinct, [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
        places = np.array([self.place[key] for key in distinct.tolist()])[which]
        begins, lengths = self.ends[places], self.ends[places + 1] - self.ends[places]
        stops = np.cumsum(lengths)
        ids = self.ids[np.arange(stops[-1]) + np.repeat(begins - (stops - lengths), lengths)]
        words = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in group])[:-1])
        return np.split(ids, np.r_[0, stops][words])


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """This worker's tokenizer, with the words it has met in earlier tasks."""
    return WordTokenizer(definition)
