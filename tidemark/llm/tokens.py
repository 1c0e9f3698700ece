"""Token ids of many texts from a tokenizer file, each distinct word encoded once per worker.

The tokenizers that suit this drop white space and never join words, so the ids of a text are
those of its words in turn.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemark.llm.batches import split_words

END_ID = 1
MAX_CACHED_WORDS = 250_000


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file, read once on the driver and shipped with the tasks.

    The folder defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class WordEncoder:
    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.letters = _byte_letters()
        self.reset()

    def reset(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.empty(0, np.uint32)
        self.sizes = np.empty(0, np.int64)

    def _letters_only(self, word: str) -> list[int]:
        """Ids of a Latin word without marks or digits, past the tokenizer's normalising steps."""
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _encode(self, words: list[str]) -> list[list[int]]:
        out: list[list[int] | None] = []
        marks = {m: self._letters_only(m) for m in ".,"}
        stems: dict[str, list[int]] = {}
        for word in words:
            stem, mark = (word[:-1], marks[word[-1]]) if word[-1:] in marks else (word, [])
            simple = stem.isalpha() and (stem.isascii() or max(stem) < "Ā")
            if simple and stem not in stems:
                stems[stem] = self._letters_only(stem)
            out.append(stems[stem] + mark if simple else None)
        rest = [i for i, ids in enumerate(out) if ids is None]
        coded = self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)
        for i, encoding in zip(rest, coded):
            out[i] = encoding.ids
        return out

    def encode(self, texts: pa.Array, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with `end_id` after each text, and where each text starts among them."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # the names of special tokens keep their case
            texts = pc.ascii_lower(texts)
        words = split_words(texts)
        if len(self.numbers) > MAX_CACHED_WORDS:
            self.reset()
        known = len(self.numbers)
        vocabulary = words.vocabulary.to_pylist()
        number = np.fromiter(map(self.numbers.__getitem__, vocabulary), np.int64, len(vocabulary))
        new = [vocabulary[i] for i in np.flatnonzero(number >= known)]
        if new:
            coded = self._encode(new)
            self.sizes = np.append(self.sizes, [len(c) for c in coded])
            self.ids = np.concatenate([self.ids, *[np.array(sum(coded[i : i + 64], []), np.uint32)
                                                   for i in range(0, len(coded), 64)]])
        firsts = np.cumsum(self.sizes) - self.sizes
        # One more entry stands for the end of a text.
        at = np.insert(number[words.codes], words.starts[1:], len(self.sizes))
        sizes = np.append(self.sizes, 1)[at]
        source = np.append(firsts, len(self.ids))[at]
        ends = np.cumsum(sizes)
        index = np.repeat(source - (ends - sizes), sizes)
        index += np.arange(len(index))
        ids = np.append(self.ids, np.uint32(end_id))[index]
        stops = ends[words.starts[1:] + np.arange(len(texts))]
        return ids, np.concatenate([[0], stops])


@lru_cache(maxsize=1)
def word_encoder(spec: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks find its words."""
    return WordEncoder(spec)
