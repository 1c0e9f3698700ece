"""Quality rules: how far a document's letters and common words lie from its language's norm.

Each document gives two histograms: characters by class, and words (each common function word of its
language, and all others together). They are compared with the usual shares in that language, which are
given beforehand, so that a corpus full of junk can't become its own norm. A document fails when the
Jensen-Shannon distance of a histogram from its reference exceeds a limit; histograms with too few
counts are not judged. Plain rules on length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import mix64, read_table, split_words, text_slices

CHARACTER_CLASSES = ["lower", "upper", "digit", "space", "sentence mark", "other mark", "beyond ASCII"]


class Reference(NamedTuple):
    """The usual shares in a language, in thousandths: of each character class, and of common words."""

    characters: list[float]
    words: dict[str, float]


# Rounded shares in general prose.
REFERENCES = {
    "en": Reference(
        [785, 25, 5, 160, 22, 2, 1],
        {
            "the": 65, "of": 34, "and": 28, "to": 26, "a": 22, "in": 21, "that": 10, "is": 10, "was": 9, "for": 9,
            "it": 9, "with": 7, "as": 7, "on": 7, "be": 6, "at": 5, "by": 5, "this": 5, "not": 5, "are": 5,
            "from": 4, "but": 4, "or": 4, "have": 4,
        },
    ),
    "fr": Reference(
        [755, 25, 5, 160, 24, 1, 30],
        {
            "de": 55, "la": 32, "le": 27, "et": 24, "les": 20, "des": 18, "en": 16, "du": 14, "un": 13, "une": 11,
            "que": 10, "est": 10, "dans": 10, "pour": 9, "qui": 9, "par": 8, "au": 8, "sur": 7, "il": 7, "ne": 6,
            "se": 6, "pas": 5, "avec": 5, "plus": 5,
        },
    ),
    "de": Reference(
        [765, 50, 5, 140, 23, 1, 16],
        {
            "der": 36, "die": 35, "und": 26, "in": 18, "den": 13, "von": 11, "das": 11, "zu": 10, "mit": 9, "ist": 9,
            "im": 9, "des": 8, "auf": 8, "ein": 8, "sich": 7, "für": 7, "nicht": 7, "dem": 7, "eine": 7, "es": 6,
            "als": 6, "auch": 5, "an": 5, "er": 5,
        },
    ),
    "es": Reference(
        [765, 25, 5, 160, 22, 1, 22],
        {
            "de": 62, "la": 38, "el": 33, "que": 30, "en": 26, "y": 25, "a": 20, "los": 17, "del": 14, "se": 13,
            "las": 11, "un": 11, "por": 9, "con": 9, "no": 9, "una": 8, "su": 7, "para": 7, "es": 7, "al": 6,
            "lo": 6, "como": 5, "más": 4, "o": 4,
        },
    ),
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_LETTERS_JUDGED = 400
MAX_LETTER_DISTANCE = 0.25
MIN_WORDS_JUDGED = 100
MAX_WORD_DISTANCE = 0.32


def _byte_classes() -> np.ndarray:
    """Row b: the class of a character whose UTF-8 form begins with byte b; all zero for later bytes."""
    table = np.zeros((256, len(CHARACTER_CLASSES)), np.int64)
    for b in range(256):
        c = chr(b)
        if b < 128:
            kind = (
                0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 if c.isspace()
                else 4 if c in ".,;:!?'\"()-" else 5
            )
            table[b, kind] = 1
        elif b >= 0xC0:
            table[b, 6] = 1
    return table


_CLASSES = _byte_classes()
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_WHITE = np.array([9, 10, 11, 12, 13, 32])


def repeated_words(hashes: np.ndarray) -> int:
    """The words that lie in a three-word window found twice or more."""
    if len(hashes) < 4:
        return 0
    windows = mix64(mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = order[np.append(same, False) | np.append(False, same)]
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[twice + k] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """The lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def distance(counts: np.ndarray, shares: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) of two histograms, neither of them empty."""
    p, q = counts / counts.sum(), shares / shares.sum()
    middle = (p + q) / 2
    parts = [x[x > 0] * np.log2(x[x > 0] / middle[x > 0]) for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(part.sum() for part in parts) / 2)))


_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_DISTANCES = ["letter_distance", "word_distance"]


class _Norms:
    """References as vectors over one vocabulary, which holds the common words of all languages."""

    def __init__(self, references: dict[str, Reference]):
        self.place: dict[str, int] = {}
        self.norms = {}
        for lang, (characters, words) in references.items():
            own = np.array([self.place.setdefault(w, len(self.place)) for w in words], np.int64)
            shares = np.array([*words.values(), 1000 - sum(words.values())], float)
            self.norms[lang] = np.array(characters, float), own, shares

    def distances(self, lang: str | None, characters: np.ndarray, words: np.ndarray) -> tuple[float | None, float | None]:
        """Of a text's characters and words from its language; without one, from the nearest language."""
        if not words.sum() or (lang is not None and lang not in self.norms):
            return None, None
        found = []
        for usual, own, shares in self.norms.values() if lang is None else [self.norms[lang]]:
            counts = np.append(words[own], words.sum() - words[own].sum())
            found.append((distance(characters, usual), distance(counts, shares)))
        return min(found, key=lambda d: d[1], default=(None, None))


def quality_rules(docs: DataFrame, references: dict[str, Reference] = REFERENCES) -> DataFrame:
    """Measures and verdict for every row of `docs(doc_id, lang, text)`.

    A null text counts as empty and fails. A document without a language is compared with the nearest
    reference; one in a language without a reference is judged by length and repetition alone.
    Returns the measures, base_failed (too short or too repetitive), kept, and letter_distance and
    word_distance (null where there are no words or no reference).
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norms = _Norms(references)
        for batch in batches:
            for rows, texts in text_slices(batch):
                words = split_words(texts)
                hashes = words.hashes()
                bare = pc.ascii_trim(pc.utf8_lower(words.vocabulary), ".,;:!?'\"()-")
                common = np.array([norms.place.get(w, -1) for w in bare.to_pylist()], np.int64)[words.codes]
                langs = rows.column("lang").to_pylist()
                out: list[tuple] = []
                for text, lang, start, stop in zip(texts.to_pylist(), langs, words.starts[:-1], words.starts[1:]):
                    seen = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
                    found = np.bincount(common[start:stop] + 1, minlength=len(norms.place) + 1)
                    out.append((
                        stop - start,
                        len(text) - seen[_WHITE].sum(),
                        seen[_SYMBOLS].sum(),
                        repeated_lines(text),
                        repeated_words(hashes[start:stop]),
                        len(text),
                        *norms.distances(lang, seen @ _CLASSES, np.roll(found, -1)),
                    ))
                kinds = [pa.int64()] * (len(_MEASURES) + 1) + [pa.float64()] * len(_DISTANCES)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *[pa.array(c, kind) for c, kind in zip(zip(*out), kinds)]],
                    names=["doc_id", *_MEASURES, "n_letters", *_DISTANCES],
                )

    measured = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        F.col("text").cast("string").alias("text"),
    ).mapInArrow(
        measure,
        "doc_id bigint, " + ", ".join(f"{m} bigint" for m in [*_MEASURES, "n_letters"])
        + ", letter_distance double, word_distance double",
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    odd_letters = (F.col("n_letters") >= MIN_LETTERS_JUDGED) & (F.col("letter_distance") > MAX_LETTER_DISTANCE)
    odd_words = (F.col("n_words") >= MIN_WORDS_JUDGED) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    fails = base_failed | F.coalesce(odd_letters, F.lit(False)) | F.coalesce(odd_words, F.lit(False))
    return measured.select("doc_id", *_MEASURES, base_failed.alias("base_failed"), (~fails).alias("kept"), *_DISTANCES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules over all documents."""
    return quality_rules(read_table(spark, root, "documents"))
