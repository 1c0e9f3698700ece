"""Vectorised access to texts inside a task, and small helpers that every operator shares.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_root

SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Compute once into the shared checkpoint folder, so that later steps reread it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_slices(
    batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Consecutive parts of a batch with at most `most` bytes of text (one row at least).

    Yields each part with its texts; a null text becomes the empty text.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
    column_texts = batch.column(column).cast(pa.large_string())  # before slicing: a cast slice confuses later functions
    at = 0
    while at < len(ends):
        limit = (ends[at - 1] if at else 0) + most
        stop = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(at, stop - at), pc.fill_null(column_texts.slice(at, stop - at), "")
        at = stop
    pa.default_memory_pool().release_unused()  # workers live on, and share the executor's memory


@dataclass
class Words:
    """The words of several texts: `codes[starts[i]:starts[i + 1]]` index `vocabulary` for text i."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, in text order; equal words hash alike in every process."""
        if not len(self.vocabulary):
            return np.empty(0, np.uint64)
        values = np.array(self.vocabulary.to_pylist(), dtype=object)
        return pd.util.hash_array(values, categorize=False)[self.codes]


def split_words(texts: pa.Array) -> Words:
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if blank >= 0:  # white space at either end of a text leaves an empty string
        keep = codes != blank
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep]
    return Words(codes, starts, coded.dictionary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


GAP, LETTER, BREAK = 0, 1, 2
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def byte_kinds(gaps: str, breaks: str = "") -> np.ndarray:
    """The kind of every byte: in a gap between words, a break between pieces of text, or part of a word.

    Bytes of characters outside ASCII belong to words.
    """
    kinds = np.full(256, LETTER, np.uint8)
    kinds[[ord(c) for c in gaps]] = GAP
    kinds[[ord(c) for c in breaks]] = BREAK
    return kinds


def cut_words(texts: pa.Array, kinds: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of `texts` with A-Z lower-cased, by `byte_kinds`, and which of them begin a piece."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = kinds[data]
    inside = kind == LETTER
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    at = np.flatnonzero(first)
    ends = np.append(np.cumsum(inside)[at] - 1, np.count_nonzero(inside)).astype(np.int64)
    letters = _LOWER[data[inside]]
    coded = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
    starts = np.searchsorted(at, offsets)
    passed = np.cumsum(kind == BREAK)[at]
    fresh = np.diff(passed, prepend=-1) > 0
    fresh[starts[:-1][starts[:-1] < len(at)]] = True
    return Words(coded.indices.to_numpy(zero_copy_only=False), starts, coded.dictionary), fresh
