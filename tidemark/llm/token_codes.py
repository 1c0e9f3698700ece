"""Token files with random access: directly addressable codes.

An id is split into 8-bit levels. Level 0 holds the lowest byte of every id, and each further
level the next byte of those ids that need one. A bitmap per level marks the ids that continue,
and a directory holds the number of marks before every 512th. The position of an id on the next
level is the number of marks before it, so any token, or any run of tokens, is read without
decoding what comes before.

A file is Parquet with one row per segment: the documents it holds, where each starts, and the
levels. Segments lie in ascending order of doc_id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import read_table, text_slices
from tidemark.llm.tokens import tokenizer_file, word_encoder
from tidemark.session import fresh_dir

DIRECTORY_STEP = 512


@dataclass
class Level:
    chunks: np.ndarray
    marks: np.ndarray
    directory: np.ndarray

    def before(self, i: int) -> int:
        """How many of the first i ids continue on the next level."""
        block = i // DIRECTORY_STEP
        head = self.marks[block * DIRECTORY_STEP // 8 : (i + 7) // 8].copy()
        if i % 8 and len(head):
            head[-1] &= (0xFF00 >> (i % 8)) & 0xFF
        return int(self.directory[block]) + int(np.bitwise_count(head).sum())


def encode_levels(ids: np.ndarray) -> list[Level]:
    levels = []
    while len(ids):
        rest = ids >> np.uint32(8)
        more = rest > 0
        seen = np.concatenate([[0], np.cumsum(more)])
        levels.append(
            Level((ids & np.uint32(255)).astype(np.uint8), np.packbits(more), seen[::DIRECTORY_STEP].astype("<u4"))
        )
        ids = rest[more]
    return levels


def read_tokens(levels: list[Level], start: int, stop: int) -> np.ndarray:
    """The ids at positions start to stop, read directly."""
    if start >= stop:
        return np.empty(0, np.uint32)
    level = levels[0]
    ids = level.chunks[start:stop].astype(np.uint32)
    if len(levels) > 1:
        first = start // 8
        more = np.unpackbits(level.marks[first : (stop + 7) // 8])[start - 8 * first : stop - 8 * first].astype(bool)
        begin = level.before(start)
        ids[more] |= read_tokens(levels[1:], begin, begin + int(more.sum())) << np.uint32(8)
    return ids


_SEGMENT = (
    "part int, first bigint, tokens bigint, doc_ids array<bigint>, starts array<bigint>, "
    "levels array<struct<chunks: binary, marks: binary, directory: binary>>"
)


def write_tokens(docs: DataFrame, spec: str, path: str) -> None:
    """Write the ids of every document, each with an end id, under `path` in order of doc_id.

    A null text has the end id alone. Rows without doc_id come first; rows that share one keep
    the order of the input.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = word_encoder(spec), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, texts in text_slices(batch):
                ids, starts = encoder.encode(texts)
                levels = [
                    {"chunks": v.chunks.tobytes(), "marks": v.marks.tobytes(), "directory": v.directory.tobytes()}
                    for v in encode_levels(ids)
                ]
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "part": part,
                            "first": written,
                            "tokens": len(ids),
                            "doc_ids": rows.column("doc_id").to_pylist(),
                            "starts": starts,
                            "levels": levels,
                        }
                    ],
                    schema=_segment_schema(),
                )
                written += len(ids)

    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    )
    ordered.select("doc_id", "text").mapInArrow(run, _SEGMENT).write.parquet(path)


def _segment_schema() -> pa.Schema:
    level = pa.struct([("chunks", pa.binary()), ("marks", pa.binary()), ("directory", pa.binary())])
    return pa.schema(
        [
            ("part", pa.int32()),
            ("first", pa.int64()),
            ("tokens", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("starts", pa.list_(pa.int64())),
            ("levels", pa.list_(level)),
        ]
    )


def segment_levels(stored: list[dict]) -> list[Level]:
    return [
        Level(
            np.frombuffer(v["chunks"], np.uint8), np.frombuffer(v["marks"], np.uint8), np.frombuffer(v["directory"], "<u4")
        )
        for v in stored
    ]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 from token files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                levels, starts = segment_levels(segment["levels"]), segment["starts"]
                sums = [
                    zlib.crc32(read_tokens(levels, a, b).astype("<u4").tobytes()) for a, b in zip(starts, starts[1:])
                ]
                begin = np.array(starts, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([segment["part"]] * len(sums), pa.int32()),
                        pa.array(segment["doc_ids"], pa.int64()),
                        pa.array(begin[:-1] + segment["first"]),
                        pa.array(np.diff(begin)),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = spark.read.schema(_SEGMENT).parquet(path)
    # One row per file: as many as the write had tasks.
    sizes = files.groupBy("part").agg(F.sum("tokens").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    read = files.mapInArrow(run, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files in the shared scratch folder and read them back."""
    path = fresh_dir(spark, "token-ids")
    write_tokens(read_table(spark, root, "documents"), tokenizer_file(), path)
    return read_documents(spark, path)
