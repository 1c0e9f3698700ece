"""Best-fit packing of tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut; every piece then goes into the open sequence with the
smallest gap that still holds it, longest pieces first. Pieces of one length are alike, and so
are sequences with one gap, so each round matches a whole class of pieces with the next larger
class of gaps, ranks decide which piece gets which gap, and the gaps shrink. There are at most
as many classes as a sequence has tokens, however many documents there are.

Pieces are dealt by hash into shards of about a million. Each shard matches its own classes in
one task; a shard wastes a sequence or two.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import materialize, read_table, text_slices
from tidemark.llm.tokens import tokenizer_file, word_encoder

SEQUENCE_TOKENS = 4096
SHARD_PIECES = 1_000_000
LANES = 16


def token_pieces(docs: DataFrame, spec: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Each document's ids, an end id last, cut after every `capacity` tokens.

    Returns doc_id, piece, start, length, ids_crc32 and, if asked for, ids (little-endian
    unsigned 32-bit integers). A null text is a document of the end id alone.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec)
        for batch in batches:
            for rows, texts in text_slices(batch):
                ids, starts = encoder.encode(texts)
                data = memoryview(ids.astype("<u4").tobytes())
                sizes = np.diff(starts)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                first = starts[row] + start
                blobs = [data[4 * a : 4 * (a + n)] for a, n in zip(first, length)]
                columns = [
                    rows.column("doc_id").take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start),
                    pa.array(length),
                    pa.array([zlib.crc32(b) for b in blobs], pa.int64()),
                ] + [pa.array([bytes(b) for b in blobs], pa.binary())] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names=names)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return texts.mapInArrow(run, schema + ", ids binary" * with_ids)


def match_classes(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """Place all pieces, given how many there are of each length.

    For each length, returns runs in rank order: (rank after the run, first sequence, pieces per
    sequence, offset of the first piece there). Consecutive ranks fill one sequence after another.
    """
    opened = 0
    gaps: list[int] = []  # sorted sizes of open gaps
    holders: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, how many)

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in holders:
                insort(gaps, gap)
                holders[gap] = []
            holders[gap].append((first, many))

    placed = {}
    for length in sorted(counts, reverse=True):
        left, done, runs = counts[length], 0, []
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, many = holders[gap].pop()
                if not holders[gap]:
                    del holders[gap], gaps[at]
            else:
                gap, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = min(gap // length, left)
            used = min(many, left // each)
            done += used * each
            left -= used * each
            runs.append((done, first, each, capacity - gap))
            leave(gap - each * length, first, used)
            leave(gap, first + used, many - used)
        placed[length] = runs
    return placed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to `pieces(doc_id, piece, length, ...)`; other columns stay."""
    pieces = materialize(pieces)
    shards = -(-max(1, pieces.count()) // SHARD_PIECES)
    whole = F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("_row")
    key = F.xxhash64("doc_id", "piece", "ids_crc32").alias("_deal")
    dealt = pieces.select(whole, key, "doc_id", "piece", "length").withColumns(
        {"_shard": F.pmod("_deal", F.lit(shards)), "_lane": F.pmod(F.shiftright("_deal", 32), F.lit(LANES))}
    )
    classes = ["_shard", "length", "_lane"]

    def place(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["length", "_lane"])
        placed = match_classes(own.groupby("length")["n"].sum().to_dict(), capacity)
        before = own.groupby("length")["n"].cumsum() - own["n"]
        runs = []
        for length, skip, n in zip(own["length"], before, own["n"]):
            begin, kept = 0, []
            for end, first, each, offset in placed[length]:
                if end > skip and begin < skip + n:
                    kept.append({"begin": begin - skip, "end": end - skip, "first": first, "each": each, "at": offset})
                begin = end
            runs.append(kept)
        return own[classes].assign(runs=runs)

    plan = (
        dealt.groupBy(*classes).agg(F.count("*").alias("n")).groupBy("_shard")
        .applyInPandas(
            place,
            "_shard bigint, length bigint, _lane bigint, "
            "runs array<struct<begin: bigint, end: bigint, first: bigint, each: bigint, at: bigint>>",
        )
    )
    ranks = Window.partitionBy(*classes).orderBy("_deal", "doc_id", "piece")
    rank = F.row_number().over(ranks).cast("bigint") - 1
    run = F.filter("runs", lambda r: F.col("_rank") < r["end"])[0]
    nth = F.col("_rank") - F.col("_run.begin")
    return (
        dealt.withColumn("_rank", rank).join(plan, classes).withColumn("_run", run)
        .withColumn("sequence_id", F.col("_shard") * (1 << 40) + F.col("_run.first") + F.expr("(_rank - _run.begin) div _run.each"))
        .withColumn("offset", F.col("_run.at") + nth % F.col("_run.each") * F.col("length"))
        .select("_row.*", "sequence_id", "offset")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return pack(token_pieces(read_table(spark, root, "documents"), tokenizer_file()))
