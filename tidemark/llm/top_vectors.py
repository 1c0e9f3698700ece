"""Exact top-k search by inner product, a block of candidates at a time.

Vectors become integers, floor(64 x) in every dimension. Candidates lie in blocks of consecutive
ids, each with its matrix (the forward index) and the largest and smallest value of every
dimension. For a query, the products with these extremes sum to a bound on every score in the
block. Blocks are scored in order of their bounds until the bound falls below the k-th best score.

Batches of queries meet regions of 16 blocks, one pair per task, so a task's memory is bounded.
The best of each region are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import materialize, read_table

SCALE = 64
BLOCK = 512
REGION_BLOCKS = 16


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive rows: their ids, and their integers as one matrix padded with zeros."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            vectors = part.column("vector")
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            matrix = np.zeros((len(sizes), max(1, sizes.max())))
            matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part.column("vec_id").to_numpy().tobytes()], pa.binary()),
                    pa.array([matrix.tobytes()], pa.binary()),
                ],
                names=["ids", "matrix"],
            )


def _unpack(table: pa.Table, width: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    ids = [np.frombuffer(b, np.int64) for b in table.column("ids").to_pylist()]
    flat = [np.frombuffer(b, np.float64) for b in table.column("matrix").to_pylist()]
    matrices = [m.reshape(len(i), -1) for i, m in zip(ids, flat)]
    return ids, [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in matrices]


def best_in_blocks(
    query_ids: np.ndarray, queries: np.ndarray, ids: list[np.ndarray], blocks: list[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, candidate id, score) of the k best candidates of every query, ties to smaller ids."""
    high, low = np.array([b.max(axis=0) for b in blocks]), np.array([b.min(axis=0) for b in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    kth = np.full(len(queries), -np.inf)
    found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for turn in range(len(blocks)):
        block = order[:, turn]
        active = bounds[np.arange(len(queries)), block] >= kth
        if not active.any():
            break
        parts = [found]
        for b in np.unique(block[active]):
            rows = np.flatnonzero(active & (block == b))
            scores = queries[rows] @ blocks[b].T
            scores[query_ids[rows][:, None] == ids[b]] = -np.inf
            floor = kth[rows]
            if scores.shape[1] > k:
                floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
            row, column = np.nonzero((scores >= floor[:, None]) & np.isfinite(scores))
            parts.append((rows[row], ids[b][column], scores[row, column]))
        query, candidate, score = (np.concatenate(c) for c in zip(*parts))
        by = np.lexsort((candidate, -score, query))
        query, candidate, score = query[by], candidate[by], score[by]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < k
        found = query[keep], candidate[keep], score[keep]
        full = place == k - 1
        kth[query[full]] = score[full]
    return found


def top_vectors(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The k candidates with the highest inner product for each query in `vectors(vec_id, embedding)`.

    `is_query` is a condition on vec_id. Every row is a candidate, except for queries with its own
    vec_id. Rows without an id, and vectors that are null or hold null or non-finite components,
    take no part. Shorter vectors count as padded with zeros. Scores are exact below 2^53.
    Returns query_id, rank (from 1), vec_id and score.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & x.isNotNull() & sound).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), x.alias("vector")
    )
    packed = "ids binary, matrix binary"
    blocks = materialize(
        rows.repartitionByRange("vec_id").sortWithinPartitions("vec_id").mapInArrow(_pack, packed)
        .withColumn("block", F.monotonically_increasing_id())
    )
    batches = materialize(
        rows.filter(is_query).distinct().repartitionByRange("vec_id").sortWithinPartitions("vec_id")
        .mapInArrow(_pack, packed).withColumn("batch", F.monotonically_increasing_id())
    )
    regions = -(-max(1, blocks.count()) // REGION_BLOCKS)
    groups = -(-max(1, batches.count()) // 2)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    def one_of(key: str, n: int):
        return F.pmod(F.xxhash64(key), F.lit(n).cast("bigint"))

    def search(cell: pa.Table) -> pa.Table:
        asked = cell.filter(pa.compute.field("query"))
        offered = cell.filter(~pa.compute.field("query"))
        names = ["query_id", "vec_id", "score"]
        kinds = [pa.int64(), pa.int64(), pa.int64()]
        if not len(asked) or not len(offered):
            return pa.table([pa.array([], t) for t in kinds], names=names)
        width = max(
            len(m) // len(i) for i, m in zip(cell.column("ids").to_pylist(), cell.column("matrix").to_pylist())
        )
        query_ids, queries = (np.concatenate(c) for c in _unpack(asked, width))
        query, candidate, score = best_in_blocks(query_ids, queries, *_unpack(offered, width), k)
        return pa.table([query_ids[query], candidate, score.astype(np.int64)], names=names)

    cells = blocks.select(
        F.lit(False).alias("query"), "ids", "matrix", one_of("block", regions).alias("region"), every(groups).alias("group")
    ).unionByName(
        batches.select(
            F.lit(True).alias("query"), "ids", "matrix", every(regions).alias("region"), one_of("batch", groups).alias("group")
        )
    )
    found = cells.groupBy("region", "group").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    return top_vectors(read_table(spark, root, "embeddings"), "vec_id % 20 = 0")
