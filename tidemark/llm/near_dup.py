"""Near-duplicate documents: b-bit MinHash candidates, confirmed on full shingle sets.

A document is the set of its distinct word shingles, ASCII letters lower-cased. Documents whose
sets have a Jaccard similarity of at least the threshold are linked; a group of near-duplicates
is a connected component of these links.

1. Documents with the same set collapse into one representative.
2. Each representative has 192 minima. Runs of six form 32 band keys, and the two low bits of
   every minimum form a packed signature of six 64-bit words.
3. Representatives that share a band key are compared by their signatures. Equal bits are
   counted, corrected for chance collisions, and compared with a cut-off five standard
   deviations below the threshold. What passes forms candidate families.
4. Inside a family, links are decided on the full sets.

Large buckets and families are split into blocks, so a task holds a bounded number of documents. They are
compared with one member first, and only what is not linked with it meets all blocks. Only links that
join separate groups leave a task. A pair
exactly at the threshold shares no band key with a probability of 6e-5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import materialize, mix64, read_table, split_words, text_slices
from tidemark.llm.graph import connected_components

BANDS = 32
BAND_ROWS = 6
HASHES = BANDS * BAND_ROWS
LOW_BITS = 2
SIGNATURE_WORDS = HASHES * LOW_BITS // 64
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 400_000

_seeds = mix64(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FLIP, _FACTOR = _seeds[:HASHES, None], _seeds[HASHES:, None] | np.uint32(1)
_LOW_PAIR = np.uint64(0x5555555555555555)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text.

    A text with fewer than `size` words has one shingle, its whole word sequence; a text without
    words has none.
    """
    words = split_words(pa.compute.ascii_lower(texts))
    hashes = words.hashes()
    n = len(hashes)
    rolled = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        rolled[: n - k] = rolled[: n - k] * np.uint64(0x9E3779B97F4A7C15) + mix64(hashes[k:] + np.uint64(k))
    rolled = mix64(rolled)
    for start, stop in zip(words.starts[:-1], words.starts[1:]):
        count = stop - start
        if count >= size:
            yield np.unique(rolled[start : stop - size + 1])
        elif count:
            order = np.arange(1, count + 1, dtype=np.uint64)
            yield mix64(np.array([mix64(hashes[start:stop] ^ order).sum() + np.uint64(count)], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a shingle set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(best, ((low[at : at + 2048] ^ _FLIP) * _FACTOR).min(axis=1), out=best)
    return best


def pack_low_bits(best: np.ndarray) -> np.ndarray:
    """The low bits of all minima, in 64-bit words."""
    pairs = (best & np.uint32(3)).astype(np.uint64).reshape(SIGNATURE_WORDS, 32)
    return np.bitwise_or.reduce(pairs << np.arange(0, 64, 2, dtype=np.uint64), axis=1)


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity from packed signatures, corrected for minima that agree by chance."""
    differ = left ^ right
    differ = (differ | (differ >> np.uint64(1))) & _LOW_PAIR
    equal = 1 - np.bitwise_count(differ).sum(axis=-1) / HASHES
    chance = 0.5**LOW_BITS
    return (equal - chance) / (1 - chance)


def estimate_floor(threshold: float) -> float:
    """The lowest estimate that a pair at the threshold can be expected to have."""
    chance = 0.5**LOW_BITS
    equal = chance + (1 - chance) * threshold
    return threshold - 5 * (equal * (1 - equal) / HASHES) ** 0.5 / (1 - chance)


def _sketches(size: int):
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_shingles", pa.int64()),
            ("set_sum", pa.int64()),
            ("set_xor", pa.int64()),
            ("signature", pa.binary()),
            ("bands", pa.list_(pa.int64())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                count, total, mixed, signatures, keys = [], [], [], [], []
                for shingles in shingle_sets(texts, size):
                    count.append(len(shingles))
                    total.append(shingles.sum())
                    mixed.append(np.bitwise_xor.reduce(mix64(shingles)) if len(shingles) else 0)
                    if not len(shingles):
                        signatures.append(None)
                        keys.append(None)
                        continue
                    best = minima(shingles)
                    signatures.append(pack_low_bits(best).tobytes())
                    key = np.arange(BANDS, dtype=np.uint64)
                    for part in best.reshape(BANDS, BAND_ROWS).T:
                        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + part)
                    keys.append(key.view(np.int64))
                columns = [
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array(count, pa.int64()),
                    pa.array(np.array(total, np.uint64).view(np.int64)),
                    pa.array(np.array(mixed, np.uint64).view(np.int64)),
                    pa.array(signatures, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


def _compared(members: DataFrame, keys: list[str], value: str, compare) -> DataFrame:
    """links(a, b) that `compare` finds within each cell of `members`, the one marked `lead` first."""
    item = F.struct((~F.col("lead")).alias("later"), "id", value)
    cells = members.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("members")).select("members")
    return cells.mapInArrow(compare, "a bigint, b bigint")


def _linked(members: DataFrame, sizes: DataFrame, group: str, value: str, compare, prepared=lambda rows: rows) -> DataFrame:
    """links(a, b) that join all similar members of each group of `members(group, blocks, id)`.

    `sizes(group, blocks)` says into how many blocks a group is dealt. `prepared` adds the value to compare, unless
    the members have it. It runs for small and for large groups, so what is costly to add belongs into `members`.
    A group of one block is compared at once. A larger one is dealt into its blocks, and every block also gets the
    group's first member. What is linked with it there is settled: in a group of copies, nearly everything. Only
    the others then meet all blocks, so the work grows with the group, not with its square.
    """
    small = _compared(prepared(members.filter("blocks = 1")).withColumn("lead", F.lit(False)), [group], value, compare)
    if sizes.filter("blocks > 1").isEmpty():
        return small
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    large = materialize(prepared(members.filter("blocks > 1")).withColumn("lead", F.lit(False)).withColumn("block", block))
    leads = large.groupBy(group).agg(F.min_by(F.struct("id", "blocks", value), "id").alias("first")).select(group, "first.*")
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    around = large.unionByName(leads.withColumn("lead", F.lit(True)).withColumn("block", every_block))
    near = materialize(_compared(around, [group, "block"], value, compare))
    # A link found in one group holds in all others, so whatever is linked with a group's first member is settled.
    settled = leads.select(group, F.col("id").alias("b")).join(near, "b").select(group, F.col("a").alias("id"))
    rest = materialize(large.join(settled.unionByName(leads.select(group, "id")).distinct(), [group, "id"], "left_anti"))
    links = materialize(small).unionByName(near).coalesce(small.sparkSession.sparkContext.defaultParallelism)
    if rest.isEmpty():
        return links
    totals = large.groupBy(group).agg(F.count("*").alias("total"))
    parts = materialize(
        rest.groupBy(group).agg(F.count("*").alias("n"), F.max("blocks").alias("most")).join(totals, group)
        .select(group, F.ceil(F.col("most") * F.col("n") / F.col("total")).alias("parts"))
    )
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    met = large.join(parts, group).withColumn("part", every_part).unionByName(
        rest.join(parts, group).withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts")))
        .withColumn("block", every_block)
    )
    return links.unionByName(_compared(met, [group, "block", "part"], value, compare))


class _Groups:
    """Groups of positions that grow as pairs are linked."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, x: int, others: np.ndarray) -> None:
        found = np.unique(np.append(self.label[others], self.label[x]))
        if len(found) > 1:
            self.label[np.isin(self.label, found)] = found[0]

    def links(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One link from each grouped position to the first of its group."""
        away = np.flatnonzero(self.label != np.arange(len(ids)))
        return ids[away], ids[self.label[away]]


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _link_batch(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a = np.concatenate([p[0] for p in pairs]) if pairs else np.empty(0, np.int64)
    b = np.concatenate([p[1] for p in pairs]) if pairs else np.empty(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=_LINKS)


def _similar_by_signature(floor: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("members")
            starts = cells.offsets.to_numpy()
            flat = cells.flatten()
            starts = starts - starts[0]
            ids = flat.field("id").to_numpy(zero_copy_only=False)
            packed = b"".join(flat.field("signature").to_pylist())
            signatures = np.frombuffer(packed, np.uint64).reshape(-1, SIGNATURE_WORDS)
            sizes = np.diff(starts)
            twos = starts[:-1][sizes == 2]
            near = twos[estimated_similarity(signatures[twos], signatures[twos + 1]) >= floor]
            pairs = [(ids[near], ids[near + 1])]
            for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
                own, groups = signatures[start : start + size], _Groups(size)
                for x in range(size):
                    others = np.flatnonzero(groups.label != groups.label[x])
                    if not len(others):
                        break
                    close = others[estimated_similarity(own[x], own[others]) >= floor]
                    if len(close):
                        groups.link(x, close)
                pairs.append(groups.links(ids[start : start + size]))
            yield _link_batch(pairs)

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                sets = pa.array([s.tobytes() for s in shingle_sets(texts, size)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("family"), rows.column("blocks"), rows.column("id"), sets],
                    names=["family", "blocks", "id", "shingles"],
                )

    return run


def link_by_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every two documents whose similarity is at least `percent` hundredths."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(terms, kind="stable")]
    counts = np.bincount(terms)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    groups = _Groups(len(sets))
    for x in range(len(sets)):
        if (groups.label == groups.label[0]).all():
            break
        own = terms[starts[x] : starts[x + 1]]
        length = counts[own]
        skip = np.repeat(firsts[own] - np.cumsum(length) + length, length)
        shared = np.bincount(holders[skip + np.arange(len(skip))], minlength=len(sets))
        groups.link(x, np.flatnonzero(100 * shared >= percent * (sizes[x] + sizes - shared)))
    return groups.links(ids)


def _similar_by_sets(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for members in batch.column("members"):
                ids = np.array([m["id"].as_py() for m in members], np.int64)
                sets = [np.frombuffer(m["shingles"].as_py(), np.uint64) for m in members]
                pairs.append(link_by_sets(ids, sets, percent))
            yield _link_batch(pairs)

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every row of `docs(doc_id, text)`.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept
    (doc_id = component_id). A null or wordless text has no shingles and stays alone. Rows that
    share a doc_id count as one document. A row without doc_id joins a group only if a row with an id
    has the same shingles, and is kept otherwise; to compare such rows in full, give them ids first.
    """
    sketch = materialize(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(
            _sketches(shingle_words),
            "doc_id bigint, n_shingles bigint, set_sum bigint, set_xor bigint, signature binary, bands array<bigint>",
        )
    )
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = sketch.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("id"))
    firsts = materialize(
        sketch.join(classes, same_set).filter("doc_id = id").dropDuplicates(["id", *same_set])
        .select("id", "n_shingles", "signature", "bands")
    )

    keys = firsts.select("id", F.explode("bands").alias("band"))
    shared = materialize(
        keys.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    alike = _linked(
        keys.join(shared, "band"), shared, "band", "signature", _similar_by_signature(estimate_floor(percent / 100)),
        lambda rows: rows.join(firsts.select("id", "signature"), "id"),
    )
    families = materialize(
        connected_components(alike).select(F.col("node").alias("id"), F.col("component").alias("family"))
    )

    sized = families.join(firsts.select("id", "n_shingles"), "id")
    blocks = materialize(
        sized.groupBy("family").agg(
            F.greatest(
                F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
            ).alias("blocks")
        )
    )
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    # Written once: this join moves every text, so small and large families share it.
    sets = materialize(
        texts.join(families.join(blocks, "family"), "id").select("family", "blocks", "id", "text")
        .mapInArrow(_full_sets(shingle_words), "family bigint, blocks bigint, id bigint, shingles binary")
    )
    confirmed = _linked(sets, blocks, "family", "shingles", _similar_by_sets(percent))
    groups = connected_components(confirmed).select(F.col("node").alias("id"), "component")

    named = classes.join(groups, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketch.join(named, same_set, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=2)
