"""Lines that many documents share, dropped everywhere, and a store of them that follows the corpus.

A line's key is the line without white space at its ends, A-Z lower-cased; keys are held as 128-bit
fingerprints. The store keeps for every key the exact number of documents that hold it. Inserting
documents adds to these counts and deleting them subtracts, so a deletion undoes an insertion. Both
tables of the store are split into shards by key:

* `references`: each key and its number of documents;
* `filters`: one cuckoo filter for each shard, of the keys that enough documents hold.

A lookup asks the filters first, which are small and never miss such a key. Only the few keys
that pass are compared with the reference counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import materialize, mix64, read_table, text_slices
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table as read_version
from tidemark.sources.tables import replace_table, table_exists, table_notes

MIN_DOCUMENTS = 10
MIN_CHARS = 1
SHARD_KEYS = 2_000_000
BLANKS = " \t\n\x0b\x0c\r"
FILTERS = "_filters"
SLOTS = 4
MOST_KICKS = 500


class CuckooFilter:
    """A set of 64-bit keys held as 16-bit fingerprints: no key is missed, about one other in 8,000 passes.

    A fingerprint lies in one of two buckets, and either one gives the other, so that keys can be removed.
    """

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """A new filter with the given keys, large enough for half as many again."""
        size = 1 << max(2, int(1.5 * len(keys) / SLOTS)).bit_length()
        while True:
            new = cls(np.zeros((size, SLOTS), np.uint16))
            if new.add(keys):
                return new
            size *= 2

    @classmethod
    def from_bytes(cls, packed: bytes) -> CuckooFilter:
        return cls(np.frombuffer(packed, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def _other(self, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        return bucket ^ (mix64(print_) & np.uint64(len(self.buckets) - 1)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = (keys >> np.uint64(48)) % np.uint64(0xFFFF) + np.uint64(1)
        first = (keys & np.uint64(len(self.buckets) - 1)).astype(np.int64)
        return prints.astype(np.uint16), first, self._other(first, prints)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return ((self.buckets[first] == prints[:, None]) | (self.buckets[second] == prints[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys that are not in the set; False if the filter is too full, which leaves it unfit for use."""
        for print_, first, second in zip(*self._places(keys)):
            bucket = first if (self.buckets[first] == 0).any() else second
            for kick in range(MOST_KICKS):
                free = np.flatnonzero(self.buckets[bucket] == 0)
                slot = free[0] if len(free) else kick % SLOTS
                print_, self.buckets[bucket, slot] = self.buckets[bucket, slot], print_
                if not print_:
                    break
                bucket = self._other(bucket, np.array([print_]))[0]
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that are in the set."""
        for print_, first, second in zip(*self._places(keys)):
            bucket = first if (self.buckets[first] == print_).any() else second
            self.buckets[bucket, np.flatnonzero(self.buckets[bucket] == print_)[0]] = 0


def _fingerprints(texts: pa.Array) -> pa.Array:
    """A 16-byte fingerprint of every string."""
    coded = texts.dictionary_encode()
    values = np.array(coded.dictionary.to_pylist(), dtype=object)
    both = np.empty((len(values), 2), np.uint64)
    for i, seed in enumerate(("line-fingerprint", "its-second-half.")):
        both[:, i] = pd.util.hash_array(values, hash_key=seed, categorize=False) if len(values) else 0
    ends = np.arange(0, 16 * len(values) + 1, 16, dtype=np.int32)
    whole = pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(both)])
    return whole.take(coded.indices)


def _keys_of_lines(min_chars: int):
    schema = pa.schema([("doc_id", pa.int64()), ("print", pa.int64()), ("key", pa.binary()), ("lines", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                split = pc.split_pattern(texts, "\n")
                starts = split.offsets.to_numpy().astype(np.int64)
                starts = starts - starts[0]
                keys = pc.ascii_lower(pc.ascii_trim(split.flatten(), characters=BLANKS))
                doc = np.repeat(np.arange(len(texts)), np.diff(starts))
                number = np.arange(len(keys)) - starts[doc]
                use = np.flatnonzero(pc.utf8_length(keys).to_numpy(zero_copy_only=False) >= min_chars)
                prints = _fingerprints(keys.take(pa.array(use)))
                coded = prints.dictionary_encode()
                code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                order = np.lexsort((number[use], code, doc[use]))  # lines of one document and key together
                doc, code, number = doc[use][order], code[order], number[use][order]
                new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(code, prepend=-1) != 0))
                lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(doc)), pa.int32()), pa.array(number, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc[new])), rows.column("print").take(pa.array(doc[new])),
                     coded.dictionary.take(pa.array(code[new])), lists], schema=schema,
                )

    return run


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, text and the fingerprint of the text, which together name a row."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("print"))


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The distinct line keys of each row of `docs(doc_id, text)`, with the numbers of their lines."""
    return _texts(docs).mapInArrow(_keys_of_lines(min_chars), "doc_id bigint, print bigint, key binary, lines array<int>")


def _first_half(keys: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _updated_filter(changes: pa.Table, old: pa.Table) -> pa.Table:
    """The shard's filter after `changes(key, was, now)`: whether enough documents held, and hold, each key."""
    schema = pa.schema([("shard", pa.int32()), ("filter", pa.binary())])
    keys = _first_half(changes.column("key"))
    was, now = (changes.column(c).to_numpy().astype(bool) for c in ("was", "now"))
    filter_ = CuckooFilter.from_bytes(old.column("filter")[0].as_py()) if len(old) else None
    if filter_:
        filter_.remove(keys[was & ~now])
    if not filter_ or not filter_.add(keys[now & ~was]):
        filter_ = CuckooFilter.holding(keys[now])
    shard = (changes if len(changes) else old).column("shard")[0].as_py()
    return pa.Table.from_pylist([{"shard": shard, "filter": filter_.to_bytes()}], schema)


def _passing(asked: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(asked) or not len(filters):
        return asked.select(["key"]).slice(0, 0)
    found = CuckooFilter.from_bytes(filters.column("filter")[0].as_py()).contains(_first_half(asked.column("key")))
    return asked.select(["key"]).filter(pa.array(found))


class LineStore:
    """Reference counts of line keys in a folder, for any number of insertions and deletions.

    The number of shards is set by the first insertion. Each change publishes both tables together, so a
    failed one leaves the store as it was.
    """

    def __init__(self, spark: SparkSession, path: str, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.path, self.min_documents = spark, path, min_documents

    def _shard(self, shards: int):
        return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")

    def _change(self, keys: DataFrame, sign: int) -> None:
        changed = keys.groupBy("key").agg((sign * F.count("*")).alias("change"))
        if table_exists(self.spark, self.path):
            shards = int(table_notes(self.spark, self.path)["shards"])
            before = read_version(self.spark, self.path)
            filters = read_version(self.spark, self.path, beside=FILTERS)
        else:
            changed = materialize(changed)
            shards = 1 + changed.count() // SHARD_KEYS
            before = self.spark.createDataFrame([], "shard int, key binary, n_docs bigint")
            filters = self.spark.createDataFrame([], "shard int, filter binary")
        both = before.select("key", "n_docs", F.lit(0).cast("bigint").alias("change")).unionByName(
            changed.select("key", F.lit(0).cast("bigint").alias("n_docs"), "change")
        )
        merged = materialize(
            both.groupBy("key").agg(F.sum("n_docs").alias("old"), F.sum(F.col("n_docs") + F.col("change")).alias("n_docs"))
            .select(self._shard(shards), "key", "old", "n_docs")
        )
        enough = merged.select(
            "shard", "key", (F.col("old") >= self.min_documents).alias("was"), (F.col("n_docs") >= self.min_documents).alias("now")
        ).filter("was or now")
        new_filters = enough.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(
            _updated_filter, "shard int, filter binary"
        )
        references = merged.filter("n_docs > 0").select("shard", "key", "n_docs")
        replace_table(references, self.path, beside={FILTERS: new_filters}, notes={"shards": str(shards)})

    def insert(self, keys: DataFrame) -> None:
        """Count the documents of `keys`, as `line_keys` gives them."""
        self._change(keys, 1)

    def delete(self, keys: DataFrame) -> None:
        """Take back an earlier insertion of the same documents."""
        self._change(keys, -1)

    def references(self) -> DataFrame:
        """key and n_docs of every line key that some document holds."""
        return read_version(self.spark, self.path).select("key", "n_docs")

    def repeated(self, keys: DataFrame) -> DataFrame:
        """Those of the distinct keys in `keys(key)` that enough documents of the store hold."""
        shards = int(table_notes(self.spark, self.path)["shards"])
        filters = read_version(self.spark, self.path, beside=FILTERS)
        asked = keys.select("key").distinct().select(self._shard(shards), "key")
        passing = asked.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_passing, "key binary")
        enough = self.references().filter(F.col("n_docs") >= self.min_documents)
        return passing.join(enough.select("key"), "key")


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch):
            n_lines = pc.add(pc.count_substring(texts, "\n"), 1)
            kept = texts.to_pylist()
            dropped = rows.column("dropped")
            for i in np.flatnonzero(dropped.is_valid()):
                lines, out = kept[i].split("\n"), dropped[i].values.to_numpy()
                kept[i] = "\n".join(np.delete(np.array(lines, dtype=object), out))
            n_dropped = pc.fill_null(pc.list_value_length(dropped), 0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(kept, pa.string()), n_lines.cast(pa.int64()), n_dropped.cast(pa.int64())],
                names=["doc_id", "text", "n_lines", "n_dropped"],
            )


def drop_repeated_lines(docs: DataFrame, keys: DataFrame, store: LineStore) -> DataFrame:
    """`docs(doc_id, text)` without the lines whose key enough documents of the store hold.

    `keys` are the line keys of the same rows. Returns doc_id, text, n_lines (before) and n_dropped, one
    row for each input row. A null text reads as an empty one, which is one empty line; lines without a key of
    at least the minimum length always stay. Repeated rows count as documents of their own. Other
    columns are ignored.
    """
    hits = keys.join(store.repeated(keys), "key").groupBy("doc_id", "print").agg(
        F.array_distinct(F.flatten(F.collect_list("lines"))).alias("dropped")
    )
    texts, hits = _texts(docs), hits.select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"), "dropped")
    same = F.coalesce(texts["doc_id"], F.lit(0)) == F.coalesce(hits["_id"], F.lit(0))  # equal texts lose equal lines
    marked = texts.join(hits, same & (texts["print"] == hits["_print"]), "left").select("doc_id", "text", "dropped")
    return marked.mapInArrow(_without_lines, "doc_id bigint, text string, n_lines bigint, n_dropped bigint")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its lines, how many of them 10 documents or more share, and a digest of the rest."""
    docs = read_table(spark, root, "documents")
    keys = materialize(line_keys(docs))
    store = LineStore(spark, fresh_dir(spark, "line-store"))
    store.insert(keys)
    return drop_repeated_lines(docs, keys, store).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
