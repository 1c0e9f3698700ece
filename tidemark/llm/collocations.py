"""Collocations: word pairs, triples and quadruples that occur together more than their parts suggest.

Every word starts one window: itself and the next three words of its piece of text, padded at the
end of the piece. Only these longest windows are counted. A phrase is a prefix of the windows that
start where it does, so one ROLLUP over the four word columns sums the counts of all shorter
phrases, down to the number of words in a language.

Windows are counted in tasks that hold all windows with the same first two words. What is seen there
fewer than `least` times can't be part of a result: such a window is cut back to the prefix that
is frequent enough, which leaves every other count as it is and few rows to sum. Rare words are cut
even earlier, by a bit table of fixed size: words are first counted by hashed cell, and a word whose whole
cell was seen too seldom is rare for certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import Words, byte_kinds, cut_words, materialize, mix64, read_table, text_slices

LONGEST = 4
LEAST = 30
TOP = 2000
# An enclosing phrase this often (in hundredths) as frequent as a phrase replaces it.
ENCLOSED = 80
SHARD_BYTES = 32 << 20
COUNTED_BYTES = 8 << 20  # of text whose windows are counted before they travel
TOP_ROWS = 50_000
WORD_CELLS = 1 << 24
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]

_ZSTD = ("zstd", 9)
_KINDS = byte_kinds(gaps=" \t", breaks=".,;:!?\n\x0b\x0c\r")
_BLOCKS = "lang string, shard int, size int, body binary"
_COUNTS = "lang string, " + ", ".join(f"{w} string" for w in WORDS) + ", n bigint"


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, Words, np.ndarray, np.ndarray]]:
    """Per slice and language: the words, which of them begin a piece, and the hash of each distinct word."""
    for rows, texts in text_slices(batch, most=COUNTED_BYTES):
        langs = rows.column("lang").dictionary_encode()
        own = langs.indices.to_numpy(zero_copy_only=False)
        seeds = pd.util.hash_array(np.array(langs.dictionary.to_pylist(), dtype=object), categorize=False) if len(langs) else []
        for i, (lang, seed) in enumerate(zip(langs.dictionary.to_pylist(), seeds)):
            words, fresh = cut_words(texts.take(pa.array(np.flatnonzero(own == i))), _KINDS)
            if len(words.codes):
                distinct = Words(np.arange(len(words.vocabulary)), words.starts, words.vocabulary)
                yield lang, words, fresh, mix64(distinct.hashes() ^ seed)


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words, _, hashes in _by_lang(batch):
            n = np.bincount(words.codes)
            yield pa.RecordBatch.from_arrays([pa.array((hashes % np.uint64(WORD_CELLS)).astype(np.int64)), pa.array(n)], names=["cell", "n"])


def _frequent_cells(texts: DataFrame, least: int) -> np.ndarray:
    """For each cell of the word table, whether its words were seen `least` times in all."""
    counts = texts.mapInArrow(_cell_counts, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    place = F.col("cell") + 1  # bitmaps start at 1
    bits = counts.filter(F.col("n") >= least).groupBy(F.bitmap_bucket_number(place)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place))
    )
    table = np.zeros(WORD_CELLS, bool)
    for bucket, packed in bits.collect():  # one bit for each cell at most
        own = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
        start = (bucket - 1) * len(own)
        table[start : start + len(own)] = own
    return table


def _windows(words: Words, fresh: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """One row of word numbers (from 1) for each place in every window, 0 for padding and from a rare word on."""
    piece = np.cumsum(fresh)
    out = np.zeros((LONGEST, len(piece)), np.int32)
    out[0] = np.where(frequent[words.codes], words.codes + 1, 0)
    for k in range(1, LONGEST):
        out[k, :-k] = np.where((piece[k:] == piece[:-k]) & (out[k - 1, :-k] > 0), out[0, k:], 0)
    return out


def _counted(columns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns in order, and the sum of the counts of each."""
    if not len(counts):
        return columns, counts
    order = np.lexsort(columns[::-1])
    columns, counts = columns[:, order], counts[order]
    new = np.flatnonzero(np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0)))
    return columns[:, new], np.add.reduceat(counts, new)


def _pack(words: list[str], windows: np.ndarray, counts: np.ndarray) -> tuple[int, bytes]:
    """Counted windows over their own word list, as compressed bytes, and the size of these before compression.

    Windows come in order, so the steps of their first column compress better than its values.
    """
    text = " ".join(words).encode()
    steps = np.vstack([np.diff(windows[:1], prepend=0), windows[1:]])
    head = np.array([len(text), len(words), len(counts), counts.max()], np.int64)
    raw = b"".join([
        head.tobytes(), text, steps.astype(np.min_scalar_type(len(words))).tobytes(),
        counts.astype(np.min_scalar_type(head[3])).tobytes(),
    ])
    return len(raw), pa.Codec(*_ZSTD).compress(raw, asbytes=True)


def _unpack(size: int, body: bytes) -> tuple[str, int, np.ndarray, np.ndarray]:
    """What `_pack` has packed: words joined by spaces, their number, windows (first column in steps) and counts."""
    raw = pa.Codec(*_ZSTD).decompress(body, size, asbytes=True)
    length, n_words, n, most = np.frombuffer(raw, np.int64, 4).tolist()
    start, code = 32 + length, np.min_scalar_type(n_words)
    windows = np.frombuffer(raw, code, LONGEST * n, start).reshape(LONGEST, n)
    counts = np.frombuffer(raw, np.min_scalar_type(most), n, start + LONGEST * n * code.itemsize)
    return raw[32:start].decode(), n_words, windows, counts


def _window_blocks(shards: int, frequent: np.ndarray):
    """Windows counted in each slice of texts, dealt out by their first two words."""
    schema = pa.schema([("lang", pa.string()), ("shard", pa.int32()), ("size", pa.int32()), ("body", pa.binary())])
    packed_cells = np.packbits(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, fresh, hashes in _by_lang(batch):
                cell = (hashes % np.uint64(WORD_CELLS)).astype(np.int64)
                windows = _windows(words, fresh, packed_cells[cell >> 3] >> (7 - (cell & 7)) & 1 > 0)
                names = np.array(["", *words.vocabulary.to_pylist()], dtype=object)
                hashes = np.append(np.uint64(0), hashes)
                shard = mix64(hashes[windows[0]] * np.uint64(3) + hashes[windows[1]]) % np.uint64(shards)
                found, counts = _counted(np.vstack([shard.astype(np.int32), windows]), np.ones(len(shard), np.int64))
                cuts = np.flatnonzero(np.diff(found[0], prepend=-1))
                blocks = []
                for start, stop in zip(cuts, [*cuts[1:], len(counts)]):
                    used, local = np.unique(np.append(0, found[1:, start:stop]), return_inverse=True)
                    size, body = _pack(names[used].tolist(), local[1:].reshape(LONGEST, -1), counts[start:stop])
                    blocks.append({"lang": lang, "shard": found[0, start], "size": size, "body": body})
                yield pa.RecordBatch.from_pylist(blocks, schema)

    return run


def _frequent_prefixes(least: int):
    """Window counts of one shard, each window cut back to its longest frequent prefix."""
    schema = pa.schema([("lang", pa.string()), *((w, pa.string()) for w in WORDS), ("n", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        texts, sizes, windows, counts = zip(*map(_unpack, table.column("size").to_pylist(), table.column("body").to_pylist()))
        # Number 0 is the padding, the first word of every list.
        coded = pc.split_pattern(pa.array([" ".join(texts)], pa.large_string()), " ").flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        found, at = np.empty((LONGEST, sum(map(len, counts))), np.int32), 0
        for first, own in zip(np.cumsum([0, *sizes[:-1]]), windows):
            stop = at + own.shape[1]
            found[0, at:stop] = codes[first + np.cumsum(own[0], dtype=np.int64)]
            found[1:, at:stop] = codes[first:][own[1:]]
            at = stop
        found, n = _counted(found, np.concatenate(counts).astype(np.int64))
        new = np.append(True, found[0, 1:] != found[0, :-1])
        for k in range(1, LONGEST):
            new[1:] |= found[k, 1:] != found[k, :-1]
            total = np.add.reduceat(n, np.flatnonzero(new))[np.cumsum(new) - 1]
            found[k:, total < least] = 0
        found, n = _counted(found, n)
        names = [coded.dictionary.take(pa.array(column)).cast(pa.string()) for column in found]
        lang = pa.array([table.column("lang")[0].as_py()] * len(n), pa.string())
        return pa.Table.from_arrays([lang, *names, pa.array(n)], schema=schema)

    return run


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def phrase_counts(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to four words found at least `least` times: lang, words, phrase, f. And words n by lang."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = texts.mapInArrow(_window_blocks(1 + size // SHARD_BYTES, _frequent_cells(texts, least)), _BLOCKS)
    windows = blocks.groupBy("lang", "shard").applyInArrow(_frequent_prefixes(least), _COUNTS)
    depth = F.lit(LONGEST) - F.bit_count(F.grouping_id())
    # Sums over padding are no phrases. This filter runs before the shuffle, as it only reads grouping columns.
    last = F.element_at(F.array(*WORDS), F.greatest("depth", F.lit(1)))
    sums = materialize(
        windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), depth.alias("depth"))
        .filter(F.col("lang").isNotNull() & ((F.col("depth") < 1) | (last != "")))
    )
    words = F.slice(F.array(*WORDS), F.lit(1), F.greatest("depth", F.lit(0)))
    phrases = (
        sums.filter(F.col("depth") > 0).withColumn("words", words)
        .filter(F.col("f") >= least)
        .select("lang", "words", _joined(F.col("words")).alias("phrase"), "f")
    )
    return phrases, sums.filter("depth = 0").select("lang", F.col("f").alias("n"))


def _weakest_cuts(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """The score of every candidate at the cut where its two parts hold together least."""
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    for name, part in (
        ("l", F.slice("words", F.lit(1), F.col("k"))), ("r", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
    ):
        cuts = cuts.withColumn("part", _joined(part)).join(parts, ["lang", "part"]).withColumnRenamed("part_f", name).drop("part")
    score = F.expr("bigint((cast(a as decimal(20, 0)) * 2000000BD) div (cast(l as decimal(20, 0)) + r))").alias("score")
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))


def _largest_around(candidates: DataFrame) -> DataFrame:
    """For each phrase inside a longer candidate, the largest count of such a candidate."""
    longer = candidates.filter(F.size("words") > 2)
    size = F.explode(F.sequence(F.lit(2), F.size("words") - 1))
    start = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1))
    inside = longer.withColumn("size", size).withColumn("start", start)
    return inside.groupBy("lang", _joined(F.slice("words", F.col("start"), F.col("size"))).alias("phrase")).agg(
        F.max("a").alias("around")
    )


def mine_collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The strongest collocations of each language in `docs(lang, text)`.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line breaks, and split at spaces and
    tabs. Candidates have two to four words and occur at least `least` times (a). At each cut into a
    first part (l times) and the rest (r times), 2,000,000 * a / (l + r), rounded down, says how
    seldom either part occurs alone; a candidate's score is its lowest. A candidate inside a longer
    one that occurs at least 80% as often is left out. n counts the words of the language.

    A null lang reads `und`; null, empty and repeated texts count as they are. Columns other than lang and
    text are ignored. Without a candidate, the result is empty.
    """
    phrases, totals = phrase_counts(docs, least)
    phrases = materialize(phrases)
    candidates = phrases.filter(F.size("words") > 1).withColumnRenamed("f", "a")
    scored = (
        _weakest_cuts(candidates, phrases).join(_largest_around(candidates), ["lang", "phrase"], "left")
        .filter(F.coalesce(100 * F.col("around") < ENCLOSED * F.col("a"), F.lit(True)))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = F.pmod(F.xxhash64("phrase"), F.lit(1 + scored.count() // TOP_ROWS))  # no task ranks a whole language
    for keys in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        scored = scored.withColumn("part", parts).withColumn("rank", rank).filter(F.col("rank") <= top)
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of every language in the documents table."""
    return mine_collocations(read_table(spark, root, "documents"))
