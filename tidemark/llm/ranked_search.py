"""Ranked lexical search: the best documents for each item of a query table, by BM25 in whole numbers.

The inverted index is split by document block (what one task read) and by term owner. Owners take
terms by weight, the rarest first. For every block, each item sends a bundle from one owner to the next:
its terms, and the documents of the block that scored so far. An owner adds what its terms
contribute and drops documents that can't reach the block's best any more, whatever the later owners
add. After the last owner each bundle holds at most `top` documents, and the best of all blocks win.

The index holds only terms that the items may ask for, told by a bit table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import Words, byte_kinds, cut_words, materialize, read_table, text_slices
from tidemark.session import fresh_dir

TOP = 10
OWNERS = 4
TERM_CELLS = 1 << 20
BATCH_ITEMS = 512
# More than one occurrence of a term can contribute for each unit of its weight.
MOST = 1_000_000

_KINDS = byte_kinds(gaps="".join(chr(b) for b in range(128) if not chr(b).isalnum()))
_POSTINGS = (
    "block int, term string, rows array<int>, doc_ids array<bigint>, counts array<int>, lengths array<int>, "
    "n_docs bigint, n_terms bigint"
)
_BUNDLES = (
    "block int, batch int, item_id bigint, terms array<struct<owner:int,term:string,weight:bigint>>, "
    "rows array<int>, doc_ids array<bigint>, scores array<bigint>"
)
_TERMS = pa.list_(pa.struct([("owner", pa.int32()), ("term", pa.string()), ("weight", pa.int64())]))


def _cells(terms: Words) -> np.ndarray:
    """The cell of every distinct term in the table of wanted terms."""
    own = Words(np.arange(len(terms.vocabulary)), terms.starts, terms.vocabulary)
    return (own.hashes() % np.uint64(TERM_CELLS)).astype(np.int64)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch):
            terms, _ = cut_words(texts, _KINDS)
            item = np.repeat(np.arange(len(texts)), np.diff(terms.starts))
            yield pa.RecordBatch.from_arrays(
                [rows.column("item_id").take(pa.array(item)), terms.vocabulary.cast(pa.string()).take(pa.array(terms.codes)),
                 pa.array(_cells(terms)[terms.codes])], names=["item_id", "term", "cell"],
            )


def _inverted(wanted: np.ndarray):
    """Posting lists of the wanted terms in each slice of documents, and a row with the slice's totals."""
    schema = pa.schema(
        [("block", pa.int32()), ("term", pa.string()), ("rows", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())),
         ("counts", pa.list_(pa.int32())), ("lengths", pa.list_(pa.int32())), ("n_docs", pa.int64()), ("n_terms", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, passed = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, texts in text_slices(batch):
                terms, _ = cut_words(texts, _KINDS)
                lengths = np.diff(terms.starts)
                owner = np.repeat(np.arange(len(texts)), lengths)
                asked = wanted[_cells(terms)][terms.codes]
                key, counts = np.unique(terms.codes[asked].astype(np.int64) * len(texts) + owner[asked], return_counts=True)
                term, doc = np.divmod(key, max(1, len(texts)))
                cuts = np.flatnonzero(np.diff(term, prepend=-1))
                ids = rows.column("doc_id").cast(pa.int64())
                lists = pa.array(np.append(cuts, len(term)), pa.int32())
                columns = [doc + passed, ids.take(pa.array(doc)), counts, lengths[doc]]
                kinds = [schema.field(i).type.value_type for i in range(2, 6)]
                columns = [pa.ListArray.from_arrays(lists, pa.array(c).cast(t)) for c, t in zip(columns, kinds)]
                none = pa.nulls(len(cuts), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cuts), block, np.int32)),
                     terms.vocabulary.cast(pa.string()).take(pa.array(term[cuts])), *columns, none, none], schema=schema,
                )
                yield pa.RecordBatch.from_pylist(
                    [{"block": block, "n_docs": int((lengths > 0).sum()), "n_terms": int(lengths.sum())}], schema
                )
                passed += len(texts)

    return run


def _contributions(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to a document for each unit of its weight."""
    counts, lengths = counts.astype(np.int64), lengths.astype(np.int64)
    spread = 25 + 75 * lengths * n_docs // max(1, n_terms)
    return 1_000_000_000 * counts // (1000 * counts + 8 * spread)


def _owner_stage(owner: int, top: int, n_docs: int, n_terms: int):
    """Add what the terms of one owner contribute to the bundles of a block."""
    last = owner == OWNERS - 1

    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        lists: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def flat(table: pa.Table, name: str) -> np.ndarray:
            return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)

        rows, ids = flat(postings, "rows"), flat(postings, "doc_ids")
        parts = _contributions(flat(postings, "counts"), flat(postings, "lengths"), n_docs, n_terms)
        ends = np.cumsum(pc.list_value_length(postings.column("rows")).to_numpy()) if len(postings) else []
        for term, start, stop in zip(postings.column("term").to_pylist(), [0, *ends], ends):
            lists.setdefault(term, []).append((rows[start:stop], parts[start:stop]))
        held, held_ids = flat(bundles, "rows"), flat(bundles, "doc_ids")
        n_rows = 1 + max(rows.max(initial=-1), held.max(initial=-1))
        doc_ids = np.zeros(n_rows, np.int64)
        doc_ids[rows], doc_ids[held] = ids, held_ids
        out_rows, out_ids, out_scores = [], [], []
        for bundle in bundles.select(["terms", "rows", "scores"]).to_batches():
            terms, before, sums = (bundle.column(i) for i in range(3))
            for i in range(len(bundle)):
                total = np.zeros(n_rows, np.int64)
                total[before[i].values.to_numpy()] = sums[i].values.to_numpy()
                rest = 0
                for term in terms[i].as_py():
                    if term["owner"] > owner:
                        rest += MOST * term["weight"]
                    elif term["owner"] == owner:
                        for docs, part in lists.get(term["term"], ()):
                            total[docs] += term["weight"] * part
                found = np.flatnonzero(total)
                if len(found) > top:
                    least = np.partition(total[found], -top)[-top]
                    found = found[total[found] + rest >= least]
                if last:
                    found = found[np.lexsort((doc_ids[found], -total[found]))[:top]]
                out_rows.append(found)
                out_ids.append(doc_ids[found])
                out_scores.append(total[found])
        lists_of = [
            pa.array(out, pa.list_(kind)) for out, kind in ((out_rows, pa.int32()), (out_ids, pa.int64()), (out_scores, pa.int64()))
        ]
        return pa.Table.from_arrays(
            [*(bundles.column(c) for c in ("block", "batch", "item_id")), bundles.column("terms").cast(_TERMS), *lists_of],
            names=["block", "batch", "item_id", "terms", "rows", "doc_ids", "scores"],
        )

    return run


def build_index(docs: DataFrame, item_terms: DataFrame) -> DataFrame:
    """Posting lists of `docs(doc_id, text)` for the terms in `item_terms(cell)`, written to shared storage."""
    wanted = np.zeros(TERM_CELLS, bool)
    wanted[[r.cell for r in item_terms.select("cell").distinct().collect()]] = True  # at most TERM_CELLS numbers
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = fresh_dir(docs.sparkSession, "term-index")
    texts.filter("doc_id is not null").mapInArrow(_inverted(wanted), _POSTINGS).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` best documents of `docs(doc_id, text)` for every item of `items(item_id, text)`.

    Terms are runs of letters, digits and characters outside ASCII, A-Z lower-cased. A term weighs
    w = floor(1000 * ln((2N + 2) / (2df + 1))) for N documents with a term and df with this one. A document of n
    terms holding it tf times gets w * (1e9 tf div (1000 tf + 8m)), where m = 25 + (75 n N div L) and L
    counts all terms. Equal scores rank by doc_id; scores of 0 are left out.

    Returns item_id, rank, doc_id and score. Null and empty texts have no terms, so such items find nothing. Item
    rows that share an item_id form one query. Document rows that share a doc_id are ranked one by
    one; those without a doc_id are left out. Other columns are ignored.
    """
    asked = materialize(
        items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_item_terms, "item_id bigint, term string, cell bigint")
    )
    index = build_index(docs, asked)
    n_docs, n_terms, blocks = index.agg(F.sum("n_docs"), F.sum("n_terms"), F.max("block") + 1).first()
    n_docs, n_terms, blocks = n_docs or 0, n_terms or 0, blocks or 1

    counts = asked.groupBy("item_id", "term").agg(F.count("*").alias("n"))
    found = index.filter("term is not null").groupBy("term").agg(F.sum(F.size("rows")).alias("df"))
    whole = F.lit(2 * n_docs + 2).cast("double")
    weight = F.floor(1000 * F.log(whole / (2 * F.col("df") + 1)))
    owner = F.least(F.floor(OWNERS * (1 - F.col("weight") / (1000 * F.log(whole)))), F.lit(OWNERS - 1)).cast("int")
    terms = found.withColumn("weight", weight).filter("weight > 0").withColumn("owner", owner).drop("df")
    terms = materialize(terms.join(counts.select("term").distinct(), "term"))

    one = F.struct("owner", "term", (F.col("weight") * F.col("n")).alias("weight"))
    queries = counts.join(terms, "term").groupBy("item_id").agg(F.collect_list(one).alias("terms"))
    batches = 1 + queries.count() // BATCH_ITEMS
    none = F.array().cast("array<bigint>")
    bundles = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("item_id"), F.lit(batches)).cast("int").alias("batch"), "item_id", "terms",
        none.cast("array<int>").alias("rows"), none.alias("doc_ids"), none.alias("scores"),
    )
    postings = index.join(terms.select("term", "owner"), "term").withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    for owner in range(OWNERS):
        own = postings.filter(F.col("owner") == owner).select("block", "batch", "term", "rows", "doc_ids", "counts", "lengths")
        bundles = (
            bundles.groupBy("block", "batch").cogroup(own.groupBy("block", "batch"))
            .applyInArrow(_owner_stage(owner, top, n_docs, n_terms), _BUNDLES)
        )
    best = bundles.select("item_id", F.explode(F.arrays_zip("doc_ids", "scores")).alias("d")).select("item_id", "d.*")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("scores"), "doc_ids"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "item_id", "rank", F.col("doc_ids").alias("doc_id"), F.col("scores").alias("score")
    )


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
