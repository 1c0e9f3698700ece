"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its five-byte sequences, letters lower-cased and everything else that is
ASCII turned into spaces. Training keeps the n-grams that best separate the two labels, gives
each its log-count ratio, and fits a logistic regression on the ratios of the n-grams present.
The fit uses at most `max_rows` labelled documents, chosen by a hash of their id; scoring covers
every text in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import read_table, text_slices

GRAM = 5
MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 4096
MIN_TEXTS = 3
SCORED_BYTES = 1 << 20
_TABLE_BITS = 20

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram that starts at every byte of the joined texts, its first four bytes, and text starts."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    data = _PLAIN[np.append(data, np.zeros(GRAM, np.uint8))]
    two = (data[:-1].astype(np.uint16) << np.uint16(8)) | data[1:]
    four = (two[:-2].astype(np.uint32) << np.uint32(16)) | two[2:]
    return four, data, starts


def _whole(at: np.ndarray, four: np.ndarray, data: np.ndarray) -> np.ndarray:
    return (four[at].astype(np.int64) << 8) | data[at + 4]


def _owner(at: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each position, and whether the n-gram there ends inside it."""
    text = np.searchsorted(starts, at, side="right") - 1
    return text, at + GRAM <= starts[text + 1]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label every n-gram occurs."""
    for batch in batches:
        for rows, texts in text_slices(batch):
            four, data, starts = grams(texts)
            toxic = rows.column("toxic").to_numpy(zero_copy_only=False)
            found: dict[bool, list[np.ndarray]] = {False: [], True: []}
            for label, start, stop in zip(toxic, starts[:-1], starts[1:]):
                at = np.arange(start, max(start, stop - GRAM + 1))
                found[bool(label)].append(np.unique(_whole(at, four, data)))
            for label, parts in found.items():
                if parts:
                    gram, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram), pa.array(n * label), pa.array(n * (not label))],
                        names=["gram", "toxic", "clean"],
                    )


@dataclass
class ToxicityModel:
    """Sorted n-grams, the weight of each, and the bias; the score is a logistic of their sum."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """A function that lists (text, n-gram index) once for every known n-gram in a text."""
        size, factor, shift = 1 << _TABLE_BITS, np.uint32(0x9E3779B1), np.uint32(32 - _TABLE_BITS)
        table = np.zeros(size, bool)
        table[((self.grams >> 8).astype(np.uint32) * factor) >> shift] = True

        def find(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            four, data, starts = grams(texts)
            at = np.flatnonzero(table[(four[: starts[-1]] * factor) >> shift])
            if not len(at) or not len(self.grams):
                return np.empty(0, np.int64), np.empty(0, np.int64)
            gram = _whole(at, four, data)
            index = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
            text, inside = _owner(at, starts)
            hit = inside & (self.grams[index] == gram)
            pair = np.unique(text[hit] * len(self.grams) + index[hit])
            return pair // len(self.grams), pair % len(self.grams)

        return find


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(
    row: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray, penalty: float = 0.1
) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression on sparse rows, by accelerated gradient descent."""
    n, width = len(label), len(value)
    x = value[feature]
    size = np.bincount(row, weights=x * x, minlength=n)
    step = 1 / (0.25 * (size.max() + 1) + penalty / n)
    weights = ahead = np.zeros(width + 1)
    for turn in range(1, 501):
        score = np.bincount(row, weights=x * ahead[feature], minlength=n) + ahead[-1]
        error = (_sigmoid(score) - label) / n
        slope = np.append(np.bincount(feature, weights=x * error[row], minlength=width), error.sum())
        slope[:-1] += penalty / n * ahead[:-1]
        moved = ahead - step * slope
        ahead = moved + (turn - 1) / (turn + 2) * (moved - weights)
        weights = moved
    return weights[:-1] * value, float(weights[-1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    min_texts: int = MIN_TEXTS,
) -> ToxicityModel:
    """Fit on the documents that `labels(doc_id, toxic)` marks 0 or 1.

    At most `max_rows` of them are read, chosen by hash. The model keeps the `max_features` n-grams that tell the
    labels apart best, among those found in at least `min_texts` of these documents.

    A document labelled both ways counts as toxic. Without labelled documents of both kinds the
    model scores every text 0 or 1 by the only label seen, or 0 if there is none.
    """
    chosen = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    n_toxic, n_clean = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 30.0 if n_toxic else -30.0)

    p, q = (F.col("toxic") + 1) / (n_toxic + 2), (F.col("clean") + 1) / (n_clean + 2)
    counts = (
        texts.select("toxic", "text").mapInArrow(_count_grams, "gram bigint, toxic bigint, clean bigint")
        .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") + F.col("clean") >= min_texts)
        .select("gram", F.log(p / q).alias("ratio"), (F.abs(p - q) / F.sqrt((p + q) / 2)).alias("strength"))
        .orderBy(F.desc("strength"), "gram").limit(max_features).toPandas().sort_values("gram")
    )
    ratio = counts["ratio"].to_numpy()
    model = ToxicityModel(counts["gram"].to_numpy(), ratio, 0.0)

    def active(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = model.present()
        for batch in batches:
            for rows, part in text_slices(batch, most=SCORED_BYTES):
                text, index = find(part)
                own = np.split(index.astype(np.int32), np.searchsorted(text, np.arange(1, len(part))))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("toxic"), pa.array([f.tobytes() for f in own], pa.binary())],
                    names=["toxic", "features"],
                )

    rows = texts.select(F.col("toxic").cast("int"), "text").mapInArrow(active, "toxic int, features binary").toPandas()
    rows = rows.sort_values(["toxic", "features"])  # the same order, and so the same sums, in every run
    lists = [np.frombuffer(f, np.int32) for f in rows["features"]]
    row = np.repeat(np.arange(len(lists)), [len(f) for f in lists])
    weights, bias = fit_logistic(row, np.concatenate(lists), ratio, rows["toxic"].to_numpy(float))
    return ToxicityModel(model.grams, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher for toxic) of every row; a null text scores as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = model.present()
        for batch in batches:
            for rows, texts in text_slices(batch, most=SCORED_BYTES):
                text, index = find(texts)
                total = np.bincount(text, weights=model.weights[index], minlength=len(texts)) + model.bias
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(_sigmoid(total))], names=["doc_id", "score"]
                )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id bigint, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of `docs` that score below the limit, with all their columns."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = model.present()
        for batch in batches:
            for rows, texts in text_slices(batch, most=SCORED_BYTES):
                text, index = find(texts)
                total = np.bincount(text, weights=model.weights[index], minlength=len(texts)) + model.bias
                yield rows.filter(pa.array(_sigmoid(total) < limit))

    return docs.mapInArrow(clean, docs.schema)


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by checksum of the id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train_from_tables(spark: SparkSession, root: str) -> ToxicityModel:
    """The classifier from the labelled documents under `root`, held-out ones aside."""
    labels = read_table(spark, root, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, root, "documents"), labels)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score and prediction for every document, and whether training left it out."""
    scored = score_toxicity(read_table(spark, root, "documents"), train_from_tables(spark, root))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
