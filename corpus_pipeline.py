"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where docs has the columns of the documents table and
sf_dir holds the tables, and returns what it keeps. `run` writes every stage as Parquet in the
shared scratch folder and rereads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import read_table
from tidemark.llm.mixing import mix_documents
from tidemark.llm.near_dup import near_duplicates
from tidemark.llm.packing import pack, token_pieces
from tidemark.llm.pii import redact, train_span_model
from tidemark.llm.tokens import tokenizer_file
from tidemark.llm.toxicity import keep_clean, train_from_tables
from tidemark.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half."""
    return keep_clean(docs, train_from_tables(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id, null last.

    Rows are compared under an id made of doc_id and text, so those without a doc_id, or with the
    same one, are judged one by one.
    """
    named = docs.select(
        F.struct(*docs.columns).alias("row"), F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text").alias("id"),
        F.col("doc_id").alias("own"), "text",
    )
    groups = near_duplicates(named.select(F.col("id").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("id"), F.col("component_id").alias("group")
    )
    first = F.min(F.struct(F.col("own").isNull().alias("last"), "own", "id"))
    kept = named.select("id", "own").distinct().join(groups.distinct(), "id").groupBy("group").agg(first.alias("first"))
    return named.join(kept.select("first.id"), "id", "left_semi").dropDuplicates(["id"]).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    clean = redact(docs, train_span_model(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 4096."""
    return pack(token_pieces(docs, tokenizer_file(), with_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
