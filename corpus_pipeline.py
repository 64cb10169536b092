"""A training corpus from raw documents, in stages that are each stored before the next begins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm import chunked_bpe, jaccard, language, mixing, quality
from tablewise.llm.batches import tokenizer_path
from tablewise.session import broadcast_if_small, materialize, work_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents written in a language; letterless ones go."""
    model = language.fit_on(docs)
    return docs.where(language.identified(F.col("text"), model)["lang"] != language.UNKNOWN)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that pass every quality rule of the current policy.

    The ledger is stored first, so the policy reads its bits instead of repeating measurements.
    """
    ledger = materialize(quality.ledger(docs), spark, "ledger")
    return ledger.where(~quality.fails("v1")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, that with the smallest id.

    Ids may repeat or be null, so every row gets a number, which is stored to stay the same.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), spark, "numbered")
    rows = numbered.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    groups = jaccard.near_duplicates(rows.select("_key", "text"), key="_key")
    copies = groups.where("_key <> component_id").select("_key._row")
    return numbered.join(broadcast_if_small(copies), "_row", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or drops documents so that sources come near their target weights."""
    return mixing.repeat_rows(mixing.mix_sources(docs)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    rows = chunked_bpe.round_trip(docs, tokenizer_path("byte_bpe_50k.json"))
    return rows.select("doc_id", "source", "n_tokens", "token_ids",
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("mix", mixed_sources),
    ("encode", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the encoded corpus."""
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
