"""The corpus operators applied to the tables of a data folder, each to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm import (
    chunked_bpe, jaccard, language, line_dedup, main_text, mixing, packing, phrases, quality, samples, token_counts,
    topk, toxicity,
)
from tablewise.llm.batches import tokenizer_path
from tablewise.session import fresh_path
from tablewise.sources.tables import read_table


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json")).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a 5 : 2 : 1 mix of the sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = chunked_bpe.round_trip(docs, tokenizer_path("byte_bpe_50k.json"))
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near equal size; copies of one text share a shard."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (packing.shard_rows(docs, 16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (quality.ledger(docs)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    quality.fails("base").alias("base_failed"), (~quality.fails("v1")).alias("kept"), "failed"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), topk.quantized(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors.where("id % 50 = 0"), vectors, 5)


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article on every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the test fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_on(docs, read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", samples.held_out("doc_id").alias("held_out"),
                        toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the known ones outside the test fold."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_on(docs)
    return (docs.select("doc_id", samples.held_out("doc_id").alias("held_out"),
                        language.identified(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document an earlier one holds too, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex(spark, fresh_path(spark, "line_index"))
    index.add(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of every language whose words keep company more than chance explains."""
    docs = read_table(spark, data_dir, "documents").select("lang", "text")
    return phrases.collocations(docs).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
