"""Each operator over a folder of tables, with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.catalog import read_table
from newsprism.config import scratch_dir
from newsprism.llm import (automaton_dedup, decontamination, exact_dedup, extraction,
                           fill_in_middle, language_id, loss_scoring, minhash, mixing, quality,
                           resharding, suffix_dedup, whitening)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every document in a mix of the sources at weights 3, 1, 2."""
    return mixing.copies_taken(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of those with an equal text."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents into eight shards of near equal bytes; each one's place in these files."""
    sharded = resharding.rewrite_shards(read_table(spark, tables_dir, "documents"),
                                        scratch_dir(spark, "document-shards"))
    return resharding.shard_places(sharded).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def good_text_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-entropy difference of every document between good text and all text."""
    return loss_scoring.cross_entropy_difference(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted to labelled ones."""
    return quality.quality_scores(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    return decontamination.benchmark_hits(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    ).select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
             "items_sha256", "contaminated", "items")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.main_text(read_table(spark, tables_dir, "pages"))


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that stand more than once."""
    return suffix_dedup.without_repeated_bytes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 20 words that have stood before."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return automaton_dedup.without_repeated_passages(
        read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", removed.alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), "spans")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their word pairs."""
    found = minhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place along the four widest directions, scaled to a deviation of one.

    A deviation too large for a long is null.
    """
    found = whitening.whitened(read_table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "component", "n",
                        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                        "explained", "identity_error")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from its text."""
    return language_id.languages(read_table(spark, tables_dir, "documents"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for infilling, and the text that is rebuilt from the result."""
    made = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored_text().cast("binary"), 256)
                       .alias("restored_sha256"))
