"""Prepares a training corpus: good, distinct, uncontaminated documents, mixed and sharded.

``STAGES`` lists the steps in their order. Each takes the documents that the one before it kept
and returns those that go on; ``run`` applies them to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsprism.catalog import read_table
from newsprism.config import scratch_dir
from newsprism.llm import decontamination, minhash, mixing, quality, resharding
from newsprism.llm.storage import stored


def reject_bad_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return minhash.first_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that hold passages of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and samples documents until the sources meet their target weights."""
    return mixing.mix_sources(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes all documents, repeats included, into shards of near equal bytes."""
    return resharding.rewrite_shards(docs, scratch_dir(spark, "corpus-shards"))


STAGES = [
    ("quality classifier", reject_bad_text),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_to_weights),
    ("sharding", deal_to_shards),
]


# Most bytes of rows that a Python worker gets at once. Workers are used again by later stages and
# keep the memory of their largest step, so steps are small.
BATCH_BYTES = 8 << 20


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table after all stages, each written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, tables_dir), "corpus")
    finally:
        spark.conf.set(setting, before)
    return docs
