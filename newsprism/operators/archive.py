"""A lasting table of articles from topic records: one row per URL, always its newest version.

Versions merge: those of all records equal the merge of the versions of any split of them, in any
order. So each micro-batch adds only its own versions, and whoever reads or compacts the table merges
what there is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.sources.messages import ARTICLE_COLUMNS

_CONTENT = [c for c in ARTICLE_COLUMNS if c != "url"]

VERSION_SCHEMA = (
    "url string, article struct<body:string,title:string,summary:string,region:string,"
    "timestamp:timestamp,rawCategory:string>, place struct<broker_time:timestamp,partition:int,"
    "offset:bigint>, deliveries bigint, first_seen timestamp, last_seen timestamp")


def versions_of(parsed: DataFrame) -> DataFrame:
    """The newest version of each URL among decodable records (``messages.parse_records``)."""
    usable = parsed.where(F.col("reject_reason").isNull() & F.col("url").isNotNull())
    return merge_versions(usable.select(
        "url", F.struct(*_CONTENT).alias("article"),
        F.struct("broker_time", "partition", "offset").alias("place"),
        F.lit(1).cast("long").alias("deliveries"),
        F.col("broker_time").alias("first_seen"), F.col("broker_time").alias("last_seen")))


def merge_versions(versions: DataFrame) -> DataFrame:
    """One version per URL: the article of the record that is last by broker time, partition, offset.

    All of an article's fields come from that record, nulls included.
    """
    return versions.groupBy("url").agg(
        F.max_by("article", "place").alias("article"), F.max("place").alias("place"),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def archive(versions: DataFrame) -> DataFrame:
    """The archive as its readers see it."""
    return merge_versions(versions).select(
        "url", *[F.col(f"article.{c}").alias(c) for c in _CONTENT],
        "deliveries", "first_seen", "last_seen")
