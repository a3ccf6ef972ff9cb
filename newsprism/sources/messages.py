"""Topic records: decoding of article messages, rejects and routing by region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.config import DEFAULT_LANGUAGE, EXCLUDED_REGIONS, LANGUAGE_BY_REGION
from newsprism.functions.strict_json import parse_once
from newsprism.functions.times import parse_article_time

ARTICLE_COLUMNS = ["body", "title", "summary", "region", "timestamp", "rawCategory", "url"]
DECODED_COLUMNS = ["partition", "offset"] + ARTICLE_COLUMNS

# Fields are read as text; an article is kept even when a field is missing.
_VALUE_SCHEMA = ("body string, title string, summary string, region string, timestamp string, "
                 "rawCategory string, url string")


def parse_records(records: DataFrame) -> DataFrame:
    """Records with their parsed article fields and a reject reason (null when decodable).

    Keeps the record columns (partition, offset, timestamp as broker_time, value).
    """
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    p = records.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), "value",
        parse_once(text, _VALUE_SCHEMA).alias("_a"))
    article_time = parse_article_time(F.col("_a.timestamp"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_a").isNull(), F.lit("bad_json"))
        .when(F.col("_a.timestamp").isNotNull() & article_time.isNull(), F.lit("bad_timestamp"))
    )
    return p.select(
        "partition", "offset", "broker_time", "value",
        F.col("_a.body").alias("body"), F.col("_a.title").alias("title"),
        F.col("_a.summary").alias("summary"), F.col("_a.region").alias("region"),
        article_time.alias("timestamp"),
        F.col("_a.rawCategory").alias("rawCategory"), F.col("_a.url").alias("url"),
        reason.alias("reject_reason"),
    )


def decode(records: DataFrame) -> DataFrame:
    """Decodable records as typed articles keyed by (partition, offset)."""
    return parse_records(records).where(F.col("reject_reason").isNull()).select(*DECODED_COLUMNS)


def rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the first reason that applies."""
    return parse_records(records).where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", F.col("reject_reason").alias("reason"))


def language_of(region: Column) -> Column:
    """Analysis language from the region (exact match), the default otherwise."""
    expr = F.lit(DEFAULT_LANGUAGE)
    for name, lang in LANGUAGE_BY_REGION.items():
        expr = F.when(region == F.lit(name), F.lit(lang)).otherwise(expr)
    return expr


def route(articles: DataFrame) -> DataFrame:
    """Drop excluded or missing regions and add the analysis language ``lang``."""
    return articles.where(
        F.col("region").isNotNull() & ~F.col("region").isin(*EXCLUDED_REGIONS)
    ).withColumn("lang", language_of(F.col("region")))


def ingest_lag(decoded_with_broker: DataFrame, late_seconds: int = 900) -> DataFrame:
    """Per region (null included): delay from article time to broker time, in whole seconds."""
    timed = decoded_with_broker.where(F.col("timestamp").isNotNull()).withColumn(
        "lag_s",
        F.floor((F.unix_micros("broker_time") - F.unix_micros("timestamp")) / 1_000_000)
        .cast("long"))
    return timed.groupBy("region").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count(F.when(F.col("lag_s") > late_seconds, 1)).alias("late_articles"),
        F.max("lag_s").alias("max_lag_s"),
        F.avg("lag_s").alias("mean_lag_s"),
    )


def resent(decoded_with_value: DataFrame) -> DataFrame:
    """URLs carried by two or more records: deliveries, distinct payloads, first and last seen.

    Payloads are compared by a SHA-256 digest so only 32 bytes per record cross
    the shuffle; records are first combined per (url, digest).
    """
    rows = decoded_with_value.where(F.col("url").isNotNull()).withColumn(
        "_digest", F.sha2(F.col("value"), 256))
    per_value = rows.groupBy("url", "_digest").agg(
        F.count(F.lit(1)).alias("_n"), F.min("broker_time").alias("_first"),
        F.max("broker_time").alias("_last"))
    return per_value.groupBy("url").agg(
        F.sum("_n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
    ).where(F.col("deliveries") >= 2)
