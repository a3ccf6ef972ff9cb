"""Feed documents: scan, validation, flattening, rejects and the export cursor.

A feed document nests the article under ``Links``; only the first link is
used. Documents that cannot be exported go to a quarantine table with the
first reason that applies instead of being dropped silently.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.config import FIRST_RUN_START, MESSAGE_KEY, TOPIC
from newsprism.functions.times import format_article_time

ARTICLE_FIELDS = ["body", "title", "summary", "region", "timestamp", "rawCategory", "url"]
FLAT_COLUMNS = ["_id", "body", "title", "summary", "region", "timestamp", "rawCategory", "url"]
CURSOR_SCHEMA = "_id string, LastIdEnqueued string, date timestamp"


def _first_link() -> Column:
    return F.get(F.col("Links"), 0)


def reject_reason() -> Column:
    """First reason a document cannot be exported, null for a valid one."""
    link = _first_link()
    return (
        F.when(F.col("Links").isNull(), F.lit("links_missing"))
        .when(F.size("Links") == 0, F.lit("links_empty"))
        .when(link["Body"].isNull(), F.lit("body_missing"))
        .when(link["FinalUrl"].isNull(), F.lit("url_missing"))
        .when(F.col("TimeStamp").isNull(), F.lit("timestamp_missing"))
        .when(F.col("FeedRegion").isNull(), F.lit("region_missing"))
    )


def flatten(docs: DataFrame) -> DataFrame:
    """Valid documents as flat articles (_id plus the seven article fields)."""
    link = _first_link()
    return docs.where(reject_reason().isNull()).select(
        "_id",
        link["Body"].alias("body"),
        F.coalesce(F.col("Title.Text"), F.lit("")).alias("title"),
        F.coalesce(F.col("Summary.Text"), F.lit("")).alias("summary"),
        F.col("FeedRegion").alias("region"),
        F.date_trunc("second", F.col("TimeStamp")).alias("timestamp"),
        F.coalesce(F.col("RawCategory"), F.lit("")).alias("rawCategory"),
        link["FinalUrl"].alias("url"),
    )


def rejects(docs: DataFrame) -> DataFrame:
    """Documents that are not exported, each with its first reject reason."""
    return docs.select("_id", reject_reason().alias("reject_reason")).where(
        F.col("reject_reason").isNotNull())


def resume_id(cursor: DataFrame) -> str | None:
    """Id to resume after: LastIdEnqueued of the newest cursor row that saved one.

    The cursor table holds one small row per export run, so the single value
    is fetched eagerly and the scan filter becomes a literal that prunes the
    document scan by id.
    """
    row = (cursor.where(F.col("LastIdEnqueued").isNotNull())
           .agg(F.max_by("LastIdEnqueued", "_id").alias("r")).first())
    return None if row is None else row["r"]


def scan(docs: DataFrame, resume: str | None,
         start: _dt.datetime = FIRST_RUN_START) -> DataFrame:
    """Documents of one export run: after ``resume`` by id, or from ``start`` on a first run."""
    if resume is None:
        return docs.where(F.col("TimeStamp") >= F.lit(start))
    return docs.where(F.col("_id") > F.lit(resume))


def cursor_row(scanned: DataFrame) -> DataFrame:
    """The cursor row of a run: highest id scanned and documents scanned; none for an empty scan."""
    return scanned.agg(
        F.max("_id").alias("LastIdEnqueued"), F.count(F.lit(1)).alias("scanned")
    ).where(F.col("scanned") > 0).select(
        "LastIdEnqueued", "scanned", F.current_timestamp().alias("date"))


def latest_cursor(cursor: DataFrame) -> DataFrame:
    """The newest cursor row (greatest _id), unchanged."""
    return cursor.orderBy(F.col("_id").desc()).limit(1)


def encode_messages(articles: DataFrame) -> DataFrame:
    """Articles as topic messages: key 'raw', UTF-8 JSON value of the seven fields, topic 'news'."""
    payload = F.struct(
        "body", "title", "summary", "region",
        format_article_time(F.col("timestamp")).alias("timestamp"),
        "rawCategory", "url")
    return articles.select(
        "_id",
        F.encode(F.lit(MESSAGE_KEY), "UTF-8").alias("key"),
        F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
        F.lit(TOPIC).alias("topic"),
    )


def quality_daily(docs: DataFrame) -> DataFrame:
    """Documents per UTC day of TimeStamp and outcome ('kept' or the reject reason)."""
    from newsprism.functions.times import utc_day
    return docs.groupBy(
        utc_day(F.col("TimeStamp")).alias("day"),
        F.coalesce(reject_reason(), F.lit("kept")).alias("reject_reason"),
    ).agg(F.count(F.lit(1)).alias("documents"))


def read_cursor(spark: SparkSession, path: str) -> DataFrame:
    """The cursor table at ``path``; empty when no export has run yet."""
    try:
        return spark.read.schema(CURSOR_SCHEMA).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], CURSOR_SCHEMA)
        raise
