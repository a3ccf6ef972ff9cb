"""Jobs over the feed collection (``feed_docs``) and the export cursor (``export_cursor``)."""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.catalog import read_table, table_path
from newsprism.config import MESSAGE_KEY, TOPIC, scratch_dir, use_utc
from newsprism.sources import feed
from newsprism.sources import messages as msg


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "feed_docs")


def _cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_cursor")


def feed_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.flatten(_docs(spark, tables_dir))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.rejects(_docs(spark, tables_dir))


def feed_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-run scan from the fixed start, flattened."""
    return feed.flatten(feed.scan(_docs(spark, tables_dir), None))


def feed_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after the saved cursor id, flattened (first-run scan without a cursor)."""
    docs = _docs(spark, tables_dir)
    return feed.flatten(feed.scan(docs, feed.resume_id(_cursor(spark, tables_dir))))


def cursor_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return feed.latest_cursor(_cursor(spark, tables_dir))


def message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.encode_messages(feed.flatten(_docs(spark, tables_dir)))


def feed_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.quality_daily(_docs(spark, tables_dir))


def run_export(spark: SparkSession, docs: DataFrame, cursor_path: str, messages_path: str,
               rejects_path: str, kafka_options: dict | None = None) -> DataFrame:
    """One export run: scan new documents, quarantine rejects, publish articles, save the cursor.

    Articles are published to Kafka when ``kafka_options`` (at least
    ``kafka.bootstrap.servers``) are given, else written below ``messages_path``
    as Parquet with the same key/value/topic columns. A publish error fails the
    run before the cursor is touched, and the next run writes the same rejects and
    messages in their place; a run that scans nothing leaves the cursor unchanged.
    Returns the articles published by this run.
    """
    return _export(spark, docs, cursor_path, messages_path, rejects_path, kafka_options)[0]


def _export(spark, docs, cursor_path, messages_path, rejects_path, kafka_options=None):
    """The articles published by an export run, and its cursor row with the number scanned."""
    scanned = feed.scan(docs, feed.resume_id(feed.read_cursor(spark, cursor_path)))
    row = feed.cursor_row(scanned).first()
    if row is None:
        return (spark.createDataFrame([], _EXPORTED_SCHEMA),
                spark.createDataFrame([], _CURSOR_ROW_SCHEMA))
    last_id = row["LastIdEnqueued"]
    # Documents that arrive while the export runs wait for the next one.
    scanned = scanned.where(~F.coalesce(F.col("_id") > last_id, F.lit(False)))
    run = f"run_last_id={last_id}"
    feed.rejects(scanned).write.mode("overwrite").parquet(os.path.join(rejects_path, run))
    articles = feed.flatten(scanned)
    messages = feed.encode_messages(articles)
    if kafka_options:
        (messages.select("key", "value").write.format("kafka")
         .options(**kafka_options).option("topic", TOPIC).save())
    else:
        messages.write.mode("overwrite").parquet(os.path.join(messages_path, run))
    # Cursor ids are 24 hex characters that sort by run time.
    run_id = f"{int(time.time()):08x}" + hashlib.sha256(last_id.encode()).hexdigest()[:16]
    spark.createDataFrame([(run_id, last_id, row["date"])], feed.CURSOR_SCHEMA).write.mode(
        "append").parquet(cursor_path)
    return (_read_exported(spark, articles, messages_path, last_id, kafka_options),
            spark.createDataFrame([row], _CURSOR_ROW_SCHEMA))


_CURSOR_ROW_SCHEMA = "LastIdEnqueued string, scanned bigint, date timestamp"

_EXPORTED_SCHEMA = ("_id string, key string, topic string, body string, title string, "
                    "summary string, region string, timestamp timestamp, rawCategory string, "
                    "url string")


def _read_exported(spark, articles, messages_path, last_id, kafka_options):
    if kafka_options:
        return articles.select("_id", F.lit(MESSAGE_KEY).alias("key"), F.lit(TOPIC).alias("topic"),
                               *feed.ARTICLE_FIELDS)
    published = spark.read.parquet(os.path.join(messages_path, f"run_last_id={last_id}"))
    decoded = published.select(
        "_id", F.decode("key", "UTF-8").alias("key"), "topic",
        F.from_json(F.decode("value", "UTF-8"),
                    "body string, title string, summary string, region string, "
                    "timestamp string, rawCategory string, url string").alias("a"))
    from newsprism.functions.times import parse_article_time
    return decoded.select(
        "_id", "key", "topic", "a.body", "a.title", "a.summary", "a.region",
        parse_article_time(F.col("a.timestamp")).alias("timestamp"), "a.rawCategory", "a.url")


def _export_stored(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Whole export job over the stored collection, in a fresh workspace.

    The workspace's cursor store is seeded from ``export_cursor``.
    """
    docs = _docs(spark, tables_dir)
    work = scratch_dir(spark, "feed-export")
    cursor_path = os.path.join(work, "cursor")
    spark.read.parquet(table_path(tables_dir, "export_cursor")).write.parquet(cursor_path)
    return _export(spark, docs, cursor_path, os.path.join(work, "messages"),
                   os.path.join(work, "rejects"))


def feed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports new documents; returns the articles as decoded from the written messages."""
    return _export_stored(spark, tables_dir)[0]


def feed_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports new documents; returns the cursor row that was appended, with the number scanned."""
    return _export_stored(spark, tables_dir)[1]


def _fingerprint() -> Column:
    """Digest of an article's seven fields; equal for equal articles, nulls included."""
    fields = [F.unix_micros(c).alias(c) if c == "timestamp" else F.col(c)
              for c in feed.ARTICLE_FIELDS]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def reconcile_export(docs: DataFrame, records: DataFrame, work: str,
                     kafka_options: dict | None = None) -> DataFrame:
    """Publishes every valid article that no topic record equals, and returns these articles.

    ``work``/missing holds the articles, ``work``/unexpected the records that equal no article.
    Messages go to Kafka when ``kafka_options`` are given, else to ``work``/messages. The export
    cursor plays no part. An error in publishing fails the run.
    """
    expected = feed.flatten(docs).withColumn("_print", _fingerprint())
    delivered = msg.decode(records).withColumn("_print", _fingerprint())
    missing, unexpected = os.path.join(work, "missing"), os.path.join(work, "unexpected")
    for rows, others, path in ((expected, delivered, missing), (delivered, expected, unexpected)):
        (rows.join(others.select("_print").distinct(), "_print", "left_anti").drop("_print")
         .write.parquet(path))
    articles = docs.sparkSession.read.parquet(missing)
    messages = feed.encode_messages(articles)
    if kafka_options:
        (messages.select("key", "value").write.format("kafka")
         .options(**kafka_options).option("topic", TOPIC).save())
    else:
        messages.write.parquet(os.path.join(work, "messages"))
    return articles


def export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles of the feed that never arrived on the topic ``feed_topic``, published again."""
    return reconcile_export(_docs(spark, tables_dir), read_table(spark, tables_dir, "feed_topic"),
                            scratch_dir(spark, "export-reconciliation"))


# DuckDB statements over the same tables, stating what the jobs above return.

FEED_FLATTEN_SQL = """
SELECT _id, Links[1].Body AS body, coalesce(Title.Text, '') AS title,
       coalesce(Summary.Text, '') AS summary, FeedRegion AS region,
       date_trunc('second', TimeStamp) AS timestamp, coalesce(RawCategory, '') AS rawCategory,
       Links[1].FinalUrl AS url
FROM feed_docs
WHERE Links IS NOT NULL AND len(Links) > 0 AND Links[1].Body IS NOT NULL
  AND Links[1].FinalUrl IS NOT NULL AND TimeStamp IS NOT NULL AND FeedRegion IS NOT NULL
"""

FEED_REJECTS_SQL = """
SELECT _id, CASE WHEN Links IS NULL THEN 'links_missing'
                 WHEN len(Links) = 0 THEN 'links_empty'
                 WHEN Links[1].Body IS NULL THEN 'body_missing'
                 WHEN Links[1].FinalUrl IS NULL THEN 'url_missing'
                 WHEN TimeStamp IS NULL THEN 'timestamp_missing'
                 WHEN FeedRegion IS NULL THEN 'region_missing' END AS reject_reason
FROM feed_docs
WHERE Links IS NULL OR len(Links) = 0 OR Links[1].Body IS NULL OR Links[1].FinalUrl IS NULL
   OR TimeStamp IS NULL OR FeedRegion IS NULL
"""

_FIRST_RUN = "TimeStamp >= TIMESTAMPTZ '2018-08-08 00:00:00+00'"
_RESUME = ("(SELECT arg_max(LastIdEnqueued, _id) FROM export_cursor "
           "WHERE LastIdEnqueued IS NOT NULL)")
_SCANNED = f"""
SELECT * FROM feed_docs
WHERE CASE WHEN {_RESUME} IS NULL THEN {_FIRST_RUN} ELSE _id > {_RESUME} END
"""

FEED_BOOTSTRAP_SQL = f"""
SELECT f.* FROM ({FEED_FLATTEN_SQL}) f JOIN feed_docs d USING (_id) WHERE d.{_FIRST_RUN}
"""

FEED_INCREMENTAL_SQL = f"""
SELECT f.* FROM ({FEED_FLATTEN_SQL}) f WHERE _id IN (SELECT _id FROM ({_SCANNED}))
"""

# The run time (date) is not fixed, so the statement leaves it out.
FEED_CURSOR_SQL = f"""
SELECT max(_id) AS LastIdEnqueued, count(*) AS scanned FROM ({_SCANNED}) HAVING count(*) > 0
"""

CURSOR_LATEST_SQL = "SELECT * FROM export_cursor ORDER BY _id DESC LIMIT 1"

FEED_QUALITY_DAILY_SQL = f"""
SELECT CAST(d.TimeStamp AS DATE) AS day, coalesce(r.reject_reason, 'kept') AS reject_reason,
       count(*) AS documents
FROM feed_docs d LEFT JOIN ({FEED_REJECTS_SQL}) r USING (_id)
GROUP BY ALL
"""

FEED_EXPORT_SQL = f"""
SELECT _id, 'raw' AS key, 'news' AS topic, body, title, summary, region, timestamp,
       rawCategory, url
FROM ({FEED_INCREMENTAL_SQL})
"""
