"""Text-analysis jobs over topic records and the feed, with the language resource tables.

Articles are the decodable topic records of a kept region (``region_language``)
keyed by (partition, offset); the backfill from the feed keys them by ``_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.catalog import read_table
from newsprism.config import scratch_dir, use_utc
from newsprism.operators import report as rpt
from newsprism.operators import text as tx
from newsprism.operators import windows as win
from newsprism.operators.matched_resources import with_resources
from newsprism.functions.times import window_start
from newsprism.sources import feed
from newsprism.sources import messages as msg
from newsprism.sources.resources import LanguageResources, load_resources

KEYS = ["partition", "offset"]

# The resources that tell and score mentions.
TERMS = ("stop_words", "lexicon", "negators")


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic records of kept regions with their analysis language."""
    use_utc(spark)
    return msg.route(msg.decode(read_table(spark, tables_dir, "news_messages")))


def _res(spark, tables_dir, names=("stop_words", "lexicon", "negators", "gazetteer")):
    return load_resources(spark, tables_dir, names)


def sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = articles(spark, tables_dir).select(*KEYS, "body", "lang")
    return tx.sentences(a).select(*KEYS, "sentence_idx", "start", "end", "text")


def entity_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = articles(spark, tables_dir).select(*KEYS, "body")
    return tx.entity_candidates(tx.sentences(a)).select(*KEYS, "sentence_idx", "start", "entity")


def entity_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = _res(spark, tables_dir, ("gazetteer",))
    a = articles(spark, tables_dir).select(*KEYS, "body", "lang")
    return tx.gazetteer_matches(a, res).select(*KEYS, "start", "name")


def _filtered_candidates(spark, tables_dir):
    a, res = with_resources(spark, tables_dir, articles(spark, tables_dir).select(
        *KEYS, "body", "lang"), ("stop_words",))
    return tx.filter_entities(tx.entity_candidates(tx.sentences(a)), res)


def entity_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filtered_candidates(spark, tables_dir).select(
        *KEYS, "start", "entity", "valid")


def sentence_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, res = with_resources(spark, tables_dir, articles(spark, tables_dir).select(
        *KEYS, "body", "lang"), ("lexicon", "negators"))
    return tx.sentence_polarity(tx.sentences(a), res).select(*KEYS, "sentence_idx", "polarity")


def mention_sentence_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, res = with_resources(spark, tables_dir, articles(spark, tables_dir).select(
        *KEYS, "body", "lang"), ("stop_words",))
    return tx.assign_sentences(tx.article_mentions(a, res)).select(*KEYS, "start", "sentence_idx")


def mention_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, res = with_resources(spark, tables_dir, articles(spark, tables_dir).select(
        *KEYS, "body", "lang", "url", "region", "timestamp"), TERMS)
    return tx.mention_sentiment(a, res).select(
        *KEYS, "start", "entity", "sentiment", "url", "region", "timestamp")


def entity_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.entity_positions(_filtered_candidates(spark, tables_dir).where("valid"), KEYS)


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.lexicon_coverage(*with_resources(
        spark, tables_dir, articles(spark, tables_dir).select("body", "lang"), ("lexicon",)))


def lexicon_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the sentiment lexicon lacks, for those who extend it."""
    return tx.lexicon_gaps(*with_resources(
        spark, tables_dir, articles(spark, tables_dir).select(*KEYS, "body", "lang"), TERMS))


def window_table(mentions: DataFrame) -> DataFrame:
    """Scored mentions pooled per 30-minute window, region, entity and URL."""
    return win.url_partials(mentions.where(F.col("timestamp").isNotNull()).withColumn(
        "window_start", window_start(F.col("timestamp"), 1800)))


def publish_from_mentions(mentions: DataFrame, work: str) -> DataFrame:
    """Writes the window table, publishes the report of its latest two windows and reads it back.

    Both go below ``work``: ``windows`` as Parquet, ``report`` as JSON lines, one per country.
    """
    spark = mentions.sparkSession
    windows, report = os.path.join(work, "windows"), os.path.join(work, "report")
    window_table(mentions).write.parquet(windows)
    state = spark.read.parquet(windows)
    rpt.publish_report(rpt.article_sentiment(win.retain(state, win.latest_window_start(state))),
                       report)
    return rpt.published_report(spark, report).select(
        F.col("country").alias("region"), F.explode("entities").alias("e")).select(
        "region", F.col("e.name").alias("entity"), "e.value", "e.avg_sentiment")


def messages_to_report(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Whole batch job from topic records to the published entity report.

    Records that cannot be decoded go to ``work``/rejects, windows and report beside them; by
    default ``work`` is a fresh folder.
    """
    work = work or scratch_dir(spark, "messages-to-report")
    msg.rejects(read_table(spark, tables_dir, "news_messages")).write.parquet(
        os.path.join(work, "rejects"))
    return publish_from_mentions(mention_sentiment(spark, tables_dir), work)


def feed_to_report(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Backfill from the feed collection straight to the published entity report.

    Writes below ``work`` as ``messages_to_report`` does; the rejects are feed documents.
    """
    use_utc(spark)
    work = work or scratch_dir(spark, "feed-to-report")
    docs = read_table(spark, tables_dir, "feed_docs")
    feed.rejects(docs).write.parquet(os.path.join(work, "rejects"))
    a, res = with_resources(spark, tables_dir, msg.route(feed.flatten(docs)).select(
        "_id", "body", "lang", "url", "region", "timestamp"), TERMS)
    return publish_from_mentions(tx.mention_sentiment(a, res), work)


def entity_report_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity report per analysis language, with the mentions that the lexicon can score.

    It covers the windows that ``messages_to_report`` keeps. An article seen in several regions of
    a language counts once. The windows are written first, so that texts are analysed once.
    """
    a, res = with_resources(spark, tables_dir, articles(spark, tables_dir).select(
        *KEYS, "body", "lang", "url", "timestamp"), TERMS)
    pooled = [F.sum("sentiment_sum").alias("sentiment_sum"), F.sum("mentions").alias("mentions"),
              F.sum("scored_mentions").alias("scored_mentions")]
    windows = os.path.join(scratch_dir(spark, "report-by-language"), "windows")
    (tx.mention_sentiment(a, res, with_scored=True).where(F.col("timestamp").isNotNull())
     .select(window_start(F.col("timestamp"), 1800).alias("window_start"), "lang", "entity", "url",
             F.col("sentiment").alias("sentiment_sum"), F.lit(1).alias("mentions"),
             F.col("scored").cast("int").alias("scored_mentions"))
     .groupBy("window_start", "lang", "entity", "url").agg(*pooled).write.parquet(windows))
    state = spark.read.parquet(windows)
    per_url = win.retain(state, win.latest_window_start(state)).groupBy(
        "lang", "entity", "url").agg(*pooled)
    mean = F.when(F.col("url").isNotNull(), F.col("sentiment_sum") / F.col("mentions"))
    return per_url.groupBy("lang", "entity").agg(
        F.count("url").alias("value"), F.avg(mean).alias("avg_sentiment"),
        F.sum("mentions").alias("mentions"), F.sum("scored_mentions").alias("scored_mentions"))


def category_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw category and region: articles with mentions, mentions, mean article sentiment."""
    a, res = with_resources(spark, tables_dir, articles(spark, tables_dir).select(
        *KEYS, "body", "lang", "region", "rawCategory"), TERMS)
    m = tx.mention_sentiment(a, res)
    per_article = m.groupBy("rawCategory", "region", *KEYS).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("sentiment").alias("_s"))
    return per_article.groupBy("rawCategory", "region").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("_n").cast("long").alias("mentions"),
        F.avg("_s").alias("avg_sentiment"))


def mention_udtf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored mentions through the SQL table function, called laterally on each decoded record."""
    import uuid
    res = _res(spark, tables_dir, ("stop_words", "lexicon", "negators"))
    fn = tx.register_mention_function(spark, res)
    view = f"decoded_records_{uuid.uuid4().hex[:8]}"
    use_utc(spark)
    msg.decode(read_table(spark, tables_dir, "news_messages")).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT r.partition, r.offset, m.start, m.entity, m.sentiment, m.url, m.region, m.timestamp
        FROM {view} r, LATERAL {fn}(r.body, r.region, r.url, r.timestamp) m""")


def mention_custom_tagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions from a per-language model (here: the gazetteer as an Aho-Corasick automaton).

    Any model with the same calling convention can be passed to
    ``operators.text.tag_with_model``; its mentions feed sentence scoring.
    """
    res = _res(spark, tables_dir)
    a = articles(spark, tables_dir).select(*KEYS, "body", "lang", "url", "region", "timestamp")
    factory = tx.gazetteer_tagger({k: sorted(v) for k, v in res.gazetteer.items()})
    return tx.tag_with_model(a, factory, res).select(
        *KEYS, "start", "entity", "sentence_idx", "sentiment", "url", "region", "timestamp")
