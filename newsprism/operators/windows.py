"""Window state of the roll-up: per-URL partial sums, article counts, retention and merge.

The state is a flat table keyed (region, window_start, entity, url) holding a
polarity sum and a mention count. Sums and counts merge by addition, so the
state of all lines equals the merge of the states of any split of the lines,
and every aggregation below is combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.config import RETENTION_SECONDS

STATE_KEYS = ["region", "window_start", "entity", "url"]
STATE_COLUMNS = STATE_KEYS + ["sentiment_sum", "mentions"]


def url_partials(mentions: DataFrame) -> DataFrame:
    """Per (region, window_start, entity, url): sentiment_sum and mentions.

    ``mentions`` has one row per mention with a window_start and a sentiment;
    mentions whose sentiment is null are ignored. Repeated mentions all count.
    """
    return (
        mentions.where(F.col("sentiment").isNotNull())
        .groupBy(*STATE_KEYS)
        .agg(F.sum("sentiment").alias("sentiment_sum"), F.count(F.lit(1)).alias("mentions"))
        .select(*STATE_COLUMNS)
    )


def arrivals(new_mentions: DataFrame) -> DataFrame:
    """Newly arrived mentions as rows of a state that are yet to be combined."""
    return new_mentions.where(F.col("sentiment").isNotNull()).select(
        *STATE_KEYS,
        F.col("sentiment").alias("sentiment_sum"),
        F.lit(1).cast("long").alias("mentions"),
    )


def merge_state(saved: DataFrame, new_mentions: DataFrame) -> DataFrame:
    """Add newly arrived mentions to saved state; equal to the state of all mentions at once."""
    return combine_states(saved.select(*STATE_COLUMNS).unionByName(arrivals(new_mentions)))


def combine_states(states: DataFrame) -> DataFrame:
    """Merge rows of several states (or state pieces) by adding sums and counts."""
    return (
        states.groupBy(*STATE_KEYS)
        .agg(F.sum("sentiment_sum").alias("sentiment_sum"),
             F.sum("mentions").cast("long").alias("mentions"))
        .select(*STATE_COLUMNS)
    )


def article_counts(state: DataFrame) -> DataFrame:
    """Distinct articles (URLs) per (region, window_start, entity) of the state.

    The state already holds one row per URL, so this counts rows with a URL. A group whose
    mentions all lack one has no articles.
    """
    return state.groupBy("region", "window_start", "entity").agg(F.count("url").alias("articles"))


def window_figures(mentions: DataFrame) -> DataFrame:
    """Per (window_start, region, entity): mentions, distinct articles and mean article sentiment.

    Mentions without a URL count as mentions, but belong to no article.
    """
    articles = url_partials(mentions).withColumn("tone", F.when(
        F.col("url").isNotNull(), F.col("sentiment_sum") / F.col("mentions")))
    return articles.groupBy("window_start", "region", "entity").agg(
        F.sum("mentions").alias("mentions"), F.count("url").alias("articles"),
        F.avg("tone").alias("avg_sentiment"))


def latest_window_start(mentions: DataFrame):
    """Scalar subquery: the greatest window_start of ``mentions`` (all regions)."""
    return mentions.select(F.max("window_start")).scalar()


def retain(state: DataFrame, latest, seconds: int = RETENTION_SECONDS) -> DataFrame:
    """Keep state rows whose window starts at most ``seconds`` before ``latest`` (inclusive).

    ``latest`` is a column or scalar subquery with the newest window start seen
    anywhere, so a busy region can evict a quiet one. A region left with no
    row disappears.
    """
    if not hasattr(latest, "_jc"):
        latest = F.lit(latest)
    return state.where(
        F.unix_micros(latest) - F.unix_micros(F.col("window_start")) <= seconds * 1_000_000
    )


MENTION_ARRAY = "array<struct<url:string,sentiment:double>>"


def collect_windows(mentions: DataFrame, seconds: int = 1800) -> DataFrame:
    """Per epoch-aligned window, region and entity: all (url, sentiment) pairs, sorted.

    Repeated (url, sentiment) pairs are counted before the shuffle and expanded
    after it, so a hot entity ships one row per distinct pair instead of one
    per mention. Rows without a timestamp belong to no window.
    """
    from newsprism.functions.times import window_start
    step = seconds * 1_000_000
    timed = mentions.where(F.col("timestamp").isNotNull()).withColumn(
        "window_start", window_start(F.col("timestamp"), seconds))
    pairs = timed.groupBy("window_start", "region", "entity", "url", "sentiment").agg(
        F.count(F.lit(1)).alias("_n"))
    grouped = pairs.groupBy("window_start", "region", "entity").agg(
        F.sort_array(F.collect_list(F.struct("url", "sentiment", "_n"))).alias("_pairs"),
        F.sum("_n").cast("long").alias("n_mentions"))
    expanded = F.flatten(F.transform(
        "_pairs",
        lambda p: F.array_repeat(F.struct(p["url"].alias("url"), p["sentiment"].alias("sentiment")),
                                 p["_n"].cast("int"))))
    return grouped.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + step).alias("window_end"),
        "region", "entity",
        expanded.cast(MENTION_ARRAY).alias("mentions"),
        "n_mentions")
