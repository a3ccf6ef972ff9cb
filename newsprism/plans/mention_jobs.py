"""Jobs over the mention log (``mention_log``): typed mentions and coverage analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsprism.catalog import read_table
from newsprism.config import use_utc
from newsprism.operators import coverage as cov
from newsprism.operators import sketches as sk
from newsprism.sources import mention_log as ml


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "mention_log")


def mention_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed mentions from the packed text, legacy split behaviour kept."""
    return ml.unpack(_log(spark, tables_dir))


def packed_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed text produced from typed mentions, for consumers of the legacy form."""
    return ml.pack(mention_unpack(spark, tables_dir))


def packed_mention_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separator collisions of every packed mention."""
    return ml.audit(_log(spark, tables_dir))


def window_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30-minute window, region and entity, every (url, sentiment), sorted, repeats kept."""
    from newsprism.operators.windows import collect_windows
    return collect_windows(mention_unpack(spark, tables_dir))


def entity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.timeline(mention_unpack(spark, tables_dir))


def trending_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.trending(cov.timeline(mention_unpack(spark, tables_dir)))


def top_entities_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.top_entities(mention_unpack(spark, tables_dir))


def entity_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.cooccurrence(mention_unpack(spark, tables_dir))


def entity_name_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of entities whose spelling varies, such as '#Velmora' and 'Velmora-'."""
    return cov.merge_names(mention_unpack(spark, tables_dir))


def entity_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.first_seen(mention_unpack(spark, tables_dir))


def entity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.sessions(mention_unpack(spark, tables_dir))


def sliding_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.sliding_report(mention_unpack(spark, tables_dir))


def sentiment_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.sentiment_histogram(mention_unpack(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.late_arrivals(_log(spark, tables_dir))


def coverage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.coverage_rollup(mention_unpack(spark, tables_dir))


def approx_distinct_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_distinct_articles(mention_unpack(spark, tables_dir), ["region", "entity"])


def approx_sentiment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_sentiment_quantiles(mention_unpack(spark, tables_dir))


def heavy_hitter_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.heavy_hitters(mention_unpack(spark, tables_dir))


def publisher_slant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who writes how about whom: each publisher's coverage of an entity beside all others'."""
    return cov.publisher_slant(mention_unpack(spark, tables_dir))


def window_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed windows that late mentions change: their figures as published and as they should be."""
    return cov.restatements(ml.unpack(_log(spark, tables_dir), "arrived_at"))


# DuckDB statements over the same tables, stating what the jobs above return.

MENTION_UNPACK_SQL = r"""
WITH f AS (
  SELECT mention_id, string_split(entitysentiment, '---') AS parts, region, timestamp
  FROM mention_log
), p AS (
  SELECT mention_id, parts, region, timestamp,
         CASE WHEN len(parts) >= 2
               AND regexp_full_match(replace(parts[2], '--', '-'),
                                     '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*')
              THEN TRY_CAST(replace(parts[2], '--', '-') AS DOUBLE) END AS sentiment
  FROM f
)
SELECT mention_id, parts[1] AS entity, sentiment, parts[3] AS url, region, timestamp
FROM p WHERE len(parts) >= 3 AND sentiment IS NOT NULL
"""

PACKED_MENTION_AUDIT_SQL = r"""
WITH f AS (SELECT mention_id, string_split(entitysentiment, '---') AS parts FROM mention_log)
SELECT f.mention_id, CAST(len(parts) AS INTEGER) AS fields,
       coalesce(len(parts) >= 2 AND starts_with(parts[2], '--'), false) AS repaired,
       u.mention_id IS NULL AS unreadable
FROM f LEFT JOIN (""" + MENTION_UNPACK_SQL + """) u ON f.mention_id = u.mention_id
"""

_WINDOWED = f"""
SELECT *, make_timestamp(epoch_us(timestamp) - epoch_us(timestamp) % 1800000000) AS window_start
FROM ({MENTION_UNPACK_SQL}) WHERE timestamp IS NOT NULL
"""

WINDOW_COLLECT_SQL = f"""
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, region, entity,
       list(struct_pack(url := url, sentiment := sentiment)
            ORDER BY url NULLS FIRST, sentiment NULLS FIRST) AS mentions,
       count(*) AS n_mentions
FROM ({_WINDOWED}) GROUP BY window_start, region, entity
"""

ENTITY_TIMELINE_SQL = f"""
WITH u AS (
  SELECT region, entity, window_start, url, count(*) AS n, avg(sentiment) AS s
  FROM ({_WINDOWED}) GROUP BY region, entity, window_start, url
)
SELECT region, entity, window_start, CAST(sum(n) AS BIGINT) AS mentions,
       count(url) AS articles, avg(CASE WHEN url IS NOT NULL THEN s END) AS avg_sentiment
FROM u GROUP BY region, entity, window_start
"""

TRENDING_ENTITIES_SQL = f"""
WITH t AS ({ENTITY_TIMELINE_SQL}),
j AS (
  SELECT c.region, c.window_start, c.entity, c.articles, coalesce(p.articles, 0) AS prev_articles
  FROM t c LEFT JOIN t p ON p.region = c.region AND p.entity = c.entity
   AND p.window_start = c.window_start - INTERVAL 30 MINUTE
), r AS (
  SELECT *, row_number() OVER (PARTITION BY region, window_start
                               ORDER BY articles - prev_articles DESC, entity) AS rank FROM j
)
SELECT region, window_start, CAST(rank AS INTEGER) AS rank, entity, articles,
       CAST(prev_articles AS BIGINT) AS prev_articles
FROM r WHERE rank <= 5
"""

TOP_ENTITIES_PER_REGION_SQL = f"""
WITH a AS (
  SELECT region, entity, count(DISTINCT url) AS articles, count(*) AS mentions
  FROM ({MENTION_UNPACK_SQL}) GROUP BY region, entity
), r AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY articles DESC, mentions DESC, entity)
    AS rank FROM a
)
SELECT region, CAST(rank AS INTEGER) AS rank, entity, articles, mentions FROM r WHERE rank <= 10
"""

ENTITY_COOCCURRENCE_SQL = f"""
WITH a AS (SELECT DISTINCT url, entity FROM ({MENTION_UNPACK_SQL}) WHERE url IS NOT NULL)
SELECT x.entity AS entity_a, y.entity AS entity_b, count(*) AS articles
FROM a x JOIN a y ON x.url = y.url AND x.entity < y.entity
GROUP BY x.entity, y.entity HAVING count(*) >= 5
"""

ENTITY_FIRST_SEEN_SQL = f"""
WITH m AS (SELECT * FROM ({MENTION_UNPACK_SQL}) WHERE timestamp IS NOT NULL),
f AS (SELECT region, entity, min(timestamp) AS first_seen, count(*) AS mentions
      FROM m GROUP BY region, entity)
SELECT f.region, f.entity, f.first_seen,
       (SELECT min(url) FROM m WHERE m.region = f.region AND m.entity = f.entity
          AND m.timestamp = f.first_seen) AS first_url,
       f.mentions
FROM f
"""

ENTITY_SESSIONS_SQL = f"""
WITH m AS (SELECT * FROM ({MENTION_UNPACK_SQL}) WHERE timestamp IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                   OR timestamp - lag(timestamp) OVER w >= INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS new
  FROM m WINDOW w AS (PARTITION BY region, entity ORDER BY timestamp)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY region, entity ORDER BY timestamp
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT region, entity, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS mentions, count(DISTINCT url) AS articles
FROM s GROUP BY region, entity, sid
"""

SLIDING_WINDOW_REPORT_SQL = f"""
WITH m AS (SELECT * FROM ({_WINDOWED}) WHERE url IS NOT NULL),
x AS (
  SELECT window_start, region, entity, url, sentiment FROM m
  UNION ALL
  SELECT window_start - INTERVAL 30 MINUTE, region, entity, url, sentiment FROM m
), u AS (
  SELECT window_start, region, entity, url, avg(sentiment) AS s FROM x
  GROUP BY window_start, region, entity, url
)
SELECT window_start, region, entity, count(*) AS articles, avg(s) AS avg_sentiment
FROM u GROUP BY window_start, region, entity
"""

SENTIMENT_HISTOGRAM_SQL = f"""
WITH a AS (
  SELECT region, url, avg(sentiment) AS s FROM ({MENTION_UNPACK_SQL})
  WHERE url IS NOT NULL GROUP BY region, url
)
SELECT region, CAST(least(floor((s + 1) * 5), 9) AS INTEGER) AS bin, count(*) AS articles
FROM a GROUP BY ALL
"""

LATE_ARRIVALS_SQL = """
SELECT region, count(*) AS mentions,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(timestamp) > 900000000) AS late,
       CAST(max(floor((epoch_us(arrived_at) - epoch_us(timestamp)) / 1000000)) AS BIGINT)
         AS max_delay_s
FROM mention_log WHERE timestamp IS NOT NULL GROUP BY region
"""

COVERAGE_ROLLUP_SQL = f"""
WITH m AS ({MENTION_UNPACK_SQL})
SELECT 2 AS level, region, entity, count(*) AS mentions, count(DISTINCT url) AS articles
FROM m GROUP BY region, entity
UNION ALL
SELECT 1, region, NULL, count(*), count(DISTINCT url) FROM m GROUP BY region
UNION ALL
SELECT 0, NULL, NULL, count(*), count(DISTINCT url) FROM m
"""

# Exact distinct counts; the approximate job is checked against these within its error bound.
EXACT_DISTINCT_ARTICLES_SQL = f"""
SELECT region, entity, CAST(count(DISTINCT url) AS DOUBLE) AS articles_est
FROM ({MENTION_UNPACK_SQL}) WHERE url IS NOT NULL GROUP BY region, entity
"""

# The mentions of MENTION_UNPACK_SQL with the time each arrived.
_ARRIVALS = MENTION_UNPACK_SQL.replace("region, timestamp", "region, timestamp, arrived_at")

WINDOW_RESTATEMENT_SQL = f"""
WITH m AS (
  SELECT *, make_timestamp(epoch_us(timestamp) - epoch_us(timestamp) % 1800000000) AS window_start
  FROM ({_ARRIVALS}) WHERE timestamp IS NOT NULL
), closed AS (
  SELECT w.window_start, min(m.arrived_at) AS closed_at
  FROM (SELECT DISTINCT window_start FROM m) w
  JOIN m ON epoch_us(m.timestamp) >= epoch_us(w.window_start) + 2700000000
  GROUP BY w.window_start
), u AS (
  SELECT window_start, region, entity, url, avg(sentiment) AS s,
         count(*) FILTER (WHERE arrived_at > closed_at) AS late,
         count(*) FILTER (WHERE NOT coalesce(arrived_at > closed_at, false)) AS in_time,
         avg(sentiment) FILTER (WHERE NOT coalesce(arrived_at > closed_at, false)) AS published
  FROM m JOIN closed USING (window_start) WHERE closed_at IS NOT NULL
  GROUP BY window_start, region, entity, url
)
SELECT window_start, region, entity, CAST(sum(late) AS BIGINT) AS late_mentions,
       count(url) FILTER (WHERE in_time > 0) AS published_articles, count(url) AS articles,
       avg(published) FILTER (WHERE url IS NOT NULL) AS published_sentiment,
       avg(s) FILTER (WHERE url IS NOT NULL) AS avg_sentiment
FROM u GROUP BY window_start, region, entity HAVING sum(late) > 0
"""

PUBLISHER_SLANT_SQL = f"""
WITH p AS (
  SELECT *, regexp_replace(lower(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's')), '^www\\.', '') AS publisher
  FROM ({MENTION_UNPACK_SQL})
), t AS (
  SELECT publisher, entity, url, avg(sentiment) AS tone FROM p WHERE publisher != ''
  GROUP BY publisher, entity, url
), k AS (SELECT DISTINCT publisher, entity FROM t)
SELECT k.publisher, k.entity,
       count(*) FILTER (t.publisher = k.publisher), avg(tone) FILTER (t.publisher = k.publisher),
       count(*) FILTER (t.publisher != k.publisher), avg(tone) FILTER (t.publisher != k.publisher)
FROM k JOIN t ON k.entity = t.entity GROUP BY k.publisher, k.entity
"""
