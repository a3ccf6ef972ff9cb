"""Roll-up jobs over the closed-window lines table (``window_lines``).

Every job reads the whole table and recomputes its answer from the lines:
parse and unzip, per-URL partial sums, retention of the latest two windows,
pooling per article and the per-country entity report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsprism.catalog import read_table
from newsprism.config import RETENTION_SECONDS, scratch_dir, use_utc
from newsprism.operators import report as rpt
from newsprism.operators import windows as win
from newsprism.sources import window_lines as wl


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "window_lines")


def window_rows_unzip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (file, line_no, pos) mention of every usable window line."""
    return wl.unzip_lines(_lines(spark, tables_dir))


def window_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window lines that give no mentions, with the reason, line by line."""
    return wl.reject_lines(_lines(spark, tables_dir))


def window_url_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of all lines: per (region, window_start, entity, url) sums and counts."""
    return win.url_partials(window_rows_unzip(spark, tables_dir))


def window_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct articles per (region, window_start, entity)."""
    return win.article_counts(window_url_partials(spark, tables_dir))


def retained_state(mentions: DataFrame) -> DataFrame:
    """State of ``mentions`` limited to the windows the report keeps."""
    return win.retain(win.url_partials(mentions), win.latest_window_start(mentions))


def window_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State rows within 1800 s of the newest window start seen anywhere."""
    mentions = window_rows_unzip(spark, tables_dir)
    return retained_state(mentions).select(
        "region", "window_start", "entity", "url", "sentiment_sum", "mentions")


def article_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (region, entity, url): pooled mean sentiment across retained windows."""
    return rpt.article_sentiment(window_retention(spark, tables_dir))


def entity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: per (region, entity) distinct articles and mean article sentiment."""
    return rpt.entity_report(article_sentiment(spark, tables_dir))


def country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested report, one row per country, as published in a fresh folder."""
    return publish_country_report(spark, tables_dir,
                                  os.path.join(scratch_dir(spark, "country-report"), "report"))


def publish_country_report(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Build the nested report and publish it as JSON lines at ``path``, replacing the old one."""
    rpt.publish_report(article_sentiment(spark, tables_dir), path)
    return rpt.published_report(spark, path)


def entity_summary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text that the page shows for each entity: its count, average and article links."""
    articles = article_sentiment(spark, tables_dir)
    return rpt.entity_summary_text(rpt.entity_report(articles), articles)


def article_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's articles numbered from 1 by URL, with their sentiment."""
    return rpt.article_drilldown(article_sentiment(spark, tables_dir))


def wordcloud_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word weights 12..24 per region with a display country name."""
    return rpt.wordcloud_weights(entity_report(spark, tables_dir))


def state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge saved state (lines up to the middle batch) with the rows of later lines.

    The split point is floor((smallest + largest batch_id) / 2); the result
    equals the state of all lines at once, whatever the split.
    """
    mentions = window_rows_unzip(spark, tables_dir)
    bounds = mentions.select(F.floor((F.min("batch_id") + F.max("batch_id")) / 2)).scalar()
    saved = win.url_partials(mentions.where(F.col("batch_id") <= bounds))
    new_rows = mentions.where(F.col("batch_id") > bounds)
    return win.merge_state(saved, new_rows)


def rolling_report_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as it stood after each batch of lines, for audit and back-testing.

    After batch b the state holds lines with batch_id <= b, retained from the
    newest window start among them. A state row (first contributed by batch
    c, window start s) belongs to the report after b when c <= b and s is
    within the retention span of that batch's newest start. Batches are matched
    to state rows by an equi-join on 1800-second buckets of the newest start,
    so only rows that are part of some report are ever produced.
    """
    mentions = window_rows_unzip(spark, tables_dir).where(F.col("sentiment").isNotNull())
    per_batch = mentions.groupBy("batch_id", *win.STATE_KEYS).agg(
        F.sum("sentiment").alias("sentiment_sum"), F.count(F.lit(1)).alias("mentions"))
    # Newest window start after each batch: a running max over the (small) list of batches,
    # which also holds batches whose lines were all rejected.
    lines = _lines(spark, tables_dir)
    batch_max = window_rows_unzip(spark, tables_dir).groupBy("batch_id").agg(
        F.max("window_start").alias("_max_start"))
    all_batches = lines.select("batch_id").distinct().join(batch_max, "batch_id", "left")
    span_us = RETENTION_SECONDS * 1_000_000
    after = all_batches.select(
        F.col("batch_id").alias("after_batch"),
        F.max("_max_start").over(
            Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
        ).alias("latest"),
    ).withColumn("_bucket", F.floor(F.unix_micros("latest") / span_us))
    start_us = F.unix_micros("window_start")
    rows = per_batch.withColumn(
        "_bucket", F.explode(F.array(F.floor(start_us / span_us), F.floor(start_us / span_us) + 1)))
    joined = rows.join(after, "_bucket").where(
        (F.col("batch_id") <= F.col("after_batch"))
        & (F.unix_micros("latest") - start_us <= span_us)
        & (F.unix_micros("latest") >= start_us)
    )
    pooled = joined.groupBy("after_batch", "region", "entity", "url").agg(
        F.sum("sentiment_sum").alias("_sum"), F.sum("mentions").alias("_n"))
    articles = pooled.select(
        "after_batch", "region", "entity",
        F.coalesce(F.try_divide(F.col("_sum"), F.col("_n")), F.lit(0.0)).alias("sentiment"))
    return articles.groupBy("after_batch", "region", "entity").agg(
        F.count(F.lit(1)).alias("value"), F.avg("sentiment").alias("avg_sentiment"))


# DuckDB statements over the same tables (views named after them), stating what
# the jobs above return; the tests compare each job with its statement.

WINDOW_LINES_PARSED_SQL = """
WITH objects AS (
  SELECT batch_id, file, line_no,
         CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
              THEN line END AS j,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)
           AS is_object
  FROM window_lines
)
SELECT batch_id, file, line_no,
       try_strptime(json_extract_string(j, '$.window.start'),
                    ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ',
                     '%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S']) AS window_start,
       json_extract_string(j, '$.region') AS region,
       json_extract_string(j, '$.entity') AS entity,
       CASE WHEN json_type(j, '$."collect_list(sentiment)"') = 'ARRAY'
            THEN json_extract_string(j, '$."collect_list(sentiment)"[*]') END AS sents,
       CASE WHEN json_type(j, '$."collect_list(url)"') = 'ARRAY'
            THEN json_extract_string(j, '$."collect_list(url)"[*]') END AS urls,
       is_object
FROM objects
"""

WINDOW_LINES_REASON_SQL = f"""
SELECT *,
       CASE WHEN NOT is_object THEN 'bad_json'
            WHEN window_start IS NULL THEN 'bad_window'
            WHEN region IS NULL OR entity IS NULL OR sents IS NULL OR urls IS NULL
              THEN 'missing_field'
            WHEN len(sents) <> len(urls) THEN 'unequal_arrays'
            WHEN len(urls) = 0 THEN 'empty_arrays' END AS reason
FROM ({WINDOW_LINES_PARSED_SQL})
"""

WINDOW_ROWS_UNZIP_SQL = f"""
SELECT file, line_no, CAST(i - 1 AS INTEGER) AS pos, batch_id, window_start, region, entity,
       urls[i] AS url, TRY_CAST(replace(sents[i], '--', '-') AS DOUBLE) AS sentiment
FROM ({WINDOW_LINES_REASON_SQL}) l,
     LATERAL (SELECT unnest(generate_series(1, len(l.urls))) AS i)
WHERE reason IS NULL
"""

WINDOW_LINE_REJECTS_SQL = f"""
SELECT file, line_no, batch_id, reason FROM ({WINDOW_LINES_REASON_SQL}) WHERE reason IS NOT NULL
"""

WINDOW_URL_PARTIALS_SQL = f"""
SELECT region, window_start, entity, url, sum(sentiment) AS sentiment_sum,
       count(*) AS mentions
FROM ({WINDOW_ROWS_UNZIP_SQL}) WHERE sentiment IS NOT NULL
GROUP BY region, window_start, entity, url
"""

WINDOW_ARTICLE_COUNTS_SQL = f"""
SELECT region, window_start, entity, count(DISTINCT url) AS articles
FROM ({WINDOW_URL_PARTIALS_SQL}) GROUP BY region, window_start, entity
"""

WINDOW_RETENTION_SQL = f"""
SELECT p.region, p.window_start, p.entity, p.url, p.sentiment_sum, p.mentions
FROM ({WINDOW_URL_PARTIALS_SQL}) p,
     (SELECT max(window_start) AS latest FROM ({WINDOW_ROWS_UNZIP_SQL})) m
WHERE epoch_us(m.latest) - epoch_us(p.window_start) <= 1800000000
"""

ARTICLE_SENTIMENT_SQL = f"""
SELECT region, entity, url, coalesce(sum(sentiment_sum) / sum(mentions), 0.0) AS sentiment,
       CAST(sum(mentions) AS BIGINT) AS mentions
FROM ({WINDOW_RETENTION_SQL}) GROUP BY region, entity, url
"""

ENTITY_REPORT_SQL = f"""
SELECT region, entity, count(*) AS value, avg(sentiment) AS avg_sentiment
FROM ({ARTICLE_SENTIMENT_SQL}) GROUP BY region, entity
"""

ARTICLE_DRILLDOWN_SQL = f"""
SELECT region, entity,
       CAST(row_number() OVER (PARTITION BY region, entity ORDER BY url NULLS LAST) AS INTEGER)
         AS rank, url, sentiment
FROM ({ARTICLE_SENTIMENT_SQL})
"""

WORDCLOUD_WEIGHTS_SQL = f"""
SELECT region, entity,
       array_to_string(list_transform(string_split(region, ' '),
           lambda w: upper(w[1]) || lower(w[2:])), ' ') AS country,
       value,
       CASE WHEN max(value) OVER (PARTITION BY region) = min(value) OVER (PARTITION BY region)
            THEN 18.0
            ELSE 12.0 + 12.0 * (value - min(value) OVER (PARTITION BY region))
                 / (max(value) OVER (PARTITION BY region) - min(value) OVER (PARTITION BY region))
       END AS weight
FROM ({ENTITY_REPORT_SQL})
"""

STATE_MERGE_SQL = WINDOW_URL_PARTIALS_SQL
