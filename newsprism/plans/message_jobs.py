"""Jobs over the topic records (``news_messages``): decoding, rejects, routing and delivery stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsprism.catalog import read_table
from newsprism.config import use_utc
from newsprism.sources import messages as msg


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "news_messages")


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.decode(_records(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.rejects(_records(spark, tables_dir))


def region_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.route(msg.decode(_records(spark, tables_dir))).select(
        "partition", "offset", "region", "lang")


def ingest_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = msg.parse_records(_records(spark, tables_dir))
    return msg.ingest_lag(parsed.where(parsed.reject_reason.isNull()))


def resent_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = msg.parse_records(_records(spark, tables_dir))
    return msg.resent(parsed.where(parsed.reject_reason.isNull()))


# DuckDB statements over the same tables, stating what the jobs above return.

_PARSED_SQL = r"""
WITH t AS (
  SELECT partition, "offset", timestamp AS broker_time, value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM news_messages
), o AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_object
  FROM t
), j AS (
  SELECT *, CASE WHEN is_object THEN txt END AS obj FROM o
), f AS (
  SELECT *, json_extract_string(obj, '$.timestamp') AS ts_text FROM j
)
SELECT partition, "offset", broker_time, value,
       json_extract_string(obj, '$.body') AS body,
       json_extract_string(obj, '$.title') AS title,
       json_extract_string(obj, '$.summary') AS summary,
       json_extract_string(obj, '$.region') AS region,
       CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
            THEN try_strptime(replace(replace(ts_text, 'T', ' '), 'Z', ''),
                              ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END AS timestamp,
       json_extract_string(obj, '$.rawCategory') AS rawCategory,
       json_extract_string(obj, '$.url') AS url,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT is_object THEN 'bad_json'
            WHEN ts_text IS NOT NULL
             AND NOT coalesce(regexp_full_match(ts_text,
                   '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?'), false)
              THEN 'bad_timestamp' END AS reason
FROM f
"""

MESSAGE_DECODE_SQL = f"""
SELECT partition, "offset", body, title, summary, region, timestamp, rawCategory, url
FROM ({_PARSED_SQL}) WHERE reason IS NULL
"""

MESSAGE_REJECTS_SQL = f"""
SELECT partition, "offset", reason FROM ({_PARSED_SQL}) WHERE reason IS NOT NULL
"""

REGION_LANGUAGE_SQL = f"""
SELECT partition, "offset", region,
       CASE region WHEN 'brazil' THEN 'pt' WHEN 'united states' THEN 'en' ELSE 'es' END AS lang
FROM ({MESSAGE_DECODE_SQL}) WHERE region IS NOT NULL AND region <> 'canada'
"""

INGEST_LAG_STATS_SQL = f"""
WITH l AS (
  SELECT region, CAST(floor((epoch_us(broker_time) - epoch_us(timestamp)) / 1000000) AS BIGINT)
           AS lag_s
  FROM ({_PARSED_SQL}) WHERE reason IS NULL AND timestamp IS NOT NULL
)
SELECT region, count(*) AS articles, count(*) FILTER (WHERE lag_s > 900) AS late_articles,
       max(lag_s) AS max_lag_s, avg(lag_s) AS mean_lag_s
FROM l GROUP BY region
"""

RESENT_ARTICLES_SQL = f"""
SELECT url, count(*) AS deliveries, count(DISTINCT value) AS distinct_values,
       min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM ({_PARSED_SQL}) WHERE reason IS NULL AND url IS NOT NULL
GROUP BY url HAVING count(*) >= 2
"""
