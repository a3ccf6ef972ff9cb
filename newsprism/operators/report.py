"""Roll-up of retained window state into the per-country entity report and its serving tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.config import WEIGHT_MAX, WEIGHT_MIN
from newsprism.operators.numbering import number_within
from newsprism.sources.lasting import LastingTable


def article_sentiment(state: DataFrame) -> DataFrame:
    """Pool each URL's mentions across the retained windows and take their mean.

    One row per (region, entity, url): mentions = pooled mention count,
    sentiment = pooled sum / mentions (0.0 when there are none).
    """
    pooled = state.groupBy("region", "entity", "url").agg(
        F.sum("sentiment_sum").alias("_sum"), F.sum("mentions").cast("long").alias("mentions"))
    return pooled.select(
        "region", "entity", "url",
        F.coalesce(F.try_divide(F.col("_sum"), F.col("mentions")), F.lit(0.0)).alias("sentiment"),
        "mentions",
    )


def entity_report(articles: DataFrame) -> DataFrame:
    """Per (region, entity): value = distinct articles, avg_sentiment = mean of article means."""
    return articles.groupBy("region", "entity").agg(
        F.count(F.lit(1)).alias("value"),
        F.avg("sentiment").alias("avg_sentiment"),
    )


def country_report(report: DataFrame, articles: DataFrame) -> DataFrame:
    """Nest the report as one row per country.

    entities = (name, value, url_sentiments, avg_sentiment) ordered by value
    descending then name; url_sentiments = (url, sentiment) ordered by url.
    The nesting is the last step, over the already reduced report.
    """
    per_entity = articles.groupBy("region", "entity").agg(
        F.sort_array(F.collect_list(F.struct("url", "sentiment"))).alias("url_sentiments"))
    entities = report.join(per_entity, ["region", "entity"], "left").select(
        "region",
        F.struct(
            (-F.col("value")).alias("_order"),
            F.col("entity").alias("name"),
            F.col("value"),
            F.coalesce(F.col("url_sentiments"),
                       F.array().cast("array<struct<url:string,sentiment:double>>")
                       ).alias("url_sentiments"),
            F.col("avg_sentiment"),
        ).alias("e"),
    )
    nested = entities.groupBy("region").agg(F.sort_array(F.collect_list("e")).alias("es"))
    return nested.select(
        F.col("region").alias("country"),
        F.transform(
            "es",
            lambda e: F.struct(
                e["name"].alias("name"), e["value"].alias("value"),
                e["url_sentiments"].alias("url_sentiments"),
                e["avg_sentiment"].alias("avg_sentiment")),
        ).alias("entities"),
    )


def article_drilldown(articles: DataFrame) -> DataFrame:
    """Number each entity's articles from 1 in ascending URL order."""
    return number_within(articles, ["region", "entity"], F.col("url").asc_nulls_last(), "rank").select(
        "region", "entity", "rank", "url", "sentiment")


def _escaped(text: F.Column) -> F.Column:
    """Text for a page: each character that HTML gives a meaning is written as a reference."""
    for character, written in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                               ("'", "&#39;")):
        text = F.replace(text, F.lit(character), F.lit(written))
    return text


def entity_summary_text(report: DataFrame, articles: DataFrame) -> DataFrame:
    """HTML text per (region, entity): name, article count, average and the numbered links.

    An article without a URL still gets its link.
    """
    def link(article: F.Column, place: F.Column) -> F.Column:
        return F.concat(article["opening"], (place + 1).cast("string"),
                        F.lit("</a> - Sentiment: "), article["sentiment"].cast("string"))

    opening = F.concat(F.lit('<a href="'), _escaped(F.coalesce("url", F.lit(""))), F.lit('">Notícia '))
    in_order = F.struct(F.col("url").isNull().alias("last"), "url", opening.alias("opening"), "sentiment")
    links = articles.groupBy(F.col("region").alias("_region"), F.col("entity").alias("_entity")).agg(
        F.transform(F.array_sort(F.collect_list(in_order)), link).alias("links"))
    summary = F.concat(
        F.lit('<div class="tooltip-title">'), _escaped(F.col("entity")),
        F.lit("</div>Count: &nbsp;&nbsp;"), F.col("value").cast("string"),
        F.lit("<br>Average sentiment: &nbsp;&nbsp;"), F.col("avg_sentiment").cast("string"),
        F.lit("<br>"), F.array_join("links", "<br>"))
    return (report.join(links, F.col("region").eqNullSafe(F.col("_region"))
                        & F.col("entity").eqNullSafe(F.col("_entity")))
            .select("region", "entity", F.col("value").alias("articles"), summary.alias("summary")))


def display_country(region) -> F.Column:
    """Region text with the first letter of each space-separated word upper-cased."""
    return F.initcap(region)


def wordcloud_weights(report: DataFrame, low: float = WEIGHT_MIN,
                      high: float = WEIGHT_MAX) -> DataFrame:
    """Map each entity's article count linearly onto [low, high] within its region.

    The per-region bounds come from an aggregate combined map-side and are
    joined back (one row per region, broadcast by adaptive execution when
    small), so a region holding most entities is never gathered in one task.
    """
    bounds = report.groupBy("region").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    weight = F.when(hi == lo, F.lit((low + high) / 2.0)).otherwise(
        F.lit(low) + F.lit(high - low) * (F.col("value") - lo) / (hi - lo))
    return report.join(bounds, "region").select(
        "region", "entity", display_country(F.col("region")).alias("country"),
        "value", weight.cast("double").alias("weight"))


COUNTRY_SCHEMA = ("country string, entities array<struct<name:string,value:bigint,"
                  "url_sentiments:array<struct<url:string,sentiment:double>>,avg_sentiment:double>>")


def publish_report(articles: DataFrame, path: str) -> None:
    """Publish the nested report as JSON lines, one per country, in place of the previous one."""
    country_publisher(articles.sparkSession, path)(articles)


def country_publisher(spark: SparkSession, path: str) -> Callable[..., None]:
    """Function that publishes the nested report of ``articles`` below ``path``, again and again.

    Each report is a new folder, and its readers move on to it in one step once it is complete. A
    report of a numbered micro-batch is published once.
    """
    published = LastingTable(spark, path, COUNTRY_SCHEMA, "json")

    def publish(articles: DataFrame, number: int | None = None) -> None:
        number = published.latest().number + 1 if number is None else number
        published.replace(number, country_report(entity_report(articles), articles))
    return publish


def published_report(spark: SparkSession, path: str) -> DataFrame:
    """The nested report as it was last published, without rows where there was none yet."""
    return LastingTable(spark, path, COUNTRY_SCHEMA, "json").read()
