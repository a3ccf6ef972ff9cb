"""Language resources of any size, cut down to the entries that an article can use.

Small resources travel as literals in the plan (``sources.resources``). Larger ones are joined: the
distinct words and entity candidates of each text meet the resource tables by hash, and what they
find returns to the article as columns. From there on all text operators work as they do with
literals, and give the same results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.catalog import read_table
from newsprism.config import MAX_RESOURCE_ROWS
from newsprism.functions import text as tx
from newsprism.sources.resources import LanguageResources

# The column that holds a term in each table of terms, and the article column for what was found.
TERM_COLUMNS = {"stop_words": "word", "lexicon": "token", "negators": "word"}
_FOUND = {name: f"_{name}_found" for name in TERM_COLUMNS}


class MatchedResources(LanguageResources):
    """Resources that stand in columns of the articles, as ``match_resources`` adds them."""

    def stop_words_sql(self) -> str:
        return f"map(lang, {_FOUND['stop_words']})"

    def negators_sql(self) -> str:
        return f"map(lang, {_FOUND['negators']})"

    def lexicon_value_sql(self, token: str, lang: str = "lang") -> str:
        return f"try_element_at({_FOUND['lexicon']}, {token})"


def _terms_sql() -> str:
    """SQL: the distinct terms of a body that a resource may list.

    These are its words and its entity candidates, trimmed and in lower case.
    """
    candidates = (f"flatten(transform({tx.sentence_parts(tx.clean_body('body'))}, s -> transform("
                  f"regexp_extract_all(s, {tx.lit(tx.ENTITY_CANDIDATE)}, 0), "
                  f"c -> lower({tx.trim_unicode('c')}))))")
    return f"array_union({tx.words('body')}, {candidates})"


def _entries(tables: dict[str, DataFrame]) -> DataFrame:
    """All resource tables as one, with a row for each language and term."""
    parts = [table.select(
        "lang", F.col(TERM_COLUMNS[name]).alias("term"),
        (F.col("polarity_milli").cast("int") if name == "lexicon" else F.lit(None).cast("int")
         ).alias("value"),
        *[F.lit(name == other).alias(other) for other in TERM_COLUMNS])
        for name, table in tables.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("lang", "term").agg(
        F.max("value").alias("value"), *[F.max(name).alias(name) for name in TERM_COLUMNS])


def match_resources(articles: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Adds to each article what the resource ``tables`` say about its own terms.

    ``articles`` have a ``body`` and a ``lang``, ``tables`` are any of stop_words, lexicon and
    negators. Equal texts are looked up once. No row gathers more than the terms of one text; terms
    that most texts share are left to adaptive execution, which splits such keys. Articles without a
    body, or without a listed term, get empty columns.
    """
    key = F.sha2(F.concat_ws("\n", "lang", "body"), 256)
    texts = articles.where(F.col("body").isNotNull()).select(
        key.alias("_text"), "lang", "body").dropDuplicates(["_text"])
    found = (texts.select("_text", "lang", F.explode(F.expr(_terms_sql())).alias("term"))
             .join(_entries(tables), ["lang", "term"])
             .groupBy("_text").agg(
                 F.map_from_entries(F.collect_list(F.when(
                     F.col("value").isNotNull(), F.struct("term", "value")))).alias(_FOUND["lexicon"]),
                 *[F.collect_list(F.when(F.col(name), F.col("term"))).alias(_FOUND[name])
                   for name in ("stop_words", "negators")]))
    empty = {"lexicon": "cast(map() AS map<string,int>)"}
    return articles.withColumn("_text", key).join(found, "_text", "left").select(
        *articles.columns,
        *[F.coalesce(column, F.expr(empty.get(name, "cast(array() AS array<string>)"))).alias(column)
          for name, column in _FOUND.items()])


def with_resources(spark: SparkSession, tables_dir: str, articles: DataFrame, names,
                   limit: int = MAX_RESOURCE_ROWS) -> tuple[DataFrame, LanguageResources]:
    """Articles and the resources ``names`` to analyse them with, whatever size these have.

    Tables of up to ``limit`` rows become literals, with the articles as they are; if one is larger,
    all are joined.
    """
    tables = {name: read_table(spark, tables_dir, name) for name in names}
    if all(table.limit(limit + 1).count() <= limit for table in tables.values()):
        return articles, LanguageResources.from_tables(**tables, limit=limit)
    return match_resources(articles, tables), MatchedResources()
