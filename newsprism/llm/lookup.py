"""Joins that bring documents together with findings about some of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.storage import stored

# Documents are dealt to so many slots; a join leaves out slots without a match beforehand.
_SLOTS = 1 << 20


def _slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(_SLOTS)).cast("int")


def with_ids_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose doc_id is among those of ``rows``.

    Slots go to every task and keep most other texts out of the join.
    """
    ids = rows.select("doc_id").dropna().distinct()
    slots = F.broadcast(stored(ids.select(_slot().alias("slot")).distinct(), "slots"))
    return (docs.join(slots, _slot() == F.col("slot"), "left_semi")
            .join(ids, "doc_id", "left_semi"))


def text_tag() -> Column:
    """Tells texts apart that have the same doc_id."""
    return F.hash("text").alias("tag")


def with_findings(docs: DataFrame, rows: DataFrame, columns: list[str], everything: bool
                  ) -> DataFrame:
    """Adds to each document (doc_id, tag, text) the list of its ``rows`` as ``found``.

    ``rows`` name their document by doc_id and tag. The slots of their documents, a million at
    most, go to every task and keep most texts without a finding out of the join. These texts
    are returned with a null list if ``everything`` is asked for, else not at all.
    """
    slots = F.broadcast(stored(rows.select(_slot().alias("slot")).distinct(), "slots"))
    docs = docs.select("doc_id", text_tag(), "text")
    lists = (rows.groupBy(F.col("doc_id").alias("of"), F.col("tag").alias("of_tag"))
             .agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("found")))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("tag") == F.col("of_tag"))
    joined = (docs.join(slots, _slot() == F.col("slot"), "left_semi")
              .join(lists, same, "left" if everything else "inner").drop("of", "of_tag"))
    if not everything:
        return joined
    return joined.unionByName(docs.join(slots, _slot() == F.col("slot"), "left_anti"),
                              allowMissingColumns=True)


def keeping(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents, with all their columns, after ``decisions`` (doc_id, tag, kept).

    A document that a decision names goes, or stays in one row only where kept is true. Those that
    no decision names stay as they are.
    """
    slots = F.broadcast(stored(decisions.select(_slot().alias("slot")).distinct(), "slots"))
    docs = docs.select(F.struct("*").alias("doc"), "doc_id", text_tag())
    decisions = decisions.select(F.col("doc_id").alias("of"), F.col("tag").alias("of_tag"), "kept")
    named = docs.join(slots, _slot() == F.col("slot"), "left_semi").join(
        decisions, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("tag") == F.col("of_tag")), "left")
    return (docs.join(slots, _slot() == F.col("slot"), "left_anti").select("doc")
            .unionByName(named.where("kept is null").select("doc"))
            .unionByName(named.where("kept").dropDuplicates(["doc_id", "tag"]).select("doc"))
            .select("doc.*"))
