"""Mixes sources to target weights by repeating and sampling whole documents.

Each source gets a target number of words. Its repetition rate is that target over the words it
has: every document is taken floor(rate) times, and once more with the remaining fraction as
its probability, drawn from a hash of the document and a seed. Reruns draw the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.llm.storage import stored

# Words stand between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Weights dealt to the sources in their order, over and over.
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0


def n_words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most_repeats: float = MOST_REPEATS
                   ) -> DataFrame:
    """Target words of each source, from rows (source, source_size), one per source.

    Sources in code-point order, null last, get ``weights`` in turn and share ``total_share`` of
    all words. No target exceeds ``most_repeats`` times its source; the excess goes to the others
    by weight until none exceeds it. Sources that reach their bound first come first when they
    are ordered by bound over weight, so one running sum finds where the sharing settles.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    settled_first = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = settled_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    deal = F.element_at(F.array(*map(F.lit, weights)),
                        ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    level = ((total_share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("weight", deal)
            .withColumn("bound", F.col("source_size") * F.lit(most_repeats))
            .withColumn("ratio", F.col("bound") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min_by("level", F.when(F.col("level") <= F.col("ratio"),
                                                          F.col("ratio"))).over(everything))
            .select("source", "source_size", F.least(
                "bound", F.coalesce(F.col("level") * F.col("weight"), F.col("bound")))
                .alias("target")))


def _with_copies(docs: DataFrame, columns: list[str], seed: int, weights: tuple[float, ...],
                 total_share: float, most_repeats: float) -> DataFrame:
    """``columns`` of each document as struct doc, with its source's share and its copies."""
    size = n_words(F.col("text"))
    sources = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    # A small stored table, which Spark sends to the documents; a large one is joined by sorting.
    targets = stored(source_targets(sources, weights, total_share, most_repeats), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # The top 53 bits of the hash as a number from 0 up to 1.
    uniform = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    return (docs.select(F.struct(*columns).alias("doc"), size.alias("size"),
                        F.col("source").alias("own_source"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
            .join(targets, F.col("own_source").eqNullSafe(F.col("source")))
            .withColumn("rate", rate)
            .withColumn("copies", (F.floor("rate") + (
                uniform < F.col("rate") - F.floor("rate")).cast("int")).cast("int")))


def copies_taken(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
                 total_share: float = TOTAL_SHARE, most_repeats: float = MOST_REPEATS
                 ) -> DataFrame:
    """One row per document with the number of copies that the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Null and empty
    texts have size 0; documents without a source form a source of their own. Rows that repeat a
    doc_id and a text are drawn alike.

    Returns doc_id, size, source, source_size, target, copies and taken (words, repeats counted).
    """
    return (_with_copies(docs, ["doc_id"], seed, weights, total_share, most_repeats)
            .select("doc.doc_id", "size", "source", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mix_sources(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
                total_share: float = TOTAL_SHARE, most_repeats: float = MOST_REPEATS
                ) -> DataFrame:
    """The mixed corpus: each document, with all its columns, as often as the mix takes it."""
    return (_with_copies(docs, docs.columns, seed, weights, total_share, most_repeats)
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("doc.*"))
