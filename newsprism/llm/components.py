"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as (node, component), from links (a, b).

    Each round gives every node the least of itself and its neighbours, and replaces both ends of
    every link by what they got. Nodes with many links shrink to one before the next round, and
    the number of rounds grows with the logarithm of the longest path.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    labels = None
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy(F.col("a").alias("old")).agg(
            F.least(F.min("b"), F.col("old")).alias("new")), "least-neighbours")
        if labels is None:
            labels = least.select(F.col("old").alias("node"), F.col("new").alias("component"))
        else:
            labels = stored(labels.join(least, F.col("component") == F.col("old"), "left").select(
                "node", F.coalesce("new", "component").alias("component")), "components")
        ends = links.join(least, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        ends = ends.join(least, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
        links = stored(ends.where("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return labels
