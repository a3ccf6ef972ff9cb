"""Approximate aggregates with bounded state: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Binary logarithm of the registers of a distinct-count sketch: a standard error below 1%.
DISTINCT_LG_REGISTERS = 14
# Accuracy of the quantile sketch: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Counters of the frequent-items sketch, however many entities there are.
TRACKED_ITEMS = 50_000


def approx_distinct_articles(mentions: DataFrame, keys: list[str],
                             lg_registers: int = DISTINCT_LG_REGISTERS) -> DataFrame:
    """Estimated distinct non-null URLs per group, from mergeable HyperLogLog sketches.

    A group with few URLs has a sketch of a few bytes, which matters where most groups are small.
    """
    sketch = F.hll_sketch_agg("url", lg_registers)
    return mentions.where(F.col("url").isNotNull()).groupBy(*keys).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("articles_est"))


def approx_sentiment_quantiles(mentions: DataFrame,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per region: exact row count and approximate median and 90th percentile of sentiment."""
    q = F.percentile_approx("sentiment", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return mentions.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "region", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_hitters(mentions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Entities holding more than ``min_share`` of all rows, with their estimated share.

    One pass with a frequent-items sketch of TRACKED_ITEMS counters, whose counts are off by
    less than a thousandth of all rows. Entities from 95% of the share on are reported, so
    none above it is missed and none below 90% gets in.
    """
    top = F.expr(f"approx_top_k(entity, {int(1.2 / min_share)}, {TRACKED_ITEMS})")
    found = mentions.agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    share = F.col("item.count") / F.col("n")
    return (found.select("n", F.explode("top").alias("item"))
            .select(F.col("item.item").alias("entity"), share.cast("double").alias("share_est"))
            .where(F.col("share_est") > 0.95 * min_share))
