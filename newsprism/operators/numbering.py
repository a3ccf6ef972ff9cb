"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, keys: list[str], order: Column, name: str) -> DataFrame:
    """Adds ``name``: each row's place, from 1, within its group of ``keys`` in the given order.

    Rows are dealt to partitions by ranges of key and order, so a group that holds most rows is
    numbered by many tasks, each from where the one before it ends. The dealt rows are checkpointed:
    a task that runs again finds the same ones. Null keys form groups like any other.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, *keys, order).withColumn(
        "_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a partition can have begun before it: there are fewer such rows than
    # partitions, so they are broadcast.
    begun = (dealt.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
             .withColumn("_before", F.sum("_n").over(earlier)).where("_before > 0")
             .select(F.col("_part").alias("_begun_part"), "_before",
                     F.struct(*keys).alias("_begun_group")))
    place = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(order))
    return dealt.withColumn(name, place).join(
        F.broadcast(begun), (F.col("_part") == F.col("_begun_part"))
        & F.struct(*keys).eqNullSafe(F.col("_begun_group")), "left").select(
        *rows.columns, (F.col(name) + F.coalesce("_before", F.lit(0))).cast("int").alias(name))
