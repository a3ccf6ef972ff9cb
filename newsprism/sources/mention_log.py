"""The mention log: one packed ``ENTITY---POLARITY---URL`` text per entity occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions import packed as pk


def _with_fields(log: DataFrame) -> DataFrame:
    parts = pk.split_packed(F.col("entitysentiment"))
    return log.withColumn("_parts", parts).withColumn(
        "_polarity", pk.polarity_of_field(pk.field(F.col("_parts"), 1)))


def unpack(log: DataFrame, *more: str) -> DataFrame:
    """Typed mentions from packed text, keeping the legacy split behaviour.

    entity = field 1 (not trimmed), sentiment = field 2 with '--' repaired,
    url = field 3 (later fields dropped). Rows with fewer than three fields or
    an unreadable polarity are left out. ``more`` names columns of the log to keep.
    """
    f = _with_fields(log)
    return f.where((F.size("_parts") >= 3) & F.col("_polarity").isNotNull()).select(
        "mention_id",
        pk.field(F.col("_parts"), 0).alias("entity"),
        F.col("_polarity").alias("sentiment"),
        pk.field(F.col("_parts"), 2).alias("url"),
        "region", "timestamp", *more,
    )


def readable(log: DataFrame) -> DataFrame:
    """The packed rows, with their own columns, that ``unpack`` gives a mention for."""
    return _with_fields(log).where(
        (F.size("_parts") >= 3) & F.col("_polarity").isNotNull()).select(*log.columns)


def audit(log: DataFrame) -> DataFrame:
    """Separator collisions per row: field count, doubled-minus repair, unreadable rows."""
    f = _with_fields(log)
    second = pk.field(F.col("_parts"), 1)
    return f.select(
        "mention_id",
        F.size("_parts").cast("int").alias("fields"),
        F.coalesce(second.startswith("--"), F.lit(False)).alias("repaired"),
        (~((F.size("_parts") >= 3) & F.col("_polarity").isNotNull())).alias("unreadable"),
    )


def pack(mentions: DataFrame) -> DataFrame:
    """Packed text of typed mentions (mention_id, entity, sentiment, url)."""
    return mentions.select(
        "mention_id", pk.pack(F.col("entity"), F.col("sentiment"), F.col("url")).alias("packed"))
