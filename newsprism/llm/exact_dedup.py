"""Exact deduplication through an extendible-hash index.

Texts are equal when they are the same after each run of ASCII white space became one space. The
index keys them by a 64-bit hash. Its directory looks at the first bits of a key: while a bucket
holds more keys than it may, the directory doubles, and only the overfull bucket splits. Each task
owns the buckets of a key range and writes them to the shared folder; texts that share a key are
chained in their bucket and told apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.llm.storage import stored

BUCKET_KEYS = 1_000_000

# Bits that one count of the keys resolves; a bucket still overfull is counted again below them.
_BITS_PER_COUNT = 8
_MOST_BITS = 24


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _first_bits(key: Column | str, bits: int) -> Column:
    # A shift by 64 would leave the key as it is.
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def bucket_directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> list[tuple[int, int]]:
    """The directory's buckets as (local depth in bits, first bits), in the order of their keys.

    ``keys`` has one row per distinct ``key``. A bucket splits in two while it holds more than
    ``bucket_keys``. Sizes come as counts of at most 256 prefixes for each bucket that is split,
    so what the driver holds grows with the number of buckets.
    """
    buckets, overfull = [], [(0, 0)]
    while overfull:
        depth = overfull[0][0] + _BITS_PER_COUNT
        inside = F.lit(True) if depth == _BITS_PER_COUNT else _first_bits(
            "key", depth - _BITS_PER_COUNT).isin([first for _, first in overfull])
        counts = {r["first"]: r["n"] for r in keys.where(inside).groupBy(
            _first_bits("key", depth).alias("first")).agg(F.count("*").alias("n")).collect()}
        splitting, overfull = overfull, []
        while splitting:
            bits, first = splitting.pop()
            span = depth - bits
            held = sum(counts.get((first << span) + i, 0) for i in range(1 << span))
            if held <= bucket_keys or bits >= _MOST_BITS:
                buckets.append((bits, first))
            elif span:
                splitting += [(bits + 1, 2 * first), (bits + 1, 2 * first + 1)]
            else:
                overfull.append((bits, first))
    return sorted(buckets, key=lambda b: b[1] << (64 - b[0]))


def _with_bucket(rows: DataFrame, directory: list[tuple[int, int]]) -> DataFrame:
    """Adds the ``bucket`` that owns each row's key: the directory has it by the key's first bits."""
    depth = max(bits for bits, _ in directory)
    if not depth:
        return rows.withColumn("bucket", F.lit(0))
    slots = [((first << (depth - bits)) + i, bucket)
             for bucket, (bits, first) in enumerate(directory) for i in range(1 << (depth - bits))]
    slots = rows.sparkSession.createDataFrame(slots, "slot bigint, bucket int")
    return rows.join(slots, _first_bits("key", depth) == F.col("slot")).drop("slot")


def build_index(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, DataFrame]:
    """Keys of all documents, and the index of their texts.

    Returns (entries, index). Entries have doc_id, key and text_sha256 for each row of ``docs``.
    The index has a row for each different text: bucket, key, chain (its place among the texts of
    this key), text_sha256, keep_id (the smallest doc_id) and group_size.
    """
    text = normalised(F.col("text"))
    entries = stored(docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256")),
        "exact-entries")
    keys = stored(entries.groupBy("key").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("keep_id"),
        F.min("text_sha256").alias("text_sha256")), "exact-keys")
    directory = bucket_directory(keys, bucket_keys)
    # A key of one row has one text. Only the others' texts are read again and compared.
    shared = keys.where("n > 1").select(F.col("key").alias("shared_key"))
    compared = (docs.select("doc_id", text.alias("text"))
                .withColumn("key", F.xxhash64("text"))
                .join(shared, F.col("key") == F.col("shared_key"), "left_semi")
                .groupBy("key", "text").agg(F.min("doc_id").alias("keep_id"),
                                            F.count("*").alias("group_size"))
                .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    alone = keys.where("n = 1").select("key", "text_sha256", "keep_id",
                                       F.col("n").alias("group_size"))
    chain = F.row_number().over(Window.partitionBy("key").orderBy("text_sha256"))
    chained = (alone.withColumn("chain", F.lit(1))
               .unionByName(compared.withColumn("chain", chain)))
    index = stored(_with_bucket(chained, directory).repartitionByRange("bucket", "key")
                   .sortWithinPartitions("bucket", "key", "chain"), "exact-index")
    return entries, index


def exact_duplicates(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts count as empty
    and form one group with them. Of equal texts the row with the smallest doc_id stays; rows
    that repeat this doc_id stay with it. A null doc_id never stays where another one is there.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text).
    """
    entries, index = build_index(docs, bucket_keys)
    found = index.select(F.col("key").alias("of"), F.col("text_sha256").alias("of_sha256"),
                         "keep_id", "group_size")
    return (entries.join(found, (F.col("key") == F.col("of"))
                         & (F.col("text_sha256") == F.col("of_sha256")))
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
