"""Moves documents between shards so that all shards hold near equal bytes.

The old shards' sizes and the new shards' capacities state a flow problem: bytes that stay cost
nothing, bytes that change their shard cost one each. Its cheapest solution says how many bytes
go from which shard to which. Each old shard's documents are then laid end to end, long ones
first, and cut where the flow says, so that the cuts fall between short documents. Shards that gain or
lose documents are written anew.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsprism.llm.storage import stored

SHARDS = 8

# A shard's documents are laid out in blocks of about this many, each ordered by itself, so that
# no task orders a whole shard.
BLOCK_ROWS = 50_000


def size_of(text: Column) -> Column:
    """Bytes of the text in UTF-8 and one for its end; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def home_shard(doc_id: Column, shards: int) -> Column:
    """The shard a document is written to before its size is known."""
    return F.pmod(F.xxhash64(doc_id), F.lit(shards)).cast("int")


def cheapest_transfers(held: list[int], capacity: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard i to each new shard j, moving as few as possible.

    Successive shortest paths over source, old shards, new shards and sink; an edge from i to
    j costs nothing for i == j and one a byte otherwise. ``capacity`` must hold all of ``held``.
    """
    n, m = len(held), len(capacity)
    source, sink = n + m, n + m + 1
    edges: list[list[int]] = []  # to, room, cost; the edge after an even one runs back
    out: list[list[int]] = [[] for _ in range(n + m + 2)]

    def connect(a: int, b: int, room: int, cost: int) -> None:
        for end, x in ((a, [b, room, cost]), (b, [a, 0, -cost])):
            out[end].append(len(edges))
            edges.append(x)

    for i, size in enumerate(held):
        connect(source, i, size, 0)
    for j, room in enumerate(capacity):
        connect(n + j, sink, room, 0)
    for i, size in enumerate(held):
        for j in range(m):
            connect(i, n + j, size, int(i != j))
    while True:
        cost, by, queue = {source: 0}, {}, deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                b, room, price = edges[e]
                if room > 0 and cost[a] + price < cost.get(b, len(out) + 1):
                    cost[b], by[b] = cost[a] + price, e
                    queue.append(b)
        if sink not in by:
            break
        path, at = [], sink
        while at != source:
            path.append(by[at])
            at = edges[by[at] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow
    return {(i, edges[e][0] - n): edges[e ^ 1][1] for i in range(n) for e in out[i]
            if not e & 1 and edges[e ^ 1][1] > 0}


def _cuts(spark: SparkSession, moved: dict[tuple[int, int], int], held: list[int]) -> DataFrame:
    """For each old shard, the new shards along its bytes: first those that stay."""
    rows = []
    for i in range(len(held)):
        at, pieces = 0, []
        for j, size in sorted(((j, size) for (a, j), size in moved.items() if a == i),
                              key=lambda x: (x[0] != i, x[0])):
            pieces.append((at, j))
            at += size
        rows.append((i, pieces or [(0, min(i, len(held) - 1))]))
    return spark.createDataFrame(rows, "cut_shard int, cuts array<struct<at: bigint, shard: int>>")


def _offsets(rows: DataFrame, group: list[str], order: list[str], amount: Column,
             name: str) -> DataFrame:
    """Adds the running sum of ``amount`` within ``group``, over blocks in ``order``."""
    before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*group, *order).agg(F.sum(amount).alias("in_block"))
              .withColumn("before", F.coalesce(F.sum("in_block").over(before), F.lit(0)))
              .select(*[F.col(c).alias(f"of_{c}") for c in group + order], "before"))
    same = [F.col(c) == F.col(f"of_{c}") for c in group + order]
    within = (Window.partitionBy(*group, *order).orderBy("spread", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(blocks, same)
            .withColumn(name, F.col("before") + F.col("within"))
            .drop("before", "within", *[f"of_{c}" for c in group + order]))


def _measures(docs: DataFrame, shards: int, old_shard: Column | None) -> list[Column]:
    """What places a document: its size, and its order within its old shard."""
    old = home_shard(F.col("doc_id"), shards) if old_shard is None else old_shard.cast("int")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return [size_of(F.col("text")).alias("size"), crc.alias("text_crc32"),
            old.alias("old_shard"),
            (-F.floor(F.log2(size_of(F.col("text"))))).cast("int").alias("length_class"),
            F.shiftrightunsigned(F.xxhash64("doc_id", crc), 1).alias("spread")]


def _placed(docs: DataFrame, shards: int, old_shard: Column | None) -> DataFrame:
    """Measures of all documents, without their texts, and the shard that each moves to."""
    laid = stored(docs.select("doc_id", *_measures(docs, shards, old_shard)), "shard-sizes")
    held_by = {r[0]: r[1:] for r in laid.groupBy("old_shard").agg(
        F.sum("size"), F.count("*")).collect()}
    held = [held_by.get(i, (0,))[0] for i in range(max([shards - 1, *held_by]) + 1)]
    blocks = 1 + max([0, *(rows for _, rows in held_by.values())]) // BLOCK_ROWS
    total = sum(held)
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    cuts = _cuts(laid.sparkSession, cheapest_transfers(held, capacity), held)
    # Blocks follow each other in the order of the hash.
    laid = laid.withColumn("block", F.shiftright(F.shiftright("spread", 32) * blocks, 31))
    # The last cut at or before the document's middle decides.
    middle = F.col("at") + F.col("size") / 2
    return stored(
        _offsets(laid, ["old_shard"], ["length_class", "block"], F.col("size"), "at")
        .join(F.broadcast(cuts), F.col("old_shard") == F.col("cut_shard"))
        .withColumn("shard", F.element_at(F.filter(
            "cuts", lambda cut: cut["at"] <= middle), -1)["shard"])
        .drop("at", "cuts", "cut_shard"), "shards")


def reshard(docs: DataFrame, shards: int = SHARDS, old_shard: Column | None = None) -> DataFrame:
    """One row per document: the shard it moves to, and its place there.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``old_shard`` gives the
    shard, from 0, that holds a document now; by default it is chosen by a hash of doc_id. Rows
    that repeat a doc_id get places of their own. A null or empty text has size 1.

    Returns doc_id, size, text_crc32, old_shard, shard and slot (from 0 in each shard, gapless).
    """
    return (_offsets(_placed(docs, shards, old_shard), ["shard"], ["block"], F.lit(1), "slot")
            .select("doc_id", "size", "text_crc32", "old_shard", "shard", "slot"))


def with_shards(docs: DataFrame, shards: int = SHARDS, old_shard: Column | None = None
                ) -> DataFrame:
    """The documents, with all their columns, and the ``shard`` that ``reshard`` gives them.

    Each old shard's order is cut in a few places. Where they lie tells every document's shard,
    so the texts themselves are not joined or shuffled. A column ``shard`` is replaced.
    """
    return _dealt(docs, _placed(docs, shards, old_shard), shards, old_shard)


def _dealt(docs: DataFrame, placed: DataFrame, shards: int, old_shard: Column | None) -> DataFrame:
    """The documents with the shard that ``placed`` has for them."""
    starts = (placed.groupBy("old_shard", "shard")
              .agg(F.min(F.struct("length_class", "spread")).alias("start"))
              .groupBy(F.col("old_shard").alias("cut_shard"))
              .agg(F.array_sort(F.collect_list(F.struct("start", "shard"))).alias("cuts")))
    columns = [c for c in docs.columns if c.lower() != "shard"]
    own = F.struct("length_class", "spread")
    return (docs.select(F.struct(*columns).alias("doc"), *_measures(docs, shards, old_shard))
            .join(F.broadcast(starts), F.col("old_shard") == F.col("cut_shard"))
            .select("doc", own.alias("own"), "cuts")
            .select("doc.*", F.element_at(F.filter(
                "cuts", lambda cut: cut["start"] <= F.col("own")), -1)["shard"].alias("shard")))


def rewrite_shards(docs: DataFrame, path: str, shards: int = SHARDS,
                   old_shard: Column | None = None) -> DataFrame:
    """Writes the shards that gain or lose documents below ``path``, and returns what was written.

    Each shard becomes a folder shard=N, with the documents that ``with_shards`` puts there. Shards
    that keep all their documents are left where they are; without ``old_shard`` the documents are in
    no shard yet and all are written. Texts go to their folder without a shuffle.
    """
    placed = _placed(docs, shards, old_shard)
    dealt = _dealt(docs, placed, shards, old_shard)
    if old_shard is not None:
        changed = placed.where("old_shard != shard").select(
            F.explode(F.array("old_shard", "shard")).alias("shard")).distinct()
        dealt = dealt.where(F.col("shard").isin([r["shard"] for r in changed.collect()]))
    dealt.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(dealt.schema).parquet(path)


def shard_places(sharded: DataFrame) -> DataFrame:
    """One row per document of written shards: doc_id, size, text_crc32, shard and slot.

    ``slot`` counts from 0 in each shard, without gaps.
    """
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    rows = stored(sharded.select(
        "doc_id", size_of(F.col("text")).alias("size"), crc.alias("text_crc32"), "shard",
        F.shiftrightunsigned(F.xxhash64("doc_id", crc), 1).alias("spread")), "shard-rows")
    blocks = 1 + rows.count() // BLOCK_ROWS
    rows = rows.withColumn("block", F.shiftright(F.shiftright("spread", 32) * blocks, 31))
    return _offsets(rows, ["shard"], ["block"], F.lit(1), "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")
