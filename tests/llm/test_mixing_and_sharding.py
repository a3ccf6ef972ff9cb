import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newsprism.catalog import read_table
from newsprism.llm import mixing, resharding
from newsprism.llm.storage import stored

from tests.llm.samples import DOCUMENT, odd_documents, sentence, words_of


def targets_by_rounds(sizes, weights, share, most):
    """Deals out the total by weight, again and again until no source is above its bound."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, bounded = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in bounded]
        rest = total - sum(bounded.values())
        dealt = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: most * sizes[s] for s in free if dealt[s] > most * sizes[s]}
        if not above:
            return bounded | dealt
        bounded |= above


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 900, "c": 50, None: 20, "é": 1000}, {"a": 10}, {"b": 5, "c": 0, "a": 7},
    {f"s{i:02}": (i * 37) % 11 * 100 + 1 for i in range(20)}])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(targets_by_rounds(sizes, mixing.WEIGHTS, 1.5, 2.0))


def test_mix_repeats_and_samples_documents(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, rng.randrange(1, 60)), "abc"[i % 7 % 3], "", i, 0)
            for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    taken = mixing.copies_taken(docs).collect()
    assert sorted(taken) == sorted(mixing.copies_taken(docs.repartition(3)).collect())
    by_source = defaultdict(int)
    for r in taken:
        assert r["size"] == len(words_of(rows[r["doc_id"]][1]))
        assert r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
        by_source[r["source"], r["target"]] += r["taken"]
    for (_, target), words in by_source.items():
        assert words == pytest.approx(target, rel=0.08)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in taken)


def test_shards_are_near_equal_and_gapless(spark):
    rows = odd_documents(n=400)
    docs = spark.createDataFrame(rows, DOCUMENT)
    found = resharding.reshard(docs, 4).collect()
    assert len(found) == len(rows)
    held, slots = defaultdict(int), defaultdict(list)
    sizes = defaultdict(set)
    for row in rows:
        data = (row[1] or "").encode()
        sizes[row[0]].add((len(data) + 1, zlib.crc32(data)))
    for r in found:
        assert (r["size"], r["text_crc32"]) in sizes[r["doc_id"]]
        held[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(held.values()) - min(held.values()) < 0.03 * sum(held.values()) / 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    placed = resharding.with_shards(docs, 4)
    assert placed.columns == [c for c in docs.columns if c != "shard"] + ["shard"]
    assert {(r["doc_id"], r["shard"]) for r in placed.collect()} == \
        {(r["doc_id"], r["shard"]) for r in found}


def test_transfers_move_the_fewest_bytes():
    held, capacity = [50, 10, 0, 40, 20], [30, 30, 30, 30]
    moved = resharding.cheapest_transfers(held, capacity)
    assert [sum(n for (i, _), n in moved.items() if i == a) for a in range(5)] == held
    assert all(sum(n for (_, j), n in moved.items() if j == b) <= capacity[b] for b in range(4))
    stays = sum(n for (i, j), n in moved.items() if i == j)
    assert stays == sum(min(h, c) for h, c in zip(held, capacity))


def test_rewrite_writes_affected_shards(spark, tmp_path):
    rows = [(i, "x" * (i % 50), "a", "", 0, 0) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    path = str(tmp_path / "shards")
    written = resharding.rewrite_shards(docs, path, 4, F.lit(0))
    assert {r["shard"] for r in written.collect()} == {0, 1, 2, 3}
    back = spark.read.parquet(path)
    assert sorted((r["doc_id"], r["text"]) for r in back.collect()) == [r[:2] for r in rows]


def test_rewrite_leaves_unchanged_shards(spark, tmp_path):
    # Shard 2 holds its share already; shard 0 has what shard 1 lacks.
    rows = [(i, "x" * 9, "a", "", 0, 0) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    old = F.when(F.col("doc_id") < 150, 0).when(F.col("doc_id") < 200, 1).otherwise(2)
    written = resharding.rewrite_shards(docs, str(tmp_path / "shards"), 3, old).collect()
    assert sorted(r["doc_id"] for r in written) == list(range(200))
    assert Counter(r["shard"] for r in written) == {0: 100, 1: 100}


def test_places_in_written_shards(spark, tmp_path):
    rows = odd_documents() + [(7, "same row", "a", "", 0, 0)] * 3
    written = resharding.rewrite_shards(spark.createDataFrame(rows, DOCUMENT), str(tmp_path / "s"), 4)
    found = resharding.shard_places(written).collect()
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in found) == sorted(
        (str(row[0]), len((row[1] or "").encode()) + 1, zlib.crc32((row[1] or "").encode()))
        for row in rows)
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_corpus_goes_through_all_stages(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    kept = {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, sf0001), "stage")
        assert docs.columns[:len(before.columns)] == before.columns
        rows = docs.collect()
        assert rows and {r["doc_id"] for r in rows} <= kept, name
        if name in ("quality classifier", "near-duplicate removal", "benchmark decontamination"):
            assert len({r["doc_id"] for r in rows}) < len(kept), name
        kept = {r["doc_id"] for r in rows}
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, sf0001).collect()) == sorted(
        r["doc_id"] for r in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCUMENT)
    for found in (mixing.copies_taken(docs), mixing.mix_sources(docs), resharding.reshard(docs),
                  resharding.with_shards(docs)):
        assert found.collect() == []
