import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from newsprism.llm import exact_dedup, minhash
from newsprism.llm.components import components

from tests.llm.samples import DOCUMENT, lower_ascii, odd_documents, unique_documents, words_of


def shingle_set(text, n):
    words = words_of(lower_ascii(text))
    if len(words) < n:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1))


def groups_by_force(rows, n):
    sets = {row[0]: shingle_set(row[1], n) for row in rows}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    if least[b] < least[a]:
                        least[a], changed = least[b], True
    return {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


@pytest.mark.parametrize("shingle_words", [2, 5])
def test_near_duplicates_match_all_pairs(spark, shingle_words):
    rows = unique_documents(n=80)
    found = minhash.near_duplicates(spark.createDataFrame(rows, DOCUMENT), shingle_words).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == \
        groups_by_force(rows, shingle_words)


def test_links_across_a_bucket_are_found(spark):
    # A chain: each text shares over four fifths with its neighbours only.
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[15 * i:15 * i + 200]), "a", "", 0, 0) for i in range(12)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, DOCUMENT), 2).collect()
    assert {r["component_id"] for r in found} == {0}


def test_blocks_find_links_of_large_neighbourhoods(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_CLASSES", 3)
    rows = []
    for i in range(60):  # one text with up to a quarter of its words changed
        words = [f"w{j}" for j in range(60)]
        words[:i // 4] = [f"own{i}-{j}" for j in range(i // 4)]
        rows.append((i, " ".join(words), "a", "", 0, 0))
    found = minhash.near_duplicates(spark.createDataFrame(rows, DOCUMENT), 2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == \
        groups_by_force(rows, 2)


def test_one_document_of_each_group_stays(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, DOCUMENT)
    kept = minhash.first_of_each_group(docs).collect()
    assert kept and set(map(tuple, kept)) <= set(rows)
    expected = groups_by_force(unique_documents(), 5)
    with_words = [r for r in kept if words_of(r["text"])]
    assert len(with_words) == len({r["doc_id"] for r in with_words})
    assert {r["doc_id"] for r in kept if r["doc_id"] is not None} == \
        {i for i, (_, _, first) in expected.items() if first}


def test_signature_estimates_similarity():
    rng = np.random.default_rng(0)
    shared, own = rng.integers(0, 2**63, 800), rng.integers(0, 2**63, (2, 100))
    one, other = (minhash.signature(np.append(shared, x).astype(np.uint64), 2000) for x in own)
    assert abs((one == other).mean() - 0.8) < 0.03


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == \
        {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_exact_duplicates_match_grouping(spark):
    rows = odd_documents()
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCUMENT), bucket_keys=10)
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub("[ \t-\r]+", " ", row[1] or "")].append(row[0])
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(ids), i == keep, sha) for i in ids]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_directory_splits_overfull_buckets(spark):
    keys = [(k,) for k in np.random.default_rng(0).integers(-2**63, 2**63, 3000).tolist()]
    keys += [(i,) for i in range(40)]  # keys that only their last bits tell apart
    directory = exact_dedup.bucket_directory(spark.createDataFrame(keys, "key bigint"), 50)
    held = [sum((k % 2**64) >> (64 - bits) == first for k, in keys) if bits else len(keys)
            for bits, first in directory]
    assert sum(held) == len(keys)
    assert all(n <= 50 for n in held)
    assert sum(2.0 ** -bits for bits, _ in directory) == 1


def test_texts_that_share_a_key_are_told_apart(spark, monkeypatch):
    # Every text gets one of two keys here, so that different ones collide.
    monkeypatch.setattr(exact_dedup.F, "xxhash64",
                        lambda text: exact_dedup.F.length(text).cast("long") % 2)
    rows = [(i, t, "", "", 0, 0) for i, t in enumerate(["a", "b", "aa", "b", "ccc", "a"])]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r["doc_id"]: r["keep_id"] for r in found} == {0: 0, 1: 1, 2: 2, 3: 1, 4: 4, 5: 0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCUMENT)
    assert minhash.near_duplicates(docs).collect() == []
    assert minhash.first_of_each_group(docs).collect() == []
    assert exact_dedup.exact_duplicates(docs).collect() == []
