import random
from collections import Counter

import numpy as np
import pytest

from newsprism.llm import automaton_dedup, passages, suffix_dedup

from tests.llm.samples import DOCUMENT, odd_documents, unique_documents, words_of


def covered(units, window, repeats):
    out = [False] * len(units)
    for i in range(len(units) - window + 1):
        if repeats(i, tuple(units[i:i + window])):
            out[i:i + window] = [True] * window
    return out


def bytes_by_force(rows, window):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    seen = Counter(tuple(t[i:i + window]) for _, t in texts for i in range(len(t) - window + 1))
    out = []
    for doc, text in texts:
        gone = covered(text, window, lambda _, w: seen[w] > 1)
        out.append((doc, len(text), bytes(b for b, x in zip(text, gone) if not x)))
    return out


def words_by_force(rows, window):
    seen, out = set(), []
    for row in sorted(rows):
        words = words_of(row[1])

        def repeats(_, w):
            return w in seen or seen.add(w)

        gone = covered(words, window, repeats)
        out.append((row[0], len(words), " ".join(w for w, x in zip(words, gone) if not x)))
    return out


@pytest.mark.parametrize("window", [7, 50, 200])
def test_repeated_bytes_match_all_strings(spark, window):
    rows = odd_documents(seed=window)
    found = suffix_dedup.without_repeated_bytes(spark.createDataFrame(rows, DOCUMENT), window)
    got = [(r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(bytes_by_force(rows, window), key=repr)


@pytest.mark.parametrize("window", [2, 5, 20])
def test_repeated_passages_match_all_windows(spark, window):
    rows = unique_documents(seed=window)
    found = automaton_dedup.without_repeated_passages(spark.createDataFrame(rows, DOCUMENT), window)
    got = [(r["doc_id"], r["n_words"], r["kept"]) for r in found.collect()]
    assert sorted(got) == sorted(words_by_force(rows, window))


def test_small_searches_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(passages, "SEARCH_UNITS", 100)
    rows = odd_documents(seed=3)
    found = suffix_dedup.without_repeated_bytes(spark.createDataFrame(rows, DOCUMENT), 60)
    got = [(r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(bytes_by_force(rows, 60), key=repr)


@pytest.mark.parametrize("crowd", [0, 2])
def test_crowded_keys_find_the_same(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    rows = odd_documents(seed=5)
    found = suffix_dedup.without_repeated_bytes(spark.createDataFrame(rows, DOCUMENT), 30)
    got = [(r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(bytes_by_force(rows, 30), key=repr)
    rows = unique_documents(seed=5)
    found = automaton_dedup.without_repeated_passages(spark.createDataFrame(rows, DOCUMENT), 5)
    got = [(r["doc_id"], r["n_words"], r["kept"]) for r in found.collect()]
    assert sorted(got) == sorted(words_by_force(rows, 5))


def test_repeated_rows_are_one_place_for_passages(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, "", "", 0, 0)] * 2 + [(2, text, "", "", 0, 0)]
    found = automaton_dedup.without_repeated_passages(spark.createDataFrame(rows, DOCUMENT))
    assert sorted((r["doc_id"], r["kept"]) for r in found.collect()) == \
        [(1, text), (1, text), (2, "")]


@pytest.mark.parametrize("crowd", [0, 4096])
def test_repeated_rows_keep_what_a_later_text_shares(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    shared = " ".join(f"w{i}" for i in range(60))
    first, later = f"{shared} a b c", f"x y {shared} z"
    rows = [(1, first, "", "", 0, 0)] * 3 + [(2, later, "", "", 0, 0)]
    found = automaton_dedup.without_repeated_passages(spark.createDataFrame(rows, DOCUMENT))
    assert sorted((r["doc_id"], r["kept"]) for r in found.collect()) == \
        [(1, first)] * 3 + [(2, "x y z")]


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(0)
    for size in [1, 2, 3, 10, 50, 200] * 10:
        symbols = rng.integers(1, rng.integers(2, 6), size).astype(np.int16)
        expected = sorted(range(size), key=lambda i: symbols[i:].tolist())
        assert suffix_dedup.suffix_array(symbols).tolist() == expected


def test_automaton_tells_matching_statistics():
    rng = random.Random(0)
    for _ in range(200):
        texts = [[rng.randrange(3) for _ in range(rng.randrange(1, 12))] for _ in range(4)]
        automaton, seen = automaton_dedup.SuffixAutomaton(), set()
        for text in texts:
            automaton.new_text()
            for end in range(1, len(text) + 1):
                suffixes = [tuple(text[start:end]) for start in range(end)]
                longest = max((len(s) for s in suffixes if s in seen), default=0)
                assert automaton.read(text[end - 1]) == longest
                seen.update(suffixes)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCUMENT)
    assert suffix_dedup.without_repeated_bytes(docs).collect() == []
    assert automaton_dedup.without_repeated_passages(docs).collect() == []
