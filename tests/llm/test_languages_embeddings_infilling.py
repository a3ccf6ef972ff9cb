import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsprism.llm import fill_in_middle, language_id, whitening
from tests.llm.samples import DOCUMENT, odd_documents

# Common words of four languages; the texts made of them here are not real ones.
LEXICONS = {
    "en": "the and of with was that his from they which would there their about people",
    "de": "und der die das nicht mit ist auch sich eine werden wurde noch nach über",
    "es": "que los las una por con para está pero más como también hasta donde año",
    "fr": "les des une dans pour que pas avec sur être plus mais nous vous très"}


def rearranged_plainly(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_follows_the_plain_version_and_can_be_undone(spark):
    rows = odd_documents() + [
        (1000 + i, text, "a", "x", 0, 0) for i, text in enumerate(
            ["a<P>b", "<S>", "x<M>", "<<", "<P", "P><S", "🙂a🙂", "é" * 500, "a b\r\n", "\x7f"] * 8)]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumn("h1", F.lit(1)).withColumn(
        "output", F.lit("x")).withColumn("n", F.lit("y"))
    got = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored_text())
    got = sorted(map(tuple, got.collect()), key=repr)
    expected = sorted([(r[0], *rearranged_plainly(r[0], r[1]), r[1] or "") for r in rows], key=repr)
    assert got == expected
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_infilling_of_an_empty_table(spark):
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], DOCUMENT)).collect() == []


def texts_by_language(n, seed=0):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choice(LEXICONS[lang].split()) for _ in range(rng.choice([4, 12, 60]))), lang)
            for i, lang in enumerate(rng.choice(list(LEXICONS)) for _ in range(n))]


def test_languages_of_held_out_texts(spark):
    rows = texts_by_language(600)
    lang_of = {i: lang for i, _, lang in rows}
    odd = [(5000, None, "en"), (5001, "", "en"), (5002, "12 + 3 = ?!", "de"), (5003, "und das", None),
           (5004, "UND DIE ÜBER", None), (5005, "los que " * 60_000, "es"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string").withColumn(
        "score", F.lit("extra")).withColumn("count", F.lit(1))
    got = language_id.languages(docs).collect()
    assert len(got) == len(rows) + len(odd)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 5000]
    assert len(held) > 100
    assert np.mean([r["lang_pred"] == lang_of[r["doc_id"]] for r in held]) >= 0.97
    assert all(0 <= r["score"] <= 1 for r in got)
    found = {r["doc_id"]: r["lang_pred"] for r in got}
    assert [found[5000 + i] for i in range(6)] == ["und", "und", "und", "de", "de", "es"]


def test_held_out_labels_never_enter_training(spark):
    rows = texts_by_language(300)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    spoilt = docs.withColumn("lang", F.when(language_id.held_out(), "xx").otherwise(F.col("lang")))
    assert sorted(language_id.languages(docs).collect()) == sorted(language_id.languages(spoilt).collect())


@pytest.mark.parametrize("langs", [[], ["en"], [None]])
def test_languages_with_little_to_learn_from(spark, langs):
    rows = [(i, "some text", lang) for i, lang in enumerate(langs * 8)]
    got = language_id.languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    expected = "en" if langs == ["en"] else "und"
    assert [r["lang_pred"] for r in got.collect()] == [expected] * len(rows)


def test_features_of_long_texts_are_those_of_one_step(monkeypatch):
    import pyarrow as pa
    texts = pa.array([t for _, t, _ in texts_by_language(30)] + [None, "", "é" * 900])
    whole = language_id.features(texts)
    monkeypatch.setattr(language_id, "_STEP_BYTES", 7)
    assert np.array_equal(whole, language_id.features(texts))


def expected_whitening(vectors, k):
    x = np.floor(256 * np.array(vectors, float))
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1][:k], directions[:, ::-1][:, :k]
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    deviation = [sum((n * int(a) - s) ** 2 for a, s in zip(row, sums)) for row in x]
    return (x - fit.mean(axis=0)) @ directions / np.sqrt(values), deviation, values / np.trace(
        centred.T @ centred / len(fit))


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.2, 3, 12)).astype(np.float32).tolist()
    vectors += vectors[:3] + [vectors[5]] * 200
    odd = [None, [None] * 12, [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows = [(i, v, 1, 2) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, x int, n int")
    got = whitening.whitened(table).collect()
    coordinates, deviation, explained = expected_whitening(vectors, 4)
    assert len(got) == 4 * len(vectors)
    found = np.zeros_like(coordinates)
    for r in got:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 300 and int(r["deviation"]) == deviation[r["vec_id"]]
        assert abs(r["explained"] / explained[r["component"] - 1] - 1) < 1e-9
        assert r["identity_error"] < 1e-9
    signs = np.sign((found * coordinates).sum(axis=0))
    assert np.abs(found * signs - coordinates).max() < 1e-9


@pytest.mark.parametrize("vectors, directions", [
    ([], 0), ([None], 0), ([[]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 0.0], [2.0]], 1),
    # Three directions of equal deviation, and one without any.
    ([[s if i == j else 0.0 for j in range(4)] for i in range(3) for s in (1.0, -1.0)], 3)])
def test_whitening_of_few_directions(spark, vectors, directions):
    rows = [(i, v) for i, v in enumerate(vectors)]
    got = whitening.whitened(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert {r["component"] for r in got.collect()} == set(range(1, directions + 1))
    assert all(r["identity_error"] < 1e-9 for r in got.collect())


def test_singular_vectors_stop_early_and_find_equal_ones():
    rng = np.random.default_rng(1)
    basis, _ = np.linalg.qr(rng.normal(size=(300, 300)))
    deviations = np.concatenate([[9, 9, 7, 5], np.linspace(1e-3, 1e-4, 296)])
    product = (basis * deviations ** 2) @ basis.T
    calls = []

    def through(w):
        calls.append(1)
        return product @ w, w @ product @ w

    values, vectors = whitening.singular_vectors(through, 300)
    assert np.allclose(values, [9, 9, 7, 5])
    assert np.allclose(np.linalg.norm(vectors @ basis[:, :4], axis=1), 1)
    assert len(calls) < 60


def test_deviation_beyond_64_bits_is_exact():
    x, sums = np.array([[10 ** 6, -5]]), np.array([3 * 10 ** 12, 8])
    n = 10 ** 9
    expected = (n * 10 ** 6 - 3 * 10 ** 12) ** 2 + (-5 * n - 8) ** 2
    assert int(whitening._squared_lengths(x, n, sums)[0].as_py()) == expected
