import os

import pytest
from pyspark.sql import functions as F

from newsprism.operators import analyser
from newsprism.plans import model_jobs as MD
from newsprism.plans import text_jobs as T

from .conftest import tables_dir
from .helpers import assert_same_rows, rows_of_spark


def test_analyser_agrees_with_the_lexicon_on_held_out_articles(spark, tmp_path):
    work = str(tmp_path / "work")
    got = MD.sentiment_training(spark, tables_dir("sf0.1"), work)
    row = spark.read.parquet(os.path.join(work, "agreement")).first()
    assert row["sentences"] >= 100 and row["agreeing"] >= 0.85 * row["sentences"]
    assert got.where("polarity is null or abs(polarity) > 1").isEmpty()
    lexicon = T.sentence_polarity(spark, tables_dir("sf0.1"))
    assert got.count() == lexicon.count()
    # It also scores sentences without a word of the lexicon.
    neutral = got.join(lexicon.where("polarity = 0").drop("polarity"), ["partition", "offset", "sentence_idx"])
    assert neutral.where("polarity != 0").count() > 0.9 * neutral.count()
    again = MD.model_sentence_polarity(spark, tables_dir("sf0.1"), os.path.join(work, "analyser"))
    assert_same_rows(rows_of_spark(again), rows_of_spark(got))


def test_only_the_text_decides(spark):
    rows = [("good fine day", 0.5), ("bad grim day", -0.5), ("fine weather", 0.3), ("grim news", -0.9)] * 5
    model = analyser.train(spark.createDataFrame(rows, "text string, polarity double"))
    texts = [("GOOD day", "en"), ("good day", "pt"), ("bad news", "en"), ("1 + 1", "en"), ("", "en")]
    got = analyser.with_polarity(spark.createDataFrame(texts, "text string, lang string"), model)
    up, same, down, none, empty = (r["polarity"] for r in got.collect())
    assert up == same > 0 > down and none == empty == 0.0


@pytest.mark.parametrize("rows", [[], [("good", 0.5)], [("so", 0.0)]])
def test_nothing_to_learn_from(spark, rows):
    scored = spark.createDataFrame(rows, "text string, polarity double")
    assert analyser.train(scored) is None
    assert {r["polarity"] for r in analyser.with_polarity(scored, None).collect()} <= {0.0}


def test_taggers_find_names_withheld_from_them(spark, tmp_path):
    d, work = tables_dir("sf0.01"), str(tmp_path / "work")
    mentions = MD.name_discovery(spark, d, work).collect()
    total = spark.read.parquet(os.path.join(work, "found")).agg(
        F.sum("occurrences").alias("occurrences"), F.sum("found").alias("found")).first()
    assert total["occurrences"] >= 500 and total["found"] >= 0.5 * total["occurrences"]

    known = {}
    for r in T.entity_gazetteer(spark, d).collect():
        known.setdefault((r["partition"], r["offset"]), []).append((r["start"], r["name"]))
    names = {(r["lang"], r["name"]) for r in spark.read.parquet(f"{d}/gazetteer.parquet").collect()}
    bodies = {(r["partition"], r["offset"]): (r["lang"], r["body"]) for r in T.articles(spark, d).collect()}
    met, equal, by_body, ends = 0, 0, {}, {}
    for r in sorted(mentions, key=lambda r: (r["partition"], r["offset"], r["start"])):
        key, end = (r["partition"], r["offset"]), r["start"] + len(r["entity"])
        assert bodies[key][1][r["start"]:end].replace("\r", " ").replace("\n", " ") == r["entity"]
        assert r["known"] == ((r["lang"], r["entity"]) in names)
        assert r["start"] >= ends.get(key, 0)
        ends[key] = end
        over = [m for m in known.get(key, []) if m[0] < end and r["start"] < m[0] + len(m[1])]
        met, equal = met + bool(over), equal + ((r["start"], r["entity"]) in over)
        by_body.setdefault(bodies[key], {}).setdefault(key, []).append((r["start"], r["entity"]))
    assert equal >= 0.8 * met > 0
    assert all(len({tuple(m) for m in copies.values()}) == 1 for copies in by_body.values())
