import json

import pytest
from pyspark.sql import functions as F

from newsprism.functions.strict_json import parse_once
from newsprism.plans import feed_jobs as FJ
from newsprism.plans import message_jobs as MJ
from newsprism.sources import feed, messages

from .conftest import tables_dir
from .helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("feed_flatten", FJ.feed_flatten, FJ.FEED_FLATTEN_SQL),
    ("feed_rejects", FJ.feed_rejects, FJ.FEED_REJECTS_SQL),
    ("feed_bootstrap", FJ.feed_bootstrap, FJ.FEED_BOOTSTRAP_SQL),
    ("feed_incremental", FJ.feed_incremental, FJ.FEED_INCREMENTAL_SQL),
    ("cursor_latest", FJ.cursor_latest, FJ.CURSOR_LATEST_SQL),
    ("feed_quality_daily", FJ.feed_quality_daily, FJ.FEED_QUALITY_DAILY_SQL),
    ("message_decode", MJ.message_decode, MJ.MESSAGE_DECODE_SQL),
    ("message_rejects", MJ.message_rejects, MJ.MESSAGE_REJECTS_SQL),
    ("region_language", MJ.region_language, MJ.REGION_LANGUAGE_SQL),
    ("ingest_lag_stats", MJ.ingest_lag_stats, MJ.INGEST_LAG_STATS_SQL),
    ("resent_articles", MJ.resent_articles, MJ.RESENT_ARTICLES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    d = tables_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, d)), rows_of_duck(duck(d), sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_cursor(spark, scale):
    d = tables_dir(scale)
    got = rows_of_spark(FJ.feed_cursor(spark, d).drop("date"))
    assert_same_rows(got, rows_of_duck(duck(d), FJ.FEED_CURSOR_SQL))


def test_flatten_and_rejects_partition_the_collection(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/feed_docs.parquet")
    kept = feed.flatten(docs).select("_id")
    rejected = feed.rejects(docs).select("_id")
    assert kept.intersect(rejected).count() == 0
    assert kept.count() + rejected.count() == docs.count()


def test_encode_decodes_back(spark, sf001):
    flat = FJ.feed_flatten(spark, sf001)
    enc = FJ.message_encode(spark, sf001)
    assert {r.key for r in enc.collect()} == {b"raw"} or {bytes(r.key) for r in enc.collect()} == {b"raw"}
    as_records = enc.select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), "value", "_id")
    decoded = messages.parse_records(as_records.drop("_id")).join(
        as_records.select("offset", "_id"), "offset").select("_id", *messages.ARTICLE_COLUMNS)
    assert_same_rows(rows_of_spark(decoded), rows_of_spark(flat))
    for r in enc.limit(20).collect():
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert set(obj) == set(messages.ARTICLE_COLUMNS)


def _docs(spark):
    """Feed documents made up for the test, one defect each."""
    link = lambda b, u: {"Body": b, "FinalUrl": u}
    ts = "2018-08-08 00:00:00"
    rows = [
        ("01", ts, "brazil", "Cat", {"Text": "T"}, {"Text": "S"}, [link("b", "u")]),
        ("02", ts, "brazil", None, None, None, [link("b", "u")]),
        ("03", ts, "brazil", "Cat", {"Text": None}, {"Text": "S"}, [link("b", "u")]),
        ("04", ts, "brazil", "Cat", None, None, None),
        ("05", ts, "brazil", "Cat", None, None, [link("b", None), link("b", "u")]),
        ("06", ts, "brazil", "Cat", None, None, [link(None, "u")]),
        ("07", ts, "brazil", "Cat", None, None, []),
        ("08", None, "brazil", "Cat", None, None, [link("b", "u")]),
        ("09", ts, None, "Cat", None, None, [link("b", "u")]),
        ("00", "2018-08-07 23:59:59", "chile", "Cat", None, None, [link("b", "u")]),
    ]
    schema = ("_id string, TimeStamp string, FeedRegion string, RawCategory string, "
              "Title struct<Text:string>, Summary struct<Text:string>, "
              "Links array<struct<Body:string,FinalUrl:string>>")
    return spark.createDataFrame(rows, schema).withColumn("TimeStamp", F.to_timestamp("TimeStamp"))


def test_feed_golden_cases(spark, tmp_path):
    docs = _docs(spark)
    flat = {r._id: r for r in feed.flatten(docs).collect()}
    assert sorted(flat) == ["00", "01", "02", "03"]
    assert (flat["02"].title, flat["02"].summary, flat["02"].rawCategory) == ("", "", "")
    assert flat["03"].title == ""
    reasons = {r._id: r.reject_reason for r in feed.rejects(docs).collect()}
    assert reasons == {"04": "links_missing", "05": "url_missing", "06": "body_missing",
                       "07": "links_empty", "08": "timestamp_missing", "09": "region_missing"}
    first = {r._id for r in feed.scan(docs, None).collect()}
    assert "01" in first and "00" not in first and "08" not in first
    # An export run, then a second run on unchanged input.
    cursor_path = str(tmp_path / "cursor")
    out1 = FJ.run_export(spark, docs, cursor_path, str(tmp_path / "m"), str(tmp_path / "r"))
    assert sorted(r._id for r in out1.collect()) == ["01", "02", "03"]
    saved = feed.read_cursor(spark, cursor_path).collect()
    assert [r.LastIdEnqueued for r in saved] == ["09"]
    out2 = FJ.run_export(spark, docs, cursor_path, str(tmp_path / "m"), str(tmp_path / "r"))
    assert out2.count() == 0
    assert feed.read_cursor(spark, cursor_path).count() == 1
    rejected = {r._id for r in spark.read.parquet(str(tmp_path / "r")).collect()}
    assert rejected == {"04", "05", "06", "07", "09"}


def test_feed_export_job(spark, sf001):
    got = rows_of_spark(FJ.feed_export(spark, sf001))
    assert_same_rows(got, rows_of_duck(duck(sf001), FJ.FEED_EXPORT_SQL))


def _records(spark, values):
    """Topic records made up for the test."""
    rows = [(0, i, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary").withColumn(
        "timestamp", F.current_timestamp())


def test_decode_golden_cases(spark):
    good = {"body": "NASA had a good year.", "title": "", "summary": "", "region": "united states",
            "timestamp": "2018-08-08 10:05:00", "rawCategory": "", "url": "https://news.example/1"}
    vals = [json.dumps(good), json.dumps({**good, "region": "brazil"}),
            json.dumps({**good, "region": "canada"}), json.dumps({**good, "region": None}),
            "{oops", json.dumps({**good, "timestamp": "nope"}), None,
            json.dumps({**good, "timestamp": "2018-08-08T10:05:00Z", "extra": 1}),
            json.dumps({**good, "region": "Canada"}),
            # Deliberately broken or unusual JSON, made up for the test.
            str(good), json.dumps(good) + " {}", json.dumps(good) + ",{}", '{"body": NaN}', "[1]",
            json.dumps({**good, "timestamp": "2018-08-08 10:05:00.123456789", "region": "canada"})]
    recs = _records(spark, vals)
    bad_utf8 = recs.where("offset = 0").withColumns(
        {"offset": F.lit(99).cast("long"), "value": F.concat(F.lit(b'{"body": "'), F.lit(b"\xff"),
                                                            F.lit(b'"}'))})
    recs = recs.unionByName(bad_utf8)
    rej = {r.offset: r.reason for r in messages.rejects(recs).collect()}
    assert rej == {4: "bad_json", 5: "bad_timestamp", 6: "null_value"} | dict.fromkeys(
        [9, 10, 11, 12, 13, 99], "bad_json")
    routed = {r.offset: r.lang for r in messages.route(messages.decode(recs)).collect()}
    assert routed == {0: "en", 1: "pt", 7: "en", 8: "es"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciliation_publishes_what_never_arrived(spark, tmp_path, scale):
    docs = spark.read.parquet(f"{tables_dir(scale)}/feed_docs.parquet")
    topic = spark.read.parquet(f"{tables_dir(scale)}/feed_topic.parquet")
    fields = messages.ARTICLE_COLUMNS
    arrived = {tuple(r) for r in messages.decode(topic).select(*fields).collect()}
    articles = feed.flatten(docs)
    expected = [r for r in rows_of_spark(articles)]
    sent = {tuple(r) for r in articles.select(*fields).collect()}
    missing = FJ.reconcile_export(docs, topic, str(tmp_path / "first"))
    assert_same_rows(rows_of_spark(missing), [
        row for row, r in zip(expected, articles.select(*fields).collect())
        if tuple(r) not in arrived])
    unexpected = spark.read.parquet(str(tmp_path / "first" / "unexpected")).select(*fields)
    assert {tuple(r) for r in unexpected.collect()} == arrived - sent
    # With the articles that were published again on the topic, none is missing.
    again = spark.read.parquet(str(tmp_path / "first" / "messages")).select(
        "value", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"))
    whole = topic.select(*again.columns).unionByName(again)
    assert FJ.reconcile_export(docs, whole, str(tmp_path / "second")).count() == 0


def test_only_whole_objects_decode(spark):
    """Deliberately damaged topic values, made up here: text after the object makes them unreadable."""
    good = ['{"body":"a"}', ' {"body":"a]"} ', '{"body":"a","_hash":"1"}']
    bad = ['{"body":"a"}]', '{"body":"a"}]]', '{"body":"a"}] trailing', '{"body":"a"} x', '[{"body":"a"}]',
           '{"body":"a"},{"body":"b"}', '{"body":"a"},{"_hash":"1"}]', '{"body":"a"', '"a"', '']
    rows = [(i, text) for i, text in enumerate(good + bad)]
    read = spark.createDataFrame(rows, "i int, text string").select(
        "i", parse_once(F.col("text"), "body string").alias("p")).collect()
    assert {r["i"] for r in read if r["p"] is not None} == set(range(len(good)))
