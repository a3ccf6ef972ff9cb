import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from newsprism.operators import report as rpt
from newsprism.operators.numbering import number_within
from newsprism.operators import windows as win
from newsprism.plans import rollup_jobs as R
from newsprism.sources import window_lines as wl

from .helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("window_rows_unzip", R.window_rows_unzip, R.WINDOW_ROWS_UNZIP_SQL),
    ("window_line_rejects", R.window_line_rejects, R.WINDOW_LINE_REJECTS_SQL),
    ("window_url_partials", R.window_url_partials, R.WINDOW_URL_PARTIALS_SQL),
    ("window_article_counts", R.window_article_counts, R.WINDOW_ARTICLE_COUNTS_SQL),
    ("window_retention", R.window_retention, R.WINDOW_RETENTION_SQL),
    ("article_sentiment", R.article_sentiment, R.ARTICLE_SENTIMENT_SQL),
    ("entity_report", R.entity_report, R.ENTITY_REPORT_SQL),
    ("article_drilldown", R.article_drilldown, R.ARTICLE_DRILLDOWN_SQL),
    ("wordcloud_weights", R.wordcloud_weights, R.WORDCLOUD_WEIGHTS_SQL),
    ("state_merge", R.state_merge, R.STATE_MERGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_rollup_matches_sql(spark, scale, name, job, sql):
    from .conftest import tables_dir
    d = tables_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, d)), rows_of_duck(duck(d), sql))


def _lines(spark, rows):
    """Window lines made up for the test: (batch_id, file, line_no, line)."""
    return spark.createDataFrame(rows, "batch_id long, file string, line_no int, line string")


def _line(start, region, entity, sents, urls):
    return json.dumps({"window": {"start": start, "end": start},
                       "region": region, "entity": entity,
                       "collect_list(sentiment)": sents, "collect_list(url)": urls})


def test_rollup_golden_case(spark):
    rows = [
        (1, "a", 1, _line("2018-08-06T10:00:00.000Z", "brazil", "Lula", ["1.0"], ["u0"])),
        (1, "a", 2, _line("2018-08-06T10:00:00.000Z", "chile", "Santiago", ["0.5"], ["u9"])),
        (2, "b", 1, _line("2018-08-06T10:30:00.000Z", "brazil", "Lula",
                          ["0.5", "0.1", "--0.4"], ["u1", "u1", "u2"])),
        (2, "b", 2, _line("2018-08-06T10:30:00Z", "united states", "NASA", ["0.0"], ["u3"])),
        (3, "c", 1, _line("2018-08-06T11:00:00.000Z", "brazil", "Lula", ["0.9"], ["u1"])),
        (3, "c", 2, '{"window": {"start": "2018-08-06T11:00:00.000Z"'),
        (3, "c", 3, _line("2018-08-06T11:00:00.000Z", "brazil", "X", ["0.9"], ["u1", "u2"])),
        (3, "c", 4, _line("nope", "brazil", "X", ["0.9"], ["u1"])),
        (3, "c", 5, json.dumps({"window": {"start": "2018-08-06T11:00:00.000Z"},
                                "entity": "X", "collect_list(sentiment)": [],
                                "collect_list(url)": []})),
        (3, "c", 6, _line("2018-08-06T09:00:00.000Z", "brazil", "X", [], [])),
    ]
    lines = _lines(spark, rows)
    mentions = wl.unzip_lines(lines)
    articles = rpt.article_sentiment(R.retained_state(mentions))
    report = {(r.region, r.entity): (r.value, round(r.avg_sentiment, 9))
              for r in rpt.entity_report(articles).collect()}
    assert report == {("brazil", "Lula"): (2, 0.05), ("united states", "NASA"): (1, 0.0)}
    rejects = {r.line_no: r.reason for r in wl.reject_lines(lines).collect()}
    assert rejects == {2: "bad_json", 3: "unequal_arrays", 4: "bad_window", 5: "missing_field",
                       6: "empty_arrays"}
    nested = rpt.country_report(rpt.entity_report(articles), articles).collect()
    brazil = [r for r in nested if r.country == "brazil"][0]
    lula = brazil.entities[0]
    assert lula.name == "Lula" and lula.value == len(lula.url_sentiments) == 2
    assert [u.url for u in lula.url_sentiments] == ["u1", "u2"]


def test_only_decimal_numbers_are_sentiments(spark):
    texts = ["NaN", "Infinity", "1.0d", "--0.25", "1e-1"]
    line = _line("2018-08-06T09:00:00.1234567Z", "chile", "Y", texts, ["u"] * 5)
    found = wl.unzip_lines(_lines(spark, [(1, "a", 1, line)])).collect()
    assert [r.sentiment for r in found] == [None, None, None, -0.25, 0.1]


def test_group_without_urls_has_no_articles(spark):
    line = _line("2018-08-06T09:00:00.000Z", "chile", "Y", ["0.5"], [None])
    partials = win.url_partials(wl.unzip_lines(_lines(spark, [(1, "a", 1, line)])))
    assert [r.articles for r in win.article_counts(partials).collect()] == [0]


def test_summary_text_links_every_article(spark, sf0001):
    drilldown = {}
    for r in R.article_drilldown(spark, sf0001).collect():
        drilldown.setdefault((r.region, r.entity), []).append(r)
    for r in R.entity_summary_text(spark, sf0001).collect():
        articles = sorted(drilldown[r.region, r.entity], key=lambda a: a["rank"])
        assert r.summary.count("<a href=") == r.articles == len(articles)
        assert r.summary.endswith(f"Notícia {r.articles}</a> - Sentiment: {articles[-1].sentiment}")


def test_country_report_orders_entities(spark, sf001):
    rows = R.country_report(spark, sf001).collect()
    report = {(r.region, r.entity): r.value for r in R.entity_report(spark, sf001).collect()}
    assert {r.country for r in rows} == {k[0] for k in report}
    for r in rows:
        keys = [(-e.value, e.name) for e in r.entities]
        assert keys == sorted(keys)
        for e in r.entities:
            assert e.value == len(e.url_sentiments) == report[(r.country, e.name)]
            urls = [u.url for u in e.url_sentiments]
            assert urls == sorted(urls)


def test_rolling_replay_ends_with_report(spark, sf001):
    replay = R.rolling_report_replay(spark, sf001)
    last = replay.agg({"after_batch": "max"}).collect()[0][0]
    final = rows_of_spark(replay.where(replay.after_batch == last).drop("after_batch"))
    assert_same_rows(final, rows_of_spark(R.entity_report(spark, sf001)))


def test_rolling_replay_matches_per_batch_reports(spark, sf0001):
    from pyspark.sql import functions as F
    replay = R.rolling_report_replay(spark, sf0001)
    lines = spark.read.parquet(f"{sf0001}/window_lines.parquet")
    batches = sorted(r[0] for r in lines.select("batch_id").distinct().collect())
    for b in batches[:: max(1, len(batches) // 6)]:
        mentions = wl.unzip_lines(lines.where(F.col("batch_id") <= b))
        expected = rpt.entity_report(rpt.article_sentiment(R.retained_state(mentions)))
        got = replay.where(F.col("after_batch") == b).drop("after_batch")
        assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_state_merge_any_split(spark, sf0001):
    from pyspark.sql import functions as F
    from newsprism.operators import windows as win
    mentions = wl.unzip_lines(spark.read.parquet(f"{sf0001}/window_lines.parquet"))
    whole = rows_of_spark(win.url_partials(mentions))
    for split in [0, 3, 10**9]:
        saved = win.url_partials(mentions.where(F.col("batch_id") <= split))
        merged = win.merge_state(saved, mentions.where(F.col("batch_id") > split))
        assert_same_rows(rows_of_spark(merged), whole)


def test_numbers_within_groups_that_span_partitions(spark):
    rows = [("hot", (i * 7919) % 4001) for i in range(4001)]
    rows += [(key, i) for key in (None, "a", "z") for i in (3, None, 1)] + [("one", 5)]
    numbered = number_within(spark.createDataFrame(rows, "key string, value int"), ["key"],
                             F.col("value").asc_nulls_last(), "place")
    expected = [("hot", i, i + 1) for i in range(4001)] + [("one", 5, 1)]
    expected += [(key, *pair) for key in (None, "a", "z") for pair in ((1, 1), (3, 2), (None, 3))]
    assert_same_rows(rows_of_spark(numbered), expected)
