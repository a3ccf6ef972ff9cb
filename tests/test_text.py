import collections
import datetime as dt
import functools
import itertools
import math
import time

import pytest
import regex
from pyspark.sql import functions as F

from newsprism.functions import text
from newsprism.operators import text as tx
from newsprism.operators.matched_resources import (MatchedResources, match_resources,
                                                  with_resources)
from newsprism.plans import feed_jobs as FJ
from newsprism.plans import message_jobs as MJ
from newsprism.plans import text_jobs as T
from newsprism.sources.resources import LanguageResources, load_resources

from . import brute_text as B
from .conftest import tables_dir
from .helpers import assert_same_rows, rows_of_python, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, spark):
    d = tables_dir(request.param)
    arts = T.articles(spark, d).collect()
    res = load_resources(spark, d)
    return d, arts, res


def _r(x):
    return x


def test_sentences(spark, corpus):
    d, arts, _ = corpus
    expected = [(a.partition, a.offset, *s) for a in arts if a.body for s in B.sentences(a.body)]
    assert_same_rows(rows_of_spark(T.sentences(spark, d)), expected)


def test_entity_mentions_and_filter(spark, corpus):
    d, arts, res = corpus
    cands = [(a.partition, a.offset, c, a.lang) for a in arts if a.body
             for c in B.candidates(a.body)]
    assert_same_rows(rows_of_spark(T.entity_mentions(spark, d)),
                     [(p, o, c[0], c[1], c[2]) for p, o, c, _ in cands])
    assert_same_rows(rows_of_spark(T.entity_filter(spark, d)),
                     [(p, o, c[1], c[2].strip(), B.valid(c[2], lang, res.stop_words))
                      for p, o, c, lang in cands])


def test_sentence_polarity(spark, corpus):
    d, arts, res = corpus
    expected = [(a.partition, a.offset, s[0], _r(B.polarity(s[3], a.lang, res.lexicon, res.negators)))
                for a in arts if a.body for s in B.sentences(a.body)]
    got = [(p, o, i, _r(v)) for p, o, i, v in rows_of_spark(T.sentence_polarity(spark, d))]
    assert_same_rows(got, rows_of_python(expected))


def test_mention_sentiment_and_asof(spark, corpus):
    d, arts, res = corpus
    expected, asof = [], []
    for a in arts:
        if not a.body:
            continue
        sents = B.sentences(a.body)
        for idx, start, ent in B.candidates(a.body):
            if not B.valid(ent, a.lang, res.stop_words):
                continue
            first = [s for s in sents if s[2] >= start][0]
            asof.append((a.partition, a.offset, start, first[0]))
            pol = B.polarity(sents[idx][3], a.lang, res.lexicon, res.negators)
            expected.append((a.partition, a.offset, start, ent.strip(), _r(pol), a.url, a.region,
                             a.timestamp))
    got = rows_of_spark(T.mention_sentiment(spark, d))
    assert_same_rows(got, rows_of_python(expected))
    assert_same_rows(rows_of_spark(T.mention_sentence_asof(spark, d)), asof)


def test_entity_gazetteer(spark, corpus):
    d, arts, res = corpus
    expected = [(a.partition, a.offset, s, n) for a in arts if a.body is not None
                for s, n in B.gazetteer(a.body, res.gazetteer.get(a.lang, set()))]
    assert_same_rows(rows_of_spark(T.entity_gazetteer(spark, d)), expected)


def test_lexicon_coverage(spark, corpus):
    d, arts, res = corpus
    acc = {}
    for a in arts:
        if a.body is None:
            continue
        toks = B.WORD.findall(a.body.lower())
        lex = res.lexicon.get(a.lang, {})
        t, m, s = acc.setdefault(a.lang, [0, 0, set()])
        hits = [x for x in toks if x in lex]
        acc[a.lang] = [t + len(toks), m + len(hits), s | set(hits)]
    expected = [(k, v[0], v[1], len(v[2])) for k, v in acc.items()]
    assert_same_rows(rows_of_spark(T.lexicon_coverage(spark, d)), expected)


def test_entity_positions_law(spark, sf001):
    pos = T.entity_positions(spark, sf001)
    total = pos.select(F.sum(F.size("positions"))).collect()[0][0]
    assert total == T.mention_sentence_asof(spark, sf001).count()


def test_golden_text_case(spark):
    res = LanguageResources(stop_words={"en": {"the"}},
                            lexicon={"en": {"good": 700, "bad": -600}},
                            negators={"en": {"not"}})
    body = ("NASA had a good year. The budget was bad for NASA.\n"
            "Coca-Cola met the U.S. team at G20! Boeing is not good.")
    a = spark.createDataFrame([(1, body, "en", "u", "united states", None)],
                              "id int, body string, lang string, url string, region string, "
                              "timestamp timestamp")
    got = [(r.start, r.entity, round(r.sentiment, 9))
           for r in tx.mention_sentiment(a, res).orderBy("start").collect()]
    assert got == [(0, "NASA", 0.7), (45, "NASA", -0.6), (51, "Coca-Cola", 0.0),
                   (69, "U.S", 0.0), (87, "Boeing", -0.35)]
    spans = [(r.start, r.end) for r in tx.sentences(a).orderBy("sentence_idx").collect()]
    assert spans == [(0, 21), (22, 50), (51, 86), (87, 106)]
    m = spark.createDataFrame([(1, [(s,) for s in (0, 21, 22, 106, 107)], [21, 50, 86, 106])],
                              "id int, mentions array<struct<start:int>>, sentence_ends array<int>")
    assigned = {r.start: r.sentence_idx for r in tx.assign_sentences(m).collect()}
    assert assigned == {0: 0, 21: 0, 22: 1, 106: 3}


def test_long_capitalised_run(spark):
    a = spark.createDataFrame([(1, "Orre " * 20000, "en")], "id int, body string, lang string")
    assert tx.entity_candidates(tx.sentences(a)).count() == 5000


def test_udtf_equals_mention_sentiment(spark, sf001):
    assert_same_rows(rows_of_spark(T.mention_udtf(spark, sf001)),
                     rows_of_spark(T.mention_sentiment(spark, sf001)))


def test_udtf_works_on_each_record_by_itself(spark, sf001):
    """No article text is shuffled, joined or repeated for its mentions."""
    plan = T.mention_udtf(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Join" not in plan and "Exchange" not in plan


def test_custom_tagger_follows_gazetteer(spark, sf001):
    res = load_resources(spark, sf001)
    got = rows_of_spark(T.mention_custom_tagger(spark, sf001).select(
        "partition", "offset", "start", "entity"))
    arts = T.articles(spark, sf001).collect()
    expected = []
    for a in arts:
        if not a.body:
            continue
        sents = B.sentences(a.body)
        for s, n in B.gazetteer(a.body, res.gazetteer.get(a.lang, set())):
            if B.valid(n, a.lang, res.stop_words) and any(x[2] >= s for x in sents):
                expected.append((a.partition, a.offset, s, n.strip()))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("job,source", [(T.messages_to_report, "news_messages"),
                                        (T.feed_to_report, "feed_docs")])
def test_report_jobs_write_their_tables(spark, sf001, tmp_path, job, source):
    """The report agrees with the window table, and every rejected row is in quarantine."""
    got = rows_of_spark(job(spark, sf001, str(tmp_path)))
    newest = spark.read.parquet(f"{tmp_path}/windows").groupBy("region", "entity", "url", "window_start").agg(
        F.sum("sentiment_sum").alias("total"), F.sum("mentions").alias("n"))
    latest = max(r.window_start for r in newest.collect())
    articles = {}
    for r in newest.collect():
        if (latest - r.window_start).total_seconds() <= 1800:
            total, n = articles.get((r.region, r.entity, r.url), (0.0, 0))
            articles[r.region, r.entity, r.url] = (total + r.total, n + r.n)
    means = {}
    for (region, entity, _), (total, n) in articles.items():
        means.setdefault((region, entity), []).append(total / n)
    assert_same_rows(got, rows_of_python(
        [(*key, len(x), sum(x) / len(x)) for key, x in means.items()]))
    rejected = MJ.message_rejects if source == "news_messages" else FJ.feed_rejects
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{tmp_path}/rejects")),
                     rows_of_spark(rejected(spark, sf001)))


def test_category_sentiment(spark, sf001):
    categories = {(a.partition, a.offset): a.rawCategory for a in T.articles(spark, sf001).collect()}
    per_article = {}
    for m in T.mention_sentiment(spark, sf001).collect():
        key = (m.partition, m.offset)
        per_article.setdefault((categories[key], m.region), {}).setdefault(key, []).append(m.sentiment)
    expected = [(*group, len(x), sum(map(len, x.values())),
                 sum(sum(s) / len(s) for s in x.values()) / len(x))
                for group, x in per_article.items()]
    assert_same_rows(rows_of_spark(T.category_sentiment(spark, sf001)), rows_of_python(expected))


def test_lexicon_gaps(spark, corpus):
    d, arts, res = corpus
    found = {}
    for a in arts:
        for s in B.sentences(a.body) if a.body else ():
            words = {w for w in regex.findall(r"\p{L}+", s[3].lower())}
            lexicon = res.lexicon.get(a.lang, {})
            scored = ([B.polarity(s[3], a.lang, res.lexicon, res.negators)]
                      if words & lexicon.keys() else [])
            for w in words - lexicon.keys() - res.stop_words.get(a.lang, set()) - res.negators.get(
                    a.lang, set()):
                found.setdefault((a.lang, w), []).append(scored)
    expected = []
    for key, rows in found.items():
        values = [v for scored in rows for v in scored]
        expected.append((*key, len(rows), len(values),
                         sum(values) / len(values) if values else None))
    assert_same_rows(rows_of_spark(T.lexicon_gaps(spark, d)), rows_of_python(expected))


def test_report_by_language(spark, corpus):
    d, arts, res = corpus
    rows = []
    for a in arts:
        if not a.body or a.timestamp is None:
            continue
        sents = B.sentences(a.body)
        window = int(a.timestamp.replace(tzinfo=dt.timezone.utc).timestamp()) // 1800
        for idx, _, entity in B.candidates(a.body):
            if B.valid(entity, a.lang, res.stop_words):
                sentence = sents[idx][3]
                words = regex.findall(r"\p{L}+", sentence.lower())
                rows.append((window, a.lang, entity.strip(), a.url,
                             B.polarity(sentence, a.lang, res.lexicon, res.negators),
                             any(w in res.lexicon.get(a.lang, {}) for w in words)))
    newest = max(r[0] for r in rows)
    groups = collections.defaultdict(list)
    for r in rows:
        if r[0] >= newest - 1:
            groups[r[1:3]].append(r)
    expected = []
    for key, members in groups.items():
        by_url = collections.defaultdict(list)
        for r in members:
            if r[3] is not None:
                by_url[r[3]].append(r[4])
        means = [math.fsum(v) / len(v) for v in by_url.values()]
        expected.append((*key, len(means), math.fsum(means) / len(means) if means else None,
                         len(members), sum(r[5] for r in members)))
    assert_same_rows(rows_of_spark(T.entity_report_by_language(spark, d)), rows_of_python(expected))


def test_any_of_takes_the_longest_word_that_fits():
    words = ["Velmora", "Velmora do Sul", "Velmor", "V.", "Orre"]
    pattern = regex.compile(text.any_of(words) + r"(?!\p{L})")
    assert pattern.findall("Velmora do Sul, Velmora do Sulo, V. Velmor Orr Orre") == [
        "Velmora do Sul", "Velmora", "V.", "Velmor", "Orre"]


def test_offsets_of_many_parts(spark):
    """Offsets equal plain running sums, and take about twice the time for twice the parts."""
    from newsprism.functions import text as rules
    seconds = []
    for n in (0, 1, 63, 64, 65, 5_000, 100_000, 200_000):
        lengths = [i % 7 for i in range(n)]
        rows = spark.createDataFrame([(lengths,)], "l array<int>").select(F.expr(rules.starts_of("l")))
        began = time.time()
        got = rows.first()[0]
        seconds.append(time.time() - began)
        assert got == [0, *itertools.accumulate(lengths)][:n]
    assert seconds[-1] < 3.5 * seconds[-2] + 1


@pytest.mark.parametrize("job", [
    "sentence_polarity", "mention_sentiment", "entity_filter", "mention_sentence_asof",
    "lexicon_coverage", "lexicon_gaps"])
def test_joined_resources_give_what_literals_give(spark, sf0001, monkeypatch, job):
    expected = rows_of_spark(getattr(T, job)(spark, sf0001))
    monkeypatch.setattr(T, "with_resources", functools.partial(with_resources, limit=0))
    assert expected
    assert_same_rows(rows_of_spark(getattr(T, job)(spark, sf0001)), expected)


def test_lexicon_of_a_million_rows(spark):
    bodies = [(1, "Good Word7 now. Not good.", "en"), (2, None, "en"), (3, "", "en"),
              (4, "Good", "pt"), (5, "Good Word7 now. Not good.", "en"), (6, "Plain text", "en")]
    lexicon = spark.range(1_000_000).select(
        F.lit("en").alias("lang"), F.concat(F.lit("filler"), F.col("id")).alias("token"),
        F.lit(1).alias("polarity_milli")).union(
        spark.createDataFrame([("en", "good", 800)], "lang string, token string, polarity_milli int"))
    negators = spark.createDataFrame([("en", "not")], "lang string, word string")
    articles = match_resources(spark.createDataFrame(bodies, "id int, body string, lang string"),
                               {"lexicon": lexicon, "negators": negators})
    scored = tx.sentence_polarity(tx.sentences(articles), MatchedResources())
    assert sorted((r["id"], r["sentence_idx"], r["polarity"]) for r in scored.collect()) == [
        (1, 0, 0.8), (1, 1, -0.4), (4, 0, 0.0), (5, 0, 0.8), (5, 1, -0.4), (6, 0, 0.0)]
