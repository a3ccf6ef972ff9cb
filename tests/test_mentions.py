import collections
import math
import unicodedata

import pytest
import regex
from pyspark.sql import functions as F
from newsprism.plans import mention_jobs as M
from newsprism.sources import mention_log as ml

from .conftest import tables_dir
from .helpers import assert_same_rows, duck, rows_of_duck, rows_of_python, rows_of_spark

CASES = [
    ("mention_unpack", M.mention_unpack, M.MENTION_UNPACK_SQL),
    ("packed_mention_audit", M.packed_mention_audit, M.PACKED_MENTION_AUDIT_SQL),
    ("window_collect", M.window_collect, M.WINDOW_COLLECT_SQL),
    ("entity_timeline", M.entity_timeline, M.ENTITY_TIMELINE_SQL),
    ("trending_entities", M.trending_entities, M.TRENDING_ENTITIES_SQL),
    ("top_entities_per_region", M.top_entities_per_region, M.TOP_ENTITIES_PER_REGION_SQL),
    ("entity_cooccurrence", M.entity_cooccurrence, M.ENTITY_COOCCURRENCE_SQL),
    ("entity_first_seen", M.entity_first_seen, M.ENTITY_FIRST_SEEN_SQL),
    ("entity_sessions", M.entity_sessions, M.ENTITY_SESSIONS_SQL),
    ("sliding_window_report", M.sliding_window_report, M.SLIDING_WINDOW_REPORT_SQL),
    ("sentiment_histogram", M.sentiment_histogram, M.SENTIMENT_HISTOGRAM_SQL),
    ("late_arrivals", M.late_arrivals, M.LATE_ARRIVALS_SQL),
    ("window_restatement", M.window_restatement, M.WINDOW_RESTATEMENT_SQL),
    ("coverage_rollup", M.coverage_rollup, M.COVERAGE_ROLLUP_SQL),
    ("publisher_slant", M.publisher_slant, M.PUBLISHER_SLANT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_mention_job_matches_sql(spark, scale, name, job, sql):
    d = tables_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, d)), rows_of_duck(duck(d), sql))


def _log(spark, rows):
    """Packed mentions made up for the test."""
    return spark.createDataFrame(
        [(i, s, "peru", None, None, None) for i, s in enumerate(rows)],
        "mention_id long, entitysentiment string, region string, timestamp timestamp, "
        "url string, arrived_at timestamp")


def test_unpack_legacy_split(spark):
    log = _log(spark, ["A---0.5---u", "A-----0.5---u", "A---0.5---h/a---b", "A---B---0.5---u",
                       "A---0.5", " A ---1.0---u"])
    got = {r.mention_id: (r.entity, r.sentiment, r.url) for r in ml.unpack(log).collect()}
    assert got == {0: ("A", 0.5, "u"), 1: ("A", -0.5, "u"), 2: ("A", 0.5, "h/a"),
                   5: (" A ", 1.0, "u")}
    audit = {r.mention_id: (r.fields, r.repaired, r.unreadable) for r in ml.audit(log).collect()}
    assert audit[1] == (3, True, False)
    assert audit[3] == (4, False, True)
    assert audit[4] == (2, False, True)


def test_pack_number_text_and_round_trip(spark):
    rows = [(i, "Ent", v, "https://x/y") for i, v in enumerate(
        [0.0, -0.5, 0.8333333333333334, 1e-05, 0.0001, 1e7, 123456789.0, -0.16666666666666666,
         0.30000000000000004, 1.0, -1.0])]
    typed = spark.createDataFrame(rows, "mention_id long, entity string, sentiment double, url string")
    packed = {r.mention_id: r.packed for r in ml.pack(typed).collect()}
    assert packed[0] == "Ent---0.0---https://x/y"
    assert packed[3] == "Ent---0.00001---https://x/y"
    assert packed[5] == "Ent---10000000.0---https://x/y"
    assert packed[6] == "Ent---123456789.0---https://x/y"
    for i, _, v, _ in rows:
        text = packed[i].split("---")[1]
        assert "e" not in text.lower() and "." in text and float(text) == v
    back = ml.unpack(ml.pack(typed).withColumnRenamed("packed", "entitysentiment").select(
        "mention_id", "entitysentiment", F.lit("peru").alias("region"),
        F.lit(None).cast("timestamp").alias("timestamp")))
    assert {(r.mention_id, r.sentiment) for r in back.collect()} == {(r[0], r[2]) for r in rows}


def test_pack_whole_log_round_trips(spark, sf001):
    typed = M.mention_unpack(spark, sf001)
    packed = M.packed_mentions(spark, sf001)
    again = ml.unpack(packed.join(typed.select("mention_id", "region", "timestamp"), "mention_id")
                      .withColumnRenamed("packed", "entitysentiment"))
    safe = typed.where(~F.col("entity").endswith("-") & ~F.col("url").startswith("-"))
    assert again.join(safe, ["mention_id", "entity", "sentiment", "url"]).count() == safe.count()


def test_approx_distinct_within_bounds(spark, sf001):
    est = {(r.region, r.entity): r.articles_est
           for r in M.approx_distinct_articles(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(sf001).sql(M.EXACT_DISTINCT_ARTICLES_SQL).fetchall()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 10:
            assert abs(est[k] - n) <= 1
        else:
            assert abs(est[k] - n) <= 0.06 * n


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.region: r for r in M.approx_sentiment_quantiles(spark, sf001).collect()}
    values = {}
    for r in M.mention_unpack(spark, sf001).select("region", "sentiment").collect():
        values.setdefault(r.region, []).append(r.sentiment)
    for region, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[region].n == n
        for q, v in ((0.5, got[region].p50), (0.9, got[region].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_within_bounds(spark, sf001):
    counts = {r[0]: r[1] for r in M.mention_unpack(spark, sf001).groupBy("entity").count().collect()}
    total = sum(counts.values())
    found = {r.entity: r.share_est for r in M.heavy_hitter_entities(spark, sf001).collect()}
    assert {e for e, n in counts.items() if n > 0.01 * total} <= found.keys()
    assert all(counts[e] >= 0.009 * total and abs(counts[e] / total - share) <= 0.001
               for e, share in found.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_entity_name_merge(spark, scale):
    rows = M.mention_unpack(spark, tables_dir(scale)).collect()

    def form(text):
        text = unicodedata.normalize("NFD", text.lower())
        return regex.sub(r"[^\p{L}\p{Nd}]", "", text)

    texts = collections.Counter(r.entity for r in rows)
    names = {}
    for text in sorted(texts, key=lambda t: (-texts[t], t)):
        names.setdefault(form(text), text)
    groups = collections.defaultdict(list)
    for r in rows:
        if form(r.entity):
            groups[r.region, names[form(r.entity)]].append(r)
    expected = []
    for (region, name), members in groups.items():
        by_url = collections.defaultdict(list)
        for r in members:
            if r.url is not None:
                by_url[r.url].append(r.sentiment)
        means = [math.fsum(v) / len(v) for v in by_url.values()]
        expected.append((region, name, len({r.entity for r in members}), len(members), len(means),
                         math.fsum(means) / len(means) if means else None))
    got = rows_of_spark(M.entity_name_merge(spark, tables_dir(scale)))
    assert_same_rows(got, rows_of_python(expected))
