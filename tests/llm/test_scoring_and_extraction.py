import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from newsprism.catalog import read_table
from newsprism.llm import decontamination, extraction, loss_scoring, quality

from tests.llm.samples import DOCUMENT, odd_documents, sentence


def letters_and_digits(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("pack_chars", [1 << 24, 200])
def test_benchmark_hits_match_all_windows(spark, pack_chars):
    rows = odd_documents()
    items = [(i, row[1]) for i, row in enumerate(rows[::7])]
    items += [(900, "One"), (901, "the, OF and"), (902, None), (903, "!?"), (None, "was"), (5, "a b c")]
    found = decontamination.benchmark_hits(
        spark.createDataFrame(rows, DOCUMENT),
        spark.createDataFrame(items, "item_id int, text string"), pack_chars=pack_chars).collect()
    windows = {}
    for item, text in items:
        words = letters_and_digits(text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n and item is not None else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(str(item))
    expected = []
    for row in rows:
        words, hit, of = letters_and_digits(row[1]), set(), set()
        for n in range(1, 14):
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    of |= windows[tuple(words[i:i + n])]
        expected.append((row[0], len(words), len(hit), sorted(of),
                         hashlib.sha256(",".join(sorted(of)).encode()).hexdigest(),
                         len(hit) > 0 and 20 * len(hit) >= len(words)))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_clean_documents_keep_all_columns(spark):
    rows = [(1, "w " * 5 + "x", "a", "t", 1, 2), (2, "to be or not to be", None, None, None, None)]
    kept = decontamination.without_contaminated(
        spark.createDataFrame(rows, DOCUMENT),
        spark.createDataFrame([(1, "be or not")], "item_id int, text string")).collect()
    assert [tuple(r) for r in kept] == rows[:1]


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    scores = {r["doc_id"]: r for r in quality.quality_scores(docs, labels).collect()}
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    held_out = [i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(scores[i]["held_out"] for i in held_out) and len(scores) == docs.count()
    right = sum(scores[i]["predicted"] == truth[i] for i in held_out)
    assert right >= 0.95 * len(held_out)
    kept = {r["doc_id"] for r in quality.good_documents(docs, labels).collect()}
    assert kept == {i for i, r in scores.items() if r["predicted"]}


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), DOCUMENT)
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r["score"] for r in quality.quality_scores(docs, none).collect()} == {0.5}
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None)],
                                   "doc_id bigint, quality int")
    scores = quality.quality_scores(docs, labels).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)


def test_target_text_loses_less(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 50) if i % 2 else "".join(rng.choices("xyzqw ", k=300)), "", "", 0, 0)
            for i in range(200)]
    rows += [(500, None, "", "", 0, 0), (501, "", "", "", 0, 0)]
    labels = spark.createDataFrame([(i, 1) for i in range(1, 100, 2)], "doc_id bigint, quality int")
    found = {r["doc_id"]: r for r in loss_scoring.cross_entropy_difference(
        spark.createDataFrame(rows, DOCUMENT), labels).collect()}
    assert max(found[i]["score"] for i in range(1, 200, 2)) < \
        min(found[i]["score"] for i in range(0, 200, 2))
    assert (found[500]["n_tokens"], found[500]["score"], found[501]["score"]) == (0, None, None)


@pytest.mark.parametrize("block_words", [1 << 22, 100])
def test_losses_match_counted_word_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(loss_scoring, "BLOCK_WORDS", block_words)
    rows = odd_documents()
    good = set(range(0, 60, 2))

    def pairs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|[\x00-\x08\x0E-\x1F!-/:-@\[-`{-\x7F]+",
                           "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        return list(zip([None, *words], words))

    of = [[p for row in rows if row[0] in good for p in pairs(row[1])],
          [p for row in rows for p in pairs(row[1])]]
    counts = [(Counter(c), Counter(u for u, _ in c), Counter(w for _, w in c), len(c)) for c in of]
    size = len(counts[1][2])

    def loss(pair, both, before, word, n):
        alone = (word[pair[1]] + 4 / size) / (n + 4)
        return -math.log((both[pair] + 4 * alone) / (before[pair[0]] + 4))

    expected = []
    for row in rows:
        found = [loss(p, *counts[0]) - loss(p, *counts[1]) for p in pairs(row[1])]
        expected.append((str(row[0]), len(found), sum(found) / len(found) if found else 99))
    got = loss_scoring.cross_entropy_difference(spark.createDataFrame(rows, DOCUMENT), spark.createDataFrame(
        [(i, int(i in good)) for i in range(60)], "doc_id bigint, quality int")).collect()
    got = sorted((str(i), n, 99 if x is None else x) for i, n, x in got)
    assert [g[:2] for g in got] == [e[:2] for e in sorted(expected)]
    assert [g[2] for g in got] == pytest.approx([e[2] for e in sorted(expected)])


def test_shuffled_words_lose_more(spark):
    rng = random.Random(4)
    lines = [sentence(rng, 12) for _ in range(30)]
    rows = [(i, " ".join(rng.choices(lines, k=8)), "", "", 0, 0) for i in range(100)]
    for i in range(100, 200):
        words = rows[i - 100][1].split()
        rng.shuffle(words)
        rows.append((i, " ".join(words), "", "", 0, 0))
    labels = spark.createDataFrame([(i, 1) for i in range(50)], "doc_id bigint, quality int")
    found = {r["doc_id"]: r["score"] for r in loss_scoring.cross_entropy_difference(
        spark.createDataFrame(rows, DOCUMENT), labels).collect()}
    assert max(found[i] for i in range(100)) < min(found[i] for i in range(100, 200))


def page(body: str) -> str:
    return f"<html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"


# Made-up pages. The host's template puts the text in div.story7 and the like.
ARTICLE = "<h1>A &amp; b</h1><p>First  text,\n with <b>bold</b> and <a href='x'>a link</a>.<p>Second."


@pytest.mark.parametrize("body, text", [
    (f"<nav><a>Menu</a></nav><article>{ARTICLE}</article><footer>f</footer>",
     "A & b\nFirst text, with bold and a link.\nSecond."),
    (f"<div class='ad'>Buy!</div><div class='main'>{ARTICLE}<script>var t='</p>';</script>"
     "<form>Mail <input></form><div class='comments'><p>Reader: nice</p></div></div>"
     "<div id='sidebar'><p>Other stories of today and of the day before, all of them long</p></div>",
     "A & b\nFirst text, with bold and a link.\nSecond."),
    ("<article><!-- <p>no</p> --><p>One &#8364;&nbsp;2</p><ul><li>x<li>y</ul></article>",
     "One € 2\nx\ny"),
    ("", "")])
def test_page_text(body, text):
    assert extraction.page_text(page(body)) == text


LONG, SHORTER = "A long first part. " * 30, "Then a shorter one. " * 5


@pytest.mark.parametrize("body", [
    "<article><h1>Title</h1><section>{}</section><section>{}</section></article>",
    "<div class='post'><h1>Title</h1><div class='lead'>{}</div><div class='rest'>{}</div></div>",
    "<div class='top'><h1>Title</h1></div><div class='text'><p>{}</p><p>{}</p></div>",
    "<article><header><h1>Title</h1></header><div><div>{}</div></div><div><p>{}</p></div></article>"])
def test_all_parts_of_an_article_and_its_title_stay(body):
    box = "<div class='box'><p>Boxed.</p></div>"
    assert extraction.page_text(page(body.format(LONG, SHORTER) + box)) == \
        f"Title\n{LONG.strip()}\n{SHORTER.strip()}"


def test_every_container_of_the_path_is_read(spark):
    part, box = "<h2>Part</h2><div class='part'><p>{}</p></div>", "<div class='box'>Boxed.</div>"
    rows = [(i, f"http://h.example/{i}", page(part.format(LONG) + box)) for i in range(3)]
    rows.append((3, "http://h.example/3", page(part.format(LONG) + part.format(SHORTER) + box)))
    found = {r["page_id"]: r["text"] for r in extraction.main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[0] == f"Part\n{LONG.strip()}"
    assert found[3] == f"Part\n{LONG.strip()}\nPart\n{SHORTER.strip()}"


@pytest.mark.parametrize("frame", [
    "<body class='has-sidebar'>{}</body>", "<div class='content no-sidebar'>{}</div>",
    "<div id='main-nav-layout'>{}</div>", "<div class='widget'><div class='form'>{}</div></div>",
    "<main class='social'>{}</main>"])
def test_names_of_frames_leave_the_page_whole(frame):
    body = (f"<div class='site-nav'>Menu</div><div class='story'>{ARTICLE}</div>"
            "<div class='sidebar-right'><p>More.</p></div><div id='site-footer'>f</div>")
    assert extraction.page_text(f"<html>{frame.format(body)}</html>") == \
        "A & b\nFirst text, with bold and a link.\nSecond."


@pytest.mark.parametrize("name", [
    "user-comments", "comment-thread", "google-ad", "ad-unit", "newsletter-signup",
    "related-articles", "promo-card", "paywall-notice"])
def test_boxes_inside_the_article_go_by_any_part_of_their_name(name):
    body = f"<article>{ARTICLE}<div class='{name}'><p>Not the story.</p></div><p>Third.</p></article>"
    assert extraction.page_text(page(body)) == \
        "A & b\nFirst text, with bold and a link.\nSecond.\nThird."
    frame = f"<div class='{name}'><h1>Title</h1><p>{LONG}</p></div><p>Short.</p>"
    assert LONG.strip() in extraction.page_text(page(frame))


def test_text_beside_the_container_stays_where_it_differs_between_pages(spark):
    body = ("<h1>Title {0}</h1><p class='lead'>Lead {0}.</p><div class='text'><p>{1}</p></div>"
            "<div class='end'><p>Closing words {0}.</p></div><div class='box'><p>All rights reserved.</p>"
            "</div><p class='more'><a href='x'>Story {0}</a></p>")
    rows = [(i, f"http://h.example/{i}", page(body.format(max(i, 3), LONG))) for i in range(8)]
    found = {r["page_id"]: r["text"] for r in extraction.main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"Title {n}\nLead {n}.\n{LONG.strip()}\nClosing words {n}."
                     for i in range(8) for n in [max(i, 3)]}


def test_hosts_vote_for_the_container(spark):
    story = "<div class='story{}'><p>{}</p></div><div class='box'><p>{}</p></div>"
    rows = [(i, f"http://h.example/{i}", page(story.format(i, "Long text here. " * 9, "Short.")))
            for i in range(5)]
    # By itself this page's best container would be the box.
    rows.append((5, "http://H.example/5", page(story.format(5, "Brief.", "Boxed words. " * 9))))
    rows += [(6, None, page("<p>alone</p>")), (7, "x", None), (None, "http://h.example", "")]
    found = {r["page_id"]: r for r in extraction.main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[5]["text"] == "Brief."
    assert found[6]["text"] == "alone" and found[7]["text"] == found[None]["text"] == ""
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCUMENT)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    for found in (quality.quality_scores(docs, labels), decontamination.benchmark_hits(docs, items),
                  loss_scoring.cross_entropy_difference(docs, labels), extraction.main_text(pages)):
        assert found.collect() == []
