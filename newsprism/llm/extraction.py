"""Main text of web pages, found by consensus of the pages of a host.

Every page looks for the smallest container that still holds nearly all of its running text and
votes for its path: tags and classes from the page's top, numbers generalised. The path that most of
a host's pages vote for is then read from all its pages, from every container that has it. A page
without it falls back to its own best.

The host's pages also decide about running text beside that container, such as a lead paragraph: where
it changes from page to page it belongs to the article, where pages repeat it, it is part of their
frame. Beside an ``article`` element nothing is taken.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.llm.storage import stored

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                   "mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article body div main section td".split())

# Elements that hold no article text, and words in a class, id or role that say the same.
LEFT_OUT = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object "
                     "script select style svg template textarea title".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer form masthead menu nav navbar navigation "
    "newsletter notice notices popup promo promoted related replies reply share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
# Words that may stand beside those in a name, as in "site-footer" or "comment-list". With any other
# word, as in "comment-thread", the name counts only for elements with less than half of the text.
BESIDE_NAMES = frozenset(
    "area bar block bottom box buttons container global inner items left links list main page posts "
    "primary right secondary section site slot stories top wrapper".split())
# Words that give a name another sense: "no-sidebar" and "main-nav-layout" name whole pages.
OTHER_SENSE = frozenset("free has layout no with without".split())
NEVER_BY_NAME = frozenset("article body html main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
RAW = frozenset("script style template textarea title".split())

_TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)([^>]*)>|!--|[!?][^>]*>)")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Element:
    tag: str
    path: str
    left_out: bool
    in_link: bool
    parent: Element | None = None
    named: Element | None = None  # the nearest one, from itself upwards, that its name leaves out
    loosely: bool = False  # its name has words beside those that are known
    titled: bool = False
    score: float = 0.0
    blocks: list[int] = field(default_factory=list)


def _is_left_out(tag: str, parent: Element) -> bool:
    return tag in LEFT_OUT or tag == "header" and "article" not in parent.path


def _left_out_name(tag: str, attributes: str) -> str | None:
    """"known" or "loose" for an element whose name says that it holds no article text."""
    if not attributes or tag in NEVER_BY_NAME:
        return None
    loose = None
    for name in " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split():
        words = {word for word in re.split(r"[\d_-]+", name) if word}
        if words & LEFT_OUT_NAMES:
            if words <= LEFT_OUT_NAMES | BESIDE_NAMES:
                return "known"
            if not words & OTHER_SENSE:
                loose = "loose"
    return loose


def _path(tag: str, attributes: str, parent: Element) -> str:
    found = _CLASS.search(attributes) if attributes else None
    names = sorted("".join(x or "" for x in found.groups()).lower().split()) if found else []
    return f"{parent.path}>{'.'.join([tag, *(re.sub(r'\d+', '0', n) for n in names)])}"


class Page:
    """Text blocks of a page in their order, and the containers that they stand in."""

    def __init__(self, source: str) -> None:
        self.blocks: list[str] = []
        self.containers: list[Element] = []
        self._places: list[tuple[Element, float]] = []
        self._headings: dict[int, str] = {}
        self._paths: list[str] = []
        self._left: set[int] = set()
        self._pieces: list[str] = []
        self._linked = 0
        top = Element("", "", False, False)
        self._stack = [top]
        self.containers.append(top)
        self._read(source)
        self._end_block()
        self._fill_containers()

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        self._pieces, linked, self._linked = [], self._linked, 0
        if not text:
            return
        within = self._stack[-1]
        self._places.append((within, float(max(0, len(text) - 2 * linked))))
        while within.tag in INLINE:
            within = within.parent
        if within.tag in HEADINGS:
            self._headings[len(self.blocks)] = within.tag
        self._paths.append(within.path)
        self.blocks.append(text)

    def _left_out_by_name(self) -> set[int]:
        """The elements that go by their names.

        One that holds most of the running text is the page's frame and stays, unless the title and
        some text stand outside all such elements: then it is a long sidebar or discussion. A name
        with unknown words doesn't tell as much, so its element stays in either case.
        """
        held: dict[int, float] = {}
        loosely = set()
        title = text = False
        for i, (within, weight) in enumerate(self._places):
            known = within.named
            while known is not None and known.loosely:
                loosely.add(id(known))
                known = known.parent.named
            if known is None:
                title |= self._headings.get(i) == "h1"
                text |= i not in self._headings and weight > 0
            element = within.named
            while element is not None:
                held[id(element)] = held.get(id(element), 0.0) + weight
                element = element.parent.named
        most = sum(weight for _, weight in self._places) / 2
        return {element for element, weight in held.items()
                if weight <= most or title and text and element not in loosely}

    def _fill_containers(self) -> None:
        gone = self._left_out_by_name()
        for i, (within, weight) in enumerate(self._places):
            element = within.named
            while element is not None and id(element) not in gone:
                element = element.parent.named
            if element is not None:
                self._headings.pop(i, None)
                self._left.add(i)
                continue
            nearest = True
            while within is not None:
                if within.tag in CONTAINERS or within.parent is None:
                    within.blocks.append(i)
                    within.score += weight
                    within.titled |= nearest and self._headings.get(i) == "h1"
                    nearest = False
                within = within.parent

    def _text(self, text: str) -> None:
        if self._stack[-1].left_out:
            return
        text = html.unescape(text) if "&" in text else text
        self._pieces.append(text)
        if self._stack[-1].in_link:
            self._linked += len(text)

    def _open(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            self._pieces.append(" ")
            if tag not in INLINE:
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            # A new block ends an open paragraph, a list item or cell the one before it.
            for i in range(len(self._stack) - 1, 0, -1):
                if self._stack[i].tag == "p" or self._stack[i].tag == tag in ("li", "td", "tr"):
                    del self._stack[i:]
                    break
                if self._stack[i].tag not in INLINE:
                    break
        parent = self._stack[-1]
        if tag in INLINE:
            self._stack.append(Element(tag, parent.path,
                                       parent.left_out or _left_out_name(tag, attributes) == "known",
                                       parent.in_link or tag == "a", parent, parent.named))
            return
        element = Element(tag, _path(tag, attributes, parent),
                          parent.left_out or _is_left_out(tag, parent),
                          parent.in_link, parent, parent.named)
        name = _left_out_name(tag, attributes)
        if name:
            element.named, element.loosely = element, name == "loose"
        self._stack.append(element)
        if tag in CONTAINERS and not element.left_out:
            self.containers.append(element)

    def _close(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self._stack) - 1, 0, -1):
            if self._stack[i].tag == tag:
                del self._stack[i:]
                return
            if tag in INLINE and self._stack[i].tag not in INLINE:
                return

    def _read(self, source: str) -> None:
        at = 0
        while found := _TAG.search(source, at):
            if found.start() > at:
                self._text(source[at:found.start()])
            at = found.end()
            if found[0] == "<!--":
                end = source.find("-->", at)
                at = len(source) if end < 0 else end + 3
            elif found[2]:
                tag, attributes = found[2].lower(), found[3]
                if attributes.count('"') % 2:  # a quoted value holds the bracket that was found
                    end = re.compile(r'"[^>]*>').search(source, at)
                    if end:
                        attributes, at = source[found.start(3):end.end() - 1], end.end()
                if found[1]:
                    self._close(tag)
                else:
                    self._open(tag, attributes)
                    if tag in RAW and not attributes.endswith("/"):
                        end = re.compile(f"</{tag}", re.I).search(source, at)
                        at = end.start() if end else len(source)
        if at < len(source):
            self._text(source[at:])

    def best(self) -> Element:
        """The smallest container with nine tenths of the running text.

        An article, or a container that the title stands in directly, is not divided further.
        """
        best = self.containers[0]
        for container in self.containers if best.score else ():
            if container.score >= 0.9 * self.containers[0].score:
                best = container
                if best.tag == "article" or best.titled and best.tag != "body":
                    break
        return best

    def _beside(self, found: list[Element]) -> dict[int, str]:
        """Blocks of running text outside the containers ``found``, with their paths."""
        if any(container.tag == "article" for container in found):
            return {}
        inside = {i for container in found for i in container.blocks}
        return {i: self._paths[i] for i, (_, weight) in enumerate(self._places)
                if weight > 0 and i not in inside and i not in self._left and i not in self._headings}

    def texts_beside(self) -> list[tuple[str, str]]:
        """(path, text) of the running text beside the best container."""
        return [(path, self.blocks[i]) for i, path in self._beside([self.best()]).items()]

    def text(self, path: str | None = None, beside: Iterable[str] = ()) -> str:
        """All containers of ``path``, or the best one if it has none, with their headings.

        Running text outside them is added where it has one of the paths ``beside``.
        """
        found = [c for c in self.containers if c.path == path and c.blocks] or [self.best()]
        chosen = {i for container in found for i in container.blocks}
        if beside:
            chosen.update(i for i, at in self._beside(found).items() if at in beside)
        for i in sorted(self._headings, reverse=True):
            if i + 1 in chosen:
                chosen.add(i)
        titles = [i for i, tag in self._headings.items() if tag == "h1"]
        if chosen and not chosen.intersection(titles):
            chosen.update([i for i in titles if i < min(chosen)][-1:])
        return "\n".join(self.blocks[i] for i in sorted(chosen))


def page_text(source: str | None, path: str | None = None, beside: Iterable[str] = ()) -> str:
    return Page(source).text(path, beside) if source else ""


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big",
                          signed=True)


def host_paths(pages: DataFrame) -> DataFrame:
    """What the pages of each host agree on, as (host, path, beside).

    ``path`` is the container path that most pages vote for. ``beside`` are the paths of running text
    next to it that mostly differs between pages; equal pages count as one there, and what only one
    page has decides nothing.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
                source = source.as_py()
                page = Page(source) if source else None
                best = page.best() if page else None
                if host is None or not best or not best.score:
                    continue
                rows.append((host, best.path, best.score, None, None))
                beside = page.texts_beside()
                whole = _digest(source) if beside else None
                rows += [(host, path, 0.0, _digest(text), whole) for path, text in beside]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else [[]] * 5,
                    (pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64()))],
                names=["host", "path", "score", "text", "page"])

    votes = stored(
        pages.select(_host(), "html").mapInArrow(
            vote, "host string, path string, score double, text long, page long")
        .groupBy("host", "path", "text", "page")
        .agg(F.count("*").alias("n"), F.sum("score").alias("score")), "host-votes")
    first = Window.partitionBy("host").orderBy(F.desc("n"), F.desc(F.round("score")), "path")
    main = (votes.where("text IS NULL").withColumn("place", F.row_number().over(first))
            .where("place = 1").select("host", "path"))
    beside = (votes.where("text IS NOT NULL").groupBy("host", "path", "text")
              .agg(F.count("*").alias("n")).groupBy("host", "path")
              .agg(F.count("*").alias("texts"), F.sum("n").alias("n"))
              .where("texts > 1 AND 2 * texts > n")
              .groupBy("host").agg(F.collect_list("path").alias("beside")))
    return main.join(beside, "host", "left")


def _host():
    return F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)).alias("host")


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: its blocks in page order, one to a line.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out.
    A null or empty page has an empty text. Pages without a url go by their own best container.

    Returns page_id, url, text and n_chars.
    """
    paths = stored(host_paths(pages), "host-paths")
    with_path = pages.select("page_id", "url", "html", _host()).join(
        paths, "host", "left").select("page_id", "url", "html", "path", "beside")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(source.as_py(), path.as_py(), beside.as_py() or ())
                     for source, path, beside in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return with_path.mapInArrow(extract, T.StructType([
        with_path.schema["page_id"], with_path.schema["url"],
        T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]))
