"""Finds benchmark passages in documents with a Wu-Manber search over words.

Each benchmark item gives its windows of 13 consecutive words; an item with fewer words is one
window. Windows of one length form a group with a shift table: it tells, for the last two words
read, how far the search may move on before any window can end. Where the shift is nought, the
windows that end in these two words are compared one by one.

Words are runs of ASCII letters and digits and of everything beyond ASCII, lower-cased in A to Z.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.llm.arrays import LETTERS_AND_DIGITS, Words, mix, steps, texts_of, words_of

WINDOW_WORDS = 13

# Least part of a document's words that benchmark passages must cover to contaminate it.
LEAST_SHARE = 0.05

# Benchmark text that is sent to the tasks at once; a larger benchmark is searched pack by pack.
PACK_CHARS = 16 << 20

_SLOT_BITS = 16
_PAIR = np.uint64(0xD1B54A32D192ED03)


def _blocks(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that end at each place; the first places have none."""
    if size == 1:
        return mix(words)
    out = np.zeros(len(words), np.uint64)
    out[1:] = mix(words[:-1] * _PAIR + words[1:])
    return out


@dataclass
class WindowGroup:
    """Search tables for all windows of one length, in words."""

    length: int
    block: int
    shift: np.ndarray
    buckets: dict[int, list[tuple[bytes, tuple]]]

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[int, tuple]]:
        """Where a window ends in ``words``, and the items that have this window."""
        blocks = _blocks(words, self.block)
        shifts = self.shift[blocks >> np.uint64(64 - _SLOT_BITS)].tobytes()
        at, n = self.length - 1, len(words)
        while at < n:
            if shifts[at]:
                at += shifts[at]
                continue
            bucket = self.buckets.get(int(blocks[at]))
            if bucket:
                here = words[at - self.length + 1:at + 1].tobytes()
                for window, items in bucket:
                    if window == here:
                        yield at, items
            at += 1


def window_group(length: int, windows: dict[bytes, set]) -> WindowGroup:
    block = min(2, length)
    rows = np.frombuffer(b"".join(windows), np.uint64).reshape(-1, length)
    shift = np.full(1 << _SLOT_BITS, min(255, length - block + 1), np.uint8)
    buckets = defaultdict(list)
    for end in range(block - 1, length):
        ending = _blocks(rows[:, end - block + 1:end + 1].reshape(-1), block)[block - 1::block]
        np.minimum.at(shift, ending >> np.uint64(64 - _SLOT_BITS), min(255, length - 1 - end))
    for key, (window, items) in zip(ending.tolist(), windows.items()):
        buckets[key].append((window, tuple(items)))
    return WindowGroup(length, block, shift, dict(buckets))


def search_tables(items: list[tuple[str, str]], window_words: int = WINDOW_WORDS
                  ) -> list[WindowGroup]:
    """Tables for the windows of all ``items``, given as (id, text)."""
    windows: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    texts = texts_of(pa.array([text for _, text in items], pa.string()))
    words = words_of(texts, LETTERS_AND_DIGITS, fold=True)
    for row, (item, _) in enumerate(items):
        own = words.hash[words.first[row]:words.first[row + 1]]
        length = min(window_words, len(own))
        for start in range(len(own) - length + 1 if length else 0):
            windows[length][own[start:start + length].tobytes()].add(item)
    return [window_group(length, found) for length, found in sorted(windows.items())]


def benchmark_packs(benchmark: DataFrame, window_words: int, pack_chars: int
                    ) -> list[Broadcast]:
    """Search tables of the benchmark, in packs of bounded size, on every executor."""
    sc = benchmark.sparkSession.sparkContext
    rows = (benchmark.select(F.col("item_id").cast("string"), "text").dropna()
            .toLocalIterator())
    packs, items, chars = [], [], 0
    for item, text in rows:
        items.append((item, text))
        chars += len(text)
        if chars >= pack_chars:
            packs.append(sc.broadcast(search_tables(items, window_words)))
            items, chars = [], 0
    if items or not packs:
        packs.append(sc.broadcast(search_tables(items, window_words)))
    return packs


def _document_hits(words: Words, row: int, packs: list[Broadcast]) -> tuple[int, int, list[str]]:
    own = words.hash[words.first[row]:words.first[row + 1]]
    hit, found = bytearray(len(own)), set()
    for pack in packs:
        for group in pack.value:
            for end, items in group.occurrences(own):
                hit[end - group.length + 1:end + 1] = b"\1" * group.length
                found.update(items)
    return len(own), sum(hit), sorted(found)


def _hits(column: pa.Array, packs: list[Broadcast]) -> Iterator[tuple[int, int, list[str]]]:
    """For each text: its words, those inside a benchmark window, and the items found."""
    for _, texts in steps(texts_of(column)):
        words = words_of(texts, LETTERS_AND_DIGITS, fold=True)
        for row in range(len(texts)):
            yield _document_hits(words, row, packs)


def _contaminated(n_words: int, n_hit: int, least_share: float) -> bool:
    return n_hit > 0 and n_hit >= least_share * n_words - 1e-9


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                   least_share: float = LEAST_SHARE, pack_chars: int = PACK_CHARS) -> DataFrame:
    """One row per document: how much of it stands in the benchmark, and in which items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns
    are ignored. A null or empty text has no words and no hits. Benchmark rows without an id or
    a text are ignored, repeated ones count once. Repeated documents each get their row.

    Returns doc_id, n_words, n_hit, items (array of item ids, sorted as strings),
    items_sha256 (of the ids joined by commas) and contaminated.
    """
    packs = benchmark_packs(benchmark, window_words, pack_chars)
    docs = docs.select("doc_id", "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_hits(batch.column(1), packs))
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[2] for r in rows], pa.list_(pa.string())),
                pa.array([hashlib.sha256(",".join(r[2]).encode()).hexdigest() for r in rows],
                         pa.string()),
                pa.array([_contaminated(r[0], r[1], least_share) for r in rows], pa.bool_()),
            ], names=["doc_id", "n_words", "n_hit", "items", "items_sha256", "contaminated"])

    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()), T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("items_sha256", T.StringType()),
        T.StructField("contaminated", T.BooleanType())])
    return docs.mapInArrow(search, schema)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                         least_share: float = LEAST_SHARE, pack_chars: int = PACK_CHARS
                         ) -> DataFrame:
    """The documents, with all their columns, that ``benchmark_hits`` finds clean."""
    packs = benchmark_packs(benchmark, window_words, pack_chars)
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(
                [not _contaminated(n, hit, least_share)
                 for n, hit, _ in _hits(batch.column(text), packs)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
