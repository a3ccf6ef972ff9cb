"""Removes passages of words that have stood before, by suffix automata.

Texts that can share a passage are gathered in shards (``passages``), and each shard reads its
texts in the order of the documents into a suffix automaton. With every word the automaton
tells the matching statistic: how many of the last words have already stood in this order. Where
that is at least the length of a window, the window is a repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from newsprism.llm.arrays import NOT_SPACE, Texts, prefix_sums, words_of
from newsprism.llm.passages import merged, with_repeated_spans

WINDOW_WORDS = 20
_GRAM_WORDS = 6


class SuffixAutomaton:
    """All runs of the words read so far, in texts that are read one after the other."""

    def __init__(self) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._length = [0]
        self._link = [-1]
        self._at = 0

    def new_text(self) -> None:
        self._at = 0

    def _split(self, state: int, word: int, target: int) -> int:
        """Parts off the runs of ``target`` that end a step from ``state``, and shorter ones."""
        part = len(self._length)
        self._next.append(self._next[target].copy())
        self._length.append(self._length[state] + 1)
        self._link.append(self._link[target])
        self._link[target] = part
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = part
            state = self._link[state]
        return part

    def read(self, word: int) -> int:
        """Adds a word to the text; returns how many of its last words have stood before."""
        following, length, link = self._next, self._length, self._link
        state = self._at
        target = following[state].get(word)
        if target is not None:  # the whole text up to here has stood before
            if length[target] != length[state] + 1:
                target = self._split(state, word, target)
            self._at = target
            return length[target]
        new = len(length)
        following.append({})
        length.append(length[state] + 1)
        link.append(0)
        self._at = new
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state >= 0:
            target = following[state][word]
            if length[target] != length[state] + 1:
                target = self._split(state, word, target)
            link[new] = target
        return length[link[new]]


def repeated_windows(runs: list[tuple[int, np.ndarray]], window: int = WINDOW_WORDS
                     ) -> Iterator[tuple[int, int, int]]:
    """Stretches of windows that stand earlier in ``runs``: run, first window, windows.

    Runs of different keys have no window in common, so each key gets its own automaton.
    """
    last, automaton = None, None
    for number, (key, words) in enumerate(runs):
        if key != last:
            last, automaton = key, SuffixAutomaton()
        automaton.new_text()
        start = None
        for at, word in enumerate(words.tolist()):
            if automaton.read(word) >= window:
                start = at if start is None else start
            elif start is not None:
                yield number, start - window + 1, at - start
                start = None
        if start is not None:
            yield number, start - window + 1, len(words) - start


def _word_units(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = words_of(texts, NOT_SPACE)
    return prefix_sums(words.hash), words.first, words.hash


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document's words without those in any ``window`` words that have stood before.

    Before means in a document of smaller doc_id, or earlier in the same one; a null doc_id comes
    first. Windows are judged on the input. ``docs`` needs ``doc_id`` and ``text``; other columns
    are ignored. Null texts have no words. Rows that repeat a doc_id and a text stand in one
    place: none of them comes before the other.

    Returns doc_id, n_words, spans (removed, in words) and kept (words joined by one space).
    """
    found = with_repeated_spans(docs, _word_units, lambda runs: repeated_windows(runs, window),
                                "u8", window, max(1, window * _GRAM_WORDS // WINDOW_WORDS), True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                spans, at, pieces = merged(spans.as_py()), 0, []
                for start, end in spans:
                    pieces += words[at:start]
                    at = end
                sizes.append(len(words))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b" ".join(pieces + words[at:]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "spans", "kept"])

    return found.select("doc_id", "text", "found").mapInArrow(
        cut, T.StructType([
            docs.schema["doc_id"], T.StructField("n_words", T.LongType()),
            T.StructField("spans", T.ArrayType(T.StructType([
                T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
            T.StructField("kept", T.StringType())]))
