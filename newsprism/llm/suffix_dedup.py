"""Removes byte strings that stand more than once in a corpus, by suffix arrays.

Texts that can share a long string are gathered in shards (``passages``). Each shard's suffix array
comes from induced sorting: suffixes are classified by whether they are smaller than the next one;
the leftmost smaller ones are sorted by their substrings, and all others follow from them in two
sweeps. Lengths of common prefixes, permuted to text order, then tell the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from newsprism.llm.arrays import Texts, byte_sums, prefix_sums, run_hash
from newsprism.llm.passages import merged, with_repeated_spans

LEAST_BYTES = 200
_GRAM_BYTES = 48

# Symbols of the arrays: 0 ends all of the text, 1 to 256 are its bytes, 257 parts its pieces.
_PART = 257
_SYMBOLS = 258


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the end counts as smaller."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    out = np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1))
    return np.append(out, True)


def _deal(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stable order by symbol, each one's place among its equals, and the counts."""
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=_SYMBOLS)
    ranks = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    return order, ranks, counts


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order.

    Symbols are swept upwards, then downwards. The suffixes of one symbol are taken as far as they
    are known, and those before them in the text fall into place together.
    """
    ends = np.cumsum(np.bincount(text, minlength=_SYMBOLS))
    starts = np.append(0, ends[:-1])
    out = np.empty(len(text), np.int64)
    order, ranks, counts = _deal(text[seeds])
    seeded = ends - counts
    out[seeded[text[seeds[order]]] + ranks] = seeds[order]
    seeds_of = [out[a:b].copy() for a, b in zip(seeded, ends)]

    def place(known: np.ndarray, wanted: bool, at: np.ndarray, step: int) -> None:
        before = known[known > 0] - 1
        before = before[smaller[before] == wanted]
        if len(before):
            symbols = text[before]
            order, ranks, counts = _deal(symbols)
            out[at[symbols[order]] + step * ranks] = before[order]
            at += step * counts

    larger_end = starts.copy()
    for c in np.flatnonzero(ends > starts):
        done = starts[c]
        while done < larger_end[c]:
            done, known = larger_end[c], out[done:larger_end[c]].copy()
            place(known, False, larger_end, 1)
        place(seeds_of[c], False, larger_end, 1)
    smaller_start = ends - 1
    out[0], smaller_start[0] = len(text) - 1, -1
    for c in np.flatnonzero(ends > starts)[::-1]:
        done = ends[c] - 1
        while done > smaller_start[c]:
            done, known = smaller_start[c], out[smaller_start[c] + 1:done + 1][::-1].copy()
            place(known, True, smaller_start, -1)
        place(out[starts[c]:larger_end[c]][::-1].copy(), True, smaller_start, -1)
    return out


def _suffix_ranks(names: np.ndarray) -> np.ndarray:
    """Rank of each suffix of ``names``. Those still equal are told apart by what follows."""
    ranks, reach = names.astype(np.int64), 1
    values, first, counts = np.unique(ranks, return_index=True, return_counts=True)
    ranks = (np.cumsum(counts) - counts)[np.searchsorted(values, ranks)]
    tied = np.flatnonzero(np.bincount(ranks, minlength=len(ranks))[ranks] > 1)
    while len(tied):
        after = tied + reach
        follow = np.where(after < len(ranks), ranks[np.minimum(after, len(ranks) - 1)], -1)
        order = np.lexsort((follow, ranks[tied]))
        tied, follow, old = tied[order], follow[order], ranks[tied[order]]
        starts = np.ones(len(tied), bool)
        starts[1:] = old[1:] != old[:-1]
        differs = starts.copy()
        differs[1:] |= follow[1:] != follow[:-1]
        at = np.arange(len(tied))
        group, own = np.flatnonzero(starts)[np.cumsum(starts) - 1], np.flatnonzero(differs)
        ranks[tied] = old + own[np.cumsum(differs) - 1] - group
        sizes = np.diff(np.append(own, len(tied)))
        tied = np.sort(tied[np.repeat(sizes > 1, sizes)])
        reach *= 2
    return ranks


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (1 to 257), in their order."""
    text = np.append(symbols, 0).astype(np.int16)
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    # Sweeps from unordered seeds put the substrings between leftmost ones in order.
    swept = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ordered = swept[is_leftmost[swept]]
    number = np.zeros(len(text), np.int64)
    number[leftmost] = np.arange(len(leftmost))
    ends = np.append(leftmost[1:] + 1, len(text))
    hashes = run_hash(prefix_sums(text.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)),
                      leftmost, ends)[number[ordered]]
    names = np.empty(len(leftmost), np.int64)
    names[number[ordered]] = np.append(0, np.cumsum(hashes[1:] != hashes[:-1]))[:len(ordered)]
    seeds = np.empty_like(leftmost)
    seeds[_suffix_ranks(names)] = leftmost
    return _induce(text, smaller, seeds)[1:]


def permuted_common_prefixes(symbols: np.ndarray, suffixes: np.ndarray, room: np.ndarray
                             ) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the text, its neighbour before it in the array, and their common length.

    Lengths end where ``room`` (the bytes left in a place's own piece) does. Where both neighbours
    follow the same byte, the length is one less than that of the place before; all others are
    compared, eight bytes at a time.
    """
    n = len(symbols)
    data = (symbols - 1).astype(np.uint8)
    before = np.empty(n, np.int64)
    before[suffixes[0]], before[suffixes[1:]] = -1, suffixes[:-1]
    eights = np.ndarray(n + 8, "<u8", np.append(data, np.zeros(16, np.uint8)).tobytes(), 0, (1,))
    follows = np.zeros(n, bool)
    follows[1:] = ((before[1:] > 0) & (before[:-1] >= 0) & (room[1:] == room[:-1] - 1)
                   & (symbols[:-1] == symbols[before[1:] - 1]))
    compared = np.flatnonzero(~follows & (before >= 0))
    length = np.zeros(n, np.int64)
    active, reach = compared, 0
    while len(active):
        differ = eights[active + reach] ^ eights[np.minimum(before[active] + reach, n)]
        same = differ == 0
        lowest = (differ & (~differ + np.uint64(1)))[~same]
        length[active[~same]] = reach + np.log2(lowest.astype(np.float64)).astype(np.int64) // 8
        length[active[same]] = reach + 8
        reach += 8
        active = active[same]
        active = active[room[active] > reach]
    source = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    length = np.maximum(0, length[source] - (np.arange(n) - source))
    return before, np.minimum(length, room)


def repeated_windows(runs: list[tuple[int, np.ndarray]], window: int = LEAST_BYTES
                     ) -> Iterator[tuple[int, int, int]]:
    """Stretches of windows that stand at least twice in ``runs``: run, first window, windows."""
    sizes = np.array([len(values) + 1 for _, values in runs])
    part = np.full(1, _PART, np.int16)
    symbols = np.concatenate([x for _, values in runs for x in (values + np.int16(1), part)])
    ends = np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(len(symbols)) - 1
    before, common = permuted_common_prefixes(symbols, suffix_array(symbols), room)
    # Equal windows stand next to each other in the array, as no part mark is inside them.
    hits = np.flatnonzero(common >= window)
    repeated = np.zeros(len(symbols) + 1, bool)
    repeated[hits] = repeated[before[hits]] = True
    edges = np.flatnonzero(np.diff(repeated, prepend=False))
    for start, end in edges.reshape(-1, 2).tolist():
        run = int(np.searchsorted(ends, start, "right"))
        yield run, start - int(ends[run] - sizes[run]), end - start


def _byte_units(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return byte_sums(texts.data), texts.offsets, texts.data


def without_repeated_bytes(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Each document's bytes without those in any string of ``least`` bytes that stands twice.

    All places of a repeated string go, the first one too; strings are judged on the input.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts are empty.
    Rows that repeat a document repeat its strings.

    Returns doc_id, n_bytes, spans (removed, in order, apart from each other) and kept (binary).
    """
    found = with_repeated_spans(docs, _byte_units, lambda runs: repeated_windows(runs, least),
                                "u1", least, max(1, least * _GRAM_BYTES // LEAST_BYTES), False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = text.as_buffer() if text.is_valid else b""
                view, at, pieces = memoryview(data), 0, []
                spans = merged(spans.as_py())
                for start, end in spans:
                    pieces.append(view[at:start])
                    at = end
                pieces.append(view[at:])
                sizes.append(len(view))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(pieces))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    return found.select("doc_id", "text", "found").mapInArrow(
        cut, T.StructType([
            docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()),
            T.StructField("spans", T.ArrayType(T.StructType([
                T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
            T.StructField("kept", T.BinaryType())]))
