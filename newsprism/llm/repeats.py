"""Cuts texts into runs of windows that meet again wherever their content repeats.

To find windows of w units that stand in several places, all equal windows must come together.
A window's key is its least gram: of all runs of g units inside it, the leftmost with the least
hash. Neighbouring windows mostly share it, so they travel as one run, and equal windows share it
wherever they stand. A run whose key stands nowhere else has no repeated window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from newsprism.llm.arrays import gram_hashes, run_hash

_LOW = np.uint64(0xFFFFFFFF)


@dataclass
class Runs:
    """Consecutive windows with the same least gram: row, first start in it, number of windows."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    content: np.ndarray


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by the first one's place."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_runs(sums: np.ndarray, first: np.ndarray, window: int, gram: int) -> Runs:
    """Runs of all windows of consecutive rows.

    ``sums`` are the prefix sums of the rows' units end to end (``arrays.prefix_sums``); row r
    has the units from ``first[r]`` up to ``first[r + 1]``.
    """
    n = len(sums) - window
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none, none)
    grams = gram_hashes(sums, gram)
    least = _sliding_least(grams & ~_LOW | np.arange(len(grams), dtype=np.uint64),
                           window - gram + 1)
    at = (least & _LOW).astype(np.int64)
    inside = np.ones(n + 1, bool)
    for back in first[1:-1]:  # windows that reach over the end of their row
        inside[max(0, back - window + 1):back] = False
    inside[n:] = False
    begins = inside[:n].copy()
    begins[1:] &= (at[1:n] != at[:n - 1]) | ~inside[:n - 1]
    ends = inside[:n].copy()
    ends[:-1] &= (at[1:n] != at[:n - 1]) | ~inside[1:n]
    start, last = np.flatnonzero(begins), np.flatnonzero(ends)
    row = np.searchsorted(first, start, "right") - 1
    return Runs(row, start - first[row], last - start + 1, grams[at[start]].view(np.int64),
                run_hash(sums, start, last + window).view(np.int64))
