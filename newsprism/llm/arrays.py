"""Vectorised views of a text column: its UTF-8 bytes, its words and hashes of their runs.

Tasks read the buffers of an Arrow batch in place. Hashes are 64-bit and depend only on the
content, so they agree between tasks and between runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that one vectorised step works on (a longer document is one step by itself).
STEP_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit (splitmix64)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

# Words are runs of anything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Words are runs of ASCII letters, digits and everything beyond ASCII.
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[0x30:0x3A] = LETTERS_AND_DIGITS[0x41:0x5B] = True
LETTERS_AND_DIGITS[0x61:0x7B] = LETTERS_AND_DIGITS[0x80:] = True


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        table = np.full(max(n, 2 * len(_powers[kind])), _BASE if kind == "up" else _BASE_INVERSE)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hash`` takes the hash of any run of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=out[1:])
    return out


def run_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values from ``start`` up to ``end``, wherever the run stands."""
    return mix((sums[end] - sums[start]) * _power("down", len(sums))[start])


def gram_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` values, by its start."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((sums[length:] - sums[:n]) * _power("down", n))


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE_VALUE[data])


@dataclass
class Texts:
    """Texts of consecutive rows: their bytes end to end, and where each one starts."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array) -> Texts:
    """The column's texts without copying them; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    if not len(offsets):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def steps(texts: Texts) -> Iterator[tuple[int, Texts]]:
    """Cuts the rows into pieces of about STEP_BYTES; yields the first row's number and them."""
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(texts.offsets, texts.offsets[row] + STEP_BYTES, "right")) - 1
        end = max(row + 1, min(end, len(texts)))
        lo, hi = texts.offsets[row], texts.offsets[end]
        yield row, Texts(texts.data[lo:hi], texts.offsets[row:end + 1] - lo)
        row = end


@dataclass
class Words:
    """Words of consecutive rows. ``first[d]:first[d + 1]`` are the words of row d."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def words_of(texts: Texts, word_bytes: np.ndarray, fold: bool = False) -> Words:
    """Runs of ``word_bytes``, hashed; ``fold`` lower-cases A to Z first."""
    data = LOWER_ASCII[texts.data] if fold else texts.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(data))]
    begins[borders] = inside[1:-1][borders]
    ends[borders - 1] = inside[1:-1][borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets),
                 run_hash(byte_sums(data), start, end))
