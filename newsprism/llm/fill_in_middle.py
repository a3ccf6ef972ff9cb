"""Fill-in-the-middle training texts: a document's middle is moved behind its prefix and suffix.

A text is cut into units: runs of ASCII letters, and every other character by itself. Two cut
points, drawn from the document's id, part the units into prefix, middle and suffix. Tasks do this
for many texts at once with Arrow's list functions: the units of all texts lie in one flat array,
each with the number of its text and its ordinal there, from which its role follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = r"([A-Za-z]+|[^A-Za-z])"

# Of a hundred documents so many stay as they are; of the others, so many start with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

# Bytes of text that one step cuts into units (a longer document is one step by itself).
STEP_BYTES = 1 << 20

# Stands between units while they are cut apart: no UTF-8 text holds this byte.
_CUT = b"\xff"
_NOTHING = pa.scalar(b"", pa.large_binary())


def _draws(seed: str) -> list[Column]:
    """Four numbers below 2**32 that depend on the document's id alone."""
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}")
            for i in range(4)]


def _joined(units: pa.Array, chosen: pa.Array, counts: np.ndarray) -> pa.Array:
    """The chosen units of each text, ``counts`` of them, joined to one string."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    lists = pa.LargeListArray.from_arrays(pa.array(ends), pc.filter(units, chosen))
    return pc.binary_join(lists, _NOTHING).view(pa.large_string())


def rearranged(text: pa.Array, draws: list[np.ndarray]) -> dict[str, pa.Array]:
    """Number of units, form, lengths of prefix and middle, and output of each text."""
    text = text.cast(pa.large_string()).fill_null("")
    marked = pc.replace_substring_regex(text, pattern=UNIT, replacement=b"\\1" + _CUT)
    # Every unit is followed by a cut, so each list ends with one empty piece.
    lists = pc.split_pattern(marked.view(pa.large_binary()), pattern=_CUT)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    n = sizes - 1
    first, second = draws[0] % (n + 1), draws[1] % (n + 1)
    low, high = np.minimum(first, second), np.maximum(first, second)

    units, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    starts = pa.array(np.concatenate([[0], np.cumsum(sizes)[:-1]]))
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(starts, parent))
    before = pc.less(ordinal, pc.take(pa.array(low), parent))
    after = pc.greater_equal(ordinal, pc.take(pa.array(high), parent))
    prefix = _joined(units, before, low)
    middle = _joined(units, pc.invert(pc.or_(before, after)), high - low)
    suffix = _joined(units, after, sizes - high)

    marks = [pc.match_substring(text, mark) for mark in (PREFIX, SUFFIX, MIDDLE)]
    plain = pc.or_(pc.or_(pc.or_(*marks[:2]), marks[2]), pa.array(
        (n == 0) | (draws[2] % 100 >= 100 - PLAIN_PERCENT)))
    suffix_first = pa.array(draws[3] % 100 < SUFFIX_FIRST_PERCENT)

    def output(*pieces) -> pa.Array:
        return pc.binary_join_element_wise(
            *(pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in (*pieces, "")))

    moved = pc.if_else(suffix_first, output(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
                       output(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    none = pa.scalar(None, pa.int64())
    return {
        "n": pa.array(n),
        "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        "prefix_chars": pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
        "output": pc.if_else(plain, text, moved).cast(pa.string()),
    }


def _row_steps(text: pa.Array) -> Iterator[slice]:
    """Cuts the rows into pieces with about STEP_BYTES of text."""
    size = np.cumsum(pc.binary_length(text).fill_null(0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    row = 0
    while row < len(size):
        done = size[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(size, done + STEP_BYTES, "right")))
        yield slice(row, end)
        row = end


def fill_in_middle(docs: DataFrame, seed: str = "1:") -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars and output.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The form is 'psm' (prefix,
    suffix, middle), 'spm' (suffix first) or 'plain': the text as it is, in a tenth of the
    documents, for empty or null texts and for texts that hold one of the three marks. Lengths are
    in code points, and null for plain ones. Repeated rows give repeated results, a null id draws
    like an empty one. A document is cut whole, in one task, which needs about thirty times the
    text's size in memory at worst (a text without runs of letters).
    """
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _row_steps(batch.column(1)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                draws = [part.column(i).to_numpy() for i in range(2, 6)]
                out = rearranged(part.column(1), draws)
                yield pa.RecordBatch.from_arrays([part.column(0), *out.values()],
                                                 names=["doc_id", *out])

    rows = docs.select("doc_id", "text", *_draws(seed))
    schema = T.StructType([rows.schema["doc_id"]]).add("n", "long").add("form", "string").add(
        "prefix_chars", "long").add("middle_chars", "long").add("output", "string")
    return rows.mapInArrow(arrange, schema)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made of.

    Only the text's own characters stand between the marks, so each mark is found at its first place.
    """
    out = F.col(output)
    at_middle = F.instr(out, MIDDLE)
    middle = F.substring(out, at_middle + len(MIDDLE), F.length(out))

    def between(opening: str, closing: str) -> Column:
        # The first piece opens the output, so that its mark stands at place 1.
        end = F.instr(out, closing)
        start = F.instr(out, opening) + len(opening)
        return F.substring(out, start, end - start)

    return (F.when(F.col(form) == "plain", out)
            .when(F.col(form) == "psm", F.concat(between(PREFIX, SUFFIX), middle,
                                                 between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))))
