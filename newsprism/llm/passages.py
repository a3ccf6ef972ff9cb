"""Spans of documents that repeat: what byte and word deduplication have in common.

The work goes in three steps. Every document's windows are cut into runs (``repeats``). Runs meet
by key in one shuffle; equal runs settle each other there, whatever their number. Only runs that
share a key with different ones are left: their text is read once more, gathered by key, and
searched for the windows that they have in common. A key that very many runs share is not gathered:
its windows meet one by one, each by its own content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.llm.arrays import Texts, mix, run_hash, steps, texts_of
from newsprism.llm.lookup import text_tag, with_findings
from newsprism.llm.repeats import Runs, window_runs
from newsprism.llm.storage import stored

# Units of a step's texts: their prefix sums, each row's first unit, and their values.
Units = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Searches the runs of whole keys, given as (place in the list of keys, values), in their order;
# yields (number of the run, first window, number of windows) for each stretch that repeats.
Search = Callable[[list[tuple[int, np.ndarray]]], Iterator[tuple[int, int, int]]]

# Values that one search takes in, if their keys have no more.
SEARCH_UNITS = 1 << 20

# Runs of one key that one search takes in. The windows of keys with more meet one by one.
CROWD = 4096


def _gathered(column: pa.Array, units: Units, window: int, gram: int) -> Runs:
    parts = []
    for row, texts in steps(texts_of(column)):
        sums, first, _ = units(texts)
        runs = window_runs(sums, first, window, gram)
        parts.append((runs.row + row, runs.start, runs.windows, runs.key, runs.content))
    return Runs(*map(np.concatenate, zip(*parts))) if parts else Runs(*[np.zeros(0, np.int64)] * 5)


def _settle(runs: Runs, rank: np.ndarray, keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which runs repeat within the batch, and which stand for their content elsewhere.

    ``rank`` orders the rows by document. With ``keep_first`` the first place doesn't repeat.
    """
    order = np.lexsort((runs.start, rank[runs.row], runs.content))
    content = runs.content[order]
    first = np.ones(len(order), bool)
    first[1:] = content[1:] != content[:-1]
    group = np.flatnonzero(first)[np.cumsum(first) - 1] if len(order) else order
    places = np.stack([rank[runs.row], runs.start])[:, order]
    repeated = (places != places[:, group]).any(0) if len(order) else first
    if not keep_first:
        repeated = ~first
        repeated[:-1] |= ~first[1:]
    out = np.zeros((2, len(order)), bool)
    out[0, order], out[1, order] = repeated, first
    return out[0], out[1]


_RUN_FIELDS = [T.StructField("tag", T.IntegerType()), T.StructField("start", T.IntegerType()),
               T.StructField("windows", T.IntegerType()), T.StructField("key", T.LongType()),
               T.StructField("content", T.LongType()), T.StructField("repeated", T.BooleanType())]


def _runs(docs: DataFrame, units: Units, window: int, gram: int, keep_first: bool) -> DataFrame:
    """Runs of all documents. Those that a batch has settled are joined to long stretches."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = _gathered(batch.column(2), units, window, gram)
            rank = pc.rank(batch.column(0), tiebreaker="dense").to_numpy().astype(np.int64)
            repeated, stands = _settle(runs, rank, keep_first)
            # A settled run that goes on where the settled one before it ended joins it.
            joins = np.zeros(len(repeated), bool)
            joins[1:] = (~stands[1:] & ~stands[:-1] & repeated[1:] & repeated[:-1]
                         & (runs.row[1:] == runs.row[:-1]))
            heads = np.flatnonzero(~joins)
            windows = np.add.reduceat(runs.windows, heads) if len(heads) else heads
            row, start = runs.row[heads], runs.start[heads]
            # Settled stretches need not meet: each gets a key of its own.
            own = mix((runs.content[heads] ^ (row << 32 | start)).view(np.uint64)).view(np.int64)
            settled = ~stands[heads]
            for i in range(0, len(heads), 100_000):
                part = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row[part])),
                    batch.column(1).take(pa.array(row[part])),
                    pa.array(start[part].astype(np.int32)), pa.array(windows[part].astype(np.int32)),
                    pa.array(np.where(settled, own, runs.key[heads])[part]),
                    pa.array(np.where(settled, own, runs.content[heads])[part]),
                    pa.array(repeated[heads][part])],
                    names=["doc_id", *[f.name for f in _RUN_FIELDS]])

    return docs.select("doc_id", text_tag(), "text").mapInArrow(
        cut, T.StructType([docs.schema["doc_id"], *_RUN_FIELDS]))


def _met(runs: DataFrame, keep_first: bool) -> DataFrame:
    """Runs that repeat elsewhere (repeated), or share a key with other runs (searched)."""
    by_key = Window.partitionBy("key")
    in_order = by_key.orderBy("content", "doc_id", "start")
    place = F.struct("content", "doc_id", "start")
    before, after = F.lag(place).over(in_order), F.lead("content").over(in_order)
    again = F.coalesce(F.col("before.content") == F.col("content"), F.lit(False))
    elsewhere = again & ~(F.col("before.doc_id").eqNullSafe(F.col("doc_id"))
                          & (F.col("before.start") == F.col("start")))
    if not keep_first:
        elsewhere = again | F.coalesce(F.col("after") == F.col("content"), F.lit(False))
    return (runs.withColumns({"before": before, "after": after,
                              "least": F.min("content").over(by_key),
                              "most": F.max("content").over(by_key),
                              "runs": F.count(F.lit(1)).over(by_key)})
            .select("doc_id", "tag", "start", "windows", "key",
                    (F.col("repeated") | elsewhere).alias("repeated"),
                    (~again & (F.col("least") != F.col("most"))).alias("searched"),
                    (F.col("runs") > CROWD).alias("crowded"))
            .where("repeated or searched"))


def _values(docs: DataFrame, searched: DataFrame, units: Units, window: int) -> DataFrame:
    """The values of each searched run; of crowded keys each window, with its content as the key."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in steps(texts_of(batch.column(2))):
                sums, first, values = units(texts)
                found = batch.column(3).slice(row, len(texts))
                runs = found.flatten()
                start, windows, key = (runs.field(i).to_numpy() for i in range(3))
                crowded = runs.field(3).to_numpy(zero_copy_only=False)
                of = np.repeat(np.arange(len(texts)), pc.list_value_length(found).to_numpy())
                at = first[of] + start

                def rows(run: np.ndarray, start: np.ndarray, key: np.ndarray, units: pa.Array):
                    place = pa.array(of[run] + row)
                    return pa.RecordBatch.from_arrays(
                        [batch.column(0).take(place), batch.column(1).take(place),
                         pa.array(start.astype(np.int32)), pa.array(key), units],
                        names=["doc_id", "tag", "start", "key", "units"])

                run = np.flatnonzero(~crowded)
                yield rows(run, start[run], key[run], pa.array(
                    [values[a:a + n].tobytes() for a, n in zip(at[run], windows[run] + window - 1)],
                    pa.binary()))
                run = np.flatnonzero(crowded)
                number = windows[run].astype(np.int64)
                begins = np.cumsum(number) - number
                run = np.repeat(run, number)
                further = np.arange(len(run)) - np.repeat(begins, number)
                for i in range(0, len(run), 100_000):
                    part, on = run[i:i + 100_000], further[i:i + 100_000]
                    yield rows(part, start[part] + on,
                               run_hash(sums, at[part] + on, at[part] + on + window).view(np.int64),
                               pa.nulls(len(part), pa.binary()))

    return with_findings(docs, searched, ["start", "windows", "key", "crowded"], everything=False).mapInArrow(
        read, T.StructType([docs.schema["doc_id"], *_RUN_FIELDS[:2], _RUN_FIELDS[3],
                            T.StructField("units", T.BinaryType())]))


def _searched_spans(values: DataFrame, search: Search, dtype: str, window: int) -> DataFrame:
    """Searches all runs of each key together. One task takes whole keys, a few at a time."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        last = None

        def spans() -> pa.RecordBatch:
            keys, runs = -1, []
            for i, (_, _, _, key, units) in enumerate(held):
                keys += i == 0 or key != held[i - 1][3]
                runs.append((keys, np.frombuffer(units, dtype)))
            found = list(search(runs))
            return pa.RecordBatch.from_arrays([
                pa.array([held[i][0] for i, _, _ in found], doc_type),
                pa.array([held[i][1] for i, _, _ in found], pa.int32()),
                pa.array([held[i][2] + at for i, at, _ in found], pa.int32()),
                pa.array([held[i][2] + at + n - 1 + window for i, at, n in found], pa.int32())],
                names=["doc_id", "tag", "start", "end"])

        for batch in batches:
            doc_type = batch.column(0).type
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and row[:4] == held[-1][:4]:  # the same place, from a repeated row
                    continue
                if size >= SEARCH_UNITS and row[3] != last:
                    yield spans()
                    held, size = [], 0
                held.append(row)
                size += len(row[4]) // np.dtype(dtype).itemsize
                last = row[3]
        if held:
            yield spans()

    return (values.repartition("key").sortWithinPartitions("key", "doc_id", "start", "tag")
            .mapInArrow(look, T.StructType([
                values.schema["doc_id"], *_RUN_FIELDS[:2], T.StructField("end", T.IntegerType())])))


def _equal_windows(windows: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """Spans of single windows whose content (key) also stands elsewhere."""
    in_order = Window.partitionBy("key").orderBy("doc_id", "start")
    place = F.struct("doc_id", "start")
    before = F.lag(place).over(in_order)
    repeated = before.isNotNull() & ~before.eqNullSafe(place)
    if not keep_first:
        repeated = before.isNotNull() | F.lead(place).over(in_order).isNotNull()
    return windows.withColumn("repeated", repeated).where("repeated").select(
        "doc_id", "tag", "start", (F.col("start") + window).alias("end"))


def with_repeated_spans(docs: DataFrame, units: Units, search: Search, dtype: str, window: int,
                        gram: int, keep_first: bool) -> DataFrame:
    """Each document (doc_id, tag, text) with ``found``, the spans covered by repeated windows.

    Spans are (start, end) in units and may overlap. With ``keep_first`` a window repeats where it
    has started before: in a document of smaller doc_id, or earlier in the same one. Otherwise
    it repeats wherever it also starts elsewhere.
    """
    docs = docs.select("doc_id", "text")
    met = stored(_met(_runs(docs, units, window, gram, keep_first), keep_first), "repeated-runs")
    spans = met.where("repeated").select(
        "doc_id", "tag", "start", (F.col("start") + F.col("windows") - 1 + window).alias("end"))
    values = stored(_values(docs, met.where("searched"), units, window), "searched-runs")
    found = _searched_spans(values.where("units is not null"), search, dtype, window).unionByName(
        _equal_windows(values.where("units is null"), window, keep_first))
    found = stored(found, "common-windows")
    return with_findings(docs, spans.unionByName(found), ["start", "end"], everything=True)


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans in order without overlaps; those that touch are one."""
    out: list[tuple[int, int]] = []
    for span in spans or ():
        if out and span["start"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span["end"]))
        else:
            out.append((span["start"], span["end"]))
    return out
