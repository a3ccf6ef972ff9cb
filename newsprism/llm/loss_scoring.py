"""Cross-entropy difference: how much more a text looks like a target corpus than the background.

Two language models of the same form share one vocabulary, all words and marks of the documents.
Each predicts a word from the one before it. The target model counts the chosen documents, the
background model all of them. A document's score is the mean over its words of the target loss less
the background loss: the lower, the closer to the target.

Both models grow with the corpus, so no task holds them. Documents are taken together in blocks. A
block counts its own words and pairs of words, and gets back the whole corpus' counts of those that
also stand in other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.llm.arrays import (LETTERS_AND_DIGITS, LOWER_ASCII, NOT_SPACE, Texts, byte_sums, mix,
                                  run_hash, steps, texts_of)
from newsprism.llm.storage import stored

# Weight of the shorter context's estimate when a longer context's is smoothed by it.
SMOOTHING = 4.0

# Words and documents of a block, if its last documents have no more.
BLOCK_WORDS = 1 << 21

_KINDS = LETTERS_AND_DIGITS.astype(np.int8) + NOT_SPACE


def _packed(values: np.ndarray) -> bytes:
    """64-bit values in little room: compressed with bytes of equal weight side by side."""
    data = np.ascontiguousarray(values, values.dtype if values.dtype == np.uint64 else np.int64)
    data = data.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes, dtype: type = np.int64) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.zeros(0, dtype)
    data = pa.decompress(data[8:], size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(dtype).reshape(-1)


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the number of words in each text.

    Words are runs of letters and digits, in lower case, and runs of other marks.
    """
    data = LOWER_ASCII[texts.data]
    kinds = _KINDS[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kinds[1:] != kinds[:-1]
    begins[texts.offsets[texts.offsets < len(data)]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(data))[:len(start)]
    filled = kinds[start] > 0
    start, end = start[filled], end[filled]
    return (run_hash(byte_sums(data), start, end),
            np.diff(np.searchsorted(start, texts.offsets)))


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks, a row for each: their ids and sizes, and their words by number.

    Words are numbered from 1 within the block, frequent ones first; ``vocabulary`` has their hashes in that order.
    """
    schema = T.StructType([
        T.StructField("block", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
        *[T.StructField(name, T.BinaryType()) for name in ("sizes", "words", "vocabulary")]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        size = 0

        def row() -> pa.RecordBatch:
            ids, words, sizes = zip(*held)
            ids = pa.concat_arrays(ids)
            vocabulary, numbers, n = np.unique(np.concatenate(words), return_inverse=True,
                                               return_counts=True)
            order = np.argsort(-n)
            place = np.empty_like(order)
            place[order] = np.arange(1, len(order) + 1)
            return pa.RecordBatch.from_arrays([
                pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                *[pa.array([_packed(values)], pa.binary()) for values in (
                    np.concatenate(sizes), place[numbers], vocabulary[order])]],
                names=schema.names)

        for batch in batches:
            for at, texts in steps(texts_of(batch.column(1))):
                held.append((batch.column(0).slice(at, len(texts)), *_words(texts)))
                size += len(held[-1][1]) + len(texts)
                if size >= BLOCK_WORDS:
                    yield row()
                    block, held, size = block + 1, [], 0
        if held:
            yield row()

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class Block:
    """Counts of a block's grams in the target and in the background.

    Grams are, in this order: pairs of words, words, words as the first of a pair (0 is a text's
    start), and the empty gram, which stands at every word.
    """

    def __init__(self, sizes: bytes, words: bytes, vocabulary: bytes, target: list[int] | None) -> None:
        self.sizes = _unpacked(sizes)
        self.vocabulary = _unpacked(vocabulary, np.uint64)
        word = _unpacked(words)
        before = np.zeros_like(word)
        before[1:] = word[:-1]
        before[(np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]] = 0
        known = len(self.vocabulary) + 1
        pairs, self.pair = np.unique(before * known + word, return_inverse=True)
        self.before, self.word = pairs // known, pairs % known
        chosen = np.zeros(len(self.sizes), bool)
        chosen[target or []] = True
        in_pairs = np.stack([np.bincount(self.pair[of], minlength=len(pairs)) for of in (
            np.repeat(chosen, self.sizes), slice(None))])
        self.counts = np.stack([np.concatenate([
            n, np.bincount(self.word, n, known)[1:], np.bincount(self.before, n, known), [n.sum()]])
            for n in in_pairs]).astype(np.int64)

    def shares(self, number: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Grams of the block by hash, dealt to ``number`` shares the same way in all blocks.

        Yields each share with its grams and their hashes in order.
        """
        words = np.concatenate([np.zeros(1, np.uint64), self.vocabulary])
        first = mix(words + np.uint64(1))
        keys = np.concatenate([mix(first[self.before] + words[self.word]), words[1:], first,
                               np.zeros(1, np.uint64)])
        grams = np.flatnonzero(self.counts[1])
        grams = grams[np.argsort(keys[grams])]
        keys = keys[grams]
        share = (keys >> np.uint64(32)) * np.uint64(number) >> np.uint64(32)
        edges = np.flatnonzero(np.diff(share, prepend=share[:1] + np.uint64(1)))
        for start, end in zip(edges, np.append(edges[1:], len(keys))):
            yield int(share[start]), grams[start:end], keys[start:end]

    def differences(self, vocabulary_size: int) -> np.ndarray:
        """Target loss less background loss (natural log) of each pair's second word.

        The estimate from the word before is smoothed by the word's own frequency, and that by
        equal odds for the whole vocabulary.
        """
        pairs, known = len(self.before), len(self.vocabulary)
        chances = []
        for n in self.counts:
            alone = (n[pairs:pairs + known] + SMOOTHING / vocabulary_size) / (n[-1] + SMOOTHING)
            chances.append((n[:pairs] + SMOOTHING * alone[self.word - 1])
                           / (n[pairs + known:-1][self.before] + SMOOTHING))
        return np.log(chances[1]) - np.log(chances[0])


_SHARE = "share int, of bigint, places binary, target binary, background binary"


def _counts_elsewhere(blocks: DataFrame, shares: int) -> DataFrame:
    """Whole counts of each block's grams, where its own fall short, by place in the block's share."""
    names = T.StructType.fromDDL(_SHARE).names

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for of, *columns in zip(*(column.to_pylist() for column in batch.columns)):
                block = Block(*columns)
                for share, grams, keys in block.shares(shares):
                    packed = [_packed(v) for v in (np.diff(keys, prepend=np.uint64(0)),
                                                   *block.counts[:, grams])]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([share], pa.int32()), pa.array([of]),
                        *[pa.array([p], pa.binary()) for p in packed]], names=names)

    def add(share: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(k, np.uint64)) for k in share["places"].to_pylist()]
        own = [np.concatenate([_unpacked(n) for n in share[name].to_pylist()])
               for name in ("target", "background")]
        _, gram = np.unique(np.concatenate(keys), return_inverse=True)
        whole = [np.bincount(gram, n).astype(np.int64)[gram] for n in own]
        ends = np.cumsum([len(k) for k in keys])
        found = []
        for start, end in zip(ends - [len(k) for k in keys], ends):
            places = np.flatnonzero(whole[1][start:end] > own[1][start:end])
            found.append([_packed(np.diff(places, prepend=0)),
                          *[_packed(n[start:end][places]) for n in whole]])
        return pa.table([share["share"], share["of"],
                         *[pa.array(column, pa.binary()) for column in zip(*found)]], names=names)

    return (blocks.select("block", "sizes", "words", "vocabulary", "chosen").mapInArrow(deal, _SHARE)
            .groupBy("share").applyInArrow(add, _SHARE))


def _vocabulary_size(blocks: DataFrame) -> int:
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vocabulary in batch.column(0):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_unpacked(vocabulary.as_py()))], names=["word"])

    return blocks.select("vocabulary").mapInArrow(words, "word bigint").distinct().count()


def cross_entropy_difference(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its losses under the good-text model less the background's.

    The target corpus is every document that ``labels`` marks with quality 1; the background is
    every document. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts
    and those without words have no tokens and a null score. Repeated documents count as often as
    they stand there. Without any target document all losses are those of equal odds.

    Returns doc_id, n_tokens and score (nats per token; lower is closer to the target).
    """
    blocks = stored(_blocks(docs), "word-blocks")
    good = labels.where("quality = 1").select("doc_id").dropna().distinct()
    chosen = (blocks.select(F.col("block").alias("of"), F.posexplode("doc_ids").alias("at", "doc_id"))
              .join(good, "doc_id", "left_semi").groupBy("of").agg(F.collect_list("at").alias("chosen")))
    blocks = blocks.join(stored(chosen, "target-places"), F.col("block") == F.col("of"), "left").drop("of")
    vocabulary_size, shares = _vocabulary_size(blocks), max(1, blocks.count())

    def score(own: pa.Table, elsewhere: pa.Table) -> pa.Table:
        block = Block(*(own[name][0].as_py() for name in ("sizes", "words", "vocabulary", "chosen")))
        found = {row["share"]: row for row in elsewhere.to_pylist()}
        for share, grams, _ in block.shares(shares):
            places = np.cumsum(_unpacked(found[share]["places"]))
            for n, whole in zip(block.counts, ("target", "background")):
                n[grams[places]] = _unpacked(found[share][whole])
        running = np.concatenate([[0.0], np.cumsum(block.differences(vocabulary_size)[block.pair])])
        end = np.cumsum(block.sizes)
        total = running[end] - running[end - block.sizes]
        return pa.table([own["doc_ids"].combine_chunks().flatten(), pa.array(block.sizes),
                         pa.array(total / np.maximum(1, block.sizes), mask=block.sizes == 0)],
                        names=["doc_id", "n_tokens", "score"])

    return blocks.groupBy("block").cogroup(_counts_elsewhere(blocks, shares).groupBy("of")).applyInArrow(
        score, T.StructType([docs.schema["doc_id"], T.StructField("n_tokens", T.LongType()),
                             T.StructField("score", T.DoubleType())]))
