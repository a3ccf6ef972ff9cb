"""Text quality from learned vectors of words and character n-grams.

A document is the mean of the vectors of its features: its words, its runs of three bytes, and
each place where a word follows itself. Features share a table of hashed buckets. A softmax layer
over the mean tells good text from bad; vectors and layer are trained together by stochastic
gradient descent on labelled documents. To score, each bucket's vector becomes one number, its
part in the difference between both classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.llm.arrays import NOT_SPACE, Texts, steps, texts_of, words_of

BUCKET_BITS = 18
DIMENSIONS = 8
EPOCHS = 5
LEARNING_RATE = 0.5

# The model is fitted to at most so many labelled documents, taken in the order of a hash.
TRAINING_ROWS = 8_000

# Documents that score less are rejected.
THRESHOLD = 0.3

_SHIFT = np.uint64(64 - BUCKET_BITS)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_DOUBLED_WORD = 0


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the byte runs by start, and of the words; first word of each row; doublings."""
    data = texts.data.astype(np.uint64)
    runs = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
    words = words_of(texts, NOT_SPACE)
    doubled = np.zeros(len(words.hash), bool)
    doubled[1:] = words.hash[1:] == words.hash[:-1]
    begins = words.first[:-1]
    doubled[begins[begins < len(doubled)]] = False
    return ((runs + np.uint64(1)) * _SPREAD >> _SHIFT, words.hash >> _SHIFT, words.first, doubled)


def _document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The document's buckets and the share of its features that fall into each."""
    runs, words, _, doubled = _features(texts_of(pa.array([text], pa.string())))
    every = np.concatenate([runs, words, np.full(int(doubled.sum()), _DOUBLED_WORD, np.uint64)])
    buckets, counts = np.unique(every.astype(np.int64), return_counts=True)
    return buckets, (counts / max(1, len(every))).astype(np.float32)


def train(texts: list[str | None], labels: list[int], seed: int = 0) -> tuple[np.ndarray, float]:
    """Each bucket's part in the log odds of label 1, and the log odds of an empty text.

    Without examples of both labels every bucket has nought, and the odds are those of the labels
    (even without any).
    """
    good, n = sum(labels), len(labels)
    bias = float(np.log((good + 1) / (n - good + 1)))
    if good in (0, n):
        return np.zeros(1 << BUCKET_BITS, np.float32), bias
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    offset = np.array([0.0, bias], np.float32)
    documents = [_document_features(text) for text in texts]
    done, steps_in_all = 0, EPOCHS * n
    for _ in range(EPOCHS):
        for i in random.permutation(n):
            buckets, share = documents[i]
            rate = np.float32(LEARNING_RATE * (1 - done / steps_in_all))
            done += 1
            mean = share @ vectors[buckets]
            odds = mean @ layer + offset
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            # A feature's share shrinks with their number, and its step would with it.
            vectors[buckets] -= rate * np.outer(share * np.float32(len(share)) ** 0.5, back)
    return vectors @ (layer[:, 1] - layer[:, 0]), bias


def _scores(column: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    out = np.zeros(len(column))
    for row, texts in steps(texts_of(column)):
        runs, words, first, doubled = _features(texts)
        run_sums = np.concatenate([[0.0], np.cumsum(weights[runs], dtype=np.float64)])
        word_sums = np.concatenate([[0.0], np.cumsum(
            weights[words] + doubled * weights[_DOUBLED_WORD], dtype=np.float64)])
        doublings = np.concatenate([[0], np.cumsum(doubled)])
        start = np.minimum(texts.offsets[:-1], len(run_sums) - 1)
        end = np.maximum(start, texts.offsets[1:] - 2)
        n = (end - start) + np.diff(first) + np.diff(doublings[first])
        odds = (run_sums[end] - run_sums[start] + np.diff(word_sums[first])) / np.maximum(1, n)
        out[row:row + len(texts)] = 1 / (1 + np.exp(-np.clip(odds + bias, -50, 50)))
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Up to ``rows`` documents with their labels, without the held-out fifth.

    A document is held out when the CRC-32 of its id, as text, is a multiple of five.
    """
    chosen = (labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label"))
              .dropna().where(~held_out("labelled_id"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(rows))
    return (docs.select("doc_id", "text")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .select("labelled_id", "text", "label"))


def held_out(doc_id: str):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fitted(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS):
    """The model trained on ``labelled_sample``, on every executor."""
    sample = sorted(labelled_sample(docs, labels, rows).collect(),
                    key=lambda r: (r["labelled_id"], r["label"], r["text"] or ""))
    model = train([r["text"] for r in sample], [int(r["label"]) for r in sample])
    return docs.sparkSession.sparkContext.broadcast(model)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document with the probability that its text is good.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality`` (0 or 1); other
    columns are ignored, and so are labels with a null. An empty or null text scores as the share
    of good labels. Only the text decides, so repeated texts score alike. Rows without an id are
    not held out.

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on).
    """
    model = fitted(docs, labels, rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_scores(batch.column(1), *model.value))],
                names=["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(score, schema).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents, with all their columns, that score at least ``threshold``."""
    model = fitted(docs, labels, rows)
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text), *model.value) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
