"""Language identification in two levels: first the language family, then the language within it.

Related languages share much of their spelling, so what tells two of them apart is little beside
what tells families apart. Each level therefore has linear support vector machines of its own, one
for each pair of its classes; the class that wins most pairs is taken. Features are the shares of a
text's runs of one to four bytes that fall into each of a few thousand buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Language codes (ISO 639-1) by family. A language that isn't listed is a family by itself.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy",
    "romance": "fr es pt it ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "baltic": "lt lv",
    "finnic": "fi et",
    "turkic": "tr az kk ky uz tk tt",
    "indo-aryan": "hi ur bn mr gu pa ne",
    "celtic": "ga gd cy br",
}

# The model is fitted to about so many documents, the same number of each language where it has them.
TRAINING_ROWS = 4_000

BUCKET_BITS = 12
GRAM_BYTES = 4
EPOCHS = 30
PENALTY = 10.0

UNKNOWN = "und"

_BUCKETS = 1 << BUCKET_BITS
# Rows whose features lie in memory at once, and bytes of text that one step reads.
_ROWS_AT_ONCE = 64
_STEP_BYTES = 1 << 17

# Bytes other than ASCII letters and those of other characters count as spaces.
_LETTERS = np.full(256, ord(" "), np.uint32)
for _byte in [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]:
    _LETTERS[_byte] = _byte


def features(column: pa.Array) -> np.ndarray:
    """For each text, the square roots of its buckets' shares of all runs of one to four bytes.

    Case doesn't matter. Texts are read step by step, long ones too, and each step adds its counts.
    """
    text = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
    nothing, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    text = pc.binary_join_element_wise(nothing, text, nothing, space)   # a space on either side
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:][:len(text) + 1]
    data = np.frombuffer(text.buffers()[2], np.uint8)
    counts = np.zeros(len(text) * _BUCKETS)
    for lo in range(int(offsets[0]), int(offsets[-1]), _STEP_BYTES):
        hi = min(lo + _STEP_BYTES, int(offsets[-1]))
        letters = _LETTERS[data[lo:min(hi + GRAM_BYTES - 1, int(offsets[-1]))]]
        place = np.arange(lo, hi)
        row = np.searchsorted(offsets, place, "right") - 1
        left = offsets[row + 1] - place
        run = np.zeros(hi - lo, np.uint32)
        blank = letters == ord(" ")
        # A space by itself says nothing, and neither does a run that starts with two.
        telling = ~blank[:hi - lo]
        for n in range(1, GRAM_BYTES + 1):
            part = letters[n - 1:n - 1 + hi - lo]
            run[:len(part)] |= part << np.uint32(8 * (n - 1))
            there = telling & (left >= n)
            telling = ~(blank & np.append(blank[1:], True))[:hi - lo]
            bucket = (run + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
            first = int(row[0])
            found = np.bincount((row[there] - first) * _BUCKETS + bucket[there])
            counts[first * _BUCKETS:first * _BUCKETS + len(found)] += found
    counts = counts.reshape(len(text), _BUCKETS)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))).astype(np.float32)


def support_vector_machine(x: np.ndarray, y: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights, the offset last, that part rows with y = 1 from those with y = -1.

    Dual coordinate descent with squared hinge loss; a class with fewer rows weighs as much.
    """
    random = np.random.default_rng(seed)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    cost = np.where(y > 0, len(y) / max(1, (y > 0).sum()), len(y) / max(1, (y < 0).sum())) / 2
    softness = 1 / (2 * PENALTY * cost)
    curvature = (x * x).sum(axis=1) + softness
    weights, duals = np.zeros(x.shape[1], np.float32), np.zeros(len(y))
    for _ in range(EPOCHS):
        for i in random.permutation(len(y)):
            slope = y[i] * float(x[i] @ weights) - 1 + softness[i] * duals[i]
            new = max(0.0, duals[i] - slope / curvature[i])
            weights += np.float32((new - duals[i]) * y[i]) * x[i]
            duals[i] = new
    return weights


@dataclass
class Pairs:
    """Classes, and a machine for each pair of them."""

    classes: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, _BUCKETS + 1), np.float32))

    @classmethod
    def fitted(cls, x: np.ndarray, labels: np.ndarray) -> "Pairs":
        classes = sorted(set(labels))
        rows = []
        for a, b in combinations(classes, 2):
            chosen = (labels == a) | (labels == b)
            rows.append(support_vector_machine(x[chosen], np.where(labels[chosen] == a, 1.0, -1.0)))
        return cls(classes, np.array(rows)) if rows else cls(classes)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the class that wins most pairs, and the least margin it wins (or loses) by."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        wins = np.zeros((len(x), len(self.classes)))
        least = np.full((len(x), len(self.classes)), np.inf)
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            for side, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                # A margin adds less than a win; it settles which class leads where wins are equal.
                wins[:, side] += (margin > 0) + np.tanh(margin) / (4 * len(self.classes))
                least[:, side] = np.minimum(least[:, side], margin)
        best = wins.argmax(axis=1)
        return best, least[np.arange(len(x)), best]


@dataclass
class LanguageModel:
    """Machines that tell families apart, and for each family those that tell its languages apart."""

    families: Pairs
    languages: list[Pairs]

    @classmethod
    def fitted(cls, x: np.ndarray, languages: list[str], families: dict[str, str] = FAMILIES
               ) -> "LanguageModel":
        family_of = {code: name for name, codes in families.items() for code in codes.split()}
        languages = np.array(languages, object)
        family = np.array([family_of.get(code, f"only {code}") for code in languages], object)
        top = Pairs.fitted(x, family)
        return cls(top, [Pairs.fitted(x[family == f], languages[family == f]) for f in top.classes])

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language of each text, and how surely it is that one (0 to 1)."""
        codes, scores = [UNKNOWN] * len(column), np.zeros(len(column))
        if not self.families.classes:
            return codes, scores
        lettered = pc.match_substring_regex(column, r"\pL").fill_null(False).to_numpy(
            zero_copy_only=False)
        for start in range(0, len(column), _ROWS_AT_ONCE):
            x = features(column.slice(start, _ROWS_AT_ONCE))
            family, margin = self.families.predict(x)
            for f in np.unique(family):
                rows = np.flatnonzero(family == f)
                language, inner = self.languages[f].predict(x[rows])
                sure = 1 / (1 + np.exp(-4 * np.clip(np.minimum(margin[rows], inner), -9, 9)))
                for row, code, score in zip(rows + start, language, sure):
                    if lettered[row]:
                        codes[row], scores[row] = self.languages[f].classes[code], score
        return codes, scores


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document never enters training: the CRC-32 of its id, as text, leaves 2 by four."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` documents with a language, evenly by language, chosen by a hash of the row."""
    known = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out())
    sizes = known.groupBy("lang").count()
    sizes = sizes.crossJoin(F.broadcast(sizes.agg(F.count("lang").alias("languages"))))
    share = F.lit(rows) / F.col("languages") / F.col("count")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return (known.join(F.broadcast(sizes.select("lang", share.alias("share"))), "lang")
            .where(draw < F.col("share")).select("doc_id", "text", "lang"))


def fitted(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """The model of ``training_sample``. Tasks make the features, so the driver reads no text."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                x = features(part.column(1)).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([row.tobytes() for row in x], pa.binary())],
                    names=["doc_id", "lang", "x"])

    sample = training_sample(docs, rows)
    schema = T.StructType([sample.schema["doc_id"], sample.schema["lang"],
                           T.StructField("x", T.BinaryType())])
    # Repeated rows count once.
    found = sorted(set(map(tuple, sample.mapInArrow(summarise, schema).distinct().collect())),
                   key=lambda r: (str(r[0]), r[1], bytes(r[2])))
    x = np.frombuffer(b"".join(r[2] for r in found), np.float16).reshape(-1, _BUCKETS)
    return LanguageModel.fitted(x.astype(np.float32), [r[1] for r in found])


def languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score (0 to 1).

    The model learns from ``text`` and ``lang`` of documents that are not held out; a prediction
    reads the text alone, all of it. A text that is null or has no letter is 'und' with score 0, and
    so is every text where there is nothing to learn from. Repeated rows give repeated results.
    Rows without an id are not held out. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fitted(docs, rows))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scores = model.value.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(codes, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"])

    docs = docs.select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"]]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(predict, schema).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
