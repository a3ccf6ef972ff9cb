"""Near-duplicate documents by circulant MinHash.

A document is its set of shingles. A first permutation scatters them over 2**32 places. A second
one, shifted round by k places, gives each shingle its rank for coordinate k of the signature,
which is the least rank of the set: two permutations make all coordinates. Sets that agree in all
coordinates of a band are candidates; their links are confirmed on the full sets.

Documents with the same set are one class, so copies never make pairs. Within a band's bucket
every class is compared with the bucket's first. What this leaves in different components is then
looked up across them, so no link inside a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.llm.arrays import (NOT_SPACE, Texts, gram_hashes, mix, prefix_sums, run_hash, steps,
                                  texts_of, words_of)
from newsprism.llm.components import components
from newsprism.llm.lookup import keeping, text_tag, with_findings
from newsprism.llm.storage import stored

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8

# Sets of similarity 0.8 miss each other in all bands in 8 of a million cases. Those that only share
# a common passage, of similarity 0.2, meet in one of 6,000.
BANDS = 64
BAND_ROWS = 8

# Classes that a task holds at once when it compares those of different components.
BLOCK_CLASSES = 4096

_MOST_CELLS = 1 << 16


def shingle_sets(texts: Texts, shingle_words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text in order, as hashes.

    A text with fewer words than a shingle has its whole sequence as one; without words, none.
    """
    words = words_of(texts, NOT_SPACE, fold=True)
    sums = prefix_sums(words.hash)
    every = gram_hashes(sums, shingle_words)
    whole = run_hash(sums, words.first[:-1], words.first[1:])
    for row, (start, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if end - start >= shingle_words:
            yield np.unique(every[start:end - shingle_words + 1])
        else:
            yield whole[row:row + (end > start)]


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Least rank of the set under each shift of the second permutation."""
    places = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    out = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    width = max(1, _MOST_CELLS // coordinates)
    for i in range(0, len(places), width):
        # Every step is a bijection of 32-bit numbers, and so is the whole.
        ranks = places[None, i:i + width] + shifts
        ranks ^= ranks >> np.uint32(16)
        ranks *= np.uint32(0x85EBCA6B)
        ranks ^= ranks >> np.uint32(13)
        ranks *= np.uint32(0xC2B2AE35)
        np.minimum(out, ranks.min(axis=1), out=out)
    return out


def band_keys(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` coordinates; equal bands of equal place agree."""
    bands = coordinates.astype(np.uint64).reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _class_of(shingles: np.ndarray) -> int:
    """The same number for equal sets."""
    total = np.array([np.bitwise_xor.reduce(mix(shingles)), shingles.sum(dtype=np.uint64)])
    return int(run_hash(prefix_sums(total), np.array([0]), np.array([2])).view(np.int64)[0])


def _sketches(docs: DataFrame, shingle_words: int, bands: int, band_rows: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, keys = [], [], []
            seen = set()
            for _, texts in steps(texts_of(batch.column(2))):
                for shingles in shingle_sets(texts, shingle_words):
                    of = _class_of(shingles) if len(shingles) else None
                    sizes.append(len(shingles))
                    classes.append(of)
                    # A class is sketched once in a batch, however many documents it has.
                    keys.append(None if of is None or of in seen else band_keys(
                        signature(shingles, bands * band_rows), band_rows))
                    seen.add(of)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(classes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "tag", "n_shingles", "class", "bands"])

    docs = docs.select("doc_id", text_tag(), "text")
    return docs.mapInArrow(sketch, T.StructType([
        docs.schema["doc_id"], T.StructField("tag", T.IntegerType()),
        T.StructField("n_shingles", T.LongType()), T.StructField("class", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType()))]))


def _full_sets(docs: DataFrame, sketches: DataFrame, pairs: DataFrame, shingle_words: int
               ) -> DataFrame:
    """The shingles of each class in ``pairs``, from one of its documents."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct()
    chosen = (sketches.where("bands is not null")
              .join(wanted, F.col("class") == F.col("wanted"))
              .groupBy("class").agg(F.min(F.struct("doc_id", "tag")).alias("one"))
              .select("one.doc_id", "one.tag", "class"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = batch.column(3).flatten().field(0).to_pylist()
            sets = (shingles for _, texts in steps(texts_of(batch.column(2)))
                    for shingles in shingle_sets(texts, shingle_words))
            # Rows that repeat a document give its set once.
            found = {of: shingles.tobytes() for of, shingles in zip(classes, sets)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())],
                names=["class", "shingles"])

    return with_findings(docs, chosen, ["class"], everything=False).mapInArrow(
        read, "class bigint, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, least_similarity: float) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    percent = round(100 * least_similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one = np.frombuffer(one.as_buffer(), np.uint64)
                other = np.frombuffer(other.as_buffer(), np.uint64)
                both = np.concatenate([one, other])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    def of(name: str) -> DataFrame:
        return sets.select(F.col("class").alias(f"class_{name}"),
                           F.col("shingles").alias(f"shingles_{name}"))

    return (pairs.join(of("a"), F.col("a") == F.col("class_a"))
            .join(of("b"), F.col("b") == F.col("class_b"))
            .select("a", "b", "shingles_a", "shingles_b")
            .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    least_similarity: float = LEAST_SIMILARITY, bands: int = BANDS,
                    band_rows: int = BAND_ROWS) -> DataFrame:
    """One row per document with its group of documents linked by similar shingle sets.

    Words stand between ASCII white space and are lower-cased in A to Z. Two documents are linked
    when their sets' intersection is at least ``least_similarity`` of their union; groups are what
    links connect. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text
    or one without words has no shingles and no links. Rows without a doc_id can link others, and
    never name a group that has an id.

    Returns doc_id, tag (of the text), n_shingles, component_id (the group's least doc_id) and kept
    (true for one text of each group, which has that id).
    """
    sketches = stored(_sketches(docs, shingle_words, bands, band_rows), "sketches")
    members = sketches.select("class", F.explode("bands").alias("band"))
    shared = stored(members.groupBy("band").agg(F.min("class").alias("hub"),
                                                F.max("class").alias("last"))
                    .where("hub != last").select(F.col("band").alias("shared_band"), "hub"),
                    "shared-bands")
    together = stored(members.join(shared, F.col("band") == F.col("shared_band"))
                      .select("band", "class", "hub").distinct(), "buckets")
    pairs = stored(together.where("class != hub")
                   .select(F.col("hub").alias("a"), F.col("class").alias("b")).distinct(), "pairs")
    sets = stored(_full_sets(docs, sketches, pairs, shingle_words), "shingle-sets")
    links = stored(_confirmed(pairs, sets, least_similarity), "similar")
    groups = components(links)
    more = stored(_across(together, groups, sets, least_similarity), "across")
    if not more.isEmpty():
        groups = components(links.select("a", "b").unionByName(more))
    named = (sketches.join(groups, F.col("class") == F.col("node"), "left")
             .select("doc_id", "tag", "n_shingles",
                     F.coalesce("component", "class").alias("group")))
    # Nulls sort first, so a struct's first field puts the rows without an id last.
    least = (named.where("group is not null").groupBy(F.col("group").alias("of"))
             .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "tag")).alias("least")))
    alone = F.col("least").isNull()
    return named.join(least, F.col("group") == F.col("of"), "left").select(
        "doc_id", "tag", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        (alone | F.col("doc_id").eqNullSafe(F.col("least.doc_id"))
         & (F.col("tag") == F.col("least.tag"))).alias("kept"))


def _across(together: DataFrame, groups: DataFrame, sets: DataFrame, least_similarity: float
            ) -> DataFrame:
    """Links (a, b) between classes that met in a bucket but stand in different components.

    Buckets with the same first class are one neighbourhood. Its classes are dealt to blocks, and
    those outside the first one's component are looked up in every block. So each set is sent
    to a few tasks rather than once for every pair, and no task holds more than a block.
    """
    placed = (together.select("hub", "class").distinct()
              .join(groups, F.col("class") == F.col("node"), "left")
              .select("hub", "class", F.coalesce("component", "class").alias("component")))
    mixed = (placed.groupBy(F.col("hub").alias("of"))
             .agg(F.min("component").alias("least"), F.max("component").alias("most"),
                  F.min_by("component", F.struct(F.col("class") != F.col("hub"))).alias("hub_in"),
                  F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("blocks"))
             .where("least != most").drop("least", "most"))
    placed = stored(placed.join(mixed, F.col("hub") == F.col("of")).drop("of"), "neighbourhoods")
    own_block = F.array(F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = (placed.withColumn("asks", F.lit(False)).withColumn("in", own_block)
             .unionByName(placed.where("component != hub_in").withColumn("asks", F.lit(True))
                          .withColumn("in", every_block))
             .select("hub", F.explode("in").alias("block"), "asks", "component",
                     F.col("class").alias("of")))
    percent = round(100 * least_similarity)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members, index = None, [], None
        for batch in batches:
            found = []
            for hub, number, asks, component, of, shingles in zip(
                    *(column.to_pylist() for column in batch.columns)):
                if (hub, number) != block:
                    block, members, index = (hub, number), [], None
                shingles = np.frombuffer(shingles, np.uint64)
                if not asks:
                    members.append((of, component, shingles))
                elif members:
                    index = index or SetIndex(members)
                    found += [(min(of, other), max(of, other))
                              for other in index.similar(shingles, component, percent)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return (dealt.join(sets, F.col("of") == F.col("class"))
            .select("hub", "block", "asks", "component", "of", "shingles")
            .repartition("hub", "block").sortWithinPartitions("hub", "block", "asks")
            .mapInArrow(look, "a bigint, b bigint"))


class SetIndex:
    """Finds the sets of a block that are similar to another one, through their elements."""

    def __init__(self, members: list[tuple[int, int, np.ndarray]]) -> None:
        self._classes = np.array([m[0] for m in members])
        self._components = np.array([m[1] for m in members])
        self._sizes = np.array([len(m[2]) for m in members])
        elements = np.concatenate([m[2] for m in members])
        order = np.argsort(elements, kind="stable")
        self._holders = np.repeat(np.arange(len(members)), self._sizes)[order]
        self._elements = elements[order]

    def similar(self, elements: np.ndarray, component: int, percent: int) -> list[int]:
        """Classes of other components whose intersection is ``percent`` of the union or more."""
        start = np.searchsorted(self._elements, elements, "left")
        size = np.searchsorted(self._elements, elements, "right") - start
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        common = np.bincount(self._holders[at], minlength=len(self._sizes))
        union = self._sizes + len(elements) - common
        return self._classes[(100 * common >= percent * union)
                             & (self._components != component)].tolist()


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                        least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """The documents, with all their columns, of which each group of near duplicates keeps one.

    The row with the group's least doc_id stays. Of rows that repeat it, one stays.
    """
    found = stored(near_duplicates(docs, shingle_words, least_similarity), "near-duplicates")
    texts = found.groupBy("doc_id", "tag", "kept").agg(F.count("*").alias("rows"))
    return keeping(docs, texts.where("rows > 1 or not kept").select("doc_id", "tag", "kept"))
