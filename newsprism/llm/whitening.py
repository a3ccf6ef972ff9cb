"""Whitening of embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation.

Centred vectors are the rows of a matrix X. Each step multiplies X by a direction and the transpose
of X by the result, in one pass over the stored vectors, and orthogonalises both sides fully against
all earlier ones. What the steps leave is a small bidiagonal matrix, whose singular value
decomposition holds the components of X and their deviations.

A left vector has an entry for each row of X and is never stored: it is X times a short vector,
which is what the driver keeps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.llm.storage import stored

COMPONENTS = 4

# Entries are rounded down to multiples of one over this.
STEPS_PER_UNIT = 256

# Vectors that one row of the stored matrix holds.
BLOCK_ROWS = 4096

# A direction this much shorter than the longest one is rounding error.
_TINY = 1e-11
# Components have converged when X turns them into themselves up to this share of the largest one.
_CONVERGED = 1e-14

_BLOCKS = "n bigint, width int, entries binary, sums array<bigint>"


def usable(vector: Column) -> Column:
    """Whether the vector is there and has finite entries only."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c)
                               & (F.abs(c) < float("inf"))), F.lit(False))


def whole_steps(vector: Column, length: int) -> Column:
    """The entries in whole steps; missing ones at the end count as nought."""
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT).cast("long"))
    return F.concat(steps, F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size(vector)))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def _blocks(vectors: DataFrame, length: int) -> DataFrame:
    """The vectors as stored blocks of a matrix, in the smallest integers that hold them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, BLOCK_ROWS):
                block = _matrix(batch.column(0).slice(row, BLOCK_ROWS), length)
                top = max(-int(block.min()), int(block.max()))
                width = next(w for w in (2, 4, 8) if top < 1 << (8 * w - 1))
                yield pa.RecordBatch.from_pylist(
                    [{"n": len(block), "width": width, "sums": block.sum(axis=0).tolist(),
                      "entries": block.astype(f"<i{width}").tobytes()}],
                    schema=pa.schema([("n", pa.int64()), ("width", pa.int32()),
                                      ("entries", pa.binary()), ("sums", pa.list_(pa.int64()))]))

    return stored(vectors.mapInArrow(pack, _BLOCKS), "vectors")


def _summed(blocks: DataFrame, mean: np.ndarray, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of the numbers that ``of`` makes of a block's centred vectors.

    A task adds up its own blocks, and Spark the tasks, number by number.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for width, entries in zip(batch.column(0).to_pylist(), batch.column(1)):
                x = np.frombuffer(entries.as_buffer(), f"<i{width}").reshape(-1, len(mean)) - mean
                total = of(x) if total is None else total + of(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             names=["place", "value"])

    rows = (blocks.select("width", "entries").mapInArrow(work, "place bigint, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).collect())
    out = np.zeros(len(rows))
    for row in rows:
        out[row["place"]] = row["value"]
    return out


def _without(vector: np.ndarray, coefficients: Callable[[np.ndarray], np.ndarray],
             basis: np.ndarray) -> np.ndarray:
    """The vector less its part along ``basis``; a second turn removes what rounding left."""
    for _ in range(2):
        vector = vector - coefficients(vector) @ basis
    return vector


def singular_vectors(through: Callable[[np.ndarray], tuple[np.ndarray, float]], length: int,
                     wanted: int = COMPONENTS, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of a matrix X with ``length`` columns, and their right vectors.

    ``through(w)`` returns the transpose of X times X w, and the squared length of X w. There are
    ``length`` steps at most. They end earlier once the wanted vectors have converged from one start
    and, as a second start could still find one of equal size, from another with as many steps.
    """
    random = np.random.default_rng(seed)
    right = np.zeros((0, length))      # orthonormal directions v
    left = np.zeros((0, length))       # short vectors w; the left vectors u = X w are orthonormal
    back = np.zeros((0, length))       # the transpose of X times each u
    following, largest, first_end = None, 0.0, None
    while len(right) < length:
        v = following
        if v is None:
            v = _without(random.normal(size=length), lambda x: right @ x, right)
        right = np.vstack([right, v / np.linalg.norm(v)])
        w = _without(right[-1], lambda x: back @ x, left)
        product, squared = through(w)
        alpha = np.sqrt(squared)
        largest = max(largest, alpha)
        if alpha <= _TINY * largest or alpha == 0:   # X sends v into what is known already
            left, back = (np.vstack([m, np.zeros(length)]) for m in (left, back))
            following = None
            if not largest:
                break
            continue
        left, back = np.vstack([left, w / alpha]), np.vstack([back, product / alpha])
        rest = _without(back[-1], lambda x: right @ x, right)
        following = rest if np.linalg.norm(rest) > _TINY * largest else None
        u, values, v_t = np.linalg.svd(back @ right.T)
        top = slice(0, min(wanted, len(values)))
        misses = u.T[top] @ back - values[top, None] * (v_t[top] @ right)
        if len(values) >= wanted and np.abs(misses).max() <= _CONVERGED * values[0]:
            if first_end is None:
                first_end, following = len(right), None
            elif len(right) >= 2 * first_end:
                break
    # With each u by its row and each v by its column, this is the bidiagonal matrix.
    _, values, v_t = np.linalg.svd(back @ right.T)
    kept = values[:wanted] > _TINY * max(values[0], 1e-300)
    return values[:wanted][kept], (v_t[:wanted] @ right)[kept]


def whitened(embeddings: DataFrame, vector: str = "embedding", key: str = "vec_id",
             components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the vector's coordinate, scaled to a deviation of one.

    Mean and components come from the distinct vectors, their entries rounded down to multiples of
    1/256; repeated vectors don't weigh more, but each row gets its result. Rows whose vector is
    null, or has an entry that is null, infinite or no number, give none. Shorter vectors count as
    filled up with noughts.
    Vectors that differ in fewer than ``components`` directions have as many components as those;
    so an empty table, or one distinct vector, gives no rows. Columns other than the two are ignored.

    Returns ``key``, component (from 1, widest first), n (distinct vectors), deviation (n times the
    vector less the sum of all, squared; exact, a decimal), whitened, explained (the component's
    share of the variance) and identity_error (how far the result's covariance is from the identity).
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(key), F.col(vector).alias("_vector")).where(usable(F.col("_vector")))
    schema = T.StructType([T.StructField(key, rows.schema[key].dataType)])
    for name, kind in (("component", "integer"), ("n", "long"), ("deviation", "decimal(38,0)"),
                       ("whitened", "double"), ("explained", "double"), ("identity_error", "double")):
        schema = schema.add(name, kind)

    length = rows.agg(F.max(F.size("_vector"))).first()[0]
    if not length:
        return spark.createDataFrame([], schema)
    rows = rows.select(key, whole_steps(F.col("_vector"), length).alias("x"))
    blocks = _blocks(rows.select("x").distinct(), length)
    n = blocks.agg(F.sum("n")).first()[0]
    sums = np.zeros(length, np.int64)
    for r in blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s")).collect():
        sums[r["pos"]] = r["s"]
    mean = sums / n

    def through(w: np.ndarray) -> tuple[np.ndarray, float]:
        def both(x: np.ndarray) -> np.ndarray:
            u = x @ w
            return np.append(u @ x, u @ u)
        out = _summed(blocks, mean, both)
        return out[:-1], out[-1]

    values, vectors = singular_vectors(through, length, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    to_unit = (vectors * (np.sqrt(n) / values)[:, None]).T
    # The last pass over the distinct vectors checks the result and adds up the variance.
    sums_of_products = _summed(blocks, mean, lambda x: np.append(
        ((x @ to_unit).T @ (x @ to_unit)).ravel(), (x * x).sum()))
    error = np.abs(sums_of_products[:-1].reshape(len(values), -1) / n - np.eye(len(values))).max()
    explained = values ** 2 / sums_of_products[-1]
    return rows.mapInArrow(_projection(n, sums, to_unit, explained, float(error),
                                       [f.name for f in schema]), schema)


def _projection(n: int, sums: np.ndarray, to_unit: np.ndarray, explained: np.ndarray, error: float,
                names: list[str]):
    """Function that gives each vector of a batch its rows."""
    k = len(explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for row in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(row, BLOCK_ROWS)
                x = _matrix(batch.column(1), len(sums))
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    _squared_lengths(x, n, sums).take(pa.array(each)),
                    pa.array(((x - sums / n) @ to_unit).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error))], names=names)
    return project


def _squared_lengths(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Squared length of n x - sums for each row x, exact whatever its size."""
    bound = n * max(-int(x.min()), int(x.max())) + int(np.abs(sums).max())
    kind = np.int64 if len(sums) * bound ** 2 < 1 << 63 else object
    away = x.astype(kind) * n - sums.astype(kind)
    return pa.array((away * away).sum(axis=1).tolist(), pa.decimal128(38, 0))
