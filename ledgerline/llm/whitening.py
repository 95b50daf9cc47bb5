"""Whitening of vectors: uncorrelated components of equal variance.

The tasks add up the scatter of the centred vectors, a matrix as large as one
vector is long, squared.  A pivoted Cholesky factorisation turns it into a
triangular factor, which shows at once how many directions vary at all.
One-sided Jacobi rotations then make the columns of that factor orthogonal to
each other: their squared norms are the eigenvalues, and the columns divided by
their norms are the components.  Working on the factor, not on the covariance,
keeps small eigenvalues as exact as large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table, stored
from ledgerline.llm.vectors import common_size, is_finite, matrix

COMPONENTS = 32
#: Vectors are placed on a grid of whole numbers, so that sums over any number of them are exact.
GRID, ORIGIN = 64, 1_000_000

_EPS = np.finfo(np.float64).eps


class Moments(NamedTuple):
    """Number, sums and covariance of vectors."""

    n: int
    sums: list
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


class Whitening(NamedTuple):
    """Components (columns) by falling variance, and the share of all variance that each explains."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def column_sums(vectors: DataFrame, column: str = "embedding") -> tuple[int, list]:
    """Number of vectors and the sum of each of their places; whole numbers are added exactly."""
    places = vectors.select(F.posexplode(column)).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("sum"))
    rows = sorted(places.collect())
    return (rows[0].n if rows else 0), [r["sum"] for r in rows]


def moments(vectors: DataFrame, column: str = "embedding") -> Moments:
    """Moments of vectors of one length without NULLs; the vectors are centred before they are multiplied."""
    n, sums = column_sums(vectors, column)
    size = len(sums)
    mean = np.array([s / n for s in sums])

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = matrix(batch.column(0)) - mean
                total += centred.T @ centred
        ends = np.arange(size + 1, dtype=np.int32) * size
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.ListArray.from_arrays(ends, total.ravel())], ["i", "row"])

    if not size:
        return Moments(0, [], np.zeros((0, 0)))
    parts = vectors.select(column).mapInArrow(scatter, "i int, row array<double>").select("i", F.posexplode("row"))
    entries = parts.groupBy("i", "pos").agg(F.sum("col").alias("sum")).toArrow()
    covariance = np.zeros((size, size))
    covariance[entries["i"].to_numpy(), entries["pos"].to_numpy()] = entries["sum"].to_numpy() / n
    return Moments(n, sums, covariance)


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``factor`` with a = factor @ factor.T and as many columns as ``a`` has rank.

    Each step takes the row with the largest remainder.  With its rows in the
    order in which they were taken, the factor is triangular.
    """
    size = len(a)
    factor, left, open_ = np.zeros((size, size)), np.diag(a).copy(), np.ones(size, bool)
    least = size * _EPS * left.max(initial=0.0)
    for k in range(size):
        pivot = int(np.argmax(np.where(open_, left, -np.inf)))
        if left[pivot] <= least:
            return factor[:, :k]
        open_[pivot] = False
        column = (a[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[open_, k] = column[open_]
        factor[pivot, k] = np.sqrt(left[pivot])
        left -= factor[:, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor's columns, rotated in pairs until each two are orthogonal.

    In every step all columns are in one pair each, and after as many steps as
    there are columns every two have met.
    """
    rank = factor.shape[1]
    a = np.concatenate([factor, np.zeros((len(factor), rank % 2))], 1)
    half, order, worst = a.shape[1] // 2, np.arange(a.shape[1]), 1.0
    while worst > max(len(a), 64) * _EPS:
        worst = 0.0
        for _ in range(a.shape[1] - 1):
            i, j = order[:half], order[half:][::-1]
            x, y = a[:, i], a[:, j]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            slant = np.abs(xy) / np.sqrt(np.where(xx * yy > 0, xx * yy, 1))
            worst = max(worst, slant.max(initial=0.0))
            apart = (yy - xx) / np.where(xy == 0, 1, 2 * xy)
            tangent = np.where(xy == 0, 0, np.where(apart < 0, -1, 1) / (np.abs(apart) + np.hypot(1, apart)))
            cosine = 1 / np.hypot(1, tangent)
            a[:, i], a[:, j] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    norms = (a**2).sum(0)
    return a[:, np.argsort(-norms, kind="stable")[:rank]]


def learn_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening:
    """Components of vectors of one length without NULLs.

    There are as many components as directions in which the vectors vary: none
    for an empty table or equal vectors.  The largest entry of each is positive.
    """
    m = moments(vectors, column)
    rotated = orthogonal_columns(pivoted_cholesky(m.covariance))
    variances = (rotated**2).sum(0)
    components = rotated / np.sqrt(variances)
    if components.size:
        components *= np.sign(components[np.abs(components).argmax(0), np.arange(components.shape[1])])
    return Whitening(m, components, variances, variances / (np.trace(m.covariance) or 1.0))


def whiten(vectors: DataFrame, model: Whitening, most: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``: each vector in the first ``most`` components, scaled to variance 1.

    Every row and column stays; an existing column ``whitened`` is replaced.
    """
    mean = model.moments.mean
    turn = model.components[:, :most] / np.sqrt(model.variances[:most])

    @F.arrow_udf("array<double>")
    def projected(batch: pa.Array) -> pa.Array:
        found = (matrix(batch) - mean) @ turn if len(batch) and len(mean) else np.zeros((len(batch), turn.shape[1]))
        return pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * turn.shape[1], found.ravel())

    return vectors.withColumn("whitened", projected(column))


def on_grid(vectors: DataFrame) -> DataFrame:
    """Usable vectors (vec_id, embedding) on the grid of whole numbers.

    Left out are vectors that are NULL or hold a NULL or non-finite number, or
    one beyond 2^40, and those whose length is not the one that most have.
    """
    usable = vectors.where(is_finite("embedding")).where(F.forall("embedding", lambda c: F.abs(c) < 2.0**40))
    size = common_size(usable)
    place = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * GRID), F.lit(ORIGIN)))
    return usable.where(F.size("embedding") == size).select("vec_id", place.alias("embedding"))


def whitened_embeddings(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whiten all usable vectors and report each component of each vector.

    Returns vec_id, component (from 1), n (vectors), deviation (the exact
    squared distance of n times the grid vector from the sum of all; NULL where
    a long cannot hold it), whitened, explained (share of all variance) and
    identity_error: the largest entry of the covariance of the whitened
    vectors less the identity, measured on the result.  Repeated rows count
    and return as often as they occur.  Equal vectors have no component and
    return no rows.
    """
    grid = stored(on_grid(vectors), "grid")
    model = learn_whitening(grid)
    shown = min(most, len(model.variances))
    n, sums = model.moments.n, F.array(*[F.lit(int(s)) for s in model.moments.sums])
    apart = F.zip_with("embedding", sums, lambda x, s: (x * n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    result = whiten(grid, model, most).select("vec_id", deviation.try_cast("long").alias("deviation"), "whitened")
    result = stored(result, "whitened")
    error = np.abs(moments(result, "whitened").covariance - np.eye(shown)).max(initial=0.0) if shown else 0.0
    explained = F.array(*[F.lit(float(e)) for e in model.explained[:shown]]).cast("array<double>")
    return result.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id",
        (F.col("_at") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "_at").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of all embeddings."""
    return whitened_embeddings(read_table(spark, folder, "embeddings"))
