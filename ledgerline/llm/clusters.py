"""Clusters of vectors around centroids, with whole blocks of vectors decided at once.

Vectors are laid out along a Hilbert curve, so that neighbours in the table are
neighbours in space, and cut into blocks.  Each block keeps the smallest and
largest value of every place: its box.  In every round the boxes decide which
centroids can be the nearest for some vector of the block.  Often that is one,
and the block then joins it by its stored sum alone; otherwise its vectors are
compared with the few centroids left.  All arithmetic is on whole numbers, so
the result does not depend on how the work was divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table, stored
from ledgerline.llm.vectors import is_finite, matrix

CLUSTERS = 8
ROUNDS = 10
SIZE = 64
#: Steps of the whole-number grid in a length of 1, and the largest number that leaves room for squared distances.
GRID = 1024
LARGEST = 2.0**17
BLOCK = 256
#: Bits of each place that the curve sees.
CURVE_BITS = 2

_BLOCKS = "low array<int>, high array<int>, sum array<long>, ids array<long>, points binary"


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Position on the Hilbert curve of every row of ``cells`` (whole numbers below 2**bits), as equally long byte rows.

    Neighbouring positions are cells that touch.  From the coarsest bit on, each
    place's bit says how the finer bits of the curve inside that half are
    turned: mirrored in the first place, or swapped with it.  The bits left are
    a Gray code of the position.
    """
    x = cells.T.astype(np.int64).copy()
    for finer in ((1 << b) - 1 for b in range(bits - 1, 0, -1)):
        for place in x:
            upper = place & (finer + 1) != 0
            swap = np.where(upper, 0, (x[0] ^ place) & finer)
            x[0] ^= np.where(upper, finer, swap)
            place ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= turned
    planes = np.stack([x >> b & 1 for b in range(bits - 1, -1, -1)])
    return np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel(), kind))


def in_blocks(points: DataFrame) -> DataFrame:
    """``points`` (vec_id, point: whole numbers) as stored blocks along the curve.

    Places that vary most come first on the curve.  Equal vectors, however
    many, are spread over tasks by their row.
    """
    places = points.select(F.posexplode("point")).groupBy("pos").agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("width"))
    rows = sorted(places.collect(), key=lambda r: (-r.width, r.pos))
    order = np.array([r.pos for r in rows], np.int64)
    mean, width = np.array([r.mean for r in rows]), np.array([r.width or 1.0 for r in rows])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                steps = (matrix(batch.column("point"))[:, order] - mean) / width
                cells = np.clip(np.floor(steps * 2 ** (CURVE_BITS - 2)) + 2 ** (CURVE_BITS - 1), 0, 2**CURVE_BITS - 1)
                yield pa.RecordBatch.from_arrays([*batch.columns, _binary(hilbert_keys(cells))], ["vec_id", "point", "at"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, starts = matrix(batch.column("point"), np.int32), np.arange(0, batch.num_rows, BLOCK)
            ends = np.append(starts, batch.num_rows).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    _lists(np.minimum.reduceat(vectors, starts), pa.int32()),
                    _lists(np.maximum.reduceat(vectors, starts), pa.int32()),
                    _lists(np.add.reduceat(vectors, starts, dtype=np.int64), pa.int64()),
                    pa.ListArray.from_arrays(ends, batch.column("vec_id").cast(pa.int64())),
                    pa.array([vectors[i:j].tobytes() for i, j in zip(ends, ends[1:], strict=False)], pa.binary()),
                ],
                ["low", "high", "sum", "ids", "points"],
            )

    placed = points.mapInArrow(keyed, "vec_id long, point array<int>, at binary").withColumn("row", F.monotonically_increasing_id())
    laid = placed.repartitionByRange("at", "row").sortWithinPartitions("at", "row")
    return stored(laid.select("vec_id", "point").mapInArrow(cut, _BLOCKS), "blocks")


def candidates(low: np.ndarray, high: np.ndarray, middle: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be the nearest to a vector in the box.

    Another centroid is left out if every corner of the box, and so all that
    lies between, is nearer to the one nearest to ``middle``, or as near and
    that one has the smaller number.
    """
    best = int(((centroids - middle) ** 2).sum(1).argmin())
    toward = 2 * (centroids[best] - centroids)
    least = np.where(toward > 0, toward * low, toward * high).sum(1) + (centroids**2).sum(1) - (centroids[best] ** 2).sum()
    beaten = least >= (np.arange(len(centroids)) < best)
    beaten[best] = False
    return np.flatnonzero(~beaten)


def _nearest(points: np.ndarray, centroids: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every point, the smaller number of equally near ones, and its squared distance."""
    distance = np.stack([((points - centroids[c]) ** 2).sum(1) for c in among])
    nearest = distance.argmin(0)
    return among[nearest], distance[nearest, np.arange(len(points))]


def _read_blocks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Every block with its candidates: (ids, points, sum, candidates)."""
    for batch in batches:
        if batch.num_rows:
            low, high, sums = (matrix(batch.column(c), np.int64) for c in ("low", "high", "sum"))
            for i, (ids, points) in enumerate(zip(batch.column("ids"), batch.column("points"), strict=True)):
                among = candidates(low[i], high[i], sums[i] // len(ids), centroids)
                yield ids.values, np.frombuffer(points.as_buffer(), np.int32).reshape(len(ids), -1).astype(np.int64), sums[i], among


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: every centroid as the mean of the vectors nearest to it, rounded down; one without vectors stays."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for ids, points, whole, among in _read_blocks(batches, centroids):
            if len(among) == 1:
                sums[among[0]] += whole
                n[among[0]] += len(ids)
                continue
            cluster, _ = _nearest(points, centroids, among)
            for c in among:
                sums[c] += points[cluster == c].sum(0)
            n += np.bincount(cluster, minlength=len(n))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(n)), pa.int32()), pa.array(n), _lists(sums, pa.int64())], ["cluster", "n", "sum"])

    parts = blocks.mapInArrow(total, "cluster int, n long, sum array<long>").select("cluster", "n", F.posexplode("sum"))
    exact = F.sum(F.col("col").cast("decimal(38,0)"))
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "pos").agg(F.sum("n").alias("n"), exact.alias("sum")).where("n > 0").collect():
        moved[r.cluster, r.pos] = int(r["sum"]) // r.n
    return moved


def cluster_points(points: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Group whole-number vectors of one length around centroids.

    ``points`` has vec_id and point.  In each round every vector joins its
    nearest centroid, of equally near ones that with the smaller number, and
    the centroids move to the means of their vectors, rounded down.  Returns
    (vec_id, cluster, distance), the squared distance from the last centroids,
    and these.
    """
    blocks = in_blocks(points)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, _, among in _read_blocks(batches, centroids):
            cluster, distance = _nearest(vectors, centroids, among)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def first_centroids(points: DataFrame, k: int = CLUSTERS, seed: int = 3) -> np.ndarray:
    """``k`` vectors drawn by a hash of their id, fewer if there are fewer; those without an id come last."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.select(drawn.alias("drawn"), "point").orderBy(F.col("drawn").asc_nulls_last(), "point").limit(k).collect()
    return np.array([r.point for r in rows], np.int64)


def clustered_embeddings(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE) -> DataFrame:
    """Cluster all usable vectors and report each one's place and how tight the clusters are.

    Returns vec_id, cluster, distance (squared, on the grid), cluster_inertia
    and inertia (distances summed over the cluster and over all), and
    centroid_sha256, which tells whether two runs found the same centroid.
    Left out are vectors that have another length than ``size``, are NULL, or
    hold a NULL or non-finite number or one beyond 131072, whose distances no
    long could hold.  Repeated rows count and return as often as they occur; an
    empty table gives no rows.
    """
    usable = vectors.where((F.size("embedding") == size) & is_finite("embedding")).where(F.forall("embedding", lambda c: F.abs(c) < LARGEST))
    on_grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID).try_cast("int"))
    points = usable.select(F.col("vec_id").cast("long").alias("vec_id"), on_grid.alias("point"))
    start = first_centroids(points, k)
    if not len(start):
        nothing = "0L as distance, 0L as cluster_inertia, 0L as inertia, '' as centroid_sha256"
        return points.selectExpr("vec_id", "0 as cluster", *nothing.split(", ")).limit(0)
    found, centroids = cluster_points(points, start, rounds)
    found = stored(found, "clustered")
    inertia = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.try_sum("cluster_inertia")).first()[0]
    named = found.sparkSession.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, numbers string")
    about = inertia.join(named, "cluster").select("cluster", "cluster_inertia", F.sha2("numbers", 256).alias("centroid_sha256"))
    return found.join(about, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )


def clustered_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return clustered_embeddings(read_table(spark, folder, "embeddings"))
