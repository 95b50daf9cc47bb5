"""Vectors of one label that point in nearly the same direction.

Every vector is turned by random rotations and reduced to the signs of its
coordinates, a few bytes, together with one factor: how well the signs match
the turned vector.  Signs and factor give an unbiased estimate of the inner
product with any other vector, and a bound on its error.  Only pairs whose
upper bound reaches the threshold are computed exactly, in double precision.

Pairs are looked for where vectors agree on a band of sign bits.  Vectors
with a cosine of 0.93 differ in 12 % of their signs, so they agree on at least
one of the bands with a probability above 99 %; nearer ones are practically
never missed.  Equal vectors are compared once, as one vector that counts for
all of them.  A band value shared by very many vectors is split into blocks,
and every two blocks meet in one group, so no group grows with the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table, stored
from ledgerline.operators.graph import linked_components

NEAR = 0.93
BANDS = 24
BAND_BITS = 12
#: Standard deviations of the estimate that the bound allows for.
ERROR = 5.0
#: Vectors of one band value that are compared in one group, and about the rows of a group of small ones.
BLOCK = 1024
GROUP = 8192

_CODED = "vec_id long, label string, size int, copies long, band int, key long, vector array<double>"
_FOUND = "vec_id long, n_links long, lowest long"


def rotations(size: int, n: int, seed: int = 11) -> np.ndarray:
    """``n`` random rotations of vectors of ``size`` numbers, (n, size, size)."""
    draw = np.random.default_rng([seed, size])
    out = []
    for _ in range(n):
        q, r = np.linalg.qr(draw.standard_normal((size, size)))
        out.append(q * np.sign(np.diag(r)))
    return np.array(out)


def sign_codes(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs (True: not negative) of the turned vectors, and their correction factors."""
    turned = unit @ turn.T
    return turned >= 0, np.abs(turned).sum(1) / np.sqrt(unit.shape[1])


def band_keys(unit: np.ndarray, bands: int = BANDS, bits: int = BAND_BITS) -> np.ndarray:
    """The sign bits of every vector in bands, (vector, band), from as many rotations as they need."""
    size = unit.shape[1]
    turns = rotations(size, 1 + -(-bands * bits // size))[1:]
    signs = np.concatenate([sign_codes(unit, turn)[0] for turn in turns], 1)[:, : bands * bits]
    return signs.reshape(len(unit), bands, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _coded(batches):
    for batch in batches:
        for size, part in batch.groupby("size"):
            vectors = np.stack([np.asarray(v, np.float64) for v in part["vector"]])
            top = np.abs(vectors).max(1, keepdims=True)
            unit = vectors / top
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            keys = band_keys(unit)
            for band in range(keys.shape[1]):
                same = part[["vec_id", "label", "size", "copies"]]
                yield same.assign(band=band, key=keys[:, band], vector=list(unit))


def _first_shared(a: np.ndarray, b: np.ndarray, band: np.ndarray) -> np.ndarray:
    """Whether ``band`` is the first on which the keys of each pair agree."""
    return (a == b).argmax(1) == band


def _near_pairs(unit: np.ndarray, left: np.ndarray, right: np.ndarray, at_least: float) -> np.ndarray:
    """Which pairs of rows (left, right) are near: estimate first, exact where the bound leaves it open."""
    turn = rotations(unit.shape[1], 1)[0]
    signs, factors = sign_codes(unit, turn)
    turned = (unit @ turn.T).astype(np.float32)
    coded = (np.where(signs, 1, -1) / np.sqrt(unit.shape[1])).astype(np.float32)
    estimate = np.einsum("ij,ij->i", turned[left], coded[right]) / factors[right]
    error = np.sqrt(np.maximum(1 - factors**2, 0)) / factors / np.sqrt(max(unit.shape[1] - 1, 1))
    maybe = np.flatnonzero(estimate + ERROR * error[right] + 1e-6 >= at_least)
    near = np.zeros(len(left), bool)
    near[maybe] = np.einsum("ij,ij->i", unit[left[maybe]], unit[right[maybe]]) >= at_least
    return near


def _spread(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches by the links (left, right) and those that ``root`` stands for.

    Rows of one band value are in the order of their ids, so the smallest row has the smallest id.
    """
    moved = np.flatnonzero(root != np.arange(len(root)))
    left, right = np.append(left, moved), np.append(right, root[moved])
    root = root.copy()
    while (root[left] != root[right]).any():
        least = np.minimum(root[left], root[right])
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        root = root[root]
    return root


def _compare(at_least: float):
    def group(pdf: pd.DataFrame) -> pd.DataFrame:
        """Links between vectors of one band value: within a block, or between two blocks."""
        pdf = pdf.sort_values(["label", "size", "band", "key", "low", "high", "vec_id"], kind="stable").reset_index(drop=True)
        ids, block, copies = (pdf[c].to_numpy() for c in ("vec_id", "block", "copies"))
        low, high = pdf["low"].to_numpy(), pdf["high"].to_numpy()
        same = pdf.groupby(["label", "size", "band", "key", "low", "high"], sort=False).ngroup().to_numpy()
        ends = np.searchsorted(same, same, "right")
        n, root = np.zeros(len(pdf), np.int64), np.arange(len(pdf))
        for size, rows in pdf.groupby("size").indices.items():
            unit = np.zeros((len(pdf), size))
            unit[rows] = np.stack(pdf["vector"].to_numpy()[rows])
            keys = np.zeros((len(pdf), BANDS), np.int64)
            keys[rows] = band_keys(unit[rows])
            later = ends[rows] - rows - 1
            for part in np.array_split(np.arange(len(rows)), 1 + int(later.sum()) // 200_000):
                left = np.repeat(rows[part], later[part])
                right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(later[part]) - later[part], later[part])
                own = (low[left] == high[left]) | (block[left] != block[right])
                left, right = left[own], right[own]
                near = _near_pairs(unit, left, right, at_least)
                left, right = left[near], right[near]
                once = _first_shared(keys[left], keys[right], pdf["band"].to_numpy()[left])
                left, right = left[once], right[once]
                np.add.at(n, left, copies[right])
                np.add.at(n, right, copies[left])
                root = _spread(root, left, right)
        return pd.DataFrame({"vec_id": ids, "n_links": n, "lowest": ids[root]})[n > 0]

    return group


def near_vectors(vectors: DataFrame, at_least: float = NEAR) -> DataFrame:
    """Links between near vectors of one label: (vec_id, n_links, component_id, kept).

    ``vectors`` has vec_id, embedding and label; other columns are ignored.
    Two vectors are linked if their labels and lengths are equal and their
    cosine is ``at_least`` or more.  ``n_links`` counts a vector's links and
    ``component_id`` is the smallest vec_id that links reach from it.  Vectors
    that are NULL, empty or zero, hold a NULL or non-finite number, or have no
    label link with nothing.  An id is expected on one row; of repeated ids
    the row with the smallest label and vector counts.
    """
    one = vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))).alias("_v")
    )
    one = stored(one.select("vec_id", "_v.*"), "vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = one.where("label is not null and size(vector) > 0").where(finite & F.exists("vector", lambda x: x != 0))
    # Equal vectors are told by 128 bits of hashes.
    equal = [F.xxhash64(F.lit(seed), "label", "vector").alias(f"equal_{seed}") for seed in (1, 2)]
    members = stored(usable.select("vec_id", *equal), "members")
    shared = members.groupBy("equal_1", "equal_2").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    shared = stored(shared, "distinct")
    distinct = one.join(shared.select(F.col("first").alias("vec_id"), "copies"), "vec_id")
    coded = distinct.withColumn("size", F.size("vector")).mapInPandas(_coded, _CODED)
    coded = stored(coded, "codes")

    bucket = ["label", "size", "band", "key"]
    crowded = coded.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    groups = F.lit(max(1, -(-coded.count() // GROUP)))
    dealt = coded.join(crowded, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    alone = F.when(F.col("blocks") > 1, F.xxhash64(*bucket, "low", "high")).otherwise(F.pmod(F.xxhash64(*bucket), groups))
    found = dealt.withColumn("group", alone).groupBy("group").applyInPandas(_compare(at_least), _FOUND)
    found = stored(found, "links")

    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("n_links"))
    components = linked_components(found, "vec_id", "lowest").withColumnRenamed("node", "first")
    linked = shared.join(counts, "first", "left").join(components, "first", "left").select(
        "equal_1", "equal_2", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component")
    ).where("n_links > 0")
    return (
        one.select("vec_id")
        .join(members.join(linked, ["equal_1", "equal_2"]).drop("equal_1", "equal_2"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links among all embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
