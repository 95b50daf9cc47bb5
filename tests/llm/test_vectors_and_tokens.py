"""Whitening, clusters and token counts against brute force, on small made-up rows."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import clusters, token_counts, whitening

VECTORS = "vec_id long, embedding array<float>, n int, whitened string, point string"
#: Rows that no vector operator can use.
UNUSABLE = [(900, None), (901, []), (902, [1.0, None] * 32), (903, [float("nan")] * 64), (904, [float("inf")] + [0.0] * 63), (905, [1.0] * 3)]


def vector_table(spark, rows):
    """Vectors with extra columns whose names clash with those that the operators make."""
    return spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v], 1, "x", "y") for i, v in rows], VECTORS)


@pytest.fixture(scope="module")
def vectors():
    """Three tight groups, with repeated rows and a row without an id."""
    draw = np.random.default_rng(4)
    points = np.repeat(draw.standard_normal((3, 64)) * 3, 40, axis=0) + 0.1 * draw.standard_normal((120, 64))
    points = points.astype(np.float32).astype(float)
    rows = list(enumerate(points))
    return [*rows, rows[5], rows[5], (None, points[7])]


def test_whitening_matches_a_direct_solution(spark, vectors):
    got = whitening.whitened_embeddings(vector_table(spark, [*vectors, *UNUSABLE]), 10).toPandas()
    x = np.floor(np.stack([v for _, v in vectors]) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :10] / np.sqrt(values[::-1][:10])
    assert len(got) == 10 * n and got.identity_error.max() < 1e-9
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:10] / values.sum(), rtol=1e-9)
    for vec_id, rows in got.groupby("vec_id"):
        which = [i for i, (other, _) in enumerate(vectors) if other == vec_id]
        assert len(rows) == 10 * len(which)
        assert set(rows.deviation) == {int(((n * x[which[0]] - sums) ** 2).sum())}
        for component, value in zip(rows.component, rows.whitened, strict=True):
            assert abs(abs(value) - abs(expected[which[0], component - 1])) < 1e-7


def test_whitening_without_variance(spark):
    assert whitening.whitened_embeddings(vector_table(spark, [])).count() == 0
    assert whitening.whitened_embeddings(vector_table(spark, UNUSABLE[:5])).count() == 0
    assert whitening.whitened_embeddings(vector_table(spark, [(i, [1.5] * 4) for i in range(3)])).count() == 0
    on_a_line = whitening.whitened_embeddings(vector_table(spark, [(i, [i, 2 * i, 0]) for i in range(4)])).toPandas()
    assert set(on_a_line.component) == {1} and np.allclose(on_a_line.explained, 1)


def test_factor_and_rotations():
    a = np.random.default_rng(1).standard_normal((9, 5))
    factor = whitening.pivoted_cholesky(a @ a.T)
    assert factor.shape == (9, 5) and np.allclose(factor @ factor.T, a @ a.T)
    rotated = whitening.orthogonal_columns(factor)
    assert np.allclose(rotated.T @ rotated, np.diag(np.linalg.svd(a)[1] ** 2))


def test_clusters_match_plain_rounds(spark, vectors):
    got = clusters.clustered_embeddings(vector_table(spark, [*vectors, *UNUSABLE]), k=4).collect()
    points = np.floor(np.stack([v for _, v in vectors]) * 1024).astype(np.int64)
    drawn = [(vec_id is None, hashlib.sha256(f"3:{vec_id}".encode()).hexdigest(), p.tolist()) for (vec_id, _), p in zip(vectors, points, strict=True)]
    centroids = np.array([p for _, _, p in sorted(drawn)[:4]])
    for left in range(10, -1, -1):
        distance = ((points[:, None] - centroids) ** 2).sum(2)
        nearest = distance.argmin(1)
        if left:
            centroids = np.array([points[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else centroids[c] for c in range(4)])
    expected = sorted((-1 if i is None else i, c, d) for (i, _), c, d in zip(vectors, nearest, distance.min(1), strict=True))
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance) for r in got) == expected
    for r in got:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert (r.cluster_inertia, r.inertia) == (sum(d for _, c, d in expected if c == r.cluster), sum(d for *_, d in expected))


def test_clusters_of_few_or_no_vectors(spark):
    assert clusters.clustered_embeddings(vector_table(spark, UNUSABLE)).count() == 0
    same = clusters.clustered_embeddings(vector_table(spark, [(i, [0.5] * 64) for i in range(3)])).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in same] == [(0, 0, 0)] * 3


@pytest.mark.parametrize(("places", "bits"), [(2, 3), (3, 2), (4, 2)])
def test_curve_visits_neighbours(places, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=places)))
    keys = [bytes(k) for k in clusters.hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    draw = np.random.default_rng(2)
    centroids = draw.integers(-50, 50, (6, 3))
    alone = 0
    for _ in range(300):
        points = draw.integers(-60, 60, 3) + draw.integers(0, 9, (20, 3))
        nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        left = clusters.candidates(points.min(0), points.max(0), points.mean(0), centroids)
        assert set(nearest) <= set(left)
        alone += len(left) == 1
    assert alone > 100


# made up to hit every border rule: white space, marks, digits, accents, Chinese, special strings
BITS = ["a", "Bc", "é", "é", " ", "\n", " ", "\x1c", "'s", "'", "12", "٣", "|", "<|endoftext|>", "<|", "|>", ".", ",", "。", "中文", "ΑΣ", "≠", "하", "😀"]


def test_pieces_have_the_tokens_of_the_text():
    draw = random.Random(0)
    texts = ["".join(draw.choices(BITS, k=draw.randint(0, 30))) for _ in range(5000)]
    assert token_counts.borders_are_safe(token_counts.tokenizer_definition(), texts)


def test_tokens_of_odd_rows(spark):
    texts = [None, "", "   ", "one two", "one two", "x" * 70_000, "word " * 400_000]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    definition = token_counts.tokenizer_definition()
    got = {r.doc_id: r for r in token_counts.count_tokens(df, definition).collect()}
    whole = token_counts._encoder(definition)([t or "" for t in texts])
    assert [got[i].n_tokens for i in range(len(texts))] == whole and got[0].pieces == "kept"
    assert token_counts.count_tokens(df.limit(0), definition).count() == 0


def test_a_part_may_begin_inside_a_column():
    texts = pa.array(["a b", None, "c", "d e f"]).slice(1)
    assert token_counts.token_lengths(texts, lambda pieces: [1] * len(pieces)).tolist() == [0, 1, 3]
