"""Whitening and nearest neighbours against direct computation, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dumpworks.llm import nearest, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 0, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def random_vectors(n, size, seed=0):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, size))
    return (centres[random.integers(12, size=n)] + random.normal(size=(n, size)) / 2).astype(np.float32).astype(float)


@pytest.mark.parametrize("size,n", [(6, 400), (9, 5), (1, 50)])
def test_updated_spectrum_equals_scatter(size, n):
    vectors = random_vectors(n, size)
    vectors[: n // 2, -1] = vectors[: n // 2, 0]
    parts = [whitening.Spectrum.empty(size) for _ in range(3)]
    for part, rows in zip(parts, np.array_split(vectors, 3), strict=True):
        part.add(rows)
    whole = whitening.Spectrum.empty(size)
    for part in parts:
        whole.merge(part)
    away = vectors - vectors.mean(0)
    assert whole.n == n and np.allclose(whole.mean, vectors.mean(0))
    assert np.allclose(whole.axes * whole.values @ whole.axes.T, away.T @ away)
    assert np.allclose(whole.axes.T @ whole.axes, np.eye(size))


def test_whitened_vectors_equal_direct_computation(spark):
    vectors = random_vectors(500, 8)
    vectors[100:200] = vectors[0]  # repeated vectors weigh once
    got = whitening.whiten(table(spark, vectors), components=5).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = (a[..., ::-1][..., :5] for a in np.linalg.eigh(covariance))
    want = (x - fit.mean(0)) @ axes / np.sqrt(values)
    found = got["whitened"].to_numpy().reshape(-1, 5)
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-6)
    assert np.allclose(got["explained"][:5], values / np.trace(covariance))
    assert (got["n"] == len(fit)).all() and got["identity_error"].max() < 1e-9
    assert (got["deviation"][::5].to_numpy() == ((len(fit) * x - fit.sum(0)) ** 2).sum(1)).all()


ODD = [None, [], [None, 1], [float("nan"), 1], [float("inf"), 1], [1, 2, 3], [0, 0], [1, 2], [1, 2], [2, 4], [-1, 1]]


def test_odd_vectors(spark):
    rows = table(spark, ODD)
    found = whitening.whiten(rows).toPandas()
    assert sorted(found["vec_id"].unique()) == [6, 7, 8, 9, 10] and set(found["component"]) == {1, 2} and found["n"][0] == 4
    near = nearest.nearest_neighbours(rows, F.col("vec_id") >= 0, 2).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in near} == {
        (7, 1, 8), (7, 2, 9), (8, 1, 7), (8, 2, 9), (9, 1, 7), (9, 2, 8), (10, 1, 7), (10, 2, 8)}
    for empty in (rows.limit(0), rows.where("vec_id < 3")):
        assert whitening.whiten(empty).count() == nearest.nearest_neighbours(empty, F.lit(True)).count() == 0
    assert whitening.whiten(rows.where("vec_id in (7, 8)")).count() == 0  # nothing varies
    assert nearest.nearest_neighbours(rows.where("vec_id = 7"), F.lit(True)).count() == 0


def test_repeated_rows(spark):
    rows = table(spark, [[1, 2], [1, 3], [1, 4]])
    near = nearest.nearest_neighbours(rows.union(rows), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id) for r in near] == [(1, 1), (2, 2)]


def test_nearest_neighbours_against_brute_force(spark):
    vectors = random_vectors(3000, 12, 1)
    vectors[500:1500] = vectors[7]  # a third of all rows are equal
    got = nearest.nearest_neighbours(table(spark, vectors), F.col("vec_id") % 20 == 0, part_size=200).collect()
    ready = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 3000, 20):
        near = np.round(ready @ ready[query], 12)
        near[query] = -2
        want = np.lexsort((np.arange(3000), -near))[:5]
        found = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert [rank for rank, _, _ in found] == [1, 2, 3, 4, 5]
        assert np.allclose([score for _, _, score in found], near[[i for _, i, _ in found]])
        hits += len({i for _, i, _ in found} & set(want.tolist()))
        if 500 <= query < 1500:
            assert [i for _, i, _ in found] == want.tolist()
    assert hits >= 0.9 * 5 * 150


def test_queries_visit_few_parts_of_clustered_vectors(spark):
    rows = table(spark, random_vectors(4000, 12, 2))
    router = nearest.fit_router(nearest.usable_vectors(rows, 5, "embedding", "vec_id"), 5, part_size=400)
    assert router.parts == 8 and router.probes < 6
