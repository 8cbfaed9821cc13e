"""Nearest points and similar tracks against comparison of all pairs, on made-up points."""

import math
import random

import numpy as np
import pytest
from dumpworks.operators.neighbours import nearest_neighbours


def brute_force(points, k=5):
    ids = sorted(points)
    vectors = np.array([points[i] for i in ids])
    want = {}
    for i, own in zip(ids, vectors, strict=True):
        away = np.round(np.sqrt(((vectors - own) ** 2).sum(1)), 6)
        others = [j for j in np.argsort(away, kind="stable") if ids[j] != i][:k]
        want |= {(i, n + 1): (ids[j], pytest.approx(away[j], abs=2e-6)) for n, j in enumerate(others)}
    return want


def result(found):
    return {(r[0], r[1]): (r[2], r[3]) for r in found.collect()}


@pytest.mark.parametrize("part_points", [2000, 20])
def test_all_neighbours_are_found(spark, part_points):
    rnd = random.Random(3)
    points = {f"p{i}": [rnd.gauss(i % 4 * 3, 1) for _ in range(3)] for i in range(300)}
    points |= {f"grid{i}": [float(i % 3), float(i // 3 % 3), 0.0] for i in range(60)}  # ties and repeated points
    points |= {f"same{i}": [1.0, 1.0, -0.0] for i in range(150)}
    df = spark.createDataFrame(list(points.items()), "id string, vector array<double>")
    assert result(nearest_neighbours(df, part_points=part_points)) == brute_force(points)


def test_few_points(spark):
    schema = "id string, vector array<double>"
    assert nearest_neighbours(spark.createDataFrame([], schema)).count() == 0
    assert nearest_neighbours(spark.createDataFrame([("a", [1.0])], schema)).count() == 0
    two = nearest_neighbours(spark.createDataFrame([("a", [1.0]), ("b", [3.0])], schema))
    assert result(two) == {("a", 1): ("b", 2.0), ("b", 1): ("a", 2.0)}
