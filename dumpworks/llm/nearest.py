"""Find the nearest neighbours of some vectors among all, by cosine.

A sample of the vectors forms a graph in which each is linked to its nearest ones. The graph is cut into
parts of equal size with few links between them, and a small neural network learns which part a vector
belongs to. It assigns every vector to one part and sends a query to its most probable parts, where the
query is compared with all vectors. How many parts that takes is measured: for some vectors the true
neighbours are sought among all rows, and queries visit as many parts as reach the wanted share of them.

Vectors and queries of a part are dealt into blocks of bounded size, so that a crowded part is searched by
many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpworks.llm.vectors import finite_vectors, lists, matrix
from dumpworks.plans.workspace import stored

SAMPLE = 8192
"""Vectors, about, that the graph and the network are fitted on."""

PART_SIZE, MOST_PARTS = 1024, 128
"""Vectors wanted in a part; beyond that many parts they grow instead."""

LINKS = 10
TRIALS = 512
"""Vectors, about, whose true neighbours decide how many parts a query visits."""

RECALL = 0.94
"""Share of the true neighbours that the visited parts must hold."""

BLOCK, QUERY_BLOCK, TILE = 16_384, 32_768, 512
"""Vectors and queries that meet in one task, about, and queries compared at a time."""

NOISE = 1e-12
"""Cosines closer than this may be equal; they are computed again one by one."""


def unit(vectors: np.ndarray) -> np.ndarray:
    """Each row at length 1, safe for rows of any magnitude."""
    _, power = np.frexp(np.abs(vectors).max(1, initial=0))
    vectors = np.ldexp(vectors, -power[:, None])
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal rows give equal results wherever they stand."""
    a, b = (np.ldexp(v, -np.frexp(np.abs(v).max(1, initial=0))[1][:, None]) for v in (a, b))
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def nearest_pairs(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and cosine of the ``k`` greatest cosines of each query, with all that equal the last one."""
    found: list[tuple[np.ndarray, ...]] = []
    ready = unit(vectors).T
    for first in range(0, len(queries), TILE):
        near = unit(queries[first:first + TILE]) @ ready
        least = np.partition(near, -k, 1)[:, -k] if near.shape[1] > k else np.full(len(near), -2.0)
        query, vector = np.nonzero(near >= least[:, None] - NOISE)
        found.append((query + first, vector, cosines(queries[query + first], vectors[vector])))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def neighbour_graph(vectors: np.ndarray, links: int = LINKS) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of every link between a vector and its nearest ones, in either direction."""
    ready, ends = unit(vectors).astype(np.float32), []
    for first in range(0, len(ready), TILE):
        near = ready[first:first + TILE] @ ready.T
        near[np.arange(len(near)), np.arange(first, first + len(near))] = -2
        ends.append(np.argpartition(near, -links, 1)[:, -links:])
    a, b = np.repeat(np.arange(len(ready)), links), np.concatenate(ends).ravel()
    return np.concatenate((a, b)), np.concatenate((b, a))


def halve(size: int, a: np.ndarray, b: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Split a graph's nodes into two sides of equal size with few links between them; True is the second side.

    Values spread along the links until neighbours are alike, the median splits them, and then nodes with most
    links to the other side change places as long as that saves links.
    """
    degree = np.maximum(np.bincount(a, minlength=size), 1)
    value = random.normal(size=size)
    for _ in range(60):
        value = value + np.bincount(a, value[b], size) / degree
        value -= np.average(value, weights=degree)
        value /= np.abs(value).max() or 1
    side = np.zeros(size, bool)
    side[np.argsort(value, kind="stable")[size // 2:]] = True
    best, cut = side.copy(), np.count_nonzero(side[a] != side[b])
    for _ in range(40):
        gain = np.bincount(a, np.where(side[a] != side[b], 1.0, -1.0), size) + random.random(size) / 2
        left, right = (np.flatnonzero(side == s) for s in (False, True))
        left, right = (nodes[np.argsort(-gain[nodes], kind="stable")] for nodes in (left, right))
        pairs = min(len(left), len(right))
        change = np.count_nonzero(gain[left[:pairs]] + gain[right[:pairs]] > 1)
        if not change:
            break
        change = -(-change // 3)  # neighbours that move together would undo each other's gain
        side[left[:change]], side[right[:change]] = True, False
        now = np.count_nonzero(side[a] != side[b])
        if now < cut:
            best, cut = side.copy(), now
    return best


def partition_graph(size: int, a: np.ndarray, b: np.ndarray, parts: int) -> np.ndarray:
    """Part of each node; ``parts`` is a power of two, and the parts are equal in size within one node."""
    random, label = np.random.default_rng(0), np.zeros(size, np.int64)
    for _ in range(parts.bit_length() - 1):
        split = np.zeros(size, np.int64)
        for part in range(label.max() + 1):
            nodes = np.flatnonzero(label == part)
            place = np.full(size, -1)
            place[nodes] = np.arange(len(nodes))
            inside = (place[a] >= 0) & (place[b] >= 0)
            split[nodes] = halve(len(nodes), place[a[inside]], place[b[inside]], random)
        label = 2 * label + split
    return label


@dataclass
class Router:
    """A network with one hidden layer that gives the parts of a vector in order of probability."""

    weights: list[np.ndarray]
    probes: int = 1

    @property
    def parts(self) -> int:
        return self.weights[3].shape[0]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.maximum(unit(vectors) @ w + b, 0) @ v + c

    def order(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-self.scores(vectors), 1, kind="stable")

    @classmethod
    def fit(cls, vectors: np.ndarray, labels: np.ndarray, parts: int, hidden: int = 128, epochs: int = 30) -> Router:
        random, x = np.random.default_rng(0), unit(vectors)
        size = x.shape[1]
        weights = [random.normal(size=(size, hidden)) * np.sqrt(2), np.zeros(hidden),
                   random.normal(size=(hidden, parts)) / np.sqrt(hidden), np.zeros(parts)]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for epoch in range(epochs):
            order = random.permutation(len(x))
            for rows in np.array_split(order, -(-len(order) // 128)):
                inner = x[rows] @ weights[0] + weights[1]
                active = np.maximum(inner, 0)
                error = active @ weights[2] + weights[3]
                error = np.exp(error - error.max(1, keepdims=True))
                error /= error.sum(1, keepdims=True)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = error @ weights[2].T * (inner > 0)
                step += 1
                for i, slope in enumerate((x[rows].T @ back, back.sum(0), active.T @ error, error.sum(0))):
                    slope = slope + 1e-4 * weights[i]
                    mean[i] += (slope - mean[i]) / 10
                    square[i] += (slope * slope - square[i]) / 1000
                    weights[i] -= (0.01 * (1 - epoch / epochs) * mean[i] / (1 - 0.9**step)
                                   / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8))
        return cls(weights)


def _thinned(share: float, salt: int) -> Column:
    """Keep this share of the rows, chosen by a hash of the vector."""
    return F.pmod(F.xxhash64("vector", F.lit(salt)), F.lit(1 << 32)) < F.lit(int(min(share, 1.0) * (1 << 32)))


def usable_vectors(rows: DataFrame, k: int, column: str, key: str) -> DataFrame:
    """``vec_id, vector, copy`` of all vectors other than zero that can be a neighbour.

    Of equal vectors only those with the ``k + 1`` smallest ids can, as ties go to the smaller id. ``copy``
    numbers them from 1.
    """
    sound = finite_vectors(rows, column, key).where(F.exists("vector", lambda c: c != 0))
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    return sound.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1)


def part_ranks(vectors: DataFrame, router: Router, trials: np.ndarray, k: int) -> np.ndarray:
    """For the true ``k`` nearest of each trial vector, the place of their part in the trial's order of parts."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(0))
                trial, found, score = nearest_pairs(trials, x, k + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trial), pa.array(router.scores(x).argmax(1)[found]), pa.array(score)],
                    names=["trial", "part", "score"])

    near = vectors.select("vector").mapInArrow(compare, "trial long, part long, score double")
    place = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score")))
    near = near.withColumn("place", place).where(F.col("place") <= k + 1).where("place > 1").toArrow()  # 1 is itself
    order = np.argsort(router.order(trials), 1)
    return order[near["trial"].to_numpy(), near["part"].to_numpy()]


def fit_router(vectors: DataFrame, k: int, recall: float = RECALL, sample: int = SAMPLE,
               part_size: int = PART_SIZE) -> Router | None:
    """Learn parts from a sample of about ``sample`` vectors, and how many of them a query has to visit."""
    single = vectors.where("copy = 1").select("vector")
    n = single.count()
    if not n:
        return None
    fitted = matrix(single.where(_thinned(sample / n, 1)).toArrow()["vector"]) if n > 1 else np.zeros((0, 1))
    parts = 1 << max(0, min(n // part_size, MOST_PARTS, len(fitted) // (4 * LINKS)).bit_length() - 1)
    if parts == 1:
        size = len(single.first()[0])
        return Router([np.zeros((size, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    labels = partition_graph(len(fitted), *neighbour_graph(fitted), parts)
    router = Router.fit(fitted, labels, parts)
    trials = matrix(single.where(_thinned(TRIALS / n, 2)).toArrow()["vector"])
    reached = np.bincount(part_ranks(single, router, trials, k), minlength=parts).cumsum()
    router.probes = int(np.searchsorted(reached, recall * reached[-1])) + 1
    return router


def search(vectors: DataFrame, queries: DataFrame, router: Router, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the nearest of each query within every block that it visits."""
    def routed(source: DataFrame, visits: int, own: np.ndarray | None, other: np.ndarray | None) -> DataFrame:
        """Parts of each row; with block counts, a block of its own side and all blocks of the other."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                part = router.order(matrix(batch.column(1)))[:, :visits]
                row, part = np.repeat(np.arange(len(batch)), part.shape[1]), part.ravel()
                if own is None:
                    yield pa.RecordBatch.from_arrays([pa.array(part)], ["part"])
                    continue
                ids = batch.column(0).to_numpy()[row].astype(np.uint64)
                block = ((ids * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % own[part]
                times = other[part]
                meet = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row, part, block = (np.repeat(a, times) for a in (row, part, block))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(block), pa.array(meet), *batch.take(pa.array(row)).columns],
                    names=["part", "own", "other", "vec_id", "vector"])
        schema = "part long" if own is None else "part long, own long, other long, vec_id long, vector array<double>"
        return source.select("vec_id", "vector").mapInArrow(run, schema)

    def blocks(source: DataFrame, visits: int, size: int) -> np.ndarray:
        counts = routed(source, visits, None, None).groupBy("part").count().toArrow()
        per_part = np.zeros(router.parts, np.int64)
        per_part[counts["part"].to_numpy()] = counts["count"].to_numpy()
        return -(-per_part // size)

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        asked, ids = others["vec_id"].to_numpy(), some["vec_id"].to_numpy()
        if not len(asked) or not len(ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        query, found, score = nearest_pairs(matrix(others["vector"]), matrix(some["vector"]), k + 1)
        other = asked[query] != ids[found]
        return pa.table({"query_id": asked[query[other]], "vec_id": ids[found[other]], "score": score[other]})

    some, asking = blocks(vectors, 1, BLOCK), blocks(queries, router.probes, QUERY_BLOCK)
    left = routed(vectors, 1, some, asking).withColumnsRenamed({"own": "block", "other": "query_block"})
    right = routed(queries, router.probes, asking, some).withColumnsRenamed({"own": "query_block", "other": "block"})
    meeting = ["part", "block", "query_block"]
    return left.groupBy(*meeting).cogroup(right.groupBy(*meeting)).applyInArrow(
        compare, "query_id long, vec_id long, score double")


def nearest_neighbours(rows: DataFrame, asked: Column, k: int = 5, column: str = "embedding", key: str = "vec_id",
                       recall: float = RECALL, part_size: int = PART_SIZE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows nearest to each row for which ``asked`` holds.

    Ranks go by falling cosine, ties by id. NULL and zero vectors, and those with NULL or non-finite entries,
    take no part. A row is never its own neighbour, repeated rows count once, and an id that occurs with
    several vectors is searched for and found with each of them, at its best cosine.
    """
    vectors = stored(usable_vectors(rows, k, column, key), "vectors")
    queries = stored(finite_vectors(rows.where(asked), column, key).where(
        F.exists("vector", lambda c: c != 0)).distinct(), "query-vectors")
    router = fit_router(vectors, k, recall, part_size=part_size)
    if router is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    near = search(vectors, queries, router, k).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of the folder's ``embeddings`` table for every fiftieth id."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
