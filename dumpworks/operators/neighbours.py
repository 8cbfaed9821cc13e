"""Exact nearest neighbours of all points among each other, for points of few dimensions.

Points are parted by their nearest pivot. The neighbours within a point's own part bound the distance of
the true ones, and by the triangle inequality that bound rules out most other parts. Only the parts that
remain are searched, so the work isn't a comparison of all pairs and still misses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpworks.plans.workspace import stored

MOST_PIVOTS = 4096
SLACK = 2e-6
"""Distances are compared after rounding to 6 decimals, so bounds are widened by more than that."""

ROWS_AT_ONCE = 256


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``, without the error of expanded squares."""
    total = np.zeros((len(a), len(b)))
    for one, two in zip(a.T, b.T, strict=True):
        total += np.subtract.outer(one, two) ** 2
    return np.sqrt(total)


def _slices(n: int) -> Iterator[slice]:
    return (slice(i, i + ROWS_AT_ONCE) for i in range(0, n, ROWS_AT_ONCE))


class Block:
    """Points of one block with their ids, searched by many queries."""

    def __init__(self, points: np.ndarray, ids: list[list[str]]):
        self.points = points
        self.owner = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
        flat = [i for own in ids for i in own]
        order = np.array(sorted(range(len(flat)), key=flat.__getitem__), np.int64)
        self.owner, self.ids = self.owner[order], [flat[i] for i in order]  # ties then go by place

    def nearest(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, float, str]]:
        """Query number, rounded distance and id of the ``k`` nearest ids of each query."""
        for rows in _slices(len(queries)):
            exact = distances(queries[rows], self.points)
            if len(self.points) > k:
                exact[exact > np.partition(exact, k - 1, axis=1)[:, k - 1:k] + SLACK] = np.inf
            found = np.round(exact, 6)[:, self.owner]
            for i, own in enumerate(found, rows.start):
                near = np.flatnonzero(own < np.inf)
                for at in near[np.argsort(own[near], kind="stable")[:k]]:
                    yield i, float(own[at]), self.ids[at]


def nearest_neighbours(points: DataFrame, k: int = 5, part_points: int = 2000) -> DataFrame:
    """``id, rank, neighbour, distance``: the ``k`` nearest other points of each point of ``id, vector``.

    Ids are distinct strings, vectors equally long arrays of finite doubles. Distances are rounded to 6 decimals
    and ties go to the lesser id. Equal vectors are searched for once, and only their ``k + 1`` least ids can be
    anyone's neighbours, so a vector that a third of all points share costs no more than another.
    """
    spark = points.sparkSession
    points = points.select("id", F.transform("vector", lambda x: x + F.lit(0.0)).alias("vector"))  # -0 becomes 0
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = stored(points.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("vector").agg(
        F.array_sort(F.collect_list("id")).alias("ids")), "points")
    parts = min(MOST_PIVOTS, -(-distinct.count() // part_points))
    if not parts:
        return spark.createDataFrame([], "id string, rank int, neighbour string, distance double")
    pivots = np.array([r["vector"] for r in distinct.orderBy(F.xxhash64("vector"), "vector").select("vector").limit(parts).collect()])
    pivots = pivots.reshape(parts, -1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(0))
            near = [distances(vectors[rows], pivots) for rows in _slices(len(vectors))]
            part = np.concatenate([d.argmin(1) for d in near] or [np.zeros(0, np.int64)])
            away = np.concatenate([d.min(1) for d in near] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part), pa.array(away)], names=["vector", "ids", "part", "away"])

    placed = stored(distinct.select("vector", "ids").mapInArrow(
        assign, "vector array<double>, ids array<string>, part long, away double"), "placed-points")
    # One row per pivot: how many blocks its part is dealt into, and how far its points reach.
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("reach")).collect()
    blocks, reach = np.zeros(parts, np.int64), np.zeros(parts)
    for row in sizes:
        blocks[row["part"]], reach[row["part"]] = -(-row["n"] // part_points), row["reach"]
    count = F.get(F.lit([int(b) for b in blocks]), F.col("part").cast("int"))
    members = placed.withColumn("block", F.pmod(F.xxhash64("vector"), count))

    def bound(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors = matrix(table["vector"].chunk(0))
        limit = np.full(len(vectors), np.inf)
        if len(vectors) > k:
            for rows in _slices(len(vectors)):
                limit[rows] = np.partition(distances(vectors[rows], vectors), k, axis=1)[:, k]
        return table.select(["vector", "ids", "part", "block"]).append_column("limit", pa.array(limit))

    bounded = members.select("vector", "ids", "part", "block").groupBy("part", "block").applyInArrow(
        bound, "vector array<double>, ids array<string>, part long, block long, limit double")
    between = distances(pivots, pivots)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, own = matrix(batch.column(0)), batch.column(2).to_numpy()
            limit = batch.column(3).to_numpy() + SLACK
            for rows in _slices(len(vectors)):
                away = distances(vectors[rows], pivots)
                home = own[rows]
                to_home = away[np.arange(len(home)), home][:, None]
                apart = np.maximum(between[home], 1e-300)
                # A part starts at the plane halfway between its pivot and the point's own, and ends at its reach.
                least = np.maximum((away ** 2 - to_home ** 2) / (2 * apart), away - reach)
                least[np.arange(len(home)), home] = 0
                row, part = np.nonzero((least <= limit[rows, None]) & (blocks > 0))
                times = blocks[part]
                block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row, part = np.repeat(row, times), np.repeat(part, times)
                chosen = pa.array(row + rows.start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(block), batch.column(0).take(chosen), batch.column(1).take(chosen)],
                    names=["part", "block", "vector", "ids"])

    queries = bounded.select("vector", F.slice("ids", 1, 1).alias("ids"), "part", "limit").mapInArrow(
        visit, "part long, block long, vector array<double>, ids array<string>")
    # In every block the members come first and stay in memory; queries stream past them.
    meeting = members.select("part", "block", F.lit(0).alias("asks"), "vector", "ids").unionByName(
        queries.withColumn("asks", F.lit(1))).repartition("part", "block").sortWithinPartitions("part", "block", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, block, vectors, ids = None, None, [], []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], 1)
            starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(1)))) if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                *here, asks = keys[start].tolist()
                if here != place:
                    place, block, vectors, ids = here, None, [], []
                rows = batch.slice(start, end - start)
                if not asks:
                    vectors.append(matrix(rows.column(3)))
                    ids += rows.column(4).to_pylist()
                    continue
                block = block or Block(np.concatenate(vectors), ids)
                asking = [i[0] for i in rows.column(4).to_pylist()]
                found = list(block.nearest(matrix(rows.column(3)), k + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([asking[i] for i, _, _ in found], pa.string()), pa.array([d for _, d, _ in found], pa.float64()),
                     pa.array([n for _, _, n in found], pa.string())], names=["of", "distance", "neighbour"])

    found = meeting.mapInArrow(search, "of string, distance double, neighbour string")
    order = F.row_number().over(Window.partitionBy("of").orderBy("distance", "neighbour"))
    lists = found.withColumn("n", order).where(F.col("n") <= k + 1).groupBy("of").agg(
        F.array_sort(F.collect_list(F.struct("distance", "neighbour"))).alias("near"))
    near = distinct.select("vector", F.col("ids")[0].alias("of")).join(lists, "of").select("vector", "near")
    others = F.slice(F.filter("near", lambda x: x["neighbour"] != F.col("id")), 1, k)
    return points.join(near, "vector").select("id", F.posexplode(others).alias("place", "o")).select(
        "id", (F.col("place") + 1).alias("rank"), F.col("o.neighbour").alias("neighbour"), F.col("o.distance").alias("distance"))
