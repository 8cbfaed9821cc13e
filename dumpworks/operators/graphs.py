"""Iterative graph algorithms expressed as DataFrame joins and aggregates.

Both algorithms keep one row per node and per edge in Spark and never gather the
graph on the driver. Each round is a join of the edge table with the current
node values followed by an aggregate on the target node; every few rounds the
node table is checkpointed to the shared folder, which cuts the lineage and lets
a lost executor recompute from the last checkpoint only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.plans.workspace import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``id, component``: the least id reachable from each node over undirected edges.

    Each round every node takes the least label among itself and its neighbours,
    then jumps to its label's label (pointer jumping), which halves long chains.
    Stops when a round changes nothing, and raises if that takes more than ``max_rounds``.
    """
    und = (
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .union(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    und = cut_lineage(und)
    labels = cut_lineage(nodes.select("id", F.col("id").alias("label")).distinct())
    for _ in range(max_rounds):
        offers = und.join(labels, und.a == labels.id).select(F.col("b").alias("id"), "label")
        spread = labels.union(offers).groupBy("id").agg(F.min("label").alias("label"))
        parents = spread.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumps = spread.join(parents, "label", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        new = cut_lineage(jumps)
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            return labels.select("id", F.col("label").alias("component"))
    raise RuntimeError(f"components still change after {max_rounds} rounds")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-7, max_rounds: int = 300,
    rounds_per_job: int = 5,
) -> DataFrame:
    """``id, rank`` solving PageRank with teleport ``1 - damping`` and dangling mass spread evenly.

    ``edges`` must be distinct and free of self-loops. Teleport and dangling mass reach every node
    alike, so they only scale the ranks: each round computes ``1 + damping * incoming`` and the
    result is divided by its sum at the end. A node without incoming edges stays at 1 and needs no
    row. Every ``rounds_per_job`` rounds the values are checkpointed and their largest relative
    change in the last round is measured; iteration stops below ``tol`` and raises if
    ``max_rounds`` don't get there. Otherwise the next rounds start from the mix of the last ones that
    would have changed least (reduced rank extrapolation), which saves most of the rounds.
    """
    nodes = cut_lineage(nodes.select("id").distinct())
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = edges.join(outdeg, "src").select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w"))
    # A weightless loop at each node hands its earlier values on, so a round needs no second join.
    loops = edges.select(F.col("dst").alias("src"), "dst").distinct().withColumn("w", F.lit(0.0))
    weighted = cut_lineage(weighted.union(loops).repartition("src"))
    values = loops.select(F.col("dst").alias("id"), F.lit(1.0).alias("x0"))
    past = [f"x{i}" for i in range(rounds_per_job + 1)]
    last = F.col(past[-1])
    steps = [(F.col(b) - F.col(a)) / last for a, b in zip(past, past[1:], strict=False)]
    pairs = [(i, j) for i in range(rounds_per_job) for j in range(i + 1)]
    for _ in range(0, max_rounds, rounds_per_job):
        for i in range(rounds_per_job):
            own = [F.max(F.when(F.col("src") == F.col("dst"), F.col(x))).alias(x) for x in past[:i + 1]]
            incoming = F.sum(F.coalesce(F.col(past[i]), F.lit(1.0)) * F.col("w"))
            values = weighted.join(values.withColumnRenamed("id", "src"), "src", "left").groupBy(
                F.col("dst").alias("id")).agg(*own, (1 + incoming).alias(past[i + 1]))
        values = cut_lineage(values)
        change, *products = values.agg(F.max(F.abs(steps[-1])), *[F.sum(steps[i] * steps[j]) for i, j in pairs]).first()
        if change is None or change < tol:
            ranks = nodes.join(values.select("id", last.alias("value")), "id", "left").select(
                "id", F.coalesce("value", F.lit(1.0)).alias("value"))
            total = ranks.agg(F.sum("value")).first()[0]
            return ranks.select("id", (F.col("value") / F.lit(total)).alias("rank"))
        mix = sum(F.lit(share) * F.col(x) for share, x in zip(_least_change(pairs, products), past[1:], strict=True))
        values = values.select("id", F.greatest(mix, F.lit(1.0)).alias("x0"))
    raise RuntimeError(f"ranks still change by {change} after {max_rounds} rounds")


def _least_change(pairs: list[tuple[int, int]], products: list[float]) -> list[float]:
    """Shares, adding up to 1, whose mix of steps is shortest, from the products of every two steps."""
    gram = np.zeros((pairs[-1][0] + 1,) * 2)
    for (i, j), product in zip(pairs, products, strict=True):
        gram[i, j] = gram[j, i] = product
    size = np.sqrt(np.diag(gram))
    size[size == 0] = 1
    shares = np.linalg.lstsq(gram / np.outer(size, size), 1 / size, rcond=1e-13)[0] / size
    return (shares / shares.sum()).tolist()
