"""Mix sources to target weights without sorting documents.

Every document gets a fixed hash. Words are summed by source and hash bucket, the
bucket in which a source's budget runs out is found, and only that bucket is split
into finer ones, until it is a single hash value. A document is then taken by
comparing its hash with its source's threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpworks.llm.rows import free_prefix, with_results, word_count
from dumpworks.plans.workspace import stored

WEIGHTS = (5, 2, 1)
"""Weights of the sources in name order, repeating; NULL comes last."""

SHARE_PERCENT = 150
MOST_REPEATS = 2
BUCKET_BITS = 12
LEVELS = 4


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target``: words wanted from each source of ``sizes(source, size)``.

    The sources share ``SHARE_PERCENT`` of all words by weight. No target exceeds
    ``MOST_REPEATS`` times its source's words; what is cut off goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    # One row per source, not per document, stands in these unpartitioned windows.
    ranked = totals.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
    ranked = ranked.withColumns({
        "limit": F.lit(float(MOST_REPEATS)) * F.col("source_size"),
        "budget": F.sum("source_size").over(Window.partitionBy()) * (SHARE_PERCENT / 100.0),
    })
    # Sources reach their limits in order of limit per weight. With those before a source at their
    # limits, the rest share what is left; the first source that stays below its limit sets the rate.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rated = ranked.withColumn("rate", rate)
    open_rate = F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))
    settled = rated.withColumn("rate", F.first(open_rate, ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    share = F.coalesce(F.col("rate") * F.col("weight"), F.col("limit"))
    return settled.select("source", "source_size", F.least(share, F.col("limit")).alias("target"))


def _bucket(key: Column, level: int) -> Column:
    """The first ``level + 1`` groups of ``BUCKET_BITS`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - BUCKET_BITS * (level + 1)).cast("long")


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, passes, threshold``: full passes over a source, then the bucket to stop before.

    ``sizes`` holds ``source, key, size``. Each level sums the words of the one bucket that the level
    before left open by finer buckets, so it reads ever fewer rows and keeps at most
    ``2 ** BUCKET_BITS`` sums a source. The last level stops on the nearer side of its bucket.
    """
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    state = targets.select(F.col("source").alias("of"), passes.alias("passes"), F.lit(0).cast("long").alias("open"),
                           (F.col("target") - passes * F.col("source_size")).alias("left"))
    running = Window.partitionBy("of", "passes", "open", "left").orderBy("bucket")
    for level in range(LEVELS):
        rows = sizes.withColumn("bucket", _bucket(F.col("key"), level))
        inside = F.col("source").eqNullSafe(F.col("of"))
        if level:
            inside &= F.shiftrightunsigned("bucket", BUCKET_BITS) == F.col("open")
        sums = rows.join(state, inside).groupBy("of", "passes", "open", "left", "bucket").agg(
            F.sum("size").alias("size"))
        sums = sums.withColumn("upto", F.sum("size").over(running))
        fits = F.col("upto") - (F.col("size") / 2 if level == LEVELS - 1 else F.lit(0)) <= F.col("left")
        state = sums.groupBy("of", "passes", "open", "left").agg(
            F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.max("bucket") + 1).alias("stop"),
            F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0)).alias("used"),
        ).select("of", "passes", F.col("stop").alias("open"), (F.col("left") - F.col("used")).alias("left"))
    return state.select(F.col("of").alias("source"), "passes", F.col("open").alias("threshold"))


def mix_sources(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``size, source_size, target, taken`` to every document.

    ``taken`` counts the words that the mix takes from the document: its size times the number of
    times it appears, at most ``MOST_REPEATS``. NULL and empty texts have size 0 and NULL sources
    are one source. The choice depends on ``doc_id`` and the text alone, so reruns agree; repeated
    rows are taken together.
    """
    keep = docs.columns if keep is None else keep
    p = free_prefix(docs)
    key = F.xxhash64("doc_id", "text")
    measured = docs.select(*[f"`{name}`" for name in dict.fromkeys([*keep, "source"])],
                           key.alias(p + "key"), word_count(F.col("text")).alias(p + "size"))
    sizes = stored(measured.select("source", F.col(p + "key").alias("key"), F.col(p + "size").alias("size")), "sizes")
    targets = stored(source_targets(sizes), "targets")
    limits = targets.join(hash_thresholds(sizes, targets).withColumnRenamed("source", "of"),
                          F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    # Stored, the limits are known to be small, and the documents don't move to meet them.
    limits = stored(limits.select(*[F.col(name).alias(p + "of_" + name) for name in limits.columns]), "limits")
    rows = measured.join(limits, F.col("source").eqNullSafe(F.col(p + "of_source")), "left")
    extra = (_bucket(F.col(p + "key"), LEVELS - 1) < F.col(p + "of_threshold")).cast("long")
    times = F.least(F.coalesce(F.col(p + "of_passes") + extra, F.lit(0)), F.lit(MOST_REPEATS))
    return rows.select(*with_results(keep, {
        "size": F.col(p + "size"), "source_size": F.col(p + "of_source_size"), "target": F.col(p + "of_target"),
        "taken": F.col(p + "size") * times}))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with ``size, source_size, target, taken`` added."""
    return mix_sources(docs).filter(F.col("taken") > 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every row of the folder's ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
