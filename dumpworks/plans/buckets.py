"""Keyed tables in buckets, of which a merge rewrites only those it changes.

A table folder holds ``rows/<version>/bucket=<n>`` folders and, for each version, a small table
``versions/<version>`` that says which version of every bucket is current. A merge reads the buckets that its
rows belong to, writes the changed ones anew and then the version. Nothing is overwritten, and a version counts
only once it is complete, so a merge that fails leaves the table as it was and can be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpworks.plans.tables import read_current, versions
from dumpworks.plans.workspace import stored

INSERTED, CHANGED, UNCHANGED = "inserted", "changed", "unchanged"


class BucketTable:
    """One row per ``key``, dealt into ``buckets`` by a hash of the columns ``bucket_by``.

    Each bucket is written by one task, so choose as many as keep a bucket at some hundred MB. The number belongs
    to the table and can't change later.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], bucket_by: list[str], buckets: int = 64):
        self.spark, self.path, self.key, self.bucket_by, self.buckets = spark, path, key, bucket_by, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")

    def current(self) -> dict[int, int]:
        """The version in which each bucket was last written."""
        found = read_current(self.spark, f"{self.path}/versions")
        return {} if found is None else {r["bucket"]: r["version"] for r in found.collect()}

    def _files(self, current: dict[int, int]) -> list[str]:
        return [f"{self.path}/rows/{version}/bucket={bucket}" for bucket, version in sorted(current.items())]

    def read(self) -> DataFrame | None:
        """All rows, or None before the first merge."""
        files = self._files(self.current())
        return self.spark.read.parquet(*files) if files else None

    def merge(self, rows: DataFrame) -> dict[str, int]:
        """Insert new keys, replace rows that differ, and say how many keys were inserted, changed and unchanged.

        ``rows`` has each key once. NULL equals NULL and NaN equals NaN.
        """
        log = self.merge_deliveries(rows.withColumn("delivery", F.lit(0)), "delivery").first()
        return {kind: log[kind] if log else 0 for kind in (INSERTED, CHANGED, UNCHANGED)}

    def merge_deliveries(self, rows: DataFrame, delivery: str) -> DataFrame:
        """Merge deliveries in order of the column ``delivery``; return it with the three numbers of each.

        The table and the numbers are those of one merge after the other, but every key's rows are compared in
        a row and a bucket is written once. ``rows`` has each key once in a delivery.
        """
        current = self.current()
        rows = stored(rows.withColumn("bucket", self.bucket()), "delivered-rows")
        touched = {r["bucket"] for r in rows.select("bucket").distinct().collect()}
        payload = [c for c in rows.columns if c not in (*self.key, "bucket", delivery)]
        steps = rows.select(*self.key, "bucket", delivery, F.lit(1).alias("turn"), F.struct(*payload).alias("row"))
        files = self._files({b: v for b, v in current.items() if b in touched})
        if files:
            before = self.spark.read.schema(rows.drop("bucket", delivery).schema).parquet(*files)
            steps = steps.unionByName(before.select(
                *self.key, self.bucket().alias("bucket"), F.lit(None).cast(rows.schema[delivery].dataType).alias(delivery),
                F.lit(0).alias("turn"), F.struct(*payload).alias("row")))
        last = F.lag("row").over(Window.partitionBy("bucket", *self.key).orderBy("turn", delivery))
        what = (F.when(F.col("turn") == 0, "kept").when(last.isNull(), INSERTED)
                .when(last.eqNullSafe(F.col("row")), UNCHANGED).otherwise(CHANGED))
        steps = stored(steps.withColumn("what", what), "merged-rows")
        dirty = sorted(r["bucket"] for r in steps.where(F.col("what").isin(INSERTED, CHANGED)).select("bucket").distinct().collect())
        if dirty:
            version = max(versions(self.spark, f"{self.path}/versions"), default=0) + 1
            # An unchanged row leaves the one before it in place.
            final = steps.where(F.col("bucket").isin(dirty) & (F.col("what") != UNCHANGED)).groupBy("bucket", *self.key).agg(
                F.max_by("row", F.struct("turn", delivery)).alias("row"))
            final.select(*self.key, "bucket", "row.*").repartition("bucket").write.mode("overwrite").partitionBy(
                "bucket").parquet(f"{self.path}/rows/{version}")
            current |= dict.fromkeys(dirty, version)
            self.spark.createDataFrame(list(current.items()), "bucket int, version int").coalesce(1).write.mode(
                "overwrite").parquet(f"{self.path}/versions/v{version:06d}")
        return steps.where("turn = 1").groupBy(delivery).agg(
            *[F.count_if(F.col("what") == kind).alias(kind) for kind in (INSERTED, CHANGED, UNCHANGED)])
