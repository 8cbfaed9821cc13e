"""Intermediate tables and the disk space of the steps before them."""

import time

from dumpworks.plans.workspace import settled


def test_a_settled_table_frees_the_shuffles_before_it(spark):
    def files():
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {found.apply(i).getName() for i in range(found.size())}

    before = files()
    table = settled(spark.range(1000).selectExpr("id % 1 AS one").groupBy("one").count(), "counts")
    assert table.first()["count"] == 1000
    end = time.monotonic() + 20
    while (left := {f for f in files() - before if f.startswith("shuffle_")}) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left
