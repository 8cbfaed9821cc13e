"""Quality reports obey their counting laws on the dump tables and on the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from dumpworks.operators.dumps import SOURCES
from dumpworks.plans import quality


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_report_laws(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    rows = quality.ingest_quality_report(spark, path).collect()
    assert sorted(r["source"] for r in rows) == sorted(SOURCES)
    for r in rows:
        assert r["records_mapped"] + r["records_skipped"] == r["records_read"]
    rejected = quality.rejected_records(spark, path)
    per_source = {r["source"]: r["count"] for r in rejected.groupBy("source").count().collect()}
    for r in rows:
        assert per_source.get(r["source"], 0) == r["records_skipped"]


def test_file_report_laws(spark, sf01):
    rows = quality.file_quality_report(spark, sf01)
    assert rows.where("records_mapped + records_skipped != records_read").count() == 0
    per_source = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("records_read").alias("n")).collect()}
    totals = {r["source"]: r["records_read"] for r in quality.ingest_quality_report(spark, sf01).collect()}
    assert per_source == totals
