"""Runnable data-quality jobs over all eight dump tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dumpworks.operators import quality as qa
from dumpworks.operators.dumps import RECORD_TAGS, SOURCES, ingest_raw
from dumpworks.plans.workspace import run_dir
from dumpworks.sources.tables import read_table


def _ingested_all(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    raw = {src: read_table(spark, folder, src) for src in SOURCES}
    return {src: ingest_raw(df, src) for src, df in raw.items()}, {src: raw[src] for src in RECORD_TAGS}


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table of all eight sources to a fresh folder and return it."""
    return write_quarantine(spark, folder, run_dir(spark, "quarantine"))


def all_rejects(spark: SparkSession, folder: str) -> DataFrame:
    ing, _ = _ingested_all(spark, folder)
    return qa.rejected_records(ing)


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    ing, _ = _ingested_all(spark, folder)
    return qa.source_report(ing)


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    ing, files = _ingested_all(spark, folder)
    return qa.file_report(ing, files)


def write_quarantine(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write the quarantine table of all sources as Parquet and return it as read back."""
    all_rejects(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
