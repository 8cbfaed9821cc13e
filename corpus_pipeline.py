"""Prepare a folder's ``documents`` table for language-model training.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on. ``run``
writes the result of every stage as a table in the shared folder and reads it back for
the next, so a lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dumpworks.llm import decontamination, line_dedup, mixing, quality_rules, similar_documents
from dumpworks.plans.workspace import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality_rules.good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of several lines that stand elsewhere too."""
    return line_dedup.without_repeated_passages(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_documents.without_similar(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's ``benchmark`` table."""
    return decontamination.without_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that the sources come to their target weights; ``taken`` counts repeats."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line deduplication", drop_repeated_lines),
    ("near copies", drop_similar),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
