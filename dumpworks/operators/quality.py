"""Data-quality views over all eight ingest jobs: quarantine, per-source and per-file counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.functions.clock import local_date
from dumpworks.operators.ingest import rejected

# Source table -> expression of the key whose distinct values a source reports.
UNIQUE_KEY = {
    "price_lines": lambda: F.col("symbol"),
    "dividend_lines": lambda: F.col("symbol"),
    "fare_lines": lambda: F.concat_ws(",", "origin", "destination"),
    "unigram_lines": lambda: F.col("gram"),
    "bigram_lines": lambda: F.col("gram"),
    "song_lines": lambda: F.col("track_id"),
    "station_files": lambda: F.col("station_id").cast("string"),
    "wiki_files": lambda: F.col("page_id").cast("string"),
}

# Source table -> accepted-row date its files report as first and last date.
FILE_DATE = {
    "price_lines": lambda: F.col("date"),
    "dividend_lines": lambda: F.col("date"),
    "fare_lines": lambda: local_date("observed_ts"),
    "station_files": lambda: local_date("snapshot_ts"),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rejected_records(ingested_by_source: dict[str, DataFrame]) -> DataFrame:
    """All rejects of all sources: ``source, file_name, position, raw, reason``."""
    return _union([rejected(df, src) for src, df in ingested_by_source.items()])


def _outcomes(ingested_by_source: dict[str, DataFrame]) -> DataFrame:
    """All records of all sources in one frame: ``source, file_name, file_mtime, ok, key, day``."""
    frames = []
    for src, df in ingested_by_source.items():
        ok = F.col("_error").isNull()
        d = FILE_DATE.get(src)
        frames.append(
            df.select(
                F.lit(src).alias("source"), "file_name", "file_mtime", ok.alias("ok"),
                F.when(ok, UNIQUE_KEY[src]()).alias("key"),
                (F.when(ok, d()) if d is not None else F.lit(None).cast("date")).alias("day"),
            )
        )
    return _union(frames)


def source_report(ingested_by_source: dict[str, DataFrame]) -> DataFrame:
    """One row per source: records read, mapped and skipped, and distinct keys of mapped rows.

    All sources are unioned and aggregated together: distinct keys are first
    collapsed per (source, key), combining map-side, and then counted per source,
    so no source's key set is ever held in one place. Sources with no records at
    all still get a row of zeros.
    """
    rows = _outcomes(ingested_by_source)
    per_key = rows.groupBy("source", "key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ok").alias("mapped")
    )
    stats = per_key.groupBy("source").agg(
        F.sum("n").alias("records_read"),
        F.sum("mapped").alias("records_mapped"),
        F.count("key").alias("unique_keys"),
    )
    spark = rows.sparkSession
    names = spark.createDataFrame([(s,) for s in ingested_by_source], "source string")
    j = names.join(stats, "source", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "source",
        F.coalesce(F.col("records_read").cast("long"), zero).alias("records_read"),
        F.coalesce(F.col("records_mapped").cast("long"), zero).alias("records_mapped"),
        F.coalesce((F.col("records_read") - F.col("records_mapped")).cast("long"), zero).alias("records_skipped"),
        F.coalesce(F.col("unique_keys").cast("long"), zero).alias("unique_keys"),
    )


def file_report(ingested_by_source: dict[str, DataFrame], files_by_source: dict[str, DataFrame]) -> DataFrame:
    """One row per delivered file: landing time, records read, mapped, skipped, first and last date.

    ``files_by_source`` lists the delivered files (``file_name, file_mtime``) of
    sources whose records are framed from files, so a file in which framing found
    no record still appears with zeros. Line sources need no list: every file has
    at least one line.
    """
    per_file = _outcomes(ingested_by_source).groupBy("source", "file_name").agg(
        F.max("file_mtime").alias("file_mtime"),
        F.count(F.lit(1)).alias("records_read"),
        F.count_if("ok").alias("records_mapped"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    if files_by_source:
        listed = _union([f.select(F.lit(src).alias("source"), "file_name", "file_mtime") for src, f in files_by_source.items()])
        listed = listed.groupBy("source", "file_name").agg(F.max("file_mtime").alias("_listed_mtime"))
        per_file = per_file.join(listed, ["source", "file_name"], "full")
        per_file = per_file.withColumn("file_mtime", F.coalesce("_listed_mtime", "file_mtime"))
    zero = F.lit(0).cast("long")
    return per_file.select(
        "source", "file_name", "file_mtime",
        F.coalesce(F.col("records_read").cast("long"), zero).alias("records_read"),
        F.coalesce(F.col("records_mapped").cast("long"), zero).alias("records_mapped"),
        F.coalesce((F.col("records_read") - F.col("records_mapped")).cast("long"), zero).alias("records_skipped"),
        "first_date", "last_date",
    )
