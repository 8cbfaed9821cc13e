"""Access to the raw dump tables and to raw text folders.

The dump tables are Parquet: line tables hold ``file_name, line_no, file_mtime,
value`` and file tables ``file_name, file_mtime, body``. Raw folders of delivered
files can be read into the same shapes with :func:`read_raw_lines` and
:func:`read_raw_files`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_TABLES = ("price_lines", "dividend_lines", "fare_lines", "unigram_lines", "bigram_lines", "song_lines")
FILE_TABLES = ("station_files", "wiki_files")


SPREAD_KEY = "spark.dumpworks.inputPartitions"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Parsing raw text is CPU-bound, so a dump that was written as one large row group
    keeps one core busy. Setting ``spark.dumpworks.inputPartitions`` deals its rows over
    so many partitions before they are parsed; without the setting, tables are parsed
    where they are read.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(SPREAD_KEY, None)
    return df.repartition(int(partitions)) if partitions else df


def qualified(spark: SparkSession, path: str) -> str:
    """The path as its file system knows it, so that all spellings of one folder are equal."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def file_path() -> Column:
    """Path of the file that a row comes from, with its characters as they are on disk."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_raw_lines(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """Every line of every file under ``path`` as ``file_name, line_no, file_mtime, value``.

    LF, CR and CRLF all end a line, or only ``line_end`` where it is given. Line numbers are not known
    for a split text scan, so ``line_no`` is NULL here; the dump tables carry it.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    df = (reader.option("lineSep", line_end) if line_end else reader).text(path)
    return df.select(
        file_path().alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        "value",
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` of every file under ``path`` but those of zero bytes; no file is opened."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        file_path().alias("file_name")
    )


def with_relative_names(files: DataFrame, path: str) -> DataFrame:
    """The same rows with ``file_name`` relative to the folder ``path`` that they were read from."""
    root = qualified(files.sparkSession, path).rstrip("/") + "/"
    scheme = r"\Afile:/+"  # file:/x and file:///x name one file
    name = F.regexp_replace("file_name", scheme, "")
    return files.withColumn("file_name", F.substring(name, F.lit(len(re.sub(scheme, "", root)) + 1), F.length(name)))


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``file_name, file_mtime, body``.

    The codec is chosen from the extension, so ``.gz`` and ``.bz2`` files are
    decompressed whole; ``file_name`` is the full path.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return df.select(
        file_path().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.col("value").alias("body"),
    )
