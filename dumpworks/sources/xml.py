"""Cutting XML files into one fragment per record.

A record starts at each literal start tag and ends at the first end tag after it,
both included. A record that meets another start tag before its end tag, or the
end of the file, is dropped; text between records is ignored. Splitting the body
on the start tag gives exactly these pieces: every piece after the first is a
candidate record that runs to the next start tag, and it is a record when it
holds the end tag. All of this is array arithmetic inside one projection, so
framing runs where the file row is, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpworks.sources.tables import file_path


def frame_records(files: DataFrame, tag: str) -> DataFrame:
    """``file_name, file_mtime, body`` to ``file_name, file_mtime, ordinal, xml``, one row per record."""
    start, end = f"<{tag}>", f"</{tag}>"
    pieces = F.split(F.col("body"), "\\Q" + start + "\\E", -1)
    candidates = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    records = F.filter(
        F.transform(
            candidates,
            lambda p: F.when(
                F.instr(p, end) > 0, F.concat(F.lit(start), F.substring_index(p, end, 1), F.lit(end))
            ),
        ),
        lambda x: x.isNotNull(),
    )
    return files.select(
        "file_name", "file_mtime", F.posexplode(records).alias("pos", "xml")
    ).select("file_name", "file_mtime", (F.col("pos") + 1).cast("int").alias("ordinal"), "xml")


def frame_stations(files: DataFrame) -> DataFrame:
    """Station snapshot files to one ``<station>`` fragment per record."""
    return frame_records(files, "station")


def frame_wiki_pages(files: DataFrame) -> DataFrame:
    """Wiki export files to one ``<page>`` fragment per page."""
    return frame_records(files, "page")


def read_xml_records(spark: SparkSession, path: str, tag: str) -> DataFrame:
    """Frame records straight from a folder of XML files, in parallel across file splits.

    The text source cuts every file at each literal start tag (``lineSep``), so a
    large file is read by many tasks; the first piece of each file (before any
    start tag) has no record, and a piece without the end tag is an unclosed
    record and is dropped. Records are numbered within their split; what comes before
    a split is added from the counts per split, so no task holds more text than one
    split. Compressed files are read whole by one task each.
    """
    start, end = f"<{tag}>", f"</{tag}>"
    raw = spark.read.option("lineSep", start).option("recursiveFileLookup", "true").text(path)
    pieces = raw.select(
        file_path().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    split = Window.partitionBy("file_name", "_block").orderBy("_pos")
    before_tags = (F.col("_block") == 0) & (F.row_number().over(split) == 1)
    closed = pieces.withColumn("_before_tags", before_tags).where(~F.col("_before_tags") & (F.instr("value", end) > 0))
    records = closed.withColumn("_place", F.row_number().over(split))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = records.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "file_name", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier")
    )
    return records.join(splits, ["file_name", "_block"]).select(
        "file_name", "file_mtime", (F.col("_earlier") + F.col("_place")).cast("int").alias("ordinal"),
        F.concat(F.lit(start), F.substring_index("value", end, 1), F.lit(end)).alias("xml"),
    )
