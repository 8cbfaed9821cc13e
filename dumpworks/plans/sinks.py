"""Text sinks in the dumps' ``key<TAB>value`` layout, and their readers.

Writers replace any earlier output at the target (``mode("overwrite")``) and
refuse a target that lies inside or above one of the job's inputs, since
overwriting it would delete the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.sources.tables import qualified


def _resolved(path: str) -> str:
    """The path as the file system knows it, so that all spellings of one folder are equal."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        path = qualified(spark, path)
    return path.rstrip("/") + "/"


def refuse_inside(output: str, inputs: list[str] | tuple[str, ...]) -> None:
    """Raise when ``output`` is an input path or lies inside or above one: overwriting it would delete the input."""
    target = _resolved(output)
    for src in inputs:
        source = _resolved(src)
        if target.startswith(source) or source.startswith(target):
            raise ValueError(f"output {output!r} and input {src!r} lie inside one another")


def write_key_values(
    df: DataFrame, path: str, key: str | Column, value: str | Column, inputs: tuple[str, ...] = (), ordered: bool = False
) -> None:
    """Write ``key<TAB>value`` lines to ``path``, replacing earlier output.

    With ``ordered`` the lines are range-partitioned and sorted by key, so the
    part files read in sequence give one globally sorted report.
    """
    refuse_inside(path, inputs)
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    out = df.select(k.cast("string").alias("_k"), F.concat_ws("\t", k.cast("string"), v.cast("string")).alias("value"))
    if ordered:
        out = out.orderBy(F.col("_k").cast("binary"))
    out.select("value").write.mode("overwrite").text(path)


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>value`` lines: key before the first tab, value the rest (``''`` with no tab)."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(F.get(parts, 0).alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value"))
