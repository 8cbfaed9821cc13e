"""User-supplied per-record logic, folded per key on Spark.

:func:`custom_aggregate` takes the accepted rows of any ingest job and a user
function that maps the row's columns to an array of ``(key, value)`` structs
(zero or more pairs per record, a table-generating function). The pairs are
exploded and folded per key with any aggregate; built-in ones combine map-side.
Because the user function builds Spark column expressions, the user logic runs
inside generated JVM code; errors in it fail the job.

:func:`script_aggregate` pipes raw lines through an external program, partition
by partition, and sums the ``LongValueSum:<key><TAB><n>`` lines it prints.
"""

from __future__ import annotations

import os
import shlex
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def pair(key: Column, value: Column) -> Column:
    """One emitted ``(key, value)`` pair."""
    return F.struct(key.cast("string").alias("key"), value.alias("value"))


def custom_aggregate(records: DataFrame, emit: Callable[[DataFrame], Column],
                     fold: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Fold the pairs ``emit`` produces per record into ``key, value``.

    ``fold`` turns the column of a key's values into any aggregate expression.

    ``emit(records)`` returns an array-of-pairs column (see :func:`pair`); an
    empty array emits nothing for that record.
    """
    pairs = records.select(F.inline(emit(records)))
    return pairs.groupBy("key").agg(fold(F.col("value")).alias("value"))


def alliteration_emitter(bigrams: DataFrame) -> Column:
    """Example user logic: ``'<letter> <year>' -> match_count`` for alliterating pairs."""
    word = r"\A[A-Za-z]{3,}\z"
    letter = F.upper(F.substring("gram1", 1, 1))
    ok = F.col("gram1").rlike(word) & F.col("gram2").rlike(word) & (letter == F.upper(F.substring("gram2", 1, 1)))
    key = F.concat_ws(" ", letter, F.col("year").cast("string"))
    return F.when(ok, F.array(pair(key, F.col("match_count").cast("long")))).otherwise(
        F.array().cast("array<struct<key:string,value:bigint>>")
    )


RecordLogic = Callable[[Row], Iterable[tuple[str, int]]]


def checked_pairs(logic: RecordLogic, record: Row) -> list[tuple[str, int]]:
    """The pairs of one record; raises on keys that can't stand in a line of text."""
    pairs = [(key, value) for key, value in logic(record)]
    for key, _ in pairs:
        if not isinstance(key, str) or any(c in key for c in "\t\n\r"):
            raise ValueError(f"a key must be text without tabs and line ends, not {key!r}")
    return pairs


def fold_records(ingested: DataFrame, logic: RecordLogic) -> DataFrame:
    """``accepted, key, value, records``: a user's Python function over accepted records, its values added per key.

    Records are handed to the function in Arrow batches, one call each. ``records`` adds up to the number of
    accepted and of rejected ones; a record without pairs counts under a NULL key. Errors in the function fail the job.
    """
    columns = [c for c in ingested.columns if c not in ("_raw", "_error")]
    emit = F.udf(lambda record: None if record is None else checked_pairs(logic, record),
                 "array<struct<key:string,value:bigint>>", useArrow=True)
    ok = F.col("_error").isNull()
    pairs = ingested.select(ok.alias("accepted"), F.posexplode_outer(emit(F.when(ok, F.struct(*columns)))).alias("place", "pair"))
    first = F.coalesce(F.col("place") == 0, F.lit(True))
    return pairs.groupBy("accepted", F.col("pair.key").alias("key")).agg(
        F.sum("pair.value").alias("value"), F.count_if(first).alias("records"))


COUNT_LINE = r"\ALongValueSum:(.*)\t([+-]?[0-9]+)\z"


def script_aggregate(lines: DataFrame, program: str, interpreter: str) -> DataFrame:
    """Feed every raw line to a program once and sum the counts it prints per key.

    The file ``program`` is sent to the executors with the job and run there by ``interpreter``, once for
    each partition. It prints lines ``LongValueSum:<key><TAB><n>``; any other line fails the job, and so does
    an exit with an error status.
    """
    spark = lines.sparkSession
    spark.sparkContext.addFile(program)
    command = f"{interpreter} {shlex.quote(os.path.basename(program))}".replace("\\", "\\\\").replace("'", "\\'")
    # The program's output is split at U+0001, which count lines don't hold, so each line arrives whole.
    printed = spark.sql(f"""
        SELECT TRANSFORM (value) ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t' USING '{command}'
        AS (line STRING) ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\u0001' FROM {{lines}}""", lines=lines.select("value"))
    line = F.col("line")
    counted = printed.select(F.when(line.rlike(COUNT_LINE), line).otherwise(
        F.raise_error(F.concat(F.lit("not a count line: "), line))).alias("line"))
    return counted.groupBy(F.regexp_extract("line", COUNT_LINE, 1).alias("key")).agg(
        F.sum(F.regexp_extract("line", COUNT_LINE, 2).cast("long")).alias("n"))
