"""Runnable jobs for user-supplied logic."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks import examples
from dumpworks.functions.clock import utc_year
from dumpworks.examples.word_lengths import word_lengths
from dumpworks.operators import custom
from dumpworks.operators.dumps import ingested, valid
from dumpworks.plans.records import write_counts
from dumpworks.plans.sinks import read_key_values, refuse_inside, write_key_values
from dumpworks.plans.workspace import run_dir, stored
from dumpworks.sources.tables import read_table

EXCHANGE_COUNTER = os.path.join(os.path.dirname(examples.__file__), "exchange_line_counter.py")

Emitter = Callable[[DataFrame], Column]

EXAMPLES: dict[str, Emitter] = {
    "price_lines": lambda rows: F.array(custom.pair(F.col("exchange"), F.col("volume").cast("long"))),
    "dividend_lines": lambda rows: F.array(custom.pair(F.col("exchange"), F.lit(1).cast("long"))),
    "fare_lines": lambda rows: F.array(*[custom.pair(F.col(c), F.lit(1).cast("long")) for c in ("origin", "destination")]),
    "unigram_lines": lambda rows: F.array(custom.pair(F.col("year"), F.col("match_count").cast("long"))),
    "bigram_lines": custom.alliteration_emitter,
    "song_lines": lambda rows: F.transform("similar_artists", lambda artist: custom.pair(artist, F.lit(1).cast("long"))),
    "station_files": lambda rows: F.array(custom.pair(F.col("name"), F.col("bikes").cast("long"))),
    "wiki_files": lambda rows: F.array(custom.pair(utc_year("revision_ts"), F.lit(1).cast("long"))),
}
"""Example user logic: what each accepted record of a source adds to which keys."""


def custom_aggregate(spark: SparkSession, folder: str, emitters: Mapping[str, Emitter] = EXAMPLES,
                     fold: Callable[[Column], Column] = F.sum) -> DataFrame:
    """``source, key, value``: the pairs that user logic emits for each source's accepted records, folded per key."""
    parts = [custom.custom_aggregate(valid(spark, folder, source), emit, fold).select(
        F.lit(source).alias("source"), "key", "value") for source, emit in emitters.items()]
    return reduce(DataFrame.unionByName, parts)


def script_exchange_count(spark: SparkSession, folder: str, program: str = EXCHANGE_COUNTER,
                          interpreter: str = "python3") -> DataFrame:
    """Pipe raw price lines through a program sent along with the job and sum what it prints."""
    return custom.script_aggregate(read_table(spark, folder, "price_lines"), program, interpreter)


def user_job_report(spark: SparkSession, folder: str, logic: custom.RecordLogic = word_lengths,
                    source: str = "unigram_lines", output: str | None = None) -> DataFrame:
    """Run a user's function over the accepted records of a source and write ``key<TAB>value`` text.

    ``logic`` takes one record and gives any number of pairs of a text key and a whole number. Returns the written
    lines as rows of kind ``output``, and how many records were mapped and skipped and how many keys there are as
    rows of kind ``counter``; the counters are also written to ``<output>.counts``.
    """
    output = output or run_dir(spark, "user-job")
    refuse_inside(output, (folder,))
    folded = stored(custom.fold_records(ingested(spark, folder, source), logic), "user-job-keys")
    keys = F.col("accepted") & F.col("key").isNotNull()
    write_key_values(folded.where(keys), output, "key", "value", (folder,))
    write_counts(folded.agg(
        F.sum(F.when(F.col("accepted"), F.col("records"))).alias("records_mapped"),
        F.sum(F.when(~F.col("accepted"), F.col("records"))).alias("records_skipped"),
        F.count_if(keys).alias("unique_keys")), output, (folder,))
    rows = [read_key_values(spark, path).select(F.lit(kind).alias("kind"), "key", F.col("value").cast("long").alias("value"))
            for kind, path in (("output", output), ("counter", f"{output}.counts"))]
    return rows[0].unionByName(rows[1])
