"""Ingest jobs and keyed reports that leave their results on disk.

An ingest job parses its source once and writes every record to ``output``: accepted
ones as typed rows under ``outcome=accepted``, rejected ones with their raw text and the
reason under ``outcome=rejected``. A report computes its rows once and writes them as
``key<TAB>value`` text. Beside the output, ``<output>.counts`` says how many records were
mapped and skipped. Earlier output is replaced. Without an ``output``, a job writes to a new folder
under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.operators.dumps import ingested
from dumpworks.plans.sinks import refuse_inside, write_key_values
from dumpworks.plans.workspace import run_dir, session_settings, stored


def write_counts(totals: DataFrame, output: str, inputs: tuple[str, ...] = ()) -> None:
    """Write each column of the one row of ``totals`` as ``name<TAB>number`` to ``<output>.counts``."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("key"), F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias("n"))
        for c in totals.columns
    ])
    write_key_values(totals.select(F.inline(pairs)), f"{output}.counts", "key", "n", inputs)


def land(records: DataFrame, output: str, inputs: tuple[str, ...] = ()) -> DataFrame:
    """Write all records of an ingest in one pass, split by outcome, and return them as read back.

    The result has the typed columns with ``raw`` and ``reason`` (both NULL for accepted records) and
    ``outcome``. The counts come from the written table, so a task that ran twice counts once.
    """
    refuse_inside(output, inputs)
    ok = F.col("_error").isNull()
    typed = [c for c in records.columns if c not in ("_raw", "_error")]
    rows = records.select(
        *typed, F.when(~ok, F.col("_raw")).alias("raw"), F.col("_error").alias("reason"),
        F.when(ok, "accepted").otherwise("rejected").alias("outcome"),
    )
    # With a writer for each outcome, no task has to sort its records.
    with session_settings(records.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(output)
    written = records.sparkSession.read.schema(rows.schema).parquet(output)
    totals = written.agg(
        F.count_if(F.col("outcome") == "accepted").alias("mapped"),
        F.count_if(F.col("outcome") == "rejected").alias("skipped"),
    )
    write_counts(totals, output, inputs)
    return written


def landed(spark: SparkSession, folder: str, source: str, output: str | None = None) -> DataFrame:
    """Run the ingest job of one dump table and return its accepted rows."""
    written = land(ingested(spark, folder, source), output or run_dir(spark, source), (folder,))
    return written.where(F.col("outcome") == "accepted").drop("raw", "reason", "outcome")


def text_report(rows: DataFrame, name: str, output: str | None, key: Column, value: Column, folder: str) -> DataFrame:
    """Compute ``rows`` once, write them as ``key<TAB>value`` lines and return them."""
    output = output or run_dir(rows.sparkSession, name)
    refuse_inside(output, (folder,))
    kept = stored(rows, f"{name}-rows")
    write_key_values(kept, output, key, value, (folder,))
    return kept
