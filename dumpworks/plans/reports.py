"""Batch jobs that write their results as ``key<TAB>value`` text.

These are the original command-line jobs: the record counters, the per-symbol
dividend and traded-value reports, and the flagship dividend report that writes
the per-symbol statistics and the best average payer from one read of the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.functions.parsing import double_text, parse_double, split_fields
from dumpworks.operators import markets
from dumpworks.operators.ingest import accepted
from dumpworks.plans.records import write_counts
from dumpworks.plans.sinks import read_key_values, refuse_inside, write_key_values
from dumpworks.plans.workspace import cut_lineage, stored


@dataclass
class JobMetrics:
    """Counts a job reports besides its output."""

    records_mapped: int
    records_skipped: int
    unique_keys: int


def count_job(ingested: DataFrame, output: str, inputs: tuple[str, ...] = ()) -> JobMetrics:
    """Count accepted records, write ``total<TAB>n`` (or nothing) and report skipped ones in ``<output>.counts``.

    One pass over the input: a single aggregate yields both the mapped and the
    skipped count; its one row is cached and feeds the written count and the
    returned metrics.
    """
    refuse_inside(output, inputs)
    totals = ingested.agg(
        F.count_if(F.col("_error").isNull()).alias("mapped"), F.count_if(F.col("_error").isNotNull()).alias("skipped")
    ).cache()
    counts = totals.where(F.col("mapped") > 0).select(F.lit("total").alias("key"), F.col("mapped").alias("n"))
    write_key_values(counts, output, "key", "n")
    write_counts(totals, output, inputs)
    row = totals.first()
    totals.unpersist()
    mapped = int(row["mapped"] or 0)
    return JobMetrics(mapped, int(row["skipped"] or 0), 1 if mapped else 0)


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """A written count report back as ``key string, n bigint``."""
    kv = read_key_values(spark, output)
    return kv.select("key", F.col("value").cast("long").alias("n"))


def count_report(ingested: DataFrame, output: str, inputs: tuple[str, ...] = ()) -> DataFrame:
    """Run :func:`count_job` into ``output`` and return the written report."""
    count_job(ingested, output, inputs)
    return read_counts(ingested.sparkSession, output)


def stats_text(stats: DataFrame) -> DataFrame:
    """``symbol`` and ``max,avg`` in shortest round-trip double text."""
    return stats.select(
        "symbol", F.concat_ws(",", double_text("max_dividend"), double_text("avg_dividend")).alias("value")
    )


def dividend_stats_report(ingested: DataFrame, output: str, inputs: tuple[str, ...] = ()) -> DataFrame:
    """Write per-symbol statistics as text, with the counts of mapped and skipped lines, and return them.

    One aggregate serves both: all rejected lines form one group beside the symbols.
    """
    refuse_inside(output, inputs)
    ok = F.col("_error").isNull()
    lines = ingested.select(ok.alias("mapped"), *[F.when(ok, F.col(c)).alias(c) for c in ("symbol", "dividend")])
    groups = stored(lines.groupBy("mapped", "symbol").agg(*markets.dividend_statistics(), F.count(F.lit(1)).alias("n")), "dividend_groups")
    stats = groups.where("mapped").select("symbol", "max_dividend", "avg_dividend")
    write_key_values(stats_text(stats), output, "symbol", "value")
    write_counts(
        groups.agg(F.sum(F.when(F.col("mapped"), F.col("n"))).alias("mapped"), F.sum(F.when(~F.col("mapped"), F.col("n"))).alias("skipped")),
        output, inputs,
    )
    return stats


def read_dividend_stats(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read saved statistics back: ``(rows, rejected)``.

    A line is readable when its value splits into at least two comma items that
    both parse as doubles; others are quarantined instead of failing the job.
    """
    kv = read_key_values(spark, path)
    items = split_fields(F.col("value"), ",")
    parsed = kv.select(
        F.col("key").alias("symbol"),
        "value",
        parse_double(F.get(items, 0)).alias("max_dividend"),
        parse_double(F.get(items, 1)).alias("avg_dividend"),
    )
    ok = F.col("max_dividend").isNotNull() & F.col("avg_dividend").isNotNull()
    good = parsed.where(ok).select("symbol", "max_dividend", "avg_dividend")
    bad = parsed.where(~ok).select(
        F.col("symbol").alias("key"), "value", F.lit("unreadable statistics line").alias("reason")
    )
    return good, bad


def mark_best(stats: DataFrame) -> DataFrame:
    """Add ``best``: true for the one row :func:`markets.best_dividend_stock` picks."""
    best = markets.best_dividend_stock(stats).select("symbol", F.lit(True).alias("_best"))
    return stats.join(best, on="symbol", how="left").select(
        "symbol", "max_dividend", "avg_dividend", F.coalesce("_best", F.lit(False)).alias("best")
    )


def dividend_report(
    ingested_dividends: DataFrame, stats_out: str, best_out: str, inputs: tuple[str, ...] = ()
) -> DataFrame:
    """Flagship job: dividend lines to per-symbol statistics and the best average payer.

    The statistics are computed once and checkpointed to the shared folder; both
    outputs are written from that copy, so they agree and the input is read once.
    Returns the statistics with a ``best`` flag.
    """
    for out in (stats_out, best_out):
        refuse_inside(out, inputs)
    stats = cut_lineage(markets.dividend_stats(accepted(ingested_dividends)))
    write_key_values(stats_text(stats), stats_out, "symbol", "value")
    best = markets.best_dividend_stock(stats)
    write_key_values(best, best_out, "symbol", "formatted")
    return mark_best(stats)


def dividend_stats_roundtrip(
    spark: SparkSession, ingested_dividends: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Save statistics as text, read them back and mark the best stock from the saved copy.

    Returns ``(rows, quarantined)``.
    """
    stats = markets.dividend_stats(accepted(ingested_dividends))
    write_key_values(stats_text(stats), path, "symbol", "value")
    rows, bad = read_dividend_stats(spark, path)
    return mark_best(rows), bad
