"""Runnable market jobs: each takes a session and the folder of dump tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.functions.clock import local_date
from dumpworks.operators import markets as mk
from dumpworks.operators.correlation import most_correlated
from dumpworks.operators.dumps import ingested, valid
from dumpworks.operators.ingest import DIVIDEND_COLUMNS, PRICE_COLUMNS
from dumpworks.plans import reports
from dumpworks.plans.buckets import BucketTable
from dumpworks.plans.records import landed, text_report
from dumpworks.plans.sinks import refuse_inside
from dumpworks.plans.tables import upsert
from dumpworks.plans.workspace import run_dir
from dumpworks.sources.tables import read_table


def ingest_prices(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the typed rows, the rejected lines and their counts to ``output``; return the typed rows."""
    return landed(spark, folder, "price_lines", output).select("file_name", "line_no", *PRICE_COLUMNS)


def ingest_dividends(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the typed rows, the rejected lines and their counts to ``output``; return the typed rows."""
    return landed(spark, folder, "dividend_lines", output).select("file_name", "line_no", *DIVIDEND_COLUMNS)


def count_prices(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the count of accepted records as ``total<TAB>n`` text and return it."""
    return reports.count_report(ingested(spark, folder, "price_lines"), output or run_dir(spark, "count_prices"), (folder,))


def exchange_lines(spark: SparkSession, folder: str, exchange: str = "NASDAQ") -> DataFrame:
    return mk.exchange_lines(read_table(spark, folder, "price_lines"), exchange)


def count_exchange_lines(
    spark: SparkSession, folder: str, exchange: str = "NASDAQ", output: str | None = None
) -> DataFrame:
    """Write the exchange's line count as text and return it."""
    counts = mk.count_exchange_lines(read_table(spark, folder, "price_lines"), exchange)
    return text_report(counts, "count_exchange_lines", output, F.col("exchange"), F.col("n"), folder)


def prices_with_traded_value(spark: SparkSession, folder: str) -> DataFrame:
    return mk.with_market_cap(valid(spark, folder, "price_lines").select("file_name", "line_no", *PRICE_COLUMNS))


def dividend_stats(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write ``symbol<TAB>max,avg`` lines and the counts of mapped and skipped lines; return the statistics."""
    return reports.dividend_stats_report(
        ingested(spark, folder, "dividend_lines"), output or run_dir(spark, "dividend_stats"), (folder,)
    )


def best_dividend_stock(spark: SparkSession, folder: str) -> DataFrame:
    return mk.best_dividend_stock(mk.dividend_stats(valid(spark, folder, "dividend_lines")))


def highest_dividend(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write ``symbol<TAB>amount`` lines and return the report."""
    report = mk.highest_dividend(valid(spark, folder, "dividend_lines"))
    return text_report(report, "highest_dividend", output, F.col("symbol"), F.col("formatted"), folder)


def peak_market_cap(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write ``symbol<TAB>amount`` lines and return the report."""
    report = mk.peak_market_cap(valid(spark, folder, "price_lines"))
    return text_report(report, "peak_market_cap", output, F.col("symbol"), F.col("formatted"), folder)


def dividend_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the statistics and the best payer below ``output`` and return the statistics."""
    base = output or run_dir(spark, "dividend_report")
    return reports.dividend_report(
        ingested(spark, folder, "dividend_lines"), f"{base}/stats", f"{base}/best", inputs=(folder,)
    )


def dividend_stats_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Save the statistics as text, return them as read back, and set unreadable lines aside in ``<output>.rejected``."""
    output = output or run_dir(spark, "dividend_stats_text")
    refuse_inside(output, (folder,))
    rows, unreadable = reports.dividend_stats_roundtrip(spark, ingested(spark, folder, "dividend_lines"), output)
    unreadable.write.mode("overwrite").parquet(f"{output}.rejected")
    return rows


def merged_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (exchange, symbol, date), latest-landed file winning (computed, not written)."""
    return mk.merge_prices(valid(spark, folder, "price_lines"))


def upsert_prices(spark: SparkSession, prices: DataFrame, table: str) -> DataFrame:
    """Merge accepted price rows into the written price table at ``table`` and return it.

    The table keeps ``file_mtime`` so later merges rank old and new rows alike;
    re-running with the same rows yields the same table.
    """
    rows = mk.merge_prices(prices, keep_mtime=True)
    return upsert(spark, table, rows, mk.PRICE_KEY, ["file_mtime", "file_name", "line_no"])


def merge_price_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all accepted price lines into a fresh price table and quarantine rejected lines."""
    base = run_dir(spark, "prices")
    return upsert_prices(spark, landed(spark, folder, "price_lines", f"{base}/lines"), f"{base}/table").drop("file_mtime")


def corrected_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return mk.corrected_price_changes(valid(spark, folder, "price_lines"))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return mk.daily_returns(merged_prices(spark, folder))


def stock_peers(spark: SparkSession, folder: str, min_days: int = 250) -> DataFrame:
    return most_correlated(daily_returns(spark, folder), min_days)


def moving_average_close(spark: SparkSession, folder: str) -> DataFrame:
    return mk.moving_average_close(merged_prices(spark, folder))


def traded_value_by_exchange_day(spark: SparkSession, folder: str) -> DataFrame:
    return mk.traded_value_by_exchange_day(merged_prices(spark, folder))


def symbol_trading_span(spark: SparkSession, folder: str) -> DataFrame:
    return mk.symbol_trading_span(merged_prices(spark, folder))


def traded_value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return mk.traded_value_quantiles(valid(spark, folder, "price_lines"))


def dividend_yield(spark: SparkSession, folder: str) -> DataFrame:
    return mk.dividend_yield(valid(spark, folder, "dividend_lines"), merged_prices(spark, folder))



def price_table(spark: SparkSession, path: str, buckets: int = 64) -> BucketTable:
    """The stored price table at ``path``; a stock's whole history lies in one bucket."""
    return BucketTable(spark, path, mk.PRICE_KEY, ["exchange", "symbol"], buckets)


def price_table_upkeep(spark: SparkSession, folder: str, table: str | None = None, buckets: int = 64) -> DataFrame:
    """Merge each day's deliveries into the price table at ``table``, in order, and log what each changed.

    All days are merged in one pass, however many there are. Buckets without new or changed prices keep their files. Rejected lines go to ``<table>.lines``, beside the
    accepted ones. Merging the same deliveries again changes nothing more.
    """
    table = table or run_dir(spark, "price-table")
    lines = landed(spark, folder, "price_lines", f"{table}.lines").withColumn("delivery_date", local_date("file_mtime"))
    delivered = mk.merge_prices(lines, within=("delivery_date",)).select("delivery_date", *PRICE_COLUMNS)
    return price_table(spark, table, buckets).merge_deliveries(delivered, "delivery_date")


def stock_total_return(spark: SparkSession, folder: str) -> DataFrame:
    """What holding each stock over its whole recorded history would have earned."""
    return mk.total_return(merged_prices(spark, folder), valid(spark, folder, "dividend_lines"))


def traded_value_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return mk.traded_value_subtotals(merged_prices(spark, folder))
