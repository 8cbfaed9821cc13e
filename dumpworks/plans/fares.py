"""Runnable airfare jobs: each takes a session and the folder of dump tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dumpworks.operators import fares as fr
from dumpworks.operators import forecast as fc
from dumpworks.operators.dumps import ingested, valid
from dumpworks.operators.ingest import FLIGHT_COLUMNS
from dumpworks.plans import reports
from dumpworks.plans.records import landed
from dumpworks.plans.workspace import run_dir


def ingest_flights(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the typed rows, the rejected lines and their counts to ``output``; return the typed rows."""
    return landed(spark, folder, "fare_lines", output).select("file_name", "line_no", *FLIGHT_COLUMNS)


def count_flights(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the count of accepted records as ``total<TAB>n`` text and return it."""
    return reports.count_report(ingested(spark, folder, "fare_lines"), output or run_dir(spark, "count_flights"), (folder,))


def dedupe_fare_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return fr.dedupe_quotes(valid(spark, folder, "fare_lines"))


def fare_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return fr.price_changes(dedupe_fare_quotes(spark, folder))


def cheapest_fare_by_route_day(spark: SparkSession, folder: str) -> DataFrame:
    return fr.cheapest_by_route_day(dedupe_fare_quotes(spark, folder))


def fare_by_booking_lead(spark: SparkSession, folder: str) -> DataFrame:
    return fr.fare_by_booking_lead(dedupe_fare_quotes(spark, folder))


def quotes_by_origin_month(spark: SparkSession, folder: str) -> DataFrame:
    return fr.quotes_by_origin_month(valid(spark, folder, "fare_lines"))


def fare_percentiles_by_route_approx(spark: SparkSession, folder: str) -> DataFrame:
    return fr.fare_percentiles_by_route(dedupe_fare_quotes(spark, folder))


def distinct_destinations_approx(spark: SparkSession, folder: str) -> DataFrame:
    return fr.distinct_destinations(valid(spark, folder, "fare_lines"))


def fare_bargains(spark: SparkSession, folder: str, share: float = 0.5) -> DataFrame:
    return fr.bargains(dedupe_fare_quotes(spark, folder), share)


def fare_forecast(spark: SparkSession, folder: str, cut: str = fc.CUT) -> DataFrame:
    return fc.forecast(dedupe_fare_quotes(spark, folder), cut)
