"""Airfare quote reports.

Quotes are deduplicated once by their full content (one shuffle on the quote);
every report after that aggregates on route keys with map-side combining, which
keeps the hub airport (a tenth of all quotes) from piling onto one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpworks.functions.clock import local_date, utc_month
from dumpworks.operators.markets import finite
from dumpworks.plans.workspace import stored

QUOTE = ["origin", "destination", "departure_ts", "return_ts", "price", "observed_ts"]
TRIP = ["origin", "destination", "departure_ts", "return_ts"]
ROUTE = ["origin", "destination"]

# Lead-time bands in days: (label, lower bound inclusive), ascending.
LEAD_BANDS = [("0-6", 0), ("7-13", 7), ("14-29", 14), ("30-59", 30), ("60-89", 60), ("90-179", 90), ("180+", 180)]


def dedupe_quotes(quotes: DataFrame) -> DataFrame:
    """One row per distinct quote with its number of copies and the least file holding it."""
    return quotes.groupBy(*QUOTE).agg(F.count(F.lit(1)).alias("copies"), F.min("file_name").alias("first_file"))


def price_changes(distinct_quotes: DataFrame) -> DataFrame:
    """Every observation at which a trip's fare differs from its previous observation."""
    obs = distinct_quotes.where(finite("price")).groupBy(*TRIP, "observed_ts").agg(F.min("price").alias("price"))
    w = Window.partitionBy(*TRIP).orderBy("observed_ts")
    seq = obs.select(
        *TRIP, "observed_ts", "price",
        F.lag("observed_ts").over(w).alias("prev_observed_ts"),
        F.lag("price").over(w).alias("prev_price"),
    )
    changed = seq.where(F.col("prev_observed_ts").isNotNull() & (F.col("price") != F.col("prev_price")))
    return changed.select(
        *TRIP, "observed_ts", "prev_observed_ts", "prev_price", "price",
        (F.col("price") - F.col("prev_price")).alias("change"),
    )


def cheapest_by_route_day(distinct_quotes: DataFrame) -> DataFrame:
    """Lowest fare per route and departure day, the number of quotes and when the lowest was first seen."""
    q = distinct_quotes.where(~F.isnan("price")).withColumn("departure_day", local_date("departure_ts"))
    g = q.groupBy(*ROUTE, "departure_day").agg(
        F.min(F.struct("price", "observed_ts")).alias("m"), F.count(F.lit(1)).alias("quotes")
    )
    return g.select(
        *ROUTE, "departure_day", F.col("m.price").alias("min_price"), "quotes",
        F.col("m.observed_ts").alias("first_seen_ts"),
    )


def lead_band(lead_days: F.Column) -> F.Column:
    """Band label for a lead time in whole days; negative leads are ``before``."""
    band = F.when(lead_days < 0, F.lit("before"))
    for (label, _), (_, upper) in zip(LEAD_BANDS, LEAD_BANDS[1:]):
        band = band.when(lead_days < upper, F.lit(label))
    return band.otherwise(F.lit(LEAD_BANDS[-1][0]))


def fare_by_booking_lead(distinct_quotes: DataFrame) -> DataFrame:
    """Quotes and price statistics per band of days between observation and departure."""
    micros = F.unix_micros("departure_ts") - F.unix_micros("observed_ts")
    lead = F.floor(micros / F.lit(86_400_000_000))
    q = distinct_quotes.where(finite("price")).withColumn("band", lead_band(lead))
    return q.groupBy("band").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def quotes_by_origin_month(quotes: DataFrame) -> DataFrame:
    """Quote count per origin and observation month with the origin's share of the month."""
    g = quotes.withColumn("month", utc_month("observed_ts")).groupBy("origin", "month").agg(
        F.count(F.lit(1)).alias("quotes")
    )
    month_total = g.groupBy("month").agg(F.sum("quotes").alias("_all"))
    return g.join(month_total, "month").select(
        "origin", "month", "quotes", (F.col("quotes") / F.col("_all")).alias("share")
    )


def fare_percentiles_by_route(distinct_quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile fare per route, with the exact quote count."""
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    g = distinct_quotes.where(finite("price")).groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(*ROUTE, "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def distinct_destinations(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct destinations per origin, with the exact quote count."""
    return quotes.groupBy("origin").agg(
        F.approx_count_distinct("destination", rsd).alias("est_destinations"), F.count(F.lit(1)).alias("quotes")
    )


def _median_within(quotes: DataFrame, ranges: DataFrame) -> DataFrame:
    """The route's lower median if it lies from ``low`` to ``high``; 0 if it is lower and no row if it is higher."""
    place = F.when(F.col("price") < F.col("low"), 0.0).otherwise(F.col("price"))
    counts = quotes.join(ranges, ROUTE).where(F.col("price") <= F.col("high")).groupBy(
        *ROUTE, "n", place.alias("price")).agg(F.count(F.lit(1)).alias("c"))
    so_far = F.sum("c").over(Window.partitionBy(*ROUTE).orderBy("price"))
    return counts.withColumn("so_far", so_far).where(F.col("so_far") * 2 >= F.col("n")).groupBy(*ROUTE).agg(
        F.min("price").alias("typical_price"))


def typical_prices(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The exact lower median of each route's prices, which must be above 0.

    A sketch narrows each route down to the few prices around its middle. Only these are put in order; those
    below are counted. So no task orders all prices of a busy route.
    """
    middle = [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
    ranges = stored(quotes.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("price", middle, accuracy).alias("q"),
    ).select(*ROUTE, "n", F.col("q")[0].alias("low"), F.col("q")[1].alias("high")), "price-ranges")
    found = stored(_median_within(quotes, ranges).where("typical_price > 0"), "typical-prices")
    missed = ranges.join(found, ROUTE, "left_anti")
    if missed.isEmpty():
        return found
    everything = missed.select(*ROUTE, "n", F.lit(0.0).alias("low"), F.lit(float("inf")).alias("high"))
    return found.unionByName(_median_within(quotes, everything))


def bargains(distinct_quotes: DataFrame, share: float = 0.5) -> DataFrame:
    """Quotes at ``share`` of the typical price of their route or less, with that price."""
    quotes = stored(distinct_quotes.where(finite("price") & (F.col("price") > 0)).select(*QUOTE), "quotes")
    typical = typical_prices(quotes)
    return quotes.join(typical, ROUTE).where(F.col("price") <= F.lit(share) * F.col("typical_price")).select(
        *QUOTE, "typical_price")


# Reference SQL (DuckDB, over the raw ``fare_lines`` table) for the quote ingest;
# the tests compare the jobs with it.

def _millis_sql(x: str) -> str:
    from dumpworks.functions.parsing import MAX_EPOCH_MS, MIN_EPOCH_MS
    from dumpworks.operators.markets import int_sql

    ms = int_sql(x, "BIGINT")
    return f"(CASE WHEN {ms} BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS} THEN make_timestamp({ms} * 1000) END)"


def _ingest_flights_sql() -> str:
    from dumpworks.operators.markets import comma_fields_sql, double_sql

    return "WITH " + comma_fields_sql("fare_lines") + f""",
  t AS (SELECT file_name, line_no, len(f) AS k, f[1] AS origin, f[2] AS destination,
               {_millis_sql("f[3]")} AS departure_ts, {_millis_sql("f[4]")} AS return_ts,
               {double_sql("f[5]")} AS price, {_millis_sql("f[6]")} AS observed_ts FROM p)
SELECT file_name, line_no, origin, destination, departure_ts, return_ts, price, observed_ts FROM t
WHERE k = 6 AND departure_ts IS NOT NULL AND return_ts IS NOT NULL AND price IS NOT NULL AND observed_ts IS NOT NULL
"""


INGEST_FLIGHTS_SQL = _ingest_flights_sql()

COUNT_FLIGHTS_SQL = "SELECT 'total' AS key, count(*)::BIGINT AS n FROM (" + INGEST_FLIGHTS_SQL + ") HAVING count(*) > 0"

FARE_BARGAINS_SQL = f"""
WITH q AS (SELECT DISTINCT origin, destination, departure_ts, return_ts, price, observed_ts FROM ({INGEST_FLIGHTS_SQL})
           WHERE isfinite(price) AND price > 0),
  t AS (SELECT origin, destination, quantile_disc(price, 0.5) AS typical_price FROM q GROUP BY ALL)
SELECT q.*, typical_price FROM q JOIN t USING (origin, destination) WHERE price <= 0.5 * typical_price
"""
