"""Stock price and dividend reports.

All per-symbol statistics are one hash aggregate with partial (map-side)
aggregation, so a symbol that holds a third of all rows costs one partial row per
input partition, not one task's worth of rows. Keys are compared exactly as parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpworks.functions.parsing import strip_line_end, usd
from dumpworks.operators.ingest import PRICE_COLUMNS

PRICE_KEY = ["exchange", "symbol", "date"]


def finite(c: str) -> F.Column:
    return ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))


def floored_max(c: str) -> F.Column:
    """Greatest value of a group, never below zero; NaN anywhere makes it NaN."""
    return F.greatest(F.max(c), F.lit(0.0))


def count_records(valid: DataFrame) -> DataFrame:
    """``('total', n)`` over accepted rows; no row at all when there are none."""
    return valid.groupBy(F.lit("total").alias("key")).agg(F.count(F.lit(1)).alias("n"))


def dividend_statistics() -> list[F.Column]:
    """The highest dividend of a group floored at zero, and the plain mean."""
    return [floored_max("dividend").alias("max_dividend"), F.avg("dividend").alias("avg_dividend")]


def dividend_stats(dividends: DataFrame) -> DataFrame:
    """Per symbol: the highest dividend floored at zero and the plain mean."""
    return dividends.groupBy("symbol").agg(*dividend_statistics())


def best_dividend_stock(stats: DataFrame) -> DataFrame:
    """The symbol with the highest positive average dividend; ties to the smallest symbol.

    NaN never qualifies (Spark orders NaN above every number, so it is excluded
    explicitly). Plans as a per-partition top 1 and a single-row merge.
    """
    cand = stats.where((F.col("avg_dividend") > 0) & ~F.isnan("avg_dividend"))
    top = cand.orderBy(F.desc("avg_dividend"), F.asc("symbol")).limit(1)
    return top.select("symbol", "avg_dividend", usd("avg_dividend").alias("formatted"))


def highest_dividend(dividends: DataFrame) -> DataFrame:
    """Per symbol: the highest dividend floored at zero, as currency text."""
    agg = dividends.groupBy("symbol").agg(floored_max("dividend").alias("max_dividend"))
    return agg.withColumn("formatted", usd("max_dividend"))


def with_market_cap(prices: DataFrame) -> DataFrame:
    """Add ``market_cap = close * volume``: the day's traded value."""
    return prices.withColumn("market_cap", F.col("close") * F.col("volume").cast("double"))


def peak_market_cap(prices: DataFrame) -> DataFrame:
    """Per symbol: the largest daily traded value, floored at zero, as currency text."""
    agg = with_market_cap(prices).groupBy("symbol").agg(floored_max("market_cap").alias("max_market_cap"))
    return agg.withColumn("formatted", usd("max_market_cap"))


def exchange_lines(lines: DataFrame, exchange: str = "NASDAQ") -> DataFrame:
    """Raw lines whose text before the first comma equals ``exchange`` exactly."""
    first = F.substring_index(strip_line_end(F.col("value")), ",", 1)
    return lines.where(first == F.lit(exchange)).select("file_name", "line_no", "value")


def count_exchange_lines(lines: DataFrame, exchange: str = "NASDAQ") -> DataFrame:
    """``(exchange, n)`` over :func:`exchange_lines`; no row when none match."""
    return exchange_lines(lines, exchange).groupBy(F.lit(exchange).alias("exchange")).agg(
        F.count(F.lit(1)).alias("n")
    )


def merge_prices(prices: DataFrame, keep_mtime: bool = False, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per (exchange, symbol, date), and per ``within``: the line of the latest-landed file.

    Ties go to the greatest file name, then line number. A ``max`` over an ordered
    struct is an aggregate, so it combines map-side before the shuffle and a
    restated or resent day never needs a window over its whole key.
    """
    order = F.struct("file_mtime", "file_name", "line_no", *[c for c in PRICE_COLUMNS if c not in PRICE_KEY])
    win = prices.groupBy(*PRICE_KEY, *within).agg(F.max(order).alias("w"))
    return win.select(
        *PRICE_KEY, *within,
        *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS if c not in PRICE_KEY],
        F.col("w.file_name").alias("file_name"),
        F.col("w.line_no").alias("line_no"),
        *([F.col("w.file_mtime").alias("file_mtime")] if keep_mtime else []),
    )


def corrected_price_changes(prices: DataFrame) -> DataFrame:
    """Restated days whose first and final close differ, with the number of files involved."""
    order = F.struct("file_mtime", "file_name", "line_no", "close")
    g = prices.groupBy(*PRICE_KEY).agg(
        F.min(order).alias("first"), F.max(order).alias("last"), F.count_distinct("file_name").alias("versions")
    )
    return g.where((F.col("versions") >= 2) & (F.col("first.close") != F.col("last.close"))).select(
        *PRICE_KEY,
        F.col("first.close").alias("first_close"),
        F.col("last.close").alias("final_close"),
        "versions",
    )


def daily_returns(merged: DataFrame) -> DataFrame:
    """Close-to-close return against the stock's previous trading day."""
    w = Window.partitionBy("exchange", "symbol").orderBy("date")
    prev = merged.select(
        *PRICE_KEY, "close", F.lag("date").over(w).alias("prev_date"), F.lag("close").over(w).alias("prev_close")
    )
    ret = F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1)
    # NaN != 0 is true in Spark, so a NaN previous close still yields NaN, as in double arithmetic.
    return prev.withColumn("daily_return", ret)


def moving_average_close(merged: DataFrame, days: int = 20) -> DataFrame:
    """Mean close over the row and up to ``days - 1`` earlier trading rows of the stock."""
    w = Window.partitionBy("exchange", "symbol").orderBy("date").rowsBetween(-(days - 1), 0)
    return merged.select(
        *PRICE_KEY,
        "close",
        F.avg("close").over(w).alias(f"avg_close_{days}"),
        F.count(F.lit(1)).over(w).cast("int").alias("window_rows"),
    )


def traded_value_by_exchange_day(merged: DataFrame) -> DataFrame:
    """Total traded value and number of quoted stocks per exchange and day."""
    return merged.groupBy("exchange", "date").agg(
        F.sum(F.col("close") * F.col("volume").cast("double")).alias("traded_value"),
        F.count(F.lit(1)).alias("symbols"),
    )


def _weekdays_before(d: F.Column) -> F.Column:
    """Monday-to-Friday dates from 0001-01-01 (a Monday) up to the day before ``d``."""
    n = F.datediff(d, F.lit("0001-01-01").cast("date")).cast("long")
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def symbol_trading_span(merged: DataFrame) -> DataFrame:
    """First and last trading day, trading days and weekdays without a row, per stock."""
    weekday = ~F.dayofweek("date").isin(1, 7)
    g = merged.groupBy("exchange", "symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("trading_days"),
        F.count_if(weekday).alias("weekday_rows"),
    )
    span = _weekdays_before(F.date_add("last_date", 1)) - _weekdays_before(F.col("first_date"))
    return g.select(
        "exchange", "symbol", "first_date", "last_date", "trading_days",
        (span - F.col("weekday_rows")).cast("long").alias("missing_weekdays"),
    )


def traded_value_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of traded value per exchange.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), so a huge exchange never gathers its values in one task.
    """
    v = with_market_cap(prices).where(~F.isnan("market_cap"))
    q = F.percentile_approx("market_cap", [0.5, 0.9, 0.99], accuracy)
    g = v.groupBy("exchange").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("exchange", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def dividend_yield(dividends: DataFrame, merged: DataFrame) -> DataFrame:
    """Each distinct dividend against the close of its stock on the payment date."""
    d = dividends.select(*PRICE_KEY, "dividend").distinct()
    j = d.join(merged.select(*PRICE_KEY, "close"), on=PRICE_KEY, how="inner")
    return j.select(
        *PRICE_KEY, "dividend", "close",
        F.when(F.col("close") != 0, F.col("dividend") / F.col("close")).alias("dividend_yield"),
    )


def total_return(merged: DataFrame, dividends: DataFrame) -> DataFrame:
    """Growth of one share of each stock from its first to its last price, with and without its dividends.

    A dividend buys more shares at the close of the first price date on or after its own date. Prices and
    dividends of a stock are read backwards once, so that each dividend meets the date that follows it without
    being joined to all prices. Closes and dividends that aren't finite and above 0 don't count, a repeated
    dividend counts once, and one on the first price date or outside the prices is ignored.
    """
    stock = ["exchange", "symbol"]
    prices = merged.where(finite("close") & (F.col("close") > 0)).select(
        *stock, "date", "close", F.lit(None).cast("double").alias("dividend"))
    paid = dividends.where(finite("dividend") & (F.col("dividend") > 0)).select(*PRICE_KEY, "dividend").distinct()
    events = prices.unionByName(paid.withColumn("close", F.lit(None).cast("double")))
    # Of a date's events the price comes first when read backwards, so that a dividend of that date meets it.
    onward = Window.partitionBy(*stock).orderBy(F.desc("date"), F.col("close").isNull())
    priced = F.when(F.col("close").isNotNull(), F.struct("date", "close"))
    bought = events.select(
        *stock, "dividend", F.last(priced, ignorenulls=True).over(onward).alias("at"),
        F.min(F.when(F.col("close").isNotNull(), F.col("date"))).over(Window.partitionBy(*stock)).alias("first_date"),
    ).where(F.col("at").isNotNull())
    days = bought.groupBy(*stock, "first_date", "at").agg(F.sum("dividend").alias("paid"), F.count("dividend").alias("n"))
    later = F.col("at.date") > F.col("first_date")
    factor = F.when(later, 1 + F.coalesce("paid", F.lit(0.0)) / F.col("at.close")).otherwise(1.0)
    return days.groupBy(*stock).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum(F.when(later, F.col("n")).otherwise(0)).alias("dividends"),
        F.product(factor).alias("shares"),
    ).select(
        *stock, F.col("first.date").alias("first_date"), F.col("last.date").alias("last_date"), "dividends",
        (F.col("last.close") / F.col("first.close")).alias("price_growth"),
        (F.col("shares") * F.col("last.close") / F.col("first.close")).alias("total_growth"),
    )


def traded_value_subtotals(merged: DataFrame) -> DataFrame:
    """Traded value, stocks and trading days per day, month, year and in total, by exchange and for all together.

    Rows are first added up per exchange and day and per stock and month. All levels then come from these two
    smaller tables, in one pass over each. ``exchange`` is NULL for the whole market, ``period_start`` for the total.
    """
    rows = merged.where(finite("close"))
    levels = {"month": F.trunc("date", "month"), "year": F.trunc("date", "year")}
    daily = rows.groupBy("exchange", "date").agg(
        F.sum(F.col("close") * F.col("volume").cast("double")).alias("value"), F.count(F.lit(1)).alias("stocks"))
    monthly = rows.select("exchange", "symbol", levels["month"].alias("date")).distinct()

    def at_all_levels(table: DataFrame, periods: list[str], *sums: F.Column) -> DataFrame:
        wide = table.select("*", F.col("exchange").alias("market"), F.col("date").alias("day"), *[c.alias(n) for n, c in levels.items()])
        sets = [[F.col(c) for c in (*place, *period)] for place in (["market"], []) for period in [[p] for p in periods] + [[]]]
        columns = ["market", *periods]
        grouped = wide.groupingSets(sets, *columns).agg(
            *[(F.grouping(c) == 0).alias(f"by_{c}") for c in columns], *sums)
        period = F.lit("all")
        for name in periods:
            period = F.when(F.col(f"by_{name}"), name).otherwise(period)
        return grouped.select(
            F.when(F.col("by_market"), F.col("market")).alias("exchange"), "by_market", period.alias("period"),
            F.coalesce(*periods).alias("period_start"), *grouped.columns[2 * len(columns):])

    values = at_all_levels(daily, ["day", "month", "year"], F.sum("value").alias("traded_value"), F.sum("stocks").alias("stocks"),
                           F.count_distinct("date").alias("trading_days"))
    stocks = at_all_levels(monthly, ["month", "year"], F.count_distinct("exchange", "symbol").alias("symbols"))
    same = [values[c].eqNullSafe(stocks[c]) for c in ("exchange", "by_market", "period", "period_start")]
    return values.join(stocks, same, "left").select(
        values["exchange"], values["period"], values["period_start"], "traded_value",
        F.coalesce("symbols", "stocks").alias("symbols"), "trading_days")


# Reference SQL (DuckDB, over the raw ``price_lines`` table) for the exchange-line
# jobs; the tests compare the jobs with it.

EXCHANGE_LINES_SQL = r"""
SELECT file_name, line_no, value FROM price_lines
WHERE split_part(regexp_replace(value, '\r$', ''), ',', 1) = 'NASDAQ'
"""

COUNT_EXCHANGE_LINES_SQL = r"""
SELECT 'NASDAQ' AS exchange, count(*)::BIGINT AS n FROM price_lines
WHERE split_part(regexp_replace(value, '\r$', ''), ',', 1) = 'NASDAQ'
HAVING count(*) > 0
"""

# Accepted comma lines: one trailing CR dropped, fields split on commas with
# trailing empty fields dropped; then Java-style number and lenient date rules.
_JAVA_BLANKS_SQL = "||".join(f"chr({i})" for i in range(1, 33))


def comma_fields_sql(table: str) -> str:
    """CTE fragment ``p(file_name, line_no, file_mtime, f)``: the split fields of each line of ``table``."""
    return rf"""
  l AS (SELECT file_name, line_no, file_mtime, regexp_replace(value, '\r$', '') AS v FROM {table}),
  p AS (SELECT file_name, line_no, file_mtime,
               CASE WHEN regexp_full_match(v, ',+') THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS f FROM l)"""


def double_sql(x: str) -> str:
    """DuckDB expression reading ``x`` as Java's Double.parseDouble would, NULL otherwise."""
    t = f"trim({x}, {_JAVA_BLANKS_SQL})"
    pattern = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    return f"(CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END)"


def int_sql(x: str, kind: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {kind}) END)"


def date_sql(x: str) -> str:
    """DuckDB expression for the lenient ``yyyy-MM-dd`` prefix rule."""
    pat = r"^[ \t]*([0-9]+)-([0-9]+)-([0-9]+)"
    y, m, d = (f"regexp_extract({x}, '{pat}', {i})" for i in (1, 2, 3))
    raw = (
        f"(CASE WHEN length({y}) BETWEEN 1 AND 5 AND length({m}) BETWEEN 1 AND 2 AND length({d}) BETWEEN 1 AND 2 "
        f"AND CAST({y} AS INTEGER) <= 9999 THEN CAST(make_date(CAST({y} AS INTEGER), 1, 1) "
        f"+ to_months(CAST({m} AS INTEGER) - 1) + to_days(CAST({d} AS INTEGER) - 1) AS DATE) END)"
    )
    return f"(CASE WHEN year({raw}) BETWEEN 1 AND 9999 THEN {raw} END)"


_PRICE_ROWS_SQL = "WITH " + comma_fields_sql("price_lines") + f""",
  t AS (SELECT file_name, line_no, len(f) AS k, f[1] AS exchange, f[2] AS symbol, {date_sql("f[3]")} AS date,
               {double_sql("f[4]")} AS open, {double_sql("f[5]")} AS high, {double_sql("f[6]")} AS low,
               {double_sql("f[7]")} AS close, {int_sql("f[8]")} AS volume, {double_sql("f[9]")} AS adj_close FROM p)
"""

INGEST_PRICES_SQL = _PRICE_ROWS_SQL + """
SELECT file_name, line_no, exchange, symbol, date, open, high, low, close, volume, adj_close FROM t
WHERE k = 9 AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL AND adj_close IS NOT NULL
"""

COUNT_PRICES_SQL = (
    "SELECT 'total' AS key, count(*)::BIGINT AS n FROM (" + INGEST_PRICES_SQL + ") HAVING count(*) > 0"
)

INGEST_DIVIDENDS_SQL = "WITH " + comma_fields_sql("dividend_lines") + f""",
  t AS (SELECT file_name, line_no, len(f) AS k, f[1] AS exchange, f[2] AS symbol, {date_sql("f[3]")} AS date,
               {double_sql("f[4]")} AS dividend FROM p)
SELECT file_name, line_no, exchange, symbol, date, dividend FROM t
WHERE k = 4 AND date IS NOT NULL AND dividend IS NOT NULL
"""

_MERGED_PRICES_SQL = _PRICE_ROWS_SQL.rstrip() + """,
  m AS (SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY exchange, symbol, date
                              ORDER BY l.file_mtime DESC, file_name COLLATE "binary" DESC, line_no DESC) AS place
                       FROM t JOIN l USING (file_name, line_no)
                       WHERE k = 9 AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                         AND close IS NOT NULL AND volume IS NOT NULL AND adj_close IS NOT NULL) WHERE place = 1)
"""

TRADED_VALUE_SUBTOTALS_SQL = _MERGED_PRICES_SQL + """,
  r AS (SELECT exchange, symbol, date, date_trunc('month', date)::DATE AS month, date_trunc('year', date)::DATE AS year,
               close * volume AS value FROM m WHERE isfinite(close))
SELECT CASE WHEN grouping(exchange) = 0 THEN exchange END AS exchange,
       CASE WHEN grouping(date) = 0 THEN 'day' WHEN grouping(month) = 0 THEN 'month'
            WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS period,
       coalesce(date, month, year) AS period_start, sum(value) AS traded_value,
       count(DISTINCT (exchange, symbol))::BIGINT AS symbols, count(DISTINCT r.date)::BIGINT AS trading_days
FROM r GROUP BY GROUPING SETS ((exchange, date), (exchange, month), (exchange, year), (exchange), (date), (month), (year), ())
HAVING count(*) > 0
"""
