"""Total return, traded value and the stored price table, on made-up prices and against recomputation."""

import datetime as dt
import math
import os

import pytest

from dumpworks.operators import markets as mk
from dumpworks.operators.dumps import valid
from dumpworks.plans import markets as jobs

PRICES = "exchange string, symbol string, date date, close double, volume int"
DIVIDENDS = "exchange string, symbol string, date date, dividend double"


def day(n):
    return dt.date(2010, 1, 1) + dt.timedelta(n)


def test_dividends_are_reinvested_on_the_next_price_date(spark):
    prices = [("N", "A", day(n), close, 1) for n, close in ((10, 10.0), (20, 20.0), (30, 40.0), (15, math.nan), (40, -1.0))]
    prices += [("N", "B", day(1), 5.0, 1), ("n", "A", day(1), 5.0, 1), ("n", "A", day(2), 6.0, 1)]
    paid = [(9, 7.0), (10, 7.0), (11, 1.0), (12, 1.0), (12, 1.0), (20, 2.0), (25, 4.0), (31, 9.0), (26, math.inf), (27, -1.0)]
    dividends = [("N", "A", day(n), amount) for n, amount in paid] + [("N", "C", day(1), 1.0)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in mk.total_return(
        spark.createDataFrame(prices, PRICES), spark.createDataFrame(dividends, DIVIDENDS)).collect()}
    shares = (1 + (1 + 1 + 2) / 20) * (1 + 4 / 40)
    assert got["N", "A"][:4] == (day(10), day(30), 4, 4.0) and got["N", "A"][4] == pytest.approx(shares * 4)
    assert got["N", "B"] == (day(1), day(1), 0, 1.0, 1.0) and got["n", "A"][3:] == (1.2, 1.2) and len(got) == 3


def test_total_return_of_the_dumps(spark, sf01):
    prices = jobs.merged_prices(spark, sf01).toPandas()
    prices = prices[(prices["close"] > 0) & (prices["close"] < math.inf)].sort_values("date")
    paid = valid(spark, sf01, "dividend_lines").toPandas()[["exchange", "symbol", "date", "dividend"]].drop_duplicates()
    paid = paid[(paid["dividend"] > 0) & (paid["dividend"] < math.inf)]
    got = {(r.exchange, r.symbol): r for r in jobs.stock_total_return(spark, sf01).collect()}
    groups = prices.groupby(["exchange", "symbol"])
    assert len(got) == len(groups) and sum(r.dividends for r in got.values()) > 0
    for stock, rows in groups:
        dates, closes = rows["date"].tolist(), rows["close"].tolist()
        extra, n = {}, 0
        for date, amount in paid[(paid["exchange"] == stock[0]) & (paid["symbol"] == stock[1])][["date", "dividend"]].itertuples(index=False):
            if dates[0] < date <= dates[-1]:
                at = next(i for i, d in enumerate(dates) if d >= date)
                extra[at] = extra.get(at, 0) + amount
                n += 1
        growth = closes[-1] / closes[0] * math.prod(1 + amount / closes[at] for at, amount in extra.items())
        assert got[stock].dividends == n and got[stock].total_growth == pytest.approx(growth)


def test_subtotals_agree_with_the_daily_report(spark, sf01):
    prices = [("N", "A", day(0), 2.0, 10), ("N", "B", day(0), 1.0, 0), ("N", "A", day(40), 3.0, 10), ("M", "A", day(0), 1.0, -5),
              ("M", "A", day(1), math.nan, 5)]
    frame = spark.createDataFrame(prices, PRICES)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in mk.traded_value_subtotals(frame).collect()}
    assert got[None, "all", None] == (45.0, 3, 2) and got["N", "year", day(0)] == (50.0, 2, 2)
    assert got[None, "day", day(0)] == (15.0, 3, 1) and got["M", "month", day(0)] == (-5.0, 1, 1) and len(got) == 16
    assert mk.traded_value_subtotals(frame.limit(0)).count() == 0
    days = {(r.exchange, r.period_start): (r.traded_value, r.symbols) for r in jobs.traded_value_subtotals(spark, sf01).collect()
            if r.period == "day" and r.exchange is not None}
    want = {(r.exchange, r.date): (r.traded_value, r.symbols) for r in jobs.traded_value_by_exchange_day(spark, sf01).collect()}
    assert days.keys() == want.keys() and all(days[k] == pytest.approx(want[k]) for k in want)


def test_quantiles_of_traded_value(spark):
    frame = spark.createDataFrame([("N", "A", day(i), float(i), 1) for i in range(1, 101)] + [("N", "A", day(0), math.nan, 1)], PRICES)
    assert [tuple(r) for r in mk.traded_value_quantiles(frame).collect()] == [("N", 100, 50.0, 90.0, 99.0)]


def files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{path}/rows") for f in names
            if f.endswith(".parquet")}


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, tmp_path):
    path = str(tmp_path / "prices")
    table = jobs.price_table(spark, path, buckets=16)

    def rows(*closes):
        return spark.createDataFrame([("N", s, day(0), c, 1) for s, c in closes], PRICES)

    assert table.read() is None
    first = [(f"S{i}", float(i)) for i in range(40)] + [("NAN", math.nan)]
    assert table.merge(rows(*first)) == {"inserted": 41, "changed": 0, "unchanged": 0}
    before = files(path)
    assert table.merge(rows(("S1", 1.0), ("NAN", math.nan))) == {"inserted": 0, "changed": 0, "unchanged": 2}
    assert files(path) == before
    assert table.merge(rows(("S1", 5.0), ("S2", 2.0))) == {"inserted": 0, "changed": 1, "unchanged": 1}
    after = files(path)
    assert len(after) == len(before) + 1 and before.items() <= after.items()
    current = {r.symbol: r.close for r in table.read().collect()}
    assert len(current) == 41 and current["S1"] == 5.0 and current["S2"] == 2.0


def test_upkeep_ends_at_the_merged_prices(spark, sf01, tmp_path):
    path = str(tmp_path / "prices")
    log = jobs.price_table_upkeep(spark, sf01, path, buckets=4).collect()
    columns = [c for c in mk.PRICE_COLUMNS]
    table, want = jobs.price_table(spark, path, 4).read().select(*columns), jobs.merged_prices(spark, sf01).select(*columns)
    assert sum(r.inserted for r in log) == table.count() == want.count() and sum(r.changed for r in log) > 0
    assert table.exceptAll(want).count() == 0


def test_deliveries_merged_together_end_as_one_after_the_other(spark, tmp_path):
    together, apart = (jobs.price_table(spark, str(tmp_path / name), buckets=4) for name in ("together", "apart"))
    first = spark.createDataFrame([("N", "A", day(0), 1.0, 1), ("N", "B", day(0), math.nan, 1)], PRICES)
    days = [[("A", 1.0), ("C", 3.0)], [("A", 2.0), ("B", math.nan)], [("A", 1.0), ("C", 3.0)], [("A", 1.0), ("C", 4.0)]]
    rows = [("N", s, day(0), c, 1, i) for i, part in enumerate(days) for s, c in part]
    frame = spark.createDataFrame(rows, PRICES + ", delivery int")
    assert together.merge(first) == apart.merge(first)
    log = {r.delivery: (r.inserted, r.changed, r.unchanged) for r in together.merge_deliveries(frame, "delivery").collect()}
    assert log == {i: tuple(apart.merge(frame.where(f"delivery = {i}").drop("delivery")).values()) for i in range(4)}
    assert log == {0: (1, 0, 1), 1: (0, 1, 1), 2: (0, 1, 1), 3: (0, 1, 1)}
    assert sorted(map(str, together.read().collect())) == sorted(map(str, apart.read().collect()))
    assert len(os.listdir(tmp_path / "together" / "rows")) == 2
