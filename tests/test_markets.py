"""Market reports on made-up dividend and price lines, plus brute-force checks on the dump tables."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from dumpworks.operators import ingest as ing
from dumpworks.operators import markets as mk
from dumpworks.plans import markets as jobs
from dumpworks.plans import reports
from dumpworks.plans.sinks import read_key_values
from tests.conftest import lines_frame
from tests.test_ingest import DIVIDEND_LINES


def dividends(spark, lines=DIVIDEND_LINES):
    return ing.accepted(ing.ingest_dividends(lines_frame(spark, lines)))


def test_dividend_stats_floor_and_mean(spark):
    got = {r["symbol"]: (r["max_dividend"], r["avg_dividend"]) for r in mk.dividend_stats(dividends(spark)).collect()}
    assert got == {"AAA": (1.5, 1.0), "BBB": (1.25, 1.25), "CCC": (0.0, -2.0), "DDD": (0.125, 0.125), "HHH": (7.0, 7.0)}


def test_highest_dividend_currency(spark):
    got = {r["symbol"]: r["formatted"] for r in mk.highest_dividend(dividends(spark)).collect()}
    assert got == {"AAA": "$1.50", "BBB": "$1.25", "CCC": "$0.00", "DDD": "$0.12", "HHH": "$7.00"}


def test_best_dividend_stock_rules(spark):
    best = mk.best_dividend_stock(mk.dividend_stats(dividends(spark, DIVIDEND_LINES[:-1]))).collect()
    assert [(r["symbol"], r["formatted"]) for r in best] == [("BBB", "$1.25")]
    only_negative = dividends(spark, ["N,CCC,2010-01-05,-2"])
    assert mk.best_dividend_stock(mk.dividend_stats(only_negative)).count() == 0
    tie = dividends(spark, ["N,ZZZ,2010-01-05,2", "N,YYY,2010-01-05,2", "N,NNN,2010-01-05,NaN", "N,NNN,2010-01-06,9"])
    assert [r["symbol"] for r in mk.best_dividend_stock(mk.dividend_stats(tie)).collect()] == ["YYY"]


def test_nan_spreads_through_the_group(spark):
    d = dividends(spark, ["N,A,2010-01-05,NaN", "N,A,2010-01-06,3"])
    r = mk.dividend_stats(d).first()
    assert math.isnan(r["max_dividend"]) and math.isnan(r["avg_dividend"])
    assert mk.highest_dividend(d).first()["formatted"] == "NaN"


def test_peak_market_cap_and_exchange_count(spark):
    lines = [
        "NASDAQ,AAA,2010-01-04,10,12,9,11.5,1000,11.4",
        "NASDAQ,AAA,2010-01-05,11,13,10,12,500,11.9",
        "NYSE,BBB,2010-01-04,2,3,1,2.5,2000000,2.5",
        "NASDAQ,CCC,2010-01-04,1,1,1,1,2147483648,1",
        "NASDAQ,DDD,2010-01-04,1,1,1,1, 7,1",
        "NASDAQ,EEE,2010-01-04,x,1,1,1,7,1",
        " NASDAQ,FFF",
        "NASDAQ\r",
    ]
    raw = lines_frame(spark, lines)
    prices = ing.accepted(ing.ingest_prices(raw))
    got = {r["symbol"]: r["formatted"] for r in mk.peak_market_cap(prices).collect()}
    assert got == {"AAA": "$11,500.00", "BBB": "$5,000,000.00"}
    assert [tuple(r) for r in mk.count_exchange_lines(raw).collect()] == [("NASDAQ", 6)]


def test_dividend_report_writes_both_outputs(spark, tmp_path):
    ingested = ing.ingest_dividends(lines_frame(spark, DIVIDEND_LINES))
    rows = reports.dividend_report(ingested, str(tmp_path / "stats"), str(tmp_path / "best")).collect()
    assert [r["symbol"] for r in rows if r["best"]] == ["HHH"]
    stats = {r["key"]: r["value"] for r in read_key_values(spark, str(tmp_path / "stats")).collect()}
    assert stats["AAA"] == "1.5,1.0" and stats["CCC"] == "0.0,-2.0"
    best = [tuple(r) for r in read_key_values(spark, str(tmp_path / "best")).collect()]
    assert best == [("HHH", "$7.00")]


def test_dividend_report_refuses_output_inside_input(spark, tmp_path):
    ingested = ing.ingest_dividends(lines_frame(spark, DIVIDEND_LINES))
    try:
        reports.dividend_report(ingested, str(tmp_path / "in" / "stats"), str(tmp_path / "b"), inputs=(str(tmp_path / "in"),))
    except ValueError:
        return
    raise AssertionError("expected a refusal")


def test_roundtrip_equals_direct_stats(spark, sf01, tmp_path):
    ingested = jobs.ingested(spark, sf01, "dividend_lines")
    rows, bad = reports.dividend_stats_roundtrip(spark, ingested, str(tmp_path / "kv"))
    direct = reports.mark_best(jobs.dividend_stats(spark, sf01))
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, direct.collect()))
    assert bad.count() == 0


def test_merge_and_windows_against_pandas(spark, sf01):
    prices = jobs.ingested(spark, sf01, "price_lines").where("_error IS NULL").toPandas()
    prices = prices.sort_values(["file_mtime", "file_name", "line_no"])
    want = prices.groupby(["exchange", "symbol", "date"], as_index=False).tail(1)
    got = jobs.merge_price_corrections(spark, sf01).toPandas()
    key = ["exchange", "symbol", "date"]
    m = want.merge(got, on=key, suffixes=("_w", "_g"))
    assert len(m) == len(want) == len(got)
    assert (m["line_no_w"] == m["line_no_g"]).all() and (m["file_name_w"] == m["file_name_g"]).all()

    ma = jobs.moving_average_close(spark, sf01).toPandas().sort_values(key)
    g = want.sort_values(key).groupby(["exchange", "symbol"])["close"]
    expect = g.transform(lambda s: s.rolling(20, min_periods=1).mean()).to_numpy()
    assert ((ma["avg_close_20"].to_numpy() - expect).__abs__() <= 1e-9 * expect.__abs__().clip(1)).all()

    ret = jobs.daily_returns(spark, sf01).toPandas().sort_values(key)
    prev = g.shift(1).to_numpy()
    want_ret = [None if (p is None or pd.isna(p) or p == 0) else c / p - 1 for c, p in zip(want.sort_values(key)["close"], prev)]
    for a, b in zip(ret["daily_return"], want_ret):
        assert (b is None and pd.isna(a)) or abs(a - b) <= 1e-12 * max(1, abs(b))


def test_symbol_trading_span_weekdays(spark):
    rows = [("X", "S", dt.date(2011, 1, 3), 1.0), ("X", "S", dt.date(2011, 1, 5), 1.0), ("X", "S", dt.date(2011, 1, 15), 1.0)]
    df = spark.createDataFrame(rows, "exchange string, symbol string, date date, close double")
    r = mk.symbol_trading_span(df).first()
    # Weekdays 2011-01-03 .. 2011-01-15: 10; rows on weekdays: 2 (the 15th is a Saturday).
    assert (r["trading_days"], r["missing_weekdays"]) == (3, 8)


def test_restated_closes_audit(spark):
    first = lines_frame(spark, ["N,AAA,2010-01-04,1,1,1,10,5,1", "N,BBB,2010-01-04,1,1,1,7,5,1"], "a.csv", "2012-01-01 00:00:00")
    later = lines_frame(spark, ["N,AAA,2010-1-4,1,1,1,11,5,1", "N,BBB,2010-01-04,1,1,1,7,5,1"], "a_corrections.csv", "2012-02-01 00:00:00")
    prices = ing.accepted(ing.ingest_prices(first.unionByName(later)))
    got = [tuple(r) for r in mk.corrected_price_changes(prices).collect()]
    assert got == [("N", "AAA", dt.date(2010, 1, 4), 10.0, 11.0, 2)]
    merged = {r["symbol"]: (r["close"], r["file_name"]) for r in mk.merge_prices(prices).collect()}
    assert merged == {"AAA": (11.0, "a_corrections.csv"), "BBB": (7.0, "a_corrections.csv")}


def test_dividend_yield_brute_force(spark, sf01):
    div = jobs.ingest_dividends(spark, sf01).toPandas()
    merged = jobs.merged_prices(spark, sf01).toPandas()
    key = ["exchange", "symbol", "date"]
    want = div[key + ["dividend"]].drop_duplicates().merge(merged[key + ["close"]], on=key)
    got = jobs.dividend_yield(spark, sf01).toPandas()
    assert len(got) == len(want)
    m = got.merge(want, on=key + ["dividend"], suffixes=("", "_w"))
    assert (m["close"] == m["close_w"]).all()
    nz = m["close"] != 0
    assert np.allclose(m.loc[nz, "dividend_yield"], m.loc[nz, "dividend"] / m.loc[nz, "close"])
