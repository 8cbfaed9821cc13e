"""Fare reports against pandas recomputations over the accepted quotes of the dump table."""

import math

import numpy as np
import pandas as pd
import pytest

from dumpworks.operators import fares as fr
from dumpworks.operators.dumps import valid
from dumpworks.plans import fares


@pytest.fixture(scope="module")
def quotes(spark, sf01):
    return valid(spark, sf01, "fare_lines").toPandas()


QUOTE = ["origin", "destination", "departure_ts", "return_ts", "price", "observed_ts"]


def distinct(quotes):
    q = quotes.copy()
    q["price_key"] = q["price"].fillna(np.inf * 0).astype(str)
    return q.groupby(["origin", "destination", "departure_ts", "return_ts", "price_key", "observed_ts"], as_index=False).agg(
        price=("price", "first"), copies=("file_name", "size"), first_file=("file_name", "min")
    )


def test_dedupe_counts(spark, sf01, quotes):
    got = fares.dedupe_fare_quotes(spark, sf01).toPandas()
    want = distinct(quotes)
    assert len(got) == len(want)
    assert got["copies"].sum() == len(quotes)
    assert sorted(got["first_file"]) == sorted(want["first_file"])


def test_cheapest_by_route_day(spark, sf01, quotes):
    d = distinct(quotes)
    d = d[~d["price"].isna()].copy()
    d["departure_day"] = d["departure_ts"].dt.date
    rows = {}
    for key, g in d.groupby(["origin", "destination", "departure_day"]):
        m = g["price"].min()
        rows[key] = (m, len(g), g.loc[g["price"] == m, "observed_ts"].min())
    got = fares.cheapest_fare_by_route_day(spark, sf01).collect()
    assert len(got) == len(rows)
    for r in got:
        m, n, first = rows[(r["origin"], r["destination"], r["departure_day"])]
        assert (r["min_price"], r["quotes"]) == (m, n) and pd.Timestamp(r["first_seen_ts"]) == first


def test_booking_lead_bands(spark, sf01, quotes):
    d = distinct(quotes)
    d = d[np.isfinite(d["price"])]
    lead = np.floor((d["departure_ts"] - d["observed_ts"]).dt.total_seconds() / 86400)
    edges = [(-math.inf, 0, "before"), (0, 7, "0-6"), (7, 14, "7-13"), (14, 30, "14-29"), (30, 60, "30-59"),
             (60, 90, "60-89"), (90, 180, "90-179"), (180, math.inf, "180+")]
    want = {}
    for lo, hi, label in edges:
        sel = d[(lead >= lo) & (lead < hi)]
        if len(sel):
            want[label] = (len(sel), sel["price"].min(), sel["price"].max())
    got = {r["band"]: (r["quotes"], r["min_price"], r["max_price"]) for r in fares.fare_by_booking_lead(spark, sf01).collect()}
    assert got == want


def test_origin_month_shares_sum_to_one(spark, sf01, quotes):
    got = fares.quotes_by_origin_month(spark, sf01).toPandas()
    assert got["quotes"].sum() == len(quotes)
    assert np.allclose(got.groupby("month")["share"].sum(), 1.0)


def test_percentiles_within_rank_tolerance(spark, sf01, quotes):
    d = distinct(quotes)
    d = d[np.isfinite(d["price"])]
    groups = {k: np.sort(g["price"].to_numpy()) for k, g in d.groupby(["origin", "destination"])}
    for r in fares.fare_percentiles_by_route_approx(spark, sf01).collect():
        vals = groups[(r["origin"], r["destination"])]
        n = len(vals)
        assert r["n"] == n
        tol = max(1, 0.01 * n)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact = min(max(math.ceil(q * n), 1), n)
            lo = vals[max(1, math.ceil(exact - tol)) - 1]
            hi = vals[min(n, math.floor(exact + tol)) - 1]
            assert lo <= r[col] <= hi


def test_distinct_destinations_within_five_percent(spark, sf01, quotes):
    exact = quotes.groupby("origin")["destination"].nunique()
    for r in fares.distinct_destinations_approx(spark, sf01).collect():
        assert abs(r["est_destinations"] - exact[r["origin"]]) <= 0.05 * exact[r["origin"]]


def test_price_changes_on_made_up_trips(spark):
    import datetime as dt

    from dumpworks.operators.fares import price_changes

    t0 = dt.datetime(2011, 1, 1)
    rows = [("A", "B", t0, t0, p, dt.datetime(2010, 12, d)) for p, d in ((100.0, 1), (100.0, 2), (90.0, 3), (95.0, 3), (80.0, 5))]
    df = spark.createDataFrame(rows, "origin string, destination string, departure_ts timestamp, return_ts timestamp, price double, observed_ts timestamp")
    got = [(r["observed_ts"].day, r["prev_price"], r["price"], r["change"]) for r in price_changes(df).orderBy("observed_ts").collect()]
    assert got == [(3, 100.0, 90.0, -10.0), (5, 90.0, 80.0, -10.0)]


def test_bargains_against_exact_medians(spark, sf01, quotes):
    d = distinct(quotes)
    d = d[(d["price"] > 0) & (d["price"] < math.inf)]
    want = {}
    for route, prices in d.groupby(["origin", "destination"])["price"]:
        want[route] = sorted(prices)[(len(prices) + 1) // 2 - 1]
    typical = pd.Series([want[r] for r in zip(d["origin"], d["destination"])], d.index)
    got = fares.fare_bargains(spark, sf01).toPandas()
    assert len(got) == (d["price"] <= 0.5 * typical).sum() > 0
    assert all(want[o, t] == p for o, t, p in zip(got["origin"], got["destination"], got["typical_price"]))


@pytest.mark.parametrize("accuracy", [10_000, 20, 5])
def test_typical_price_of_small_even_and_very_large_routes(spark, accuracy):
    random = np.random.default_rng(accuracy)
    routes = {"one": [5.0], "even": [1.0, 2.0, 3.0, 4.0], "odd": [9.0, 1.0, 4.0], "equal": [7.0] * 50, "two": [1.0] * 5 + [2.0] * 5,
              "large": (random.lognormal(5, 2, 30_000).round(2) + 0.01).tolist(), "huge": [1e-300, 1e300, 1e299]}
    frame = spark.createDataFrame([(r, "x", p) for r, prices in routes.items() for p in prices],
                                  "origin string, destination string, price double").repartition(7)
    got = {r.origin: r.typical_price for r in fr.typical_prices(frame, accuracy).collect()}
    assert got == {r: sorted(prices)[(len(prices) + 1) // 2 - 1] for r, prices in routes.items()}
