"""Airfare predictions, on made-up quotes and on the dumps."""

import datetime as dt
import math
import random

from dumpworks.operators.forecast import forecast
from dumpworks.plans import fares as jobs

QUOTES = "origin string, destination string, departure_ts timestamp, return_ts timestamp, price double, observed_ts timestamp"


def quote(route, observed, price, lead=20, stay=7):
    leave = observed + dt.timedelta(lead)
    return (*route, leave, leave + dt.timedelta(stay), price, observed)


def made_up(n, seed=2):
    """Long routes cost four times as much as short ones, and late bookings twice as much as early ones."""
    rnd = random.Random(seed)
    found = []
    for _ in range(n):
        route, lead = rnd.choice([("AAA", "BBB", 100), ("AAA", "CCC", 400)]), rnd.choice([3, 40])
        price = route[2] * (2 if lead == 3 else 1) * rnd.uniform(0.9, 1.1)
        found.append(quote(route[:2], dt.datetime(2011, 8, 1) + dt.timedelta(hours=rnd.randrange(2400)), price, lead))
    return found


def test_planted_prices_are_learnt(spark):
    found = forecast(spark.createDataFrame(made_up(3000), QUOTES)).collect()
    assert len(found) > 500 and all(r["observed_ts"] >= dt.datetime(2011, 10, 1) for r in found)
    assert sum(abs(r["predicted_price"] / r["price"] - 1) for r in found) / len(found) < 0.1


def test_later_prices_change_no_prediction(spark):
    quotes = made_up(600)
    changed = [(*q[:4], q[4] * 3, q[5]) if q[5] >= dt.datetime(2011, 10, 1) else q for q in quotes]
    one, two = (sorted((*r[:4], r[5], r[6]) for r in map(tuple, forecast(spark.createDataFrame(q, QUOTES)).collect()))
                for q in (quotes, changed[::-1]))
    assert one == two


def test_odd_quotes(spark):
    late, early = dt.datetime(2011, 11, 1), dt.datetime(2011, 1, 1)
    odd = [quote(("X", "Y"), late, 5.0), (None, None, None, None, 7.0, None), quote(("X", "Y"), late, math.nan), quote(("X", "Y"), late, -1.0)]
    assert [r["predicted_price"] for r in forecast(spark.createDataFrame(odd, QUOTES)).collect()] == [None, None]
    found = forecast(spark.createDataFrame([*odd, quote(("A", "B"), early, 50.0)], QUOTES)).collect()
    assert len(found) == 2 and all(49 < r["predicted_price"] < 51 for r in found)


def test_no_worse_than_the_median(spark, sf01):
    import statistics

    found = jobs.fare_forecast(spark, sf01).collect()
    earlier = jobs.dedupe_fare_quotes(spark, sf01).where("price > 0 AND price < double('inf') AND observed_ts < '2011-10-01'")
    median = statistics.median(r[0] for r in earlier.select("price").collect())
    assert sum(abs(r["predicted_price"] - r["price"]) for r in found) <= 1.02 * sum(abs(median - r["price"]) for r in found)
