"""Predict airfares from earlier quotes: a median price, corrected by one fact of the trip after another.

The model works on logarithms of prices, so each correction is a percentage: of the route, its ends, the lead
time, the length of stay, the weekday and the month. Medians come from counts in narrow price steps. Such counts
are whole numbers, so the same quotes give the same model in whatever order they arrive, and a busy route
sends one row per step instead of all its quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpworks.operators.fares import QUOTE, lead_band
from dumpworks.operators.markets import finite
from dumpworks.plans.workspace import stored

CUT = "2011-10-01 00:00:00+00:00"
STEP = 0.005
"""Width of a price step: half a percent."""

CAUTION = 30
"""A correction seen on this many quotes counts half; on fewer less, on more nearly whole."""

SECONDS_PER_DAY = 86400


def _days(later: str, earlier: str) -> F.Column:
    return F.floor((F.unix_timestamp(later) - F.unix_timestamp(earlier)) / SECONDS_PER_DAY)


def _day_number() -> F.Column:
    return F.floor(F.unix_timestamp("departure_ts") / SECONDS_PER_DAY)


def trip_facts() -> dict[str, F.Column]:
    """What a price may depend on besides the day's market, each as text or a number; NULL has no correction."""
    return {
        "route": F.to_json(F.array("origin", "destination")),
        "origin_fact": F.col("origin"),
        "destination_fact": F.col("destination"),
        "lead": lead_band(_days("departure_ts", "observed_ts")),
        "stay": F.least(_days("return_ts", "departure_ts"), F.lit(30)),
        "weekday": F.pmod(_day_number(), F.lit(7)),
        "month": F.month(F.date_from_unix_date(_day_number().cast("int"))),
    }


def typical(rows: DataFrame, fact: str) -> DataFrame:
    """``fact, correction``: the median of ``rest`` for each value of the fact, drawn towards 0 where quotes are few."""
    counts = rows.where(F.col(fact).isNotNull()).groupBy(fact, F.floor(F.col("rest") / STEP).alias("step")).agg(
        F.count(F.lit(1)).alias("c"))
    own = Window.partitionBy(fact)
    middle = counts.select(fact, "step", F.sum("c").over(own.orderBy("step")).alias("so_far"), F.sum("c").over(own).alias("n")).where(
        F.col("so_far") * 2 >= F.col("n")).groupBy(fact, "n").agg(F.min("step").alias("step"))
    return middle.select(fact, ((F.col("step") + 0.5) * STEP * F.col("n") / (F.col("n") + CAUTION)).alias("correction"))


def _corrected(rows: DataFrame, fact: str, corrections: DataFrame) -> DataFrame:
    """``rows`` with the correction taken off ``rest``; a value never seen before has none."""
    joined = rows.join(corrections, fact, "left")
    return joined.withColumn("rest", F.col("rest") - F.coalesce("correction", F.lit(0.0))).drop("correction")


def forecast(distinct_quotes: DataFrame, cut: str = CUT) -> DataFrame:
    """Every quote observed at or after ``cut``, or at no known time, with its ``predicted_price``.

    Only quotes observed before ``cut`` are learnt from; a fifth of them, chosen by hash, is held back, and a fact's
    corrections are used only if they bring these closer. Without any earlier quote the prediction is NULL.
    """
    quotes = distinct_quotes.where(finite("price") & (F.col("price") > 0)).select(*QUOTE)
    facts = trip_facts()
    earlier = F.coalesce(F.col("observed_ts") < F.lit(cut).cast("timestamp"), F.lit(False))
    quotes = stored(quotes.select("*", earlier.alias("earlier"), *[c.alias(n) for n, c in facts.items()]), "fare-facts")
    held_back = F.pmod(F.xxhash64(*QUOTE), F.lit(5)) == 0
    known = quotes.where("earlier").select(*facts, F.log("price").alias("rest"), held_back.alias("held_back"))

    everything = known.groupBy(F.floor(F.col("rest") / STEP).alias("step")).agg(F.count(F.lit(1)).alias("c"))
    total = everything.agg(F.sum("c")).first()[0] or 0
    so_far = everything.withColumn("so_far", F.sum("c").over(Window.orderBy("step")))  # one row per price step
    base = so_far.where(F.col("so_far") * 2 >= total).agg((F.min("step") + 0.5) * STEP)
    first = base.first()[0]
    later = quotes.where("not earlier").withColumn("rest", F.lit(0.0) if first is not None else F.lit(None).cast("double"))
    if first is not None:
        rest = known.withColumn("rest", F.col("rest") - first)
        for fact in facts:
            corrections = stored(typical(rest.where("not held_back"), fact), "corrections")
            after = _corrected(rest.withColumn("before", F.col("rest")), fact, corrections)
            gain = (F.abs("before") - F.abs("rest")) * 1e6
            if (after.where("held_back").agg(F.sum(gain.cast("long"))).first()[0] or 0) > 0:
                rest = after.drop("before")
                later = _corrected(later, fact, corrections)
    return later.select(*QUOTE, F.exp(F.lit(first).cast("double") - F.col("rest")).alias("predicted_price"))
