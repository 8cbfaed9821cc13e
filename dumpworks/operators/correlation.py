"""Which stocks move together: Pearson's correlation of daily returns for all pairs of stocks.

Stocks are dealt into groups, and every two groups meet in one task. There the sums behind all
correlations are matrix products over the days, so no row is ever made for a pair and a day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpworks.operators.markets import finite
from dumpworks.plans.workspace import stored

STOCK = ["exchange", "symbol"]
DAYS_AT_ONCE = 2048
"""Days of the matrices that a task multiplies in one step."""

UNSURE = 1e-6
"""A variance below this share of the sum of squares is rounding in part; such pairs are computed day by day."""


class Series:
    """The returns of some stocks, in order of exchange and symbol: one row a stock, one column a day."""

    def __init__(self, names: list[tuple[str, str]], days: list[np.ndarray], returns: list[np.ndarray]):
        order = sorted(range(len(names)), key=names.__getitem__)
        self.names = [names[i] for i in order]
        self.days, self.returns = [days[i] for i in order], [returns[i] for i in order]
        self.stock = np.repeat(np.arange(len(order)), [len(d) for d in self.days])
        self.day = np.concatenate(self.days)
        # Around its middle and at unit size a return loses no digits in sums of squares.
        middle = [r - np.median(r) for r in self.returns]
        self.scaled = np.concatenate([m / np.abs(m).max() for m in middle])

    def matrices(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled returns on these sorted days, and 1 where there is one."""
        at = np.minimum(np.searchsorted(days, self.day), len(days) - 1)
        found = days[at] == self.day
        values, known = np.zeros((2, len(self.names), len(days)))
        values[self.stock[found], at[found]] = self.scaled[found]
        known[self.stock[found], at[found]] = 1
        return values, known


def _by_day(a: Series, i: int, b: Series, j: int) -> float:
    """The correlation of two stocks from their common days themselves; NaN if either return never changes."""
    _, one, two = np.intersect1d(a.days[i], b.days[j], assume_unique=True, return_indices=True)
    x, y = a.returns[i][one], b.returns[j][two]
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / np.sqrt(x @ x) / np.sqrt(y @ y))


def correlations(a: Series, b: Series, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each stock of ``a`` with each of ``b``; NaN where a pair doesn't count."""
    n, x, y, xx, yy, xy = np.zeros((6, len(a.names), len(b.names)))
    common = np.intersect1d(a.day, b.day)
    for start in range(0, len(common), DAYS_AT_ONCE):
        days = common[start:start + DAYS_AT_ONCE]
        (va, ka), (vb, kb) = a.matrices(days), b.matrices(days)
        n += ka @ kb.T
        x += va @ kb.T
        y += ka @ vb.T
        xx += va ** 2 @ kb.T
        yy += ka @ (vb ** 2).T
        xy += va @ vb.T
    counts = n >= max(min_days, 2)
    n1 = np.maximum(n, 1)
    var_x, var_y = xx - x * x / n1, yy - y * y / n1
    sure = (var_x > UNSURE * xx) & (var_y > UNSURE * yy)
    found = np.full(n.shape, np.nan)
    plain = counts & sure
    found[plain] = ((xy - x * y / n1)[plain] / np.sqrt(var_x[plain]) / np.sqrt(var_y[plain]))
    for i, j in zip(*np.nonzero(counts & ~sure), strict=True):
        if a is not b or i < j:
            found[i, j] = _by_day(a, i, b, j)
    return n.astype(np.int64), np.round(np.clip(found, -1, 1), 6) + 0.0


def _best(a: Series, b: Series, days: np.ndarray, found: np.ndarray, k: int) -> list[tuple]:
    """Each stock of ``a`` with its ``k`` best in ``b``; ties in the order of ``b``."""
    order = np.argsort(-found, axis=1, kind="stable")[:, :k]  # NaN comes last
    return [(*a.names[i], *b.names[j], int(days[i, j]), float(found[i, j]))
            for i, row in enumerate(order) for j in row if not np.isnan(found[i, j])]


def most_correlated(returns: DataFrame, min_days: int = 250, k: int = 5, task_stocks: int = 500) -> DataFrame:
    """For each stock the ``k`` others whose ``daily_return`` correlates most with its own.

    ``returns`` holds ``exchange, symbol, date, prev_date, daily_return``, one row per stock and date. Two stocks
    are compared over the rows equal in both dates. Pairs with fewer than ``min_days`` of them don't count, nor
    those in which one return is the same on all. Correlations are rounded to 6 decimals; ties go by exchange, then
    symbol. A task holds two groups of about ``task_stocks`` stocks, each at most one row per trading day.
    """
    day = F.unix_date("date").cast("long") * F.lit(2 ** 32) + F.unix_date("prev_date")
    rows = returns.where(finite("daily_return")).select(*STOCK, F.struct(day.alias("day"), "daily_return").alias("r"))
    series = rows.groupBy(*STOCK).agg(F.collect_list("r").alias("r")).select(
        *STOCK, F.col("r.day").alias("days"), F.col("r.daily_return").alias("returns"))
    series = stored(series.where((F.size("days") >= min_days) & (F.array_min("returns") < F.array_max("returns"))), "returns")
    groups = -(-series.count() // task_stocks)
    own = F.pmod(F.xxhash64(*STOCK), F.lit(max(groups, 1)))
    dealt = series.withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1)))).select(
        F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "part", *STOCK, "days", "returns")

    def compare(table: pa.Table) -> pa.Table:
        names = list(zip(table["exchange"].to_pylist(), table["symbol"].to_pylist(), strict=True))
        days = [d.values.to_numpy() for d in table["days"]]
        values = [r.values.to_numpy() for r in table["returns"]]
        part = table["part"].to_numpy()
        groups = [Series(*([column[i] for i in np.flatnonzero(part == p)] for column in (names, days, values)))
                  for p in np.unique(part)]
        one, two = groups[0], groups[-1]
        best = []
        if len(groups) == 2 or table["one"][0].as_py() == table["two"][0].as_py():
            n, found = correlations(one, two, min_days)
            if one is two:  # the upper half counts for both directions
                upper = np.triu(np.ones(found.shape, bool), 1)
                found = np.where(upper, found, np.where(upper.T, found.T, np.nan))
                best = _best(one, one, n, found, k)
            else:
                best = _best(one, two, n, found, k) + _best(two, one, n.T, found.T, k)
        columns = list(zip(*best, strict=True)) or [[]] * 6
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 4 + [pa.int64(), pa.float64()], strict=True)],
                        names=["exchange", "symbol", "peer_exchange", "peer_symbol", "days", "correlation"])

    found = dealt.groupBy("one", "two").applyInArrow(
        compare, "exchange string, symbol string, peer_exchange string, peer_symbol string, days long, correlation double")
    order = Window.partitionBy(*STOCK).orderBy(F.desc("correlation"), F.asc("peer_exchange"), F.asc("peer_symbol"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        *STOCK, "rank", "peer_exchange", "peer_symbol", "days", "correlation")
