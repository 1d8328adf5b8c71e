"""Which symbols' daily price changes move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.deploy import ship_package
from barforge.plans.storage import stage

#: Symbols of a block, about; one task correlates two blocks at a time.
BLOCK_SYMBOLS = 500
MIN_DAYS = 10
CLOSEST = 5

_FOUND = "symbol string, other_symbol string, n_days long, correlation double"


def correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson correlation of each row of ``left`` with each of ``right``.

    Columns are days and NaN marks a day without a change. Each pair is measured over
    its common days only; a side that doesn't vary over them gives NaN.
    """
    sides = []
    for rows in (left, right):
        known = ~np.isnan(rows)
        # a correlation stays the same when a series is shifted; near zero, sums lose no digits
        shifted = np.where(known, rows - np.nanmean(rows, axis=1, keepdims=True), 0.0)
        sides.append((known.astype(float), shifted))
    (a, x), (b, y) = sides
    n, sum_x, sum_y = a @ b.T, x @ b.T, a @ y.T
    square_x, square_y = (x * x) @ b.T, a @ (y * y).T
    spread_x, spread_y = n * square_x - sum_x**2, n * square_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    # where hardly any spread is left, rounding decides: measure these pairs one by one
    unsure = (n > 1) & ((spread_x <= 1e-9 * n * square_x) | (spread_y <= 1e-9 * n * square_y))
    for i, j in np.argwhere(unsure):
        both = ~np.isnan(left[i]) & ~np.isnan(right[j])
        p, q = left[i, both], right[j, both]
        found[i, j] = np.corrcoef(p, q)[0, 1] if np.ptp(p) > 0 and np.ptp(q) > 0 else np.nan
    return n.astype(int), np.clip(found, -1, 1)


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    out = np.full((len(rows), len(days)), np.nan)
    for i, (at, change) in enumerate(zip(rows["days"], rows["changes"])):
        out[i, np.searchsorted(days, at)] = change
    return out


def closest_symbols(changes: DataFrame, closest: int = CLOSEST, min_days: int = MIN_DAYS) -> DataFrame:
    """For each symbol the ``closest`` others by correlation of ``price_change_pct``,
    over the days that both have (``min_days`` at least), best first, ties by name.

    Every pair is measured. Symbols are dealt to blocks of a bounded size and pairs of
    blocks to tasks; each task passes on only the best of its block for each symbol.
    """

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values("symbol").reset_index(drop=True)
        if left.empty or right.empty:
            return pd.DataFrame(columns=["symbol", "other_symbol", "n_days", "correlation"])
        days = np.unique(np.concatenate([*left["days"], *right["days"]]))
        n, found = correlations(_matrix(left, days), _matrix(right, days))
        found = np.round(found, 6) + 0.0
        names, others = left["symbol"].to_numpy(), right["symbol"].to_numpy()
        found[(n < min_days) | (names[:, None] == others[None, :])] = np.nan
        best = np.argsort(-found, axis=1, kind="stable")[:, :closest]  # NaN comes last
        i = np.repeat(np.arange(len(names)), best.shape[1])
        j = best.ravel()
        rows = pd.DataFrame({"symbol": names[i], "other_symbol": others[j], "n_days": n[i, j], "correlation": found[i, j]})
        return rows[rows["correlation"].notna()]

    ship_package(changes.sparkSession)
    known = changes.filter(F.col("price_change_pct").isNotNull())
    series = stage(
        known.groupBy("symbol")
        .agg(F.collect_list(F.struct(F.unix_date("trade_dt").alias("day"), F.col("price_change_pct").alias("change"))).alias("of"))
        .select("symbol", F.col("of.day").alias("days"), F.col("of.change").alias("changes"))
        # too few days, or never any movement: no pair can have a correlation
        .filter((F.size("days") >= min_days) & (F.array_max("changes") > F.array_min("changes")))
    )
    blocks = max(1, -(-series.count() // BLOCK_SYMBOLS))
    dealt = series.withColumn("own", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = dealt.withColumnRenamed("own", "a").withColumn("b", every).groupBy("a", "b")
    right = dealt.withColumnRenamed("own", "b").withColumn("a", every).groupBy("a", "b")
    best = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "other_symbol")
    return (
        left.cogroup(right).applyInPandas(compare, _FOUND)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= closest)
        .select("symbol", "rank", "other_symbol", "n_days", "correlation")
    )
