"""Window measures and trading alerts over Gold (one row per symbol and day).

Every measure orders a symbol's Gold rows by ``day_no`` (days since epoch, an
integer column added first), so all frames share one shuffle by symbol and one
sort. A zero or absent denominator gives null, and a null measure raises no
alert. Gold has one row per symbol and day, so a window partition holds one row
per trading day however hot the symbol is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.timefn import day_number
from barforge.schemas import GOLD_COLUMNS

_DAY = "_day_no"


def _with_day(df: DataFrame) -> DataFrame:
    return df if _DAY in df.columns else df.withColumn(_DAY, day_number(F.col("trade_dt")))


def _by_symbol():
    return Window.partitionBy("symbol").orderBy(_DAY)


def _previous_rows(n: int):
    return _by_symbol().rowsBetween(-n, -1)


def _calendar_days(n: int):
    return _by_symbol().rangeBetween(-(n - 1), 0)


def _pct_change(close: Column, prev: Column) -> Column:
    return F.when(prev != 0, F.try_divide(100 * (close - prev), prev))


def price_change(gold: DataFrame) -> DataFrame:
    """Adds prev_close (previous trading day's close) and price_change_pct."""
    g = _with_day(gold)
    prev = F.lag("close").over(_by_symbol())
    g = g.withColumn("prev_close", prev)
    return g.withColumn("price_change_pct", _pct_change(F.col("close"), F.col("prev_close")))


def moving_avg(gold: DataFrame, days: int = 7) -> DataFrame:
    """Adds avg_7d (mean close over ``days`` calendar days up to today) and n_days."""
    g = _with_day(gold)
    frame = _calendar_days(days)
    return g.withColumn("avg_7d", F.avg("close").over(frame)).withColumn(
        "n_days", F.count(F.lit(1)).over(frame)
    )


def volatility(gold: DataFrame, days: int = 7) -> DataFrame:
    """Adds price_change_pct and volatility_score, the sample standard deviation
    of the non-null changes over ``days`` calendar days (null below two)."""
    g = price_change(gold)
    frame = _calendar_days(days)
    pct = F.col("price_change_pct")
    sd = F.when(F.count(pct).over(frame) >= 2, F.stddev_samp(pct).over(frame))
    return g.withColumn("volatility_score", sd)


def volume_spike(gold: DataFrame, lookback: int = 7, threshold_pct: float = 20.0) -> DataFrame:
    """Adds base_volume (mean of up to ``lookback`` earlier trading days),
    spike_pct = 100 * (volume / base - 1) and alert = spike_pct >= threshold."""
    g = _with_day(gold)
    base = F.avg("volume").over(_previous_rows(lookback))
    g = g.withColumn("base_volume", base)
    spike = F.when(
        F.col("base_volume") != 0, 100 * (F.try_divide(F.col("volume"), F.col("base_volume")) - 1)
    )
    g = g.withColumn("spike_pct", spike)
    return g.withColumn("alert", F.coalesce(F.col("spike_pct") >= threshold_pct, F.lit(False)))


def price_anomaly(
    gold: DataFrame, lookback: int = 7, min_rows: int = 3, z: float = 3.0
) -> DataFrame:
    """Adds mean_close and sd_close over up to ``lookback`` earlier trading days
    (null with fewer than ``min_rows``), z_score and alert = |z| >= ``z``."""
    g = _with_day(gold)
    frame = _previous_rows(lookback)
    enough = F.count("close").over(frame) >= min_rows
    g = g.withColumn("mean_close", F.when(enough, F.avg("close").over(frame))).withColumn(
        "sd_close", F.when(enough, F.stddev_samp("close").over(frame))
    )
    zs = F.when(
        F.col("sd_close") != 0, F.try_divide(F.col("close") - F.col("mean_close"), F.col("sd_close"))
    )
    g = g.withColumn("z_score", zs)
    return g.withColumn("alert", F.coalesce(F.abs(F.col("z_score")) >= z, F.lit(False)))


def bi_view(gold: DataFrame, days: int = 7) -> DataFrame:
    """Gold plus price_change_pct, avg_7d and volatility_score."""
    g = volatility(moving_avg(gold, days), days)
    return g.select(*GOLD_COLUMNS, "price_change_pct", "avg_7d", "volatility_score")


def effective_earnings(gold: DataFrame, earnings: DataFrame) -> DataFrame:
    """Adds ``eps``: the latest earnings figure effective on or before each day.

    An as-of join without a range join: reports and Gold rows are unioned into
    one per-symbol timeline ordered by date, reports first on equal dates, then
    by publication time and eps, and each Gold row takes the last report seen.
    The union is shuffled once by symbol; no row pairs are generated.
    """
    cols = gold.columns
    g = gold.select(
        *cols,
        F.col("trade_dt").alias("_at"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("_reported_at"),
        F.lit(None).cast("struct<eps:double>").alias("_report"),
    )
    e = earnings.select(
        *[F.lit(None).cast(gold.schema[c].dataType).alias(c) for c in cols if c != "symbol"],
        F.col("symbol"),
        F.col("effective_dt").alias("_at"),
        F.lit(0).alias("_kind"),
        F.col("reported_at").alias("_reported_at"),
        F.struct(F.col("eps").cast("double").alias("eps")).alias("_report"),
    ).select(*g.columns)
    timeline = Window.partitionBy("symbol").orderBy(
        F.col("_at").asc(),
        F.col("_kind").asc(),
        F.col("_reported_at").asc_nulls_first(),
        F.col("_report.eps").asc_nulls_first(),
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_report = F.last("_report", ignorenulls=True).over(timeline)
    joined = g.unionByName(e).withColumn("_effective", last_report)
    return joined.filter(F.col("_kind") == 1).select(*cols, F.col("_effective.eps").alias("eps"))


def pe_ratio(gold: DataFrame, earnings: DataFrame, lo: float = 5.0, hi: float = 30.0) -> DataFrame:
    """Adds eps, pe_ratio = close / eps (null unless eps > 0) and an alert when
    the ratio leaves [lo, hi]."""
    g = effective_earnings(gold, earnings)
    pe = F.when(F.col("eps") > 0, F.try_divide(F.col("close"), F.col("eps")))
    g = g.withColumn("pe_ratio", pe)
    out = (F.col("pe_ratio") < lo) | (F.col("pe_ratio") > hi)
    return g.withColumn("alert", F.coalesce(out, F.lit(False)))


def alert_feed(gold: DataFrame, earnings: DataFrame) -> DataFrame:
    """All alerts that fired: (symbol, trade_dt, alert_type, metric_value).

    Gold is read once: the earnings as-of step shuffles it by symbol, and the
    volume and price windows run on that same partitioning, so every alert of
    a symbol-day comes from one row.
    """
    per_day = pe_ratio(gold, earnings).withColumnRenamed("alert", "_pe")
    per_day = volume_spike(per_day).withColumnRenamed("alert", "_spike")
    per_day = price_anomaly(per_day).withColumnRenamed("alert", "_anomaly")

    def entry(kind: str, metric: str, fired: str):
        return F.struct(
            F.lit(kind).alias("alert_type"), F.col(metric).alias("metric_value"), F.col(fired).alias("fired")
        )

    alerts = F.array(
        entry("volume_spike", "spike_pct", "_spike"),
        entry("price_anomaly", "z_score", "_anomaly"),
        entry("pe_ratio", "pe_ratio", "_pe"),
    )
    return (
        per_day.select("symbol", "trade_dt", F.inline(F.filter(alerts, lambda a: a["fired"])))
        .drop("fired")
    )


def top_movers(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the largest absolute change per trading day.

    Ties break on the symbol by code point. ``row_number() <= n`` is planned as
    a window group limit, so each task keeps only its top ``n`` per day before
    the shuffle.
    """
    ranked = changes.filter(F.col("price_change_pct").isNotNull())
    w = Window.partitionBy("trade_dt").orderBy(
        F.abs(F.col("price_change_pct")).desc(), F.col("symbol").asc()
    )
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("trade_dt", F.col("rank").cast("int").alias("rank"), "symbol", "price_change_pct")
    )


HORIZONS = (1, 3, 5)
ALERT_TYPES = ("volume_spike", "price_anomaly", "pe_ratio")


def backtest(gold: DataFrame, alerts: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """What closes did after each kind of alert, beside all symbol-days.

    A return over h days is the percentage change of the close to the symbol's h-th
    following Gold row. One row per alert type and horizon, also where nothing has a
    return: then counts are zero and means null.
    """
    later = Window.partitionBy("symbol").orderBy("trade_dt")
    outcomes = [
        F.struct(F.lit(h).alias("horizon"), F.try_divide(100 * (F.lead("close", h).over(later) - F.col("close")), "close").alias("change"))
        for h in horizons
    ]
    returns = gold.select("symbol", "trade_dt", F.array(*outcomes).alias("outcomes")).select("symbol", "trade_dt", F.inline("outcomes"))
    returns = returns.filter(F.col("change").isNotNull())
    up = F.avg((F.col("change") > 0).cast("double"))

    def figures(count: str, mean: str, share: str) -> list:
        return [F.count("*").alias(count), F.avg("change").alias(mean), up.alias(share)]

    base = returns.groupBy("horizon").agg(*figures("n_days", "base_return_pct", "base_up_share"))
    after = returns.join(alerts.select("symbol", "trade_dt", "alert_type"), ["symbol", "trade_dt"])
    after = after.groupBy("alert_type", "horizon").agg(*figures("n_alerts", "mean_return_pct", "up_share"))
    kinds = gold.sparkSession.createDataFrame([(a, h) for a in ALERT_TYPES for h in horizons], "alert_type string, horizon int")
    return (
        kinds.join(after, ["alert_type", "horizon"], "left")
        .join(base, "horizon", "left")
        .na.fill(0, ["n_alerts", "n_days"])
        .select("alert_type", "horizon", "n_alerts", "mean_return_pct", "up_share", "n_days", "base_return_pct", "base_up_share")
    )
