"""Model features and labels from Gold for next-day direction signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators import signals

FEATURES = ["price_change_pct", "gap_to_avg_7d_pct", "volatility_score", "spike_pct", "range_pct", "earnings_yield_pct"]


def gold_features(gold: DataFrame, earnings: DataFrame) -> DataFrame:
    """Per symbol-day: window features from Gold, the yield of the earnings in effect
    and the label ``up_next`` (the next trading day closes higher). Days without a
    next day have no label. All windows are by symbol and share one shuffle."""
    rows = signals.effective_earnings(gold, earnings)
    rows = signals.volume_spike(signals.volatility(signals.moving_avg(rows)))
    w = Window.partitionBy("symbol").orderBy("trade_dt")
    next_close = F.lead("close").over(w)
    return rows.select(
        "symbol",
        "trade_dt",
        "price_change_pct",
        (100 * (F.col("close") / F.col("avg_7d") - 1)).alias("gap_to_avg_7d_pct"),
        "volatility_score",
        "spike_pct",
        (100 * (F.col("high") - F.col("low")) / F.col("close")).alias("range_pct"),
        (100 * F.try_divide("eps", "close")).alias("earnings_yield_pct"),
        F.when(next_close.isNotNull(), (next_close > F.col("close")).cast("double")).alias("up_next"),
        F.lead("trade_dt").over(w).alias("next_dt"),
    )
