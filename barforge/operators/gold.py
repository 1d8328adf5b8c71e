"""Gold aggregates over clean bars: daily KPIs, volume totals, resampled bars
and the latest bar per symbol.

All are single hash aggregates with ``min_by``/``max_by`` on the bar time, so
partial aggregation runs map-side and a hot symbol only sends one partial row
per task and group through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_kpis(clean: DataFrame) -> DataFrame:
    """One row per (symbol, trade_dt): first open, highest high, lowest low, last
    close, total volume, bar count, mean close and close minus open."""
    ts = F.col("trade_timestamp")
    daily = clean.groupBy("symbol", "trade_dt").agg(
        F.min_by("open", ts).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", ts).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
        F.avg("close").alias("avg_price"),
    )
    return daily.withColumn("price_movement", F.col("close") - F.col("open"))


def half_hour(ts: Column) -> Column:
    """The start of the half-hour that holds a time."""
    return F.window(ts, "30 minutes").start.cast("timestamp_ntz")


def half_hours(clean: DataFrame) -> DataFrame:
    """What each half-hour of a symbol's bars adds to its day; ``days_of`` merges it."""
    ts = F.col("trade_timestamp")
    return clean.withColumn("half_hour", half_hour(ts)).groupBy("symbol", "trade_dt", "half_hour").agg(
        F.min_by("open", ts).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", ts).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
        F.sum("close").alias("close_sum"),
    )


def days_of(parts: DataFrame) -> DataFrame:
    """``daily_kpis`` from half-hours."""
    start = F.col("half_hour")
    daily = parts.groupBy("symbol", "trade_dt").agg(
        F.min_by("open", start).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", start).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum("n_bars").alias("n_bars"),
        (F.sum("close_sum") / F.sum("n_bars")).alias("avg_price"),
    )
    return daily.withColumn("price_movement", F.col("close") - F.col("open"))


def trade_volume(clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Total volume and bar count per group, by default per symbol and day."""
    by = by or ["symbol", "trade_dt"]
    return clean.groupBy(*by).agg(
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )


def resample(bars: DataFrame, minutes: int) -> DataFrame:
    """Coarser OHLCV bars on half-open buckets [start, start + minutes), labelled
    by their start; buckets align to wall-clock multiples of ``minutes``.

    When the input already carries ``n_bars`` (it is itself resampled) the
    counts add up, so resampling in two steps equals resampling in one.
    """
    ts = F.col("trade_timestamp")
    bucket = F.window(ts, f"{minutes} minutes").start.cast("timestamp_ntz")
    n = F.sum("n_bars") if "n_bars" in bars.columns else F.count(F.lit(1))
    return (
        bars.withColumn("_bucket", bucket)
        .groupBy("symbol", "_bucket")
        .agg(
            F.min_by("open", ts).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", ts).alias("close"),
            F.sum("volume").cast("bigint").alias("volume"),
            n.cast("bigint").alias("n_bars"),
        )
        .withColumnRenamed("_bucket", "trade_timestamp")
        .select("symbol", "trade_timestamp", "open", "high", "low", "close", "volume", "n_bars")
    )


def latest_bar(clean: DataFrame) -> DataFrame:
    """The newest bar of every symbol."""
    ts = F.col("trade_timestamp")
    return clean.groupBy("symbol").agg(
        F.max(ts).alias("trade_timestamp"),
        *[F.max_by(c, ts).alias(c) for c in ["open", "high", "low", "close", "volume", "batch_id"]],
    )


def reconcile_days(official: DataFrame, built: DataFrame) -> DataFrame:
    """Compare the provider's daily figures with days built from minute bars.

    One row per (symbol, trade_dt) of either side; measures are null where a side
    lacks the day.
    """
    sides = [
        days.select("symbol", "trade_dt", F.col("close").alias(f"{name}_close"), F.col("volume").alias(f"{name}_volume"))
        for name, days in [("official", official), ("built", built)]
    ]
    apart = F.col("built_close") - F.col("official_close")
    return sides[0].join(sides[1], ["symbol", "trade_dt"], "full").select(
        "symbol",
        "trade_dt",
        "official_close",
        "built_close",
        "official_volume",
        "built_volume",
        F.try_divide(100 * apart, "official_close").alias("close_diff_pct"),
        F.try_divide(F.col("built_volume").cast("double"), "official_volume").alias("volume_coverage"),
    )
