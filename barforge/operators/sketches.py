"""Approximate and heavy-hitter summaries for large Bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = [0.05, 0.5, 0.95]


def return_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of bar-to-bar returns per symbol
    and day. A return is close / previous close - 1 within the same day.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so a symbol-day never has to fit in one place.
    """
    w = Window.partitionBy("symbol", "trade_dt").orderBy("trade_timestamp")
    ret = F.try_divide(F.col("close"), F.lag("close").over(w)) - 1
    returns = clean.select("symbol", "trade_dt", ret.alias("ret")).filter(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", F.array(*[F.lit(x) for x in QUANTILES]), accuracy)
    agg = returns.groupBy("symbol", "trade_dt").agg(
        F.count(F.lit(1)).alias("n_returns"), q.alias("_q")
    )
    return agg.select(
        "symbol",
        "trade_dt",
        "n_returns",
        F.col("_q")[0].alias("q05"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q95"),
    )


def distinct_keys_per_partition(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date partition: exact rows, HyperLogLog++ estimate of distinct bar keys
    and rows per key."""
    key = F.when(
        F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull(),
        F.struct("symbol", "trade_timestamp"),
    )
    agg = (
        bronze.filter(F.col("partition").isNotNull())
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct(key, rsd).alias("approx_keys"),
        )
    )
    return agg.withColumn(
        "dup_ratio", F.when(F.col("approx_keys") != 0, F.col("n_rows") / F.col("approx_keys"))
    )


def symbol_counts(bronze: DataFrame) -> DataFrame:
    """Rows per symbol (null symbol as its own group): a map-side combined
    aggregate whose output has one row per symbol, however skewed the input."""
    return bronze.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))


def heavy_hitters(counts: DataFrame, total_rows: int, min_share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``min_share`` of ``total_rows`` rows."""
    return counts.filter(
        F.col("symbol").isNotNull() & (F.col("n") >= F.lit(min_share * total_rows))
    ).select(
        "symbol",
        F.col("n").cast("bigint").alias("approx_rows"),
        (F.col("n") / F.lit(float(total_rows))).alias("share"),
    )
