"""Summaries of large tables: sketches, heavy hitters and symbols that move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import comovement, signals, sketches
from barforge.plans.bronze_jobs import bronze
from barforge.plans.gold_jobs import clean_silver, gold_rows
from barforge.plans.storage import stage


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.return_quantiles(clean_silver(spark, root))


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    return sketches.distinct_keys_per_partition(bronze(spark, root))


def heavy_hitter_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols holding at least 1% of Bronze rows.

    Exact per-symbol counts are as cheap as a sketch here: the aggregate
    combines map-side and returns one row per symbol. The counts are staged,
    the total is summed from them (one number to the driver) and the share
    filter runs on the staged counts.
    """
    counts = stage(sketches.symbol_counts(bronze(spark, root)))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return sketches.heavy_hitters(counts, int(total))


def symbol_comovement(spark: SparkSession, root: str) -> DataFrame:
    """The five symbols whose daily price changes follow each symbol's most closely,
    for reports on how risks add up."""
    return comovement.closest_symbols(signals.price_change(gold_rows(spark, root)))
