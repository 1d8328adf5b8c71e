"""Cleaning operators: null filters, exact and latest-version deduplication,
validity flags, time travel and empty-column removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions import validity
from barforge.functions.ordering import latest_per_key
from barforge.schemas import BAR_KEY


def apply_predicate(df: DataFrame, condition: str | None) -> DataFrame:
    """Filter by a SQL predicate text; ``None`` or blank keeps every row."""
    if condition is None or not condition.strip():
        return df
    return df.filter(condition)


def drop_null_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, in any of ``subset``."""
    return df.na.drop(how="any", subset=subset)


def dedup_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row; null equals null and NaN equals NaN.

    A hash aggregate over all columns: partial aggregation removes repeats
    map-side, so double appends cost little shuffle.
    """
    return df.dropDuplicates()


def dedup_latest(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The winning version of every bar key (see ``functions.ordering``)."""
    return latest_per_key(df, keys or BAR_KEY)


def snapshot_as_of(bronze: DataFrame, batch_id: int) -> DataFrame:
    """Bars as they were known after load batch ``batch_id``.

    Append-only Bronze needs no version store: filtering on the batch column
    (pushed to the Parquet scan) and then taking the latest version is time
    travel.
    """
    return dedup_latest(bronze.filter(F.col("batch_id") <= F.lit(batch_id)))


def flag_validity(df: DataFrame) -> DataFrame:
    """Adds ``is_valid`` and ``invalid_reasons``; every row is kept."""
    return validity.with_validity(df)


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Silver's rows from Bronze-shaped bars: latest version per key, typed trade
    date in place of the partition text, validity flags on the kept row."""
    latest = dedup_latest(bronze.drop("partition") if "partition" in bronze.columns else bronze)
    latest = latest.withColumn("trade_dt", F.to_date("trade_timestamp"))
    return validity.silver_select(flag_validity(latest))


def clean_bars(silver: DataFrame) -> DataFrame:
    """The valid rows of Silver: the input of every Gold measure."""
    return silver.filter(F.col("is_valid"))


def null_columns(df: DataFrame) -> list[str]:
    """Top-level columns that are null in every row (one aggregate, one row back)."""
    if not df.columns:
        return []
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    row = counts.first()
    return [c for i, c in enumerate(df.columns) if row is None or row[f"c{i}"] == 0]


def drop_null_fields(df: DataFrame) -> DataFrame:
    """Drop the columns that hold no value in any row."""
    empty = null_columns(df)
    return df.drop(*empty) if empty else df
