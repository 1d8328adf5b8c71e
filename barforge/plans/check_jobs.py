"""Data-quality jobs over Bronze, Silver and the watchlist."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import workspace
from barforge.functions.timefn import seconds_between, wall_clock
from barforge.operators import clean, quality, requests
from barforge.plans import layers
from barforge.plans.bronze_jobs import bronze
from barforge.plans.storage import stage
from barforge.sources.tables import read_input, read_stored

log = logging.getLogger(__name__)

AS_OF = "2024-04-25 09:30:00"
FRESHNESS_MAX_AGE = 86400
STALE_MAX_AGE = 1800
SESSION_END = "16:00:00"
MISSING_BAR_WAIT = 900
INGEST_SLA = 86400
EXCHANGE_ZONE = "America/New_York"
MAX_NULL_RATE = 0.002
PRICE_BOUNDS = (0.0001, 1000000.0)
VOLUME_BOUNDS = (0, 2147483647)


def dq_row_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.evaluate(bronze(spark, root), [quality.row_count()])


def dq_missing_count(spark: SparkSession, root: str) -> DataFrame:
    checks = [quality.missing_count(c) for c in ["trade_timestamp", "batch_id", "symbol"]]
    return quality.evaluate(bronze(spark, root), checks)


def dq_required_columns(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: read_stored(spark, root, name) for name in ("trade_bronze", "restated_bars")}
    return quality.required_columns(spark, tables, quality.REQUIRED_BRONZE)


def dq_min_threshold(spark: SparkSession, root: str) -> DataFrame:
    return quality.evaluate(bronze(spark, root), [quality.min_threshold()])


def dq_suite(spark: SparkSession, root: str) -> DataFrame:
    """The Bronze suite once per load batch, in one aggregation grouped by batch."""
    df = read_stored(spark, root, "trade_bronze")
    return quality.evaluate(df, quality.bronze_suite(df), by=["batch_id"])


def dq_gate(spark: SparkSession, root: str) -> DataFrame:
    """Write the load batches that pass their checks to a new table; returns one
    verdict per batch. The error for the failing ones is logged here, so that the
    report reaches the caller; ``write_passing`` itself raises it."""
    path = workspace.new_run_dir(spark, "dq_gate")
    try:
        write_passing(read_stored(spark, root, "trade_bronze"), f"{path}/trade", f"{path}/verdicts")
    except quality.QualityGateError as error:
        log.warning("%s", error)
    return spark.read.parquet(f"{path}/verdicts")


def write_passing(df: DataFrame, path: str, verdicts_path: str) -> None:
    """Check each load batch, store the verdicts, append the batches without a failed
    check to ``path``, then raise ``QualityGateError`` if any batch was held back."""
    results = stage(quality.evaluate(df, quality.bronze_suite(df), by=["batch_id"]))
    quality.verdicts(results, ["batch_id"]).write.parquet(verdicts_path)
    held = df.sparkSession.read.parquet(verdicts_path).filter(~F.col("write_allowed")).select("batch_id")
    same = df["batch_id"].eqNullSafe(held["batch_id"])
    df.join(held, same, "left_anti").write.mode("append").parquet(path)
    quality.enforce(results, path)


def dq_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(bronze(spark, root), ["trade_timestamp", "symbol"])


def dq_column_type(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_types(spark, read_stored(spark, root, "trade_bronze"), quality.BRONZE_KINDS)


def dq_null_rate(spark: SparkSession, root: str) -> DataFrame:
    df = bronze(spark, root)
    return quality.evaluate(df, [quality.null_rate(c, MAX_NULL_RATE) for c in df.columns])


def dq_range(spark: SparkSession, root: str) -> DataFrame:
    checks = [quality.out_of_range(c, *PRICE_BOUNDS) for c in ["open", "high", "low", "close"]]
    checks.append(quality.out_of_range("volume", *VOLUME_BOUNDS, floating=False))
    return quality.evaluate(bronze(spark, root), checks)


def dq_freshness(spark: SparkSession, root: str) -> DataFrame:
    return quality.freshness(bronze(spark, root), AS_OF, FRESHNESS_MAX_AGE)


def dq_stale_partitions(spark: SparkSession, root: str) -> DataFrame:
    return quality.stale_partitions(bronze(spark, root), AS_OF, STALE_MAX_AGE, SESSION_END)


def dq_missing_bars(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_bars(bronze(spark, root), AS_OF, MISSING_BAR_WAIT)


def dq_ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    return quality.ingest_lag(bronze(spark, root), INGEST_SLA, EXCHANGE_ZONE)


def silver_check_suite(spark: SparkSession, root: str) -> DataFrame:
    return layers.silver_checks(clean.silver_rows(layers.by_bar_key(bronze(spark, root))))


def watchlist_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Every enabled watchlist symbol with its newest Bronze bar: fresh, stale
    or never seen. The per-symbol maxima are one row per symbol, so the join
    with the watchlist symbols is small on both sides."""
    listed = requests.fetch_requests(read_input(spark, root, "watchlist")).select("symbol").distinct()
    newest = (
        bronze(spark, root)
        .filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.max("trade_timestamp").alias("newest_ts"))
    )
    joined = listed.join(newest, "symbol", "left")
    age = seconds_between(F.col("newest_ts"), wall_clock(AS_OF)).cast("bigint")
    status = (
        F.when(F.col("newest_ts").isNull(), F.lit("never"))
        .when(F.col("age_seconds") > FRESHNESS_MAX_AGE, F.lit("stale"))
        .otherwise(F.lit("fresh"))
    )
    return joined.withColumn("age_seconds", age).withColumn("status", status).select(
        "symbol", "newest_ts", "age_seconds", "status"
    )


def invalid_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.reason_counts(clean.flag_validity(bronze(spark, root)))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_versions(bronze(spark, root))
