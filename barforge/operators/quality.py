"""Data-quality checks as aggregate columns.

A check is a metric (an aggregate ``Column`` or a schema-derived literal), a
breach rule and a level (``fail`` or ``warn``). A suite evaluates all its metrics
in one aggregation - globally or per group such as a load batch - and turns them
into rows of (check_name, column_name, metric_value, outcome) with
``inline(array(struct(...)))``. A null metric counts as a breach. Schema checks
read only the schema and never scan rows. Checks that look at time take an
explicit ``as_of`` and never read the clock.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.timefn import epoch_seconds_in_zone, seconds_between, wall_clock

PASS, WARN, FAIL = "pass", "warn", "fail"
REQUIRED_BRONZE = ["batch_id", "trade_timestamp", "symbol"]
MIN_LOW_THRESHOLD = 100.0


@dataclass(frozen=True)
class Check:
    """One check: ``metric`` is evaluated inside an aggregation; ``breached``
    maps the metric to a boolean; ``level`` is the outcome of a breach."""

    name: str
    column: str | None
    metric: Column
    breached: Callable[[Column], Column]
    level: str = FAIL
    reads: tuple[str, ...] = ()


def above_zero(m: Column) -> Column:
    return m > 0


def is_zero(m: Column) -> Column:
    return m == 0


def below(threshold: float) -> Callable[[Column], Column]:
    return lambda m: m < threshold


def outcome(check: Check, metric: Column) -> Column:
    broken = F.coalesce(check.breached(metric), F.lit(True))
    return F.when(broken, F.lit(check.level)).otherwise(F.lit(PASS))


# ----------------------------------------------------------------- check builders


def row_count() -> Check:
    return Check("row_count", None, F.count(F.lit(1)), is_zero)


def missing_count(column: str) -> Check:
    return Check("missing_count", column, F.count_if(F.col(column).isNull()), above_zero, reads=(column,))


def missing_columns(df: DataFrame, required: list[str], name: str = "schema") -> Check:
    absent = sum(1 for c in required if c not in df.columns)
    return Check(name, None, F.lit(absent), above_zero)


def min_threshold(column: str = "low", threshold: float = MIN_LOW_THRESHOLD) -> Check:
    """Warn when min(column) < threshold or when there is no value at all.

    Spark's ``min`` skips nulls and ranks NaN above every number."""
    return Check("min", column, F.min(column), below(threshold), WARN, reads=(column,))


def null_rate(column: str, max_rate: float) -> Check:
    rate = F.try_divide(F.count_if(F.col(column).isNull()), F.count(F.lit(1)))
    return Check("null_rate", column, rate, lambda m: m > max_rate, reads=(column,))


def out_of_range(column: str, lo: float, hi: float, floating: bool = True) -> Check:
    c = F.col(column)
    outside = ~c.between(lo, hi)
    if floating:
        outside = outside | F.isnan(c)
    return Check("in_range", column, F.count_if(c.isNotNull() & outside), above_zero, reads=(column,))


def bronze_suite(df: DataFrame, min_low: float = MIN_LOW_THRESHOLD) -> list[Check]:
    """The Bronze load checks: non-empty, no missing time or batch, required
    columns present (fail); lowest low below ``min_low`` (warn)."""
    return [
        row_count(),
        missing_count("trade_timestamp"),
        missing_count("batch_id"),
        missing_columns(df, REQUIRED_BRONZE),
        min_threshold(threshold=min_low),
    ]


# ------------------------------------------------------------------- evaluation


def result_array(checks: list[Check], metrics: list[Column]) -> Column:
    """ARRAY of (check_name, column_name, metric_value, outcome) structs."""
    return F.array(
        *[
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.lit(c.column).cast("string").alias("column_name"),
                m.cast("double").alias("metric_value"),
                outcome(c, m).alias("outcome"),
            )
            for c, m in zip(checks, metrics)
        ]
    )


def any_failed(results: Column) -> Column:
    """True when a result array holds a breached fail-level check."""
    return F.exists(results, lambda r: r["outcome"] == F.lit(FAIL))


def result_rows(checks: list[Check], metric_cols: list[str]) -> Column:
    return F.inline(result_array(checks, [F.col(m) for m in metric_cols]))


def evaluate(df: DataFrame, checks: list[Check], by: list[str] | None = None) -> DataFrame:
    """Evaluate checks in one aggregation; one result row per check (and group).

    A check whose input column is absent gets a null metric, which counts as a
    breach, so a missing column shows up as a result row, not an analysis error.
    """
    by = by or []
    names = [f"_m{i}" for i in range(len(checks))]
    present = set(df.columns)
    aggs = [
        (c.metric if all(r in present for r in c.reads) else F.lit(None).cast("double")).alias(n)
        for c, n in zip(checks, names)
    ]
    metrics = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return metrics.select(*by, result_rows(checks, names))


def verdicts(results: DataFrame, by: list[str]) -> DataFrame:
    """Reduce check results to one verdict per group: fail > warn > pass."""
    o = F.col("outcome")
    agg = results.groupBy(*by).agg(
        F.count_if(o == FAIL).alias("n_fail"), F.count_if(o == WARN).alias("n_warn")
    )
    verdict = (
        F.when(F.col("n_fail") > 0, F.lit(FAIL))
        .when(F.col("n_warn") > 0, F.lit(WARN))
        .otherwise(F.lit(PASS))
    )
    return agg.select(
        *by,
        verdict.alias("verdict"),
        "n_fail",
        "n_warn",
        (verdict != F.lit(FAIL)).alias("write_allowed"),
    )


class QualityGateError(RuntimeError):
    """Raised when a check at fail level is breached before a write."""


def enforce(results: DataFrame, what: str) -> None:
    """Raise ``QualityGateError`` when any result row failed; warnings pass.

    Failures are summed up per check, so the error names every failed check.
    """
    failed = (
        results.filter(F.col("outcome") == FAIL)
        .groupBy("check_name", "column_name")
        .agg(F.count("*").alias("n"), F.max("metric_value").alias("worst"))
        .orderBy("check_name", "column_name")
        .collect()
    )
    if failed:
        detail = "; ".join(
            f"{r['check_name']}({r['column_name']}) failed {r['n']} times, up to {r['worst']}" for r in failed
        )
        raise QualityGateError(f"{what}: failed checks: {detail}")


# ---------------------------------------------------------- schema-only checks


def _type_name(dt: T.DataType | None) -> str | None:
    return None if dt is None else dt.simpleString()


def required_columns(
    spark: SparkSession, tables: dict[str, DataFrame], required: list[str]
) -> DataFrame:
    """One row per table and required column; 1 and pass when present."""
    rows = []
    for table, df in tables.items():
        for col in required:
            present = col in df.columns
            rows.append((table, "required_column", col, 1.0 if present else 0.0, PASS if present else FAIL))
    schema = "table_name string, check_name string, column_name string, metric_value double, outcome string"
    return spark.createDataFrame(rows, schema)


WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)
KIND_TYPES: dict[str, tuple] = {
    "integer": WHOLE,
    "timestamp": TIMESTAMPS,
    "string": (T.StringType,),
    "double": (T.DoubleType,),
    "date": (T.DateType,),
    "boolean": (T.BooleanType,),
}
BRONZE_KINDS = {
    "batch_id": "integer",
    "trade_timestamp": "timestamp",
    "symbol": "string",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "integer",
    "partition": "string",
}


def column_types(spark: SparkSession, df: DataFrame, expected: dict[str, str]) -> DataFrame:
    """One row per expected column: actual Spark type and whether it matches."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for col, kind in expected.items():
        actual = fields.get(col)
        ok = actual is not None and isinstance(actual, KIND_TYPES[kind])
        rows.append(("column_type", col, _type_name(actual), 1.0 if ok else 0.0, PASS if ok else FAIL))
    schema = "check_name string, column_name string, actual_type string, metric_value double, outcome string"
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------- row-level checks


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """One check row counting non-null keys held by more than one row."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    per_key = df.filter(not_null).groupBy(*keys).count()
    metric = per_key.agg(F.count_if(F.col("count") > 1).alias("_m0"))
    check = Check("duplicate_count", ",".join(keys), F.lit(0), above_zero)
    return metric.select(result_rows([check], ["_m0"]))


def freshness(df: DataFrame, as_of: str, max_age_seconds: int) -> DataFrame:
    """Per symbol: newest bar time, its age at ``as_of`` and pass/fail."""
    per_symbol = df.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.max("trade_timestamp").alias("newest_ts")
    )
    age = seconds_between(F.col("newest_ts"), wall_clock(as_of))
    per_symbol = per_symbol.withColumn("age_seconds", age.cast("bigint"))
    fail = F.coalesce(F.col("age_seconds") > max_age_seconds, F.lit(True))
    return per_symbol.withColumn("outcome", F.when(fail, F.lit(FAIL)).otherwise(F.lit(PASS)))


def stale_partitions(
    df: DataFrame, as_of: str, max_age_seconds: int, session_end: str = "16:00:00"
) -> DataFrame:
    """Symbol-days whose last bar is more than ``max_age_seconds`` before the
    earlier of the day's session end and ``as_of``."""
    keyed = df.filter(F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull())
    per_day = keyed.groupBy("symbol", F.to_date("trade_timestamp").alias("trade_dt")).agg(
        F.max("trade_timestamp").alias("last_ts")
    )
    day_end = F.concat(F.col("trade_dt").cast("string"), F.lit(" " + session_end)).cast("timestamp_ntz")
    reference = F.least(day_end, wall_clock(as_of))
    lag = seconds_between(F.col("last_ts"), reference).cast("bigint")
    return per_day.withColumn("lag_seconds", lag).filter(F.col("lag_seconds") > max_age_seconds)


def missing_bars(
    df: DataFrame, as_of: str, wait_seconds: int, interval_seconds: int = 60
) -> DataFrame:
    """Runs of absent bars between two present bars of a symbol on one day.

    Present bars are distinct keys (a map-side combined aggregate), so the
    per-(symbol, day) window holds at most one row per minute of the day.
    """
    from pyspark.sql import Window

    present = (
        df.filter(F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull())
        .select("symbol", "trade_timestamp")
        .distinct()
        .withColumn("trade_dt", F.to_date("trade_timestamp"))
    )
    w = Window.partitionBy("symbol", "trade_dt").orderBy("trade_timestamp")
    step = F.make_dt_interval(secs=F.lit(interval_seconds))
    runs = present.withColumn("_prev", F.lag("trade_timestamp").over(w)).filter(
        F.col("_prev").isNotNull()
        & (seconds_between(F.col("_prev"), F.col("trade_timestamp")) > interval_seconds)
    )
    gap = seconds_between(F.col("_prev"), F.col("trade_timestamp"))
    waited = seconds_between(F.col("trade_timestamp"), wall_clock(as_of))
    return runs.select(
        "symbol",
        "trade_dt",
        (F.col("_prev") + step).alias("gap_start"),
        (F.col("trade_timestamp") - step).alias("gap_end"),
        (F.ceil(gap / F.lit(interval_seconds)) - 1).cast("bigint").alias("n_missing"),
        F.when(waited < wait_seconds, F.lit("pending")).otherwise(F.lit("missing")).alias("status"),
    )


def ingest_lag(df: DataFrame, sla_seconds: int, zone: str = "America/New_York") -> DataFrame:
    """Per symbol-day: the largest load delay (batch_id minus the bar's epoch
    seconds in ``zone``) and the rows loaded later than the SLA."""
    keyed = df.filter(F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull())
    lag = F.col("batch_id") - epoch_seconds_in_zone(F.col("trade_timestamp"), zone)
    return (
        keyed.withColumn("_lag", lag)
        .groupBy("symbol", F.to_date("trade_timestamp").alias("trade_dt"))
        .agg(
            F.max("_lag").cast("bigint").alias("max_lag_seconds"),
            F.count_if(F.col("_lag") > sla_seconds).alias("n_over_sla"),
        )
    )


def conflicting_versions(df: DataFrame) -> DataFrame:
    """Bar keys held by two or more rows, with how many batches and distinct
    value versions they hold; NaN equals NaN and null equals null."""
    keyed = df.filter(F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull())
    version = F.struct("open", "high", "low", "close", "volume")
    per_key = keyed.groupBy("symbol", "trade_timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.count_distinct(version).alias("n_versions"),
    )
    return per_key.filter(F.col("n_rows") >= 2).withColumn("conflicting", F.col("n_versions") > 1)


def reason_counts(flagged: DataFrame) -> DataFrame:
    """Rows per (symbol, partition, broken rule) from validity-flagged bars."""
    return (
        flagged.select("symbol", "partition", F.explode("invalid_reasons").alias("reason"))
        .groupBy("symbol", "partition", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
