"""Jobs over landed quote payloads: quarantine, normalisation, per-payload
checks, the CSV extract, fetch planning and KPIs straight from payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import workspace
from barforge.operators import clean, drift, gold, normalize, quality, requests
from barforge.plans.storage import stage
from barforge.schemas import GOLD_COLUMNS
from barforge.sources.tables import read_input


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_input(spark, root, "quote_payloads"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Payload text compresses about ten to one, so a small Parquet file can hold
    a lot of JSON to parse while being read as one split by one task. Large
    inputs already scan as many splits and pass through unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable payloads with the first reason; stored with their text for replay."""
    rejected = stage(normalize.quarantine(payloads(spark, root), keep=["payload"]))
    out = workspace.new_run_dir(spark, "quarantine")
    rejected.write.mode("append").parquet(out)
    return spark.read.parquet(out).select("object_key", "symbol", "fetched_at", "reason")


def payload_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Typed Bronze bars of every usable payload, stamped with the fetch time."""
    return normalize.normalize(payloads(spark, root))


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every field the provider sends, with its types and the time it was seen."""
    return drift.field_profile(payloads(spark, root))


def payload_check_array(bars: Column) -> Column:
    """The Bronze suite on one payload's own bars, as an array of result structs.

    The bars of one payload live in one row, so the five metrics are array
    expressions evaluated on that row: no shuffle, however many payloads.
    """
    lows = F.filter(F.transform(bars, lambda b: b["low"]), lambda x: x.isNotNull())
    checks = [
        quality.row_count(),
        quality.missing_count("trade_timestamp"),
        quality.missing_count("batch_id"),
        quality.Check("schema", None, F.lit(0), quality.above_zero),
        quality.min_threshold(),
    ]
    metrics = [
        F.size(bars),
        F.size(F.filter(bars, lambda b: b["trade_timestamp"].isNull())),
        F.size(F.filter(bars, lambda b: b["batch_id"].isNull())),
        F.lit(0),
        F.array_min(lows),
    ]
    return quality.result_array(checks, metrics)


def payload_checks(with_bars: DataFrame, key: str = "object_key") -> DataFrame:
    """Five check rows per payload from a frame with a ``_bars`` column."""
    return with_bars.select(key, F.inline(payload_check_array(F.col("_bars"))))


def payload_check_suite(spark: SparkSession, root: str) -> DataFrame:
    """Five check rows per usable payload, keyed by object_key."""
    parsed = normalize.parse(payloads(spark, root))
    with_bars = parsed.select("object_key", "reason", normalize.bars_column().alias("_bars"))
    checks = normalize.only_usable(payload_check_array(F.col("_bars")))
    return with_bars.select("object_key", F.inline(checks))


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Uncast CSV extract of every usable payload's bars, one new folder per run."""
    rows = normalize.text_rows(payloads(spark, root))
    out = workspace.new_run_dir(spark, "csv_export")
    write_csv(rows, out)
    return read_csv(spark, out)


CSV_COLUMNS = ["trade_timestamp", "symbol", "open", "high", "low", "close", "volume"]


# Quotes inside fields are doubled, as in RFC 4180.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, path: str) -> str:
    """Write the extract with a header line into a new folder.

    An absent field is written as nothing, an empty text as ``""``, so the two
    stay distinguishable; every other value is its payload text unchanged.
    """
    rows.select(*CSV_COLUMNS).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract back as text; an unquoted empty field is null and a
    quoted empty field is the empty string (no other text is read as null)."""
    schema = ", ".join(f"{c} string" for c in CSV_COLUMNS)
    options = CSV_OPTIONS | {"nullValue": "\u0000", "multiLine": "true"}
    return spark.read.schema(schema).options(**options).csv(path)


def fetch_request_plan(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fetch requests of the enabled watchlist entries."""
    return requests.fetch_requests(read_input(spark, root, "watchlist"))


def latest_bars_from_payloads(payload_rows: DataFrame) -> DataFrame:
    """Normalised bars, latest fetched version per key, validity flagged, valid
    rows only: later polls replace still-forming bars."""
    bars = normalize.normalize(payload_rows)
    return clean.clean_bars(clean.silver_rows(bars))


def payload_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs per symbol straight from landed payloads."""
    return gold.daily_kpis(latest_bars_from_payloads(payloads(spark, root))).select(*GOLD_COLUMNS)


