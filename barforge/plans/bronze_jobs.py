"""Bronze jobs: the batch ingest with per-payload gates, partition reads,
deduplication, time travel, validity flags and schema handling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import workspace
from barforge.operators import clean, normalize, quality, schema_ops
from barforge.plans.payload_jobs import payload_check_array, payloads
from barforge.plans.storage import stage
from barforge.schemas import BRONZE, BRONZE_COLUMNS, RESTATED_BARS
from barforge.sources import checked_table, tables
from barforge.sources.tables import read_input, read_stored

AS_OF_BATCH = 1713139200  # 2024-04-15 00:00:00 UTC
PARTITION_PREDICATE = "partition = '2024-04-10' AND symbol = 'QZX'"


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "trade_bronze")


@dataclass
class IngestResult:
    appended: DataFrame
    quarantined: DataFrame
    checks: DataFrame
    outcomes: DataFrame  # per payload: object_key, reason, n_bars appended


def ingest_payloads(
    spark: SparkSession,
    payload_rows: DataFrame,
    bronze_table: str,
    bronze_location: str,
    quarantine_path: str,
    checks_path: str,
    on_fail: str = "block",
) -> IngestResult:
    """Normalise payloads, check each payload's bars, append those that pass.

    Each payload is parsed once; its quarantine reason, check metrics and bars
    are staged together, then three writes read the staged rows: rejected
    payloads (with text and reason), check results per payload, and the bars
    of every payload without a failed check, appended to the date-partitioned
    Bronze table (created if absent). Warnings never block. With
    ``on_fail='report'`` failed checks are only recorded and every usable
    payload's bars are appended.
    """
    parsed = normalize.parse(payload_rows)
    staged = stage(
        parsed.select(
            "object_key",
            "symbol",
            "fetched_at",
            F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
            "reason",
            normalize.bars_column().alias("_bars"),
        ).withColumn("_checks", F.when(F.col("reason").isNull(), payload_check_array(F.col("_bars"))))
    )
    rejected = staged.filter(F.col("reason").isNotNull()).select(
        "object_key", "symbol", "fetched_at", "payload", "reason"
    )
    rejected.write.mode("append").parquet(quarantine_path)

    usable = staged.filter(F.col("reason").isNull())
    usable.select("object_key", F.inline("_checks")).write.mode("append").parquet(checks_path)

    passing = usable if on_fail == "report" else usable.filter(~quality.any_failed(F.col("_checks")))
    bars = schema_ops.conform(passing.select(F.inline("_bars")), BRONZE)
    held = F.lit(False) if on_fail == "report" else quality.any_failed(F.col("_checks"))
    n_bars = F.when(F.col("reason").isNull() & ~held, F.size("_bars")).otherwise(0).cast("bigint")
    qualified = tables.create_partitioned_table(
        spark, *bronze_table.split("."), BRONZE, ["partition"], bronze_location
    )
    tables.append_by_name(bars, qualified, ["partition"])
    return IngestResult(
        appended=bars,
        quarantined=spark.read.parquet(quarantine_path),
        checks=spark.read.parquet(checks_path),
        outcomes=staged.select("object_key", "reason", n_bars.alias("n_bars")),
    )


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Batch ingest of the landed payloads into a new Bronze table; returns the
    rows appended."""
    run = workspace.new_run_dir(spark, "bronze_ingest")
    db = workspace.new_database(spark)
    result = ingest_payloads(
        spark,
        payloads(spark, root),
        f"{db}.trade",
        f"{run}/bronze",
        f"{run}/quarantine",
        f"{run}/checks",
    )
    return result.appended


def load_restatements(
    spark: SparkSession, feed: DataFrame, bronze_table: str, bronze_location: str, checks_path: str
) -> DataFrame:
    """Append the restatement feed to Bronze; returns the rows appended.

    The feed's stored columns and types are checked first, and a mismatch raises
    before anything is written. Then the Bronze suite runs on each load batch. Check
    results are stored, batches with a failed check are set aside whole.
    """
    batch = schema_ops.conform(feed.drop("source"), BRONZE)
    batch = stage(batch.withColumn("partition", F.to_date("trade_timestamp").cast("string")))
    results = quality.evaluate(batch, quality.bronze_suite(batch), by=["batch_id"])
    results.write.mode("append").parquet(checks_path)
    stored = stage(quality.verdicts(results, ["batch_id"]))
    held = stored.filter(~F.col("write_allowed")).select(F.col("batch_id").alias("_held"))
    passing = batch.join(held, F.col("batch_id").eqNullSafe(F.col("_held")), "left_anti")
    qualified = tables.create_partitioned_table(
        spark, *bronze_table.split("."), BRONZE, ["partition"], bronze_location
    )
    tables.append_by_name(passing, qualified, ["partition"])
    return passing.select(*BRONZE_COLUMNS)


def restatement_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """The restatement feed's batches that pass their checks, appended to Bronze so
    that a rebuild from Bronze keeps the corrections."""
    run = workspace.new_run_dir(spark, "restatement_feed_load")
    feed = read_stored(spark, root, "restated_bars")
    return load_restatements(spark, feed, f"{workspace.new_database(spark)}.trade", f"{run}/bronze", f"{run}/checks")


def observed_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the restatement feed source by source, each checked while it is written and
    visible only if it passes; returns every check's result and the load's visible rows."""
    path = f"{workspace.new_run_dir(spark, 'observed_feed_load')}/bars"
    feed = read_input(spark, root, "restated_bars").withColumn("source", F.coalesce("source", F.lit("unnamed")))
    for (source,) in feed.select("source").distinct().collect():  # a handful of names
        checked_table.load_checked(feed.filter(F.col("source") == source), path, source, quality.bronze_suite(feed))
    visible = checked_table.read_published(spark, path, RESTATED_BARS).groupBy("load").agg(F.count("*").alias("n_visible"))
    results = checked_table.load_log(spark, path).select("load", "published", F.inline("checks"))
    return results.join(visible, "load", "left").na.fill(0, ["n_visible"])


def bronze_table_reset(spark: SparkSession, root: str) -> DataFrame:
    """Bronze read by name after its table and database were dropped and created
    again over the same stored files."""
    run = workspace.new_run_dir(spark, "bronze_table_reset")
    database = f"barforge_{run.rsplit('/', 1)[1][:12]}"
    target = (database, "trade", BRONZE, ["partition"], f"{run}/trade")
    tables.append_by_name(bronze(spark, root), tables.create_partitioned_table(spark, *target), ["partition"])
    tables.drop_table(spark, database, "trade")
    tables.recreate_table(spark, *target)
    return spark.table(f"{database}.trade").select(*BRONZE_COLUMNS)


def bronze_partition_read(spark: SparkSession, root: str) -> DataFrame:
    """Store Bronze partitioned by date, then read it back by name and storage
    root with a SQL predicate that prunes partitions."""
    run = workspace.new_run_dir(spark, "bronze_partition_read")
    tables.write_table(bronze(spark, root), run, "trade", mode="overwrite", partition_by=["partition"])
    return tables.read_table(spark, run, "trade", schema=BRONZE, condition=PARTITION_PREDICATE)


def bar_validity(spark: SparkSession, root: str) -> DataFrame:
    return clean.flag_validity(bronze(spark, root))


def bronze_dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    return clean.dedup_exact(bronze(spark, root))


def bronze_dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    return clean.dedup_latest(bronze(spark, root))


def bars_as_of(spark: SparkSession, root: str) -> DataFrame:
    return clean.snapshot_as_of(bronze(spark, root), AS_OF_BATCH)


def schema_evolve_union(spark: SparkSession, root: str) -> DataFrame:
    return schema_ops.evolve_union(bronze(spark, root), read_input(spark, root, "restated_bars"))


def batch_schema_conform(spark: SparkSession, root: str) -> DataFrame:
    """Schema report of the restatement feed against Bronze; an accepted batch
    would be aligned by name and appended, a rejected one writes nothing."""
    batch = read_stored(spark, root, "restated_bars")
    return schema_ops.conform_report(spark, batch, BRONZE)
