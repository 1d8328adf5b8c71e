"""Raw-zone jobs: landing payloads, the cleaning job that turns landed payloads
into a cleaned Parquet folder (once, or incrementally with a checkpoint), and
dropping the fields that hold no value in any document of a raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import workspace
from barforge.operators import clean, normalize
from barforge.plans.payload_jobs import payloads
from barforge.plans.storage import stage
from barforge.sources import raw_zone

CLEAN_COLUMNS = ["trade_timestamp", "symbol", "open", "high", "low", "close", "volume"]
INCREMENTAL_CUTOFF = 1713916800  # 2024-04-24 00:00:00 UTC: what the first run has landed


def raw_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every fetched payload in a new raw zone and read the zone back."""
    zone = workspace.new_run_dir(spark, "raw_zone")
    raw_zone.land(payloads(spark, root), zone)
    return raw_zone.read_landed(spark, zone)


def split_landed(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaning step: (cleaned bars, unusable payloads with their reason).

    Cleaned bars have no null or NaN in any of the seven kept columns, each distinct
    row once. Payloads are parsed once and staged, and both results read that.
    """
    keys = ["object_key", "symbol", "fetched_at"]
    text = F.when(~normalize.is_usable(), F.col("payload")).alias("payload")
    bars = normalize.only_usable(normalize.bars_column()).alias("_bars")
    staged = stage(normalize.parse(landed).select(*keys, "reason", text, bars))
    rows = staged.select(F.inline("_bars")).select(*CLEAN_COLUMNS)
    rejected = staged.filter(F.col("reason").isNotNull()).select(*keys, "reason", "payload")
    return clean.dedup_exact(clean.drop_null_rows(rows)), rejected


def clean_rows(landed: DataFrame) -> DataFrame:
    return split_landed(landed)[0]


def clean_zone(spark: SparkSession, zone: str, cleaned_path: str, quarantine_path: str) -> None:
    """One run of the cleaning job over everything landed in ``zone``.

    Unusable payloads go to the quarantine folder with their reason; they
    never stop the others.
    """
    rows, rejected = split_landed(raw_zone.read_landed(spark, zone))
    rejected.write.mode("append").parquet(quarantine_path)
    rows.write.mode("append").parquet(cleaned_path)


def read_cleaned(spark: SparkSession, cleaned_path: str) -> DataFrame:
    return spark.read.parquet(cleaned_path).select(*CLEAN_COLUMNS)


def raw_clean_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Land the payloads, then clean the raw zone into a Parquet folder."""
    run = workspace.new_run_dir(spark, "raw_clean")
    zone = f"{run}/raw"
    raw_zone.land(payloads(spark, root), zone, symbol_folders=False)
    clean_zone(spark, zone, f"{run}/cleaned", f"{run}/quarantine")
    return read_cleaned(spark, f"{run}/cleaned")


def clean_new_objects(
    spark: SparkSession,
    zone: str,
    cleaned_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Clean only objects landed since the last run (the checkpoint remembers
    which landed files were processed), then stop. Unusable payloads go to the
    quarantine folder with their reason.

    Each run reads the new documents as one micro-batch and removes repeats
    within it. A micro-batch is written under its own batch folder with
    dynamic overwrite, so a batch replayed after a stop replaces itself instead
    of appending twice.
    """
    stream = (
        spark.readStream.schema(raw_zone.DOC_SCHEMA)
        .option("maxFilesPerTrigger", max_files or 1 << 30)
        .json(raw_zone.docs_path(zone))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for rows, path in zip(split_landed(batch), (cleaned_path, quarantine_path)):
            (
                rows.withColumn("run_batch", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("run_batch")
                .parquet(path)
            )

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def raw_clean_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Two scheduled runs of the cleaning job: the first over the objects landed
    by the cut-off, the second over the rest only; returns the folder's rows."""
    run = workspace.new_run_dir(spark, "raw_clean_incremental")
    zone, cleaned, rejected, ckpt = f"{run}/raw", f"{run}/cleaned", f"{run}/quarantine", f"{run}/checkpoint"
    all_payloads = payloads(spark, root)
    raw_zone.land(all_payloads.filter(F.col("fetched_at") <= INCREMENTAL_CUTOFF), zone, symbol_folders=False)
    clean_new_objects(spark, zone, cleaned, rejected, ckpt)
    raw_zone.land(all_payloads.filter(F.col("fetched_at") > INCREMENTAL_CUTOFF), zone, symbol_folders=False)
    clean_new_objects(spark, zone, cleaned, rejected, ckpt)
    return read_cleaned(spark, cleaned)


def null_field_drop(spark: SparkSession, root: str) -> DataFrame:
    """Land the payloads, give each top-level field found in them a column, drop
    the columns that are null in every row and write the cleaned zone; returns it
    read back."""
    run = workspace.new_run_dir(spark, "null_field_drop")
    raw_zone.land(payloads(spark, root), f"{run}/raw", symbol_folders=False)
    fields = normalize.payload_fields(raw_zone.read_landed(spark, f"{run}/raw"))
    clean.drop_null_fields(stage(fields)).write.mode("append").parquet(f"{run}/cleaned")
    return spark.read.parquet(f"{run}/cleaned")
