"""Micro-batch upserts of bars into Silver, Gold and alert tables.

Each micro-batch is merged into Silver with the latest-version rule and Gold is
recomputed for the symbol-days it touches; no bar is dropped for lateness (no
watermark). The merge is a maximum over a total order, so a micro-batch that
``foreachBatch`` replays after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import clean, gold, quality, signals
from barforge.plans import layers
from barforge.plans.storage import exists, rewrite_partitions, stage, write_partitioned
from barforge.schemas import GOLD_COLUMNS, GOLD_PARTITIONS


def upsert_bars(
    spark: SparkSession,
    bars: DataFrame,
    silver_path: str,
    gold_path: str,
    layout: layers.SilverLayout = layers.DEFAULT_LAYOUT,
) -> DataFrame:
    """Merge Bronze-shaped bars into Silver and correct Gold; returns the
    touched (symbol, trade_dt)."""
    if not exists(spark, silver_path):
        rows = stage(clean.silver_rows(bars.select(*layers.BAR_COLUMNS)))
        write_partitioned(layout.with_partitions(rows), silver_path, layout.columns)
        touched = stage(layers.touched_days(rows))
    else:
        touched = layers.merge_into_silver(spark, silver_path, bars, layout)
    if not exists(spark, gold_path):
        daily = gold.daily_kpis(clean.clean_bars(layers.read_silver(spark, silver_path, layout)))
        write_partitioned(daily.select(*GOLD_COLUMNS), gold_path, GOLD_PARTITIONS)
    else:
        layers.correct_gold(spark, silver_path, gold_path, touched, layout)
    return touched


#: Folders of the alerts table, each of a group of symbols.
ALERT_GROUPS = 8
ALERTS = "symbol string, trade_dt date, volume bigint, base_volume double, spike_pct double, alert boolean"


def read_volume_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts table; the row without a day that marks an emptied group is left out."""
    columns = [c.split()[0] for c in ALERTS.split(", ")]
    return _stored_alerts(spark, path).select(*columns)


def _stored_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{ALERTS}, symbol_group int").parquet(path).filter("trade_dt is not null")


def _with_group(df: DataFrame) -> DataFrame:
    return df.withColumn("symbol_group", F.pmod(F.xxhash64("symbol"), F.lit(ALERT_GROUPS)).cast("int"))


def refresh_volume_alerts(spark: SparkSession, gold_path: str, touched: DataFrame, alerts_path: str) -> None:
    """Recompute volume-spike rows for every group of symbols with a touched day (later
    days' baselines include it) and replace those groups' partitions."""
    groups = _with_group(touched).select("symbol_group").distinct()
    daily = _with_group(layers.read_gold(spark, gold_path)).join(groups, "symbol_group", "left_semi")
    fresh = signals.volume_spike(daily).select(
        "symbol", "trade_dt", "volume", "base_volume", "spike_pct", "alert"
    )
    staged = stage(_with_group(fresh))
    if not exists(spark, alerts_path):
        write_partitioned(staged, alerts_path, ["symbol_group"])
        return
    rewrite_partitions(staged, groups, alerts_path, ["symbol_group"], stored=_stored_alerts(spark, alerts_path))


def run_upserts(
    stream: DataFrame,
    to_bars,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    alerts_path: str | None = None,
    layout: layers.SilverLayout = layers.DEFAULT_LAYOUT,
) -> None:
    """Apply every available micro-batch of ``stream`` (mapped to bars by
    ``to_bars``) to Silver and Gold, then stop."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        bars = stage(to_bars(batch))
        if bars.limit(1).count() == 0:
            return
        touched = upsert_bars(spark, bars, silver_path, gold_path, layout)
        if alerts_path is not None:
            refresh_volume_alerts(spark, gold_path, touched, alerts_path)

    q = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


LAGS = "symbol string, trade_dt date, max_lag_seconds bigint, n_over_sla bigint"


def read_ingest_lag(spark: SparkSession, path: str) -> DataFrame:
    """One row per symbol-day, from the figures of all micro-batches."""
    figures = spark.read.schema(LAGS).parquet(path)
    return figures.groupBy("symbol", "trade_dt").agg(
        F.max("max_lag_seconds").alias("max_lag_seconds"), F.sum("n_over_sla").alias("n_over_sla")
    )


def track_ingest_lag(
    bars: DataFrame, out_path: str, checkpoint: str, sla_seconds: int = 86400, zone: str = "America/New_York"
) -> None:
    """Per symbol-day delay from bar time to fetch time. Each micro-batch writes the
    figures of its own bars under its own folder, so that repeating it replaces them;
    nothing is kept as state and no earlier figure is written again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            quality.ingest_lag(batch, sla_seconds, zone)
            .withColumn("run_batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_batch")
            .parquet(out_path)
        )

    q = bars.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
