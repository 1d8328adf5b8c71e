"""Gold jobs: daily KPIs and aggregates over clean Silver bars, window
measures and alerts, late correction and the BI table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import workspace
from barforge.operators import clean, gold, normalize, signals
from barforge.plans import layers
from barforge.plans.bronze_jobs import bronze
from barforge.plans.payload_jobs import payloads
from barforge.plans.storage import stage, write_partitioned
from barforge.schemas import GOLD_COLUMNS
from barforge.sources.tables import read_input


def clean_silver(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows of Silver derived from Bronze (latest version per bar)."""
    return clean.clean_bars(clean.silver_rows(bronze(spark, root)))


def gold_rows(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_kpis(clean_silver(spark, root)).select(*GOLD_COLUMNS)


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily KPIs, written partitioned by trade_dt and read back."""
    run = workspace.new_run_dir(spark, "daily_kpis")
    paths = layers.LayerPaths(run)
    return layers.build_gold(spark, clean.silver_rows(bronze(spark, root)), paths.gold)


def trade_volume(spark: SparkSession, root: str) -> DataFrame:
    return gold.trade_volume(clean_silver(spark, root))


def resample_bars(spark: SparkSession, root: str) -> DataFrame:
    return gold.resample(clean_silver(spark, root), 5)


def latest_bar_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return gold.latest_bar(clean_silver(spark, root))


def price_change_pct(spark: SparkSession, root: str) -> DataFrame:
    return signals.price_change(gold_rows(spark, root)).select(
        "symbol", "trade_dt", "close", "prev_close", "price_change_pct"
    )


def avg_7d(spark: SparkSession, root: str) -> DataFrame:
    return signals.moving_avg(gold_rows(spark, root)).select(
        "symbol", "trade_dt", "close", "avg_7d", "n_days"
    )


def volatility_score(spark: SparkSession, root: str) -> DataFrame:
    return signals.volatility(gold_rows(spark, root)).select(
        "symbol", "trade_dt", "price_change_pct", "volatility_score"
    )


def volume_spike_alert(spark: SparkSession, root: str) -> DataFrame:
    return signals.volume_spike(gold_rows(spark, root)).select(
        "symbol", "trade_dt", "volume", "base_volume", "spike_pct", "alert"
    )


def price_anomaly_alert(spark: SparkSession, root: str) -> DataFrame:
    return signals.price_anomaly(gold_rows(spark, root)).select(
        "symbol", "trade_dt", "close", "mean_close", "sd_close", "z_score", "alert"
    )


def pe_ratio_alert(spark: SparkSession, root: str) -> DataFrame:
    earnings = read_input(spark, root, "earnings_reports")
    return signals.pe_ratio(gold_rows(spark, root), earnings).select(
        "symbol", "trade_dt", "close", "eps", "pe_ratio", "alert"
    )


def signal_alerts(spark: SparkSession, root: str) -> DataFrame:
    earnings = read_input(spark, root, "earnings_reports")
    return signals.alert_feed(gold_rows(spark, root), earnings)


def top_movers_daily(spark: SparkSession, root: str) -> DataFrame:
    return signals.top_movers(signals.price_change(gold_rows(spark, root)))


def bi_view(spark: SparkSession, root: str, table: str = "bi_view") -> DataFrame:
    """Gold with window measures, saved as ``barforge.<table>``, which each run replaces."""
    run = workspace.new_run_dir(spark, "bi_view")
    db = workspace.named_database(spark)
    return layers.save_bi_table(gold_rows(spark, root), f"{db}.{table}", f"{run}/bi_view")


def _corrected(spark: SparkSession, root: str, job: str):
    run = workspace.new_run_dir(spark, job)
    paths, layout = layers.LayerPaths(run), layers.MERGED_LAYOUT
    layers.build_silver(spark, bronze(spark, root), paths.silver, layout=layout)
    layers.build_gold(spark, layers.read_silver(spark, paths.silver, layout), paths.gold)
    touched = layers.merge_into_silver(spark, paths.silver, read_input(spark, root, "restated_bars"), layout)
    touched.write.mode("overwrite").parquet(paths.touched)
    corrected = layers.correct_gold(spark, paths.silver, paths.gold, touched, layout)
    return run, paths, touched, corrected


def gold_late_correction(spark: SparkSession, root: str) -> DataFrame:
    """Gold after merging the restatement feed: only touched symbol-days are
    recomputed; the touched list is stored beside Gold."""
    _, _, _, corrected = _corrected(spark, root, "gold_late_correction")
    return corrected


def gold_half_hour_correction(spark: SparkSession, root: str, buckets: int = 2) -> DataFrame:
    """Gold after merging the restatement feed, corrected through stored half-hours, so
    that a late bar costs the reading of its half-hour and not of its day."""
    layout = layers.SilverLayout(buckets)
    paths = layers.LayerPaths(workspace.new_run_dir(spark, "gold_half_hour_correction"))
    layers.build_silver(spark, bronze(spark, root), paths.silver, layout=layout)
    parts = gold.half_hours(clean.clean_bars(layers.read_silver(spark, paths.silver, layout)))
    write_partitioned(parts, paths.half_hours, ["trade_dt"])
    write_partitioned(gold.days_of(layers.read_half_hours(spark, paths.half_hours)).select(*GOLD_COLUMNS), paths.gold, ["trade_dt"])
    changes = layers.merge_changes(spark, paths.silver, read_input(spark, root, "restated_bars"), layout)
    return layers.correct_by_half_hour(spark, paths, changes, layout)


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What closes did one, three and five trading days after each kind of alert,
    beside all days."""
    daily = stage(gold_rows(spark, root))
    return signals.backtest(daily, signals.alert_feed(daily, read_input(spark, root, "earnings_reports")))


def bi_view_refresh(spark: SparkSession, root: str) -> DataFrame:
    """BI table before and after a late correction: rows of every symbol with a
    touched day are recomputed, the others are kept."""
    run = workspace.new_run_dir(spark, "bi_view_refresh")
    db = workspace.new_database(spark)
    table, path = f"{db}.bi_view", f"{run}/bi_view"
    paths, layout = layers.LayerPaths(run), layers.MERGED_LAYOUT
    layers.build_silver(spark, bronze(spark, root), paths.silver, layout=layout)
    before = layers.build_gold(spark, layers.read_silver(spark, paths.silver, layout), paths.gold)
    old_bi = layers.save_bi_table(before, table, path)
    touched = layers.merge_into_silver(spark, paths.silver, read_input(spark, root, "restated_bars"), layout)
    touched.write.mode("overwrite").parquet(paths.touched)
    corrected = layers.correct_gold(spark, paths.silver, paths.gold, touched, layout)
    return layers.refresh_bi(spark, corrected, old_bi, touched, table, path)


def medallion_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bronze -> Silver (checked) -> Gold -> BI table; returns the BI rows."""
    run = workspace.new_run_dir(spark, "medallion_refresh")
    db = workspace.new_database(spark)
    return refresh_layers(spark, bronze(spark, root), run, db)


def refresh_layers(spark: SparkSession, bronze_rows: DataFrame, storage_root: str, database: str) -> DataFrame:
    """Run every layer from Bronze. A failed Silver check raises before Silver,
    Gold or BI is written. Rerunning over the same Bronze rewrites the same
    tables (each write replaces its table)."""
    paths = layers.LayerPaths(storage_root)
    layers.build_silver(spark, bronze_rows, paths.silver)
    gold_df = layers.build_gold(spark, layers.read_silver(spark, paths.silver), paths.gold)
    return layers.save_bi_table(gold_df, f"{database}.bi_view", f"{storage_root}/bi_view")


def daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The provider's own daily bars (stamped midnight) beside days built from
    Bronze's minute bars, to find missing minutes and wrong closes."""
    is_daily = F.col("trade_timestamp") == F.to_date("trade_timestamp").cast("timestamp_ntz")
    official = clean.silver_rows(normalize.normalize(payloads(spark, root)).filter(is_daily))
    minutes = clean.silver_rows(bronze(spark, root).filter(~is_daily))
    return gold.reconcile_days(clean.clean_bars(official), gold.daily_kpis(clean.clean_bars(minutes)))
