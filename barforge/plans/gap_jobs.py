"""Filling minutes that Bronze lacks from payloads that were landed already."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge import workspace
from barforge.operators import clean, normalize, quality
from barforge.plans.bronze_jobs import bronze
from barforge.plans.check_jobs import AS_OF, MISSING_BAR_WAIT
from barforge.plans.check_sql import DQ_MISSING_BARS_SQL
from barforge.plans.payload_jobs import payloads
from barforge.plans.payload_sql import PAYLOAD_NORMALIZE_SQL
from barforge.plans.bronze_sql import silver_rows_sql
from barforge.plans.storage import stage
from barforge.schemas import BRONZE, BRONZE_COLUMNS
from barforge.sources.tables import read_table, write_table


def fill_gaps(gaps: DataFrame, bars: DataFrame) -> DataFrame:
    """The bars that fall into a gap of their symbol, with ``gap_start``.

    Gaps of a symbol-day don't overlap, so on one timeline of both each bar can only
    belong to the last gap that began before it; bars and gaps are never paired.
    """
    openings = gaps.select("symbol", "trade_dt", F.col("gap_start").alias("at"), F.struct("gap_start", "gap_end").alias("gap"))
    found = bars.select("symbol", F.to_date("trade_timestamp").alias("trade_dt"), F.col("trade_timestamp").alias("at"), F.struct(*BRONZE_COLUMNS).alias("bar"))
    timeline = openings.unionByName(found, allowMissingColumns=True)
    before = Window.partitionBy("symbol", "trade_dt").orderBy("at", F.col("bar").isNotNull())
    last = timeline.withColumn("gap", F.last("gap", ignorenulls=True).over(before))
    return last.filter(F.col("bar").isNotNull() & (F.col("at") <= F.col("gap.gap_end"))).select("bar.*", "gap.gap_start")


def backfill(spark: SparkSession, storage_root: str, table: str, payload_rows: DataFrame) -> DataFrame:
    """Append to the Bronze table the valid bars of the payloads that it lacks; returns
    one row per gap with what was recovered. Gaps that may still fill themselves are
    left alone. A second run finds nothing more."""
    stored = read_table(spark, storage_root, table, BRONZE)
    gaps = stage(quality.missing_bars(stored, AS_OF, MISSING_BAR_WAIT).filter("status = 'missing'"), "gaps")
    latest = clean.flag_validity(clean.dedup_latest(normalize.normalize(payload_rows)))
    recovered = stage(fill_gaps(gaps, latest.filter("is_valid")), "recovered")
    write_table(recovered.select(*BRONZE_COLUMNS), storage_root, table, partition_by=["partition"])
    per_gap = recovered.groupBy("symbol", "gap_start").agg(F.count("*").alias("n_recovered"), F.sum("volume").alias("recovered_volume"))
    report = gaps.drop("status").join(per_gap, ["symbol", "gap_start"], "left").na.fill(0, ["n_recovered", "recovered_volume"])
    return report.select("symbol", "trade_dt", "gap_start", "gap_end", "n_missing", "n_recovered", "recovered_volume")


def gap_backfill(spark: SparkSession, root: str) -> DataFrame:
    """What the landed payloads recover of the minutes that Bronze lacks."""
    run = workspace.new_run_dir(spark, "gap_backfill")
    write_table(bronze(spark, root), run, "trade", mode="overwrite", partition_by=["partition"])
    return backfill(spark, run, "trade", payloads(spark, root))


GAP_BACKFILL_SQL = f"""
SELECT g.symbol, g.trade_dt, g.gap_start, g.gap_end, g.n_missing, count(b.symbol), coalesce(sum(b.volume), 0)
FROM (SELECT * FROM ({DQ_MISSING_BARS_SQL}) WHERE status = 'missing') g
LEFT JOIN (SELECT * FROM ({silver_rows_sql(f"({PAYLOAD_NORMALIZE_SQL})")}) WHERE is_valid) b
  ON b.symbol = g.symbol AND b.trade_timestamp BETWEEN g.gap_start AND g.gap_end
GROUP BY ALL"""
