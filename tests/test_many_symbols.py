"""Jobs over many symbols: files and micro-batches follow the amount of data."""

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from barforge import workspace
from barforge.plans import gold_jobs, storage
from barforge.schemas import RESTATED_BARS, TABLES
from barforge.streaming import upserts

SYMBOLS = 40


@pytest.fixture(scope="module")
def many_symbols(spark):
    """Made-up bars of one minute: every symbol in Bronze, and restated by the vendor."""
    root = workspace.new_run_dir(spark, "many_symbols")
    at = F.lit(datetime(2024, 4, 2, 10)).cast("timestamp_ntz")
    prices = [F.lit(10.0).alias(c) for c in ("open", "high", "low", "close")]
    symbol = F.concat(F.lit("S"), F.col("id")).alias("symbol")
    bars = spark.range(SYMBOLS).select(symbol, at.alias("trade_timestamp"), *prices, F.lit(5).cast("long").alias("volume"))
    bronze = bars.select("*", F.lit(1712052000).cast("long").alias("batch_id"), F.lit("2024-04-02").alias("partition"))
    bronze.select(*TABLES["trade_bronze"].names).write.parquet(f"{root}/trade_bronze.parquet")
    late = bars.withColumn("volume", F.lit(7).cast("long")).select("*", F.lit(1712152000).cast("long").alias("batch_id"), F.lit("restatement").alias("source"))
    late.select(*RESTATED_BARS.names).write.parquet(f"{root}/restated_bars.parquet")
    return root


@pytest.mark.parametrize("job", [ gold_jobs.gold_late_correction, gold_jobs.bi_view_refresh])
def test_folders_of_merged_silver_do_not_grow_with_symbols(spark, many_symbols, job):
    before = set(glob.glob(f"{workspace.shared_root(spark)}/barforge/{job.__name__}/*"))
    assert job(spark, many_symbols).count() == SYMBOLS
    (run,) = set(glob.glob(f"{workspace.shared_root(spark)}/barforge/{job.__name__}/*")) - before
    assert 1 <= len(glob.glob(f"{run}/silver/*/*/")) <= 8


def _late_bars(spark, root):
    return spark.read.schema(RESTATED_BARS).parquet(f"{root}/restated_bars.parquet").withColumn("trade_dt", F.to_date("trade_timestamp"))


def test_files_follow_days_and_are_opened_by_several_tasks(spark, many_symbols):
    bars = _late_bars(spark, many_symbols).coalesce(1)
    run = workspace.new_run_dir(spark, "many_files")
    storage.write_partitioned(bars, f"{run}/symbols", ["symbol", "trade_dt"])
    files = glob.glob(f"{run}/symbols/*/*/*.parquet")
    assert len(files) == SYMBOLS
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 2
    storage.write_partitioned(bars, f"{run}/days", ["trade_dt"])
    assert len(glob.glob(f"{run}/days/*/*.parquet")) == 1


def test_delays_of_several_micro_batches_add_up_without_state(spark, many_symbols):
    run = workspace.new_run_dir(spark, "many_delays")
    bars = _late_bars(spark, many_symbols)
    for extra in (0, 1_000_000, 10):
        bars.withColumn("batch_id", F.col("batch_id") + extra).coalesce(1).write.mode("append").parquet(f"{run}/bars")
        stream = spark.readStream.schema(bars.schema).parquet(f"{run}/bars")
        upserts.track_ingest_lag(stream, f"{run}/lag", f"{run}/checkpoint")
    rows = upserts.read_ingest_lag(spark, f"{run}/lag").collect()
    assert len(rows) == SYMBOLS
    # 10:00 in New York is 1712066400; only the second delay is over a day
    assert {(r.max_lag_seconds, r.n_over_sla) for r in rows} == {(1712152000 + 1_000_000 - 1712066400, 1)}
    assert not glob.glob(f"{run}/checkpoint/state/*")
