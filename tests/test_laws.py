"""Laws the jobs must obey: idempotence, order independence, equivalence of
incremental and full computation."""

import datetime as dt

from pyspark.sql import functions as F

from barforge.operators import clean, gold
from barforge.plans.bronze_jobs import bronze
from barforge.schemas import BRONZE
from barforge import workspace
from compare import data_dir, diff


def test_dedup_latest_idempotent_and_order_free(spark):
    b = bronze(spark, data_dir("odd"))
    once = clean.dedup_latest(b)
    twice = clean.dedup_latest(once)
    shuffled = clean.dedup_latest(b.repartition(7).orderBy(F.rand(3)))
    assert not diff(once.collect(), twice.collect())
    assert not diff(once.collect(), shuffled.collect())


def test_as_of_latest_batch_equals_latest(spark):
    b = bronze(spark, data_dir("sf0.001"))
    top = b.agg(F.max("batch_id")).first()[0]
    assert not diff(clean.snapshot_as_of(b, top).collect(), clean.dedup_latest(b).collect())


def test_resample_in_two_steps_equals_one(spark):
    bars = clean.clean_bars(clean.silver_rows(bronze(spark, data_dir("sf0.001"))))
    direct = gold.resample(bars, 15)
    two_step = gold.resample(gold.resample(bars, 5), 15)
    assert not diff(direct.collect(), two_step.collect())


def test_gate_raises_for_a_failing_batch(spark):
    import pytest

    from barforge.operators import quality

    # Made-up batch with a missing bar time.
    rows = [(7, None, "AAA", 1.0, 2.0, 1.0, 1.5, 10, None), (8, dt.datetime(2024, 1, 2, 9, 30), "AAA", 1.0, 2.0, 1.0, 1.5, 10, "2024-01-02")]
    df = spark.createDataFrame(rows, BRONZE)
    results = quality.evaluate(df, quality.bronze_suite(df), by=["batch_id"])
    verdicts = {r.batch_id: r for r in quality.verdicts(results, ["batch_id"]).collect()}
    assert verdicts[7].verdict == "fail" and not verdicts[7].write_allowed
    assert verdicts[8].verdict == "warn" and verdicts[8].write_allowed
    with pytest.raises(quality.QualityGateError):
        quality.enforce(results.filter("batch_id = 7"), "bronze batch 7")
    quality.enforce(results.filter("batch_id = 8"), "bronze batch 8")


def test_second_backfill_recovers_nothing(spark):
    from barforge.plans import gap_jobs
    from barforge.plans.payload_jobs import payloads
    from barforge.sources.tables import read_table, write_table

    root, run = data_dir("sf0.001"), workspace.new_run_dir(spark, "law_backfill")
    rows = bronze(spark, root).filter("minute(trade_timestamp) % 7 <> 3")  # more gaps to fill
    write_table(rows, run, "trade", mode="overwrite", partition_by=["partition"])
    first = gap_jobs.backfill(spark, run, "trade", payloads(spark, root)).agg(F.sum("n_recovered")).first()[0]
    assert first > 0 and read_table(spark, run, "trade", BRONZE).count() == rows.count() + first
    assert gap_jobs.backfill(spark, run, "trade", payloads(spark, root)).filter("n_recovered > 0").count() == 0
