"""Plan shape: pruning reaches the scan, no Python in the hot path, one
exchange for all window measures."""

from barforge.plans import bronze_jobs, gold_jobs
from compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_predicate_prunes(spark):
    df = bronze_jobs.bronze_partition_read(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(partition" in plan
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,QZX)]" in plan


def test_no_python_udfs(spark):
    for job in [gold_jobs.bi_view, gold_jobs.signal_alerts, bronze_jobs.bar_validity]:
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_window_measures_share_one_shuffle_by_symbol(spark):
    """Bars are deduplicated on (symbol, time) and summed per (symbol, day) with
    map-side partial aggregation; all window measures then share one exchange
    of the small daily rows by symbol."""
    import re

    frame = gold_jobs.signals.bi_view(gold_jobs.gold_rows(spark, data_dir("sf0.001")))
    text = _plan(frame)
    assert len(re.findall(r"hashpartitioning\(symbol#\d+, \d+\)", text)) == 1
    assert len(re.findall(r"hashpartitioning\(symbol#\d+, trade_timestamp#\d+, \d+\)", text)) == 1
