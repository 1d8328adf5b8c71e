"""Approximate results against brute force, and jobs whose results are
checked by round trips or by properties rather than by SQL."""

import math
import os

import pytest
from pyspark.sql import functions as F

from barforge import workspace
from barforge.operators import schema_ops
from barforge.plans import bronze_jobs, gold_jobs, insight_jobs, model_jobs, raw_jobs
from barforge.plans.gold_jobs import clean_silver
from barforge.schemas import BRONZE
from barforge.sources.tables import read_input
from compare import data_dir, diff


def test_return_quantiles_within_rank_tolerance(spark):
    root = data_dir("sf0.001")
    got = {(r.symbol, r.trade_dt): r for r in insight_jobs.approx_return_quantiles(spark, root).collect()}
    bars = clean_silver(spark, root).select("symbol", "trade_dt", "trade_timestamp", "close").collect()
    series = {}
    for b in sorted(bars, key=lambda b: (b.symbol, b.trade_dt, b.trade_timestamp)):
        series.setdefault((b.symbol, b.trade_dt), []).append(b.close)
    expected_keys = {k for k, v in series.items() if len(v) > 1}
    assert set(got) == expected_keys
    for key, closes in series.items():
        if len(closes) < 2:
            continue
        rets = sorted(c / p - 1 for p, c in zip(closes, closes[1:]))
        n = len(rets)
        row = got[key]
        assert row.n_returns == n
        for q, value in [(0.05, row.q05), (0.5, row.q50), (0.95, row.q95)]:
            exact = max(1, math.ceil(q * n))
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, r in enumerate(rets) if r == value]
            assert ranks and min(abs(r - exact) for r in ranks) <= tol


def test_distinct_keys_estimate_within_five_percent(spark):
    root = data_dir("odd")
    b = read_input(spark, root, "trade_bronze")
    exact = {
        r.partition: r.n
        for r in b.filter("symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND partition IS NOT NULL")
        .groupBy("partition")
        .agg(F.countDistinct("symbol", "trade_timestamp").alias("n"))
        .collect()
    }
    for r in insight_jobs.approx_distinct_keys(spark, root).collect():
        assert abs(r.approx_keys - exact.get(r.partition, 0)) <= 0.05 * exact.get(r.partition, 0)


def test_conform_rejects_extra_and_wrong_types(spark):
    late = read_input(spark, data_dir("sf0.001"), "restated_bars")
    report = {r.column_name: r for r in schema_ops.conform_report(spark, late, BRONZE).collect()}
    assert report["source"].status == "extra" and report["partition"].status == "missing"
    assert not report["batch_id"].batch_accepted
    with pytest.raises(schema_ops.SchemaMismatch):
        schema_ops.conform(late, BRONZE)
    aligned = schema_ops.conform(late.drop("source").select(*reversed(late.drop("source").columns)), BRONZE)
    assert aligned.columns == BRONZE.fieldNames()


def test_incremental_clean_equals_two_separate_runs(spark):
    got = raw_jobs.raw_clean_incremental(spark, data_dir("sf0.001")).collect()
    p = read_input(spark, data_dir("sf0.001"), "quote_payloads")
    cut = raw_jobs.INCREMENTAL_CUTOFF
    expected = raw_jobs.clean_rows(p.filter(F.col("fetched_at") <= cut)).collect() + raw_jobs.clean_rows(
        p.filter(F.col("fetched_at") > cut)
    ).collect()
    assert not diff(got, expected)


def test_model_reports_held_out_accuracy(spark):
    rows = model_jobs.gold_feature_model_retrain(spark, data_dir("sf0.01")).collect()
    gold = gold_jobs.daily_kpis(spark, data_dir("sf0.01"))
    labelled = gold.count() - gold.select("symbol").distinct().count()  # a symbol's last day has no label
    assert sum(r.n_test for r in rows) == labelled
    assert [r.week for r in rows] == sorted({r.week for r in rows})
    assert rows[0].n_train == 0 and rows[0].accuracy is None
    assert all(r.n_train > 0 and 0.0 <= r.accuracy <= 1.0 for r in rows[1:])


def test_heavy_hitters_exact_share(spark):
    root = data_dir("odd")
    got = {r.symbol: r for r in insight_jobs.heavy_hitter_symbols(spark, root).collect()}
    b = read_input(spark, root, "trade_bronze")
    n = b.count()
    counts = {r.symbol: r["count"] for r in b.groupBy("symbol").count().collect() if r.symbol is not None}
    assert set(got) == {s for s, c in counts.items() if c >= 0.01 * n}
    for s, r in got.items():
        assert r.approx_rows == counts[s] and math.isclose(r.share, counts[s] / n)


def test_bronze_ingest_rerun_appends_again(spark):
    root = data_dir("sf0.001")
    run = workspace.new_run_dir(spark, "test_ingest")
    db = workspace.new_database(spark)
    p = read_input(spark, root, "quote_payloads")
    args = (f"{db}.trade", f"{run}/bronze", f"{run}/q", f"{run}/c")
    once = bronze_jobs.ingest_payloads(spark, p, *args).appended.count()
    twice = bronze_jobs.ingest_payloads(spark, p, *args).appended.count()
    assert twice == once  # each run returns its own rows
    assert spark.table(args[0]).count() == 2 * once
    assert os.path.isdir(f"{run}/bronze".replace("file:", ""))


def test_report_mode_appends_failing_payloads(spark):
    root = data_dir("sf0.001")
    p = read_input(spark, root, "quote_payloads")
    counts = []
    for mode in ("block", "report"):
        run = workspace.new_run_dir(spark, "test_ingest_mode")
        db = workspace.new_database(spark)
        res = bronze_jobs.ingest_payloads(spark, p, f"{db}.t", f"{run}/b", f"{run}/q", f"{run}/c", on_fail=mode)
        counts.append(res.appended.count())
    from barforge.plans import payload_jobs

    assert counts[0] <= counts[1] == payload_jobs.payload_normalize(spark, root).count()
