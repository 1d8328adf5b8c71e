"""Odd payloads, stored schemas, gates and partition rewrites. All rows are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barforge import workspace
from barforge.operators import gold, normalize, quality, schema_ops
from barforge.plans import bronze_jobs, check_jobs, payload_jobs
from barforge.schemas import BRONZE, QUOTE_PAYLOADS


def payload_row(spark, series, key="k"):
    body = json.dumps({"Meta Data": {"2. Symbol": "X"}, "Time Series (1min)": series})
    return spark.createDataFrame([(key, "X", 100, "TIME_SERIES_INTRADAY", "1min", "compact", 200, body)], QUOTE_PAYLOADS)


def bar(day, minute, symbol="X", batch=1, close=10.0, low=9.0):
    ts = dt.datetime(2024, 4, day, 10, minute)
    return (batch, ts, symbol, 10.0, 11.0, low, close, 5, ts.strftime("%Y-%m-%d"))


def test_one_odd_entry_does_not_cost_the_others(spark):
    series = {"2024-04-01 10:00:00": {"4. close": "12.5"}, "2024-04-01 10:01:00": "no bar", "2024-04-01 10:02:00": {"4. close": "13"}}
    rows = payload_row(spark, series)
    found = {r.trade_timestamp.minute: r.close for r in normalize.normalize(rows).collect()}
    assert found == {0: 12.5, 1: None, 2: 13.0}
    assert normalize.quarantine(rows).count() == 0


def test_only_decimal_text_is_a_price(spark):
    texts = ["12d", "0x1p3", "1.5", "-2", ".5", "1e3", "NaN", "Infinity", "", "1.2.3"]
    series = {f"2024-04-01 10:{i:02d}:00": {"4. close": t} for i, t in enumerate(texts)}
    found = {r.trade_timestamp.minute: r.close for r in normalize.normalize(payload_row(spark, series)).collect()}
    assert [found[i] for i in (0, 1, 7, 8, 9)] == [None] * 5
    assert [found[i] for i in (2, 3, 4, 5)] == [1.5, -2.0, 0.5, 1000.0] and found[6] != found[6]


def test_csv_keeps_white_space(spark):
    rows = normalize.text_rows(payload_row(spark, {" 2024-04-01 10:00:00 ": {"1. open": " 1 ", "4. close": "\t2"}}))
    path = workspace.new_run_dir(spark, "csv")
    payload_jobs.write_csv(rows, path)
    back = payload_jobs.read_csv(spark, path).first()
    assert (back.trade_timestamp, back.open, back.close) == (" 2024-04-01 10:00:00 ", " 1 ", "\t2")


def test_csv_keeps_line_breaks_and_quotes(spark):
    texts = ["a\nb", "a\rb", "a\r\nb", 'a "b"\n', "\n", '"', "", None]
    rows = spark.createDataFrame([(t, "X", "1", "2", "3", "4", "5") for t in texts], ", ".join(f"{c} string" for c in payload_jobs.CSV_COLUMNS))
    path = payload_jobs.write_csv(rows, workspace.new_run_dir(spark, "test_csv"))
    assert sorted(map(repr, (r[0] for r in payload_jobs.read_csv(spark, path).collect()))) == sorted(map(repr, texts))


@pytest.fixture()
def stored(spark):
    """A table folder whose trade_bronze lacks ``symbol``, has an extra column and a text volume."""
    root = workspace.new_run_dir(spark, "stored")
    frame = spark.createDataFrame([bar(1, 0), bar(1, 1, batch=2)], BRONZE)
    odd = frame.drop("symbol").withColumn("volume", F.col("volume").cast("string")).withColumn("venue", F.lit("v"))
    odd.write.parquet(f"{root}/trade_bronze.parquet")
    odd.drop("partition").write.parquet(f"{root}/restated_bars.parquet")
    return root


def test_schema_checks_read_the_stored_schema(spark, stored):
    required = {(r.table_name, r.column_name): r.outcome for r in check_jobs.dq_required_columns(spark, stored).collect()}
    assert required["trade_bronze", "symbol"] == "fail" and required["restated_bars", "batch_id"] == "pass"
    types = {r.column_name: (r.actual_type, r.outcome) for r in check_jobs.dq_column_type(spark, stored).collect()}
    assert types["symbol"] == (None, "fail") and types["volume"] == ("string", "fail") and types["low"][1] == "pass"
    status = {r.column_name: (r.status, r.batch_accepted) for r in bronze_jobs.batch_schema_conform(spark, stored).collect()}
    assert status["venue"] == ("extra", False) and status["volume"][0] == "wrong_type" and status["symbol"][0] == "missing"
    suite = {r.check_name: r.outcome for r in check_jobs.dq_suite(spark, stored).filter("batch_id = 1").collect()}
    assert suite["schema"] == "fail"
    assert all(not r.write_allowed for r in check_jobs.dq_gate(spark, stored).collect())
    with pytest.raises(schema_ops.SchemaMismatch):
        bronze_jobs.restatement_feed_load(spark, stored)


def test_gate_writes_passing_batches_and_raises_for_the_others(spark):
    rows = [bar(1, 0), bar(1, 1, batch=2), (2, None, "X", 1.0, 1.0, 1.0, 1.0, 1, None)]
    path = workspace.new_run_dir(spark, "gate")
    with pytest.raises(quality.QualityGateError, match="missing_count"):
        check_jobs.write_passing(spark.createDataFrame(rows, BRONZE), f"{path}/trade", f"{path}/verdicts")
    assert [r.batch_id for r in spark.read.parquet(f"{path}/trade").collect()] == [1]


def test_second_ingest_returns_only_its_own_rows(spark):
    run, db = workspace.new_run_dir(spark, "ingest"), workspace.new_database(spark)
    args = (f"{db}.trade", f"{run}/bronze", f"{run}/quarantine", f"{run}/checks")
    for minute in (0, 1):
        rows = payload_row(spark, {f"2024-04-01 10:0{minute}:00": {"3. low": "200"}}, key=f"k{minute}")
        result = bronze_jobs.ingest_payloads(spark, rows, *args)
        assert [r.trade_timestamp.minute for r in result.appended.collect()] == [minute]
    assert spark.table(f"{db}.trade").count() == 2


def test_table_reset_keeps_rows_and_text(spark):
    root = workspace.new_run_dir(spark, "reset")
    rows = [bar(1, 0, symbol="0005"), bar(1, 0, symbol="0005"), (3, None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, BRONZE).write.parquet(f"{root}/trade_bronze.parquet")
    back = bronze_jobs.bronze_table_reset(spark, root).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
