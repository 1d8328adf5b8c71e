"""Catalog tables: create at a location, append by name, drop and re-create
without losing files, and SQL over a registered view."""

import datetime as dt

from barforge import workspace
from barforge.schemas import BRONZE, BRONZE_COLUMNS
from barforge.sources import tables


def test_create_append_drop_recreate_keeps_files(spark):
    run = workspace.new_run_dir(spark, "test_tables")
    db = "barforge_table_test"
    location = f"{run}/trade"
    name = tables.create_partitioned_table(spark, db, "trade", BRONZE, ["partition"], location)
    # Made-up bars for the test, in a column order other than the table's.
    rows = [(1, dt.datetime(2024, 1, 2, 9, 30), "AAA", 1.0, 2.0, 1.0, 1.5, 10, "2024-01-02")]
    df = spark.createDataFrame(rows, BRONZE).select(*reversed(BRONZE_COLUMNS))
    tables.append_by_name(df, name, ["partition"])
    assert spark.table(name).select(*BRONZE_COLUMNS).collect()[0].symbol == "AAA"
    tables.recreate_table(spark, db, "trade", BRONZE, ["partition"], location)
    assert spark.table(name).count() == 1
    tables.drop_table(spark, db, "trade", drop_database=False)
    assert spark.read.schema(BRONZE).parquet(location).count() == 1
    tables.drop_table(spark, db, "trade")


def test_sql_over_a_registered_view(spark):
    df = spark.createDataFrame([("AAA", 1), ("BBB", 2)], "symbol string, n int")
    tables.register_view(df, "bars_view")
    assert spark.sql("SELECT sum(n) AS s FROM bars_view WHERE symbol = :s", args={"s": "BBB"}).first().s == 2


def test_read_table_with_predicate(spark):
    run = workspace.new_run_dir(spark, "test_read_table")
    rows = [(1, dt.datetime(2024, 1, 2, 9, 30), s, 1.0, 2.0, 1.0, 1.5, 10, "2024-01-02") for s in ["AAA", "007"]]
    tables.write_table(spark.createDataFrame(rows, BRONZE), run, "trade", partition_by=["partition"])
    assert tables.read_table(spark, run, "trade", BRONZE, "symbol = '007'").first().symbol == "007"
    assert tables.read_table(spark, run, "trade", BRONZE, "  ").count() == 2
    assert tables.read_table(spark, run, "trade", BRONZE).schema["partition"].dataType.simpleString() == "string"


def test_schema_only_checks(spark):
    from barforge.operators import quality

    # Made-up frame: volume as int, no symbol column, timestamp with zone.
    df = spark.createDataFrame([], "batch_id int, trade_timestamp timestamp, volume int, open string")
    types = {r.column_name: r for r in quality.column_types(spark, df, quality.BRONZE_KINDS).collect()}
    assert types["batch_id"].outcome == "pass" and types["trade_timestamp"].outcome == "pass"
    assert types["volume"].outcome == "pass" and types["open"].outcome == "fail"
    assert types["symbol"].actual_type is None and types["symbol"].metric_value == 0.0
    req = quality.required_columns(spark, {"t": df}, quality.REQUIRED_BRONZE).collect()
    assert {(r.column_name, r.outcome) for r in req} == {
        ("batch_id", "pass"),
        ("trade_timestamp", "pass"),
        ("symbol", "fail"),
    }
    suite = quality.evaluate(df, quality.bronze_suite(df)).collect()
    by = {(r.check_name, r.column_name): r for r in suite}
    assert by[("schema", None)].metric_value == 1.0 and by[("schema", None)].outcome == "fail"
    assert by[("row_count", None)].outcome == "fail"


def test_read_evolving_merges_columns_by_name(spark):
    run = workspace.new_run_dir(spark, "test_evolving")
    # Made-up batches for the test: the second adds a column and reorders.
    spark.createDataFrame([(1, "AAA", 1.0)], "batch_id long, symbol string, close double").write.parquet(f"{run}/b=1")
    spark.createDataFrame([("restatement", 2.0, "BBB", 2)], "source string, close double, symbol string, batch_id long").write.parquet(f"{run}/b=2")
    rows = {r.symbol: r for r in tables.read_evolving(spark, run).collect()}
    assert rows["AAA"].source is None and rows["BBB"].source == "restatement"
    assert rows["BBB"].close == 2.0 and rows["AAA"].batch_id == 1
