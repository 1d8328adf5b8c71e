"""Loads are checked while they are written and seen only when they pass."""

import pytest
from pyspark.sql import functions as F

from barforge import workspace
from barforge.operators import quality
from barforge.plans import bronze_jobs, check_sql
from barforge.schemas import RESTATED_BARS
from barforge.sources import checked_table
from compare import data_dir, diff, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_loads_match_reference_sql(spark, scale):
    root = data_dir(scale)
    found = bronze_jobs.observed_feed_load(spark, root).collect()
    assert not diff(found, duckdb_rows(root, check_sql.OBSERVED_FEED_LOAD_SQL))


def test_failed_unfinished_and_repeated_loads(spark):
    path = f"{workspace.new_run_dir(spark, 'test_checked_table')}/bars"
    rows = spark.read.schema(RESTATED_BARS).parquet(f"{data_dir('sf0.001')}/restated_bars.parquet")
    good = rows.filter("trade_timestamp is not null and symbol is not null")
    suite = quality.bronze_suite(rows)
    assert checked_table.read_published(spark, path, RESTATED_BARS).count() == 0

    reads = spark.sparkContext.accumulator(0)

    def count_batch(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    assert checked_table.load_checked(good.mapInArrow(count_batch, good.schema), path, "good", suite)
    assert reads.value == good.count()  # written and checked in one pass
    assert not checked_table.load_checked(good.withColumn("batch_id", F.lit(None).cast("long")), path, "no-batch", suite)
    assert not checked_table.load_checked(good.limit(0), path, "empty", suite)
    good.write.parquet(f"{path}/rows/load=unfinished")
    assert checked_table.load_checked(good, path, "good", suite)
    visible = checked_table.read_published(spark, path, RESTATED_BARS)
    assert {r.load for r in visible.select("load").distinct().collect()} == {"good"}
    assert visible.count() == good.count()
