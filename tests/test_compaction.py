"""Compacted tables: the same rows in few blocks that lookups can skip."""

from barforge import workspace
from barforge.plans import compaction_jobs
from barforge.plans.bronze_jobs import bronze
from barforge.schemas import BRONZE
from barforge.sources.tables import read_table, write_table
from compare import data_dir, diff, duckdb_rows


def test_bronze_compaction_twice_changes_nothing(spark):
    root, run = data_dir("odd"), workspace.new_run_dir(spark, "test_compaction")
    write_table(bronze(spark, root), run, "trade", mode="overwrite", partition_by=["partition"])
    for _ in range(2):
        compaction_jobs.compact_bronze(spark, run, "trade", compaction_jobs.COMPACTED_DAYS)
        got = read_table(spark, run, "trade", BRONZE).collect()
        assert not diff(got, duckdb_rows(root, compaction_jobs.BRONZE_COMPACTION_SQL))
