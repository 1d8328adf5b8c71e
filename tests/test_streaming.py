"""Streaming jobs against their batch forms, with restarts from checkpoints."""

import os

import pytest
from pyspark.sql import functions as F

from barforge import workspace
from barforge.plans.payload_sql import BAR_CHANGES_SQL
from barforge.sources.tables import read_input
from compare import data_dir, diff, duckdb_rows


def _land_in_two(spark, root, zone):
    p = read_input(spark, root, "quote_payloads")
    cut = p.approxQuantile("fetched_at", [0.5], 0.001)[0]
    return p, [p.filter(F.col("fetched_at") <= cut), p.filter(F.col("fetched_at") > cut)]


def test_bar_changes_survive_restarts_at_any_position(spark):
    """Polls stop at four fetch times and go on from there; a micro-batch whose end was
    not recorded is repeated."""
    from barforge.streaming import changes

    root = data_dir("sf0.001")
    run = workspace.new_run_dir(spark, "test_changes")
    path, checkpoint = f"{run}/changes", f"{run}/checkpoint"
    answers = f"{root}/quote_payloads.parquet"
    times = read_input(spark, root, "quote_payloads").approxQuantile("fetched_at", [0.0, 0.3, 0.31, 0.8], 0.001)
    for until in [*map(int, times), None, None]:
        changes.follow_changes(spark, answers, path, checkpoint, until)
    assert spark.read.parquet(path).select("batch").distinct().count() >= 4
    expected = duckdb_rows(root, BAR_CHANGES_SQL)
    assert not diff(changes.read_changes(spark, path).collect(), expected)

    commits = sorted(os.listdir(f"{checkpoint}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    for name in (commits[-1], f".{commits[-1]}.crc"):  # made by this test's own run
        os.remove(f"{checkpoint}/commits/{name}")
    changes.follow_changes(spark, answers, path, checkpoint)
    assert not diff(changes.read_changes(spark, path).collect(), expected)
