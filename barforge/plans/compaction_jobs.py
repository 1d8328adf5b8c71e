"""Rewriting stored tables into fewer files.

Silver's partition folders suit merges, but make many small files. Compacted, its rows
follow a curve through symbols and days that keeps neighbours of both kinds together,
so that every file spans few symbols and few days, and the least and greatest values
in Parquet's footers let a lookup by either skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge import workspace
from barforge.operators import clean
from barforge.plans import layers
from barforge.plans.bronze_jobs import bronze
from barforge.plans.storage import key_filter, rewrite_partitions, stage
from barforge.schemas import BAR_KEY, BRONZE, BRONZE_COLUMNS, SILVER_COLUMNS
from barforge.sources.tables import read_table, write_table

ROWS_PER_BLOCK = 700_000
MIN_BLOCKS = 96
_CURVE_BITS = 10


def curve_position(x: Column, y: Column, bits: int = _CURVE_BITS) -> Column:
    """Place of two coordinates from 0 to 2**bits - 1 on the Z-order curve: their
    binary digits in turn."""
    digits = [(F.shiftright(v, i).bitwiseAND(F.lit(1)) * (1 << (2 * i + first))) for i in range(bits) for first, v in ((1, x), (0, y))]
    return sum(digits[1:], digits[0])


def _evenly(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Each value of ``column`` with the share of rows before it, as a coordinate."""
    counts = rows.groupBy(column).agg(F.count("*").alias("n"))
    in_order, everything = Window.orderBy(column), Window.partitionBy(F.lit(0))
    before = (F.sum("n").over(in_order) - F.col("n")) / F.sum("n").over(everything)
    return counts.select(column, F.floor(before * (1 << _CURVE_BITS)).cast("long").alias(name))


def compact_silver(spark: SparkSession, path: str, layout: layers.SilverLayout = layers.DEFAULT_LAYOUT) -> None:
    """Replace Silver's files by blocks along the curve.

    The rows are staged first: if the run stops while the table is replaced, they are
    still there. Blocks hold about ``ROWS_PER_BLOCK`` rows, less where the table is small.
    """
    rows = stage(layers.read_silver(spark, path, layout), "compaction")
    placed = rows.join(_evenly(rows, "symbol", "_x"), "symbol").join(_evenly(rows, "trade_dt", "_y"), "trade_dt")
    blocks = max(MIN_BLOCKS, rows.count() // ROWS_PER_BLOCK)
    order = [curve_position(F.col("_x"), F.col("_y")), "symbol", "trade_timestamp"]
    (
        placed.repartitionByRange(blocks, *order)
        .sortWithinPartitions("symbol", "trade_timestamp")
        .select(*SILVER_COLUMNS)
        .write.mode("overwrite")
        .parquet(path)
    )


def blocks_per_lookup(stored: DataFrame, columns: list[str]) -> DataFrame:
    """For each value of each column its rows, and how many of the table's files span it.

    A file opens at its least value and closes at its greatest; a running sum over both
    in order counts the open ones, so values and files are never paired.
    """
    file = F.col("_metadata.file_path")
    total = stored.select(file).distinct().count()
    found = []
    for column in columns:
        text = stored.select(F.col(column).cast("string").alias("value"), file.alias("file")).dropna()
        spans = text.groupBy("file").agg(F.min("value").alias("first"), F.max("value").alias("last"))
        opened = spans.groupBy(F.col("first").alias("value")).agg(F.count("*").alias("opened"))
        closed = spans.groupBy(F.col("last").alias("value")).agg(F.count("*").alias("closed"))
        rows = text.groupBy("value").agg(F.count("*").alias("n_rows")).join(opened, "value", "left").join(closed, "value", "left").na.fill(0)
        so_far = Window.orderBy("value")
        spanning = F.sum("opened").over(so_far) - F.sum("closed").over(so_far) + F.col("closed")
        found.append(rows.select(F.lit(column).alias("lookup"), "value", "n_rows", spanning.alias("blocks_read"), F.lit(total).cast("long").alias("blocks_total")))
    result = found[0]
    for other in found[1:]:
        result = result.unionByName(other)
    return result


def silver_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Silver built and compacted; how many of its blocks a lookup of each symbol and
    each day reads."""
    path = f"{workspace.new_run_dir(spark, 'silver_compaction')}/silver"
    layout = layers.SilverLayout(buckets=2)
    layers.build_silver(spark, bronze(spark, root), path, layout=layout)
    compact_silver(spark, path, layout)
    return blocks_per_lookup(spark.read.parquet(path), ["symbol", "trade_dt"])


def compact_bronze(spark: SparkSession, storage_root: str, table: str, condition: str | None = None) -> None:
    """Collapse the versions of each bar that ``condition`` selects to the latest one.

    Rows for which the condition is false or null, and rows without a symbol or time,
    stay as they are. Only partitions with selected rows are rewritten, from a staged copy
    that outlives a stop midway.
    """
    stored = read_table(spark, storage_root, table, BRONZE)
    wanted = F.lit(True) if condition is None or not condition.strip() else F.coalesce(F.expr(condition), F.lit(False))
    days = stage(key_filter(stored.filter(wanted), BAR_KEY).select("partition").distinct(), "compaction")
    mine = F.col("partition").eqNullSafe(F.col("_day"))
    rows = stored.join(days.withColumnRenamed("partition", "_day"), mine, "left_semi").withColumn("_wanted", wanted)
    keyed = F.col("_wanted") & F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull()
    latest = clean.dedup_latest(rows.filter(keyed).select(*BRONZE_COLUMNS))
    staged = stage(latest.unionByName(rows.filter(~keyed).select(*BRONZE_COLUMNS)), "compaction")
    rewrite_partitions(staged, days, f"{storage_root}/{table}", ["partition"])


COMPACTED_DAYS = "partition >= '2024-04-15'"


def bronze_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The stored Bronze table after the repeated bar versions of its later days were
    collapsed."""
    run = workspace.new_run_dir(spark, "bronze_compaction")
    write_table(bronze(spark, root), run, "trade", mode="overwrite", partition_by=["partition"])
    compact_bronze(spark, run, "trade", COMPACTED_DAYS)
    return read_table(spark, run, "trade", BRONZE)


BRONZE_COMPACTION_SQL = """
SELECT * FROM trade_bronze
WHERE partition IS NULL OR partition < '2024-04-15' OR symbol IS NULL OR trade_timestamp IS NULL
UNION ALL
SELECT * FROM (
  SELECT * FROM trade_bronze WHERE partition >= '2024-04-15' AND symbol IS NOT NULL AND trade_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_timestamp ORDER BY batch_id DESC, volume DESC NULLS LAST,
    close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, partition DESC) = 1)"""
