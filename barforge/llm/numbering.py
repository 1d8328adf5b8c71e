"""Numbering the rows of a table in an order, with all tasks at work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm.corpus import stage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row within its partition in these


def number_rows(rows: DataFrame, *order: Column | str, name: str = "number") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the given order.

    The rows are sorted by range over all tasks and written; each then adds its
    place within its partition to the sizes of the partitions before. Rows that
    tie get different numbers, in any order.
    """
    placed = stage(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", _ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    # one row for each partition of the sort
    before = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    number = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.join(before, part == F.col("_part")).select(*rows.columns, number.alias(name))
