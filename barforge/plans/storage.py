"""Staging and partition rewrites for Parquet layer tables.

Without a transactional table format, a safe rewrite is: compute the new rows,
write them once as a staged Parquet table in the shared checkpoint folder
(so a lost executor or a rewrite of the table being read cannot corrupt them),
then overwrite only the partitions that changed with Spark's dynamic partition
overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge import workspace


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in a new folder under the shared
    checkpoint root and return it read back: the rows are computed once, and
    later steps depend on stored files instead of the lineage, so a lost
    executor or a rewrite of the source table cannot change them."""
    path = workspace.new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of a folder side by side. Most time goes into opening files, not into bytes.

    Folders of a symbol are many and small: they are dealt to a given number of tasks,
    which adaptive execution would join by their few bytes. Folders of a day may be
    large: they get one file, or as many files and tasks as their size asks for.
    """
    if "symbol" in partition_by:
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    return df.hint("rebalance", *map(F.col, partition_by))


def write_partitioned(
    df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite"
) -> None:
    """Write ``df`` partitioned. Rows are clustered by the partition columns first: a
    folder is one file, or a few where it is large, written by as many tasks."""
    (
        clustered(df, partition_by)
        .write.mode(mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def rewrite_partitions(
    staged: DataFrame, touched: DataFrame, path: str, partition_by: list[str], stored: DataFrame | None = None
) -> None:
    """Replace the ``touched`` partitions of the table at ``path`` with ``staged``.

    ``staged`` holds the complete new content of every touched partition.
    Dynamic overwrite replaces only partitions that receive rows. So a touched
    partition that has rows in ``stored`` (the table as it is) and would lose them all
    gets one row that is null outside the partition columns, which the table's
    reader leaves out. No other partition is written.
    """
    if stored is not None:
        touched, stored, filled = [df.select(*partition_by).distinct() for df in (touched, stored, staged)]
        emptied = touched.join(stored, partition_by, "left_semi").join(filled, partition_by, "left_anti")
        staged = staged.unionByName(stage(emptied), allowMissingColumns=True)
    (
        clustered(staged, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def prune_to(table: DataFrame, touched: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``table`` in the partitions listed by ``touched``.

    Dynamic partition pruning does not apply when the touched list has no
    selective filter of its own, so the days are given to the scan as a static list
    (as long as the calendar at most); an exact semi join on all columns follows.
    """
    if "trade_dt" in columns:
        days = [r[0] for r in touched.select("trade_dt").distinct().collect()]
        table = table.filter(F.col("trade_dt").isin(days))
    return table.join(touched.select(*columns).distinct(), columns, "left_semi")


def key_filter(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder has been written (its schema can be read)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
