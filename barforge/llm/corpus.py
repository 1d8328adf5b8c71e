"""Reading corpus tables and staging what later steps read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import workspace
from barforge.deploy import ship_package


def read_corpus(spark: SparkSession, table_root: str, name: str) -> DataFrame:
    """The table ``<table_root>/<name>.parquet``, with the package at hand in tasks."""
    ship_package(spark)
    return spark.read.parquet(f"{table_root.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to a new folder below the shared checkpoint folder and
    read it back, so that later steps depend on files and not on its lineage."""
    path = workspace.new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, behind as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """The rows, stored with a number each, and the name of the column that holds it.

    Ids may be absent or repeat; these numbers tell apart even rows that are equal.
    """
    row = free_name(df, "_row")
    return stage(df.withColumn(row, F.monotonically_increasing_id()), "numbered"), row
