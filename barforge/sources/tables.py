"""Tables by name and storage root.

Input tables are Parquet files ``<root>/<name>.parquet``. Layer tables are
Parquet directories ``<storage_root>/<table_name>``, optionally partitioned, and
read back with an explicit schema so partition values such as ``0000012.HKX`` or
``2024-04-10`` stay strings instead of being inferred as numbers or dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barforge.operators.clean import apply_predicate
from barforge.schemas import TABLES


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table from ``<root>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An input table with the columns and types its files have, for schema checks."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_path(storage_root: str, table_name: str) -> str:
    return f"{storage_root.rstrip('/')}/{table_name}"


def write_table(
    df: DataFrame,
    storage_root: str,
    table_name: str,
    mode: str = "append",
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    dynamic_overwrite: bool = False,
    cluster: bool = False,
    rows_per_file: int = 5_000_000,
) -> str:
    """Write ``df`` to ``<storage_root>/<table_name>`` and return the path.

    ``cluster`` first hash-partitions the rows on the partition columns so each
    partition is written by one task; use it only when a partition is bounded
    in size (a symbol-day of deduplicated bars), never for a date of raw Bronze,
    where one hot day would go through a single task. ``dynamic_overwrite``
    replaces only the partitions present in ``df``.
    """
    path = table_path(storage_root, table_name)
    out = df
    if partition_by and cluster:
        out = out.repartition(*partition_by)
    writer = out.write.format(fmt).mode(mode).option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return path


def read_table(
    spark: SparkSession,
    storage_root: str,
    table_name: str,
    schema: T.StructType | None = None,
    condition: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a layer table, optionally filtered by a SQL predicate text.

    The predicate is applied right after the scan, so conditions on partition
    columns prune directories and the rest are pushed into the Parquet reader.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(table_path(storage_root, table_name))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return apply_predicate(df, condition)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder whose files were written with different columns:
    the schemas are merged by name and a column absent from a file is null."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def create_partitioned_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: T.StructType,
    partition_by: list[str],
    location: str,
) -> str:
    """Create the database if absent, then the table if absent, at ``location``.

    Files at an explicit location outlive a DROP TABLE, so dropping never
    deletes data; ``recreate_table`` relies on that. A database created here
    lives beside the table's folder.
    """
    parent = location.rstrip("/").rsplit("/", 1)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{parent}/{database}.db'")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({cols}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{location}'"
    )
    return f"`{database}`.`{table}`"


def drop_table(spark: SparkSession, database: str, table: str, drop_database: bool = True) -> None:
    """Drop the table, then the database when it is empty. Safe to repeat."""
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    if drop_database:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}`")


def recreate_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: T.StructType,
    partition_by: list[str],
    location: str,
) -> str:
    """Drop and create the table again; its files stay and their partitions are
    registered again."""
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    qualified = create_partitioned_table(spark, database, table, schema, partition_by, location)
    spark.catalog.recoverPartitions(qualified)
    return qualified


def append_by_name(
    df: DataFrame, qualified_table: str, partition_by: list[str], rows_per_file: int = 5_000_000
) -> None:
    """Append to a catalog table matching columns by name, never by position.

    Rows are not clustered by the partition columns first: for Bronze that is
    the load date, and one day's bars must not funnel through one task.
    """
    target = df.sparkSession.table(qualified_table)
    (
        df.select(*target.columns)
        .write.mode("append")
        .format("parquet")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*partition_by)
        .saveAsTable(qualified_table)
    )


def register_view(df: DataFrame, name: str) -> str:
    """Expose a DataFrame to SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return name
