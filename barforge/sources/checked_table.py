"""A table whose loads become visible only when their checks pass.

The checks are computed while the rows are written, so a load reads its input once.
Each load has a folder of its own, and a log names the loads that readers may see; a
load that failed, or that a stop left without a log entry, is never part of the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.operators import quality
from barforge.schemas import CHECK_RESULT

LOG = T.StructType(
    [
        T.StructField("load", T.StringType()),
        T.StructField("published", T.BooleanType()),
        T.StructField("checks", T.ArrayType(CHECK_RESULT)),
    ]
)


def load_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per finished load: ``load``, ``published`` and its ``checks``."""
    try:
        return spark.read.schema(LOG).parquet(f"{path}/log")
    except AnalysisException:  # nothing has been loaded yet
        return spark.createDataFrame([], LOG)


def load_checked(rows: DataFrame, path: str, load: str, checks: list[quality.Check]) -> bool:
    """Write ``rows`` as the load of that name and publish them if no check fails;
    returns whether they are visible.

    A warning doesn't hold a load back. A name that is in the log is not loaded again,
    so a job can be repeated after a stop; what an unfinished load wrote is replaced.
    """
    spark = rows.sparkSession
    done = load_log(spark, path).filter(F.col("load") == load).first()
    if done is not None:
        return done.published
    watch = Observation()
    names = [f"check{i}" for i in range(len(checks))]
    metrics = [F.max(c.metric) if not c.reads and c.name != "row_count" else c.metric for c in checks]
    watched = rows.observe(watch, *[m.cast("double").alias(n) for m, n in zip(metrics, names)])
    watched.write.mode("overwrite").parquet(f"{path}/rows/load={load}")
    found = spark.createDataFrame([tuple(watch.get.get(n) for n in names)], ", ".join(f"{n} double" for n in names))
    results = quality.result_array(checks, [F.col(n) for n in names])
    entry = found.select(F.lit(load).alias("load"), (~quality.any_failed(results)).alias("published"), results.alias("checks"))
    published = entry.first().published
    entry.write.mode("append").parquet(f"{path}/log")
    return published


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all published loads, with ``load``; only their folders are read."""
    loads = [r.load for r in load_log(spark, path).filter("published").select("load").collect()]
    whole = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
    if not loads:
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).parquet(f"{path}/rows").filter(F.col("load").isin(loads))
