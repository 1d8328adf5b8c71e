"""Where jobs put the tables they write.

Jobs that stage, land or save data do so under the shared folder the cluster
names in ``spark.checkpoint.dir``; every run takes a new sub-folder, so runs
never collide and nothing written by another run is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/barforge/{job}/{uuid.uuid4().hex}"


def named_database(spark: SparkSession, name: str = "barforge") -> str:
    """The database ``name``, created below the shared root if it is absent."""
    location = f"{shared_root(spark)}/barforge/warehouse/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def new_database(spark: SparkSession, prefix: str = "barforge") -> str:
    """Create and return a database with a fresh name, for one run's tables.

    Its location is below the shared root, not the session's default
    warehouse folder (which is local to the machine that runs the driver).
    """
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = f"{shared_root(spark)}/barforge/warehouse/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
