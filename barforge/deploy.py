"""Making the package importable in Python workers.

Most jobs run entirely in the JVM. Jobs that run library code inside tasks need
``barforge`` importable there; ``ship_package`` zips the package once per
application and hands the archive to Spark, which sends it to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import barforge

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(barforge.__file__))
    # Spark copies the archive when it is added, so it is only needed on the driver.
    archive = os.path.join(tempfile.mkdtemp(prefix="barforge-"), "barforge.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
