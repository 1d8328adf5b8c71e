"""Run one job from the command line and write its result as Parquet.

    python -m barforge list
    python -m barforge <job> <table_root> <output_path>

Jobs are the functions of ``barforge.plans.*_jobs`` that take
``(spark, root)``. The session comes from ``SparkSession.builder``, so
``spark-submit`` settings (master, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import sys

import barforge.plans


def jobs() -> dict:
    """Job name -> function, found in the ``*_jobs`` modules of ``barforge.plans``."""
    found = {}
    for info in pkgutil.iter_modules(barforge.plans.__path__):
        if not info.name.endswith("_jobs"):
            continue
        module = importlib.import_module(f"barforge.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if fn.__module__ == module.__name__ and needed == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if len(argv) == 1 and argv[0] == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if len(argv) != 3 or argv[0] not in available:
        print(__doc__, file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"barforge-{argv[0]}").getOrCreate()
    available[argv[0]](spark, argv[1]).write.mode("errorifexists").parquet(argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
