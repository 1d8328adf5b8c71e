"""Schema evolution and conformance for incoming batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def evolve_union(*frames: DataFrame) -> DataFrame:
    """All rows of all frames, columns matched by name; absent columns are null.

    Column order: the first frame's columns, then new ones in order of appearance.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def conform_report(spark: SparkSession, df: DataFrame, expected: T.StructType) -> DataFrame:
    """Compare a batch with the expected schema by column name.

    One row per column of either schema: expected and actual type names and a
    status of ok, missing, extra or wrong_type; batch_accepted is true when no
    column is extra or wrongly typed. Reads the schema only.
    """
    exp = {f.name: f.dataType for f in expected.fields}
    act = {f.name: f.dataType for f in df.schema.fields}
    names = list(exp) + [n for n in act if n not in exp]
    rows = []
    for n in names:
        e, a = exp.get(n), act.get(n)
        if e is None:
            status = "extra"
        elif a is None:
            status = "missing"
        elif e == a:
            status = "ok"
        else:
            status = "wrong_type"
        rows.append([n, e.simpleString() if e else None, a.simpleString() if a else None, status])
    accepted = all(r[3] not in ("extra", "wrong_type") for r in rows)
    rows = [tuple(r + [accepted]) for r in rows]
    schema = (
        "column_name string, expected_type string, actual_type string, status string, "
        "batch_accepted boolean"
    )
    return spark.createDataFrame(rows, schema)


class SchemaMismatch(ValueError):
    """Raised when a batch has extra or wrongly typed columns."""


def conform(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Align a batch to ``expected`` by name, filling missing columns with nulls.

    Raises ``SchemaMismatch`` before anything is written when the batch has a
    column that is not expected or has another type; ``DataFrame.to`` alone
    would silently drop extra columns.
    """
    exp = {f.name: f.dataType for f in expected.fields}
    problems = [
        f"{f.name}: {'extra' if f.name not in exp else 'wrong type ' + f.dataType.simpleString()}"
        for f in df.schema.fields
        if f.name not in exp or exp[f.name] != f.dataType
    ]
    if problems:
        raise SchemaMismatch("; ".join(problems))
    present = set(df.columns)
    return df.select(
        *[
            F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in expected.fields
        ]
    )
