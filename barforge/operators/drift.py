"""Which fields the provider sends: how often, of which types and since when.

A change of format shows up here before it breaks a parser. Each payload is walked
once, where it lies, and leaves a few counts for each field; bars share their paths,
so a payload of thousands of bars leaves as little as one with a single bar.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES_ENTRY = "*"
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
FIELD = "struct<path: string, n_values: long, n_null: long, types: array<string>>"


class _Object(list):
    """A JSON object as its (key, value) pairs, in order and with repeated keys."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def payload_fields(text: str | None) -> list[dict]:
    """Counts for every field of one payload; none if it isn't a single JSON object.

    Keys directly inside the second top-level field's value are bar times and share the
    path ``*``. Arrays are values and aren't entered.
    """
    try:
        top = json.loads(text or "", object_pairs_hook=_Object, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return []
    found: dict[str, list] = {}
    open_objects = [("", top, False)] if isinstance(top, _Object) else []
    series_key = top[1][0] if isinstance(top, _Object) and len(top) > 1 else None
    while open_objects:
        prefix, fields, is_series = open_objects.pop()
        for name, value in fields:
            path = prefix + (SERIES_ENTRY if is_series else name)
            counts = found.setdefault(path, [0, 0, set()])
            counts[0] += 1
            counts[1] += value is None
            counts[2].add("object" if isinstance(value, _Object) else _TYPES[type(value)])
            if isinstance(value, _Object):
                open_objects.append((path + "/", value, prefix == "" and name == series_key))
    return [{"path": p, "n_values": n, "n_null": null, "types": sorted(types)} for p, (n, null, types) in found.items()]


def fields_of(payload: Column) -> Column:
    def walk(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("path", pa.string()), ("n_values", pa.int64()), ("n_null", pa.int64()), ("types", pa.list_(pa.string()))])
        return pa.array([payload_fields(x.as_py()) for x in texts], pa.list_(kind))

    return F.arrow_udf(walk, f"array<{FIELD}>")(payload)


def field_profile(payloads: DataFrame) -> DataFrame:
    """One row per ``api_function`` and field ``path``: in how many payloads it occurs
    and how often, its JSON types, when it was first and last seen, and whether it is
    always null."""
    fields = payloads.select("api_function", "fetched_at", F.inline(fields_of(F.col("payload"))))
    types = F.array_sort(F.array_distinct(F.flatten(F.collect_set("types"))))  # few sets of seven names
    return (
        fields.groupBy("api_function", "path")
        .agg(
            F.count("*").alias("n_payloads"),
            F.sum("n_values").alias("n_values"),
            F.sum("n_null").alias("n_null"),
            types.alias("value_types"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("always_null", F.col("n_null") == F.col("n_values"))
    )
