"""From raw quote payloads to typed bars.

``parse`` reads each payload once into hidden columns: the top level, the
metadata, the series, the default symbol and the quarantine reason. Every
consumer then selects rows with a *generator* - ``inline`` over an array that
is null for the rows it does not want - instead of a filter. A filter on a
derived column would be pushed below the parsing projection and re-evaluate
the JSON parse inside the predicate; a generator's output cannot be pushed
through, so each payload is parsed exactly once per job. All work is per
payload row: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions import payload as P
from barforge.schemas import BRONZE_COLUMNS

_TOP, _META, _SERIES, _SYMBOL, _REASON = "_top", "_meta", "_series", "_symbol", "reason"
_HIDDEN = [_TOP, _META, _SERIES, _SYMBOL]


def parse(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Adds the parsed pieces (hidden columns) and ``reason``, null for usable
    payloads."""
    pay = F.col(payload_col)
    parsed = payloads.withColumn(_TOP, P.top_level(pay))
    parsed = parsed.withColumn(_META, P.meta_map(F.col(_TOP))).withColumn(
        _SERIES, P.series_map(F.col(_TOP))
    )
    return parsed.withColumn(
        _REASON, P.quarantine_reason(pay, F.col(_TOP), F.col(_META), F.col(_SERIES))
    ).withColumn(_SYMBOL, P.meta_symbol(F.col(_META)))


def is_usable() -> Column:
    return F.col(_REASON).isNull()


def only_usable(values: Column) -> Column:
    """``values`` for usable payloads, null (no generated rows) otherwise."""
    return F.when(is_usable(), values)


def bars_column(batch_id: Column | None = None) -> Column:
    """Array of typed bars of a parsed payload; batch_id defaults to fetched_at."""
    bid = F.col("fetched_at") if batch_id is None else batch_id
    return P.typed_bars(F.col(_SERIES), F.col(_SYMBOL), bid)


def quarantine(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Unusable payloads with the first reason that applies.

    Columns: object_key, symbol, fetched_at, reason and those of ``keep`` (the
    payload or the request, so that it can be stored and replayed later).
    """
    fields = ["object_key", "symbol", "fetched_at", _REASON, *(keep or [])]
    rejected = F.when(~is_usable(), F.array(F.struct(*[F.col(c) for c in fields])))
    return parse(payloads).select(F.inline(rejected))


def normalize(payloads: DataFrame, batch_id: Column | None = None) -> DataFrame:
    """One Bronze row per series entry of every usable payload.

    Overlapping or repeated payloads give repeated rows; nothing is removed.
    """
    return parse(payloads).select(F.inline(only_usable(bars_column(batch_id)))).select(*BRONZE_COLUMNS)


def text_rows(payloads: DataFrame) -> DataFrame:
    """The uncast text of every series entry of every usable payload.

    Columns trade_timestamp, symbol, open, high, low, close, volume, all STRING,
    exactly as written in the payload (null when the field is absent).
    """
    texts = P.text_bars(F.col(_SERIES), F.col(_SYMBOL))
    return parse(payloads).select(F.inline(only_usable(texts)))


def payload_fields(payloads: DataFrame) -> DataFrame:
    """One row per payload and one column per top-level field found in any of them.

    A field that only ever holds objects becomes a map from its keys to their text,
    so the schema follows the provider's field names and does not grow with the
    bars. Other fields are text. A payload that is not a JSON object is kept whole in
    ``_corrupt_record``.
    """
    entry = F.explode(F.from_json("payload", "map<string,string>")).alias("name", "value")
    found = (
        payloads.select(entry)
        .groupBy("name")
        .agg(F.bool_and(F.col("value").startswith("{")).alias("nested"))
        .orderBy("name")
        .collect()  # one row per field name
    )
    nested = T.MapType(T.StringType(), T.StringType())
    schema = T.StructType([T.StructField(r.name, nested if r.nested else T.StringType()) for r in found])
    schema = schema.add("_corrupt_record", T.StringType())
    return payloads.select(F.from_json("payload", schema).alias("_fields")).select("_fields.*")
