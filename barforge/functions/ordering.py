"""Which version of a bar wins.

Bronze is append-only, so a bar key ``(symbol, trade_timestamp)`` can hold many
versions. The winner has the highest ``batch_id``; ties go to the greater
``volume``, then ``close``, ``high``, ``low``, ``open``. Null ranks below every
value and NaN above every number, which is exactly Spark's ordering of structs,
so "latest" is ``max(struct(order..., rest...))`` per key: an aggregate that
combines map-side before the shuffle and is independent of row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.schemas import BAR_KEY

LATEST_ORDER = ["batch_id", "volume", "close", "high", "low", "open"]


def latest_per_key(
    df: DataFrame,
    keys: list[str] | None = None,
    order: list[str] | None = None,
) -> DataFrame:
    """One row per key with the winning version; rows with a null key are dropped.

    Output columns keep the input order.
    """
    keys = keys or BAR_KEY
    order = order or LATEST_ORDER
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    ranked = order + rest
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    winner = (
        df.filter(not_null)
        .groupBy(*keys)
        .agg(F.max(F.struct(*[F.col(c) for c in ranked])).alias("_winner"))
    )
    return winner.select(*[F.col(c) if c in keys else F.col(f"_winner.{c}").alias(c) for c in cols])
