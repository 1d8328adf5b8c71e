"""Validity rules for bars.

Each rule is a boolean ``Column`` that is true only when the rule holds; a rule
with a null or NaN input counts as broken. The reasons list names the broken
rules in rule order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barforge.schemas import PRICE_COLUMNS, SILVER_COLUMNS


def _known(*names: str) -> Column:
    """All inputs non-null, and no double input NaN."""
    cond = F.lit(True)
    for n in names:
        c = F.col(n)
        cond = cond & c.isNotNull()
        if n != "volume":
            cond = cond & ~F.isnan(c)
    return cond


def _holds(expr: Column, *inputs: str) -> Column:
    return F.coalesce(_known(*inputs) & expr, F.lit(False))


def rules() -> list[tuple[str, Column]]:
    """(reason, holds) pairs in the order reasons are listed."""
    prices_finite = F.lit(True)
    for p in PRICE_COLUMNS:
        prices_finite = prices_finite & _known(p) & ~F.col(p).isin(float("inf"), float("-inf"))
    return [
        ("missing_timestamp", F.col("trade_timestamp").isNotNull()),
        (
            "missing_symbol",
            F.coalesce(
                F.col("symbol").isNotNull() & (F.col("symbol") != F.lit("N/A")), F.lit(False)
            ),
        ),
        ("bad_price", F.coalesce(prices_finite, F.lit(False))),
        ("missing_volume", F.col("volume").isNotNull()),
        ("low_not_positive", _holds(F.col("low") > 0, "low")),
        (
            "open_out_of_range",
            _holds(
                (F.col("low") <= F.col("open")) & (F.col("open") <= F.col("high")),
                "low",
                "open",
                "high",
            ),
        ),
        (
            "close_out_of_range",
            _holds(
                (F.col("low") <= F.col("close")) & (F.col("close") <= F.col("high")),
                "low",
                "close",
                "high",
            ),
        ),
        ("negative_volume", _holds(F.col("volume") >= 0, "volume")),
    ]


# Reasons in rule order.
REASON_NAMES = [
    "missing_timestamp",
    "missing_symbol",
    "bad_price",
    "missing_volume",
    "low_not_positive",
    "open_out_of_range",
    "close_out_of_range",
    "negative_volume",
]


def invalid_reasons() -> Column:
    """ARRAY<STRING> of broken rules, in rule order; empty when none is broken."""
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules()]))


def with_validity(df):
    """Adds ``is_valid`` and ``invalid_reasons``; keeps every row."""
    cols = [c for c in df.columns if c not in ("is_valid", "invalid_reasons")]
    flagged = df.select(*cols, invalid_reasons().alias("_reasons"))
    return flagged.select(
        *cols, (F.size("_reasons") == 0).alias("is_valid"), F.col("_reasons").alias("invalid_reasons")
    )


def silver_select(df):
    """Silver's column order from a frame that has all Silver columns."""
    return df.select(*SILVER_COLUMNS)
