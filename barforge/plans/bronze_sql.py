"""Reference SQL (DuckDB dialect) for the Bronze jobs, over views named like
the input tables. Tests run it beside the Spark jobs and compare results."""

# Latest version per bar key: highest batch, then volume, close, high, low,
# open; nulls rank lowest and NaN highest (DuckDB sorts NaN above numbers).
# Remaining ties break on the partition text, as the Spark job does.
LATEST_ORDER_SQL = (
    "batch_id DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST, "
    "high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST"
)


def latest_order_sql(columns: list[str]) -> str:
    extra = "".join(f", {c} DESC NULLS LAST" for c in columns)
    return LATEST_ORDER_SQL + extra


def latest_bars_sql(source: str, tie_columns: list[str] | None = None) -> str:
    """One row per (symbol, trade_timestamp) of ``source``: the winning version."""
    order = latest_order_sql(tie_columns or [])
    return f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_timestamp ORDER BY {order}) AS _rn
  FROM {source}
  WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL)
WHERE _rn = 1"""


# The broken validity rules of a bar, in rule order.
INVALID_REASONS_SQL = """list_filter([
  CASE WHEN trade_timestamp IS NULL THEN 'missing_timestamp' END,
  CASE WHEN symbol IS NULL OR symbol = 'N/A' THEN 'missing_symbol' END,
  CASE WHEN NOT coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close), false)
       THEN 'bad_price' END,
  CASE WHEN volume IS NULL THEN 'missing_volume' END,
  CASE WHEN NOT coalesce(NOT isnan(low) AND low > 0, false) THEN 'low_not_positive' END,
  CASE WHEN NOT coalesce(NOT isnan(low) AND NOT isnan(open) AND NOT isnan(high)
                         AND low <= open AND open <= high, false) THEN 'open_out_of_range' END,
  CASE WHEN NOT coalesce(NOT isnan(low) AND NOT isnan(close) AND NOT isnan(high)
                         AND low <= close AND close <= high, false) THEN 'close_out_of_range' END,
  CASE WHEN NOT coalesce(volume >= 0, false) THEN 'negative_volume' END
], lambda x: x IS NOT NULL)"""

BAR_VALIDITY_SQL = f"""
SELECT batch_id, trade_timestamp, symbol, open, high, low, close, volume, partition,
       len(r) = 0 AS is_valid, r AS invalid_reasons
FROM (SELECT *, {INVALID_REASONS_SQL} AS r FROM trade_bronze)"""

BRONZE_DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM trade_bronze"

BRONZE_DEDUP_LATEST_SQL = latest_bars_sql("trade_bronze", ["partition"])

BARS_AS_OF_SQL = latest_bars_sql(
    "(SELECT * FROM trade_bronze WHERE batch_id <= 1713139200)", ["partition"]
)

SCHEMA_EVOLVE_UNION_SQL = """
SELECT *, NULL::VARCHAR AS source FROM trade_bronze
UNION ALL
SELECT batch_id, trade_timestamp, symbol, open, high, low, close, volume, NULL::VARCHAR AS partition, source
FROM restated_bars"""

BRONZE_PARTITION_READ_SQL = """
SELECT * FROM trade_bronze WHERE partition = '2024-04-10' AND symbol = 'QZX'"""


def silver_rows_sql(source: str) -> str:
    """Silver rows (latest version, trade date, validity) from Bronze-shaped bars."""
    latest = latest_bars_sql(source)
    return f"""
SELECT batch_id, trade_timestamp, symbol, open, high, low, close, volume,
       CAST(trade_timestamp AS DATE) AS trade_dt, len(r) = 0 AS is_valid, r AS invalid_reasons
FROM (SELECT *, {INVALID_REASONS_SQL} AS r FROM ({latest}))"""


BAR_COLUMNS_SQL = "batch_id, trade_timestamp, symbol, open, high, low, close, volume"

SILVER_BUILD_SQL = silver_rows_sql("trade_bronze")

SILVER_MERGE_SQL = silver_rows_sql(
    f"(SELECT {BAR_COLUMNS_SQL} FROM trade_bronze UNION ALL SELECT {BAR_COLUMNS_SQL} FROM restated_bars)"
)

_VALUES = ["batch_id", "open", "high", "low", "close", "volume"]
_SAME_VALUES = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in _VALUES[1:])
SILVER_CHANGE_LOG_SQL = f"""
SELECT n.symbol, n.trade_timestamp,
       CASE WHEN o.symbol IS NULL THEN 'inserted' WHEN NOT ({_SAME_VALUES}) THEN 'replaced'
            WHEN o.batch_id IS DISTINCT FROM n.batch_id THEN 'confirmed' ELSE 'ignored' END AS change,
       u.n_updates, {", ".join(f"o.{c}" for c in _VALUES)}, {", ".join(f"n.{c}" for c in _VALUES)}
FROM ({SILVER_MERGE_SQL}) n
JOIN (SELECT symbol, trade_timestamp, count(*) AS n_updates FROM restated_bars GROUP BY ALL) u USING (symbol, trade_timestamp)
LEFT JOIN ({SILVER_BUILD_SQL}) o USING (symbol, trade_timestamp)"""
