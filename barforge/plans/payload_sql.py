"""Reference SQL (DuckDB dialect) for the payload jobs, using DuckDB's JSON
functions: the series is the value of the second top-level key."""

from barforge.plans.bronze_sql import silver_rows_sql
from barforge.plans.check_sql import FETCH_REQUEST_PLAN_SQL
from barforge.plans.gold_sql import daily_kpis_sql

# Payloads with their quarantine reason (null when usable) and series text.
PARSED_PAYLOADS_SQL = """
SELECT *,
  CASE WHEN payload IS NULL THEN 'fetch_failed'
       WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'malformed_json'
       WHEN json_type(payload, '$."Meta Data"') IS DISTINCT FROM 'OBJECT' THEN 'missing_meta'
       WHEN len(json_keys(payload)) < 2 THEN 'missing_series'
       WHEN json_type(payload, '$."' || json_keys(payload)[2] || '"') <> 'OBJECT'
            OR len(json_keys(json_extract(payload, '$."' || json_keys(payload)[2] || '"'))) < 1
         THEN 'empty_series'
  END AS reason
FROM quote_payloads"""

PAYLOAD_QUARANTINE_SQL = f"""
SELECT object_key, symbol, fetched_at, reason FROM ({PARSED_PAYLOADS_SQL}) WHERE reason IS NOT NULL"""

# One row per series entry of each usable payload, all fields still text.
PAYLOAD_ENTRIES_SQL = f"""
SELECT p.object_key, p.fetched_at,
       CASE WHEN json_exists(e.value, '$.trade_timestamp') THEN json_extract_string(e.value, '$.trade_timestamp')
            ELSE e.key END AS ts_text,
       CASE WHEN json_exists(e.value, '$.symbol') THEN json_extract_string(e.value, '$.symbol')
            WHEN json_exists(p.payload, '$."Meta Data"."2. Symbol"')
              THEN json_extract_string(p.payload, '$."Meta Data"."2. Symbol"')
            ELSE 'N/A' END AS symbol_text,
       json_extract_string(e.value, '$."1. open"') AS open_text,
       json_extract_string(e.value, '$."2. high"') AS high_text,
       json_extract_string(e.value, '$."3. low"') AS low_text,
       json_extract_string(e.value, '$."4. close"') AS close_text,
       json_extract_string(e.value, '$."5. volume"') AS volume_text
FROM ({PARSED_PAYLOADS_SQL}) p,
     json_each(json_extract(p.payload, '$."' || json_keys(p.payload)[2] || '"')) e
WHERE p.reason IS NULL"""

PAYLOAD_BARS_SQL = f"""
SELECT object_key, fetched_at AS batch_id, ts AS trade_timestamp, symbol_text AS symbol,
       TRY_CAST(open_text AS DOUBLE) AS open, TRY_CAST(high_text AS DOUBLE) AS high,
       TRY_CAST(low_text AS DOUBLE) AS low, TRY_CAST(close_text AS DOUBLE) AS close,
       CASE WHEN regexp_full_match(trim(volume_text), '[+-]?[0-9]+') THEN TRY_CAST(volume_text AS BIGINT) END
         AS volume,
       strftime(CAST(ts AS DATE), '%Y-%m-%d') AS partition
FROM (SELECT *, CASE WHEN regexp_full_match(ts_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
                     THEN TRY_CAST(ts_text AS TIMESTAMP) END AS ts
      FROM ({PAYLOAD_ENTRIES_SQL}))"""

PAYLOAD_NORMALIZE_SQL = f"""
SELECT batch_id, trade_timestamp, symbol, open, high, low, close, volume, partition FROM ({PAYLOAD_BARS_SQL})"""

# Bronze ingest appends the bars of usable payloads without a failed check: a
# payload with any unreadable bar time appends nothing.
BRONZE_INGEST_SQL = f"""
SELECT batch_id, trade_timestamp, symbol, open, high, low, close, volume, partition FROM ({PAYLOAD_BARS_SQL})
WHERE object_key NOT IN (SELECT object_key FROM ({PAYLOAD_BARS_SQL}) WHERE trade_timestamp IS NULL)"""

CSV_EXPORT_SQL = f"""
SELECT ts_text AS trade_timestamp, symbol_text AS symbol, open_text AS open, high_text AS high,
       low_text AS low, close_text AS close, volume_text AS volume
FROM ({PAYLOAD_ENTRIES_SQL})"""

_TIME_TEXT_SQL = "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'"

PAYLOAD_CHECK_SUITE_SQL = f"""
WITH e AS (SELECT object_key, TRY_CAST(low_text AS DOUBLE) AS low,
                  CASE WHEN regexp_full_match(ts_text, {_TIME_TEXT_SQL}) THEN TRY_CAST(ts_text AS TIMESTAMP) END AS ts
           FROM ({PAYLOAD_ENTRIES_SQL})),
m AS (SELECT object_key, count(*) AS n_rows, count_if(ts IS NULL) AS n_null_ts, min(low) AS min_low
      FROM e GROUP BY object_key)
SELECT object_key, 'row_count' AS check_name, NULL::VARCHAR AS column_name, CAST(n_rows AS DOUBLE) AS metric_value,
       CASE WHEN n_rows = 0 THEN 'fail' ELSE 'pass' END AS outcome FROM m
UNION ALL SELECT object_key, 'missing_count', 'trade_timestamp', n_null_ts,
                 CASE WHEN n_null_ts > 0 THEN 'fail' ELSE 'pass' END FROM m
UNION ALL SELECT object_key, 'missing_count', 'batch_id', 0, 'pass' FROM m
UNION ALL SELECT object_key, 'schema', NULL, 0, 'pass' FROM m
UNION ALL SELECT object_key, 'min', 'low', min_low,
                 CASE WHEN min_low IS NULL OR min_low < 100 THEN 'warn' ELSE 'pass' END FROM m"""

PAYLOAD_DAILY_KPIS_SQL = daily_kpis_sql(silver_rows_sql(f"({PAYLOAD_NORMALIZE_SQL})"))

RAW_LANDING_SQL = """
SELECT object_key, symbol, fetched_at, payload FROM quote_payloads WHERE payload IS NOT NULL"""


def clean_sql(payloads: str) -> str:
    """The cleaning job's rows over the payloads of ``payloads``."""
    normalized = PAYLOAD_NORMALIZE_SQL.replace("FROM quote_payloads", f"FROM {payloads}")
    return f"""
SELECT DISTINCT trade_timestamp, symbol, open, high, low, close, volume FROM ({normalized})
WHERE trade_timestamp IS NOT NULL AND symbol IS NOT NULL AND volume IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)"""


RAW_CLEAN_PARQUET_SQL = clean_sql("quote_payloads")

RAW_CLEAN_INCREMENTAL_SQL = f"""
{clean_sql("(SELECT * FROM quote_payloads WHERE fetched_at <= 1713916800)")}
UNION ALL
{clean_sql("(SELECT * FROM quote_payloads WHERE fetched_at > 1713916800)")}"""


def fetched_sql(requests: str) -> str:
    """Requests with the first answer that has a body, among four tries."""
    same = " AND ".join(
        f"p.{c} IS NOT DISTINCT FROM r.{c}" for c in ["symbol", "api_function", "bar_interval", "output_size"]
    )
    return f"""
SELECT r.*, concat_ws('/', r.symbol, r.api_function, coalesce(r.bar_interval, 'daily'), r.output_size) AS object_key,
       1714176000 AS fetched_at,
       (SELECT arg_min(body, attempt) FROM provider_responses p
        WHERE {same} AND http_status = 200 AND body <> '' AND attempt <= 4) AS payload
FROM ({requests}) r"""


_WATCHED_SQL = fetched_sql(FETCH_REQUEST_PLAN_SQL)
FETCH_TO_BRONZE_SQL = BRONZE_INGEST_SQL.replace("FROM quote_payloads", f"FROM ({_WATCHED_SQL})")

_REJECTED_SQL = f"SELECT * FROM ({PARSED_PAYLOADS_SQL}) WHERE reason IS NOT NULL"
_RESENT_SQL = fetched_sql(f"SELECT DISTINCT symbol, api_function, bar_interval, output_size FROM ({_REJECTED_SQL})")
QUARANTINE_REPLAY_SQL = f"""
WITH resent AS ({_RESENT_SQL}),
answers AS ({PARSED_PAYLOADS_SQL.replace("FROM quote_payloads", "FROM resent")}),
bars AS ({PAYLOAD_BARS_SQL.replace("FROM quote_payloads", "FROM resent")}),
loaded AS (SELECT object_key, count(*) AS n FROM bars GROUP BY 1 HAVING count_if(trade_timestamp IS NULL) = 0)
SELECT q.object_key, q.reason, a.reason AS replay_reason, coalesce(l.n, 0) AS n_bars
FROM ({_REJECTED_SQL}) q
JOIN answers a ON a.object_key = concat_ws('/', q.symbol, q.api_function, coalesce(q.bar_interval, 'daily'), q.output_size)
LEFT JOIN loaded l ON l.object_key = a.object_key"""

_OFFICIAL_SQL = silver_rows_sql(f"(SELECT * FROM ({PAYLOAD_NORMALIZE_SQL}) WHERE CAST(trade_timestamp AS TIME) = '00:00:00')")
_MINUTES_SQL = silver_rows_sql("(SELECT * FROM trade_bronze WHERE CAST(trade_timestamp AS TIME) <> '00:00:00')")
DAILY_RECONCILIATION_SQL = f"""
SELECT symbol, trade_dt, o.close AS official_close, b.close AS built_close, o.volume AS official_volume,
       b.volume AS built_volume, 100 * (b.close - o.close) / o.close AS close_diff_pct,
       b.volume / nullif(o.volume, 0) AS volume_coverage
FROM (SELECT * FROM ({_OFFICIAL_SQL}) WHERE is_valid) o FULL JOIN ({daily_kpis_sql(_MINUTES_SQL)}) b
USING (symbol, trade_dt)"""

# Bars that differ from the answer before that held them; one version per answer counts.
_ANSWERED_BARS_SQL = f"""
SELECT object_key, batch_id AS fetched_at, symbol, trade_timestamp, open, high, low, close, volume
FROM ({PAYLOAD_BARS_SQL}) WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_key, symbol, trade_timestamp ORDER BY volume DESC NULLS LAST,
  close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) = 1"""
BAR_CHANGES_SQL = f"""
SELECT object_key, fetched_at, symbol, trade_timestamp, open, high, low, close, volume,
       CASE WHEN before IS NULL THEN 'new' ELSE 'changed' END AS change
FROM (SELECT *, lag([open, high, low, close, volume]) OVER (PARTITION BY symbol, trade_timestamp
                                                         ORDER BY fetched_at, object_key) AS before
      FROM ({_ANSWERED_BARS_SQL}))
WHERE before IS NULL OR before IS DISTINCT FROM [open, high, low, close, volume]"""

# The tries that the watchlist's requests take, without the time they are sent at.
_SAME_TRY = " AND ".join(f"p.{c} IS NOT DISTINCT FROM r.{c}" for c in ["symbol", "api_function", "bar_interval", "output_size"])
CALLS_SENT_SQL = f"""
WITH tries AS (
  SELECT r.*, n.attempt, p.http_status, coalesce(p.http_status = 200 AND p.body <> '', false) AS has_response
  FROM ({FETCH_REQUEST_PLAN_SQL}) r CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS attempt) n
  LEFT JOIN provider_responses p ON {_SAME_TRY} AND p.attempt = n.attempt)
SELECT * FROM tries
QUALIFY coalesce(sum(has_response::INT) OVER (PARTITION BY symbol, api_function, bar_interval, output_size
                                              ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0"""
