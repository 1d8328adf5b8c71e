"""Reference SQL (DuckDB dialect) for the data-quality jobs."""

from barforge.plans.bronze_sql import BAR_VALIDITY_SQL, SILVER_BUILD_SQL

AS_OF_SQL = "TIMESTAMP '2024-04-25 09:30:00'"


def _check(name: str, column: str | None, metric: str, fail_when: str, level: str = "fail") -> str:
    col = "NULL::VARCHAR" if column is None else f"'{column}'"
    return (
        f"SELECT '{name}' AS check_name, {col} AS column_name, CAST({metric} AS DOUBLE) AS metric_value, "
        f"CASE WHEN coalesce({fail_when}, true) THEN '{level}' ELSE 'pass' END AS outcome"
    )


DQ_ROW_COUNT_SQL = _check("row_count", None, "count(*)", "count(*) = 0") + " FROM trade_bronze"

DQ_MISSING_COUNT_SQL = "\nUNION ALL\n".join(
    _check("missing_count", c, f"count_if({c} IS NULL)", f"count_if({c} IS NULL) > 0") + " FROM trade_bronze"
    for c in ["trade_timestamp", "batch_id", "symbol"]
)

DQ_MIN_THRESHOLD_SQL = _check("min", "low", "min(low)", "min(low) < 100", "warn") + " FROM trade_bronze"


def _suite_by_batch() -> str:
    parts = [
        ("row_count", None, "count(*)", "count(*) = 0", "fail"),
        ("missing_count", "trade_timestamp", "count_if(trade_timestamp IS NULL)", "count_if(trade_timestamp IS NULL) > 0", "fail"),
        ("missing_count", "batch_id", "count_if(batch_id IS NULL)", "count_if(batch_id IS NULL) > 0", "fail"),
        ("schema", None, "0", "0 > 0", "fail"),
        ("min", "low", "min(low)", "min(low) < 100", "warn"),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT batch_id, {_check(*p)[len('SELECT '):]} FROM trade_bronze GROUP BY batch_id" for p in parts
    )


DQ_SUITE_SQL = _suite_by_batch()

DQ_GATE_SQL = f"""
SELECT batch_id,
       CASE WHEN n_fail > 0 THEN 'fail' WHEN n_warn > 0 THEN 'warn' ELSE 'pass' END AS verdict,
       n_fail, n_warn, n_fail = 0 AS write_allowed
FROM (SELECT batch_id, count_if(outcome = 'fail') AS n_fail, count_if(outcome = 'warn') AS n_warn
      FROM ({DQ_SUITE_SQL}) GROUP BY batch_id)"""

DQ_DUPLICATE_COUNT_SQL = (
    _check("duplicate_count", "trade_timestamp,symbol", "count_if(n > 1)", "count_if(n > 1) > 0")
    + """ FROM (SELECT symbol, trade_timestamp, count(*) AS n FROM trade_bronze
          WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL GROUP BY 1, 2)"""
)

_BRONZE_COLUMNS = ["batch_id", "trade_timestamp", "symbol", "open", "high", "low", "close", "volume", "partition"]

DQ_NULL_RATE_SQL = "\nUNION ALL\n".join(
    _check(
        "null_rate",
        c,
        f"CASE WHEN count(*) = 0 THEN NULL ELSE count_if({c} IS NULL) / count(*) END",
        f"CASE WHEN count(*) = 0 THEN NULL ELSE count_if({c} IS NULL) / count(*) END > 0.002",
    )
    + " FROM trade_bronze"
    for c in _BRONZE_COLUMNS
)


def _outside(c: str) -> str:
    if c == "volume":
        return "count_if(volume IS NOT NULL AND NOT (volume BETWEEN 0 AND 2147483647))"
    return f"count_if({c} IS NOT NULL AND (isnan({c}) OR NOT ({c} BETWEEN 0.0001 AND 1000000)))"


DQ_RANGE_SQL = "\nUNION ALL\n".join(
    _check("in_range", c, _outside(c), f"{_outside(c)} > 0") + " FROM trade_bronze"
    for c in ["open", "high", "low", "close", "volume"]
)

DQ_FRESHNESS_SQL = f"""
SELECT symbol, newest_ts, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 86400 THEN 'fail' ELSE 'pass' END AS outcome
FROM (SELECT symbol, max(trade_timestamp) AS newest_ts,
             CAST(epoch({AS_OF_SQL}) - epoch(max(trade_timestamp)) AS BIGINT) AS age_seconds
      FROM trade_bronze WHERE symbol IS NOT NULL GROUP BY symbol)"""

DQ_STALE_PARTITIONS_SQL = f"""
SELECT * FROM (
  SELECT symbol, trade_dt, last_ts,
         CAST(epoch(least(CAST(trade_dt AS TIMESTAMP) + INTERVAL 16 HOUR, {AS_OF_SQL})) - epoch(last_ts) AS BIGINT)
           AS lag_seconds
  FROM (SELECT symbol, CAST(trade_timestamp AS DATE) AS trade_dt, max(trade_timestamp) AS last_ts
        FROM trade_bronze WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL GROUP BY 1, 2))
WHERE lag_seconds > 1800"""

DQ_MISSING_BARS_SQL = f"""
SELECT symbol, trade_dt, prev_ts + INTERVAL 1 MINUTE AS gap_start, trade_timestamp - INTERVAL 1 MINUTE AS gap_end,
       CAST(ceil((epoch(trade_timestamp) - epoch(prev_ts)) / 60) - 1 AS BIGINT) AS n_missing,
       CASE WHEN epoch({AS_OF_SQL}) - epoch(trade_timestamp) < 900 THEN 'pending' ELSE 'missing' END AS status
FROM (SELECT *, lag(trade_timestamp) OVER (PARTITION BY symbol, trade_dt ORDER BY trade_timestamp) AS prev_ts
      FROM (SELECT DISTINCT symbol, trade_timestamp, CAST(trade_timestamp AS DATE) AS trade_dt
            FROM trade_bronze WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL))
WHERE prev_ts IS NOT NULL AND epoch(trade_timestamp) - epoch(prev_ts) > 60"""


def ingest_lag_sql(rows: str) -> str:
    return f"""
SELECT symbol, CAST(trade_timestamp AS DATE) AS trade_dt, CAST(max(lag) AS BIGINT) AS max_lag_seconds,
       count_if(lag > 86400) AS n_over_sla
FROM (SELECT *, batch_id - epoch(timezone('America/New_York', trade_timestamp)) AS lag
      FROM {rows} WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL)
GROUP BY 1, 2"""


DQ_INGEST_LAG_SQL = ingest_lag_sql("trade_bronze")

SILVER_CHECK_SUITE_SQL = f"""
WITH s AS ({SILVER_BUILD_SQL}),
k AS (SELECT symbol, trade_timestamp, count(*) AS n FROM s GROUP BY 1, 2)
{_check("row_count", None, "count(*)", "count(*) = 0")} FROM s
UNION ALL {_check("missing_count", "symbol", "count_if(symbol IS NULL)", "count_if(symbol IS NULL) > 0")} FROM s
UNION ALL {_check("duplicate_count", "trade_timestamp,symbol",
                  "count_if(n > 1 AND symbol IS NOT NULL AND trade_timestamp IS NOT NULL)",
                  "count_if(n > 1 AND symbol IS NOT NULL AND trade_timestamp IS NOT NULL) > 0")} FROM k
UNION ALL {_check("schema", None, "0", "0 > 0")}
UNION ALL {_check("column_type", "volume", "1", "1 = 0")}"""

FETCH_REQUEST_PLAN_SQL = """
SELECT DISTINCT trim(s) AS symbol, api_function, bar_interval, output_size
FROM (SELECT unnest(string_split(symbols, ',')) AS s, api_function, bar_interval, output_size
      FROM watchlist WHERE coalesce(enabled, false))
WHERE trim(s) <> ''"""

WATCHLIST_FRESHNESS_SQL = f"""
SELECT symbol, newest_ts, age_seconds,
       CASE WHEN newest_ts IS NULL THEN 'never' WHEN age_seconds > 86400 THEN 'stale' ELSE 'fresh' END AS status
FROM (SELECT w.symbol, max(b.trade_timestamp) AS newest_ts,
             CAST(epoch({AS_OF_SQL}) - epoch(max(b.trade_timestamp)) AS BIGINT) AS age_seconds
      FROM (SELECT DISTINCT symbol FROM ({FETCH_REQUEST_PLAN_SQL})) w
      LEFT JOIN trade_bronze b ON b.symbol = w.symbol
      GROUP BY w.symbol)"""

INVALID_REASON_COUNTS_SQL = f"""
SELECT symbol, partition, reason, count(*) AS n_rows
FROM (SELECT symbol, partition, unnest(invalid_reasons) AS reason FROM ({BAR_VALIDITY_SQL}))
GROUP BY 1, 2, 3"""

CONFLICTING_DUPLICATES_SQL = """
SELECT symbol, trade_timestamp, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT (open, high, low, close, volume)) AS n_versions,
       count(DISTINCT (open, high, low, close, volume)) > 1 AS conflicting
FROM trade_bronze WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2"""

HEAVY_HITTER_SYMBOLS_SQL = """
SELECT symbol, n AS approx_rows, n / total AS share
FROM (SELECT symbol, count(*) AS n, sum(count(*)) OVER () AS total FROM trade_bronze GROUP BY symbol)
WHERE symbol IS NOT NULL AND n >= 0.01 * total"""


# DuckDB column types as Spark type names (Parquet timestamps without zone are
# timestamp_ntz in Spark).
SPARK_TYPE_SQL = """CASE column_type
  WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
  WHEN 'TINYINT' THEN 'tinyint' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
  WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
  WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'DATE' THEN 'date'
  WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(column_type) END"""

DQ_REQUIRED_COLUMNS_SQL = """
WITH cols AS (
  SELECT 'trade_bronze' AS table_name, column_name FROM (DESCRIBE trade_bronze)
  UNION ALL SELECT 'restated_bars', column_name FROM (DESCRIBE restated_bars)),
wanted AS (
  SELECT t.table_name, r.column_name
  FROM (VALUES ('trade_bronze'), ('restated_bars')) t(table_name),
       (VALUES ('batch_id'), ('trade_timestamp'), ('symbol')) r(column_name))
SELECT w.table_name, 'required_column' AS check_name, w.column_name,
       CAST(CASE WHEN c.column_name IS NULL THEN 0 ELSE 1 END AS DOUBLE) AS metric_value,
       CASE WHEN c.column_name IS NULL THEN 'fail' ELSE 'pass' END AS outcome
FROM wanted w LEFT JOIN cols c ON c.table_name = w.table_name AND c.column_name = w.column_name"""

DQ_COLUMN_TYPE_SQL = f"""
WITH actual AS (SELECT column_name, {SPARK_TYPE_SQL} AS actual_type FROM (DESCRIBE trade_bronze)),
expected AS (
  SELECT * FROM (VALUES ('batch_id', 'integer'), ('trade_timestamp', 'timestamp'), ('symbol', 'string'),
                        ('open', 'double'), ('high', 'double'), ('low', 'double'), ('close', 'double'),
                        ('volume', 'integer'), ('partition', 'string')) e(column_name, kind)),
judged AS (
  SELECT e.column_name, a.actual_type,
         CASE e.kind
           WHEN 'integer' THEN a.actual_type IN ('tinyint', 'smallint', 'int', 'bigint')
           WHEN 'timestamp' THEN a.actual_type IN ('timestamp', 'timestamp_ntz')
           ELSE a.actual_type = e.kind END AS ok
  FROM expected e LEFT JOIN actual a USING (column_name))
SELECT 'column_type' AS check_name, column_name, actual_type,
       CAST(CASE WHEN coalesce(ok, false) THEN 1 ELSE 0 END AS DOUBLE) AS metric_value,
       CASE WHEN coalesce(ok, false) THEN 'pass' ELSE 'fail' END AS outcome
FROM judged"""

BATCH_SCHEMA_CONFORM_SQL = f"""
WITH actual AS (SELECT column_name, {SPARK_TYPE_SQL} AS actual_type FROM (DESCRIBE restated_bars)),
expected AS (
  SELECT * FROM (VALUES ('batch_id', 'bigint'), ('trade_timestamp', 'timestamp_ntz'), ('symbol', 'string'),
                        ('open', 'double'), ('high', 'double'), ('low', 'double'), ('close', 'double'),
                        ('volume', 'bigint'), ('partition', 'string')) e(column_name, expected_type)),
joined AS (
  SELECT coalesce(e.column_name, a.column_name) AS column_name, e.expected_type, a.actual_type,
         CASE WHEN e.expected_type IS NULL THEN 'extra' WHEN a.actual_type IS NULL THEN 'missing'
              WHEN e.expected_type = a.actual_type THEN 'ok' ELSE 'wrong_type' END AS status
  FROM expected e FULL OUTER JOIN actual a ON e.column_name = a.column_name)
SELECT *, NOT bool_or(status IN ('extra', 'wrong_type')) OVER () AS batch_accepted FROM joined"""

# The Bronze suite per source of the restatement feed; a failed check hides all its rows.
OBSERVED_FEED_LOAD_SQL = """
WITH m AS (
  SELECT coalesce(source, 'unnamed') AS load, count(*) AS n, count_if(trade_timestamp IS NULL) AS no_time,
         count_if(batch_id IS NULL) AS no_batch, min(low) AS low
  FROM restated_bars GROUP BY 1),
c AS (
  SELECT load, 'row_count' AS check_name, NULL AS column_name, n AS metric_value, if(n = 0, 'fail', 'pass') AS outcome FROM m
  UNION ALL SELECT load, 'missing_count', 'trade_timestamp', no_time, if(no_time > 0, 'fail', 'pass') FROM m
  UNION ALL SELECT load, 'missing_count', 'batch_id', no_batch, if(no_batch > 0, 'fail', 'pass') FROM m
  UNION ALL SELECT load, 'schema', NULL, 0, 'pass' FROM m
  UNION ALL SELECT load, 'min', 'low', low, if(low IS NULL OR low < 100, 'warn', 'pass') FROM m)
SELECT load, no_time = 0 AND no_batch = 0 AS published, check_name, column_name, metric_value, outcome,
       if(no_time = 0 AND no_batch = 0, n, 0) AS n_visible
FROM c JOIN m USING (load)"""
