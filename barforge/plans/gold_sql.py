"""Reference SQL (DuckDB dialect) for the Gold jobs."""

from barforge.plans.bronze_sql import SILVER_BUILD_SQL, SILVER_MERGE_SQL


def daily_kpis_sql(silver: str) -> str:
    """Gold daily KPIs over the valid rows of a Silver query."""
    return f"""
SELECT symbol, trade_dt,
       arg_min(open, trade_timestamp) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, trade_timestamp) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS n_bars, avg(close) AS avg_price,
       arg_max(close, trade_timestamp) - arg_min(open, trade_timestamp) AS price_movement
FROM ({silver}) WHERE is_valid
GROUP BY symbol, trade_dt"""


CLEAN_BARS_SQL = f"SELECT * FROM ({SILVER_BUILD_SQL}) WHERE is_valid"
DAILY_KPIS_SQL = daily_kpis_sql(SILVER_BUILD_SQL)

TRADE_VOLUME_SQL = f"""
SELECT symbol, trade_dt, CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS n_bars
FROM ({CLEAN_BARS_SQL}) GROUP BY symbol, trade_dt"""

RESAMPLE_BARS_SQL = f"""
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, trade_timestamp) AS trade_timestamp,
       arg_min(open, trade_timestamp) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, trade_timestamp) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS n_bars
FROM ({CLEAN_BARS_SQL}) GROUP BY 1, 2"""

LATEST_BAR_PER_SYMBOL_SQL = f"""
SELECT symbol, max(trade_timestamp) AS trade_timestamp,
       arg_max(open, trade_timestamp) AS open, arg_max(high, trade_timestamp) AS high,
       arg_max(low, trade_timestamp) AS low, arg_max(close, trade_timestamp) AS close,
       arg_max(volume, trade_timestamp) AS volume, arg_max(batch_id, trade_timestamp) AS batch_id
FROM ({CLEAN_BARS_SQL}) GROUP BY symbol"""


def price_change_sql(gold: str) -> str:
    return f"""
SELECT *, CASE WHEN prev_close IS NULL OR prev_close = 0 OR close IS NULL THEN NULL
               ELSE 100 * (close - prev_close) / prev_close END AS price_change_pct
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_dt) AS prev_close FROM ({gold}))"""


def bi_view_sql(gold: str) -> str:
    frame = "PARTITION BY symbol ORDER BY trade_dt RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW"
    return f"""
SELECT symbol, trade_dt, open, high, low, close, volume, n_bars, avg_price, price_movement,
       price_change_pct, avg(close) OVER ({frame}) AS avg_7d,
       stddev_samp(price_change_pct) OVER ({frame}) AS volatility_score
FROM ({price_change_sql(gold)})"""


PRICE_CHANGE_PCT_SQL = f"""
SELECT symbol, trade_dt, close, prev_close, price_change_pct FROM ({price_change_sql(DAILY_KPIS_SQL)})"""

_CAL7 = "PARTITION BY symbol ORDER BY trade_dt RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW"
_PREV7 = "PARTITION BY symbol ORDER BY trade_dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING"

AVG_7D_SQL = f"""
SELECT symbol, trade_dt, close, avg(close) OVER ({_CAL7}) AS avg_7d, count(*) OVER ({_CAL7}) AS n_days
FROM ({DAILY_KPIS_SQL})"""

VOLATILITY_SCORE_SQL = f"""
SELECT symbol, trade_dt, price_change_pct, stddev_samp(price_change_pct) OVER ({_CAL7}) AS volatility_score
FROM ({price_change_sql(DAILY_KPIS_SQL)})"""


def volume_spike_sql(gold: str) -> str:
    return f"""
SELECT symbol, trade_dt, volume, base_volume, spike_pct, coalesce(spike_pct >= 20, false) AS alert
FROM (SELECT *, CASE WHEN base_volume IS NULL OR base_volume = 0 THEN NULL
                     ELSE 100 * (volume / base_volume - 1) END AS spike_pct
      FROM (SELECT *, avg(volume) OVER ({_PREV7}) AS base_volume FROM ({gold})))"""


VOLUME_SPIKE_ALERT_SQL = volume_spike_sql(DAILY_KPIS_SQL)

PRICE_ANOMALY_ALERT_SQL = f"""
SELECT symbol, trade_dt, close, mean_close, sd_close, z_score, coalesce(abs(z_score) >= 3, false) AS alert
FROM (SELECT *, CASE WHEN sd_close IS NULL OR sd_close = 0 THEN NULL
                     ELSE (close - mean_close) / sd_close END AS z_score
      FROM (SELECT *,
              CASE WHEN count(close) OVER ({_PREV7}) >= 3 THEN avg(close) OVER ({_PREV7}) END AS mean_close,
              CASE WHEN count(close) OVER ({_PREV7}) >= 3 THEN stddev_samp(close) OVER ({_PREV7}) END AS sd_close
            FROM ({DAILY_KPIS_SQL})))"""

PE_RATIO_ALERT_SQL = f"""
SELECT symbol, trade_dt, close, eps, pe_ratio, coalesce(pe_ratio < 5 OR pe_ratio > 30, false) AS alert
FROM (SELECT *, CASE WHEN eps > 0 THEN close / eps END AS pe_ratio
      FROM (SELECT g.symbol, g.trade_dt, g.close, e.eps,
                   row_number() OVER (PARTITION BY g.symbol, g.trade_dt
                                      ORDER BY e.effective_dt DESC NULLS LAST, e.reported_at DESC NULLS LAST,
                                               e.eps DESC NULLS LAST) AS _rn
            FROM ({DAILY_KPIS_SQL}) g
            LEFT JOIN earnings_reports e ON e.symbol = g.symbol AND e.effective_dt <= g.trade_dt)
      WHERE _rn = 1)"""

SIGNAL_ALERTS_SQL = f"""
SELECT symbol, trade_dt, 'volume_spike' AS alert_type, spike_pct AS metric_value FROM ({VOLUME_SPIKE_ALERT_SQL}) WHERE alert
UNION ALL
SELECT symbol, trade_dt, 'price_anomaly', z_score FROM ({PRICE_ANOMALY_ALERT_SQL}) WHERE alert
UNION ALL
SELECT symbol, trade_dt, 'pe_ratio', pe_ratio FROM ({PE_RATIO_ALERT_SQL}) WHERE alert"""

TOP_MOVERS_DAILY_SQL = f"""
SELECT trade_dt, CAST(rank AS INTEGER) AS rank, symbol, price_change_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_dt ORDER BY abs(price_change_pct) DESC, symbol ASC) AS rank
  FROM ({PRICE_CHANGE_PCT_SQL}) WHERE price_change_pct IS NOT NULL)
WHERE rank <= 10"""

BI_VIEW_SQL = bi_view_sql(DAILY_KPIS_SQL)
MEDALLION_REFRESH_SQL = BI_VIEW_SQL

GOLD_LATE_CORRECTION_SQL = daily_kpis_sql(SILVER_MERGE_SQL)
BI_VIEW_REFRESH_SQL = bi_view_sql(GOLD_LATE_CORRECTION_SQL)

_RETURNS_SQL = " UNION ALL ".join(
    f"""SELECT symbol, trade_dt, {h} AS horizon,
    100 * (lead(close, {h}) OVER (PARTITION BY symbol ORDER BY trade_dt) - close) / close AS change FROM gold"""
    for h in (1, 3, 5)
)
SIGNAL_BACKTEST_SQL = f"""
WITH gold AS ({DAILY_KPIS_SQL}), alerts AS ({SIGNAL_ALERTS_SQL}),
returns AS (SELECT * FROM ({_RETURNS_SQL}) WHERE change IS NOT NULL),
kinds AS (SELECT unnest(['volume_spike', 'price_anomaly', 'pe_ratio']) AS alert_type)
SELECT k.alert_type, h.horizon, count(r.change), avg(r.change), avg((r.change > 0)::INT),
       any_value(b.n), any_value(b.mean), any_value(b.up)
FROM kinds k CROSS JOIN (SELECT unnest([1, 3, 5]) AS horizon) h
LEFT JOIN (SELECT a.alert_type, r.* FROM returns r JOIN alerts a USING (symbol, trade_dt)) r
  ON r.alert_type = k.alert_type AND r.horizon = h.horizon
LEFT JOIN (SELECT horizon, count(*) AS n, avg(change) AS mean, avg((change > 0)::INT) AS up FROM returns GROUP BY 1) b
  ON b.horizon = h.horizon
GROUP BY ALL"""


SYMBOL_COMOVEMENT_SQL = f"""
WITH changes AS (SELECT symbol, trade_dt, price_change_pct AS pct FROM ({PRICE_CHANGE_PCT_SQL}) WHERE price_change_pct IS NOT NULL),
pairs AS (SELECT a.symbol, b.symbol AS other_symbol, count(*) AS n_days, round(corr(a.pct, b.pct), 6) AS correlation
  FROM changes a JOIN changes b ON a.trade_dt = b.trade_dt AND a.symbol <> b.symbol
  GROUP BY 1, 2 HAVING count(*) >= 10 AND max(a.pct) > min(a.pct) AND max(b.pct) > min(b.pct))
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, other_symbol) AS INTEGER) AS rank,
       other_symbol, n_days, correlation
FROM pairs QUALIFY rank <= 5"""
