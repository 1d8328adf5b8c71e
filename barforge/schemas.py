"""Spark schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

BAR_KEY = ["symbol", "trade_timestamp"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV_COLUMNS = ["open", "high", "low", "close", "volume"]

QUOTE_PAYLOADS = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.LongType()),
        T.StructField("api_function", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("output_size", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Landed raw documents: what the raw zone holds per fetched object.
RAW_DOCUMENT = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]
)

_BAR_FIELDS = [
    T.StructField("batch_id", T.LongType()),
    T.StructField("trade_timestamp", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
]

BRONZE = T.StructType(_BAR_FIELDS + [T.StructField("partition", T.StringType())])
BRONZE_COLUMNS = BRONZE.fieldNames()

RESTATED_BARS = T.StructType(_BAR_FIELDS + [T.StructField("source", T.StringType())])

SILVER = T.StructType(
    _BAR_FIELDS
    + [
        T.StructField("trade_dt", T.DateType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("invalid_reasons", T.ArrayType(T.StringType())),
    ]
)
SILVER_COLUMNS = SILVER.fieldNames()
SILVER_PARTITIONS = ["symbol", "trade_dt"]

GOLD = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_dt", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("n_bars", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("price_movement", T.DoubleType()),
    ]
)
GOLD_COLUMNS = GOLD.fieldNames()
GOLD_PARTITIONS = ["trade_dt"]

BI_VIEW = T.StructType(
    GOLD.fields
    + [
        T.StructField("price_change_pct", T.DoubleType()),
        T.StructField("avg_7d", T.DoubleType()),
        T.StructField("volatility_score", T.DoubleType()),
    ]
)
BI_COLUMNS = BI_VIEW.fieldNames()

EARNINGS_REPORTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("fiscal_period", T.StringType()),
        T.StructField("effective_dt", T.DateType()),
        T.StructField("eps", T.DoubleType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("symbols", T.StringType()),
        T.StructField("api_function", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("output_size", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

PROVIDER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("api_function", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("output_size", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CHECK_RESULT = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
    ]
)

TABLES = {
    "quote_payloads": QUOTE_PAYLOADS,
    "trade_bronze": BRONZE,
    "restated_bars": RESTATED_BARS,
    "earnings_reports": EARNINGS_REPORTS,
    "watchlist": WATCHLIST,
    "provider_responses": PROVIDER_RESPONSES,
}
