"""Column expressions that read quote payloads.

A payload is a JSON object whose ``Meta Data`` object names the symbol and whose
*second* top-level key holds the series: bar time text -> bar object with the
fields ``1. open`` ... ``5. volume`` as text. The series is picked by position,
not by name, so intraday and daily series of any interval are read alike.

Parsing happens once per payload: the top level becomes ``map<string,string>``
(nested objects stay as JSON text, key order is kept), the series likewise, and
each bar by itself, so an odd entry costs only its own values. Bars are then built with higher-order
functions on the payload row itself, so per-payload work needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOP_LEVEL_TYPE = "map<string,string>"
META_TYPE = "map<string,string>"
SERIES_TYPE = "map<string,string>"
BAR_TYPE = "map<string,string>"

# Field names of a bar object in the provider's payload, as the provider spells them.
OPEN_FIELD = "1. open"
HIGH_FIELD = "2. high"
LOW_FIELD = "3. low"
CLOSE_FIELD = "4. close"
VOLUME_FIELD = "5. volume"
META_KEY = "Meta Data"
META_SYMBOL_KEY = "2. Symbol"
BAR_SYMBOL_KEY = "symbol"
BAR_TIME_KEY = "trade_timestamp"
UNKNOWN_SYMBOL = "N/A"

# Quarantine reasons, in the order they are tested.
FETCH_FAILED = "fetch_failed"
MALFORMED_JSON = "malformed_json"
MISSING_META = "missing_meta"
MISSING_SERIES = "missing_series"
EMPTY_SERIES = "empty_series"
REASONS = [FETCH_FAILED, MALFORMED_JSON, MISSING_META, MISSING_SERIES, EMPTY_SERIES]

# Bar times are wall-clock text: a minute bar "yyyy-MM-dd HH:mm:ss" or a daily bar "yyyy-MM-dd".
_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

# A decimal number; casts alone would also take type suffixes and hexadecimal digits.
_DECIMAL_TEXT = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*\z"


def top_level(payload: Column) -> Column:
    """The payload's top-level object as an ordered map of key -> value text."""
    return F.from_json(payload, TOP_LEVEL_TYPE)


def is_single_object(payload: Column) -> Column:
    """True when the text is exactly one JSON value with nothing after it.

    ``from_json`` stops after the first complete value, so trailing text such as
    a second object would go unnoticed; wrapping the text in brackets and asking
    for an array of length one rejects it.
    """
    wrapped = F.concat(F.lit("["), payload, F.lit("]"))
    return F.coalesce(F.json_array_length(wrapped) == 1, F.lit(False))


def meta_map(top: Column) -> Column:
    """``Meta Data`` parsed as a map; null when absent or not an object."""
    return F.from_json(F.try_element_at(top, F.lit(META_KEY)), META_TYPE)


def series_map(top: Column) -> Column:
    """The value of the second top-level key, parsed as time text -> bar text."""
    return F.from_json(F.try_element_at(F.map_values(top), F.lit(2)), SERIES_TYPE)


def quarantine_reason(payload: Column, top: Column, meta: Column, series: Column) -> Column:
    """First reason that makes a payload unusable, or null for a usable one."""
    return (
        F.when(payload.isNull(), F.lit(FETCH_FAILED))
        .when(top.isNull() | ~is_single_object(payload), F.lit(MALFORMED_JSON))
        .when(meta.isNull(), F.lit(MISSING_META))
        .when(F.size(top) < 2, F.lit(MISSING_SERIES))
        .when(F.coalesce(F.size(series), F.lit(0)) < 1, F.lit(EMPTY_SERIES))
    )


def _field(bar: Column, name: str) -> Column:
    return bar.getItem(name)


def _own_or(bar: Column, key: str, default: Column) -> Column:
    """The bar's own value for ``key`` when the key is present (even if null)."""
    return F.when(F.map_contains_key(bar, F.lit(key)), _field(bar, key)).otherwise(default)


def meta_symbol(meta: Column) -> Column:
    """``2. Symbol`` of the metadata when present (even if null), else ``N/A``."""
    return F.when(
        F.map_contains_key(meta, F.lit(META_SYMBOL_KEY)), meta.getItem(META_SYMBOL_KEY)
    ).otherwise(F.lit(UNKNOWN_SYMBOL))


def bar_symbol_text(bar: Column, default_symbol: Column) -> Column:
    return _own_or(bar, BAR_SYMBOL_KEY, default_symbol)


def bar_time_text(bar: Column, series_key: Column) -> Column:
    return _own_or(bar, BAR_TIME_KEY, series_key)


def parse_wall_clock(text: Column) -> Column:
    """Wall-clock time text to TIMESTAMP_NTZ; a date alone means midnight.

    Any other shape, or an impossible date, gives null instead of an error.
    """
    return F.when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))


def to_price(text: Column) -> Column:
    """Decimal text to DOUBLE ('NaN' stays NaN); unreadable text gives null."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def to_volume(text: Column) -> Column:
    """Whole-number text to BIGINT; fractional or unreadable text gives null."""
    return text.try_cast("bigint")


def partition_of(ts: Column) -> Column:
    """The ``yyyy-MM-dd`` date partition of a bar time; null for a null time."""
    return F.to_date(ts).cast("string")


def typed_bar(entry: Column, default_symbol: Column, batch_id: Column) -> Column:
    """One series entry (struct of key, value) as a typed Bronze bar struct."""
    bar = entry["value"]
    ts = parse_wall_clock(bar_time_text(bar, entry["key"]))
    return F.struct(
        batch_id.cast("bigint").alias("batch_id"),
        ts.alias("trade_timestamp"),
        bar_symbol_text(bar, default_symbol).alias("symbol"),
        to_price(_field(bar, OPEN_FIELD)).alias("open"),
        to_price(_field(bar, HIGH_FIELD)).alias("high"),
        to_price(_field(bar, LOW_FIELD)).alias("low"),
        to_price(_field(bar, CLOSE_FIELD)).alias("close"),
        to_volume(_field(bar, VOLUME_FIELD)).alias("volume"),
        partition_of(ts).alias("partition"),
    )


def text_bar(entry: Column, default_symbol: Column) -> Column:
    """One series entry as the uncast text columns of the CSV extract."""
    bar = entry["value"]
    return F.struct(
        bar_time_text(bar, entry["key"]).alias("trade_timestamp"),
        bar_symbol_text(bar, default_symbol).alias("symbol"),
        _field(bar, OPEN_FIELD).alias("open"),
        _field(bar, HIGH_FIELD).alias("high"),
        _field(bar, LOW_FIELD).alias("low"),
        _field(bar, CLOSE_FIELD).alias("close"),
        _field(bar, VOLUME_FIELD).alias("volume"),
    )


def _entries(series: Column) -> Column:
    """The series as (key, value) structs, each bar parsed once; an entry that is
    not an object keeps its key and has a null value."""
    return F.transform(
        F.map_entries(series),
        lambda e: F.struct(e["key"].alias("key"), F.from_json(e["value"], BAR_TYPE).alias("value")),
    )


def typed_bars(series: Column, default_symbol: Column, batch_id: Column) -> Column:
    """All bars of a payload as an array of typed Bronze structs."""
    return F.transform(_entries(series), lambda e: typed_bar(e, default_symbol, batch_id))


def text_bars(series: Column, default_symbol: Column) -> Column:
    return F.transform(_entries(series), lambda e: text_bar(e, default_symbol))
