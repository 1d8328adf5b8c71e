"""Hand-built payloads covering the parsing rules. All payloads here are made
up for the tests."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from barforge.operators import clean, normalize
from barforge.plans import raw_jobs
from barforge.plans.payload_jobs import payload_check_array
from barforge.schemas import QUOTE_PAYLOADS


def _payload(symbol_meta="AAA", series=None, extra=None, series_name="Time Series (1min)"):
    body = {"Meta Data": {"1. Information": "made up", "2. Symbol": symbol_meta}}
    if symbol_meta is None:
        body["Meta Data"] = {"1. Information": "made up"}
    body[series_name] = series if series is not None else {
        "2024-01-02 09:31:00": {"1. open": "101.0000", "2. high": "103.0000", "3. low": "100.5000",
                                "4. close": "102.0000", "5. volume": "300"},
        "2024-01-02 09:30:00": {"1. open": "100.0000", "2. high": "101.5000", "3. low": "99.5000",
                                "4. close": "101.0000", "5. volume": "200"},
    }
    if extra:
        body.update(extra)
    return json.dumps(body)


def _frame(spark, payloads):
    rows = [
        (f"raw/p/{i}.json", "REQ", 1704200000 + i, "TIME_SERIES_INTRADAY", "1min", "compact", 200, p)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, QUOTE_PAYLOADS)


def test_two_bars_typed(spark):
    rows = normalize.normalize(_frame(spark, [_payload()])).orderBy("trade_timestamp").collect()
    assert [r.symbol for r in rows] == ["AAA", "AAA"]
    assert rows[0].trade_timestamp == dt.datetime(2024, 1, 2, 9, 30)
    assert rows[0].partition == "2024-01-02"
    assert rows[0].open == 100.0 and rows[0].volume == 200
    assert rows[0].batch_id == 1704200000


def test_quarantine_reasons_in_order(spark):
    payloads = [
        None,
        '{"Meta Data": {"2. Symbol": "AAA"}, "Time',  # truncated
        '{"Note": "slow down"}',
        '{"Meta Data": {"2. Symbol": "AAA"}}',
        '{"Meta Data": {"2. Symbol": "AAA"}, "Time Series (1min)": {}}',
        '{"Meta Data": {"2. Symbol": "AAA"}} {"x": 1}',  # two objects back to back
        _payload(),
    ]
    got = {r.object_key: r.reason for r in normalize.quarantine(_frame(spark, payloads)).collect()}
    assert got == {
        "raw/p/0.json": "fetch_failed",
        "raw/p/1.json": "malformed_json",
        "raw/p/2.json": "missing_meta",
        "raw/p/3.json": "missing_series",
        "raw/p/4.json": "empty_series",
        "raw/p/5.json": "malformed_json",
    }


def test_bar_fields_and_defaults(spark):
    series = {
        "2024-01-02 09:30:00": {"1. open": "abc", "2. high": "", "3. low": "NaN", "4. close": "1.2.3",
                                "5. volume": "12.7", "symbol": None},
        "2024-01-02 09:31:00": {"1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": "1.5",
                                "5. volume": "3000000000", "symbol": "bbb", "6. extra": "x"},
        "2024-01-02": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "7"},
        "yesterday": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "7"},
    }
    payloads = [_payload(symbol_meta=None, series=series, extra={"Trailer": 1}, series_name="Time Series (Daily)")]
    rows = {r.trade_timestamp: r for r in normalize.normalize(_frame(spark, payloads)).collect()}
    first = rows[dt.datetime(2024, 1, 2, 9, 30)]
    assert first.symbol is None
    assert first.open is None and first.high is None and math.isnan(first.low) and first.close is None
    assert first.volume is None
    second = rows[dt.datetime(2024, 1, 2, 9, 31)]
    assert second.symbol == "bbb" and second.volume == 3000000000
    assert rows[dt.datetime(2024, 1, 2, 0, 0)].symbol == "N/A"
    assert rows[None].partition is None


def test_csv_text_kept(spark):
    rows = normalize.text_rows(_frame(spark, [_payload()])).orderBy("trade_timestamp").collect()
    assert tuple(rows[0]) == ("2024-01-02 09:30:00", "AAA", "100.0000", "101.5000", "99.5000", "101.0000", "200")


def test_per_payload_checks(spark):
    bad_time = {"not a time": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "1"}}
    frame = normalize.parse(_frame(spark, [_payload(), _payload(series=bad_time)]))
    with_bars = frame.select("object_key", "reason", normalize.bars_column().alias("_bars"))
    res = with_bars.select("object_key", F.inline(payload_check_array(F.col("_bars")))).collect()
    by = {(r.object_key, r.check_name, r.column_name): r for r in res}
    assert by[("raw/p/0.json", "min", "low")].outcome == "warn"
    assert by[("raw/p/0.json", "min", "low")].metric_value == 99.5
    assert by[("raw/p/1.json", "missing_count", "trade_timestamp")].outcome == "fail"
    assert all(r.outcome == "pass" for k, r in by.items() if k[0] == "raw/p/0.json" and k[1] != "min")


def test_each_payload_parsed_once(spark):
    plan = normalize.normalize(_frame(spark, [_payload()]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(MapType(StringType,StringType,true), payload") == 1


def test_fields_without_a_value_are_dropped(spark):
    texts = [
        '{"Meta Data": {"2. Symbol": "AAA"}, "Note": null, "Error Message": null}',
        '{"Meta Data": {"2. Symbol": "BBB"}, "Note": "made up"}',
        "not json",
        None,
    ]
    fields = normalize.payload_fields(spark.createDataFrame([(t,) for t in texts], "payload string"))
    kept = clean.drop_null_fields(fields)
    assert kept.columns == ["Meta Data", "Note", "_corrupt_record"]
    rows = [tuple(r) for r in kept.collect()]
    assert rows == [({"2. Symbol": "AAA"}, None, None), ({"2. Symbol": "BBB"}, "made up", None), (None, None, "not json"), (None, None, None)]


def test_unusable_payloads_are_set_aside_by_the_cleaning_job(spark):
    rows, rejected = raw_jobs.split_landed(_frame(spark, [_payload(), "not json"]))
    assert rows.count() == 2
    assert [(r.reason is not None, r.payload) for r in rejected.collect()] == [(True, "not json")]
