"""Field profiles of payloads."""

from barforge.operators import drift
from barforge.plans import payload_jobs
from compare import data_dir, diff, duckdb_rows


def test_every_kind_of_field(spark):
    """Payloads made up for the test: repeated keys, deep objects, slashes in names,
    the same name on several levels, and texts that aren't one object."""
    rows = [
        ("F", 5, '{"m": {"a": null, "a": 1, "x/y": [{"no": 1}]}, "s": {"t1": {"v": "1", "w": null}, "t2": {"v": 2}, "t3": null}, "e": {}}'),
        ("F", 3, '{"s": "first", "m": {"t": {"s": {"deep": true}}}}'),
        ("F", 9, '{"m": {"a": null}}'),
        ("F", 1, '{"m": 1} {"m": 2}'), ("F", 1, '{"m": NaN}'), ("F", 1, "[1]"), ("F", 1, '{"m"'), ("F", 1, None), ("G", 7, '{"m": ""}'),
    ]
    frame = spark.createDataFrame(rows, "api_function string, fetched_at long, payload string")
    assert not diff(drift.field_profile(frame).collect(), [
        ("F", "m", 3, 3, 0, ["object"], 3, 9, False),
        ("F", "m/a", 2, 3, 2, ["null", "number"], 5, 9, False),
        ("F", "m/x/y", 1, 1, 0, ["array"], 5, 5, False),
        ("F", "s", 2, 2, 0, ["object", "string"], 3, 5, False),
        ("F", "s/*", 1, 3, 1, ["null", "object"], 5, 5, False),
        ("F", "s/*/v", 1, 2, 0, ["number", "string"], 5, 5, False),
        ("F", "s/*/w", 1, 1, 1, ["null"], 5, 5, True),
        ("F", "e", 1, 1, 0, ["object"], 5, 5, False),
        ("F", "m/*", 1, 1, 0, ["object"], 3, 3, False),
        ("F", "m/*/s", 1, 1, 0, ["object"], 3, 3, False),
        ("F", "m/*/s/deep", 1, 1, 0, ["boolean"], 3, 3, False),
        ("G", "m", 1, 1, 0, ["string"], 7, 7, False),
    ])


def test_totals_equal_those_of_another_json_reader(spark):
    root = data_dir("sf0.001")
    found = payload_jobs.payload_schema_drift(spark, root).groupBy("api_function").sum("n_values", "n_null").collect()
    nodes = """SELECT api_function, count(*), count_if(t.type = 'NULL') FROM quote_payloads, json_tree(payload) t
               WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND t.parent IS NOT NULL GROUP BY 1"""
    assert not diff(found, duckdb_rows(root, nodes))
