"""Fields and types in JSON lines. All lines are made up for the tests, broken ones included."""

from __future__ import annotations

from botsift.operators import json_profile


def test_profile_counts_lines_per_path_and_type(spark):
    lines = ['\ufeff{"a": 1, "A": 1.0, "list": [{"n": "x"}, {"n": null}, 2, 3]}', '{"a": "1", "list": [], "in": {"b": true, "c": {}}}',
             '{"a": 1e3}', "[1]", "{", '{"a": NaN}', "", None, "{}"]
    found = json_profile.schema_profile(spark.createDataFrame([(x,) for x in lines], "line string").repartition(3))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "integer", 1), ("a", "string", 1), ("a", "number", 1), ("A", "number", 1), ("list", "list", 2),
        ("list[]", "object", 1), ("list[]", "integer", 1), ("list[].n", "string", 1), ("list[].n", "null", 1),
        ("in", "object", 1), ("in.b", "boolean", 1), ("in.c", "object", 1)}
