"""JSON lines against a schema: what is valid, what goes to quarantine, and loads into a table. All lines are made up for the tests."""

from __future__ import annotations

import gzip
import json

import pytest

from botsift.operators import json_profile
from botsift.plans import loading
from botsift.sources import jsonl
from conftest import data_dir

VALID = {
    "﻿" + '{"event_uuid": "a", "timestamp": 5}': ("a", 5, None),
    ' {"event_uuid": "b", "variation_id": null, "extra": {"name": [1.5]}} ': ("b", None, None),
    '{"event_uuid": "Zürich \\u00fc\\n", "attributes": []}': ("Zürich ü\n", None, []),
    '{"attributes": [null, {}, {"name": "n", "more": 1}, {"value": null}]}': (None, None, [None, (None, None), ("n", None), (None, None)]),
    '{"event_uuid": "first", "event_uuid": "last"}': ("last", None, None),
    '{"EVENT_UUID": 1, "timestamp": -9223372036854775808}': (None, -2 ** 63, None),
    "{}": (None, None, None),
}
INVALID = [
    '{"x": NaN}', '{"event_uuid": 5}', '{"timestamp": "5"}', '{"timestamp": 5.0}', '{"timestamp": 1e3}', '{"timestamp": true}',
    '{"timestamp": 9223372036854775808}', '{"event_uuid": "cut', "[1]", "7", "null", "plain text", '{"a": 1} {"b": 2}', '{"a": 1}, "check": 1}',
    '{"a": 1}}', "{'a': 1}", "[" * 200_000, '{"attributes": {}}', '{"attributes": ["x"]}', '{"attributes": [{"name": 1}]}',
    '{"attributes": [{"value": {"v": "x"}}]}',
]


def test_only_lines_that_fit_the_schema_are_valid(spark, tmp_path):
    lines = [*VALID, *INVALID, "", " \t"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.jsonl").write_text("\n".join(lines[::2]), encoding="utf-8")
    (tmp_path / "in/packed.jsonl.gz").write_bytes(gzip.compress("\n".join(lines[1::2]).encode()))
    rows = jsonl.scan_jsonl(spark, f"{tmp_path}/in", f"{tmp_path}/out", jsonl.DECISIONS_WITH_ATTRIBUTES).collect()
    plain = lambda row: (row.event_uuid, row.timestamp, row.attributes and [a and tuple(a) for a in row.attributes])
    assert sorted(map(repr, map(plain, rows))) == sorted(map(repr, VALID.values()))
    assert sorted(r.line for r in spark.read.parquet(f"{tmp_path}/out").collect()) == sorted(INVALID)


def test_a_repeated_load_adds_only_lines_without_uuid(spark, tmp_path):
    (tmp_path / "in").mkdir()
    line = lambda **fields: json.dumps(fields)
    (tmp_path / "in/b.jsonl").write_text("\n".join(
        [line(event_uuid="x", variation_id=3), line(event_uuid="y", variation_id=4, timestamp=86_400_000_000), line(event_uuid="y", variation_id=5)]))
    (tmp_path / "in/a.jsonl.gz").write_bytes(gzip.compress("\n".join([line(variation_id=1), line(event_uuid="x", variation_id=2), "{"]).encode()))
    load = lambda n: loading.load_jsonl_to_canonical(spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/bad{n}")
    assert [load(0), load(1)] == [3, 1]
    table = spark.read.parquet(f"{tmp_path}/table")
    assert sorted((r.variation_id, str(r.event_date)) for r in table.collect()) == [(1, "None"), (1, "None"), (2, "None"), (4, "1970-01-02")]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_the_export_equals_a_plain_check_of_each_line(spark, tmp_path, root_name):
    wanted = []
    lines = spark.read.parquet(f"{data_dir(root_name)}/export_lines.parquet").orderBy("source_file", "line_no").collect()
    (tmp_path / "in").mkdir()
    for name in sorted({r.source_file for r in lines}):
        (tmp_path / "in" / name.replace("/", "_")).write_text("\n".join(r.line for r in lines if r.source_file == name), encoding="utf-8")
    kinds = {"timestamp": int, "variation_id": int}
    for row in lines:
        try:
            found = json.loads(row.line.removeprefix("﻿"))
        except ValueError:
            continue
        fields = [(found.get(f.name), kinds.get(f.name, str)) for f in jsonl.DECISIONS.fields] if isinstance(found, dict) else [(0, str)]
        if all(value is None or type(value) is kind for value, kind in fields):
            wanted.append(tuple(value for value, _ in fields))
    assert sorted(map(repr, map(tuple, jsonl.scan_jsonl(spark, f"{tmp_path}/in").collect()))) == sorted(map(repr, wanted))


def test_deep_lines_have_no_profile():
    assert json_profile.fields_of("[" * 200_000) == set() and json_profile.fields_of('{"a": ' * 200_000) == set()
