"""Field types of landing lines. All lines are made up for the test."""

from __future__ import annotations

import pytest

from clickflow.model import EVENT_FIELDS
from clickflow.operators.drift import field_types, schema_drift


@pytest.mark.parametrize("line, types", [
    ('{"event_id": "a", "price": 1e400, "quantity": "2"}', {"event_id": "string", "price": "number", "quantity": "string"}),
    (' {"price": 1, "pr\\u0069ce": null}\r', {"price": "null"}),
    ('{"new": {"x": 1, "x": 2}, "": [], "ok": true}', {"new": "object", "": "array", "ok": "boolean"}),
    ('{"half \\ud83d": 1}', {"half ?": "number"}),
    ("{}", {}),
])
def test_objects(line, types):
    found = field_types(line)
    assert set(EVENT_FIELDS) <= set(found)
    assert {name: kind for name, kind in found.items() if kind != "absent"} == types


@pytest.mark.parametrize("line", [None, "", "{broken", "[1]", "3", '{"price": NaN}', "{'a': 1}", '{"a": 1} x', '{"a": 01}',
                                  '{"a": ' + "[" * 200_000])
def test_lines_that_are_no_objects(line):
    assert field_types(line) == {}


def test_report(spark):
    rows = [("b", '{"price": 1}'), ("a", '{"price": 2}'), ("a", '{"price": "2", "extra": 1}'), ("c", "{broken"), (None, None)]
    found = {(r.field, r.json_type): tuple(r)[2:] for r in schema_drift(spark.createDataFrame(rows, "file_path string, line string")).collect()}
    assert found.pop(("price", "number")) == (2, "a", True)
    assert found.pop(("price", "string")) == (1, "a", False)
    assert found.pop(("extra", "number")) == (1, "a", False)
    assert found == {(name, "absent"): (3, "a", True) for name in EVENT_FIELDS if name != "price"}


def test_no_lines(spark):
    assert schema_drift(spark.createDataFrame([], "file_path string, line string")).collect() == []
