"""The field profile of the raw log against plain Python."""

from __future__ import annotations

import datetime
import json

import pytest

from encore import schemas
from encore.operators.fields import field_profile
from encore.plans import loading

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def plain_profile(lines):
    found = {}
    for r in lines:
        try:
            values = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(values, dict):
            keys = [(k, KINDS[type(v)]) for k, v in values.items()] + [(c, "absent") for c in schemas.STAGING_EVENTS.names if c not in values]
            for key in keys:
                n, first, last = found.get(key, (0, r.file_time, r.file_time))
                found[key] = n + 1, min(first, r.file_time), max(last, r.file_time)
    return {(*key, key[0] in schemas.STAGING_EVENTS.names, *value) for key, value in found.items()}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_profile_of_the_log_equals_plain_python(spark, data_root, data):
    lines = spark.read.parquet(f"{data_root}/{data}/event_lines.parquet").collect()
    assert {tuple(r) for r in loading.raw_field_profile(spark, f"{data_root}/{data}").collect()} == plain_profile(lines)


def test_every_type_and_escaped_keys(spark):
    # Made-up lines: one of each type, an escaped key, a repeated key, and lines that aren't one object.
    texts = ['{"a":"1","b":1.5,"c":true,"d":{"a":1},"e":[1],"f":null,"A":1e400,"\\u0061b":12345678901234567890}', '{"a":1,"a":"x"}', "{}", "", " ", "[1]", '{"a":1} {"a":2}', '{"a":']
    times = [datetime.datetime(2026, 1, i + 1) for i in range(len(texts))]
    df = spark.createDataFrame([("f", i, t, x) for i, (t, x) in enumerate(zip(times, texts))], schemas.EVENT_LINES_SCHEMA)
    found = {(r.field, r.value_type): (r.in_schema, r.lines, r.first_file_time, r.last_file_time) for r in field_profile(df, ["a", "g"]).collect()}
    one = (False, 1, times[0], times[0])
    assert found == {("a", "string"): (True, 2, times[0], times[1]), ("b", "number"): one, ("c", "boolean"): one, ("d", "object"): one, ("e", "array"): one,
                     ("f", "null"): one, ("A", "number"): one, ("ab", "number"): one, ("a", "absent"): (True, 1, times[2], times[2]), ("g", "absent"): (True, 3, times[0], times[2])}
