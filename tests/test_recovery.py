"""Rescue of events from damaged log lines, against a plain-Python reading of the same lines.

All damaged lines are made up for these tests.
"""

from __future__ import annotations

import datetime
import json

import pytest

from encore import schemas
from encore.plans import recovery
from encore.plans.loading import EVENT_QUARANTINE, load_event_log
from encore.session import scratch_path
from encore.sources import raw_json, staged
from encore.sources.warehouse import Warehouse
from json_rules import convert

SPEC = schemas.STAGING_EVENTS
STAGING = SPEC.name


def log(spark, lines):
    rows = [("f", i, datetime.datetime(2025, 11, 1, 3), line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "log_file string, line_no int, file_time timestamp_ntz, line string")


def rescued_by_hand(line):
    """The events of a line, read object by object with Python's decoder."""
    events, rest = [], line.lstrip()
    while rest.startswith("{"):
        try:
            event, end = json.JSONDecoder().raw_decode(rest)
        except ValueError:
            break
        row = []
        for name, dtype in SPEC.columns:
            value = convert(event.get(name), dtype.simpleString())[0]
            if isinstance(value, str):
                value = value.encode()[:SPEC.text_limit(name)].decode(errors="ignore")
            row.append(value)
        events.append(tuple(row))
        rest = rest[end:].lstrip()
    return events


LINES = [
    '{"userId":1} {"userId":2}\t{"userId":3}', '{"userId":1}{"userId":2', ' {"userId":1}] {"userId":2}', 'x {"userId":1}',
    '{"userId":1}} {"userId":2}', '{"userId":1},0]', '{"userId":1},{"userId":2}', '[{"userId":1}]', '{"userId":', '{"userId": } {"userId":1}',
    '{"song":"a} {b","userId":1} {"song":"\\"} {","userId":2} "} {"userId":3}', '{"song":{"a":{}},"userId":1} 7 {"userId":2}',
    '{"userId":"x","ts":5,"length":"3.5"}', '{"ts":1.5,"registration":"1e999","status":99999999999}', '{"level":"trial","gender":"é","method":"PÜT"}',
    '{"song":"' + "é" * 200 + '"}', '{"song":"x' + "\U0001f3b5" * 80 + '"}', '{"song":"' + "音" * 90 + '"} {}', '{"userId":1} {"userId":2}', '{} {}',
    " ".join('{"userId":%d}' % i for i in range(5000)) + " end", '{"song":"' + "\\n" * 50000 + '"}',
]


def test_rescued_events_equal_a_reading_by_hand(spark):
    got = raw_json.rescue_events(log(spark, [*LINES, "", " ", None])).collect()
    found = sorted(((r.line_no, r.object_no), tuple(r)[3:]) for r in got)
    want = [((i, k), event) for i, line in enumerate(LINES, 1) for k, event in enumerate(rescued_by_hand(line), 1)]
    assert [k for k, _ in found] == [k for k, _ in want]
    assert found == want


def test_text_that_closes_the_array_early_is_malformed(spark):
    parsed = raw_json.parse_event_lines(log(spark, ['{"userId":1},0]', '{"userId":1},0] {"userId":2}', '{"userId":1}'])).collect()
    assert {r.line_no: r.reason for r in parsed} == {1: "malformed", 2: "malformed", 3: None}


def state(wh):
    return (sorted(map(str, wh.read(STAGING).collect())),
            sorted((r.line_no, r.reason) for r in wh.read(EVENT_QUARANTINE, recovery.QUARANTINE_SCHEMA).collect()))


def test_recovery_adds_events_once_also_after_a_stop(spark, monkeypatch):
    lines = log(spark, ['{"userId":7}', '{"userId":8} {"userId":9} x', "nothing", '{"userId":"?","ts":4}', " "])
    wh = Warehouse(spark, scratch_path(spark, "recovery"))
    load_event_log(wh, lines)
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "replace", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            recovery.recover_lines(wh, lines)
    assert recovery.recover_lines(wh, lines).count() == 3
    first = state(wh)
    assert sorted((r.userId or 0) for r in wh.read(STAGING).collect()) == [0, 7, 8, 9]
    assert first[1] == [(3, "malformed")]
    assert recovery.recover_lines(wh, lines).count() == 3 and state(wh) == first


def test_recovery_without_quarantine_or_lines(spark):
    wh = Warehouse(spark, scratch_path(spark, "recovery"))
    assert recovery.recover_lines(wh, log(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_log(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    lines = staged.event_lines(spark, data)
    bad = {(r.log_file, r.line_no): r.line for r in raw_json.parse_event_lines(lines, keep=["line"]).where("reason IS NOT NULL").collect()}
    got = sorted((r.log_file, r.line_no, r.object_no, tuple(r)[3:]) for r in recovery.recover_quarantined_lines(spark, data).collect())
    assert got == sorted((*key, k, event) for key, line in bad.items() for k, event in enumerate(rescued_by_hand(line), 1))
