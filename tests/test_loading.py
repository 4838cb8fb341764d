"""The JSON loaders against a plain-Python statement of the rules, on the stored raw
tables and on small hand-made lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from helpers import rows_of
from json_rules import assess_doc, assess_line
from encore import schemas
from encore.plans import loading
from encore.sources import raw_json


def _lines(spark, rows):
    return spark.createDataFrame(
        [("f.json", i + 1, dt.datetime(2025, 11, 1, 1), line) for i, line in enumerate(rows)],
        schemas.EVENT_LINES_SCHEMA)


def _norm_row(r):
    return tuple(float(v) if hasattr(v, "as_tuple") else v for v in r)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_load_event_logs_matches_rules(spark, data_root, data):
    d = f"{data_root}/{data}"
    raw = spark.read.parquet(f"{d}/event_lines.parquet").select("log_file", "line_no", "line").collect()
    want_good, want_bad = Counter(), {}
    for r in raw:
        kind, row, reason, col = assess_line(r.line)
        if kind == "good":
            want_good[_norm_row(row)] += 1
        elif kind == "bad":
            want_bad[(r.log_file, r.line_no)] = (reason, col)
    got = loading.load_event_logs(spark, d)
    got_good = Counter(_norm_row(tuple(r)) for r in got.collect())
    assert got_good == want_good
    q = loading.quarantine_report(spark, d).collect()
    assert {(r.log_file, r.line_no): (r.reason, r.column_name) for r in q} == want_bad


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_load_song_files_matches_rules(spark, data_root, data):
    d = f"{data_root}/{data}"
    raw = spark.read.parquet(f"{d}/song_docs.parquet").collect()
    want = Counter()
    for r in raw:
        rows, _ = assess_doc(r.doc)
        for row in rows or []:
            want[_norm_row(row)] += 1
    got = Counter(_norm_row(tuple(r)) for r in loading.load_song_files_query(spark, d).collect())
    assert got == want


def test_odd_lines(spark):
    # Made-up log lines covering each rule.
    lines = [
        '{"userId":"7","ts":"1762267409463","sessionId":" 12 ","length":98.5,"page":"NextSong"}',
        '{"userId":"","ts":1,"length":-2.5,"level":"paid","Extra":1}',
        '   ',
        '',
        '{"userId":7} {"userId":8}',
        '{"userId":7},{"userId":8}',
        '[{"userId":7}]',
        '{"userId":7.5}',
        '{"status":"n/a"}',
        '{"userId":99999999999}',
        '{"gender":"FF"}',
        '{"gender":"FF","status":"x"}',
        '{"userid":5,"firstName":"Zo\\u00eb","lastName":"Zoë"}',
        '{"ts":',
    ]
    parsed = raw_json.parse_event_lines(_lines(spark, lines))
    out = {r.line_no: r for r in parsed.collect()}
    assert out[1].userId == 7 and out[1].ts == 1762267409463 and out[1].sessionId == 12
    assert float(out[1].length) == 99 and out[1].reason is None
    assert out[2].userId is None and float(out[2].length) == -3 and out[2].level == "paid"
    assert out[3].blank and out[4].blank and out[3].reason is None
    for n in (5, 6, 7, 14):
        assert out[n].reason == "malformed" and out[n].column_name is None
    assert (out[8].reason, out[8].column_name) == ("bad_value", "userId")
    assert (out[9].reason, out[9].column_name) == ("bad_value", "status")
    assert (out[10].reason, out[10].column_name) == ("bad_value", "userId")
    assert (out[11].reason, out[11].column_name) == ("too_long", "gender")
    assert (out[12].reason, out[12].column_name) == ("bad_value", "status")
    assert out[13].userId is None and out[13].firstName == "Zoë" == out[13].lastName
    for n, r in out.items():
        kind, row, reason, col = assess_line(lines[n - 1])
        assert (r.reason, r.column_name) == (reason, col), n


def test_path_list_swaps_names_and_rejects_wrong_length(spark, sf001):
    with pytest.raises(ValueError):
        raw_json.parse_event_lines(spark.createDataFrame([], schemas.EVENT_LINES_SCHEMA), paths=["$.a"] * 17)
    plain = loading.load_event_logs(spark, sf001)
    swapped = loading.load_events_by_path_list(spark, sf001)
    cols = schemas.STAGING_EVENTS.names
    swap = [c if c not in ("firstName", "lastName") else ("lastName" if c == "firstName" else "firstName") for c in cols]
    assert rows_of(swapped, cols) == rows_of(plain, swap)


def test_song_docs_layouts(spark):
    # Made-up song files: pretty-printed, two objects, truncated, a quoted number, too long.
    docs = [
        ("a.json", '{\n  "song_id": "S1",\n  "title": "A",\n  "duration": "218.5"\n}\n'),
        ("b.json", '{"song_id": "S2", "year": 1999}\n{"song_id": "S3", "year": "2001"}'),
        ("c.json", '{"song_id": "S4", "title": "x'),
        ("d.json", '{"song_id": "S5", "title": "' + "t" * 257 + '"}'),
        ("e.json", '{"song_id": "S6", "year": "n/a"}\n{"song_id": "S7"}'),
        ("f.json", '{"song_id": "S8", "title": "a}{b"}'),
        ("g.json", '{"song_id": "S9"},{"song_id": "S10"}'),
    ]
    df = spark.createDataFrame(docs, schemas.SONG_DOCS_SCHEMA)
    parsed = {r.song_file: r for r in raw_json.parse_song_docs(df).collect()}
    assert parsed["a.json"].reason is None and parsed["a.json"].rows[0].duration == 219
    assert [r.song_id for r in parsed["b.json"].rows] == ["S2", "S3"]
    assert parsed["c.json"].reason == "malformed"
    assert (parsed["d.json"].reason, parsed["d.json"].column_name) == ("too_long", "title")
    assert parsed["e.json"].reason == "bad_value" and parsed["e.json"].rows is None
    assert parsed["f.json"].rows[0].title == "a}{b"
    assert parsed["g.json"].reason == "malformed"
    good = raw_json.good_songs(raw_json.parse_song_docs(df))
    assert sorted(r.song_id for r in good.collect()) == ["S1", "S2", "S3", "S8"]


def test_log_files_numbered_across_splits(spark):
    import os
    import tempfile
    # Made-up log files, large enough to be cut into many splits.
    root = tempfile.mkdtemp(prefix="logsplit-")
    os.makedirs(f"{root}/a/b")
    expected = {}
    for name, n in (("a/one.json", 3000), ("a/b/two.json", 1500)):
        lines = [f'{{"userId":{i},"page":"NextSong","pad":"{"x" * (i % 50)}"}}' if i % 97 else "" for i in range(n)]
        with open(f"{root}/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
        expected[name] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        got = raw_json.read_log_files(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 4500
    for r in got:
        name = r.log_file.split(root.rstrip("/") + "/", 1)[1]
        assert expected[name][r.line_no - 1] == r.line


def test_quarantine_summary_adds_up_the_quarantine(spark, sf01):
    from collections import Counter
    q = loading.quarantine_report(spark, sf01).join(
        spark.read.parquet(f"{sf01}/event_lines.parquet").select("log_file", "line_no", "file_time"),
        ["log_file", "line_no"]).collect()
    want_lines = Counter((r.file_time.date(), r.reason) for r in q)
    want_files = Counter()
    for key in {(r.file_time.date(), r.reason, r.log_file) for r in q}:
        want_files[key[:2]] += 1
    got = {(r.delivery_day, r.reason): (r.lines, r.files) for r in loading.quarantine_summary(spark, sf01).collect()}
    assert got == {k: (n, want_files[k]) for k, n in want_lines.items()}
