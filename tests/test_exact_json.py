"""JSON loading by hand-made lines and files, each with the outcome written out.

All lines and files are made up for these tests.
"""

from __future__ import annotations

import datetime

from encore.sources import raw_json

FILE_TIME = datetime.datetime(2025, 11, 1, 3)


def parse(spark, *lines):
    rows = [("f", i, FILE_TIME, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "log_file string, line_no int, file_time timestamp_ntz, line string")
    return sorted(raw_json.parse_event_lines(df).collect(), key=lambda r: r.line_no)


def test_text_after_the_object_is_malformed(spark):
    out = parse(spark, '{"userId":7}] junk', '{"userId":7},{"userId":8}', '{"userId":7} 0', '{"userId":7}', '{"userId":7} ')
    assert [r.reason for r in out] == ["malformed", "malformed", "malformed", None, None]


def test_numbers_follow_json_spelling(spark):
    out = parse(spark, '{"registration":"12d"}', '{"registration":"NaN"}', '{"ts":1.7e12}', '{"ts":1.5}', '{"registration":1.5e3}')
    assert [(r.reason, r.column_name) for r in out] == [
        ("bad_value", "registration"), ("bad_value", "registration"), (None, None), ("bad_value", "ts"), (None, None)]
    assert out[2].ts == 1_700_000_000_000 and out[4].registration == 1500.0


def test_numbers_beyond_the_range_of_a_double_are_bad(spark):
    out = parse(spark, '{"registration":"1e999"}', '{"registration":-1e999}', '{"registration":"1e308"}')
    assert [(r.reason, r.column_name) for r in out] == [("bad_value", "registration")] * 2 + [(None, None)]


def test_the_last_value_of_a_repeated_key_counts(spark):
    out = parse(spark, '{"userId":7,"userId":8}', '{"userId":"x","userId":9}', '{"userId":9,"userId":"x"}', '{"user\\u0049d":1,"userId":2,"song":{"a":1,"a":2}}')
    assert [(r.reason, r.userId) for r in out] == [(None, 8), (None, 9), ("bad_value", None), (None, 2)]
    files = spark.createDataFrame([("f", '{"song_id":"S1","song_id":"S2"} {"song_id":"S3"}')], "song_file string, doc string")
    assert [r.song_id for r in raw_json.parse_song_docs(files).first().rows] == ["S2", "S3"]


def test_lines_of_unicode_white_space_are_blank(spark):
    out = parse(spark, " ", " \t", "", " x")
    assert [(r.blank, r.reason) for r in out] == [(True, None), (True, None), (True, None), (False, "malformed")]


def test_song_files_hold_objects_separated_by_white_space_only(spark):
    one, two = '{"song_id":"S1","title":"a} {b"}', '{"song_id":"S2","title":"c\\"} {"}'
    files = {"two": f"{one}\n{two}", "close": one + two, "comma": f"{one},{two}", "mixed": f"{one},{two}\n{one}",
             "junk": f"{one}] junk", "one": one, "text": f"{one} x"}
    df = spark.createDataFrame(list(files.items()), "song_file string, doc string")
    got = {r.song_file: [s.title for s in r.rows] if r.reason is None else r.reason for r in raw_json.parse_song_docs(df).collect()}
    assert got == {"two": ["a} {b", 'c"} {'], "close": ["a} {b", 'c"} {'], "comma": "malformed", "mixed": "malformed",
                   "junk": "malformed", "one": ["a} {b"], "text": "malformed"}
