"""Every raw log line is accounted for, compared with plain Python over the same lines."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from encore import schemas
from encore.plans import loading
from helpers import duck
from json_rules import assess_doc, assess_line


def _line_by_line(folder):
    con, songs = duck(folder), defaultdict(set)
    for (doc,) in con.sql("SELECT doc FROM song_docs").fetchall():
        for row in assess_doc(doc)[0] or []:
            s = dict(zip(schemas.STAGING_SONGS.names, row, strict=True))
            if None not in (s["title"], s["artist_name"], s["song_id"], s["artist_id"]):
                songs[s["title"], s["artist_name"]].add((s["song_id"], s["artist_id"]))
    lines, rows, fact = Counter(), Counter(), set()
    for day, text in con.sql("SELECT CAST(file_time AS DATE), line FROM event_lines ORDER BY file_time, log_file, line_no").fetchall():
        kind, row, _, _ = assess_line(text)
        e = dict(zip(schemas.STAGING_EVENTS.names, row, strict=True)) if row else {}
        new = {(e["ts"], e["userId"], e["level"], *ids, e["sessionId"], e["location"], e["userAgent"]) for ids in songs.get((e["song"], e["artist"]), ())} if e else set()
        outcome = ("blank" if kind == "blank" else "quarantined" if kind == "bad" else "not_play" if e["page"] != "NextSong" else "no_time" if e["ts"] is None
                   else "no_user" if e["userId"] is None else "no_song" if not new else "repeated" if new <= fact else "in_fact")
        lines[day, outcome] += 1
        if outcome == "in_fact":
            rows[day, outcome] += len(new - fact)
            fact |= new
    return sorted((*k, n, rows[k]) for k, n in lines.items())


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_balance_equals_a_walk_over_all_lines(spark, data_root, data):
    found = loading.log_to_fact_balance(spark, f"{data_root}/{data}").collect()
    assert sorted(map(tuple, found)) == _line_by_line(f"{data_root}/{data}")
