"""Erasing users from stored tables, on small invented rows and on the odd tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from encore.plans import erasure, jobs
from encore.sources import staged
from encore.sources.warehouse import Warehouse
from json_rules import assess_line

USER = 17  # place of userId among the staging columns


def stored(wh, table):
    return Counter(map(tuple, wh.read(table, staged.INPUT_SCHEMAS[table]).collect()))


def user_of(table, row):
    if table == "event_lines":
        kind, values, *_ = assess_line(row[3])
        return values[USER] if kind == "good" else None
    return row[{"staged_events": USER, "prior_songplays": 2, "prior_users": 0}[table]]


@pytest.fixture()
def wh(spark, data_root):
    found = Warehouse(spark, tempfile.mkdtemp(prefix="encore-erase-"))
    for table in erasure.USER_COLUMNS:
        rows = staged.read_input(spark, f"{data_root}/odd", table)
        found.append(table, rows.limit(3000))
    lines = [("x", i, dt.datetime(2026, 1, 1), text) for i, text in enumerate(['{"userId":"-77"}', '{"userId":-77,"song":"é"}', '{"userId":-78}', '{"userId":-77', ""])]
    found.append("event_lines", spark.createDataFrame(lines, staged.INPUT_SCHEMAS["event_lines"]))
    return found


@pytest.mark.parametrize("stop", [None, "event_lines", "prior_songplays"])
def test_all_rows_of_the_users_go_and_all_others_stay(spark, wh, stop):
    before = {t: stored(wh, t) for t in erasure.USER_COLUMNS}
    users = sorted({r[0] for r in before["prior_users"]})[::7] + [-77]
    ids = spark.createDataFrame([(u,) for u in [*users, users[0], None]], "user_id int")
    if stop:
        with pytest.raises(jobs.JobStopped):
            erasure.erase_users(wh, ids, stop_after=stop)
        assert erasure.erase_users(wh, ids).count() == 0  # the stopped request was finished first
        found = erasure.receipt(wh, wh.finished_tags(erasure.REQUESTS)[0])
    else:
        found = erasure.erase_users(wh, ids)
    want = Counter()
    for table, rows in before.items():
        for row, n in rows.items():
            if user_of(table, row) in users:
                want[user_of(table, row), table] += n
        assert stored(wh, table) == Counter({r: n for r, n in rows.items() if user_of(table, r) not in users})
    assert {(r.user_id, r.table_name): r.rows_removed for r in found.collect()} == want
    assert want[-77, "event_lines"] == 2
    # No file below the warehouse still holds a row of theirs.
    for table in ("staged_events", "prior_songplays", "prior_users"):
        for file in Path(wh.root, table).rglob("*.parquet"):
            assert not set(users) & set(pq.read_table(file)[erasure.USER_COLUMNS[table]].to_pylist())
