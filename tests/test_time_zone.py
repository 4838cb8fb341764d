"""Results do not depend on the session time zone (times are UTC wall clocks)."""

from __future__ import annotations

import pytest

from helpers import rows_of
from encore.plans import analysis, loading, reports, star_tables

QUERIES = [star_tables.epoch_to_timestamp, star_tables.build_time, reports.daily_active_users,
           reports.plays_by_hour, reports.weekly_song_rank, reports.user_activity_span,
           loading.late_event_report, loading.log_file_summary, loading.incremental_log_load,
           analysis.sessionize_by_gap]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_in_any_session_zone(spark, sf001, query):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(query(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        pacific = rows_of(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == pacific
