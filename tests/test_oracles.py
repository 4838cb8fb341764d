"""Each named query agrees row for row with its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from encore.plans import analysis, jobs, reports, star_tables

CASES = [
    (star_tables.filter_play_events, star_tables.FILTER_PLAY_EVENTS_SQL),
    (star_tables.join_events_songs, star_tables.JOIN_EVENTS_SONGS_SQL),
    (star_tables.epoch_to_timestamp, star_tables.EPOCH_TO_TIMESTAMP_SQL),
    (star_tables.assign_play_ids, star_tables.ASSIGN_PLAY_IDS_SQL),
    (star_tables.build_songplays, star_tables.ASSIGN_PLAY_IDS_SQL),
    (star_tables.build_users, star_tables.BUILD_USERS_SQL),
    (star_tables.build_songs, star_tables.BUILD_SONGS_SQL),
    (star_tables.build_artists, star_tables.BUILD_ARTISTS_SQL),
    (star_tables.build_time, star_tables.BUILD_TIME_SQL),
    (reports.songs_one_row, reports.SONGS_ONE_ROW_SQL),
    (reports.artists_one_row, reports.ARTISTS_ONE_ROW_SQL),
    (reports.users_latest_level, reports.USERS_LATEST_LEVEL_SQL),
    (reports.top_songs, reports.TOP_SONGS_SQL),
    (reports.top_artists, reports.TOP_ARTISTS_SQL),
    (reports.plays_by_hour, reports.PLAYS_BY_HOUR_SQL),
    (reports.peak_concurrent_plays, reports.PEAK_CONCURRENT_PLAYS_SQL),
    (analysis.fact_reconciliation, analysis.FACT_RECONCILIATION_SQL),
    (reports.plays_by_weekday, reports.PLAYS_BY_WEEKDAY_SQL),
    (reports.plays_by_level, reports.PLAYS_BY_LEVEL_SQL),
    (reports.plays_by_region, reports.PLAYS_BY_REGION_SQL),
    (reports.daily_active_users, reports.DAILY_ACTIVE_USERS_SQL),
    (reports.monthly_active_users, reports.MONTHLY_ACTIVE_USERS_SQL),
    (reports.listening_seconds_per_user, reports.LISTENING_SECONDS_PER_USER_SQL),
    (reports.platform_share, reports.PLATFORM_SHARE_SQL),
    (reports.page_counts_by_day, reports.PAGE_COUNTS_BY_DAY_SQL),
    (reports.error_rate_by_day, reports.ERROR_RATE_BY_DAY_SQL),
    (reports.weekly_song_rank, reports.WEEKLY_SONG_RANK_SQL),
    (reports.weekly_retention_cohorts, reports.WEEKLY_RETENTION_COHORTS_SQL),
    (reports.upgrade_funnel, reports.UPGRADE_FUNNEL_SQL),
    (reports.user_activity_span, reports.USER_ACTIVITY_SPAN_SQL),
    (reports.churned_users, reports.CHURNED_USERS_SQL),
    (reports.catalogue_by_artist, reports.CATALOGUE_BY_ARTIST_SQL),
    (reports.plays_enriched, reports.PLAYS_ENRICHED_SQL),
    (analysis.null_report, analysis.NULL_REPORT_SQL),
    (analysis.join_key_skew, analysis.JOIN_KEY_SKEW_SQL),
    (analysis.string_length_violations, analysis.STRING_LENGTH_VIOLATIONS_SQL),
    (analysis.orphan_key_report, analysis.ORPHAN_KEY_REPORT_SQL),
    (analysis.unmatched_plays, analysis.UNMATCHED_PLAYS_SQL),
    (analysis.catalogue_title_conflicts, analysis.CATALOGUE_TITLE_CONFLICTS_SQL),
    (analysis.repeated_event_report, analysis.REPEATED_EVENT_REPORT_SQL),
    (analysis.level_change_events, analysis.LEVEL_CHANGE_EVENTS_SQL),
    (analysis.user_level_history, analysis.USER_LEVEL_HISTORY_SQL),
    (analysis.session_summary, analysis.SESSION_SUMMARY_SQL),
    (analysis.sessionize_by_gap, analysis.SESSIONIZE_BY_GAP_SQL),
    (analysis.song_transitions, analysis.SONG_TRANSITIONS_SQL),
    (analysis.normalized_title_match, analysis.NORMALIZED_TITLE_MATCH_SQL),
    (jobs.bucketed_staging_build, star_tables.ASSIGN_PLAY_IDS_SQL),
    (jobs.append_new_songplays, jobs.APPEND_NEW_SONGPLAYS_SQL),
    (jobs.replace_day_of_plays, jobs.REPLACE_DAY_OF_PLAYS_SQL),
    (jobs.export_plays_by_month, jobs.EXPORT_PLAYS_BY_MONTH_SQL),
    (jobs.dedupe_staged_events, jobs.DEDUPE_STAGED_EVENTS_SQL),
    (jobs.upsert_users, jobs.UPSERT_USERS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, data, query, sql):
    data_dir = f"{data_root}/{data}"
    con = duck(data_dir)
    if query is star_tables.build_songs and con.sql(
            "SELECT count(*) FROM staged_songs WHERE song_id IS NOT NULL AND artist_id IS NULL").fetchall()[0][0]:
        # A song row without an artist id must fail the whole write.
        with pytest.raises(Exception, match="NOT NULL"):
            query(spark, data_dir).collect()
        return
    assert_same(query(spark, data_dir), con, sql)
