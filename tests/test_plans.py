"""Physical-plan properties the jobs are written for, and invariants of the builders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from encore.operators import star
from encore.plans import builders, jobs
from encore.sources import staged


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_only_with_pushed_filters(spark, sf01):
    rows = star.songplay_rows(staged.staged_events(spark, sf01), staged.staged_songs(spark, sf01),
                              range_partitioned=True)
    plan = _plan(rows)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "EqualTo(page,NextSong)" in plan
    # The only single-partition step is the offset table: one row per fact partition.
    lines = _plan(builders.numbered_songplays(rows, 0)).splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert "keys=[_pid" in lines[i + 1]


def test_range_partitioned_fact_is_shuffled_once(spark, sf01):
    rows = star.songplay_rows(staged.staged_events(spark, sf01), staged.staged_songs(spark, sf01),
                              range_partitioned=True)
    plan = rows.orderBy(*rows.columns)._jdf.queryExecution().sparkPlan().toString()
    # The catalogue side has its own exchanges; the event side is shuffled once, by range.
    assert plan.count("rangepartitioning") == 1


def test_bucketed_join_reads_staging_without_exchange(spark, sf01):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        df = jobs.bucketed_play_rows(spark, sf01)
        plan = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    join_at = plan.index("SortMergeJoin")
    below = plan[join_at:]
    # Neither staging scan below the join is preceded by a hash exchange on the join keys.
    assert "hashpartitioning(song" not in below and "hashpartitioning(artist" not in below
    assert "hashpartitioning(title" not in below and "hashpartitioning(artist_name" not in below


@pytest.mark.parametrize("builder", [star.users_rows, star.time_rows])
def test_event_builders_ignore_duplicates_and_order(spark, sf001, builder):
    ev = staged.staged_events(spark, sf001)
    base = rows_of(builder(ev))
    doubled = ev.unionByName(ev).repartition(5).orderBy(F.rand(7))
    assert rows_of(builder(doubled)) == base


@pytest.mark.parametrize("builder", [star.songs_rows, star.artists_rows])
def test_song_builders_ignore_duplicates_and_order(spark, sf001, builder):
    so = staged.staged_songs(spark, sf001)
    base = rows_of(builder(so))
    doubled = so.unionByName(so).repartition(3).orderBy(F.rand(3))
    assert rows_of(builder(doubled)) == base


def test_play_keys_do_not_depend_on_partitioning(spark, sf001):
    ev, so = staged.staged_events(spark, sf001), staged.staged_songs(spark, sf001)
    a = rows_of(builders.numbered_songplays(star.songplay_rows(ev, so, True), 0))
    b = rows_of(builders.numbered_songplays(star.songplay_rows(ev.repartition(7).unionByName(ev), so.repartition(2), True), 0))
    assert a == b
