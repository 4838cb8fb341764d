"""The clustered play fact holds every play once, and readers open few of its files."""

from __future__ import annotations

from encore.plans import clustered, star_tables
from encore.session import scratch_path
from helpers import rows_of

DAY = 86_400_000


def test_users_and_days_need_few_files(spark, sf01):
    built, path = scratch_path(spark, "built"), scratch_path(spark, "clustered")
    star_tables.build_songplays(spark, sf01).write.parquet(built)
    plays = spark.read.parquet(built)
    files = clustered.store_plays(plays, path).collect()
    assert rows_of(clustered.read_plays(spark, path)) == rows_of(plays)
    assert len(files) >= 64 and sum(f.plays for f in files) == plays.count()
    assert [f.file_no for f in sorted(files)] == list(range(1, len(files) + 1))

    users = [r.user_id for r in plays.select("user_id").distinct().collect()]
    days = [r.day for r in plays.selectExpr(f"start_time div {DAY} as day").distinct().collect()]
    for_user = sum(f.first_user_id <= u <= f.last_user_id for f in files for u in users) / len(users)
    for_day = sum(f.first_start_time // DAY <= d <= f.last_start_time // DAY for f in files for d in days) / len(days)
    assert for_user < len(files) / 4 and for_day < len(files) / 4

    one = clustered.read_plays(spark, path, user_id=users[0], first_time=days[0] * DAY, last_time=days[0] * DAY + 40 * DAY)
    assert len(one.inputFiles()) < len(files) / 4
    assert rows_of(one) == rows_of(plays.where(f"user_id = {users[0]} and start_time between {days[0] * DAY} and {days[0] * DAY + 40 * DAY}"))
    assert clustered.read_plays(spark, path, user_id=-5).count() == 0


def test_a_busy_user_fills_many_files_and_an_empty_fact_none(spark):
    plays = spark.range(20_000).selectExpr("id as songplay_id", "id * 1000 as start_time", "cast(if(id % 3 = 0, 7, id % 500) as int) as user_id")
    files = clustered.store_plays(plays, scratch_path(spark, "busy")).collect()
    assert sum(f.plays for f in files) == 20_000 and max(f.plays for f in files) < 1_000
    empty = scratch_path(spark, "empty")
    assert clustered.store_plays(plays.where("false"), empty).count() == 0
    assert clustered.read_plays(spark, empty, user_id=7).count() == 0
