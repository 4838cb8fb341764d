"""Usage reports over the play fact and the staged events.

All are grouped aggregates (partial aggregation before the shuffle) or a ranked top-k.
Top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k
followed by a merge of k rows per partition; per-group top-k uses a row_number filter,
which Spark turns into a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.text import platform_of, region_code
from .scalars import with_scalars
from .star import PLAY_PAGE

CANCEL_PAGE = "Cancellation Confirmation"


def _known(events: DataFrame) -> DataFrame:
    return events.where(F.col("ts").isNotNull() & F.col("userId").isNotNull())


def top_songs(plays: DataFrame, songs_one: DataFrame, k: int = 10) -> DataFrame:
    per_song = plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"),
                                            F.countDistinct("user_id").alias("listeners"))
    top = per_song.orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("song_id"))))
    titles = songs_one.select("song_id", "title")
    return (ranked.join(titles, "song_id", "left")
            .select(F.col("rank").cast("int"), "song_id", "title", "plays", "listeners"))


def top_artists(plays: DataFrame, artists_one: DataFrame, k: int = 10) -> DataFrame:
    per = plays.groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays"),
                                         F.countDistinct("song_id").alias("songs"),
                                         F.countDistinct("user_id").alias("listeners"))
    top = per.orderBy(F.col("plays").desc(), F.col("artist_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("artist_id"))))
    names = artists_one.select("artist_id", "name")
    return (ranked.join(names, "artist_id", "left")
            .select(F.col("rank").cast("int"), "artist_id", "name", "plays", "songs", "listeners"))


def plays_by(plays: DataFrame, key_col, name: str) -> DataFrame:
    return (plays.groupBy(key_col.alias(name))
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")))


def plays_by_hour(plays: DataFrame) -> DataFrame:
    return plays_by(plays, cal.hour_of("start_time"), "hour")


def plays_by_weekday(plays: DataFrame) -> DataFrame:
    return plays_by(plays, cal.weekday_sunday0(cal.utc_date("start_time")), "weekday")


def plays_by_region(plays: DataFrame) -> DataFrame:
    return plays_by(plays, region_code("location"), "region")


def plays_by_level(plays: DataFrame) -> DataFrame:
    return (plays.groupBy("level")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
            .withColumn("plays_per_listener", F.col("plays") / F.col("listeners")))


def daily_active_users(events: DataFrame) -> DataFrame:
    return (_known(events).groupBy(cal.utc_date("ts").alias("day"))
            .agg(F.countDistinct("userId").alias("active_users"), F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("page") == PLAY_PAGE).alias("plays")))


def monthly_active_users(events: DataFrame) -> DataFrame:
    paid = F.lower(F.trim(F.col("level"))) == "paid"
    return (_known(events).groupBy(cal.month_start(cal.utc_date("ts")).alias("month_start"))
            .agg(F.countDistinct("userId").alias("active_users"),
                 F.countDistinct(F.when(paid, F.col("userId"))).alias("paid_users")))


def listening_seconds_per_user(events: DataFrame) -> DataFrame:
    rows = events.where((F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull()).distinct()
    return (rows.groupBy(F.col("userId").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.coalesce(F.sum("length"), F.lit(0)).cast("decimal(28,0)").alias("seconds")))


def platform_share(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("userId").isNotNull())
    per = (rows.groupBy(platform_of("userAgent").alias("platform"))
           .agg(F.countDistinct("userId").alias("users"), F.count(F.lit(1)).alias("events")))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return (with_scalars(per, total)
            .select("platform", "users", "events", (F.col("events") / F.col("_total")).alias("share")))


def page_counts_by_day(events: DataFrame) -> DataFrame:
    return (events.where(F.col("ts").isNotNull())
            .groupBy(cal.utc_date("ts").alias("day"), "page")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("userId").alias("users")))


def error_rate_by_day(events: DataFrame) -> DataFrame:
    return (events.where(F.col("ts").isNotNull() & F.col("status").isNotNull())
            .groupBy(cal.utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("requests")))


def weekly_song_rank(plays: DataFrame, k: int = 5) -> DataFrame:
    per = (plays.groupBy(cal.iso_week_monday(cal.utc_date("start_time")).alias("week_start"), "song_id")
           .agg(F.count(F.lit(1)).alias("plays")))
    w = Window.partitionBy("week_start").orderBy(F.col("plays").desc(), F.col("song_id"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("week_start", F.col("rank").cast("int"), "song_id", "plays"))


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    plays = _known(events).where(F.col("page") == PLAY_PAGE)
    week = cal.iso_week_monday(cal.utc_date("ts"))
    active = plays.select(F.col("userId"), week.alias("week")).distinct()
    first = plays.groupBy("userId").agg(F.min("ts").alias("_first"))
    cohort = first.select("userId", cal.iso_week_monday(cal.utc_date("_first")).alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(cohort, "userId")
               .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "userId")
               .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return offsets.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users", "cohort_size")


def upgrade_funnel(events: DataFrame) -> DataFrame:
    rows = _known(events)
    per_user = rows.groupBy("userId").agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("_up"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("_sub"))
    counts = per_user.agg(
        F.count(F.lit(1)).alias("a"),
        F.count_if(F.col("_up").isNotNull()).alias("v"),
        F.count_if(F.col("_up").isNotNull() & (F.col("_sub") >= F.col("_up"))).alias("s"))
    def step(n, name, users):
        return F.struct(F.lit(n).alias("step"), F.lit(name).alias("step_name"),
                        F.col(users).alias("users"), F.col("a").alias("_base"))

    steps = counts.select(F.explode(F.array(
        step(1, "active", "a"), step(2, "viewed_upgrade", "v"), step(3, "submitted_upgrade", "s"))).alias("r")
    ).select("r.*")
    return steps.select("step", "step_name", "users", (F.col("users") / F.col("_base")).alias("share"))


def user_activity_span(events: DataFrame) -> DataFrame:
    per = _known(events).groupBy(F.col("userId").alias("user_id")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct(cal.utc_date("ts")).alias("active_days"),
        F.min(F.when(F.col("page") == PLAY_PAGE, F.col("ts"))).alias("first_play_ts"),
        F.min("registration").alias("registration"))
    days = F.floor((F.col("first_play_ts") - F.col("registration")) / F.lit(86_400_000)).cast("bigint")
    return per.withColumn("days_to_first_play", days)


def churned_users(events: DataFrame) -> DataFrame:
    rows = _known(events)
    cancels = (rows.where(F.col("page") == CANCEL_PAGE)
               .groupBy("userId").agg(F.min("ts").alias("cancel_ts")))
    firsts = rows.groupBy("userId").agg(F.min("ts").alias("first_ts"))
    joined = rows.join(cancels, "userId")
    plays = (joined.where((F.col("page") == PLAY_PAGE) & (F.col("ts") < F.col("cancel_ts")))
             .drop("cancel_ts").distinct().groupBy("userId").agg(F.count(F.lit(1)).alias("plays_before")))
    days = (joined.where(F.col("ts") <= F.col("cancel_ts"))
            .groupBy("userId").agg(F.countDistinct(cal.utc_date("ts")).alias("active_days")))
    return (cancels.join(firsts, "userId").join(plays, "userId", "left").join(days, "userId", "left")
            .select(F.col("userId").alias("user_id"), "cancel_ts", "first_ts",
                    F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
                    F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days")))


def catalogue_by_artist(songs_one: DataFrame) -> DataFrame:
    known_year = F.when((F.col("year").isNotNull()) & (F.col("year") != 0), F.col("year"))
    return (songs_one.where(F.col("artist_id").isNotNull())
            .groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("songs"), F.min(known_year).alias("first_year"),
                 F.max(known_year).alias("last_year"),
                 F.coalesce(F.sum("duration"), F.lit(0)).cast("decimal(28,0)").alias("total_duration")))


def plays_enriched(plays: DataFrame, users_one: DataFrame, songs_one: DataFrame,
                   artists_one: DataFrame) -> DataFrame:
    """Each play with user, song, artist and time attributes from one-row-per-key
    dimensions, so the row count equals the fact's. Left joins keep plays whose key is
    missing from a dimension."""
    u = users_one.select("user_id", "first_name", "last_name", "gender")
    s = songs_one.select("song_id", "title", "duration")
    a = artists_one.select("artist_id", F.col("name").alias("artist_name"))
    return (plays.join(u, "user_id", "left").join(s, "song_id", "left").join(a, "artist_id", "left")
            .select("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
                    "user_agent", "first_name", "last_name", "gender", "title", "duration", "artist_name",
                    cal.hour_of("start_time").alias("hour"),
                    cal.weekday_sunday0(cal.utc_date("start_time")).alias("weekday")))


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Per UTC day the greatest number of songs playing at once, and its first millisecond.

    A play lasts ``length`` seconds from ``ts``, its end not included; none goes on after the
    year 9999, whatever length was logged. Changes are summed up per
    millisecond and hour; only one total per hour passes through one task."""
    day_ms, hour_ms = 86_400_000, 3_600_000
    last = F.lit(253_402_300_800_000)  # midnight after 9999-12-31
    plays = (events.where((F.col("page") == "NextSong") & (F.col("ts") < last) & (F.col("length") > 0))
             .select("userId", "sessionId", "ts", "artist", "song", "length").distinct()
             .select("ts", F.least(F.col("ts") + 1000 * F.col("length"), last).cast("bigint").alias("end")))
    day_of = lambda t: F.floor(F.col(t) / day_ms)
    # Each midnight within a play counts as a change by 0, so that days begin with what goes on.
    midnights = (plays.where(day_of("end") > day_of("ts"))
                 .select(F.explode(F.sequence(day_of("ts") + 1, day_of("end"))).alias("day"))
                 .select((F.col("day") * day_ms).alias("t"), F.lit(0).alias("change")))
    changes = (plays.select(F.explode(F.array(F.struct(F.col("ts").alias("t"), F.lit(1).alias("change")),
                                              F.struct(F.col("end").alias("t"), F.lit(-1).alias("change"))))).select("col.*")
               .unionByName(midnights).groupBy("t").agg(F.sum("change").alias("change"))
               .withColumn("hour", F.floor(F.col("t") / hour_ms)))
    before = changes.groupBy("hour").agg(F.sum("change").alias("total")).select(
        "hour", F.coalesce(F.sum("total").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    playing = changes.withColumn("running", running).join(before, "hour").select("t", (F.col("before") + F.col("running")).alias("n"))
    return (playing.where("n > 0").groupBy(F.date_from_unix_date(day_of("t").cast("int")).alias("day"))
            .agg(F.max(F.struct("n", (-F.col("t")).alias("back"))).alias("peak"))
            .select("day", F.col("peak.n").alias("peak_plays"), (-F.col("peak.back")).alias("peak_ts")))
