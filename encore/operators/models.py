"""Models over listening activity: churn and upgrade propensity (logistic regression),
listener segments (k-means), latent user and song factors (implicit ALS), song
recommendations, and a daily plays forecast.

Features are per-user aggregates computed with grouped aggregations; training runs on
Spark ML. Users with ``user_id % 5 == 0`` are held out of training everywhere so the
scores can be evaluated on users the model never saw.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..session import stored
from .keys import sequential_ids
from .scalars import with_scalars
from .star import PLAY_PAGE
from .timeline import level_change_events, level_rows

HOLDOUT_MOD = 5
DAY_MS = 86_400_000


def held_out(user_col: str = "user_id"):
    return F.pmod(F.col(user_col), F.lit(HOLDOUT_MOD)) == 0


# -- per-user activity features ----------------------------------------------------------

def activity_features(rows: DataFrame, exclude_pages=(), end_ts: int | None = None) -> DataFrame:
    """Per-user activity features from (already cut-off) staged event rows.

    Page counts become shares of the user's events; the page list comes from the data
    (a small bounded set), minus ``exclude_pages``. ``end_ts`` (epoch ms) is the time the
    recency feature is measured against; without it recency is left out."""
    rows = rows.where(~F.col("page").isin(list(exclude_pages))) if exclude_pages else rows
    pages = [r.page for r in rows.select("page").where(F.col("page").isNotNull()).distinct().collect()]
    page_shares = [(F.count_if(F.col("page") == p) / F.count(F.lit(1))).alias(f"share_{i}") for i, p in enumerate(sorted(pages))]
    agg = rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct(cal.utc_date("ts")).alias("active_days"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("registration").alias("registration"),
        F.count_distinct(F.struct("song", "artist")).alias("songs"),
        *page_shares)
    end = F.lit(end_ts) if end_ts is not None else F.col("last_ts")
    out = (agg
           .withColumn("log_events", F.log1p("events"))
           .withColumn("log_plays", F.log1p("plays"))
           .withColumn("log_sessions", F.log1p("sessions"))
           .withColumn("log_songs", F.log1p("songs"))
           .withColumn("span_days", (F.col("last_ts") - F.col("first_ts")) / DAY_MS)
           .withColumn("recency_days", (end - F.col("last_ts")) / DAY_MS)
           .withColumn("tenure_days", F.coalesce((F.col("last_ts") - F.col("registration")) / DAY_MS, F.lit(0.0)))
           .withColumn("events_per_day", F.col("events") / F.greatest(F.col("active_days"), F.lit(1)))
           .withColumn("plays_per_session", F.col("plays") / F.greatest(F.col("sessions"), F.lit(1))))
    return out.drop("first_ts", "last_ts", "registration", "events", "plays", "sessions", "songs")


def _fit_and_score(features: DataFrame, label_col: str, out_col: str) -> DataFrame:
    cols = [c for c in features.columns if c not in ("user_id", label_col)]
    # One short row per user, read by every training pass and by the scoring.
    data = stored(features.fillna(0.0, subset=cols), "features")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol=label_col, regParam=0.05, elasticNetParam=0.0,
                           maxIter=200, standardization=False),
    ])
    model = pipe.fit(data.where(~held_out()))
    scored = model.transform(data)
    return scored.select("user_id", vector_to_array("probability")[1].alias(out_col))


def churn_scores(events: DataFrame) -> DataFrame:
    """Churn probability per user, from activity before their cancellation (all activity
    for others), never from the cancellation page or the cancelled auth state."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    cancels = (rows.where(F.col("page") == "Cancellation Confirmation")
               .groupBy("userId").agg(F.min("ts").alias("_cancel")))
    users = events.where(F.col("userId").isNotNull()).select("userId").distinct()
    kept = (rows.join(cancels, "userId", "left")
            .where(F.col("_cancel").isNull() | (F.col("ts") < F.col("_cancel")))
            .where((F.col("page") != "Cancellation Confirmation") & (F.coalesce(F.col("auth"), F.lit("")) != "Cancelled")))
    # Days since the last event would tell of the time after a cancellation.
    feats = activity_features(kept, exclude_pages=("Cancellation Confirmation",)).drop("recency_days")
    labels = users.join(cancels, "userId", "left").select(
        F.col("userId").alias("user_id"), F.col("_cancel").isNotNull().cast("double").alias("label"))
    data = labels.join(feats, "user_id", "left")
    return _fit_and_score(data, "label", "churn_probability")


def upgrade_scores(events: DataFrame) -> DataFrame:
    """Upgrade probability for users whose first level is free, from activity before
    their first level change (all activity for others), never from level or the
    upgrade-submission page."""
    lv = level_rows(events)
    first_level = (lv.groupBy("user_id")
                   .agg(F.min_by("level", F.struct("ts", "itemInSession", "level")).alias("_first")))
    free_users = first_level.where(F.col("_first") == "free").select("user_id")
    changes = level_change_events(events)
    first_change = changes.groupBy("user_id").agg(F.min("ts").alias("_change"))
    upgraded = changes.where(F.col("to_level") == "paid").select("user_id").distinct().withColumn("label", F.lit(1.0))
    rows = (events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
            .join(first_change.withColumnRenamed("user_id", "userId"), "userId", "left")
            .where(F.col("_change").isNull() | (F.col("ts") < F.col("_change")))
            .drop("level"))
    feats = activity_features(rows, exclude_pages=("Submit Upgrade",))
    data = (free_users.join(upgraded, "user_id", "left").fillna(0.0, subset=["label"])
            .join(feats, "user_id", "left"))
    return _fit_and_score(data, "label", "upgrade_probability")


# -- listener segments -------------------------------------------------------------------

def segment_features(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("userId").isNotNull()).distinct()
    agg = rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.log1p(F.count_if(F.col("page") == PLAY_PAGE)).alias("x1"),
        F.log1p(F.count_distinct(F.when(F.col("page") == PLAY_PAGE, F.struct("song", "artist")))).alias("x2"),
        (F.count_if(F.col("page") == "Thumbs Up") / F.count(F.lit(1))).alias("x3"),
        (F.count_if(F.col("page") == "Thumbs Down") / F.count(F.lit(1))).alias("x4"),
        (F.count_if(F.lower(F.trim(F.col("level"))) == "paid") / F.count(F.lit(1))).alias("x5"))
    cols = ["x1", "x2", "x3", "x4", "x5"]
    stats = agg.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    z = with_scalars(agg, stats).select("user_id", *[
        F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).otherwise(F.lit(0.0)).alias(c)
        for c in cols])
    return z


def listener_segments(events: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Users clustered into ``k`` segments by k-means, refined with Lloyd rounds until no
    user changes segment, so every user is nearest to its own segment's mean. A segment
    that loses all users gets the one farthest from its mean, and the rounds go on."""
    cols = ["x1", "x2", "x3", "x4", "x5"]
    z = segment_features(events).checkpoint()
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9).fit(vec)
    assigned = model.transform(vec).select("user_id", *cols, F.col("prediction").cast("int").alias("segment"))
    while True:  # every round lowers the total squared distance, so this ends
        # k means of five numbers each: a bounded set brought to the driver and written
        # into the distance expressions.
        means = {r.segment: [r[f"c_{c}"] for c in cols] for r in
                 assigned.groupBy("segment").agg(*[F.avg(c).alias(f"c_{c}") for c in cols]).collect()}
        dists = [F.struct(reduce(lambda a, b: a + b, [(F.col(c) - F.lit(m[j])) ** 2 for j, c in enumerate(cols)]).alias("d"),
                          F.lit(s).alias("segment")) for s, m in sorted(means.items())]
        best = assigned.select("user_id", *cols, F.least(*dists)["segment"].cast("int").alias("segment")) \
            if len(dists) > 1 else assigned
        best = best.checkpoint()
        moved = best.join(assigned.select("user_id", F.col("segment").alias("_old")), "user_id") \
                    .where(F.col("segment") != F.col("_old")).limit(1).count()
        assigned = best
        if moved == 0:
            filled = _fill_empty_segments(assigned, cols, k)
            if filled is assigned:
                return assigned.select("user_id", "segment")
            assigned = filled.checkpoint()


def _fill_empty_segments(assigned: DataFrame, cols, k: int) -> DataFrame:
    """If Lloyd rounds emptied a segment, move the user farthest from its mean into it."""
    used = {r.segment for r in assigned.select("segment").distinct().collect()}
    missing = [s for s in range(k) if s not in used]
    if not missing:
        return assigned
    means = assigned.groupBy("segment").agg(*[F.avg(c).alias(f"c_{c}") for c in cols])
    dist = reduce(lambda a, b: a + b, [(F.col(c) - F.col(f"c_{c}")) ** 2 for c in cols])
    far = (assigned.join(F.broadcast(means), "segment").withColumn("_d", dist)
           .where("_d > 0").orderBy(F.col("_d").desc(), "user_id").limit(len(missing)).select("user_id").collect())
    if not far:  # fewer different users than segments
        return assigned
    moves = {r.user_id: s for r, s in zip(far, missing)}
    expr = F.col("segment")
    for uid, s in moves.items():
        expr = F.when(F.col("user_id") == uid, F.lit(s)).otherwise(expr)
    return assigned.withColumn("segment", expr.cast("int"))


# -- latent factors and recommendations ---------------------------------------------------

def _indexed(plays: DataFrame):
    """Dense integer ids for songs (ALS needs integer item ids; user ids already are)."""
    songs = sequential_ids(plays.select("song_id").distinct(), ["song_id"], "song_ix").select(
        "song_id", F.col("song_ix").cast("int"))
    return songs


def fit_factors(plays: DataFrame, rank: int = 16, reg: float = 0.05, alpha: float = 20.0, seed: int = 11):
    """Implicit-feedback ALS on play counts per (user, song). Returns (model, song index)."""
    songs = _indexed(plays)
    counts = (plays.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).cast("float").alias("plays"))
              .join(songs, "song_id"))
    # One factor block per core: more blocks only add shuffle overhead to every iteration.
    blocks = max(1, plays.sparkSession.sparkContext.defaultParallelism)
    als = ALS(rank=rank, maxIter=15, regParam=reg, alpha=alpha, implicitPrefs=True, userCol="user_id",
              itemCol="song_ix", ratingCol="plays", coldStartStrategy="drop", seed=seed, nonnegative=True,
              numUserBlocks=blocks, numItemBlocks=blocks)
    return als.fit(counts), songs


def user_song_factors(plays: DataFrame, rank: int = 16) -> DataFrame:
    """Latent factors: one row per user and per song (kind, id, factors)."""
    model, songs = fit_factors(plays, rank)
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("string").alias("id"),
                                     F.col("features").alias("factors"))
    items = (model.itemFactors.join(songs, model.itemFactors.id == songs.song_ix)
             .select(F.lit("song").alias("kind"), F.col("song_id").alias("id"), F.col("features").alias("factors")))
    return users.unionByName(items)


def _top_unplayed(candidates: DataFrame, played: DataFrame, k: int) -> DataFrame:
    fresh = candidates.join(played, ["user_id", "song_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "song_id")
    return fresh.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "user_id", F.col("rank").cast("int"), "song_id")


def _filled_up(recs: DataFrame, more: DataFrame, k: int) -> DataFrame:
    """Each user's list in ``recs``, continued to k songs by those of ``more`` that it lacks."""
    lacking = more.join(recs, ["user_id", "song_id"], "left_anti")
    both = recs.withColumn("_turn", F.lit(0)).unionByName(lacking.withColumn("_turn", F.lit(1)))
    w = Window.partitionBy("user_id").orderBy("_turn", "rank")
    return both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select("user_id", "rank", "song_id")


def popularity_recommendations(train: DataFrame, catalogue: DataFrame, k: int = 10,
                               rank_chunk: int = 10_000) -> DataFrame:
    """Each user's k most played training songs (catalogue songs, ties by song_id) that
    the user has not played. Songs never played come last, so the list is only shorter
    than k where the catalogue is.

    Songs get a global popularity rank. If a user's played songs hold ranks
    q1 < q2 < ..., the user's k-th unplayed rank is k + c, where c counts the played
    ranks with q_j - j <= k; so the user needs exactly the ranks 1 .. k + c as
    candidates, which is at most k plus the user's own plays. The running position j is
    counted per (user, block of ``rank_chunk`` ranks) plus the counts of the user's
    earlier blocks, so no single task orders all of one heavy user's plays."""
    played = train.select("user_id", "song_id").distinct()
    counts = (catalogue.join(train.groupBy("song_id").agg(F.count(F.lit(1)).alias("_n")), "song_id", "left")
              .fillna(0, subset=["_n"]))
    ranked = sequential_ids(counts, [F.col("_n").desc(), F.col("song_id")], "_rank", 1).select("song_id", "_rank")
    pr = played.join(ranked, "song_id").withColumn("_blk", F.floor(F.col("_rank") / rank_chunk))
    in_blk = Window.partitionBy("user_id", "_blk").orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0)
    pr = pr.withColumn("_in", F.count(F.lit(1)).over(in_blk))
    blocks = pr.groupBy("user_id", "_blk").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("user_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("user_id", "_blk", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    positions = pr.join(blocks, ["user_id", "_blk"]).withColumn("_j", F.col("_before") + F.col("_in"))
    c = (positions.where(F.col("_rank") - F.col("_j") <= k)
         .groupBy("user_id").agg(F.count(F.lit(1)).alias("_c")))
    users = played.select("user_id").distinct().join(c, "user_id", "left").fillna(0, subset=["_c"])
    candidates = (users.select("user_id", F.explode(F.sequence(F.lit(1).cast("bigint"), (F.col("_c") + k).cast("bigint")))
                               .alias("_rank"))
                  .join(ranked, "_rank"))
    fresh = candidates.join(played, ["user_id", "song_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("_rank")
    return fresh.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "user_id", F.col("rank").cast("int"), "song_id")


def als_recommendations(train: DataFrame, catalogue: DataFrame, k: int = 10, rank: int = 16,
                        blends=(0.0,), users: DataFrame | None = None) -> dict[float, DataFrame]:
    """Top-k unplayed catalogue songs by ALS score, for each popularity blend weight in
    ``blends`` (0 is plain ALS; a blend re-ranks the ALS candidates). One ALS fit serves
    every blend. With ``users`` (user_id), the fit still uses all plays, but only these
    users get lists.

    A user who played m songs needs the top k + m scores to keep k unplayed ones. Users
    are grouped by the power of two at or above k + m and each group asks for that many,
    so a heavy listener never makes every user's candidate list long. ALS knows only songs with
    training plays; where these don't fill a list, the most popular unplayed songs follow."""
    played = train.select("user_id", "song_id").distinct()
    model, songs = fit_factors(train, rank)
    sizes = played.groupBy("user_id").agg(F.count(F.lit(1)).alias("_m"))
    depth_class = F.ceil(F.log2(F.col("_m") + k)).cast("int")
    classes = sorted(r[0] for r in sizes.select(depth_class).distinct().collect())
    popular = popularity_recommendations(train, catalogue, k)
    if users is not None:
        sizes, popular = sizes.join(users, "user_id", "left_semi"), popular.join(users, "user_id", "left_semi")
    recs = reduce(DataFrame.unionByName, [
        model.recommendForUserSubset(sizes.where(depth_class == c).select("user_id"), 2 ** c) for c in classes])
    scored = (recs.select("user_id", F.explode("recommendations").alias("r"))
              .select("user_id", F.col("r.song_ix").alias("song_ix"), F.col("r.rating").alias("score"))
              .join(songs, "song_ix").join(catalogue, "song_id"))
    pop = train.groupBy("song_id").agg(F.count(F.lit(1)).alias("_n"))
    top = pop.agg(F.max("_n").alias("_m"))
    with_pop = with_scalars(scored.join(pop, "song_id", "left"), top).cache()
    out = {}
    for b in blends:
        blended = with_pop.withColumn("score", F.col("score") + b * F.coalesce(F.col("_n"), F.lit(0)) / F.col("_m"))
        out[b] = _filled_up(_top_unplayed(blended.select("user_id", "song_id", "score"), played, k), popular, k)
    return out


def hit_rate(recs: DataFrame, test: DataFrame) -> float:
    """Share of users with test plays who have a recommended song among them."""
    test_pairs = test.select("user_id", "song_id").distinct()
    users = test_pairs.select("user_id").distinct()
    hits = recs.join(test_pairs, ["user_id", "song_id"]).select("user_id").distinct()
    n = users.count()
    return hits.join(users, "user_id").count() / n if n else 0.0


def recommend_songs(plays: DataFrame, catalogue: DataFrame, cutoff_ms: int, k: int = 10,
                    validation_days: int = 7, blends=(0.0, 1.0)) -> DataFrame:
    """Ten unplayed catalogue songs per user with training plays.

    Candidates (popularity, and ALS blended with popularity at each weight in
    ``blends``) are compared by hit rate on the last ``validation_days`` of the
    training period, fitted on the days before it; the best is refitted on all training
    plays (popularity wins ties). Plays at or after ``cutoff_ms`` are never read."""
    train = stored(plays.where(F.col("start_time") < cutoff_ms).select("user_id", "song_id", "start_time"), "training-plays")
    split = cutoff_ms - validation_days * DAY_MS
    fit_part, check_part = train.where(F.col("start_time") < split), train.where(F.col("start_time") >= split)
    scores = {"popularity": hit_rate(popularity_recommendations(fit_part, catalogue, k), check_part)}
    judged = check_part.select("user_id").distinct()  # the hit rate looks at no other lists
    for b, recs in als_recommendations(fit_part, catalogue, k, blends=blends, users=judged).items():
        scores[b] = hit_rate(recs, check_part)
    best = max(scores, key=lambda n: (scores[n], n == "popularity"))
    if best == "popularity":
        return popularity_recommendations(train, catalogue, k)
    return als_recommendations(train, catalogue, k, blends=(best,))[best]


# -- daily plays forecast ----------------------------------------------------------------

def daily_plays(events: DataFrame) -> DataFrame:
    return (events.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull())
            .groupBy(cal.utc_date("ts").alias("day")).agg(F.count(F.lit(1)).cast("double").alias("plays")))


def forecast_daily_plays(events: DataFrame, last_training_day: date, horizon: int = 7,
                         history_days: int = 28, backtests: int = 8, margin: float = 0.03) -> DataFrame:
    """Forecast the ``horizon`` days after ``last_training_day`` from training days only.

    Candidate forecasters over the last ``history_days`` (mean, median, lower quantiles,
    and the mean scaled by a weekday profile) are scored by mean absolute percentage
    error on ``backtests`` rolling weekly origins inside the training period; the best
    is applied at the real origin. The plain mean is the baseline: another method must
    beat it by ``margin`` (relative) on the backtests to be chosen, so noise in a short
    history does not pick a fragile method. The daily series is one row per day, so
    every step is a small grouped aggregate."""
    series = daily_plays(events).where(F.col("day") <= F.lit(last_training_day))
    origins = [last_training_day - timedelta(days=7 * b) for b in range(backtests, -1, -1)]

    # For each origin o, the days (o - history_days, o] feed the forecast and the days
    # (o, o + horizon] are its targets (not available for the real origin).
    def window_of(kind, lo_off, hi_off):
        conds = [F.when((F.col("day") > F.lit(o - timedelta(days=lo_off))) & (F.col("day") <= F.lit(o + timedelta(days=hi_off))),
                        F.lit(o)) for o in origins]
        return series.select("day", "plays", F.explode(F.array(*conds)).alias("origin")).where(
            F.col("origin").isNotNull()).withColumn("kind", F.lit(kind))

    hist = window_of("hist", history_days, 0)
    weekday = cal.weekday_sunday0("day")
    level = hist.groupBy("origin").agg(
        F.avg("plays").alias("mean"), F.percentile("plays", 0.5).alias("median"),
        F.percentile("plays", 0.45).alias("q45"), F.percentile("plays", 0.4).alias("q40"))
    profile = (hist.groupBy("origin", weekday.alias("wd")).agg(F.avg("plays").alias("_wd_mean"))
               .join(level.select("origin", "mean"), "origin")
               .select("origin", "wd", (F.col("_wd_mean") / F.col("mean")).alias("factor")))
    methods = ["mean", "median", "q45", "q40", "weekday"]

    def predictions(days: DataFrame) -> DataFrame:
        d = days.join(level, "origin").join(profile, ["origin", "wd"], "left")
        return d.select("origin", "day", "plays", F.explode(F.array(*[
            F.struct(F.lit(m).alias("method"),
                     (F.col("mean") * F.coalesce(F.col("factor"), F.lit(1.0)) if m == "weekday" else F.col(m)).alias("forecast"))
            for m in methods])).alias("p")).select("origin", "day", "plays", "p.method", "p.forecast")

    targets = window_of("target", -1, horizon).where(F.col("origin") < F.lit(last_training_day)).withColumn("wd", weekday)
    errors = (predictions(targets).where(F.col("plays") > 0)
              .groupBy("method").agg(F.avg(F.abs(F.col("plays") - F.col("forecast")) / F.col("plays")).alias("mape")))
    handicap = F.when(F.col("method") == "mean", F.lit(1.0)).otherwise(F.lit(1.0 + margin))
    best = errors.orderBy(F.col("mape") * handicap, "method").limit(1)
    future = events.sparkSession.createDataFrame(
        [(last_training_day, last_training_day + timedelta(days=i)) for i in range(1, horizon + 1)], "origin date, day date")
    future = future.withColumn("plays", F.lit(None).cast("double")).withColumn("wd", weekday)
    out = predictions(future).join(best.select("method"), "method")
    return out.select("day", F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast_plays"))
