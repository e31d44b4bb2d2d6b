"""Listening reports over app events and matched plays.

Every report is a grouped aggregation (with partial aggregation before the shuffle)
or a window over already-aggregated rows; ordered per-listener logic uses the
segmented scans of :mod:`starhouse.operators.sequences`.  Times are UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.columns import (
    epoch_millis, hour_of, is_play, month_of, platform_of, region_of, upper_key, weekday_of, year_of,
)
from starhouse.operators.cooccurrence import shared_members
from starhouse.operators.relational import top_k_per_key
from starhouse.operators.sequences import last_value_before, previous_values, running_count, time_bucket
from starhouse.plans import star
from starhouse.schemas import PLAY_PAGE
from starhouse.sources import tables

GAP_MS = 30 * 60 * 1000
PLAY_PAGE_LIST = ("NextSong",)


def events(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """App events with derived columns: ``uid`` (listener id as INT, NULL for visitors
    and ids that are not numbers), ``t`` (UTC wall-clock time), ``day`` and ``play``."""
    a = tables.activity_log(spark, data_dir)
    if columns:
        a = a.select(*columns)
    return a.select("*",
                    F.nullif(F.col("userId"), F.lit("")).try_cast("int").alias("uid"),
                    epoch_millis(F.col("ts")).alias("t")) \
            .withColumn("day", F.to_date("t")).withColumn("play", F.col("page").eqNullSafe(F.lit(PLAY_PAGE)))


def _listener_text(c: str = "userId") -> Column:
    return F.when(F.col(c) != "", F.col(c))


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(play, catalog record) pairs as in the songplays fact, with ``uid`` and ``t``."""
    p = star.songplay_pairs(star.staged_events(spark, data_dir, plays_only=True), star.staged_songs(spark, data_dir))
    return p.select("*", F.col("userId").alias("uid"), F.col("ts").alias("t"))


def top_songs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most played catalog songs by matched plays, with distinct listeners."""
    agg = pairs(spark, data_dir).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("uid").alias("listeners"))
    top = agg.orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(k)
    w = Window.orderBy(F.col("plays").desc(), F.col("song_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "song_id", "plays", "listeners")


def top_artists(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k artists with most matched plays, with distinct listeners and songs."""
    agg = pairs(spark, data_dir).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("uid").alias("listeners"),
        F.count_distinct("song_id").alias("songs"))
    top = agg.orderBy(F.col("plays").desc(), F.col("artist_id").asc()).limit(k)
    w = Window.orderBy(F.col("plays").desc(), F.col("artist_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "artist_id", "plays", "listeners", "songs")


def _plays_by(spark: SparkSession, data_dir: str, name: str, part: Column, values: int) -> DataFrame:
    p = events(spark, data_dir, ["page", "ts", "userId"]).where("play")
    agg = p.groupBy(part.alias(name)).agg(F.count(F.lit(1)).alias("plays"),
                                          F.count_distinct(_listener_text()).alias("listeners"))
    slots = p.sparkSession.range(values).select(F.col("id").cast("int").alias(name))
    return (slots.join(agg, name, "left")
                 .select(name, F.coalesce("plays", F.lit(0)).alias("plays"),
                         F.coalesce("listeners", F.lit(0)).alias("listeners")))


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners for each of the 24 hours of the day."""
    return _plays_by(spark, data_dir, "hour", hour_of(F.col("t")), 24)


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners for each day of the week (0 = Sunday)."""
    return _plays_by(spark, data_dir, "weekday", weekday_of(F.col("t")), 7)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: listeners with any event, with a play, and with a paid play."""
    e = events(spark, data_dir, ["page", "ts", "userId", "level"]).where(F.col("uid").isNotNull())
    return e.groupBy("day").agg(
        F.count_distinct("uid").alias("active"),
        F.count_distinct(F.when(F.col("play"), F.col("uid"))).alias("players"),
        F.count_distinct(F.when(F.col("play") & (F.col("level") == "paid"), F.col("uid"))).alias("paid_players"))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: distinct playing listeners, split by level at play time, and plays."""
    p = events(spark, data_dir, ["page", "ts", "userId", "level"]).where("play")
    return p.groupBy(year_of(F.col("t")).alias("year"), month_of(F.col("t")).alias("month")).agg(
        F.count_distinct("uid").alias("players"),
        F.count_distinct(F.when(F.col("level") == "free", F.col("uid"))).alias("free_players"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("uid"))).alias("paid_players"),
        F.count(F.lit(1)).alias("plays"))


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and level: plays, distinct listeners and seconds played."""
    p = events(spark, data_dir, ["page", "ts", "userId", "level", "length"]).where("play")
    return p.groupBy("day", "level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener_text()).alias("listeners"),
        F.sum("length").alias("seconds"))


def listener_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: events, plays, distinct titles, seconds, first/last event, sessions."""
    e = events(spark, data_dir, ["page", "ts", "userId", "song", "length", "sessionId"]).where(F.col("uid").isNotNull())
    return e.groupBy(F.col("uid").alias("user_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("play"), 1)).alias("plays"),
        F.count_distinct(F.when(F.col("play"), upper_key(F.col("song")))).alias("titles"),
        F.coalesce(F.sum(F.when(F.col("play"), F.col("length"))), F.lit(0.0)).alias("seconds"),
        F.min("t").alias("first_event"), F.max("t").alias("last_event"),
        F.count_distinct("sessionId").alias("sessions"))


def app_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app session: listener, start, end, events, plays, seconds and last page."""
    e = events(spark, data_dir, ["page", "ts", "userId", "length", "sessionId", "itemInSession"])
    return e.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min("uid").alias("user_id"), F.min("t").alias("session_start"), F.max("t").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("play"), 1)).alias("plays"),
        F.coalesce(F.sum(F.when(F.col("play"), F.col("length"))), F.lit(0.0)).alias("seconds"),
        F.max(F.struct("ts", "itemInSession", "page")).getField("page").alias("last_page"))


def gap_sessions(listener_events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Split each listener's events (``uid``, ``ts`` ms, ``t``, ``play``) into sessions
    at idle gaps of ``gap_ms`` or more, numbered 1, 2, ... in time order."""
    e = listener_events.withColumn("_bucket", time_bucket(F.col("t")))
    prev = previous_values(e, ["uid"], ["ts"], ["ts"], "_bucket")
    flagged = prev.withColumn("_new", ~F.col("_has_prev") | ((F.col("ts") - F.col("prev_ts")) >= gap_ms))
    numbered = running_count(flagged, ["uid"], [F.col("ts"), F.col("_new").desc()], "_new", "_bucket", "session_number")
    return numbered.groupBy(F.col("uid").alias("user_id"), F.col("session_number").cast("int").alias("session_number")).agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("play"), 1)).alias("plays"))


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener sessions split at 30 idle minutes, with start, end, events and plays."""
    e = events(spark, data_dir, ["page", "ts", "userId"]).where(F.col("uid").isNotNull())
    return gap_sessions(e)


def level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's free/paid levels as validity intervals (newest run is current)."""
    e = (events(spark, data_dir, ["page", "ts", "userId", "level"]).where(F.col("uid").isNotNull())
         .withColumn("_bucket", time_bucket(F.col("t"))))
    prev = previous_values(e, ["uid"], ["ts", "level"], ["level"], "_bucket")
    starts = prev.where(~F.col("_has_prev") | ~F.col("prev_level").eqNullSafe(F.col("level"))) \
                 .select("uid", "level", "ts", "t").distinct()
    w = Window.partitionBy("uid").orderBy("ts", "level")
    runs = starts.select("uid", "level", F.col("t").alias("valid_from"),
                         F.lead("t").over(w).alias("valid_to"))
    return runs.select(F.col("uid").alias("user_id"), "level", "valid_from", "valid_to",
                       F.col("valid_to").isNull().alias("is_current"))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: listeners viewing the upgrade page, submitting an upgrade after it,
    and playing as paid after submitting."""
    e = events(spark, data_dir, ["page", "ts", "userId", "level"]).where(F.col("uid").isNotNull()) \
        .withColumn("year", year_of(F.col("t"))).withColumn("month", month_of(F.col("t")))
    viewed = e.where(F.col("page") == "Upgrade").groupBy("uid", "year", "month").agg(F.min("ts").alias("first_view"))
    subs = e.where(F.col("page") == "SubmitUpgrade").select("uid", "year", "month", F.col("ts").alias("sub_ts"))
    submitted = (viewed.join(subs, ["uid", "year", "month"]).where(F.col("sub_ts") >= F.col("first_view"))
                 .groupBy("uid", "year", "month").agg(F.min("sub_ts").alias("first_sub")))
    paid = e.where(F.col("play") & (F.col("level") == "paid")).groupBy("uid").agg(F.max("ts").alias("last_paid"))
    conv = submitted.join(paid, "uid", "left").withColumn("conv", F.col("last_paid") > F.col("first_sub"))
    funnel = viewed.join(conv.select("uid", "year", "month", F.lit(True).alias("sub"), "conv"),
                         ["uid", "year", "month"], "left")
    return funnel.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("viewed"), F.count(F.when(F.col("sub"), 1)).alias("submitted"),
        F.count(F.when(F.col("conv"), 1)).alias("converted"))


def monthly_song_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every played catalog song ranked (dense) by matched plays within its month."""
    p = pairs(spark, data_dir)
    agg = p.groupBy(year_of(F.col("t")).alias("year"), month_of(F.col("t")).alias("month"), "song_id") \
           .agg(F.count(F.lit(1)).alias("plays"))
    # A dense rank is the position of a song's play count among the month's distinct
    # counts, so only those few distinct values are ordered, never all songs of a month.
    levels = agg.select("year", "month", "plays").distinct()
    w = Window.partitionBy("year", "month").orderBy(F.col("plays").desc())
    ranks = levels.withColumn("rank", F.row_number().over(w))
    return agg.join(ranks, ["year", "month", "plays"]).select("year", "month", "song_id", "plays", "rank")


def title_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive plays within an app session (identical rows once), as
    (from_title, to_title, t of the first play)."""
    a = tables.activity_log(spark, data_dir).distinct()
    p = (a.where(is_play(F.col("page")) & F.col("song").isNotNull())
          .select("sessionId", "ts", "itemInSession", upper_key(F.col("song")).alias("title"))
          .withColumn("_bucket", time_bucket(epoch_millis(F.col("ts")))))
    prev = previous_values(p, ["sessionId"], ["ts", "itemInSession"], ["title", "ts"], "_bucket")
    return prev.where(F.col("_has_prev")).select(
        F.col("prev_title").alias("from_title"), F.col("title").alias("to_title"),
        epoch_millis(F.col("prev_ts")).alias("from_t"))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one title directly follows another within a session, with its share
    of all transitions leaving the first title."""
    counts = title_transitions(spark, data_dir).groupBy("from_title", "to_title").agg(
        F.count(F.lit(1)).alias("transitions"))
    totals = counts.groupBy("from_title").agg(F.sum("transitions").alias("_out"))
    return counts.join(totals, "from_title").select(
        "from_title", "to_title", "transitions", (F.col("transitions") / F.col("_out")).alias("from_share"))


def plays_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners by the region part of the listener's location."""
    p = events(spark, data_dir, ["page", "ts", "userId", "location"]).where("play")
    return p.groupBy(region_of(F.col("location")).alias("region")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener_text()).alias("listeners"))


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners by device platform read from the user agent."""
    p = events(spark, data_dir, ["page", "ts", "userId", "userAgent"]).where("play")
    return p.groupBy(platform_of(F.col("userAgent")).alias("platform")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener_text()).alias("listeners"))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: playing listeners on their first playing day, and returning ones."""
    p = events(spark, data_dir, ["page", "ts", "userId"]).where(F.col("play") & F.col("uid").isNotNull())
    days = p.select("uid", "day").distinct()
    first = days.groupBy("uid").agg(F.min("day").alias("first_day"))
    return days.join(first, "uid").groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_listeners"),
        F.count(F.when(F.col("day") > F.col("first_day"), 1)).alias("returning_listeners"))


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners by registration month, and how many of them played in each month."""
    e = events(spark, data_dir, ["page", "ts", "userId", "registration"]).where(F.col("uid").isNotNull())
    first = e.groupBy("uid").agg(F.min(F.struct("ts", "registration")).getField("registration").alias("reg"))
    cohorts = first.where(F.col("reg").isNotNull()).select(
        "uid", F.date_format(epoch_millis(F.col("reg").cast("decimal(20,3)").cast("bigint")), "yyyy-MM").alias("cohort_month"))
    active = e.where("play").select("uid", F.date_format("t", "yyyy-MM").alias("activity_month")).distinct()
    j = active.join(cohorts, "uid")
    per = j.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("listeners"))
    size = j.select("uid", "cohort_month").distinct().groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per.join(size, "cohort_month").select(
        "cohort_month", "activity_month", "listeners", "cohort_size",
        (F.col("listeners") / F.col("cohort_size")).alias("retention"))


def listening_seconds_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds of music played per day, and per playing listener."""
    p = events(spark, data_dir, ["page", "ts", "userId", "length"]).where("play")
    agg = p.groupBy("day").agg(F.sum("length").alias("seconds"),
                               F.count_distinct(_listener_text()).alias("listeners"))
    return agg.select("day", "seconds", "listeners",
                      F.when(F.col("listeners") > 0, F.col("seconds") / F.col("listeners")).alias("seconds_per_listener"))


def artist_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched plays per artist and month, with artist-year, artist and grand totals."""
    p = pairs(spark, data_dir).select("artist_id", "uid", year_of(F.col("t")).alias("year"),
                                      month_of(F.col("t")).alias("month"))
    r = p.rollup("artist_id", "year", "month").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("plays"), F.count_distinct("uid").alias("listeners"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return r.select("artist_id", "year", "month", level.alias("level"), "plays", "listeners")


def page_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, listeners and logged-out rows for every page on every day."""
    e = events(spark, data_dir, ["page", "ts", "userId"])
    return e.groupBy("day", "page").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(_listener_text()).alias("listeners"),
        F.count(F.when(F.col("userId").isNull() | (F.col("userId") == ""), 1)).alias("visitors_out"))


def error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: requests, errors (status 400+), redirects (300-399) and error share."""
    e = events(spark, data_dir, ["page", "ts", "userId", "status"])
    agg = e.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
        F.count(F.when(F.col("status").between(300, 399), 1)).alias("redirects"))
    return agg.withColumn("error_rate", F.col("errors") / F.col("requests"))


def guest_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged-out visitor traffic per day: events, sessions and registrations."""
    e = events(spark, data_dir, ["page", "ts", "userId", "auth", "sessionId"])
    g = e.where((F.col("userId").isNull() | (F.col("userId") == "")) & (F.col("auth") == "Logged Out"))
    return g.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("sessionId").alias("sessions"),
        F.count(F.when(F.col("page") == "SubmitRegistration", 1)).alias("registrations"))


def favorite_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's most played artist (ties to the smallest id) and its share."""
    per = pairs(spark, data_dir).where(F.col("uid").isNotNull()) \
        .groupBy("uid", "artist_id").agg(F.count(F.lit(1)).alias("plays"))
    best = per.groupBy("uid").agg(
        F.min(F.struct((-F.col("plays")).alias("neg"), F.col("artist_id"))).alias("_b"),
        F.sum("plays").alias("_total"))
    return best.select(F.col("uid").alias("user_id"), F.col("_b.artist_id").alias("artist_id"),
                       (-F.col("_b.neg")).alias("plays"), ((-F.col("_b.neg")) / F.col("_total")).alias("share"))


def cancelled_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners who cancelled: when, at which level, and their activity before it."""
    e = events(spark, data_dir, ["page", "ts", "userId", "level"]).where(F.col("uid").isNotNull())
    cancels = e.where(F.col("page") == "CancelConfirm").groupBy("uid").agg(
        F.min(F.struct("ts", "level")).alias("_c"))
    cancels = cancels.select("uid", F.col("_c.ts").alias("cancel_ms"), F.col("_c.level").alias("level"))
    cancels = cancels.withColumn("cancel_day", F.to_date(epoch_millis(F.col("cancel_ms"))))
    # Whole days are counted before they meet the cancellations; single events only for its day.
    plays = F.count(F.when(F.col("play"), 1)).alias("plays")
    days = e.groupBy("uid", "day").agg(plays).join(cancels.select("uid", "cancel_day"), "uid").where(F.col("day") < F.col("cancel_day"))
    last = (e.join(cancels.select("uid", F.col("cancel_day").alias("day"), "cancel_ms"), ["uid", "day"])
             .where(F.col("ts") < F.col("cancel_ms")).groupBy("uid", "day").agg(plays))
    act = days.select("uid", "plays").unionByName(last.select("uid", "plays")).groupBy("uid").agg(
        F.count(F.lit(1)).alias("days_active"), F.sum("plays").alias("plays"))
    return cancels.join(act, "uid", "left").select(
        F.col("uid").alias("user_id"), epoch_millis(F.col("cancel_ms")).alias("cancel_time"), "level",
        F.coalesce("days_active", F.lit(0)).alias("days_active"), F.coalesce("plays", F.lit(0)).alias("plays"))


def artist_listener_overlap(spark: SparkSession, data_dir: str, min_listeners: int = 20,
                            min_shared: int = 5) -> DataFrame:
    """Audience overlap of every pair of artists with at least ``min_listeners``
    listeners that share at least ``min_shared``: shared listeners and Jaccard index."""
    p = pairs(spark, data_dir).select("artist_id", "uid")
    s = shared_members(p, "artist_id", "uid", min_listeners, min_shared)
    return s.select(F.col("item_a").alias("artist_a"), F.col("item_b").alias("artist_b"), "shared",
                    (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("jaccard"))


FEEDBACK_PAGES = ("ThumbsUp", "ThumbsDown", "AddToPlaylist")


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener feedback per song.  Thumbs and playlist events carry no song, so each
    is credited to the latest earlier play with a title in the same app session
    (identical rows once).  Per (title, artist), both upper-cased: plays, thumbs up,
    thumbs down, playlist additions and approval = up / (up + down)."""
    a = tables.activity_log(spark, data_dir).distinct()
    e = (a.where(F.col("page").isin(*(PLAY_PAGE_LIST + FEEDBACK_PAGES)))
          .select("sessionId", "ts", "itemInSession", "page",
                  upper_key(F.col("song")).alias("title"), upper_key(F.col("artist")).alias("artist_key"))
          .withColumn("is_play", is_play(F.col("page")) & F.col("title").isNotNull())
          .withColumn("_bucket", time_bucket(epoch_millis(F.col("ts")))))
    credited = last_value_before(e, ["sessionId"], ["ts", "itemInSession", "page", "title", "artist_key"], ["title", "artist_key"], "is_play", "_bucket")
    plays = e.where("is_play").groupBy("title", "artist_key").agg(F.count(F.lit(1)).alias("plays"))
    fb = (credited.where(F.col("page").isin(*FEEDBACK_PAGES) & F.col("last_title").isNotNull())
                  .groupBy(F.col("last_title").alias("title"), F.col("last_artist_key").alias("artist_key"))
                  .agg(F.count(F.when(F.col("page") == "ThumbsUp", 1)).alias("thumbs_up"),
                       F.count(F.when(F.col("page") == "ThumbsDown", 1)).alias("thumbs_down"),
                       F.count(F.when(F.col("page") == "AddToPlaylist", 1)).alias("playlist_adds")))
    fb = fb.withColumnsRenamed({"title": "fb_title", "artist_key": "fb_artist"})
    same = (F.col("title") == F.col("fb_title")) & F.col("artist_key").eqNullSafe(F.col("fb_artist"))
    j = plays.join(fb, same, "full").withColumns({
        "title": F.coalesce("title", "fb_title"), "artist_key": F.coalesce("artist_key", "fb_artist")}).fillna(0, subset=["plays", "thumbs_up", "thumbs_down", "playlist_adds"])
    votes = F.col("thumbs_up") + F.col("thumbs_down")
    return j.select("title", F.col("artist_key").alias("artist"), "plays", "thumbs_up", "thumbs_down", "playlist_adds",
                    F.when(votes > 0, F.col("thumbs_up") / votes).alias("approval"))


def ad_load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts shown per day and level, against plays: how heavily each tier hears ads."""
    e = events(spark, data_dir, ["page", "ts", "userId", "level"])
    agg = e.groupBy("day", "level").agg(
        F.count(F.when(F.col("page") == "Advert", 1)).alias("adverts"),
        F.count(F.when(F.col("play"), 1)).alias("plays"),
        F.count_distinct(F.when(F.col("page") == "Advert", _listener_text())).alias("listeners_with_adverts"))
    return agg.where((F.col("adverts") > 0) | (F.col("plays") > 0)).select(
        "day", "level", "adverts", "plays", "listeners_with_adverts",
        F.when(F.col("plays") > 0, 100.0 * F.col("adverts") / F.col("plays")).alias("adverts_per_100_plays"))


def top_songs_by_region(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most played catalog songs in each listener region (matched plays; ties
    to the smaller song id).  Regions are few and large, so the per-region cut is a
    two-stage salted top-k rather than one window per region."""
    p = pairs(spark, data_dir).select("song_id", region_of(F.col("location")).alias("region"))
    counts = p.groupBy("region", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = top_k_per_key(counts, "region", [F.col("plays").desc(), F.col("song_id")], k)
    return top.select("region", F.col("rank").cast("int"), "song_id", "plays")
