"""How listeners use the app and how well the catalog covers what they play.

Skipped songs, shared accounts, feedback per catalog song, and plays or titles that the
exact match with the catalog loses.  Rows are reduced to counts per key before they are
joined, so that a popular song or a busy account meets the other side as a few rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.columns import epoch_millis, hour_of, is_play, upper_key
from starhouse.operators.sequences import last_value_before, previous_values, running_count, time_bucket
from starhouse.plans.reports import FEEDBACK_PAGES, events
from starhouse.schemas import STAGING_DECIMAL
from starhouse.session import checkpoint_root
from starhouse.sources import tables

DAY_MS = 86_400_000
#: Most seconds between the length of a play and the duration of the song it may mean.
NEAR_SECONDS = 3


def staged_seconds(c: str) -> Column:
    """A length or duration as staged, rounded to five places."""
    return F.col(c).try_cast(STAGING_DECIMAL)


def session_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plays that the next play of the session cuts off before half the song, per level
    and hour of day, and per level over all hours (``hour`` is NULL)."""
    plays = tables.activity_log(spark, data_dir).where(is_play(F.col("page"))).distinct().select(
        "sessionId", "ts", "itemInSession", "level", "length")
    at = ["sessionId", "ts", "itemInSession"]
    moments = plays.select(*at).distinct().withColumn("_bucket", time_bucket(epoch_millis(F.col("ts"))))
    following = previous_values(moments, ["sessionId"], ["ts", "itemInSession"], ["ts", "itemInSession"], "_bucket").where("_has_prev")
    following = following.select("sessionId", F.col("prev_ts").alias("ts"), F.col("prev_itemInSession").alias("itemInSession"),
                                 F.col("ts").alias("next_ts"))
    judged = plays.where(F.col("length") > 0).join(following, at).select(
        "level", hour_of(epoch_millis(F.col("ts"))).alias("hour"),
        ((F.col("next_ts") - F.col("ts")) / 1000 < F.col("length") / 2).alias("skip"))
    totals = judged.rollup("level", "hour").agg(
        F.grouping("level").alias("_all_levels"), F.count(F.lit(1)).alias("plays"), F.count(F.when(F.col("skip"), 1)).alias("skipped"))
    return totals.where(F.col("_all_levels") == 0).select("level", "hour", "plays", "skipped",
                                                          (F.col("skipped") / F.col("plays")).alias("skip_rate"))


def shared_account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners with two or more app sessions open at once: how many, for how long and since when."""
    checkpoint_root(spark)
    sessions = (events(spark, data_dir, ["page", "ts", "userId", "sessionId"]).where(F.col("uid").isNotNull())
                .groupBy("uid", "sessionId").agg(F.min("ts").alias("opened"), F.max("ts").alias("closed")).checkpoint(eager=True))
    # Each moment at which the number of open sessions may change, with the change.
    edges = sessions.where(F.col("opened") < F.col("closed")).select("uid", F.explode(F.array(
        F.struct(F.col("opened").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("closed").alias("at"), F.lit(-1).alias("step")))).alias("e"))
    steps = edges.groupBy("uid", "e.at").agg(F.sum("e.step").alias("step")).withColumn("_day", F.floor(F.col("at") / DAY_MS))
    opened = running_count(steps, ["uid"], ["at"], "step", "_day", "open")
    spans = previous_values(opened, ["uid"], ["at"], ["at", "open"], "_day")
    shared = spans.groupBy("uid").agg(
        F.max("open").alias("max_open"), F.sum(F.when(F.col("prev_open") > 1, F.col("at") - F.col("prev_at"))).alias("overlap_ms"),
        F.min(F.when(F.col("open") > 1, F.col("at"))).alias("first")).where(F.col("max_open") > 1)
    return sessions.groupBy("uid").agg(F.count(F.lit(1)).alias("sessions")).join(shared, "uid").select(
        F.col("uid").alias("user_id"), "sessions", "max_open", "overlap_ms", epoch_millis(F.col("first")).alias("first_overlap"))


def song_feedback_by_song_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, thumbs and playlist additions per catalog song.

    Feedback is credited to the latest earlier play of its app session, and a play to every
    song id that it matches by title and duration."""
    log = tables.activity_log(spark, data_dir).where(F.col("page").isin("NextSong", *FEEDBACK_PAGES)).distinct().select(
        "sessionId", "ts", "itemInSession", "page", "song", staged_seconds("length").alias("length"))
    plays = log.where(is_play(F.col("page")))
    first = F.min(F.struct(F.col("song").isNull(), "song", F.col("length").isNull(), "length")).alias("p")
    heard = plays.groupBy("sessionId", "ts", "itemInSession").agg(first).select(
        "sessionId", "ts", "itemInSession", F.lit(True).alias("is_play"), F.lit("NextSong").alias("page"), "p.song", "p.length")
    given = log.where(~is_play(F.col("page"))).select(
        "sessionId", "ts", "itemInSession", F.lit(False).alias("is_play"), "page", "song", "length")
    # At the same moment feedback sorts before a play, so only earlier plays count.
    order = ["ts", "itemInSession", "is_play"]
    ordered = heard.unionByName(given).withColumn("_bucket", time_bucket(epoch_millis(F.col("ts"))))
    credited = last_value_before(ordered, ["sessionId"], order, ["song", "length"], "is_play", "_bucket").where(~F.col("is_play"))
    rows = plays.select("page", "song", "length").unionByName(
        credited.select("page", F.col("last_song").alias("song"), F.col("last_length").alias("length")))
    pages = {"plays": "NextSong", "thumbs_up": "ThumbsUp", "thumbs_down": "ThumbsDown", "playlist_adds": "AddToPlaylist"}
    per_title = rows.groupBy(upper_key(F.col("song")).alias("title"), "length").agg(
        *[F.count(F.when(F.col("page") == page, 1)).alias(name) for name, page in pages.items()])
    songs = tables.song_catalog(spark, data_dir).select(
        upper_key(F.col("title")).alias("title"), staged_seconds("duration").alias("length"), "song_id").distinct()
    votes = F.col("thumbs_up") + F.col("thumbs_down")
    return per_title.join(songs, ["title", "length"]).groupBy("song_id").agg(*[F.sum(c).alias(c) for c in pages]).select(
        "song_id", *pages, F.when(votes > 0, F.col("thumbs_up") / votes).alias("approval"))


def unmatched_play_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs played that are not in the catalog as logged, each with the catalog song most likely meant:
    the same title but for case and outer white space, and the nearest duration within three seconds."""
    plays = tables.activity_log(spark, data_dir).where(is_play(F.col("page")) & F.col("song").isNotNull()).groupBy(
        "song", staged_seconds("length").alias("length")).agg(F.count(F.lit(1)).alias("plays")).where(F.col("length").isNotNull())
    songs = tables.song_catalog(spark, data_dir).select("song_id", "title", staged_seconds("duration").alias("duration")).distinct()
    missing = plays.join(songs, (upper_key(F.col("song")) == upper_key(F.col("title"))) & (F.col("length") == F.col("duration")), "left_anti")
    trimmed = lambda c: upper_key(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    # Durations are dealt into slots of three seconds; a play looks into its own and both neighbours.
    slot = lambda c: F.floor(F.col(c) / NEAR_SECONDS).cast("long")
    wanted = missing.select("song", "length", trimmed("song").alias("key"), F.explode(
        F.sequence(slot("length") - 1, slot("length") + 1)).alias("slot"))
    known = songs.select("song_id", "duration", trimmed("title").alias("key"), slot("duration").alias("slot"))
    gap = F.abs(F.col("duration") - F.col("length")).cast(STAGING_DECIMAL)
    nearest = wanted.join(known, ["key", "slot"]).where(gap <= NEAR_SECONDS).groupBy("song", "length").agg(
        F.min(F.struct(gap.alias("gap"), "song_id")).alias("best"))
    return missing.join(nearest, ["song", "length"], "left").select("song", "length", "plays", "best.song_id", "best.gap")


@F.pandas_udf(T.StringType())
def without_marks(titles: pd.Series) -> pd.Series:
    """Titles decomposed, without the accents and other marks that take no space."""
    return titles.map(lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c) != "Mn"), na_action="ignore")


def folded(title: Column) -> Column:
    """A title without case, accents and white space."""
    return F.regexp_replace(F.upper(without_marks(title)), r"(?U)\s+", "")


def catalog_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of both catalogs that differ only in case, blanks or accents, with the pairs of plays and
    records that the match on exact titles finds and those that it loses."""
    both = tables.song_catalog(spark, data_dir).select("title", "duration").unionByName(
        tables.label_catalog(spark, data_dir).select("title", "duration"))
    records = both.where(F.col("title").isNotNull()).groupBy("title", staged_seconds("duration").alias("length")).agg(
        F.count(F.lit(1)).alias("records")).withColumn("title_key", folded(F.col("title")))
    groups = records.groupBy("title_key").agg(
        F.sort_array(F.collect_set("title")).alias("titles"), F.sum("records").alias("records")).where(F.size("titles") > 1)
    plays = tables.activity_log(spark, data_dir).where(is_play(F.col("page")) & F.col("song").isNotNull()).groupBy(
        "song", staged_seconds("length").alias("length")).agg(F.count(F.lit(1)).alias("plays")).withColumn("title_key", folded(F.col("song")))
    same = upper_key(F.col("song")) == upper_key(F.col("title"))
    n = F.col("plays") * F.col("records")
    pairs = plays.join(records, ["title_key", "length"]).groupBy("title_key").agg(
        F.sum(F.when(same, n)).alias("matched_pairs"), F.sum(F.when(~same, n)).alias("lost_pairs"))
    return groups.join(pairs, "title_key", "left").select(
        "title_key", "titles", "records", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("matched_pairs", "lost_pairs")])
