"""Incremental maintenance and physical layout of stored star tables.

* appending a later batch of plays with ids above the stored maximum,
* merging newer plays into ``users`` (upsert by ``user_id``),
* adding only unseen timestamps to ``time`` (idempotent merge),
* exporting songplays partitioned by year and month,
* a co-located join of bucketed ``songplays`` and ``songs``,
* range reads of songplays stored in ``start_time`` order,
* the fact enriched with its dimensions,
* all star tables stored in key order, with the key range of each file.

Batches in the jobs below split the app events at 2026-01-01 00:00 UTC.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.columns import format_ts, month_of, year_of
from starhouse.operators.relational import dense_ids, latest_per_key
from starhouse.plans import star
from starhouse.plans.warehouse import Warehouse, write_sorted
from starhouse.schemas import PLAY_PAGE, SONGPLAYS, SONGS, TIME, USERS, USERS_LAST_PLAY
from starhouse.session import fresh_folder
from starhouse.sources import tables
from starhouse.sources.staging import stage_events

# Epoch milliseconds of 2026-01-01 00:00:00 UTC, where the second batch starts.
BATCH_SPLIT_MS = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _batches(spark: SparkSession, data_dir: str, plays_only: bool = False) -> tuple[DataFrame, DataFrame]:
    raw = tables.activity_log(spark, data_dir)
    if plays_only:
        raw = raw.where(F.col("page") == PLAY_PAGE)
    first = raw.where(F.col("ts") < BATCH_SPLIT_MS)
    second = raw.where(~(F.col("ts") < BATCH_SPLIT_MS) | F.col("ts").isNull())
    return stage_events(first), stage_events(second)


def append_songplays(wh: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Append the songplays of a batch, numbering above every id handed out before."""
    wh.append_with_ids(lambda start: star.build_songplays(events, songs, start), SONGPLAYS, "songplay_id")


def upsert_users(wh: Warehouse, events: DataFrame) -> None:
    """Merge a batch of events into ``users``: a listener takes the attributes of their
    newest play in the batch only when that play is newer than the one behind their
    stored row (or they are new); nobody is deleted.  A users table stored without
    play times is treated as older than any batch."""
    plays = star.plays(events)
    latest = latest_per_key(plays, ["userId"], [F.col("ts")], ["ts", "firstName", "lastName", "gender", "level"])
    batch = star.build_users(events).join(
        latest.select(F.col("userId").alias("user_id"), F.col("ts").alias("last_play")), "user_id")
    if not wh.exists(USERS):
        wh.append(batch, USERS)
        wh.append(batch, USERS_LAST_PLAY)
        return
    stored_times = wh.read(USERS_LAST_PLAY) if wh.exists(USERS_LAST_PLAY) else \
        wh.spark.createDataFrame([], USERS_LAST_PLAY.schema)
    newer = (batch.join(stored_times.withColumnRenamed("last_play", "_stored"), "user_id", "left")
                  .where(F.col("_stored").isNull() | (F.col("last_play") > F.col("_stored")))
                  .drop("_stored")).checkpoint(eager=True)
    users = wh.read(USERS).join(newer.select("user_id"), "user_id", "left_anti") \
              .unionByName(newer.select(*USERS.columns))
    times = stored_times.join(newer.select("user_id"), "user_id", "left_anti") \
                        .unionByName(newer.select(*USERS_LAST_PLAY.columns))
    wh.replace({USERS: users, USERS_LAST_PLAY: times})


def merge_time(wh: Warehouse, events: DataFrame) -> None:
    """Insert only start_time values not stored yet; rerunning changes nothing."""
    fresh = star.build_time(events)
    if wh.exists(TIME):
        fresh = fresh.join(wh.read(TIME).select("start_time"), "start_time", "left_anti")
    wh.append(fresh, TIME)


def songplays_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays of the early batch, then the later batch appended with higher ids."""
    wh = Warehouse.open(spark)
    songs = star.staged_songs(spark, data_dir)
    first, second = _batches(spark, data_dir, plays_only=True)
    append_songplays(wh, first, songs)
    append_songplays(wh, second, songs)
    return wh.read(SONGPLAYS)


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """users built from the early batch, then the later batch merged in by user_id
    (a listener's row is replaced only by a newer play)."""
    wh = Warehouse.open(spark)
    first, second = _batches(spark, data_dir, plays_only=True)
    upsert_users(wh, first)
    upsert_users(wh, second)
    return wh.read(USERS)


def time_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """time built from the early batch, then all events merged in twice (idempotent)."""
    wh = Warehouse.open(spark)
    first, _ = _batches(spark, data_dir)
    everything = star.staged_events(spark, data_dir)
    merge_time(wh, first)
    merge_time(wh, everything)
    merge_time(wh, everything)
    return wh.read(TIME)


def export_by_month(fact: DataFrame, path: str) -> None:
    """Write songplays under ``year=/month=`` folders, rows sorted by start_time.

    Rows are range-partitioned on (year, month, start_time), so a busy month is spread
    over many tasks instead of one, and each task writes a narrow, sorted time range."""
    with_parts = fact.withColumn("year", year_of(F.col("start_time"))).withColumn("month", month_of(F.col("start_time")))
    (with_parts.repartitionByRange("year", "month", "start_time")
               .sortWithinPartitions("year", "month", "start_time")
               .write.partitionBy("year", "month").mode("errorifexists").parquet(path))


def songplays_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact written partitioned by year and month, read back."""
    fact = star.build_songplays(star.staged_events(spark, data_dir, plays_only=True), star.staged_songs(spark, data_dir))
    path = fresh_folder(spark, "songplays_by_month")
    export_by_month(fact, path)
    back = spark.read.parquet(path)
    return back.select(*SONGPLAYS.columns, F.col("year").cast("int"), F.col("month").cast("int"))


# Layout used for co-located joins: both sides bucketed and sorted on song_id.  The main
# fact is not stored this way: a join on it reads each bucket in one task, so a song with a
# large share of all plays would make that task read its whole share.
SONGPLAYS_BY_SONG = dataclasses.replace(SONGPLAYS, name="songplays_by_song", bucket_by=("song_id",),
                                        sort_by=("song_id",))
SONGS_BY_SONG = dataclasses.replace(SONGS, name="songs_by_song", bucket_by=("song_id",))


def co_located_song_join(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Join stored, equally bucketed songplays and songs on song_id.  The sort-merge
    hint keeps Spark on the bucketed plan, which has no exchange."""
    p = songplays.select("songplay_id", "start_time", "song_id")
    s = songs.select("song_id", "title", "year", "duration")
    return p.join(s.hint("merge"), "song_id", "inner").select(
        "songplay_id", "start_time", "song_id", "title", "year", "duration")


def bucketed_song_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store songplays and songs bucketed by song_id and join them without a shuffle."""
    wh = Warehouse.open(spark)
    events = star.staged_events(spark, data_dir, plays_only=True)
    songs = star.staged_songs(spark, data_dir)
    wh.append_with_ids(lambda start: star.build_songplays(events, songs, start), SONGPLAYS_BY_SONG, "songplay_id")
    wh.append(star.build_songs(songs), SONGS_BY_SONG)
    return co_located_song_join(wh.read(SONGPLAYS_BY_SONG), wh.read(SONGS_BY_SONG))


RANGE_FROM = dt.datetime(2025, 12, 24)
RANGE_TO = dt.datetime(2025, 12, 27)


def time_range(songplays: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with start <= start_time < end (zone-less UTC wall clock)."""
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return songplays.where((F.col("start_time") >= lo) & (F.col("start_time") < hi))


def songplays_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of 2025-12-24 to 2025-12-26 from songplays stored in start_time order."""
    fact = star.build_songplays(star.staged_events(spark, data_dir, plays_only=True), star.staged_songs(spark, data_dir))
    path = fresh_folder(spark, "songplays_by_time")
    write_sorted(fact, path, "start_time")
    return time_range(spark.read.parquet(path), RANGE_FROM, RANGE_TO)


def enrich_songplays(fact: DataFrame, users: DataFrame, artists: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows left-joined to users, artists and time.  Spark broadcasts a dimension
    only when adaptive execution measures it under the broadcast threshold."""
    u = users.select("user_id", "first_name", "last_name", F.col("level").alias("user_level"))
    a = artists.select("artist_id", F.col("name").alias("artist_name"))
    t = time.select("start_time", "hour", "weekday", "week")
    return (fact.join(u, "user_id", "left").join(a, "artist_id", "left").join(t, "start_time", "left")
                .select("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                        "first_name", "last_name", "user_level", "artist_name", "hour", "weekday", "week"))


def enriched_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each songplays row with its listener, artist and calendar attributes."""
    events = star.staged_events(spark, data_dir)
    play_events = star.staged_events(spark, data_dir, plays_only=True)
    songs = star.staged_songs(spark, data_dir)
    return enrich_songplays(star.build_songplays(play_events, songs), star.build_users(play_events),
                            star.build_artists(songs), star.build_time(events))


def files_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per stored file, numbered in key order: its smallest and largest key and its rows."""
    text = lambda c: format_ts(F.col(c)) if df.schema[key].dataType == T.TimestampNTZType() else F.col(c).cast("string")
    files = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("row_count"))
    return files.select(F.row_number().over(Window.orderBy("first", "last", "file")).alias("part"),
                        text("first").alias("first_key"), text("last").alias("last_key"), "row_count")


def star_key_order_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the five star tables in the order of their sort keys and lists the key range of each file."""
    root = fresh_folder(spark, "star")
    events, songs = star.staged_events(spark, data_dir), star.staged_songs(spark, data_dir)
    files = []
    for spec in star.STAR_ORDER:
        rows, key = star.BUILDERS[spec.name](events, songs), spec.sort_by[0]
        if spec is SONGPLAYS:
            rows = dense_ids(rows.checkpoint(eager=True), "songplay_id")
        write_sorted(rows, f"{root}/{spec.name}", key, int(spark.conf.get("spark.sql.shuffle.partitions")))
        stored = spark.read.schema(spec.schema).parquet(f"{root}/{spec.name}")
        files.append(files_by_key(stored, key).select(F.lit(spec.name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, files)
