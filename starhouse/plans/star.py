"""Star-schema builders and the warehouse jobs that store them.

Builders take staged DataFrames (types of ``stg_events`` / ``stg_songs``) and return the
rows of one star table, with the table's guards applied (required columns and text
widths fail the job instead of writing bad rows).  With columns named in ``by``, they build
one such table for each combination of their values, which stand in the last columns:

* ``users``: per listener with a play, name, gender and level of the newest play.
* ``artists``: per artist, the attributes of its record with the highest year (a NULL
  year ranks highest), coordinates narrowed to whole degrees.
* ``time``: every distinct event timestamp with its calendar parts.
* ``songs``: distinct (id, title, artist, year, duration) tuples, duration narrowed to
  whole seconds after de-duplication, so conflicting records repeat a song id.
* ``songplays``: every play paired with each catalog record matching its upper-cased
  title and five-place duration.

The jobs at the bottom take ``(spark, data_dir)``, read the input tables from that
folder and store their results in a warehouse database under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.columns import (
    day_of, fit_width, hour_of, month_of, narrow_decimal, require, week_of, weekday_of, year_of,
)
from starhouse.operators.relational import (
    distinct_rows, latest_per_key, match_plays, plays, with_surrogate_ids,
)
from starhouse.schemas import (
    ARTISTS, PLAY_PAGE, SONGPLAYS, SONGS, STG_EVENTS, STG_SONGS, TIME, USERS, TableSpec,
)
from starhouse.sources import tables
from starhouse.sources.staging import stage_events, stage_songs
from starhouse.plans.warehouse import Warehouse


def _guard(spec: TableSpec, cols: dict[str, Column], guarded: bool = True) -> list[Column]:
    """Apply a table's required-column and width guards to its output columns; without
    ``guarded`` only their types, so that audits see the rows that a load would refuse."""
    if not guarded:
        return [cols[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    out = []
    for f in spec.schema.fields:
        c = cols[f.name]
        width = spec.width(f.name)
        if width is not None:
            c = fit_width(c, width, f"{spec.name}.{f.name}")
        if f.name in spec.required:
            c = require(c, f"{spec.name}.{f.name}")
        out.append(c.cast(f.dataType).alias(f.name))
    return out


def build_users(events: DataFrame, guarded: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    latest = latest_per_key(plays(events), ["userId", *by], [F.col("ts")],
                            ["firstName", "lastName", "gender", "level"])
    return latest.select(*_guard(USERS, {
        "user_id": F.col("userId"), "first_name": F.col("firstName"),
        "last_name": F.col("lastName"), "gender": F.col("gender"), "level": F.col("level"),
    }, guarded), *by)


def build_artists(songs: DataFrame, guarded: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    year = F.col("year")
    latest = latest_per_key(songs, ["artist_id", *by], [year.isNull(), year],
                            ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    return latest.select(*_guard(ARTISTS, {
        "artist_id": F.col("artist_id"), "name": F.col("artist_name"),
        "location": F.col("artist_location"),
        "latitude": narrow_decimal(F.col("artist_latitude")),
        "longitude": narrow_decimal(F.col("artist_longitude")),
    }, guarded), *by)


def time_parts(ts: Column) -> dict[str, Column]:
    return {
        "start_time": ts, "hour": hour_of(ts), "day": day_of(ts), "week": week_of(ts),
        "month": month_of(ts), "year": year_of(ts), "weekday": weekday_of(ts),
    }


def build_time(events: DataFrame, guarded: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    stamps = events.select(F.col("ts").alias("start_time"), *by).distinct()
    return stamps.select(*_guard(TIME, time_parts(F.col("start_time")), guarded), *by)


def build_songs(songs: DataFrame, guarded: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    tuples = distinct_rows(songs, ["song_id", "title", "artist_id", "year", "duration", *by])
    return tuples.select(*_guard(SONGS, {
        "song_id": F.col("song_id"), "title": F.col("title"), "artist_id": F.col("artist_id"),
        "year": F.col("year"), "duration": narrow_decimal(F.col("duration")),
    }, guarded), *by)


def songplay_pairs(events: DataFrame, songs: DataFrame, since: tuple[str, ...] = ()) -> DataFrame:
    """(play, catalog record) pairs with the play's columns and the record's ids.

    Columns named in ``since`` tell of both sides from when they are known; a pair is known from the later one."""
    p = plays(events).select("ts", "userId", "level", "sessionId", "location", "userAgent",
                             "song", "length", *since)
    s = songs.select("song_id", "artist_id", "title", "duration", *since)
    return match_plays(p, s).withColumns({c: F.greatest(c, f"{c}_rec") for c in since}).drop(*[f"{c}_rec" for c in since])


def build_songplays(events: DataFrame, songs: DataFrame, id_offset: Column | int = 0, guarded: bool = True,
                    since: tuple[str, ...] = ()) -> DataFrame:
    pairs = songplay_pairs(events, songs, since).select(*[
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), F.col("level"),
        F.col("song_id"), F.col("artist_id"), F.col("sessionId").alias("session_id"),
        F.col("location"), F.col("userAgent").alias("user_agent"),
    ], *since)
    with_ids = with_surrogate_ids(pairs, "songplay_id", id_offset)
    return with_ids.select(*_guard(SONGPLAYS, {c: F.col(c) for c in SONGPLAYS.columns}, guarded), *since)


BUILDERS = {
    "users": lambda ev, so: build_users(ev),
    "artists": lambda ev, so: build_artists(so),
    "time": lambda ev, so: build_time(ev),
    "songs": lambda ev, so: build_songs(so),
    "songplays": lambda ev, so: build_songplays(ev, so),
}
STAR_ORDER = (USERS, ARTISTS, TIME, SONGS, SONGPLAYS)


# ---- staged inputs read straight from a data folder -------------------------------

def staged_events(spark: SparkSession, data_dir: str, plays_only: bool = False) -> DataFrame:
    """stg_events rows of a folder's activity_log; filtering plays on the raw table
    lets the filter reach the Parquet scan."""
    raw = tables.activity_log(spark, data_dir)
    if plays_only:
        raw = raw.where(F.col("page") == PLAY_PAGE)
    return stage_events(raw)


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_songs(tables.song_catalog(spark, data_dir))


# ---- warehouse jobs ---------------------------------------------------------------

def load_staging(wh: Warehouse, activity: DataFrame, catalog: DataFrame) -> None:
    """Append app events, then song records, to the staging tables (each all or nothing)."""
    wh.append(stage_events(activity), STG_EVENTS)
    wh.append(stage_songs(catalog), STG_SONGS)


def populate(wh: Warehouse, counts: bool = True) -> list[tuple[str, int]]:
    """Append users, artists, time, songs and songplays from staging, in that order.

    Each append commits on its own; the first failure stops the job and leaves the
    tables written before it.  Returns (table, rows after the load) per table, or an
    empty list without ``counts``.
    """
    events, songs = wh.read(STG_EVENTS), wh.read(STG_SONGS)
    result = []
    for spec in STAR_ORDER:
        if spec is SONGPLAYS:
            wh.append_with_ids(lambda start: build_songplays(events, songs, start), SONGPLAYS, "songplay_id")
        else:
            wh.append(BUILDERS[spec.name](events, songs), spec)
        if counts:
            result.append((spec.name, wh.count(spec)))
    return result


def _store(spark: SparkSession, df: DataFrame, spec: TableSpec) -> DataFrame:
    wh = Warehouse.open(spark)
    wh.append(df, spec)
    return wh.read(spec)


def users_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the users dimension built from a folder's activity_log."""
    return _store(spark, build_users(staged_events(spark, data_dir, plays_only=True)), USERS)


def artists_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the artists dimension built from a folder's song_catalog."""
    return _store(spark, build_artists(staged_songs(spark, data_dir)), ARTISTS)


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the time dimension built from a folder's activity_log."""
    return _store(spark, build_time(staged_events(spark, data_dir)), TIME)


def songs_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the songs dimension built from a folder's song_catalog."""
    return _store(spark, build_songs(staged_songs(spark, data_dir)), SONGS)


def songplays_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the songplays fact: plays matched to catalog records."""
    events, songs = staged_events(spark, data_dir, plays_only=True), staged_songs(spark, data_dir)
    wh = Warehouse.open(spark)
    wh.append_with_ids(lambda start: build_songplays(events, songs, start), SONGPLAYS, "songplay_id")
    return wh.read(SONGPLAYS)


def staging_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a folder's activity_log to stg_events (all or nothing) and return it."""
    wh = Warehouse.open(spark)
    wh.append(stage_events(tables.activity_log(spark, data_dir)), STG_EVENTS)
    return wh.read(STG_EVENTS)


def staging_songs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a folder's song_catalog to stg_songs (all or nothing) and return it."""
    wh = Warehouse.open(spark)
    wh.append(stage_songs(tables.song_catalog(spark, data_dir)), STG_SONGS)
    return wh.read(STG_SONGS)


def star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both inputs, populate the five star tables in order and report row counts."""
    wh = Warehouse.open(spark)
    load_staging(wh, tables.activity_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    counts = populate(wh)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
