"""Brings a warehouse up to date with the files that landed on one day, without rebuilding it.

Tables that only grow carry ``loaded_on``, the day whose files brought a row, and are partitioned by
it.  A refresh puts that day's partitions in place as a whole and notes the day at the end.  So one that was
stopped halfway is simply run again, and a day that is noted is left alone.

Derived rows are maintained from what is new:

* ``songplays``: new plays with all songs, and earlier plays with new songs.
* ``time`` and ``songs``: values that no other day has brought.
* ``users``: the newest play of each listener, from the stored one and those of the day.
* ``artists``: anew for the artists whose songs landed.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.columns import epoch_millis
from starhouse.operators.relational import plays, with_surrogate_ids
from starhouse.plans import star
from starhouse.plans.ingest import LOG_QUARANTINE, SONG_QUARANTINE
from starhouse.plans.raw_etl import assessed_events, assessed_songs, with_raw_text
from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import ARTISTS, PLAY_PAGE, SONGPLAYS, SONGS, STG_EVENTS, STG_SONGS, TIME, USERS, USERS_LAST_PLAY, TableSpec
from starhouse.session import fresh_folder
from starhouse.sources import json_files as jf
from starhouse.sources import tables

DAY = "loaded_on"
SONG_TUPLE = ["song_id", "title", "artist_id", "year", "duration"]
#: Days whose files are in all tables.
LOADED_DAYS = TableSpec("loaded_days", T.StructType([T.StructField(DAY, T.DateType())]))


def by_day(spec: TableSpec) -> TableSpec:
    """The same table with a last column for the day that brought a row."""
    return dataclasses.replace(spec, schema=T.StructType([*spec.schema.fields, T.StructField(DAY, T.DateType())]), partition_by=(DAY,))


GROWING = {spec: by_day(spec) for spec in (STG_EVENTS, STG_SONGS, TIME, SONGS, SONGPLAYS, LOG_QUARANTINE, SONG_QUARANTINE)}


class DailyRefresh:
    """Refreshes of one warehouse; ``paths`` maps log lines to staging columns."""

    def __init__(self, wh: Warehouse, paths: list[str]):
        self.wh, self.paths = wh, paths
        for spec in (*GROWING.values(), USERS, USERS_LAST_PLAY, ARTISTS, LOADED_DAYS):
            wh.create(spec)
        self.loaded = {row[DAY] for row in wh.read(LOADED_DAYS).collect()}

    def read(self, spec: TableSpec) -> DataFrame:
        """A table without the day that brought each row."""
        return self.wh.read(spec).select(*spec.columns)

    def earlier(self, spec: TableSpec) -> DataFrame:
        """Rows of days that are in all tables.  They come before all others, so their day is left empty."""
        return self.wh.read(spec).where(F.col(DAY).isin(list(self.loaded))).withColumn(DAY, F.lit(None).cast("date"))

    def run(self, day: dt.date, lines: DataFrame, docs: DataFrame) -> bool:
        """Take in all log lines and song documents that landed on ``day``; False if that was done before."""
        if day in self.loaded:
            return False
        self.take_in([day], lines.withColumn(DAY, F.lit(day)), docs.withColumn(DAY, F.lit(day)))
        return True

    def take_in(self, days: list[dt.date], lines: DataFrame, docs: DataFrame) -> None:
        """Bring all tables up to date with the files of each of ``days``, one day after the other.

        What each day brings to each table is worked out for all days together and stored by day.  A day's
        refresh then only puts its own rows in place, so that many waiting days cost little more than one."""
        folder = fresh_folder(self.wh.spark, "landed")
        events, songs = together(lambda: self.stored(assessed_events(lines, self.paths, (DAY,)), f"{folder}/lines"),
                                 lambda: self.stored(assessed_songs(docs, (DAY,)), f"{folder}/docs"))
        brought = self.brought(days, events, songs, lines, docs)
        keep = lambda spec, rows: self.stored(self.wh.conform(rows, by_day(spec)), f"{folder}/{spec.name}", spec.sort_by)
        steps = [lambda spec=spec, rows=rows: keep(spec, rows) for spec, rows in brought.items()]
        plays = self.new_songplays(events, songs)
        together(*steps, lambda: self.wh.append_with_ids(lambda start: with_surrogate_ids(plays, "songplay_id", start), GROWING[SONGPLAYS],
                                                         "songplay_id", lambda numbered: keep(SONGPLAYS, numbered)))
        # Nothing is stored for songplays if there are none.
        places = {spec: folders_by_day(self.wh.spark, f"{folder}/{spec.name}", spec) for spec in (*brought, SONGPLAYS)}
        held = {spec: self.wh.partitions(GROWING[spec]) for spec in GROWING}
        for day in days:
            for spec, folders in places.items():
                if spec not in GROWING:
                    if day in folders:
                        self.wh.place(spec, folders[day])
                elif day in folders or f"{DAY}={day}" in held[spec]:
                    self.wh.place_part(GROWING[spec], folders.get(day, f"{folder}/none"), f"{DAY}={day}" in held[spec], **{DAY: day})
            self.wh.append_row(LOADED_DAYS, **{DAY: day})
            self.loaded.add(day)

    def stored(self, rows: DataFrame, folder: str, order: tuple[str, ...] = ()) -> DataFrame:
        """Rows stored with a folder for each day."""
        rows.hint("rebalance", DAY).sortWithinPartitions(DAY, *order).write.partitionBy(DAY).parquet(folder)
        return self.wh.spark.read.schema(rows.schema).parquet(folder)

    def brought(self, days: list[dt.date], events: DataFrame, songs: DataFrame, lines: DataFrame, docs: DataFrame) -> dict[TableSpec, DataFrame]:
        """Rows that each day brings to the growing tables but songplays, and the other tables as they are after each day."""
        new_events, new_songs = accepted(events, STG_EVENTS), accepted(songs, STG_SONGS)
        users = self.newest_plays(new_events, days)
        return {
            STG_EVENTS: new_events, STG_SONGS: new_songs, TIME: self.new_times(new_events), SONGS: self.new_song_rows(new_songs),
            LOG_QUARANTINE: with_raw_text(events, lines, ["src_file", "line_no", DAY], "line"),
            SONG_QUARANTINE: with_raw_text(songs, docs, ["src_file", DAY], "body"),
            USERS: star.build_users(users, by=(DAY,)), USERS_LAST_PLAY: users.select(F.col("userId").alias("user_id"), F.col("ts").alias("last_play"), DAY),
            ARTISTS: self.artists(new_songs, days),
        }

    def new_times(self, events: DataFrame) -> DataFrame:
        first = events.groupBy("ts").agg(F.min(DAY).alias(DAY))
        return star.build_time(first, by=(DAY,)).join(self.earlier(TIME).select("start_time"), "start_time", "left_anti")

    def new_song_rows(self, songs: DataFrame) -> DataFrame:
        """Songs are told apart by their full duration, which only staging has."""
        known = self.earlier(STG_SONGS).select(*[F.col(c).alias(f"_{c}") for c in SONG_TUPLE])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SONG_TUPLE]
        return star.build_songs(songs.groupBy(*SONG_TUPLE).agg(F.min(DAY).alias(DAY)).join(known, same, "left_anti"), by=(DAY,))

    def newest_plays(self, events: DataFrame, days: list[dt.date]) -> DataFrame:
        """Each listener's newest play as of each day; equal times are settled as in a full build."""
        attributes = ["firstName", "lastName", "gender", "level"]
        stored = self.wh.read(USERS).join(self.wh.read(USERS_LAST_PLAY), "user_id").select(
            F.col("user_id").alias("userId"), F.col("last_play").alias("ts"), *[F.col(c).alias(a) for c, a in zip(USERS.columns[1:], attributes)],
            F.lit(None).cast("date").alias(DAY))
        known = stored.unionByName(plays(events).select("userId", "ts", *attributes, DAY))
        return as_of_each_day(known, "userId", [F.col("ts")], ["ts", *attributes], days).withColumn("page", F.lit(PLAY_PAGE))

    def artists(self, songs: DataFrame, days: list[dt.date]) -> DataFrame:
        """Artists as of each day: anew for those whose songs landed."""
        ids, year = songs.select("artist_id").distinct(), F.col("year")
        known = self.earlier(STG_SONGS).join(ids, "artist_id", "left_semi").unionByName(songs)
        attributes = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
        best = as_of_each_day(known, "artist_id", [year.isNull(), year], ["year", *attributes], days)
        others = self.wh.read(ARTISTS).join(ids, "artist_id", "left_anti").withColumn(DAY, F.explode(F.array(*map(F.lit, days))))
        return star.build_artists(best, by=(DAY,)).unionByName(others)

    def new_songplays(self, events: DataFrame, songs: DataFrame) -> DataFrame:
        """The pairs of plays and songs in which at least one side is new, with the day that completes each."""
        new_events, new_songs = accepted(events, STG_EVENTS), accepted(songs, STG_SONGS)
        pairs = (new_events, self.earlier(STG_SONGS).unionByName(new_songs)), (self.earlier(STG_EVENTS), new_songs)
        return reduce(DataFrame.unionByName, [star.build_songplays(*pair, since=(DAY,)).drop("songplay_id") for pair in pairs])


def accepted(assessed: DataFrame, spec: TableSpec) -> DataFrame:
    return assessed.where(F.col("reason").isNull()).select(*spec.columns, DAY)


def as_of_each_day(rows: DataFrame, key: str, order: list[Column], values: list[str], days: list[dt.date]) -> DataFrame:
    """For each of ``days``, the ``values`` of each key's row that ranks highest among those brought until then.

    Rows without a day were there before.  Rows that rank equal are told apart by their values.  Each day's best
    row comes first, so that a key has no more rows than days when they are put in order."""
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*values).alias("_row"))
    in_turn = Window.partitionBy(key).orderBy(F.col(DAY).asc_nulls_first())
    held = rows.groupBy(key, DAY).agg(F.max(ranked).alias("_top")).select(
        key, F.max("_top").over(in_turn).alias("_top"), F.col(DAY).alias("_from"), F.lead(DAY).over(in_turn).alias("_until"))
    lasts = lambda day: (F.col("_from").isNull() | (day >= F.col("_from"))) & (F.col("_until").isNull() | (day < F.col("_until")))
    return held.select(key, "_top._row.*", F.explode(F.filter(F.array(*map(F.lit, days)), lasts)).alias(DAY))


def folders_by_day(spark: SparkSession, folder: str, spec: TableSpec) -> dict[dt.date, str]:
    """The folder of each day for which rows are stored."""
    try:
        files = spark.read.schema(by_day(spec).schema).parquet(folder).inputFiles()
    except AnalysisException:  # nothing was stored
        return {}
    found = {f.rsplit("/", 1)[0] for f in files}
    return {dt.date.fromisoformat(f.rsplit("=", 1)[1]): f for f in found if "=" in f.rsplit("/", 1)[1]}


def together(*steps: Callable) -> list:
    """Run steps that do not depend on each other side by side; returns their results, or raises the first failure."""
    session = SparkSession.getActiveSession()
    with ThreadPoolExecutor(len(steps)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(session)(step)) for step in steps]]


def landed_on(files: DataFrame, day: dt.date) -> DataFrame:
    """Rows whose ``arrived`` is on a UTC date, as a range that reaches the scan."""
    start = (day - dt.date(1970, 1, 1)).days * 86_400
    return files.where((F.col("arrived") >= F.timestamp_seconds(F.lit(start))) & (F.col("arrived") < F.timestamp_seconds(F.lit(start + 86_400))))


def refresh_days(wh: Warehouse, paths: list[str], lines: DataFrame, docs: DataFrame) -> DailyRefresh:
    """One refresh for each UTC date on which files landed, in order.

    What the days still to be taken in bring is worked out together, however many days that are."""
    refresh, landing_day = DailyRefresh(wh, paths), epoch_millis(F.unix_millis("arrived")).cast("date")
    days = lines.select(landing_day.alias(DAY)).union(docs.select(landing_day.alias(DAY))).distinct().orderBy(DAY).collect()
    waiting = [row[DAY] for row in days if row[DAY] not in refresh.loaded]
    if waiting:
        to_come = lambda files: files.withColumn(DAY, landing_day).where(F.col(DAY).isin(waiting))
        refresh.take_in(waiting, to_come(lines), to_come(docs))
    return refresh


def warehouse_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays after a refresh for every day on which log or song files landed."""
    paths = jf.path_list(None, tables.log_jsonpaths(spark, data_dir))
    refresh = refresh_days(Warehouse.open(spark), paths, tables.log_lines(spark, data_dir), tables.song_docs(spark, data_dir))
    return refresh.read(SONGPLAYS)
