"""Copies of the songplays fact stored for one way of reading it.

* :func:`store_by_song`: bucketed by song for joins without a shuffle, with very popular songs
  kept apart, so that no task reads all plays of one song.
* :func:`along_curve`: ordered by time and listener at once, so that a range of either touches few files.
* :func:`store_by_day`: one folder per day of play, so that a condition on the calendar picks the folders to read.

All are made from the whole stored fact, which stays as it is.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.columns import epoch, format_ts
from starhouse.plans import star
from starhouse.plans.maintenance import SONGPLAYS_BY_SONG, SONGS_BY_SONG, co_located_song_join
from starhouse.plans.warehouse import Warehouse, in_key_order
from starhouse.schemas import SONGPLAYS, SONGS, TIME
from starhouse.session import fresh_folder

# ---- by song, popular songs apart ---------------------------------------------------

POPULAR_SONGPLAYS = dataclasses.replace(SONGPLAYS, name="songplays_of_popular_songs")
POPULAR_SONGS = dataclasses.replace(SONGS, name="popular_songs")
#: A song is popular if its plays fill this part of an even bucket.
BUCKET_PART = 4
#: Values that the sketch tracks for each one that may be frequent; its counts are then off by less than a quarter of the limit.
TRACKED = 16
#: Most values that Spark's sketch can track.
SKETCH_SIZE = 1_000_000


def frequent_values(rows: DataFrame, column: str, most: int) -> list:
    """Values that make up at least one in ``most`` of all rows, from a sketch merged across tasks.

    None of them is missed.  A few just below the limit may come along, and never more than 2 * ``most`` values."""
    sketch = F.expr(f"approx_top_k(`{column}`, {2 * most}, {TRACKED * most})")
    top = rows.where(F.col(column).isNotNull()).agg(sketch.alias("top"), F.count(F.lit(1)).alias("n")).first()
    return [item["item"] for item in top["top"] or [] if item["count"] * most >= top["n"]]


def store_by_song(wh: Warehouse, fact: DataFrame, songs: DataFrame) -> None:
    """Store songplays and songs for :func:`song_join`: in buckets, except for the popular songs."""
    popular = F.col("song_id").isin(frequent_values(fact, "song_id", min(BUCKET_PART * wh.buckets, SKETCH_SIZE // TRACKED)))
    wh.replace({SONGPLAYS_BY_SONG: fact.where(~popular), POPULAR_SONGPLAYS: fact.where(popular),
                SONGS_BY_SONG: songs.where(~popular), POPULAR_SONGS: songs.where(popular)})


def song_join(wh: Warehouse) -> DataFrame:
    """Each play with every songs row of its id.  Buckets meet without a shuffle.  Plays of popular songs
    are read in pieces of any file, and the few songs rows they need go to each of them if they are small."""
    popular = wh.read(POPULAR_SONGPLAYS).select("songplay_id", "start_time", "song_id").join(
        wh.read(POPULAR_SONGS).select("song_id", "title", "year", "duration"), "song_id")
    return co_located_song_join(wh.read(SONGPLAYS_BY_SONG), wh.read(SONGS_BY_SONG)).unionByName(popular)


def popular_song_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays joined with songs from copies stored by song, whatever share of all plays one song has."""
    wh = Warehouse.open(spark)
    songs = star.staged_songs(spark, data_dir)
    store_by_song(wh, stored_fact(wh, star.staged_events(spark, data_dir, plays_only=True), songs), star.build_songs(songs))
    return song_join(wh)


def stored_fact(wh: Warehouse, events: DataFrame, songs: DataFrame) -> DataFrame:
    """The songplays of staged events, stored in ``wh``."""
    wh.append_with_ids(lambda start: star.build_songplays(events, songs, start), SONGPLAYS, "songplay_id")
    return wh.read(SONGPLAYS)


# ---- by time and listener at once -----------------------------------------------------

#: Bits of each key in the place on the curve: 256 ranges of about equally many rows.
CURVE_BITS = 8


def rank_among(value: Column, bounds: Column, bits: int) -> Column:
    """How many of the 2**bits - 1 ascending ``bounds`` are at most ``value``, by binary search; 0 for NULL."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(bits))])
    return F.aggregate(steps, F.lit(0), lambda rank, step: F.when(value >= F.element_at(bounds, rank + step), rank + step).otherwise(rank))


def curve_position(ranks: list[Column], bits: int) -> Column:
    """Place on the Z-order curve: the bits of all ranks, interleaved from the highest down."""
    place = F.lit(0)
    for b in reversed(range(bits)):
        for rank in ranks:
            place = F.shiftleft(place, 1).bitwiseOR(F.shiftright(rank, b).bitwiseAND(F.lit(1)))
    return place


def along_curve(rows: DataFrame, keys: dict[str, Column], partitions: int | None = None, bits: int = CURVE_BITS) -> DataFrame:
    """Rows dealt into ranges of the curve over ``keys``, given as name and numeric value.

    The values are replaced by their ranks among quantiles, so that uneven keys still fill the curve evenly."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    quantiles = rows.agg(*[F.percentile_approx(value, shares).alias(name) for name, value in keys.items()]).first()
    if any(quantiles[name] is None for name in keys):
        return rows
    ranks = [rank_among(value, F.lit(quantiles[name]), bits) for name, value in keys.items()]
    return in_key_order(rows.withColumn("_place", curve_position(ranks, bits)), ["_place"], partitions).drop("_place")


def file_ranges(stored: DataFrame) -> DataFrame:
    """One row per file of songplays: its rows, and the times and listeners between which they lie."""
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("start_time").alias("from_time"), F.max("start_time").alias("to_time"),
        F.min("user_id").alias("from_user"), F.max("user_id").alias("to_user"), F.count(F.lit(1)).alias("row_count"))
    return files.select(F.row_number().over(Window.orderBy("from_time", "from_user", "file")).alias("part"),
                        format_ts(F.col("from_time")).alias("from_time"), format_ts(F.col("to_time")).alias("to_time"),
                        "from_user", "to_user", "row_count")


def songplays_curve_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores songplays in the order of a curve over time and listener, and lists what each file spans."""
    wh, path = Warehouse.open(spark), fresh_folder(spark, "songplays_by_time_and_listener")
    fact = stored_fact(wh, star.staged_events(spark, data_dir, plays_only=True), star.staged_songs(spark, data_dir))
    keys = {"start_time": F.timestamp_diff("SECOND", epoch(), F.col("start_time")), "user_id": F.col("user_id")}
    along_curve(fact, keys, int(spark.conf.get("spark.sql.shuffle.partitions"))).write.parquet(path)
    return file_ranges(spark.read.schema(SONGPLAYS.schema).parquet(path))


# ---- by day of play -------------------------------------------------------------------

SONGPLAYS_BY_DAY = T.StructType([*SONGPLAYS.schema.fields, T.StructField("play_day", T.DateType())])


def store_by_day(fact: DataFrame, path: str) -> DataFrame:
    """Store songplays with one folder per day of play and return them as stored.  A busy day is written by several tasks."""
    fact.withColumn("play_day", F.to_date("start_time")).hint("rebalance", "play_day").write.partitionBy("play_day").parquet(path)
    return fact.sparkSession.read.schema(SONGPLAYS_BY_DAY).parquet(path)


def plays_when(by_day: DataFrame, time: DataFrame, condition: Column) -> DataFrame:
    """Songplays whose row of the ``time`` dimension meets ``condition``.

    The days on which any time meets it are found first, and only their folders are read.  There
    is one row per day, so they can go to every task."""
    moments = time.where(condition).select("start_time")
    days = moments.select(F.to_date("start_time").alias("play_day")).distinct()
    return by_day.join(F.broadcast(days), "play_day", "left_semi").join(moments.distinct(), "start_time", "left_semi").select(*SONGPLAYS.columns)


def weekend_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays of Saturdays and Sundays, read from the folders of those days alone."""
    wh = Warehouse.open(spark)
    wh.append(star.build_time(star.staged_events(spark, data_dir)), TIME)
    fact = stored_fact(wh, star.staged_events(spark, data_dir, plays_only=True), star.staged_songs(spark, data_dir))
    return plays_when(store_by_day(fact, fresh_folder(spark, "songplays_by_day")), wh.read(TIME), F.col("weekday").isin(0, 6))
