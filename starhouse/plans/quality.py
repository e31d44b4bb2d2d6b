"""Data-quality jobs: reconciliation, key audits, width audit, match diagnostics,
catalog consistency, duplicate deliveries and column profiles.

Each job takes ``(spark, data_dir)``.  Star tables are built lazily from the folder's
inputs exactly as the warehouse would store them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.columns import upper_key
from starhouse.operators.constraints import duplicate_keys, orphans, width_violations
from starhouse.operators.reconcile import reconcile, star_checks
from starhouse.plans import star
from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import (
    ACTIVITY_LOG, ARTISTS, PLAY_PAGE, SONG_CATALOG, SONGPLAYS, SONGS, STG_EVENTS, STG_SONGS,
    TEXT_BYTES, TIME, USERS,
)
from starhouse.sources import tables
from starhouse.sources.staging import stage_events, stage_songs


def star_frames(spark: SparkSession, data_dir: str, guarded: bool = True) -> dict[str, DataFrame]:
    """Staged inputs and the five star tables of a folder, as lazy DataFrames."""
    events = star.staged_events(spark, data_dir)
    play_events = star.staged_events(spark, data_dir, plays_only=True)
    songs = star.staged_songs(spark, data_dir)
    return {
        "stg_events": events, "stg_songs": songs,
        "users": star.build_users(play_events, guarded), "artists": star.build_artists(songs, guarded),
        "time": star.build_time(events, guarded), "songs": star.build_songs(songs, guarded),
        "songplays": star.build_songplays(play_events, songs, guarded=guarded),
    }


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five staging-versus-star counts with their differences."""
    f = star_frames(spark, data_dir)
    return reconcile(star_checks(f["stg_events"], f["stg_songs"], f["users"], f["artists"],
                                 f["songs"], f["time"], f["songplays"]))


def warehouse_etl_run(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The whole job: reset the seven tables, stage both inputs, populate the star in
    order and report the reconciliation of the stored tables.  A failing step raises
    and stops the job; tables written before it stay written."""
    wh = Warehouse.open(spark, database)
    wh.reset()
    star.load_staging(wh, tables.activity_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    star.populate(wh, counts=False)
    report = reconcile(star_checks(*(wh.read(s) for s in (STG_EVENTS, STG_SONGS, USERS, ARTISTS, SONGS, TIME, SONGPLAYS))))
    return spark.createDataFrame(report.collect(), report.schema)


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared key values occurring more than once in each star table, NULL included."""
    f = star_frames(spark, data_dir, guarded=False)
    parts = [duplicate_keys(f[spec.name], spec.name, spec.key[0])
             for spec in (USERS, ARTISTS, SONGS, TIME, SONGPLAYS)]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays rows whose user, song, artist or start time is missing from its dimension."""
    f = star_frames(spark, data_dir)
    # Materialised once: its ids are fixed for all four checks, and it is built once.
    fact = f["songplays"].select("songplay_id", "user_id", "song_id", "artist_id", "start_time").checkpoint(eager=True)
    parts = [
        orphans(fact, "user_id", f["users"], "user_id", "songplay_id"),
        orphans(fact, "song_id", f["songs"], "song_id", "songplay_id"),
        orphans(fact, "artist_id", f["artists"], "artist_id", "songplay_id"),
        orphans(fact, "start_time", f["time"], "start_time", "songplay_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def width_violation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values too wide for their warehouse columns, found before a load fails."""
    activity = tables.activity_log(spark, data_dir)
    catalog = tables.song_catalog(spark, data_dir)
    a_cols = [(f.name, TEXT_BYTES) for f in ACTIVITY_LOG.fields if isinstance(f.dataType, T.StringType)]
    s_cols = [(f.name, TEXT_BYTES) for f in SONG_CATALOG.fields if isinstance(f.dataType, T.StringType)]
    gender = ("gender", USERS.widths["gender"])
    a = width_violations(activity, "activity_log", a_cols + [gender],
                         {gender: F.col("page") == PLAY_PAGE})
    s = width_violations(catalog, "song_catalog", s_cols)
    return a.unionByName(s)


def _play_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays pre-aggregated to (song, rounded length) with their play counts."""
    p = tables.activity_log(spark, data_dir).where(F.col("page") == PLAY_PAGE)
    p = stage_events(p.select("song", "length"))
    return p.groupBy("song", "length").agg(F.count(F.lit(1)).alias("plays"))


def _record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    c = stage_songs(tables.song_catalog(spark, data_dir).select("title", "duration", "song_id"))
    return c.select(upper_key(F.col("title")).alias("title_key"), F.col("duration").alias("duration_key"), "song_id")


def play_match_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays counted by why they do or do not match the catalog."""
    keys = _play_keys(spark, data_dir)
    rec = _record_keys(spark, data_dir)
    pairs = rec.select("title_key", "duration_key").distinct().withColumn("_pair", F.lit(True))
    titles = rec.select("title_key").distinct().withColumn("_title", F.lit(True))
    trimmed = F.regexp_replace(F.col("song"), r"^\s+|\s+$", "")
    k = keys.select("song", "length", "plays",
                    upper_key(F.col("song")).alias("tk"), upper_key(trimmed).alias("tk_trim"))
    exact = pairs.select(F.col("title_key").alias("tk"), F.col("duration_key").alias("length"), F.col("_pair").alias("m"))
    trim = pairs.select(F.col("title_key").alias("tk_trim"), F.col("duration_key").alias("length"), F.col("_pair").alias("b"))
    tit = titles.select(F.col("title_key").alias("tk"), F.col("_title").alias("t"))
    j = (k.join(exact, ["tk", "length"], "left").join(trim, ["tk_trim", "length"], "left").join(tit, ["tk"], "left"))
    outcome = (F.when(F.col("song").isNull() | F.col("length").isNull(), "unknown_title")
                .when(F.col("m"), "matched").when(F.col("b"), "blank_mismatch")
                .when(F.col("t"), "duration_mismatch").otherwise("unknown_title"))
    per = j.groupBy(outcome.alias("outcome")).agg(F.sum("plays").alias("plays"))
    total = F.sum("plays").over(Window.partitionBy())
    return per.select("outcome", F.col("plays").cast("bigint"), (F.col("plays") / total).alias("share"))


def catalog_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play keys matching several catalog records, and the fact rows that adds."""
    rec = (_record_keys(spark, data_dir).groupBy("title_key", "duration_key")
           .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("song_id").alias("song_ids"))
           .where(F.col("records") >= 2))
    p = (_play_keys(spark, data_dir).select(upper_key(F.col("song")).alias("title_key"),
                                            F.col("length").alias("duration_key"), "plays")
         .groupBy("title_key", "duration_key").agg(F.sum("plays").alias("plays")))
    j = rec.join(p, ["title_key", "duration_key"], "inner")
    return j.select("title_key", "duration_key", "records", "song_ids", F.col("plays").cast("bigint"),
                    (F.col("plays") * (F.col("records") - 1)).cast("bigint").alias("extra_rows"))


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids whose catalog records disagree on title, artist, year or duration."""
    c = stage_songs(tables.song_catalog(spark, data_dir).select("song_id", "title", "artist_id", "year", "duration"))
    per_tuple = c.groupBy("song_id", "title", "artist_id", "year", "duration").agg(F.count(F.lit(1)).alias("n"))
    out = per_tuple.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("records"),
        F.count_distinct("duration").alias("durations"), F.count_distinct("year").alias("years"))
    return out.where(F.col("versions") >= 2).select(
        "song_id", "versions", F.col("records").cast("bigint"), "durations", "years")


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose name differs between their catalog records, with every spelling."""
    c = tables.song_catalog(spark, data_dir)
    per = c.groupBy("artist_id").agg(
        F.array_sort(F.collect_set("artist_name")).alias("names"), F.count(F.lit(1)).alias("records"))
    return per.select("artist_id", F.size("names").cast("bigint").alias("variants"), "names", "records") \
              .where(F.col("variants") >= 2)


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical activity_log rows (all 18 columns equal, NULLs equal)."""
    a = tables.activity_log(spark, data_dir)
    g = a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return g.select("sessionId", "itemInSession", "ts", "page", "userId", "copies")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity_log column: rows, NULLs, empty strings and distinct values.

    Columns are unpivoted to (column, value text) and counted per value first, so the
    distinct counts of all columns take two aggregations with partial combining
    instead of one wide expansion per column."""
    a = tables.activity_log(spark, data_dir)
    cells = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
                               F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                               F.col(f.name).cast("string").alias("value"))
                      for i, f in enumerate(a.schema.fields)])
    per_value = (a.select(F.inline(cells))
                  .groupBy("pos", "column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n")))
    prof = per_value.groupBy("pos", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("is_text") & (F.col("value") == ""), F.col("n")).otherwise(0)).alias("empties"),
        F.count("value").alias("distinct_values"))
    return prof.orderBy("pos").select("column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
                                      F.col("empties").cast("bigint"), F.col("distinct_values").cast("bigint"))
