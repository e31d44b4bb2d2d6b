"""Copies of songplays stored by song, along a curve and by day: same rows, and little read for each question."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.operators.relational import with_surrogate_ids
from starhouse.plans import layouts, maintenance
from starhouse.plans.star import time_parts
from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import SONGPLAYS, SONGS, TIME

START = "2026-01-01 00:00:00"


@pytest.fixture
def small_partitions(spark):
    """Keeps small partitions apart, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, old)


def plays(spark, n):
    """Made-up plays, one a minute: six in ten are of song S0 and a third are by listener 0."""
    i = F.col("id")
    rows = spark.range(0, n, 1, 4).select(
        F.timestamp_add("MINUTE", i, F.lit(START).cast("timestamp_ntz")).alias("start_time"),
        F.when(i % 3 == 0, 0).otherwise(i * 7919 % 500).cast("int").alias("user_id"), F.lit("free").alias("level"),
        F.concat(F.lit("S"), F.when(i % 10 < 6, 0).otherwise(i % 97)).alias("song_id"), F.lit("A").alias("artist_id"),
        F.lit(1).alias("session_id"), F.lit(None).cast("string").alias("location"), F.lit(None).cast("string").alias("user_agent"))
    return with_surrogate_ids(rows, "songplay_id")


def test_no_task_joins_all_plays_of_a_popular_song(spark, small_partitions):
    n, wh = 8000, Warehouse.open(spark, buckets=8)
    fact = plays(spark, n)
    # S0 and S1 have two records each, S96 has none.
    songs = spark.createDataFrame([(f"S{k}", f"title {k}", "A", year, 100) for k in range(96) for year in ((1999, 2001) if k < 2 else (0,))],
                                  "song_id string, title string, artist_id string, year int, duration int")
    layouts.store_by_song(wh, fact, wh.conform(songs, SONGS))
    assert [r[0] for r in wh.read(layouts.POPULAR_SONGS).select("song_id").distinct().collect()] == ["S0"]
    joined = layouts.song_join(wh)
    want = fact.join(songs, "song_id").select("songplay_id", "song_id", "title", "year")
    assert sorted(map(tuple, joined.select(want.columns).collect())) == sorted(map(tuple, want.collect()))
    per_task = joined.groupBy(F.spark_partition_id()).agg(F.countDistinct("songplay_id").alias("n")).agg(F.max("n")).first()[0]
    assert per_task <= n / 4
    in_buckets = maintenance.co_located_song_join(wh.read(maintenance.SONGPLAYS_BY_SONG), wh.read(maintenance.SONGS_BY_SONG))
    assert "Exchange" not in in_buckets._jdf.queryExecution().executedPlan().toString()


def test_frequent_values_are_never_missed(spark):
    # Value k makes up about k in 210 rows; NULL counts for nothing.
    rows = spark.range(21_000).select(F.expr("CAST(FLOOR((SQRT(8 * (id % 210) + 1) - 1) / 2) + 1 AS INT)").alias("k")).union(
        spark.range(50_000).select(F.lit(None).cast("int")))
    found = set(layouts.frequent_values(rows, "k", 20))
    assert set(range(11, 21)) <= found <= set(range(10, 21))
    assert layouts.frequent_values(rows.where("k < 0"), "k", 20) == []


def test_joined_copies_equal_the_bucketed_join(spark, sf0001):
    rows = lambda df: sorted(map(str, df.select("start_time", "song_id", "title", "year", "duration").collect()))
    assert rows(layouts.popular_song_join(spark, sf0001)) == rows(maintenance.bucketed_song_join(spark, sf0001))


def test_ranges_of_both_keys_touch_few_files(spark, tmp_path):
    fact, path = plays(spark, 20_000), str(tmp_path / "curve")
    keys = {"start_time": F.unix_date(F.to_date("start_time")) * 1440 + F.hour("start_time") * 60 + F.minute("start_time"), "user_id": F.col("user_id")}
    layouts.along_curve(fact, keys, 64).write.parquet(path)
    stored = spark.read.schema(SONGPLAYS.schema).parquet(path)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, fact.select(SONGPLAYS.columns).collect()))
    files = layouts.file_ranges(stored).collect()
    assert len(files) >= 48
    day = [f for f in files if f.from_time[:10] <= "2026-01-07" <= f.to_time[:10]]
    listener = [f for f in files if f.from_user <= 321 <= f.to_user]
    assert 0 < len(day) <= len(files) / 3 and 0 < len(listener) <= len(files) / 3


def test_curve_ranks_and_interleaves(spark):
    bounds = F.lit([10, 20, 20, 30, 40, 50, 60])
    values = [None, 9, 10, 19, 20, 35, 60, 99]
    got = spark.createDataFrame([(v,) for v in values], "v int").select(layouts.rank_among(F.col("v"), bounds, 3)).collect()
    assert [r[0] for r in got] == [0, 0, 1, 1, 3, 4, 7, 7]
    place = spark.range(1).select(layouts.curve_position([F.lit(0b101), F.lit(0b011)], 3)).first()[0]
    assert place == 0b100111


def test_rows_without_a_key_are_stored_as_they_are(spark):
    assert layouts.along_curve(plays(spark, 0), {"user_id": F.col("user_id")}).count() == 0


def test_only_folders_of_matching_days_are_read(spark, tmp_path):
    wh, fact, path = Warehouse.open(spark), plays(spark, 10 * 1440), tmp_path / "days"
    layouts.store_by_day(fact, str(path))
    wh.append(fact.select([c.alias(n) for n, c in time_parts(F.col("start_time")).items()]), TIME)
    # A file that is no Parquet, made up for this test: reading the folder of a Tuesday would fail.
    (path / "play_day=2026-01-06" / "broken.parquet").write_text("not a table")
    stored = spark.read.schema(layouts.SONGPLAYS_BY_DAY).parquet(str(path))
    got = layouts.plays_when(stored, wh.read(TIME), F.col("weekday").isin(0, 6) & (F.col("hour") == 5))
    assert "dynamicpruning" in got._jdf.queryExecution().executedPlan().toString()
    times = {r.start_time for r in got.collect()}
    assert times == {dt.datetime(2026, 1, d, 5, m) for d in (3, 4, 10) for m in range(60)}
