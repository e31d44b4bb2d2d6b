"""Incremental maintenance and stored layouts on sf0.01: appended ids, month folders,
co-located joins and range reads."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starhouse.plans import maintenance, star
from starhouse.plans.warehouse import BUCKET_SALTS, Warehouse
from starhouse.schemas import SONGPLAYS
from starhouse.session import local_path

FACT_COLS = [c for c in SONGPLAYS.columns if c != "songplay_id"]


def fact_rows(spark, folder):
    f = star.build_songplays(star.staged_events(spark, folder, plays_only=True), star.staged_songs(spark, folder))
    return sorted(map(tuple, f.select(FACT_COLS).collect()))


def test_incremental_append_continues_ids(spark, sf001):
    got = maintenance.songplays_incremental_append(spark, sf001)
    assert sorted(map(tuple, got.select(FACT_COLS).collect())) == fact_rows(spark, sf001)
    ids = got.select("songplay_id", "start_time").collect()
    assert len({r.songplay_id for r in ids}) == len(ids)
    split = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    first = got.where(F.col("start_time") < split).agg(F.max("songplay_id")).first()[0]
    second = got.where(F.col("start_time") >= split).agg(F.min("songplay_id")).first()[0]
    assert first < second


def test_month_folders_hold_their_month(spark, sf001, tmp_path):
    fact = star.build_songplays(star.staged_events(spark, sf001, plays_only=True), star.staged_songs(spark, sf001))
    path = str(tmp_path / "export")
    maintenance.export_by_month(fact, path)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.select(FACT_COLS).collect())) == fact_rows(spark, sf001)
    folders = sorted(glob.glob(os.path.join(local_path(path), "year=*", "month=*")))
    assert len(folders) >= 3
    for folder in folders:
        y, m = (int(p.split("=")[1]) for p in folder.split(os.sep)[-2:])
        part = spark.read.parquet(folder)
        assert part.where((F.year("start_time") != y) | (F.month("start_time") != m)).count() == 0
        assert part.count() == back.where((F.col("year") == y) & (F.col("month") == m)).count()
        for file in glob.glob(os.path.join(folder, "*.parquet")):
            times = pq.read_table(file, columns=["start_time"], partitioning=None).column(0).to_pylist()
            assert times == sorted(times)


def test_bucketed_join_equals_plain_join(spark, sf001):
    got = maintenance.bucketed_song_join(spark, sf001)
    events = star.staged_events(spark, sf001, plays_only=True)
    songs = star.staged_songs(spark, sf001)
    plain = star.build_songplays(events, songs).join(star.build_songs(songs), "song_id")
    columns = ["start_time", "song_id", "title", "year", "duration"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, plain.select(columns).collect()))


def test_ids_have_no_gaps_and_buckets_few_files(spark, sf001):
    wh = Warehouse.open(spark, buckets=3)
    events, songs = star.staged_events(spark, sf001, plays_only=True), star.staged_songs(spark, sf001)
    for _ in range(2):
        wh.append_with_ids(lambda start: star.build_songplays(events, songs, start), maintenance.SONGPLAYS_BY_SONG, "songplay_id")
    stored = wh.read(maintenance.SONGPLAYS_BY_SONG)
    ids = sorted(r[0] for r in stored.select("songplay_id").collect())
    assert ids == list(range(len(ids)))
    assert len(stored.inputFiles()) <= 2 * 3 * BUCKET_SALTS


def test_time_range_equals_filter(spark, sf001):
    got = maintenance.songplays_time_range(spark, sf001)
    lo, hi = maintenance.RANGE_FROM, maintenance.RANGE_TO
    rows = got.select("start_time").collect()
    assert rows and all(lo <= r.start_time < hi for r in rows)
    want = [r for r in fact_rows(spark, sf001) if lo <= r[0] < hi]
    assert len(rows) == len(want)


def test_users_merge_keeps_newer_rows_whatever_the_batch_order(spark):
    from fixtures import event, events_df
    from starhouse.plans.warehouse import Warehouse
    from starhouse.schemas import USERS
    from starhouse.sources.staging import stage_events
    early = [event(1000, "1", "free", "NextSong", "a", 1.0), event(1000, "2", "free", "NextSong", "a", 1.0)]
    late = [event(5000, "1", "paid", "NextSong", "a", 1.0), event(6000, "3", "paid", "NextSong", "a", 1.0)]
    for order in ([early, late], [late, early]):
        wh = Warehouse.open(spark)
        for batch in order:
            maintenance.upsert_users(wh, stage_events(events_df(spark, batch)))
        assert sorted((r.user_id, r.level) for r in wh.read(USERS).collect()) == [(1, "paid"), (2, "free"), (3, "paid")]
