"""Star builders on hand-built rows: ties, NULL order, rounding, fan-out, calendar edges,
guards and repeated loads."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from fixtures import EVENTS, event, events_df, songs_df, write_inputs
from starhouse.operators.reconcile import reconcile, star_checks
from starhouse.plans import star
from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import SONGPLAYS, STAR_TABLES, STG_EVENTS, STG_SONGS, USERS
from starhouse.sources.staging import stage_events, stage_songs


@pytest.fixture()
def staged(spark):
    return stage_events(events_df(spark)), stage_songs(songs_df(spark))


def test_users_take_newest_play(spark, staged):
    ev, _ = staged
    rows = {r.user_id: r.level for r in star.build_users(ev).collect()}
    assert rows[1] == "paid"
    assert rows[2] in ("free", "paid")          # two plays share the newest ts
    assert set(rows) == {1, 2}


def test_artists_highest_year_with_null_first(spark, staged):
    _, so = staged
    rows = {r.artist_id: r for r in star.build_artists(so).collect()}
    assert (rows["A1"].name, rows["A1"].latitude, rows["A1"].longitude) == ("Ann & Co", Decimal("-13"), Decimal("-77"))
    assert (rows["A2"].name, rows["A2"].latitude, rows["A2"].longitude) == ("Bo Trio", Decimal("42"), Decimal("12"))
    assert rows["A3"].name in ("Cy", "Cy Band") and rows["A3"].latitude is None


def test_songs_distinct_then_narrowed(spark, staged):
    _, so = staged
    got = sorted((r.song_id, int(r.duration)) for r in star.build_songs(so).collect())
    assert got == [("S1", 219), ("S2", 180), ("S3", 219), ("S4", 99), ("S4", 99), ("S5", 60), ("S6", 61)]


def test_time_parts_iso_week_and_sunday_zero(spark, staged):
    ev, _ = staged
    got = sorted((r.year, r.month, r.day, r.hour, r.week, r.weekday) for r in star.build_time(ev).collect())
    assert got == [(2018, 12, 30, 0, 52, 0), (2018, 12, 31, 0, 1, 1), (2019, 1, 1, 0, 1, 2), (2021, 1, 1, 23, 53, 5)]


def test_songplays_fan_out_and_rounding(spark, staged):
    ev, so = staged
    fact = star.build_songplays(ev, so).collect()
    assert sorted((r.user_id, r.level, r.song_id) for r in fact) == [
        (1, "free", "S1"), (1, "free", "S3"), (1, "paid", "S2"), (1, "paid", "S2")]
    assert len({r.songplay_id for r in fact}) == 4
    assert {r.start_time for r in fact} >= {dt.datetime(2018, 12, 30, 0, 0)}


def test_reconciliation_of_fixture(spark, staged):
    ev, so = staged
    report = reconcile(star_checks(ev, so, star.build_users(ev), star.build_artists(so), star.build_songs(so),
                                   star.build_time(ev), star.build_songplays(ev, so))).collect()
    assert [(r.source, r.target, r.diff) for r in report] == [(2, 2, 0), (3, 3, 0), (6, 7, -1), (4, 4, 0), (4, 4, 0)]


def test_epoch_registration_and_zone_independence(spark):
    rows = [event(1546128000000, "1", "free", "Home", registration=1540919166796.0)]
    out = stage_events(events_df(spark, rows)).first()
    assert out.registration == dt.datetime(2018, 10, 30, 17, 6, 6, 796000)
    assert out.ts == dt.datetime(2018, 12, 30, 0, 0)


@pytest.mark.parametrize("bad", [
    event(1, "abc", "free", "Home"),
    event(1, "1", "free", "NextSong", "x", 12345678901234.5),
    event(1, "1", "free", "Home", userAgent="a" * 257),
    event(1, "1", "free", "Home", itemInSession=1 << 40),
])
def test_staging_load_rejects_whole_batch(spark, bad):
    wh = Warehouse.open(spark)
    with pytest.raises(PySparkException):
        wh.append(stage_events(events_df(spark, EVENTS + [bad])), STG_EVENTS)
    assert wh.count(STG_EVENTS) == 0


def test_width_counts_bytes_not_characters(spark):
    wh = Warehouse.open(spark)
    with pytest.raises(PySparkException):
        wh.append(stage_events(events_df(spark, [event(1, "1", "free", "Home", song="é" * 129)])), STG_EVENTS)
    wh.append(stage_events(events_df(spark, [event(1, "1", "free", "Home", song="é" * 128)])), STG_EVENTS)
    assert wh.count(STG_EVENTS) == 1


def test_users_fail_on_null_listener_and_wide_gender(spark):
    wh = Warehouse.open(spark)
    null_play = events_df(spark, EVENTS + [event(1, None, "free", "NextSong", "x", 1.0)])
    with pytest.raises(PySparkException):
        wh.append(star.build_users(stage_events(null_play)), USERS)
    wide = events_df(spark, [event(5, "3", "free", "NextSong", "x", 1.0, gender="XY")])
    with pytest.raises(PySparkException):
        wh.append(star.build_users(stage_events(wide)), USERS)
    assert wh.count(USERS) == 0


def test_time_fails_on_null_ts(spark):
    with pytest.raises(PySparkException):
        star.build_time(stage_events(events_df(spark, EVENTS + [event(None, "1", "free", "Home")]))).collect()


def test_load_twice_without_reset_and_reset_twice(spark):
    wh = Warehouse.open(spark)
    wh.reset()
    for _ in range(2):
        star.load_staging(wh, events_df(spark), songs_df(spark))
        star.populate(wh)
    assert wh.count(STG_EVENTS) == 12 and wh.count(STG_SONGS) == 16
    ids = [r.songplay_id for r in wh.read(SONGPLAYS).collect()]
    assert len(ids) == 4 + 16 and len(set(ids)) == 20
    wh.reset()
    wh.reset()
    assert all(wh.count(t) == 0 for t in STAR_TABLES)


def test_star_load_job_on_written_inputs(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path))
    counts = {r.table_name: r.row_count for r in star.star_load(spark, folder).collect()}
    assert counts == {"users": 2, "artists": 3, "time": 4, "songs": 7, "songplays": 4}
