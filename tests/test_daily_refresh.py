"""Daily refreshes against one run over all files, with songs that land after their plays."""

import datetime as dt
import json

import pytest

from fixtures import EVENTS, SONGS, event, song
from starhouse.plans import daily_refresh, raw_etl, star
from starhouse.plans.daily_refresh import GROWING, DailyRefresh, landed_on, refresh_days
from starhouse.plans.ingest import LOG_QUARANTINE, SONG_QUARANTINE
from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import ALL_TABLES, SONGPLAYS, STG_EVENTS, USERS

PATHS = [f"$['{c}']" for c in STG_EVENTS.columns]
TABLES = (*ALL_TABLES, LOG_QUARANTINE, SONG_QUARANTINE)
T0 = 1546128000000
DAYS = [dt.date(2026, 1, d) for d in (1, 2, 5)]


def arrived(day, hour=23):
    return dt.datetime(day.year, day.month, day.day, hour, 30, tzinfo=dt.timezone.utc)


def raw_files(spark):
    """Log lines and song documents made up for the test, which land over three days."""
    late = [event(T0 + 5, "2", "free", "NextSong", "Dawn", 60.0), event(T0, "1", "late", "NextSong", "Dawn", 60.0),
            event(1546300800000, "2", "zzz", "NextSong", "Night", 99.1),  # as new as the play behind the stored listener
            event(T0 + 9, "3", "free", "NextSong", "Late Song", 5.0), event(T0 + 9, None, "free", "NextSong", "Dawn", 60.0)]
    lines = [(f"log{k % 3}", k, arrived(DAYS[k % 3], k % 24), json.dumps(e)) for k, e in enumerate(EVENTS + late)]
    lines += [("log1", 90, arrived(DAYS[1]), "{broken"), ("log2", 91, arrived(DAYS[2]), " ")]
    songs = SONGS + [song("S7", "Late Song", 5.0, 2001, "A3", "Cy Late"), song("S5", "Dawn", 60.2, 0, "A3", "Cy")]
    docs = [(f"song{k}", arrived(DAYS[k * 3 // len(songs)], 0), json.dumps(s)) for k, s in enumerate(songs)]
    docs.append(("song90", arrived(DAYS[2]), "[]"))
    return (spark.createDataFrame(lines, "src_file string, line_no long, arrived timestamp, line string"),
            spark.createDataFrame(docs, "src_file string, arrived timestamp, body string"))


def rows(read, spec, ids=False):
    return sorted(map(repr, read(spec).select([c for c in spec.columns if ids or c != "songplay_id"]).collect()))


def refreshed(refresh, ids=False):
    return {t.name: rows(refresh.read if t in GROWING else refresh.wh.read, t, ids) for t in TABLES}


@pytest.fixture(scope="module")
def whole(spark):
    wh = Warehouse.open(spark)
    wh.reset()
    lines, docs = raw_files(spark)
    raw_etl.load_raw(wh, lines, PATHS, docs)
    star.populate(wh, counts=False)
    return {t.name: rows(wh.read, t) for t in TABLES}


def test_days_add_up_to_one_run_and_a_repeated_day_changes_nothing(spark, whole):
    refresh = refresh_days(Warehouse.open(spark), PATHS, *raw_files(spark))
    assert refreshed(refresh) == whole
    ids = [r.songplay_id for r in refresh.read(SONGPLAYS).collect()]
    assert len(set(ids)) == len(ids) > 0
    before = refreshed(refresh, ids=True)
    again = refresh_days(refresh.wh, PATHS, *raw_files(spark))
    assert refreshed(again, ids=True) == before


def test_stored_rows_keep_their_ids_and_a_stopped_day_is_made_good(spark, whole, monkeypatch):
    lines, docs = raw_files(spark)
    refresh = DailyRefresh(Warehouse.open(spark), PATHS)
    held = set()
    for day in DAYS:
        files = landed_on(lines, day), landed_on(docs, day)
        with monkeypatch.context() as m:
            # Everything is written but the note that the day is done.
            m.setattr(Warehouse, "append", lambda self, df, spec, f=Warehouse.append: stop() if spec is daily_refresh.LOADED_DAYS else f(self, df, spec))
            with pytest.raises(OSError):
                refresh.run(day, *files)
        refresh = DailyRefresh(refresh.wh, PATHS)
        assert refresh.run(day, *files) and not refresh.run(day, *files)
        now = set(rows(refresh.read, SONGPLAYS, ids=True))
        assert held <= now
        held = now
    assert refreshed(refresh) == whole


def stop():
    raise OSError("stopped")


def test_a_day_without_files(spark):
    lines, docs = raw_files(spark)
    refresh = DailyRefresh(Warehouse.open(spark), PATHS)
    assert refresh.run(dt.date(2026, 1, 3), lines.limit(0), docs.limit(0))
    assert refresh.wh.count(USERS) == 0 and refresh.read(SONGPLAYS).count() == 0


def test_each_waiting_day_adds_hardly_any_jobs(spark):
    """Line and song made up for the test, which land anew on each day."""
    def jobs(days):
        landed = [arrived(dt.date(2026, 2, d + 1)) for d in range(days)]
        lines = spark.createDataFrame([(f"log{k}", 1, t, json.dumps(event(T0 + k, "1", "free", "NextSong", "Dawn", 60.0))) for k, t in enumerate(landed)],
                                      "src_file string, line_no long, arrived timestamp, line string")
        docs = spark.createDataFrame([(f"song{k}", t, json.dumps(song(f"S{k}", "Dawn", 60.0, 2001, "A3", "Cy"))) for k, t in enumerate(landed)],
                                     "src_file string, arrived timestamp, body string")
        group = f"refresh of {days} days"
        spark.sparkContext.setJobGroup(group, group)
        try:
            refresh = refresh_days(Warehouse.open(spark), PATHS, lines, docs)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert refresh.read(SONGPLAYS).count() == days * days and refresh.wh.count(USERS) == 1
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(8) - jobs(2) <= 6 * 3
