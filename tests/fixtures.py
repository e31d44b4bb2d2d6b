"""Small hand-built inputs with the awkward cases: ties, NULL order, rounding at the
fifth decimal, duplicates, fan-out, logged-out rows and year boundaries."""

from __future__ import annotations

from starhouse.schemas import ACTIVITY_LOG, SONG_CATALOG

SONG_COLS = SONG_CATALOG.fieldNames()
EVENT_COLS = ACTIVITY_LOG.fieldNames()


def song(song_id, title, duration, year, artist_id, artist_name, lat=None, lon=None, location=None):
    return dict(artist_id=artist_id, artist_latitude=lat, artist_location=location, artist_longitude=lon,
                artist_name=artist_name, duration=duration, num_songs=1, song_id=song_id, title=title, year=year)


def event(ts, user_id, level, page, song=None, length=None, **extra):
    row = dict(artist=None, auth="Logged In" if user_id else "Logged Out", firstName=None, gender=None,
               itemInSession=0, lastName=None, length=length, level=level, location=None, method="PUT",
               page=page, registration=None, sessionId=1, song=song, status=200, ts=ts, userAgent=None,
               userId=user_id)
    row.update(extra)
    return row


SONGS = [
    song("S1", "Blue Sky", 218.5, 1999, "A1", "Ann", 59.91273, 10.74609),
    song("S2", "Red Rain", 180.49999, 2005, "A1", "Ann & Co", -12.5, -77.04275),
    song("S2", "Red Rain", 180.49999, 2005, "A1", "Ann & Co", -12.5, -77.04275),
    song("S3", "BLUE SKY", 218.5, 0, "A2", "Bo"),
    song("S4", "Night", 99.1, None, "A2", "Bo Trio", 41.9, 12.49637),
    song("S4", "Night", 99.2, None, "A2", "Bo Trio", 41.9, 12.49637),
    song("S5", "Dawn", 60.0, 0, "A3", "Cy"),
    song("S6", "Dusk", 61.0, 0, "A3", "Cy Band"),
]

EVENTS = [
    event(1546128000000, "1", "free", "NextSong", "blue sky", 218.5),
    event(1546214400123, "1", "paid", "NextSong", "Red Rain", 180.499985),
    event(1546300800000, "1", "free", "Home"),
    event(1546300800000, "2", "free", "NextSong", "Night", 99.10001),
    event(1546300800000, "2", "paid", "NextSong", "Unknown", 10.0),
    event(1609545599999, "", "free", "Home"),
]


def frame(spark, rows, schema):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def songs_df(spark, rows=SONGS):
    return frame(spark, rows, SONG_CATALOG)


def events_df(spark, rows=EVENTS):
    return frame(spark, rows, ACTIVITY_LOG)


def write_inputs(spark, folder, events=EVENTS, songs=SONGS) -> str:
    events_df(spark, events).coalesce(1).write.parquet(f"{folder}/activity_log.parquet")
    songs_df(spark, songs).coalesce(1).write.parquet(f"{folder}/song_catalog.parquet")
    return folder
