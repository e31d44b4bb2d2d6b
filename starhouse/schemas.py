"""Table specifications for the staging tables and the star schema.

A :class:`TableSpec` holds everything the jobs need to know about a table: its
columns and types, the byte widths of its text columns, the columns that may not be
NULL, its declared key and its storage layout (bucketing and sort order).  DDL,
conversions, guards and audits are all driven from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Width of unsized warehouse text columns, in UTF-8 bytes.
TEXT_BYTES = 256
# Scale of the staging decimals and of the narrowed (bare numeric) star columns.
STAGING_DECIMAL = T.DecimalType(18, 5)
NARROW_DECIMAL = T.DecimalType(18, 0)
# Page value that marks a song play.
PLAY_PAGE = "NextSong"


@dataclass(frozen=True, eq=False)
class TableSpec:
    name: str
    schema: T.StructType
    widths: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def width(self, column: str) -> int | None:
        if column in self.widths:
            return self.widths[column]
        if isinstance(self.schema[column].dataType, T.StringType):
            return TEXT_BYTES
        return None

    def ddl_columns(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L, TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()

STG_EVENTS = TableSpec(
    "stg_events",
    _struct([
        ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
        ("lastName", S), ("length", STAGING_DECIMAL), ("level", S), ("location", S),
        ("method", S), ("page", S), ("registration", TS), ("sessionId", I), ("song", S),
        ("status", I), ("ts", TS), ("userAgent", S), ("userId", I),
    ]),
)

STG_SONGS = TableSpec(
    "stg_songs",
    _struct([
        ("artist_id", S), ("artist_latitude", STAGING_DECIMAL), ("artist_location", S),
        ("artist_longitude", STAGING_DECIMAL), ("artist_name", S), ("duration", STAGING_DECIMAL),
        ("num_songs", I), ("song_id", S), ("title", S), ("year", I),
    ]),
)

SONGPLAYS = TableSpec(
    "songplays",
    _struct([
        ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S), ("song_id", S),
        ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
    ]),
    required=("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id"),
    key=("songplay_id",),
    sort_by=("start_time",),
)

USERS = TableSpec(
    "users",
    _struct([("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)]),
    widths={"gender": 1},
    required=("user_id",),
    key=("user_id",),
    sort_by=("user_id",),
)

# Time of each listener's newest play behind the users table, so merges can tell which
# of two plays is newer (the users table itself keeps no time).
USERS_LAST_PLAY = TableSpec("users_last_play", _struct([("user_id", I), ("last_play", TS)]))

SONGS = TableSpec(
    "songs",
    _struct([("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", NARROW_DECIMAL)]),
    required=("song_id",),
    key=("song_id",),
    sort_by=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    _struct([
        ("artist_id", S), ("name", S), ("location", S),
        ("latitude", NARROW_DECIMAL), ("longitude", NARROW_DECIMAL),
    ]),
    required=("artist_id",),
    key=("artist_id",),
    sort_by=("artist_id",),
)

TIME = TableSpec(
    "time",
    _struct([
        ("start_time", TS), ("hour", I), ("day", I), ("week", I),
        ("month", I), ("year", I), ("weekday", I),
    ]),
    required=("start_time",),
    key=("start_time",),
    sort_by=("start_time",),
)

STAR_TABLES = (USERS, ARTISTS, TIME, SONGS, SONGPLAYS)
STAGING_TABLES = (STG_EVENTS, STG_SONGS)
ALL_TABLES = STAGING_TABLES + STAR_TABLES

# Layout of the raw app-log lines and song documents as they land.
LOG_LINES = _struct([
    ("src_file", S), ("line_no", L), ("arrived", T.TimestampType()), ("line", S),
])
SONG_DOCS = _struct([("src_file", S), ("arrived", T.TimestampType()), ("body", S)])

# Parsed app-log records and song records as they come from the app's JSON.
ACTIVITY_LOG = _struct([
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", L),
    ("lastName", S), ("length", T.DoubleType()), ("level", S), ("location", S),
    ("method", S), ("page", S), ("registration", T.DoubleType()), ("sessionId", L),
    ("song", S), ("status", L), ("ts", L), ("userAgent", S), ("userId", S),
])
SONG_CATALOG = _struct([
    ("artist_id", S), ("artist_latitude", T.DoubleType()), ("artist_location", S),
    ("artist_longitude", T.DoubleType()), ("artist_name", S), ("duration", T.DoubleType()),
    ("num_songs", L), ("song_id", S), ("title", S), ("year", L),
])
