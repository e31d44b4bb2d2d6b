"""Audits on inputs with planted violations, so that their results are not empty."""

from pyspark.sql import functions as F

from fixtures import EVENTS, SONGS, event, events_df, song, songs_df, write_inputs
from starhouse.operators.constraints import duplicate_keys, orphans
from starhouse.plans import quality, star
from starhouse.sources.staging import stage_events, stage_songs


def test_width_audit_counts_bytes(spark, tmp_path):
    events = EVENTS + [event(1, "9", "free", "NextSong", "é" * 200, 1.0, gender="XY"),     # 400 bytes, wide gender
                       event(2, "9", "free", "Home", gender="XY"),                           # not a play: gender ok
                       event(3, "9", "free", "Home", userAgent="a" * 300)]
    songs = SONGS + [song("S9", "t", 1.0, 2000, "A9", "n", location="ü" * 129)]            # 258 bytes
    folder = write_inputs(spark, str(tmp_path), events, songs)
    got = {(r.table_name, r.column_name, r.limit_bytes): (r.violations, r.max_bytes)
           for r in quality.width_violation_audit(spark, folder).collect()}
    assert got == {("activity_log", "song", 256): (1, 400), ("activity_log", "gender", 1): (1, 2),
                   ("activity_log", "userAgent", 256): (1, 300), ("song_catalog", "artist_location", 256): (1, 258)}


def test_key_audits_report_planted_violations(spark):
    ev, so = stage_events(events_df(spark)), stage_songs(songs_df(spark))
    fact = star.build_songplays(ev, so)
    users = star.build_users(ev).where(F.col("user_id") != 1)                  # listener 1 goes missing
    got = orphans(fact, "user_id", users, "user_id", "songplay_id").collect()
    assert len(got) == 4 and {(r.key_name, r.key_value) for r in got} == {("user_id", "1")}
    time = star.build_time(ev)
    doubled = time.unionByName(time.limit(1))
    dup = duplicate_keys(doubled, "time", "start_time").collect()
    assert len(dup) == 1 and dup[0].rows_with_key == 2 and len(dup[0].key_value) == len("2018-12-30 00:00:00.000")
    songs_dup = {r.key_value for r in duplicate_keys(star.build_songs(so), "songs", "song_id").collect()}
    assert songs_dup == {"S4"}
