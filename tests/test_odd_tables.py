"""Jobs on the small tables with NULLs, repeated rows and repeated keys: reports run,
and jobs that store users or songplays stop at the NULL-listener guard."""

import os

import pytest
from pyspark.errors import PySparkException

from compare import assert_same_rows
from conftest import data_root
from starhouse.catalog import JOBS
from starhouse.plans import sql

GUARDED = ["users_dimension", "songplays_fact", "star_load", "reconciliation_report", "users_upsert",
           "songplays_incremental_append"]
RUNS = ["staging_events_load", "artists_dimension", "time_dimension", "songs_dimension", "time_dimension_merge",
        "duplicate_event_report", "column_null_profile", "catalog_conflicts", "artist_name_variants",
        "play_match_diagnostics", "top_songs", "listener_summary", "app_session_summary", "inactivity_sessions",
        "level_history", "song_transitions", "favorite_artist", "cancelled_listeners", "log_files_validated_load",
        "streaming_event_dedup", "approx_listeners_per_song", "song_feedback"]


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.mark.parametrize("name", RUNS)
def test_runs_on_odd_tables(spark, odd, name):
    df = JOBS[name](spark, odd)
    if name in sql.names():
        assert_same_rows(df, odd, sql.load(name))
    else:
        assert df.count() > 0


def test_feedback_has_one_row_per_song(spark, odd):
    df = JOBS["song_feedback"](spark, odd)
    assert df.count() == df.select("title", "artist").distinct().count()


def test_key_audit_lists_missing_keys(spark, odd):
    assert JOBS["primary_key_audit"](spark, odd).count() > 0


@pytest.mark.parametrize("name", GUARDED)
def test_null_listeners_stop_the_job(spark, odd, name):
    with pytest.raises(PySparkException, match="NULL in required column"):
        JOBS[name](spark, odd).collect()
