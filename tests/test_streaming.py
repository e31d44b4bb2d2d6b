"""Streaming jobs over a landing folder that receives files between restarts; the final
results must equal the batch computation over all rows, with nothing lost or doubled."""

import datetime as dt
import json

import pytest
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fixtures import EVENT_COLS, event, songs_df
from starhouse.functions.columns import epoch_millis, is_play
from starhouse.plans import star
from starhouse.plans.reports import gap_sessions
from starhouse.schemas import STG_EVENTS
from starhouse.sources.staging import stage_events, stage_songs
from starhouse.streaming import jobs

ARROW = pa.schema([(n, pa.int64() if n in ("itemInSession", "sessionId", "status", "ts") else
                    pa.float64() if n in ("length", "registration") else pa.string()) for n in EVENT_COLS])
T0 = 1767225600000  # 2026-01-01 00:00 UTC
MIN = 60_000


def land(folder, name, rows):
    cols = {n: [r.get(n) for r in rows] for n in EVENT_COLS}
    pq.write_table(pa.table(cols, schema=ARROW), f"{folder}/{name}.parquet")


def chunks():
    a = [event(T0 + i * 5 * MIN, "1", "free", "NextSong", "Blue Sky", 218.5, sessionId=1) for i in range(4)]
    a += [event(T0 + 200 * MIN, "2", "paid", "NextSong", "Red Rain", 180.49999, sessionId=2)]
    b = [event(T0 + 65 * MIN, "1", "free", "NextSong", "Dawn", 60.0, sessionId=1)]             # 50 idle minutes after a
    b += [a[0]]                                                                                 # repeated delivery
    c = [event(T0 + 40 * MIN, "1", "free", "Home", sessionId=1)]                                # late: bridges that gap
    c += [event(T0 - 7 * 24 * 60 * MIN, "3", "free", "NextSong", "Dusk", 61.0, sessionId=3)]    # a week late
    c += [event(T0 + 201 * MIN, "", "free", "Home", sessionId=4)]
    return [a, b, c]


def batch_rows(spark, parts):
    from fixtures import events_df
    return events_df(spark, [r for p in parts for r in p]).withColumn("t", epoch_millis(F.col("ts")))


def run_in_steps(spark, tmp_path, run):
    land_dir = tmp_path / "landing"
    land_dir.mkdir()
    parts = chunks()
    land(land_dir, "c0", parts[0])
    land(land_dir, "c1", parts[1])
    out = run(jobs.event_stream(spark, str(land_dir), files_per_batch=1))
    land(land_dir, "c2", parts[2])
    out = run(jobs.event_stream(spark, str(land_dir), files_per_batch=1))
    return out, batch_rows(spark, parts)


def test_songplays_stream_equals_batch(spark, tmp_path):
    songs = stage_songs(songs_df(spark))
    sink, all_rows = run_in_steps(spark, tmp_path, lambda s: jobs.run_songplays(s, songs, str(tmp_path / "sp")))
    got = sink.read(spark, "songplays", jobs.SONGPLAYS_DDL)
    want = star.build_songplays(stage_events(all_rows.drop("t").where(is_play(F.col("page")))), songs)
    cols = [c for c in want.columns if c != "songplay_id"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
    assert got.select("songplay_id").distinct().count() == got.count()


def test_dedup_stream_passes_each_event_once(spark, tmp_path):
    out, all_rows = run_in_steps(spark, tmp_path, lambda s: jobs.run_dedup(s, str(tmp_path / "dd")))
    got = spark.read.parquet(out)
    assert got.count() == all_rows.drop("t").distinct().count() == got.distinct().count()


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_window_counts_stream_equals_batch(spark, tmp_path, zone):
    own = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        check_window_counts(spark, tmp_path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", own)


def check_window_counts(spark, tmp_path):
    sink, all_rows = run_in_steps(
        spark, tmp_path, lambda s: jobs.run_window_counts(s.where(is_play(F.col("page"))), str(tmp_path / "w"), "5 minutes"))
    got = {(r.window_start, r.rows, r.listeners) for r in jobs.window_totals(sink, spark).collect()}
    p = all_rows.where(is_play(F.col("page")))
    want = p.groupBy(F.window(F.timestamp_millis("ts"), "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("n"))
    want = {(r.start, r.rows, r.n) for r in want.select(jobs.wall_clock(F.col("w.start")).alias("start"), "rows", "n").collect()}
    assert got == want


def test_session_stream_equals_batch_sessions(spark, tmp_path):
    sink, all_rows = run_in_steps(spark, tmp_path, lambda s: jobs.run_sessions(s, str(tmp_path / "se")))
    got = sorted(map(tuple, jobs.all_sessions(sink, spark).collect()))
    listeners = (all_rows.withColumn("uid", F.nullif("userId", F.lit("")).cast("int")).where("uid is not null")
                 .withColumn("play", is_play(F.col("page"))))
    want = sorted(map(tuple, gap_sessions(listeners).drop("session_number").collect()))
    assert got == want
    assert any(r[0] == 1 and r[3] == 7 for r in got)      # one session of listener 1, repeat included


def test_sessions_are_closed_once_no_late_event_can_reach_them(spark, tmp_path):
    folder = tmp_path / "days"
    folder.mkdir()
    day = 24 * 60 * MIN
    for k, start in enumerate((T0, T0 + 9 * day, T0 + 10 * day)):
        land(folder, f"d{k}", [event(start + i * MIN, "1", "free", "Home", sessionId=k) for i in range(3)])
        sink = jobs.run_sessions(jobs.event_stream(spark, str(folder)), str(tmp_path / "closing"))
    rows = lambda name: [(r.batch_id, r.events) for r in sink.read(spark, name, jobs.SESSION_ROWS).orderBy("batch_id").collect()]
    assert rows("closed") == [(1, 3)]
    assert rows("open") == [(0, 3), (1, 3), (2, 3), (2, 3)]
    assert jobs.all_sessions(sink, spark).count() == 3


def test_log_ingest_stream_restarts(spark, tmp_path):
    land_dir = tmp_path / "lines"
    land_dir.mkdir()
    schema = pa.schema([("src_file", pa.string()), ("line_no", pa.int64()), ("arrived", pa.timestamp("us", tz="UTC")),
                        ("line", pa.string())])
    ok = json.dumps({"ts": T0, "userId": "5", "page": "Home", "level": "free"})

    def put(name, rows):
        pq.write_table(pa.table({k: [r[i] for r in rows] for i, k in enumerate(schema.names)}, schema=schema),
                       f"{land_dir}/{name}.parquet")

    when = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    put("a", [("f1", 1, when, ok), ("f1", 2, when, "{bad"), ("f1", 3, when, " ")])
    paths = [f"$['{c}']" for c in STG_EVENTS.columns]
    root = str(tmp_path / "ingest")
    jobs.run_log_ingest(jobs.line_stream(spark, str(land_dir)), paths, root)
    put("b", [("f2", 1, when, ok)])
    sink = jobs.run_log_ingest(jobs.line_stream(spark, str(land_dir)), paths, root)
    staged = sink.read(spark, "staging", jobs.STAGED_LINES)
    assert sorted((r.src_file, r.line_no) for r in staged.collect()) == [("f1", 1), ("f2", 1)]
    assert [(r.line_no, r.reason) for r in sink.read(spark, "quarantine", jobs.QUARANTINE).collect()] == [(2, "not_json")]
