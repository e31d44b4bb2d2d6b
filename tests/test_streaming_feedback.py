"""Streamed feedback with late plays, repeats and restarts: credits must equal those of all events at once."""

from pyspark.sql import functions as F

from fixtures import event
from starhouse.streaming import feedback, jobs
from test_streaming import MIN, T0, land

DAY = 24 * 60 * MIN


def play(minute, song, session=1, item=0, artist="A"):
    return event(T0 + minute * MIN, "1", "free", "NextSong", song, 100.0, sessionId=session, itemInSession=item, artist=artist)


def thumb(minute, session=1, item=0, page="ThumbsUp"):
    return event(T0 + minute * MIN, "1", "free", page, sessionId=session, itemInSession=item)


def run(spark, tmp_path, *batches):
    """Lands one file after another, with a restart after each, and returns the sink."""
    folder = tmp_path / "landing"
    folder.mkdir(exist_ok=True)
    for rows in batches:
        land(folder, f"c{len(list(folder.iterdir()))}", rows)
        sink = feedback.run_feedback(jobs.event_stream(spark, str(folder)), str(tmp_path / "stream"))
    return sink


def credits(spark, sink):
    minute = F.timestamp_diff("MINUTE", F.lit("2026-01-01").cast("timestamp_ntz"), F.col("event_time"))
    rows = feedback.all_feedback(sink, spark).select("session_id", minute, "page", "song")
    return sorted(map(tuple, rows.collect()), key=repr)


def test_late_plays_take_over_the_feedback_that_follows_them(spark, tmp_path):
    first = [play(0, "a"), thumb(10), thumb(10, page="ThumbsDown"), thumb(5, session=2)]
    sink = run(spark, tmp_path, first)
    assert credits(spark, sink) == [(1, 10, "ThumbsDown", "a"), (1, 10, "ThumbsUp", "a"), (2, 5, "ThumbsUp", None)]
    sink = run(spark, tmp_path, [thumb(10), play(5, "c"), play(5, "b"), play(5, None), play(10, "same moment"), play(4, "d", session=2)])
    assert credits(spark, sink) == [(1, 10, "ThumbsDown", "b"), (1, 10, "ThumbsUp", "b"), (2, 5, "ThumbsUp", "d")]


def test_final_credits_stay_and_old_plays_still_count(spark, tmp_path):
    far = 20 * 24 * 60
    sink = run(spark, tmp_path, [play(0, "a"), thumb(1)], [thumb(far, session=9)], [thumb(1), play(0, "too late", item=1), thumb(far + 1)])
    assert credits(spark, sink) == [(1, 1, "ThumbsUp", "a"), (1, far + 1, "ThumbsUp", "a"), (9, far, "ThumbsUp", None)]
    held = sink.read(spark, "held", feedback.HELD)
    assert held.where("batch_id = 2").count() == 3      # two thumbs, and the last play of session 1
    assert sink.read(spark, "credited", feedback.CREDITED).count() == 1


def test_files_one_by_one_equal_all_at_once(spark, sf0001, tmp_path):
    log = jobs.tables.activity_log(spark, sf0001)
    rows = log.collect()
    cuts = log.agg(F.percentile_approx("ts", [0.3, 0.6])).first()[0]

    def landed(r):
        """The file of an event: a third of those from the week before a cut land after it."""
        return sum(r.ts >= cut - (0 if r.ts % 3 else 7 * DAY) for cut in cuts)

    sink = run(spark, tmp_path, *[[r.asDict() for r in rows if landed(r) == k] for k in range(3)])
    everything = feedback.credit(feedback.without_repeats(feedback.plays_and_feedback(log)))
    assert sorted(map(repr, feedback.all_feedback(sink, spark).collect())) == sorted(map(repr, everything.collect()))
