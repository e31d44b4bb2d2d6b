"""Attributes at the time of a play, against a plain search."""

import datetime as dt
import random

from fixtures import event, events_df
from starhouse.operators.sequences import as_of_join
from starhouse.plans import history, star
from starhouse.sources.staging import stage_events

T0 = dt.datetime(2026, 1, 1)


def test_as_of_join_equals_brute_force(spark):
    rnd = random.Random(5)
    moment = lambda: None if rnd.random() < 0.05 else T0 + dt.timedelta(minutes=20 * rnd.randrange(60))
    key = lambda: rnd.choice([None, "a", "a", "a", "b", "c"])
    right = [(key(), moment(), rnd.choice([None, "x", "y", "z"]), rnd.randrange(3)) for _ in range(80)]
    left = [(i, key(), moment(), "own") for i in range(300)] + [(7, "a", T0, "own")] * 2
    got = as_of_join(spark.createDataFrame(left, "n int, k string, at timestamp_ntz, level string"),
                     spark.createDataFrame(right, "k string, since timestamp_ntz, level string, rank int"),
                     ["k"], "at", "since", {"level_then": "level", "rank_then": "rank"})
    assert got.columns == ["n", "k", "at", "level", "level_then", "rank_then"]

    def wanted(k, at):
        order = lambda r: (r[1], r[2] is not None, r[2] or "", r[3])
        fit = [r for r in right if k is not None and at is not None and r[0] == k and r[1] is not None and r[1] <= at]
        return max(fit, key=order)[2:] if fit else (None, None)

    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((*row, *wanted(row[1], row[2]))) for row in left)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_history_keeps_changes_and_ends_with_the_users_row(spark):
    hour = 3_600_000
    plays = [(5, "free"), (1, "free"), (2, "free"), (3, "paid"), (3, "free"), (4, "paid"), (9, "paid")]  # landed out of order
    rows = stage_events(events_df(spark, [event(h * hour, "1", level, "NextSong", "a", 1.0) for h, level in plays]
                                  + [event(7 * hour, "1", "paid", "Home"), event(hour, "2", "paid", "NextSong", "a", 1.0)]))
    found = history.listener_history(rows)
    changes = sorted((r.user_id, r.valid_from.hour, r.level) for r in found.collect())
    assert changes == [(1, 1, "free"), (1, 3, "paid"), (1, 5, "free"), (1, 9, "paid"), (2, 1, "paid")]


def test_each_songplay_gets_its_listener_of_that_time(spark, sf0001):
    got = history.songplays_with_listener_then(spark, sf0001)
    plays = star.staged_events(spark, sf0001, plays_only=True).select("userId", "ts", "firstName", "lastName", "gender", "level").collect()
    at = {}
    for p in plays:
        at.setdefault((p.userId, p.ts), set()).add(tuple(p[2:]))
    rows = got.collect()
    assert rows and all((r.first_name, r.last_name, r.gender, r.level) in at[r.user_id, r.start_time] for r in rows)
    assert any(r.valid_from < r.start_time for r in rows) and all(r.valid_from <= r.start_time for r in rows)
