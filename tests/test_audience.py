"""Distinct listeners from daily bitmaps."""

import datetime as dt

from pyspark.sql import functions as F

from starhouse.plans import audience
from starhouse.plans.audience import day_bitmaps, monthly_listeners, rolling_listeners
from starhouse.plans.reports import events, monthly_active_users


def test_months_from_daily_bitmaps_equal_a_count_over_events(spark, sf0001):
    bitmaps = day_bitmaps(events(spark, sf0001, ["page", "ts", "userId", "level"]).where("play"))
    want = monthly_active_users(spark, sf0001).select("year", "month", "players", "free_players", "paid_players")
    assert sorted(map(tuple, monthly_listeners(bitmaps).collect())) == sorted(map(tuple, want.collect()))


def test_late_loads_gaps_and_wide_ids(spark):
    plays = lambda rows: spark.createDataFrame(rows, "day string, level string, uid int").withColumn("day", F.to_date("day"))
    first = day_bitmaps(plays([("2026-01-01", "free", 1), ("2026-01-01", "paid", 1), ("2026-01-05", "free", -7), ("2026-01-05", None, 2**31 - 1), ("2026-01-06", "free", None)]))
    late = day_bitmaps(plays([("2026-01-01", "free", 40_000), ("2026-01-05", "free", -7)]))
    got = rolling_listeners(first.union(late), {"one": 1, "four": 4, "five": 5}).collect()
    assert {(str(r.day), r.one, r.four, r.five) for r in got} == {("2026-01-01", 2, 2, 2), ("2026-01-05", 2, 2, 4)}
    assert rolling_listeners(first.limit(0), {"one": 1}).collect() == []


def test_listeners_keep_their_status_on_days_without_events(spark):
    day = lambda d: dt.date(2026, 1, d)
    log = [(1, day(1), 10, "Home", "free"), (2, day(1), 11, "Home", "paid"), (1, day(3), 30, "Home", "paid"), (1, day(3), 30, "Home", "free"),
           (2, day(5), 50, "Home", "paid"), (2, day(5), 50, "CancelConfirm", "free"), (1, day(6), 60, "Home", "paid"), (None, day(9), 90, "Home", "free")]
    changes = audience.status_changes(spark.createDataFrame(log, "uid int, day date, ts long, page string, level string"))
    found = sorted((r.day.day, r.status, r.listeners) for r in audience.subscriber_base(changes).collect())
    assert found == [(1, "free", 1), (1, "paid", 1), (3, "paid", 2), (5, "cancelled", 1), (5, "paid", 1), (6, "cancelled", 1), (6, "paid", 1)]
