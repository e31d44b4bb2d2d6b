"""Differences between a stored songplays table and its sources, and their repair."""

from collections import Counter

from pyspark.sql import functions as F

from fixtures import events_df, songs_df
from starhouse.plans import star
from starhouse.plans.repair import VALUES, differences, repair_songplays
from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import SONGPLAYS
from starhouse.sources.staging import stage_events, stage_songs


def test_losses_and_doubles_do_not_cancel_and_right_rows_keep_their_ids(spark, sf0001):
    events, songs = star.staged_events(spark, sf0001, plays_only=True), star.staged_songs(spark, sf0001)
    right = star.build_songplays(events, songs).checkpoint()
    wh = Warehouse.open(spark)
    kind = F.pmod("session_id", F.lit(4))
    # As many rows doubled as lost on most days, and one column changed or emptied.
    stored = right.where(kind != 0).union(right.where(kind == 1).withColumn("songplay_id", F.col("songplay_id") + 10**12))
    stored = stored.withColumn("location", F.when(kind != 2, F.col("location"))).checkpoint()
    wh.append(stored, SONGPLAYS)
    count = lambda df: Counter(tuple(r) for r in df.select(VALUES).collect())
    want, had = count(right), count(stored)
    found = {tuple(r)[:8]: tuple(r)[8:] for r in repair_songplays(wh, events, songs).collect()}
    assert found == {k: (want[k], had[k]) for k in want.keys() | had.keys() if want[k] != had[k]} != {}
    after = wh.read(SONGPLAYS)
    assert count(after) == want
    ids = {r.songplay_id: tuple(r)[1:] for r in after.collect()}
    assert len(ids) == after.count()
    assert all(ids.get(r.songplay_id) == tuple(r)[1:] for r in right.where(kind == 3).collect())
    assert all(r.songplay_id in ids for r in right.where(kind == 1).collect())
    assert repair_songplays(wh, events, songs).count() == 0


def test_surplus_only_and_an_empty_table(spark):
    events, songs = stage_events(events_df(spark)), stage_songs(songs_df(spark))
    wh = Warehouse.open(spark)
    wh.create(SONGPLAYS)
    n = star.build_songplays(events, songs).count()
    assert repair_songplays(wh, events, songs).agg(F.sum("expected"), F.sum("stored")).first() == (n, 0)
    wh.append(wh.read(SONGPLAYS).withColumn("songplay_id", F.col("songplay_id") + 100).checkpoint(), SONGPLAYS)
    assert repair_songplays(wh, events, songs).agg(F.sum("expected"), F.sum("stored")).first() == (n, 2 * n)
    assert sorted(r.songplay_id for r in wh.read(SONGPLAYS).collect()) == list(range(n))


def test_rows_stay_in_place_when_groups_that_differ_are_picked(spark, capsys):
    events, songs = stage_events(events_df(spark)), stage_songs(songs_df(spark))
    right = star.build_songplays(events, songs).checkpoint()
    differences(right, right.where("user_id <> 1")).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
