"""Approximate aggregates against exact answers, sampling bounds, and learning jobs
against their simple baselines."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.plans import approximate, learning, reports
from starhouse.plans.reports import pairs
from starhouse.sources import tables


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_listener_estimates_within_bounds(spark, sf):
    from conftest import data_dir
    folder = data_dir(sf)
    est = approximate.approx_listeners_per_song(spark, folder)
    exact = pairs(spark, folder).groupBy("song_id").agg(F.count_distinct("uid").alias("n"), F.count(F.lit(1)).alias("p"))
    for r in est.join(exact, "song_id").collect():
        assert r.plays == r.p
        bound = 1 if r.n <= 100 else 0.05 * r.n
        assert abs(r.listeners_est - r.n) <= bound


def test_quantile_rank_error(spark, sf001):
    rows = approximate.approx_session_length_quantiles(spark, sf001).collect()
    s = tables.activity_log(spark, sf001).groupBy("sessionId").agg(
        F.count(F.lit(1)).alias("events"), ((F.max("ts") - F.min("ts")) / 60000.0).alias("minutes"))
    n = s.count()
    events = sorted(r.events for r in s.collect())
    minutes = sorted(r.minutes for r in s.collect())
    for r in rows:
        assert r.sessions == n
        for values, v in ((events, r.events_q), (minutes, r.minutes_q)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = r.q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_stratified_sample_is_repeatable_and_bounded(spark, sf001):
    a = approximate.stratified_play_sample(spark, sf001)
    b = approximate.stratified_play_sample(spark, sf001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    plays = tables.activity_log(spark, sf001).where("page = 'NextSong'")
    n = {r.level: r["count"] for r in plays.groupBy("level").count().collect()}
    k = {r.level: r["count"] for r in a.groupBy("level").count().collect()}
    for level, total in n.items():
        assert abs(k.get(level, 0) - 0.01 * total) <= 4 * math.sqrt(0.01 * 0.99 * total) + 1


def test_heavy_hitters_complete(spark, sf001):
    got = {r.title for r in approximate.approx_top_titles(spark, sf001).collect()}
    p = tables.activity_log(spark, sf001).where("page = 'NextSong' and song is not null")
    total = p.count()
    counts = p.groupBy(F.upper("song").alias("t")).count().collect()
    assert {r.t for r in counts if r["count"] >= 0.005 * total} <= got
    assert not {r.t for r in counts if r["count"] < 0.004 * total} & got


def test_next_title_at_least_baseline(spark, sf001):
    pred = {r.from_title: r.predicted for r in learning.next_title_prediction(spark, sf001).collect()}
    tr = reports.title_transitions(spark, sf001)
    test = tr.where(F.col("from_t") >= F.lit("2026-02-01 00:00:00").cast("timestamp_ntz")).collect()
    train = tr.where(F.col("from_t") < F.lit("2026-02-01 00:00:00").cast("timestamp_ntz"))
    c = train.groupBy("from_title", "to_title").count()
    w = Window.partitionBy("from_title").orderBy(F.col("count").desc(), "to_title")
    base = {r.from_title: r.to_title for r in c.withColumn("r", F.row_number().over(w)).where("r = 1").collect()}
    scored = [t for t in test if t.from_title in base]
    ours = sum(pred.get(t.from_title) == t.to_title for t in scored)
    theirs = sum(base[t.from_title] == t.to_title for t in scored)
    assert ours >= theirs


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_churn_auc(spark, sf):
    from conftest import data_dir
    scored = learning.churn_prediction(spark, data_dir(sf))
    test = scored.where("in_test").select(F.col("label").cast("double"), F.col("probability").alias("rawPrediction"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    assert auc >= 0.65
    assert scored.where("probability < 0 or probability > 1").count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_recommendations_beat_popularity(spark, sf):
    from conftest import data_dir
    folder = data_dir(sf)
    recs = learning.song_recommendations(spark, folder)
    p = pairs(spark, folder).where(F.col("uid").isNotNull()).select("uid", "song_id", "ts", "t")
    split = learning.holdout_latest(p)
    train, held = split.where(~F.col("held_out")), split.where("held_out")
    rows = recs.collect()
    assert all(1 <= r.rank <= 10 for r in rows)
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r.rank, r.score, r.song_id))
    for user, items in by_user.items():
        items.sort()
        assert len(items) == 10 and len({s for _, _, s in items}) == 10
        assert all(items[i][1] >= items[i + 1][1] for i in range(9))
    played = {}
    for r in train.select("uid", "song_id").distinct().collect():
        played.setdefault(r.uid, set()).add(r.song_id)
    assert all(s not in played.get(u, set()) for u, items in by_user.items() for _, _, s in items)
    popular = [r.song_id for r in train.groupBy("song_id").count().orderBy(F.desc("count"), "song_id").collect()]
    held_by = {}
    for r in held.select("uid", "song_id").collect():
        held_by.setdefault(r.uid, set()).add(r.song_id)
    ours = theirs = 0
    for u, songs in held_by.items():
        mine = {s for _, _, s in by_user.get(u, [])}
        base = [s for s in popular if s not in played.get(u, set())][:10]
        ours += bool(mine & songs)
        theirs += bool(set(base) & songs)
    assert ours >= theirs, (ours, theirs)


def test_an_iteration_of_the_artist_graph_leaves_its_links_in_place(spark, monkeypatch, capsys):
    plans, checkpoint = [], type(spark.range(1)).checkpoint

    def noted(df, *args, **kwargs):
        if df.columns == ["node", "rank", "dangling"]:
            df.explain()
            plans.append(capsys.readouterr().out)
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", noted)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for a large graph
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("a", "c", 1)], "src string, dst string, weight long")
    try:
        ranks = learning.pagerank(edges.select(F.col("src").alias("node")).distinct(), edges)
        assert abs(sum(r["rank"] for r in ranks.collect()) - 1) < 1e-9
    finally:
        spark.conf.set(threshold, before)
    # The old ranks, the new sums and the nodes move, the links do not.
    assert len(plans) > 3 and all(p.count("Exchange hashpartitioning") <= 3 for p in plans[1:]), plans[1]


def test_ranks_are_joined_in_blocks(spark):
    rows = spark.range(1, 50).select("id", *learning.first_ranks(F.col("id"))).groupBy("id").count().collect()
    assert {r.id: r["count"] for r in rows} == {n: -(-n // learning.RANKS) for n in range(1, 50)}
