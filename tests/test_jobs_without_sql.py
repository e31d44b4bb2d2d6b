"""Jobs whose full result cannot be stated in SQL: their exact parts are compared with
SQL, the rest with brute force or simple baselines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import fact_sql
from compare import assert_same_rows, duckdb_rows
from starhouse.plans import approximate, learning, maintenance, star


def test_songplays_fact_rows_without_ids(spark, sf001):
    fact = star.songplays_fact(spark, sf001)
    assert fact.select("songplay_id").distinct().count() == fact.count()
    assert_same_rows(fact.drop("songplay_id"), sf001, fact_sql.SONGPLAY_ROWS_SQL)


def test_enriched_rows_without_ids(spark, sf001):
    df = maintenance.enriched_songplays(spark, sf001)
    assert_same_rows(df.drop("songplay_id"), sf001, fact_sql.ENRICHED_ROWS_SQL)


EDGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM activity_log),
p AS (SELECT sessionId, ts, itemInSession, upper(replace(artist, 'ß', 'ss')) AS node FROM d
      WHERE page = 'NextSong' AND artist IS NOT NULL),
t AS (SELECT lag(node) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession, node) AS src, node AS dst FROM p)
SELECT src, dst, count(*) AS w FROM t WHERE src IS NOT NULL AND src <> dst GROUP BY ALL
"""


def test_artist_rank_equals_power_iteration(spark, sf0001):
    got = {r.artist: (r.rank, r.out_weight) for r in learning.artist_transition_rank(spark, sf0001).collect()}
    _, edges = duckdb_rows(sf0001, EDGES_SQL)
    _, nodes = duckdb_rows(sf0001, "SELECT DISTINCT upper(replace(artist, 'ß', 'ss')) FROM activity_log "
                                   "WHERE page = 'NextSong' AND artist IS NOT NULL")
    names = sorted(n for (n,) in nodes)
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for s, d, w in edges:
        out[idx[s]] += w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[idx[s]]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (m @ r + r[out == 0].sum() / n)
    assert set(got) == set(names)
    for name in names:
        assert got[name][0] == pytest.approx(r[idx[name]], abs=1e-9)
        assert got[name][1] == out[idx[name]]


def test_forecast_covers_the_next_two_weeks(spark, sf001):
    f = learning.daily_plays_forecast(spark, sf001).orderBy("day").collect()
    assert len(f) == 14 and all(r.plays_forecast >= 0 for r in f)
    days = [r.day for r in f]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    _, last = duckdb_rows(sf001, "SELECT max(CAST(make_timestamp(ts * 1000) AS DATE)) FROM activity_log WHERE page = 'NextSong'")
    assert (days[0] - last[0][0]).days == 1


def test_clusters_and_upgrade_scores(spark, sf001):
    c = learning.listener_taste_clusters(spark, sf001)
    rows = c.collect()
    assert len({r.user_id for r in rows}) == len(rows) > 0
    assert all(0 <= r.cluster < learning.CLUSTERS for r in rows)
    assert len({r.cluster for r in rows}) > 1
    u = learning.upgrade_propensity(spark, sf001)
    s = u.groupBy("label").agg(F.avg("upgrade_probability").alias("p")).collect()
    means = {r.label: r.p for r in s}
    assert u.where("upgrade_probability < 0 or upgrade_probability > 1").count() == 0
    if 0 in means and 1 in means:
        assert means[1] > means[0]


def test_play_sample_does_not_hang_on_partitions(spark, sf001):
    """The same plays are drawn when the file is read in one task or in many."""
    def sample():
        return sorted(tuple(map(str, r)) for r in approximate.stratified_play_sample(spark, sf001).collect())

    whole = sample()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert sample() == whole and whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
