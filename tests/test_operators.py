"""Operators against brute-force forms, and plan shapes."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fixtures import events_df, songs_df
from starhouse.catalog import JOBS
from starhouse.operators.relational import latest_per_key
from starhouse.operators.sequences import previous_values, running_count
from starhouse.plans import learning, maintenance, star
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.staging import stage_events, stage_songs


@pytest.fixture(scope="module")
def keyed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 30)          # key 0 holds ~40% of rows
        ts = rnd.randint(0, 50 * 3600) * 1000                            # about two days, hour buckets
        rows.append((key, ts, rnd.randint(0, 3), rnd.choice(["free", "paid"])))
    rows += rows[:50]                                                    # repeated rows
    df = spark.createDataFrame(rows, "k int, ts bigint, item int, level string")
    return df.withColumn("b", F.floor(F.col("ts") / 3_600_000))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_previous_values_equal_a_plain_window(spark, keyed):
    got = previous_values(keyed, ["k"], ["ts", "item"], ["level"], "b")
    w = Window.partitionBy("k").orderBy("ts", "item", "level")
    want = keyed.withColumn("prev_level", F.lag("level").over(w))
    key = ["k", "ts", "item", "level", "prev_level"]
    assert sorted(map(tuple, got.select(key).collect())) == sorted(map(tuple, want.select(key).collect()))


def test_running_count_equals_a_plain_window(spark, keyed):
    flagged = keyed.withColumn("f", (F.col("item") == 0))
    got = running_count(flagged, ["k"], ["ts", "item", "level"], "f", "b", "n")
    w = Window.partitionBy("k").orderBy("ts", "item", "level").rowsBetween(Window.unboundedPreceding, 0)
    want = flagged.withColumn("n", F.sum(F.col("f").cast("long")).over(w))
    a = got.groupBy("k", "ts", "item", "level").agg(F.max("n")).collect()
    b = want.groupBy("k", "ts", "item", "level").agg(F.max("n")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_latest_per_key_is_an_aggregate_not_a_window(spark, keyed):
    df = latest_per_key(keyed, ["k"], [F.col("ts")], ["level", "item"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Aggregate" in plan
    w = Window.partitionBy("k").orderBy(F.col("ts").desc(), F.col("level").desc(), F.col("item").desc())
    want = keyed.withColumn("r", F.row_number().over(w)).where("r = 1").select("k", "level", "item")
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, want.collect()))


def test_pagerank_matches_power_iteration(spark):
    edges = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "C", 1), ("D", "A", 1)]   # E has no edges
    nodes = spark.createDataFrame([(n,) for n in "ABCDE"], "node string")
    got = {r.artist: r.rank for r in learning.pagerank(nodes, spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    idx = {n: i for i, n in enumerate("ABCDE")}
    m = np.zeros((5, 5))
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0) + w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(5, 0.2)
    for _ in range(500):
        dangling = sum(r[idx[n]] for n in "ABCDE" if n not in out)
        r = 0.15 / 5 + 0.85 * (m @ r + dangling / 5)
    for n in "ABCDE":
        assert got[n] == pytest.approx(r[idx[n]], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_bucketed_join_moves_no_stored_rows(spark):
    wh = Warehouse.open(spark)
    ev, so = stage_events(events_df(spark)), stage_songs(songs_df(spark))
    wh.append(star.build_songplays(ev, so), maintenance.SONGPLAYS_BY_SONG)
    wh.append(star.build_songs(so), maintenance.SONGS_BY_SONG)
    joined = maintenance.co_located_song_join(wh.read(maintenance.SONGPLAYS_BY_SONG), wh.read(maintenance.SONGS_BY_SONG))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(joined)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == 4


def test_filters_reach_the_parquet_scan(spark, sf0001):
    fact = star.build_songplays(star.staged_events(spark, sf0001, plays_only=True), star.staged_songs(spark, sf0001))
    plan = formatted(fact)
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<length:double,level:string,location:string,page:string,sessionId:bigint,song:string,ts:bigint,userAgent:string,userId:string>" in plan


def test_time_range_reads_sorted_files_with_pushed_range(spark, sf0001, tmp_path):
    fact = star.build_songplays(star.staged_events(spark, sf0001, plays_only=True), star.staged_songs(spark, sf0001))
    path = str(tmp_path / "by_time")
    from starhouse.plans.warehouse import write_sorted
    write_sorted(fact, path, "start_time")
    rng = maintenance.time_range(spark.read.parquet(path), maintenance.RANGE_FROM, maintenance.RANGE_TO)
    assert "GreaterThanOrEqual(start_time" in _plan(rng)
    want = maintenance.time_range(fact, maintenance.RANGE_FROM, maintenance.RANGE_TO)
    assert rng.count() == want.count() > 0


@pytest.mark.parametrize("name", ["songplays_fact", "users_dimension", "reconciliation_report", "top_songs",
                                  "inactivity_sessions", "song_transitions", "column_null_profile",
                                  "log_line_quarantine", "approx_listeners_per_song"])
def test_no_python_in_plans(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


@pytest.mark.parametrize("block, chunk", [(2048, 4096), (3, 4)])
def test_shared_members_equal_brute_force(spark, block, chunk):
    from starhouse.operators.cooccurrence import shared_members
    rnd = random.Random(3)
    rows = [(f"a{rnd.randint(0, 11)}", rnd.randint(0, 40)) for _ in range(400)]
    rows += [(f"a{i}", 999) for i in range(12)]                 # one member with every item
    rows += [(None, 5), ("a1", None)]
    df = spark.createDataFrame(rows, "item string, m int")
    got = {(r.item_a, r.item_b): (r.shared, r.n_a, r.n_b)
           for r in shared_members(df, "item", "m", 3, 2, block_items=block, chunk_members=chunk).collect()}
    sets = {}
    for i, m in rows:
        if i is not None and m is not None:
            sets.setdefault(i, set()).add(m)
    want = {}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a]) >= 3 and len(sets[b]) >= 3 and len(sets[a] & sets[b]) >= 2:
                want[(a, b)] = (len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
    assert got == want


def test_positions_equal_a_global_row_number(spark, keyed):
    from starhouse.operators.relational import with_positions
    df = keyed.repartition(7)
    got = with_positions(df, [F.col("ts").desc(), "k", "item", "level"], "pos")
    w = Window.orderBy(F.col("ts").desc(), "k", "item", "level")
    want = df.withColumn("pos", F.row_number().over(w))
    cols = ["k", "ts", "item", "level", "pos"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_python_helpers_reach_workers_without_the_package(tmp_path):
    import subprocess
    import sys
    from pathlib import Path
    repo = str(Path(__file__).resolve().parents[1])
    code = f"""
import sys
sys.path.insert(0, {repo!r})
from starhouse.session import local_session
from starhouse.operators.cooccurrence import shared_members
spark = local_session(cores=2)
df = spark.createDataFrame([("a", 1), ("b", 1), ("a", 2), ("b", 2)], "item string, m int")
print(shared_members(df, "item", "m").collect()[0].shared)
"""
    env = {k: v for k, v in __import__("os").environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert out.stdout.strip().splitlines()[-1] == "2", out.stderr[-2000:]


def test_last_value_before_equals_a_plain_window(spark, keyed):
    from starhouse.operators.sequences import last_value_before
    df = keyed.withColumn("present", F.col("item") == 0).dropDuplicates(["k", "ts", "item"])
    got = last_value_before(df, ["k"], ["ts", "item"], ["level"], "present", "b")
    w = Window.partitionBy("k").orderBy("ts", "item").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("last_level", F.last(F.when(F.col("present"), F.col("level")), ignorenulls=True).over(w))
    cols = ["k", "ts", "item", "last_level"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


@pytest.mark.parametrize("name", ["plays_by_hour", "plays_by_level", "monthly_active_users", "listening_seconds_daily"])
def test_report_filters_reach_the_scan(spark, sf0001, name):
    plan = formatted(JOBS[name](spark, sf0001))
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("page,NextSong" in line for line in scans), scans


def test_only_final_counts_of_shared_members_leave_a_task(spark, capsys):
    from starhouse.operators.cooccurrence import shared_members
    df = spark.createDataFrame([("a", 1), ("b", 1), ("a", 2), ("b", 2)], "item string, m int")
    shared_members(df, "item", "m").explain()
    above = capsys.readouterr().out.split("FlatMapGroups")[0]
    assert "Join" in above and "Aggregate" not in above
