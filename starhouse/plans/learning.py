"""Learning jobs on listening data, built on Spark ML and DataFrame iterations.

* song recommendations from implicit play counts (popularity tilted by artist affinity),
* churn and upgrade propensity (logistic regression on per-listener activity),
* listener taste clusters (k-means on time-of-day and hashed-artist profiles),
* artist importance (PageRank over session transitions, iterated as DataFrames),
* a daily plays forecast (linear trend plus weekday effects),
* next-title prediction (most frequent successor).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.columns import epoch_millis, hour_of, is_play, upper_key
from starhouse.operators.relational import top_k_per_key, with_positions
from starhouse.operators.sequences import previous_values, running_count, time_bucket
from starhouse.plans.reports import events, pairs, title_transitions
from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import TableSpec
from starhouse.session import stored
from starhouse.sources import tables

SEED = 42
# Weight of a listener's artist affinity against plain popularity in recommendations.
AFFINITY_GAIN = 1.0

# ---- recommendations ----------------------------------------------------------------


def holdout_latest(plays: DataFrame, fraction: float = 0.1, min_plays: int = 5) -> DataFrame:
    """Flag ``held_out`` on each listener's newest ``fraction`` of plays (at least one,
    for listeners with ``min_plays`` or more).  Positions from the newest play are a
    segmented running count, so a very active listener is not ranked in one task."""
    p = plays.withColumn("_one", F.lit(True)).withColumn("_b", -time_bucket(F.col("t")))
    ranked = running_count(p, ["uid"], [F.col("ts").desc(), F.col("song_id").desc()], "_one", "_b", "_from_newest")
    n = p.groupBy("uid").agg(F.count(F.lit(1)).alias("_n"))
    held = F.when(F.col("_n") >= min_plays, F.greatest(F.lit(1), F.ceil(F.col("_n") * fraction))).otherwise(0)
    return ranked.join(n, "uid").withColumn("held_out", F.col("_from_newest") <= held) \
                 .drop("_one", "_b", "_from_newest", "_n")


#: Ranks that are joined as one row.
RANKS = 16


def rank_block(rank: Column) -> Column:
    return F.floor((rank - 1) / RANKS).cast("long").alias("_block")


def first_ranks(count: Column) -> list[Column]:
    """The blocks that hold the ranks 1 to ``count``, and that last rank."""
    return [F.explode(F.sequence(F.lit(0).cast("long"), rank_block(count))).alias("_block"), count.alias("_upto")]


def recommend(train: DataFrame, catalog: DataFrame, k: int = 10, gain: float = AFFINITY_GAIN) -> DataFrame:
    """Top-``k`` catalog songs per listener among songs the listener has not played.

    score(listener, song) = plays(song) * (1 + gain * share of the listener's plays
    that went to the song's artist): popularity learned from all listeners, tilted
    towards the artists each listener plays.  The top ``k`` is exact without scoring
    every (listener, song) pair: within an artist the order is by popularity, so a
    listener only needs that artist's first ``k`` + (songs of it already played);
    every other song scores its popularity, so the global first ``k`` + (songs
    played) cover the rest."""
    songs = catalog.groupBy("song_id").agg(F.min("artist_id").alias("artist_id"))
    pop = train.groupBy("song_id").agg(F.count(F.lit(1)).alias("pop"))
    song_pop = songs.join(pop, "song_id", "left").fillna(0, subset=["pop"])
    # Rank within artist = global position in (artist, popularity) order minus the
    # artist's first position: a distributed sort, never one artist's songs in one task.
    placed = with_positions(song_pop, ["artist_id", F.col("pop").desc(), "song_id"], "_pos")
    starts = placed.groupBy("artist_id").agg(F.min("_pos").alias("_first"))
    by_artist = placed.join(starts, "artist_id").withColumn("a_rank", F.col("_pos") - F.col("_first") + 1)
    by_all = with_positions(song_pop.select("song_id", "pop"), [F.col("pop").desc(), "song_id"], "g_rank")
    # Plays are counted per listener and song first, so a hit song joins one row per listener.
    heard = train.groupBy("uid", "song_id").agg(F.count(F.lit(1)).alias("n")).join(songs, "song_id")
    per_artist = heard.groupBy("uid", "artist_id").agg(
        F.sum("n").alias("ua_plays"), F.count(F.lit(1)).cast("int").alias("ua_songs"))
    per_user = per_artist.groupBy("uid").agg(F.sum("ua_plays").alias("u_plays"), F.sum("ua_songs").alias("u_songs"))
    from_artists = (per_artist.join(per_user.select("uid", "u_plays"), "uid")
                              .select("artist_id", "uid", (1.0 + gain * F.col("ua_plays") / F.col("u_plays")).alias("tilt"), *first_ranks(F.col("ua_songs") + k))
                              .join(by_artist.select("artist_id", "a_rank", "song_id", "pop", rank_block(F.col("a_rank"))), ["artist_id", "_block"])
                              .where(F.col("a_rank") <= F.col("_upto"))
                              .select("uid", "song_id", (F.col("pop") * F.col("tilt")).alias("score"), F.lit(False).alias("played")))
    from_all = (per_user.select("uid", *first_ranks(F.col("u_songs") + k))
                        .join(by_all.withColumn("_block", rank_block(F.col("g_rank"))), "_block").where(F.col("g_rank") <= F.col("_upto"))
                        .select("uid", "song_id", F.col("pop").cast("double").alias("score"), F.lit(False).alias("played")))
    # A song of an artist whom the listener plays has its tilted score from the artist's own list, and is only left
    # out there if ``k`` unplayed songs of that artist come before it.
    scored = (from_artists.unionByName(from_all).unionByName(heard.select("uid", "song_id", F.lit(0.0).alias("score"), F.lit(True).alias("played")))
                          .groupBy("uid", "song_id").agg(F.max("score").alias("score"), F.max("played").alias("played"))
                          .where(~F.col("played")).select("uid", "song_id", "score"))
    top = top_k_per_key(scored, "uid", [F.col("score").desc(), F.col("song_id")], k)
    return top.select(F.col("uid").alias("user_id"), F.col("rank").cast("int"), "song_id", F.col("score").cast("double"))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed catalog songs per listener, learned from matched plays with each
    listener's newest tenth held out."""
    p = pairs(spark, data_dir).where(F.col("uid").isNotNull()).select("uid", "song_id", "ts", F.col("t"))
    split = holdout_latest(p)
    train = split.where(~F.col("held_out"))
    return recommend(stored(train, "training"), tables.song_catalog(spark, data_dir))


# ---- listener models ----------------------------------------------------------------

def in_test_split(key, share: float = 0.2, seed: int = SEED):
    """A fixed random split: the key's seeded hash puts about ``share`` of keys in the
    test set, the same on every run and for any partitioning."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(10_000)) < F.lit(int(share * 10_000))


FEATURE_PAGES = ["NextSong", "ThumbsUp", "ThumbsDown", "AddToPlaylist", "Advert", "Error", "Help",
                 "Settings", "Upgrade", "Downgrade", "SubmitDowngrade", "Home", "Logout", "Follow"]


def listener_features(e: DataFrame) -> DataFrame:
    """Per listener activity profile: volume, first and last activity, span, sessions
    and page mix."""
    aggs = [F.count(F.lit(1)).alias("events"), F.count_distinct("day").alias("days"),
            F.count_distinct("sessionId").alias("sessions"),
            ((F.max("ts") - F.min("ts")) / 86_400_000.0).alias("span_days"),
            (F.min("ts") / 86_400_000.0).alias("first_day"), (F.max("ts") / 86_400_000.0).alias("last_day"),
            F.avg((F.col("level") == "paid").cast("double")).alias("paid_share")]
    aggs += [F.avg((F.col("page") == p).cast("double")).alias(f"share_{p}") for p in FEATURE_PAGES]
    f = e.groupBy("uid").agg(*aggs)
    return f.withColumn("events_per_day", F.col("events") / F.greatest(F.col("days"), F.lit(1)))


FEATURES = ["events", "days", "sessions", "span_days", "first_day", "last_day", "paid_share",
            "events_per_day"] + [f"share_{p}" for p in FEATURE_PAGES]


def fit_probabilities(labelled: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Logistic regression trained on rows not ``in_test``; adds ``probability``."""
    assembled = VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep").transform(
        labelled.fillna(0.0, subset=features))
    scaler = StandardScaler(inputCol="_raw", outputCol="features").fit(assembled.where(~F.col("in_test")))
    data = scaler.transform(assembled)
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=100) \
        .fit(data.where(~F.col("in_test")))
    return model.transform(data).withColumn("probability", vector_to_array("probability")[1])


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of cancelling, learned from activity before any cancellation."""
    e = events(spark, data_dir, ["page", "ts", "userId", "level", "sessionId", "auth"]).where(F.col("uid").isNotNull())
    first_cancel = e.where(F.col("page") == "CancelConfirm").groupBy("uid").agg(F.min("ts").alias("_c"))
    usable = (e.join(first_cancel, "uid", "left")
               .where((F.col("_c").isNull() | (F.col("ts") < F.col("_c"))) & (F.col("auth") != "Cancelled")))
    listeners = e.select("uid").distinct().join(first_cancel, "uid", "left") \
                 .select("uid", F.col("_c").isNotNull().cast("int").alias("label"))
    feats = listeners.join(listener_features(usable), "uid", "left") \
                     .withColumn("in_test", in_test_split(F.col("uid"))).checkpoint(eager=True)
    scored = fit_probabilities(feats)
    return scored.select(F.col("uid").alias("user_id"), "label", "probability", "in_test")


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores for listeners currently on the free level: the probability, learned
    from listeners who did upgrade, that they will submit an upgrade.  Features use
    only activity before a listener's first upgrade."""
    e = events(spark, data_dir, ["page", "ts", "userId", "level", "sessionId"]).where(F.col("uid").isNotNull())
    first_up = e.where(F.col("page") == "SubmitUpgrade").groupBy("uid").agg(F.min("ts").alias("_u"))
    usable = e.join(first_up, "uid", "left").where(F.col("_u").isNull() | (F.col("ts") < F.col("_u")))
    current = e.groupBy("uid").agg(F.max(F.struct("ts", "level")).getField("level").alias("current_level"))
    labelled = (e.select("uid").distinct().join(first_up, "uid", "left")
                  .select("uid", F.col("_u").isNotNull().cast("int").alias("label"))
                  .join(listener_features(usable), "uid", "left")
                  .withColumn("in_test", in_test_split(F.col("uid"))).checkpoint(eager=True))
    scored = fit_probabilities(labelled, [c for c in FEATURES if c != "paid_share"])
    return scored.join(current, "uid").where(F.col("current_level") == "free").select(
        F.col("uid").alias("user_id"), "label", F.col("probability").alias("upgrade_probability"))


# ---- taste clusters -----------------------------------------------------------------

ARTIST_BUCKETS = 32
CLUSTERS = 5


def listener_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners grouped by k-means over their share of plays per six-hour block of the
    day and per hashed artist bucket."""
    p = pairs(spark, data_dir).where(F.col("uid").isNotNull())
    p = p.select("uid", (hour_of(F.col("t")) / 6).cast("int").alias("block"),
                 F.pmod(F.xxhash64("artist_id"), F.lit(ARTIST_BUCKETS)).cast("int").alias("bucket"))
    totals = p.groupBy("uid").agg(F.count(F.lit(1)).alias("plays"))
    blocks = p.groupBy("uid").pivot("block", list(range(4))).count()
    buckets = p.groupBy("uid").pivot("bucket", list(range(ARTIST_BUCKETS))).count()
    cols = [f"b{i}" for i in range(4)] + [f"a{i}" for i in range(ARTIST_BUCKETS)]
    prof = (totals.join(blocks.toDF("uid", *cols[:4]), "uid").join(buckets.toDF("uid", *cols[4:]), "uid")
                  .fillna(0))
    prof = prof.select("uid", "plays", *[(F.col(c) / F.col("plays")).alias(c) for c in cols])
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(prof)
    model = KMeans(k=CLUSTERS, seed=SEED, featuresCol="features", predictionCol="cluster").fit(vec)
    out = model.transform(vec)
    top_block = F.array_position(F.array(*[F.col(c) for c in cols[:4]]),
                                 F.greatest(*[F.col(c) for c in cols[:4]])) - 1
    return out.select(F.col("uid").alias("user_id"), F.col("cluster").cast("int"), "plays",
                      (top_block * 6).cast("int").alias("peak_hour_block"))


# ---- artist graph -------------------------------------------------------------------

DAMPING = 0.85
#: Links of the artist graph with the share of the source's rank that each passes on.
LINKS = TableSpec("artist_links", T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()),
                                                T.StructField("p", T.DoubleType())]), bucket_by=("src",), sort_by=("src",))


def artist_edges(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes (upper-cased artists of plays) and weighted edges between consecutive
    plays of different artists within an app session (identical rows once)."""
    a = tables.activity_log(spark, data_dir).distinct()
    p = (a.where(is_play(F.col("page")) & F.col("artist").isNotNull())
          .select("sessionId", "ts", "itemInSession", upper_key(F.col("artist")).alias("node"))
          .withColumn("_bucket", time_bucket(epoch_millis(F.col("ts")))))
    prev = previous_values(p, ["sessionId"], ["ts", "itemInSession"], ["node"], "_bucket")
    edges = (prev.where(F.col("_has_prev") & (F.col("prev_node") != F.col("node")))
                 .groupBy(F.col("prev_node").alias("src"), F.col("node").alias("dst"))
                 .agg(F.count(F.lit(1)).alias("weight")))
    nodes = p.select("node").distinct()
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = 1e-12,
             max_iter: int = 200) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly, iterated
    as DataFrame joins until the L1 change is below ``tol``.  Each iteration writes its
    ranks with ``checkpoint()``, which keeps every plan one step deep and recoverable,
    and runs one aggregate for its change and the next dangling mass.

    Links are stored in buckets by their source once and are read in place; an iteration sends
    ranks to them, and at most one sum per bucket and node from there."""
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("artist"), F.lit(0.0).alias("rank"), F.lit(0).cast("bigint").alias("out_weight"))
    names = stored(nodes.select(F.col("node").alias("artist"), F.monotonically_increasing_id().alias("node")), "nodes")
    numbered = lambda end: names.select(F.col("artist").alias(end), F.col("node").alias(f"{end}_node"))
    edges = edges.join(numbered("src"), "src").join(numbered("dst"), "dst").select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"), "weight")
    edges = stored(edges, "links")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
    wh = Warehouse.open(names.sparkSession)
    wh.append(links, LINKS)
    links = wh.read(LINKS)
    flags = names.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("has_out")), "node", "left") \
                 .select("node", F.col("has_out").isNull().alias("dangling")).checkpoint(eager=True)
    ranks = flags.select("node", F.lit(1.0 / n).alias("rank"), "dangling").checkpoint(eager=True)
    dangling = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = links.join(ranks.select(F.col("node").alias("src"), "rank"), "src") \
                       .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = flags.join(contrib, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"), "dangling")
        new = new.checkpoint(eager=True)
        delta, dangling = new.join(ranks.select("node", F.col("rank").alias("old")), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum(F.when(F.col("dangling"), F.col("rank")))).first()
        dangling = dangling or 0.0
        ranks = new
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iter} iterations")
    return ranks.join(names, "node").join(out_w.withColumnRenamed("src", "node"), "node", "left").select(
        "artist", "rank", F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"))


def artist_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of artists in the graph of listeners moving between artists in sessions."""
    nodes, edges = artist_edges(spark, data_dir)
    return pagerank(stored(nodes, "artists"), stored(edges, "transitions"))


# ---- forecast -----------------------------------------------------------------------

HORIZON_DAYS = 14


def daily_plays_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays for the two weeks after the last day, from a linear trend with
    weekday effects fitted to the daily history."""
    p = events(spark, data_dir, ["page", "ts", "userId"]).where("play")
    daily = p.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("plays")).checkpoint(eager=True)
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def design(df: DataFrame) -> DataFrame:
        dow = F.dayofweek("day")
        cols = [F.datediff("day", F.lit(first)).cast("double").alias("x")]
        cols += [(dow == d).cast("double").alias(f"dow{d}") for d in range(2, 8)]
        return df.select("*", *cols)

    feats = ["x"] + [f"dow{d}" for d in range(2, 8)]
    train = VectorAssembler(inputCols=feats, outputCol="features").transform(design(daily))
    model = LinearRegression(featuresCol="features", labelCol="plays", regParam=0.0).fit(train)
    future = daily.sparkSession.range(1, HORIZON_DAYS + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("day"))
    scored = model.transform(VectorAssembler(inputCols=feats, outputCol="features").transform(design(future)))
    return scored.select("day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("plays_forecast"))


# ---- next title ---------------------------------------------------------------------

NEXT_TITLE_SPLIT = dt.datetime(2026, 2, 1)


def next_title_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title seen in training transitions, its most frequent successor (ties
    to the smallest title); training uses transitions before 2026-02-01."""
    tr = title_transitions(spark, data_dir)
    split = F.lit(NEXT_TITLE_SPLIT.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    counts = tr.where(F.col("from_t") < split).groupBy("from_title", "to_title").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("from_title").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("to_title"))).alias("b"))
    return best.select("from_title", F.col("b.to_title").alias("predicted"))
