"""Approximate aggregates and sampling for cheap exploration of large play logs.

* distinct listeners per song from mergeable HLL sketches,
* session-length quantiles from ``percentile_approx`` (bounded rank error),
* heavy-hitter titles above a share of all plays,
* a per-level Bernoulli sample of plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.columns import is_play, upper_key
from starhouse.plans.reports import events, pairs
from starhouse.sources import tables

# log2 of the HLL sketch's register count: relative error about 1.04 / sqrt(2^14), under
# 1%, and exact-coupon (list/set) mode for small cardinalities.
HLL_LG_K = 14


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners of every played catalog song, with exact plays.
    Sketches are built partially before the shuffle and merged after it, so a hot
    song costs one sketch per partition, not its listener list."""
    p = pairs(spark, data_dir)
    agg = p.groupBy("song_id").agg(
        F.hll_sketch_agg(F.col("uid"), HLL_LG_K).alias("_sk"), F.count(F.lit(1)).alias("plays"))
    return agg.select("song_id", F.hll_sketch_estimate("_sk").cast("double").alias("listeners_est"), "plays")


QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of app session length in events and minutes."""
    e = tables.activity_log(spark, data_dir).select("sessionId", "ts")
    sessions = e.groupBy("sessionId").agg(
        F.count(F.lit(1)).alias("events"), ((F.max("ts") - F.min("ts")) / 60000.0).alias("minutes"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = sessions.agg(
        F.percentile_approx("events", qs, QUANTILE_ACCURACY).alias("ev"),
        F.percentile_approx("minutes", qs, QUANTILE_ACCURACY).alias("mi"),
        F.count(F.lit(1)).alias("sessions"))
    rows = F.arrays_zip(qs.alias("q"), F.col("ev").alias("events_q"), F.col("mi").alias("minutes_q"))
    return agg.select(F.inline(rows), "sessions").select(
        "q", F.col("events_q").cast("double"), F.col("minutes_q").cast("double"), "sessions")


def approx_top_titles(spark: SparkSession, data_dir: str, min_share: float = 0.005) -> DataFrame:
    """Titles with at least ``min_share`` of all plays.  Per-title counts are combined
    map-side like a word count and checkpointed; the play total is then summed from
    those counts, so the plays are scanned once."""
    p = (tables.activity_log(spark, data_dir).where(is_play(F.col("page")) & F.col("song").isNotNull())
         .select(upper_key(F.col("song")).alias("title")))
    counts = p.groupBy("title").agg(F.count(F.lit(1)).cast("double").alias("plays_est")).checkpoint(eager=True)
    total = counts.agg(F.sum("plays_est")).first()[0] or 0.0
    return counts.where(F.col("plays_est") >= F.lit(min_share * total)).select(
        "title", "plays_est", (F.col("plays_est") / F.lit(float(max(total, 1)))).alias("share_est"))


def stratified_play_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """About ``fraction`` of the plays of every level, each play kept independently with
    that probability (so each level, NULL included, is sampled at the same rate).  The
    choice hangs on the seed and on the row's place in its file, not on partitions."""
    a = tables.activity_log(spark, data_dir)
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return a.where(is_play(F.col("page")) & (F.pmod(place, F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000))))


__all__ = ["approx_listeners_per_song", "approx_session_length_quantiles", "approx_top_titles",
           "stratified_play_sample", "events"]
