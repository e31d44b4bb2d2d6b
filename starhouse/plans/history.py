"""Listeners as they were at the time of a play.

``users`` keeps only the newest attributes of each listener.  The history keeps a row for every
change, so that old plays can be told by the name, gender and level of their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.relational import latest_per_key, plays
from starhouse.operators.sequences import as_of_join, previous_values, time_bucket
from starhouse.plans import star
from starhouse.plans.layouts import stored_fact
from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import STG_EVENTS

ATTRIBUTES = {"first_name": "firstName", "last_name": "lastName", "gender": "gender", "level": "level"}


def listener_history(events: DataFrame) -> DataFrame:
    """One row per listener and change: the attributes from ``valid_from`` on, as their plays tell them.

    Of several plays at one moment the greatest attributes count, as in ``users``, so each listener's last row
    here is their row there.  The order in which events landed does not matter."""
    moments = latest_per_key(plays(events).where(F.col("userId").isNotNull() & F.col("ts").isNotNull()), ["userId", "ts"], [],
                             list(ATTRIBUTES.values()))
    seen = moments.select(F.col("userId").alias("user_id"), F.col("ts").alias("valid_from"),
                          F.struct(*[F.col(c).alias(name) for name, c in ATTRIBUTES.items()]).alias("is"))
    steps = previous_values(seen.withColumn("_hour", time_bucket(F.col("valid_from"))), ["user_id"], ["valid_from"], ["is"], "_hour")
    return steps.where(~F.col("is").eqNullSafe(F.col("prev_is"))).select("user_id", "valid_from", "is.*")


def with_listener_then(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Songplays with their listener's attributes at the time of the play, and since when these held."""
    then = as_of_join(fact.select("songplay_id", "start_time", "user_id", "song_id"), history, ["user_id"], "start_time", "valid_from",
                      {"valid_from": "valid_from", **{name: name for name in ATTRIBUTES}})
    return then.select("songplay_id", "start_time", "user_id", "song_id", *ATTRIBUTES, "valid_from")


def songplays_with_listener_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each songplay with the name, gender and level that its listener had at that time."""
    wh = Warehouse.open(spark)
    wh.append(star.staged_events(spark, data_dir, plays_only=True), STG_EVENTS)
    events = wh.read(STG_EVENTS)
    return with_listener_then(stored_fact(wh, events, star.staged_songs(spark, data_dir)), listener_history(events))
