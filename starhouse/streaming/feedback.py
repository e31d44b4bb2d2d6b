"""Thumbs and playlist additions credited to the play they follow, from a stream of app events.

A play that lands late takes over the feedback that follows it, so a credit is final only once no event
within the allowed lateness can come before it.  Until then it stands among the pending ones, which every
batch works out anew.  From batch to batch go the events of the last eight days and, for each app session, its
last play before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.columns import epoch_millis, is_play
from starhouse.operators.sequences import last_value_before, time_bucket
from starhouse.plans.reports import FEEDBACK_PAGES
from starhouse.schemas import ACTIVITY_LOG
from starhouse.session import fresh_folder
from starhouse.sources import tables
from starhouse.streaming.jobs import LATENESS_MS, event_stream, run_to_end, table_source
from starhouse.streaming.sinks import BatchSink

MOMENT = ["session_id", "at", "item_in_session"]
#: ``event`` tells apart events that are equal in all columns here; it is NULL for plays.
HELD = "session_id bigint, at bigint, item_in_session bigint, page string, event bigint, song string, artist string"
CREDITED = "session_id bigint, event_time timestamp_ntz, item_in_session bigint, page string, song string, artist string, play_time timestamp_ntz"


def plays_and_feedback(events: DataFrame) -> DataFrame:
    """The events that matter, in the form in which they are held."""
    play = is_play(F.col("page"))
    return events.where(play | F.col("page").isin(*FEEDBACK_PAGES)).select(
        F.col("sessionId").alias("session_id"), F.col("ts").alias("at"), F.col("itemInSession").alias("item_in_session"), "page",
        F.when(~play, F.xxhash64(*[F.col(c).isNull() for c in ACTIVITY_LOG.fieldNames()], *ACTIVITY_LOG.fieldNames())).alias("event"),
        F.when(play, F.col("song")).alias("song"), F.when(play, F.col("artist")).alias("artist"))


def without_repeats(held: DataFrame) -> DataFrame:
    """Each feedback event once, and one play per moment: the smallest song, then artist, NULL last."""
    first = F.min(F.struct(F.col("song").isNull(), "song", F.col("artist").isNull(), "artist")).alias("first")
    return held.groupBy(*MOMENT, "page", "event").agg(first).select(*MOMENT, "page", "event", "first.song", "first.artist")


def credit(held: DataFrame) -> DataFrame:
    """Feedback with the latest earlier play of its session.  At one moment feedback comes before a play."""
    ordered = held.withColumns({"is_play": is_play(F.col("page")), "_hour": time_bucket(epoch_millis(F.col("at"))), "play_at": F.col("at")})
    found = last_value_before(ordered, ["session_id"], ["at", "item_in_session", "is_play"], ["song", "artist", "play_at"], "is_play", "_hour")
    return found.where(~F.col("is_play")).select(
        "session_id", epoch_millis(F.col("at")).alias("event_time"), "item_in_session", "page", F.col("last_song").alias("song"),
        F.col("last_artist").alias("artist"), epoch_millis(F.col("last_play_at")).alias("play_time"))


def run_feedback(events: DataFrame, root: str) -> BatchSink:
    """Credit streamed feedback: for good in ``credited``, and as it stands so far in ``pending``.

    Events that land more than eight days behind the newest one are left out, as their repeats could no longer be told."""
    sink = BatchSink(f"{root}/out")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if sink.is_committed(spark, batch_id):
            return
        before = sink.high_water(spark)
        in_time = batch if before is None else batch.where(F.col("ts") >= before - LATENESS_MS)
        earlier = sink.read(spark, "held", HELD).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        held = without_repeats(earlier.unionByName(plays_and_feedback(in_time))).checkpoint(eager=True)
        newest = max((ms for ms in (before, batch.agg(F.max("ts")).first()[0]) if ms is not None), default=None)
        settled = F.col("at") < F.lit(newest).cast("bigint") - LATENESS_MS
        event_settled = F.col("event_time") < epoch_millis(F.lit(newest).cast("bigint") - LATENESS_MS)
        credits = credit(held).checkpoint(eager=True)
        last = F.max(F.struct("at", "item_in_session", "page", "event", "song", "artist")).alias("last")
        last_plays = held.where(settled & is_play(F.col("page"))).groupBy("session_id").agg(last).select("session_id", "last.*")
        sink.write({"credited": credits.where(event_settled), "pending": credits.where(~event_settled),
                    "held": held.where(~settled).unionByName(last_plays)}, batch_id, high=newest)

    run_to_end(events.writeStream.foreachBatch(each), f"{root}/checkpoint")
    return sink


def all_feedback(sink: BatchSink, spark: SparkSession) -> DataFrame:
    """Every feedback event once: final credits, and those pending after the newest batch."""
    pending = sink.read(spark, "pending", CREDITED).where(F.col("batch_id") == F.lit(sink.last_batch(spark)).cast("bigint"))
    return sink.read(spark, "credited", CREDITED).unionByName(pending).drop("batch_id")


def streaming_song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback events of a folder's app events, read as a stream, each with the play it follows."""
    root = fresh_folder(spark, "feedback_stream")
    return all_feedback(run_feedback(event_stream(spark, *table_source(spark, data_dir, tables.ACTIVITY_LOG)), root), spark)
