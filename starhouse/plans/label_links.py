"""Links between the song records that labels deliver and the song catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.misspelt import within_one_edit
from starhouse.plans.behaviour import staged_seconds, without_marks
from starhouse.sources import tables

#: Most seconds between the durations of a label's record and of its song.
TOLERANCE = 0.5


def link_records(records: DataFrame, songs: DataFrame) -> DataFrame:
    """The catalog song that each label record stands for, by title and duration.

    Titles may differ in case and accents, and by one letter if no song has the very title.  A record without a
    duration goes by its title alone.  ``matches`` counts the songs that fit; ``song_id`` is set only if it is one."""
    key = F.upper(without_marks(F.col("title")))
    labelled = records.select("record_id", key.alias("wanted"), staged_seconds("duration").alias("length"))
    known = songs.select("song_id", key.alias("found"), staged_seconds("duration").alias("duration")).distinct()
    # Equal records of different labels are looked up once.
    asked = labelled.select("wanted", "length").distinct().join(within_one_edit(labelled, known, "wanted", "found"), "wanted")
    # Durations are dealt into slots of a second, of which the tolerance touches two.
    slots = F.sequence(*[F.floor(F.col("length") + d).cast("long") for d in (-TOLERANCE, TOLERANCE)])
    timed = asked.where(F.col("length").isNotNull()).withColumn("slot", F.explode(slots)).join(
        known.withColumn("slot", F.floor("duration").cast("long")), ["found", "slot"]).where(
        F.abs(F.col("duration") - F.col("length")) <= F.lit(str(TOLERANCE)).cast("decimal(18,5)"))
    untimed = asked.where(F.col("length").isNull()).join(known.select("found", "song_id").distinct(), "found")
    columns = ["wanted", "length", "edits", "song_id"]
    fits = timed.select(columns).unionByName(untimed.select(columns)).distinct()
    by_edits = fits.groupBy("wanted", "length", "edits").agg(F.count(F.lit(1)).alias("matches"), F.min("song_id").alias("song_id"))
    best = by_edits.groupBy("wanted", "length").agg(F.min(F.struct("edits", "matches", "song_id")).alias("best"))
    title, length = F.col("r.wanted") == F.col("b.wanted"), F.col("r.length").eqNullSafe(F.col("b.length"))
    return labelled.alias("r").join(best.alias("b"), title & length, "left").select(
        "record_id", F.col("best.edits").alias("edits"), F.coalesce("best.matches", F.lit(0)).cast("bigint").alias("matches"),
        F.when(F.col("best.matches") == 1, F.col("best.song_id")).alias("song_id"))


def label_record_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog song that each record delivered by a label stands for; doubtful ones are left open."""
    return link_records(tables.label_catalog(spark, data_dir), tables.song_catalog(spark, data_dir))
