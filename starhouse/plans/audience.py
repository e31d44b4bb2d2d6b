"""Distinct listeners over any span of days, from exact bitmaps that are kept per day, and the subscriber base.

Each load of plays adds one row per day, level and range of listener ids: a bitmap of those who
played.  Bitmaps of any days merge to the exact set of their listeners.  So a new day, or a late
event, is added without reading old events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.columns import month_of, year_of
from starhouse.plans.reports import events
from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import TableSpec
from starhouse.session import checkpoint_root

LISTENER_DAYS = TableSpec("listener_days", T.StructType([
    T.StructField("day", T.DateType()), T.StructField("level", T.StringType()),
    T.StructField("id_range", T.LongType()), T.StructField("listeners", T.BinaryType())]), sort_by=("day",))


def day_bitmaps(plays: DataFrame) -> DataFrame:
    """Rows of LISTENER_DAYS for plays (day, level, uid); those without a listener are left out."""
    return plays.where(F.col("uid").isNotNull()).groupBy("day", "level", F.bitmap_bucket_number("uid").alias("id_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("uid")).alias("listeners"))


def rolling_listeners(bitmaps: DataFrame, spans: dict[str, int]) -> DataFrame:
    """Per day with a listener: the distinct ones of the last so many days, the day itself included, for each name in ``spans``."""
    reached = bitmaps.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(max(spans.values()) - 1))))
    merged = reached.groupBy(F.date_add("day", F.col("back")).alias("day"), "id_range").agg(
        F.min("back").alias("back"), *[F.expr(f"bitmap_or_agg(listeners) FILTER (WHERE back < {n})").alias(name) for name, n in spans.items()])
    counts = merged.groupBy("day").agg(F.min("back").alias("back"), *[F.sum(F.coalesce(F.bitmap_count(name), F.lit(0))).alias(name) for name in spans])
    return counts.where("back = 0").drop("back")


def monthly_listeners(bitmaps: DataFrame) -> DataFrame:
    """Per month: distinct listeners, in all and by level."""
    month = F.col("day").cast("timestamp_ntz")
    merge = lambda where: F.expr(f"bitmap_or_agg(listeners) FILTER (WHERE {where})")
    kinds = {"players": "true", "free_players": "level = 'free'", "paid_players": "level = 'paid'"}
    merged = bitmaps.groupBy(year_of(month).alias("year"), month_of(month).alias("month"), "id_range").agg(
        *[merge(where).alias(name) for name, where in kinds.items()])
    return merged.groupBy("year", "month").agg(*[F.sum(F.coalesce(F.bitmap_count(name), F.lit(0))).alias(name) for name in kinds])


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct playing listeners of that day and of the 7 and 30 days up to it.

    The newest day is added after all others, to bitmaps that are stored by then."""
    wh = Warehouse.open(spark)
    plays = events(spark, data_dir, ["page", "ts", "userId", "level"]).where("play")
    newest = plays.agg(F.max("day")).first()[0]
    for part in (plays.where(F.col("day") < F.lit(newest)), plays.where(F.col("day") == F.lit(newest))):
        wh.append(day_bitmaps(part), LISTENER_DAYS)
    return rolling_listeners(wh.read(LISTENER_DAYS), {"players": 1, "players_7d": 7, "players_30d": 30})


def status_changes(log: DataFrame) -> DataFrame:
    """Per day and status, how many more listeners (uid) have it than the day before; each day with an event has a row.

    A listener's last event of a day settles their status: cancelled, or else their level.  At one moment a
    cancellation counts first, then the greatest level."""
    cancelled = F.col("page").eqNullSafe(F.lit("CancelConfirm"))
    last = F.max(F.struct("ts", cancelled.alias("cancelled"), "level")).alias("last")
    days = log.where(F.col("uid").isNotNull() & F.col("day").isNotNull()).groupBy("uid", "day").agg(last).select(
        "uid", "day", F.when(F.col("last.cancelled"), "cancelled").otherwise(F.col("last.level")).alias("status"))
    # A window over one row per listener and day, however many events they have.
    before = days.withColumn("before", F.lag("status").over(Window.partitionBy("uid").orderBy("day")))
    steps = F.array(F.struct("status", F.lit(1).alias("step")), F.struct(F.col("before").alias("status"), F.lit(-1).alias("step")))
    return before.select("day", F.explode(steps).alias("s")).where(F.col("s.status").isNotNull()).groupBy("day", "s.status").agg(
        F.sum("s.step").alias("step"))


def subscriber_base(changes: DataFrame) -> DataFrame:
    """Listeners of each status at the end of each day in ``changes``, which has a row per day and status."""
    by_status = Window.partitionBy("status").orderBy("day")
    ends = F.max("day").over(Window.partitionBy())
    held = changes.select("day", "status", F.sum("step").over(by_status).alias("listeners"),
                          F.coalesce(F.date_sub(F.lead("day").over(by_status), 1), ends).alias("until"))
    each_day = held.where(F.col("listeners") > 0).select(F.explode(F.sequence("day", "until")).alias("day"), "status", "listeners")
    return each_day.join(changes.select("day").distinct(), "day", "left_semi")


def subscriber_base_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free, paid and cancelled listeners at the end of each day, those without an event that day included."""
    checkpoint_root(spark)
    changes = status_changes(events(spark, data_dir, ["page", "ts", "userId", "level"]))
    return subscriber_base(changes.checkpoint(eager=True))
