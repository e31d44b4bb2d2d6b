"""Source-to-target reconciliation: named pairs of scalar counts in one report.

Each check names a source and a target aggregate over some DataFrame.  Aggregates over
the same DataFrame are computed in one pass, every pass yields one row per value, and
the rows are grouped by check name, so the whole report is one lazy plan with no cross
joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

@dataclass(frozen=True)
class Check:
    """``source`` and ``target`` are (DataFrame, aggregate) pairs giving one number each."""
    test: str
    source: tuple[DataFrame, Column]
    target: tuple[DataFrame, Column]


def reconcile(checks: list[Check]) -> DataFrame:
    """One row per check, in order: test, source, target and diff = source - target.

    A positive diff means rows were lost on the way; a negative one means rows were
    multiplied.  A non-zero diff is data, not an error."""
    by_frame: dict[int, tuple[DataFrame, list[tuple[int, str, str, Column]]]] = {}
    for i, c in enumerate(checks):
        for which, (df, agg) in (("source", c.source), ("target", c.target)):
            by_frame.setdefault(id(df), (df, []))[1].append((i, c.test, which, agg))
    parts = []
    for df, items in by_frame.values():
        aggs = [agg.cast("bigint").alias(f"a{j}") for j, (_, _, _, agg) in enumerate(items)]
        rows = [F.struct(F.lit(i).alias("_i"), F.lit(test).alias("test"),
                         (F.col(f"a{j}") if which == "source" else F.lit(None).cast("bigint")).alias("source"),
                         (F.col(f"a{j}") if which == "target" else F.lit(None).cast("bigint")).alias("target"))
                for j, (i, test, which, _) in enumerate(items)]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    merged = reduce(DataFrame.unionByName, parts)
    return (merged.groupBy("_i", "test")
                  .agg(F.max("source").alias("source"), F.max("target").alias("target"))
                  .withColumn("diff", F.col("source") - F.col("target"))
                  .orderBy("_i").select("test", "source", "target", "diff"))


def star_checks(stg_events: DataFrame, stg_songs: DataFrame, users: DataFrame, artists: DataFrame,
                songs: DataFrame, time: DataFrame, songplays: DataFrame) -> list[Check]:
    """The five staging-versus-star comparisons of a warehouse load."""
    play = F.col("page") == "NextSong"
    return [
        Check("Count Distinct user_id", (stg_events, F.count_distinct(F.when(play, F.col("userId")))),
              (users, F.count("user_id"))),
        Check("Count Distinct artist_id", (stg_songs, F.count_distinct("artist_id")), (artists, F.count("artist_id"))),
        Check("Count Distinct song_id", (stg_songs, F.count_distinct("song_id")), (songs, F.count("song_id"))),
        Check("Count Distinct time_stamp", (stg_events, F.count_distinct("ts")), (time, F.count("start_time"))),
        Check("Record Count songplays", (stg_events, F.count(F.when(play, F.lit(1)))),
              (songplays, F.count(F.lit(1)))),
    ]
