"""Finds and repairs rows that a stored songplays table has lost, doubled or changed.

Equal totals can hide a lost row behind a doubled one, so contents are compared.  Both tables are
summed up in groups of rows, by day and by a hash of the row, as a count and a sum of hashes.
Only groups that differ are then compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.plans import star
from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import SONGPLAYS
from starhouse.session import stored as kept_apart

VALUES = [c for c in SONGPLAYS.columns if c != "songplay_id"]
#: Groups of rows per day.
SHARES = 256


def grouped(rows: DataFrame) -> DataFrame:
    """Rows with their hash and the group that they are compared in."""
    return rows.withColumn("_hash", F.xxhash64(*VALUES)).withColumn("_day", F.to_date("start_time")).withColumn(
        "_share", F.pmod("_hash", F.lit(SHARES)))


def differing_groups(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Groups (_day, _share) that do not hold the same rows in both tables."""
    signed = expected.select("_day", "_share", "_hash", F.lit(1).alias("n")).union(stored.select("_day", "_share", "_hash", F.lit(-1)))
    # A second hash keeps sums from agreeing by accident.
    return signed.groupBy("_day", "_share").agg(*[F.sum(F.col("n") * h.cast("decimal(20,0)")).alias(f"s{k}") for k, h in enumerate(
        (F.lit(1), F.col("_hash"), F.xxhash64("_hash")))]).where("s0 <> 0 or s1 <> 0 or s2 <> 0").select("_day", "_share")


def differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Each combination of values that the tables hold a different number of times, with its rows in both.

    NULLs are equal, and text compares exactly.  Ids are not compared."""
    expected, stored = grouped(expected), grouped(stored)
    groups = kept_apart(differing_groups(expected, stored), "differing")
    same = lambda rows: rows.join(groups.withColumnsRenamed({"_day": "d", "_share": "s"}), F.col("_day").eqNullSafe(F.col("d")) & (F.col("_share") == F.col("s")), "left_semi")
    both = same(expected).select(*VALUES, F.lit(1).alias("e"), F.lit(0).alias("s")).union(same(stored).select(*VALUES, F.lit(0), F.lit(1)))
    return both.groupBy(*VALUES).agg(F.sum("e").alias("expected"), F.sum("s").alias("stored")).where("expected <> stored")


def repair_songplays(wh: Warehouse, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Bring the stored songplays table in line with what staged events and songs give, and return the differences found.

    Right rows keep their ids, the lowest ones where a row stood there too often.  Missing rows get new
    ids.  The table changes over once its new rows are complete."""
    expected = kept_apart(star.build_songplays(events, songs).select(*VALUES), "expected")
    stored = wh.read(SONGPLAYS)
    found = kept_apart(differences(expected, stored), "differences")
    if found.isEmpty():
        return found
    wrong = found.withColumnsRenamed({c: f"_{c}" for c in found.columns})
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VALUES]
    right = stored.join(wrong, match, "left_anti")
    surplus = stored.join(wrong.where("_expected > 0"), match).withColumn(
        "_n", F.row_number().over(Window.partitionBy(*VALUES).orderBy("songplay_id"))).where("_n <= _expected")
    missing = found.where("expected > stored").withColumn("_copy", F.explode(F.sequence(F.lit(1), (F.col("expected") - F.col("stored")).cast("int"))))
    with wh.beside((SONGPLAYS,)) as new:
        kept = right.unionByName(surplus.select(*SONGPLAYS.columns))
        wh.append_with_ids(lambda start: star.with_surrogate_ids(missing.select(*VALUES), "songplay_id", start), SONGPLAYS, "songplay_id",
                           lambda added: new.append(kept.unionByName(added), SONGPLAYS))
        if not new.exists(SONGPLAYS):  # nothing was missing
            new.append(kept, SONGPLAYS)
        wh.adopt(new, (SONGPLAYS,))
    return found
