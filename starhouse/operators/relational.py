"""Relational building blocks of the star schema.

* :func:`plays` keeps song plays (page exactly ``NextSong``).
* :func:`match_plays` pairs plays with catalog records on upper-cased title and exact
  five-place duration; unmatched plays drop out and repeated records multiply a play.
* :func:`latest_per_key` keeps, per key, the values of the row that ranks highest.  It
  is an aggregation (``max`` over a struct), not a window: the partial aggregate runs
  before the shuffle, so a key holding a third of all rows still sends only one row per
  map partition, and no group is ever sorted in one task.
* :func:`with_surrogate_ids` numbers rows uniquely without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.columns import is_play, upper_key


def plays(events: DataFrame, page: str = "page") -> DataFrame:
    """Song plays: rows whose page is exactly ``NextSong`` (a NULL page is not a play)."""
    return events.where(is_play(F.col(page)))


def match_plays(play_rows: DataFrame, records: DataFrame, *,
                song: str = "song", length: str = "length",
                title: str = "title", duration: str = "duration") -> DataFrame:
    """Inner join of plays with catalog records on ``upper(song) = upper(title)`` and
    ``length = duration``.  Both sides keep all their columns; the key columns
    ``_title_key`` and ``_duration_key`` are added.  Spark chooses the strategy: a
    broadcast when the catalog side is measured small, otherwise a sort-merge join whose
    skewed partitions adaptive execution splits."""
    left = play_rows.withColumn("_title_key", upper_key(F.col(song))) \
                    .withColumn("_duration_key", F.col(length))
    right = records.withColumn("_title_key", upper_key(F.col(title))) \
                   .withColumn("_duration_key", F.col(duration))
    overlap = (set(left.columns) & set(right.columns)) - {"_title_key", "_duration_key"}
    for c in overlap:
        right = right.withColumnRenamed(c, f"{c}_rec")
    return left.join(right, ["_title_key", "_duration_key"], "inner")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   values: Sequence[str]) -> DataFrame:
    """Per ``keys``, the ``values`` of the row with the greatest ``order`` tuple.

    Ties on ``order`` are broken by the values themselves (greatest wins), so all values
    always come from one row and the result does not depend on partitioning.  NULLs rank
    lowest; callers put an ``isNull()`` flag first in ``order`` to make NULL rank highest.
    """
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(v) for v in values])
    return (df.groupBy(*keys).agg(F.max(ranked).alias("_top"))
              .select(*keys, *[F.col(f"_top.{v}").alias(v) for v in values]))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples over all of ``cols`` (NULLs compare equal)."""
    return df.select(*cols).distinct()


def with_surrogate_ids(df: DataFrame, name: str, offset: Column | int = 0) -> DataFrame:
    """Prepend a unique, non-NULL BIGINT id starting at ``offset``.

    The id is ``offset`` plus Spark's partition-prefixed row id, so it needs no
    shuffle and no single task; ids are unique but not dense.  Store the result once
    (the ids are fixed from then on); :func:`dense_ids` then closes the gaps.
    """
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return df.select((F.monotonically_increasing_id() + off.cast("bigint")).alias(name), "*")


def partition_offsets(ids: DataFrame, row_id: Column) -> DataFrame:
    """Per partition (``_p``) of partition-prefixed ids, the rows in those before it (``_off``)."""
    counts = ids.groupBy(F.shiftright(row_id, 33).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))
    return counts.select("_p", F.coalesce(before, F.lit(0)).alias("_off"))


def dense_ids(stored: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Stored rows with partition-prefixed ids, renumbered ``start``, ``start`` + 1, ...
    The broadcast offsets have one row per partition."""
    part, local = F.shiftright(F.col(name), 33), F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    joined = stored.join(F.broadcast(partition_offsets(stored, F.col(name))), part == F.col("_p"))
    return joined.select(*[(F.col("_off") + local + start).alias(c) if c == name else F.col(c) for c in stored.columns])


def with_positions(df: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` over the whole DataFrame, on the JVM.

    After a distributed (range-partitioned) sort, a row's position is the number of
    rows in earlier partitions plus its place in its own partition.  The sorted rows
    are checkpointed so that both uses see the same partitions; the offsets table has
    one row per partition, which bounds its broadcast."""
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    offsets = partition_offsets(sorted_rows, F.col("_mid"))
    joined = sorted_rows.join(F.broadcast(offsets), part == F.col("_p"))
    return joined.select(*df.columns, (F.col("_off") + local + 1).alias(name))


def top_k_per_key(df: DataFrame, key: str, order: list, k: int, salts: int = 16) -> DataFrame:
    """The first ``k`` rows per ``key`` in ``order``, cut in two steps: first within
    (key, salt) groups, then within the key over at most ``k * salts`` survivors, so
    a key with a huge number of rows is never ranked in one task."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salts)))
    w1 = Window.partitionBy(key, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(key).orderBy(*order)
    return first.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
