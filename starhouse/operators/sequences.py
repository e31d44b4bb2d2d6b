"""Ordered per-key computations that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(ts)`` sorts all rows of a key in one task;
a shared account holding a third of all events would make that task the whole job.
Here every per-row window runs inside (key, time bucket) partitions, and the values
that cross a bucket boundary come from a small per-bucket table (one row per key and
bucket) that is scanned with its own window.  Results equal the single-window form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column, seconds: int = 3600) -> Column:
    """Bucket number of a zone-less timestamp: whole ``seconds`` since the epoch."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", epoch, ts) / F.lit(seconds))


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                    bucket: str) -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols``: the value on the previous row in ``order``
    within ``keys`` (NULL on a key's first row), plus ``_has_prev``.

    ``bucket`` must be non-decreasing in ``order`` (for example an hour of ``ts``).
    Rows tied on all of ``order`` are ordered by ``cols`` to stay deterministic."""
    sort_cols = list(order) + [c for c in cols if c not in order]
    w_in = Window.partitionBy(*keys, bucket).orderBy(*sort_cols)
    with_lag = df.select("*", *[F.lag(c).over(w_in).alias(f"prev_{c}") for c in cols],
                         (F.row_number().over(w_in) == 1).alias("_first_in_bucket"))
    last = (df.groupBy(*keys, bucket)
              .agg(F.max(F.struct(*[F.col(c) for c in sort_cols])).alias("_last")))
    w_b = Window.partitionBy(*keys).orderBy(bucket)
    edges = last.select(*keys, bucket, F.lag("_last").over(w_b).alias("_carry"))
    joined = with_lag.join(edges, list(keys) + [bucket], "left")
    out = joined.select(
        *[c for c in with_lag.columns if not c.startswith("prev_") and c != "_first_in_bucket"],
        *[F.when(F.col("_first_in_bucket"), F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
          for c in cols],
        F.when(F.col("_first_in_bucket"), F.col("_carry").isNotNull()).otherwise(F.lit(True)).alias("_has_prev"),
    )
    return out


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], flag: str,
                  bucket: str, name: str) -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` true up to and including this row,
    in ``order`` within ``keys`` (a segmented running sum over time buckets)."""
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = df.withColumn("_run", F.sum(F.col(flag).cast("long")).over(w_in))
    per_bucket = df.groupBy(*keys, bucket).agg(F.sum(F.col(flag).cast("long")).alias("_n"))
    w_b = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, bucket, F.coalesce(F.sum("_n").over(w_b), F.lit(0)).alias("_offset"))
    return (inner.join(offsets, list(keys) + [bucket], "left")
                 .withColumn(name, F.col("_run") + F.col("_offset")).drop("_run", "_offset"))


def last_value_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                      present: str, bucket: str) -> DataFrame:
    """Add ``last_<c>`` for each of ``cols``: the values of the latest earlier row (in
    ``order`` within ``keys``) on which ``present`` holds, NULL if there is none.

    Runs inside (key, bucket) windows; rows whose latest such row lies in an earlier
    bucket take it from a per-bucket table scanned with its own window."""
    sort_cols = list(order)
    packed = F.when(F.col(present), F.struct(*[F.col(c) for c in sort_cols], *[F.col(c).alias(f"v_{c}") for c in cols]))
    w_in = Window.partitionBy(*keys, bucket).orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn("_pk", packed).withColumn("_in", F.last("_pk", ignorenulls=True).over(w_in))
    per_bucket = df.withColumn("_pk", packed).groupBy(*keys, bucket).agg(F.max("_pk").alias("_bl"))
    w_b = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, bucket, F.last("_bl", ignorenulls=True).over(w_b).alias("_carry"))
    out = inner.join(carry, list(keys) + [bucket], "left")
    chosen = F.coalesce(F.col("_in"), F.col("_carry"))
    return out.select(*df.columns, *[chosen.getField(f"v_{c}").alias(f"last_{c}") for c in cols])


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], col: str,
                       bucket: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``col`` over all earlier rows in ``order`` within
    ``keys`` (NULL on a key's first row), segmented over buckets like the scans above."""
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn("_inmax", F.max(col).over(w_in))
    per_bucket = df.groupBy(*keys, bucket).agg(F.max(col).alias("_bmax"))
    w_b = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, bucket, F.max("_bmax").over(w_b).alias("_carry"))
    out = inner.join(carry, list(keys) + [bucket], "left")
    best = F.when(F.col("_inmax").isNull(), F.col("_carry")).when(F.col("_carry").isNull(), F.col("_inmax")) \
            .otherwise(F.greatest("_inmax", "_carry"))
    return out.select(*df.columns, best.alias(name))


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], at: str, since: str, values: dict[str, str]) -> DataFrame:
    """All ``left`` rows, each with values of the newest ``right`` row of its key whose ``since`` is not after its ``at``.

    ``values`` maps new column names to columns of ``right``.  Of rows with the same ``since``, the one with the
    greatest values counts.  The new columns are NULL where there is no such row, or where a key or ``at`` is NULL.
    Both sides are put in one order and scanned in time buckets, so rows are never paired with all rows of their key."""
    picked = {f"_value_{name}": F.col(column) for name, column in values.items()}
    known = right.dropna(subset=[*keys, since]).select(*keys, F.col(since).alias("_at"), F.lit(False).alias("_asks"),
                                                       *[c.alias(name) for name, c in picked.items()])
    asking = left.select(*keys, F.col(at).alias("_at"), F.lit(True).alias("_asks"), F.struct(*left.columns).alias("_row"))
    both = known.unionByName(asking, allowMissingColumns=True).withColumns({"_bucket": time_bucket(F.col("_at")), "_known": ~F.col("_asks")})
    found = last_value_before(both, keys, ["_at", "_asks", *picked], list(picked), "_known", "_bucket").where("_asks")
    return found.select("_row.*", *[F.col(f"last__value_{name}").alias(name) for name in values])
