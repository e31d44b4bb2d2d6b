"""Exact co-occurrence counts between items sharing members, as a blocked Gram product.

For items (artists) and members (listeners), shared(a, b) = |L(a) & L(b)| is the
entry (a, b) of M^T M, where M is the member-by-item 0/1 matrix.  Items are cut into
blocks of ``block_items``.  A member's items are packed into one list per block, and each
pair of its blocks goes to the task that counts this pair of blocks.  That task reads its
members as a stream and adds them up in one dense matrix, so only final counts leave it,
and of those only the ones that are large enough.  A member with very many items costs a
list per block, never a list of all its item pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.relational import with_positions
from starhouse.session import stored

COUNT_SCHEMA = "a long, b long, shared long"
#: Item pairs of members that are added up at once.
PAIRS_AT_ONCE = 1 << 20


def _dense_index(df: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct values of ``col`` numbered 0, 1, ... in ascending (binary) order."""
    numbered = with_positions(df.select(col).distinct(), [col], "_pos")
    return numbered.select(col, (F.col("_pos") - 1).alias(name))


def shared_members(pairs: DataFrame, item: str, member: str, min_members: int = 1, min_shared: int = 1,
                   block_items: int = 2048, chunk_members: int = 4096) -> DataFrame:
    """Per unordered item pair (``item_a`` < ``item_b``) among items with at least
    ``min_members`` members: ``shared`` members (at least ``min_shared``) and the two
    member counts ``n_a`` and ``n_b``.  A task adds up ``chunk_members`` members at a time."""
    edges = stored(pairs.select(F.col(item).alias("i"), F.col(member).alias("m")).where("i is not null and m is not null").distinct(), "members")
    sizes = edges.groupBy("i").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_members)
    items = stored(_dense_index(sizes, "i", "item").join(sizes, "i"), "items")
    place = F.struct(F.floor(F.col("item") / block_items).cast("int").alias("blk"), (F.col("item") % block_items).cast("int").alias("at"))
    lists = (edges.join(items.select("i", "item"), "i").select("m", place.alias("p")).groupBy("m", "p.blk").agg(F.collect_list("p.at").alias("ats")))
    lists = stored(lists, "blocks")
    met = lists.select("m", F.col("blk").alias("bi"), F.col("ats").alias("left")).join(
        lists.select("m", F.col("blk").alias("bj"), F.col("ats").alias("right")), "m").where("bi <= bj").drop("m")

    # Defined here so that they are shipped to Python workers by value.
    def add_pairs(counts: np.ndarray, left: pa.ListArray, right: pa.ListArray) -> None:
        """Add 1 to ``counts[i, j]`` for all i of ``left`` and j of ``right`` in each row."""
        ls, rs = left.offsets.to_numpy(), right.offsets.to_numpy()
        lv, rv = left.values.to_numpy(), right.values.to_numpy()
        nl, nr = np.diff(ls), np.diff(rs)
        pairs = nl.astype(np.int64) * nr
        large = pairs > PAIRS_AT_ONCE // 64
        for k in np.flatnonzero(large):
            counts[np.ix_(lv[ls[k]:ls[k + 1]], rv[rs[k]:rs[k + 1]])] += 1
        small = np.flatnonzero(~large)
        cuts = np.flatnonzero(np.diff(np.cumsum(pairs[small]) // PAIRS_AT_ONCE)) + 1
        for rows in np.split(small, cuts):
            n = pairs[rows]
            row = np.repeat(rows, n)
            place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            np.add.at(counts, (lv[ls[row] + place // nr[row]], rv[rs[row] + place % nr[row]]), 1)

    def _block_counts(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of all item pairs of one pair of blocks."""
        bi, bj = (k.as_py() for k in key)
        counts = np.zeros((block_items, block_items), dtype=np.int32)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_members):
                part = batch.slice(start, chunk_members)
                add_pairs(counts, part.column("left"), part.column("right"))
        step = max(1, PAIRS_AT_ONCE // block_items)
        for top in range(0, block_items, step):
            a, b = np.nonzero(counts[top:top + step] >= max(1, min_shared))
            shared = counts[top + a, b].astype(np.int64)
            a, b = a + top + bi * block_items, b + bj * block_items
            keep = a < b
            yield pa.RecordBatch.from_arrays([pa.array(x[keep].astype(np.int64)) for x in (a, b, shared)], names=["a", "b", "shared"])

    totals = met.groupBy("bi", "bj").applyInArrow(_block_counts, COUNT_SCHEMA)
    named = items.select("item", "i", "n")
    return (totals.join(named.select(F.col("item").alias("a"), F.col("i").alias("item_a"), F.col("n").alias("n_a")), "a")
                  .join(named.select(F.col("item").alias("b"), F.col("i").alias("item_b"), F.col("n").alias("n_b")), "b")
                  .select("item_a", "item_b", F.col("shared").cast("long"), "n_a", "n_b"))
