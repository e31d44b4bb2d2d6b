"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.tables import stored


def star(links: DataFrame, larger: bool) -> DataFrame:
    """Each node's neighbours linked to the smallest of the node and its neighbours.

    ``larger`` re-links only neighbours above the node, else those below it and itself.
    Either way the components stay the same, and chains get shorter."""
    if larger:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(least, "a")
    if larger:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between numbered nodes: (node, component), the smallest node each one reaches.

    Nodes that are themselves the smallest are left out.  Large-star and small-star steps
    alternate until nothing changes, which takes a number of rounds that grows with the
    logarithm of the number of nodes."""
    links = stored(links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
                   .where(F.col("a") != F.col("b")).distinct(), "links")
    seen = None
    while True:
        links = stored(star(star(links, larger=True), larger=False), "links")
        # Sums of hashes tell whether the set of links is still the same.
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
