"""Pairs of texts that are one edit apart, found through what is left when a letter is taken out.

Two texts that differ by one inserted, deleted or replaced letter become equal when at most one
letter is taken out of each.  Each text is therefore filed under the hashes of itself and of all its
shorter variants, and only texts that meet under a hash are compared.  A text of n letters has
n + 1 variants, so the work is quadratic in the length of a text but never in the number of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def variant_hashes(text: Column) -> Column:
    """Hashes of a text and of each variant that lacks one of its letters."""
    n = F.length(text)
    without = lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n)))
    shorter = F.when(n > 0, F.transform(F.sequence(F.lit(1), n), without)).otherwise(F.array().cast("array<bigint>"))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def within_one_edit(left: DataFrame, right: DataFrame, left_text: str, right_text: str) -> DataFrame:
    """Pairs of distinct texts of both sides that are equal (``edits`` 0) or one letter apart (1).  NULL pairs with nothing."""
    texts = lambda df, c: df.where(F.col(c).isNotNull()).select(c).distinct()
    ours, theirs = texts(left, left_text), texts(right, right_text)
    filed = lambda df, c: df.select(c, F.explode(variant_hashes(F.col(c))).alias("_variant"))
    edits = F.levenshtein(left_text, right_text, 1)
    near = filed(ours, left_text).join(filed(theirs, right_text), "_variant").where(
        (F.col(left_text) != F.col(right_text)) & (edits == 1)).select(left_text, right_text).distinct()
    same = ours.join(theirs, F.col(left_text) == F.col(right_text))
    return same.withColumn("edits", F.lit(0)).unionByName(near.withColumn("edits", F.lit(1)))
