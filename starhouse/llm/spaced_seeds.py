"""Benchmark decontamination with spaced seeds.

A spaced seed is a fixed mask over a window of words that ignores some positions.  The
hash of the other words still matches when an ignored word was replaced.  Hashes of test
items are joined with those of training documents.  Around each hit, item and document are
compared word by word, and an overlap counts if enough words are equal.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import corpus_table, stored

#: Positions that count.  Each mask takes five words.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
#: An overlap is a stretch of this many words of an item, or the whole item if it is shorter ...
OVERLAP_WORDS = 20
#: ... of which this share stands at the same places in the document.
SIMILARITY = 0.8
#: Up to this many hashes of test items, some 50 MB, are broadcast; more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case; none for NULL."""
    return F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def seeds(words: Column) -> Column:
    """For each position the hash under each mask, as an array of arrays; NULL where a mask goes beyond the end."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.transform(F.array(hashes), lambda h: F.transform(h, lambda _, at: F.array(*[
        F.when(at + mask[-1] < F.size(h), F.xxhash64(F.lit(k), *[F.get(h, at + step) for step in mask]))
        for k, mask in enumerate(MASKS)])))[0]


def seed_rows(table: DataFrame, key: str, text: str) -> DataFrame:
    """Rows of (key, at, seed)."""
    found = table.select(F.col(key).alias("key"), F.posexplode(seeds(words(F.col(text)))).alias("at", "by_mask"))
    return found.select("key", "at", F.explode("by_mask").alias("seed")).where("seed is not null")


def best_overlap(item: Column, document: Column, shift: Column) -> Column:
    """The most equal words in any stretch of OVERLAP_WORDS words of ``item``, laid over ``document`` at ``shift``."""
    size = F.least(F.size(item), F.lit(OVERLAP_WORDS))
    equal = F.transform(item, lambda w, at: F.when(
        (at + shift >= 0) & F.coalesce(F.get(document, at + shift) == w, F.lit(False)), 1).otherwise(0))
    return F.array_max(F.transform(F.array(equal), lambda e: F.array_max(F.transform(
        F.sequence(F.lit(1), F.size(item) - size + 1),
        lambda start: F.aggregate(F.slice(e, start, size), F.lit(0), lambda a, b: a + b)))))


def overlaps(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document and test item that overlap: both keys, ``equal_words``, ``of_words`` and ``first_word``,
    the place in the document where the item would start.

    Empty and NULL texts overlap with nothing, nor do rows whose key is NULL.  Items of fewer words
    than a mask spans are too short to tell a leak, and are never found."""
    test = items.where(F.col(item_key).isNotNull()).select(F.col(item_key).alias("item"), words(F.col(text)).alias("item_words"))
    test = stored(test.where(F.size("item_words") > 0), "test-items")
    tested = stored(seed_rows(items.where(F.col(item_key).isNotNull()), item_key, text).select(
        F.col("key").alias("item"), F.col("at").alias("item_at"), "seed").distinct(), "test-seeds")
    if tested.count() <= BROADCAST_SEEDS:
        tested = F.broadcast(tested)
    hits = (seed_rows(docs.where(F.col(key).isNotNull()), key, text).join(tested, "seed")
            .select("key", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    candidates = stored(hits, "seed-hits")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    compared = candidates.join(texts, "key").join(test, "item").withColumn("doc_words", words(F.col("text"))).select(
        "key", "item", "shift", best_overlap(F.col("item_words"), F.col("doc_words"), F.col("shift")).alias("equal_words"),
        F.least(F.size("item_words"), F.lit(OVERLAP_WORDS)).alias("of_words"))
    best = compared.where(F.col("equal_words") >= SIMILARITY * F.col("of_words")).groupBy("key", "item").agg(
        F.max(F.struct("equal_words", "of_words", F.col("shift").alias("first_word"))).alias("best"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item_key), "best.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return overlaps(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
