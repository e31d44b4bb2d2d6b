"""Cleans a corpus of documents for training and turns it into token ids.

Each stage reads the documents that the stage before it kept, as a table of its own.
Columns stay those of ``documents`` up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import assignment_secrets, simhash_bktree, spaced_seeds, toxicity_lexicon, word_table_bpe
from starhouse.llm.tables import corpus_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under one half; the lexicon is learned from those with labels."""
    lexicon = toxicity_lexicon.learn_from_labels(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_lexicon.toxicity(F.col("text"), lexicon) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near duplicates.  Rows without a key stay."""
    classes = simhash_bktree.duplicate_classes(docs)
    later = classes.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(stored(later, "later-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    leaks = spaced_seeds.overlaps(docs, corpus_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the text."""
    cleaned = docs.withColumn("text", assignment_secrets.redacted(F.col("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its key, language and source."""
    ids = word_table_bpe.encode(F.col("text"), word_table_bpe.read_definition())
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
