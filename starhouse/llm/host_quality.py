"""Quality rules for documents, first by document and then by host.

A document fails on its own if it is very short or mostly repeats itself, or if its symbols,
word lengths or repeated lines are not those of prose.  Hosts are then judged by how many of
their documents fail.  A host with few documents says little, so its failure rate is shrunk
towards a beta prior fitted to the rates of all hosts.  Documents of a host whose shrunk rate
is above the limit are dropped with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import corpus_table, stored

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: A document needs this many words, and at most this share of them in repeated windows.
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Prose has at most this many symbols and repeated lines a word, and words of this mean length.
MAX_SYMBOLS = 0.1
MAX_DUP_LINES = 0.1
MEAN_WORD_CHARS = (3, 10)
#: A host is dropped when more than this share of its documents is expected to fail.
MAX_HOST_FAILURE = 0.75


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of ``window`` words found more than once."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    keys = codes[:n]
    for k in range(1, window):
        # Renumber before each step, so that the product never leaves 64 bits.
        keys = np.unique(keys, return_inverse=True)[1] * len(numbers) + codes[k:k + n]
    _, which, found = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(found[which] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[starts + k] = True
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """The COUNTS of one text.  Words are runs of anything but ASCII white space."""
    words = text.split()
    code_points = len(text) - np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80)
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return (len(words), int(code_points) - sum(text.count(c) for c in SPACES), sum(text.count(c) for c in SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words))


def text_counts(text: Column) -> Column:
    """A struct of the COUNTS of a text column; a NULL text counts as an empty one."""

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([measure(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.cast(pa.binary())],
                            np.int64).reshape(-1, len(COUNTS))
            yield pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(len(COUNTS))], list(COUNTS))

    return counts(text.cast("string"))


def own_failure(counts: Column) -> Column:
    """True if the document is very short or mostly repeats itself."""
    return (counts["n_words"] < MIN_WORDS) | (counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])


def unlike_prose(counts: Column) -> Column:
    """True if symbols, repeated lines or word lengths of the document are not those of prose."""
    words, (shortest, longest) = counts["n_words"], MEAN_WORD_CHARS
    return ((counts["n_symbols"] > MAX_SYMBOLS * words) | (counts["n_dup_lines"] > MAX_DUP_LINES * words)
            | ~counts["word_chars"].between(shortest * words, longest * words))


def host_verdicts(judged: DataFrame, host: str, failed: str, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """One row per non-NULL host: its documents, failures, shrunk failure rate and whether it is dropped.

    The beta prior has the mean and the variance of the rates over hosts (method of
    moments).  With one host, or with equal rates, the prior weighs as much as two documents.
    """
    # Written once, so that Spark knows the size and joins a small table of hosts without moving the documents.
    rates = stored(judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")), "host-rates")
    spread = rates.select((F.col("n_failed") / F.col("n_docs")).alias("r")).agg(
        F.avg("r").alias("mean"), F.var_samp("r").alias("var"))
    weight = F.when((F.col("var") > 0) & (F.col("mean") * (1 - F.col("mean")) > F.col("var")),
                    F.col("mean") * (1 - F.col("mean")) / F.col("var") - 1).otherwise(F.lit(2.0))
    # One row over all hosts: a fixed size, read as a scalar.
    mean, prior = next(iter(spread.select("mean", weight.alias("weight")).collect()))
    rate = (F.col("n_failed") + F.lit((mean or 0.0) * prior)) / (F.col("n_docs") + F.lit(prior))
    return rates.withColumn("failure_rate", rate).withColumn("host_dropped", F.col("failure_rate") > max_failure)


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per document: key, host, the COUNTS, ``base_failed``, the host's ``failure_rate`` and ``kept``.

    ``base_failed`` tells of length and repetition alone.  ``failure_rate`` and ``kept`` also
    heed documents unlike prose.  Documents without a host are judged by their own counts only.  Repeated rows count as
    documents of their own.  Other columns of ``docs`` play no part.
    """
    counted = docs.select(F.col(key).alias(key), F.col(host).alias("host"), text_counts(F.col(text)).alias("c"))
    base = own_failure(F.col("c"))
    judged = stored(counted.select(key, "host", "c.*", base.alias("base_failed"),
                                   (base | unlike_prose(F.col("c"))).alias("failed")), "quality")
    verdicts = host_verdicts(judged, "host", "failed").select("host", "failure_rate", "host_dropped")
    return (judged.join(verdicts, "host", "left")
            .withColumn("kept", ~F.col("failed") & ~F.coalesce("host_dropped", F.lit(False)))
            .select(key, "host", *COUNTS, "base_failed", "failure_rate", "kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and whether it is kept."""
    judged = judge_documents(corpus_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "failure_rate")
