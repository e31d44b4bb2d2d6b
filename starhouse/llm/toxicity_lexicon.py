"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts as Latin ones, and
digits as the letters they stand for.  An Aho-Corasick automaton then finds all terms of
the lexicon at the start of words.  Terms inside exception phrases do not count.  The sum of
their weights, as such and in relation to the length of the text, gives the score.

The lexicon, its weights and the exceptions are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import corpus_table, stored

#: Letters that look like the Latin letters below them.
LOOKALIKES = ("абвгеікмнорсѕтухјαβεικνορτυχωıⅰ",
              "a6breikmhopcstyxjabeikvoptuxwii")
#: Digits and the letters they stand for.
DIGITS = ("0134578", "oieastb")
FULL_WIDTH = {0xFF41 + k: ord("a") + k for k in range(26)}
FOLDS = str.maketrans(*LOOKALIKES) | str.maketrans(*DIGITS) | FULL_WIDTH

WORD = re.compile(r"[^\W_]+")
#: Terms are the first letters of words, as many as this.
TERM_LENGTHS = range(3, 13)
#: A term must occur in this many toxic texts, and its odds must be this many times (as a logarithm) those in clean ones.
MIN_TEXTS = 8
MIN_WEIGHT = 2.5
#: A classifier is fitted on this many labelled texts at most, which bounds what training takes.
LABELLED_TEXTS = 20_000


class Lexicon(NamedTuple):
    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    #: Of the logistic function: constant, sum of weights, sum in relation to length.
    coefficients: tuple[float, float, float] = (-3.0, 1.0, 1.0)


def fold(text: str) -> str:
    return text.lower().translate(FOLDS)


class Matcher:
    """Finds the terms of a lexicon in folded texts."""

    def __init__(self, lexicon: Lexicon):
        self.automaton = ahocorasick.Automaton()
        for term, weight in lexicon.weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(phrase, (len(phrase), None))
        self.automaton.make_automaton()

    def terms(self, text: str) -> list[tuple[int, float]]:
        """(start, weight) of each term that starts a word outside all exception phrases; one per word."""
        if self.automaton.kind != ahocorasick.AHOCORASICK:  # no terms at all
            return []
        found, shielded = {}, []
        for last, (length, weight) in self.automaton.iter(text):
            start = last - length + 1
            if start and text[start - 1].isalnum():
                continue
            if weight is None:
                if not text[last + 1:last + 2].isalnum():
                    shielded.append((start, last))
            else:
                found[start] = max(weight, found.get(start, weight))
        return [(at, w) for at, w in found.items() if not any(a <= at <= b for a, b in shielded)]

    def features(self, text: str) -> tuple[float, float]:
        """Sum of weights, and the sum per hundred characters, both damped by a logarithm."""
        total = sum(w for _, w in self.terms(text))
        return float(np.log1p(total)), float(np.log1p(100 * total / (len(text) + 100)))


def scores(features: np.ndarray, coefficients: Iterable[float]) -> np.ndarray:
    constant, *slopes = coefficients
    return 1 / (1 + np.exp(-(constant + features @ np.array(slopes))))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The score of a text column, from 0 to 1; a NULL text scores as an empty one."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for batch in batches:
            rows = [matcher.features(fold(t)) if t else (0.0, 0.0) for t in batch.to_pylist()]
            yield pa.array(scores(np.array(rows, float).reshape(-1, 2), lexicon.coefficients))

    return scored(text.cast("string"))


def counted(examples: DataFrame, keys_of) -> DataFrame:
    """In how many toxic and clean texts each key of ``keys_of(folded text)`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_label = Counter(), Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                by_label[toxic].update(keys_of(fold(text or "")))
            keys = list(by_label[0] | by_label[1])
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string()), **{
                name: pa.array([found[k] for k in keys], pa.int64()) for name, found in zip(("clean", "toxic"), by_label)}})

    return examples.mapInArrow(count, "key string, clean long, toxic long").groupBy("key").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def word_starts(text: str) -> set[str]:
    return {word[:n] for word in set(WORD.findall(text)) for n in TERM_LENGTHS if n <= len(word)}


def chosen_terms(found: dict[str, tuple[float, int]]) -> dict[str, float]:
    """The terms worth keeping of {word start: (weight, toxic texts)}.

    A start stays unless it continues one that is kept.  It is lengthened as long as nearly
    all its texts share the next letter, so that ``idio`` becomes ``idiot``."""
    kept: dict[str, float] = {}
    longer: dict[str, list[str]] = {}
    for term in found:
        longer.setdefault(term[:-1], []).append(term)
    for term in sorted(found, key=lambda t: (len(t), t)):
        if any(term.startswith(k) or k.startswith(term) for k in kept):
            continue
        while nxt := [t for t in longer.get(term, ()) if found[t][1] >= 0.9 * found[term][1]]:
            term = nxt[0]
        kept[term] = found[term][0]
    return kept


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 0.01) -> tuple[float, float, float]:
    """Logistic regression by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (y - p) - ridge * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(hessian, gradient), -5, 5)
    return tuple(map(float, w))


def learn(examples: DataFrame) -> Lexicon:
    """A lexicon from ``text`` and ``toxic`` (0 or 1) of at most LABELLED_TEXTS rows.

    Without texts of both labels the lexicon is empty, and every text scores the share of toxic ones."""
    examples = examples.select("text", F.col("toxic").cast("int").alias("toxic"))
    n = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    rate = float(np.log((toxic + 0.5) / (clean + 1.5)))
    if not clean or not toxic:
        return Lexicon({}, (), (rate, 0.0, 0.0))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    starts = counted(examples, word_starts).where(F.col("toxic") >= MIN_TEXTS).withColumn("weight", odds).where(
        F.col("weight") >= MIN_WEIGHT)
    terms = chosen_terms({r["key"]: (r["weight"], r["toxic"]) for r in starts.collect()})
    bare = Matcher(Lexicon(terms))

    def phrases(text: str) -> set[str]:
        """Each term with the word before it and with the word after it."""
        out = set()
        for start, _ in bare.terms(text):
            word = WORD.match(text, start)
            before, after = WORD.findall(text[max(0, start - 40):start]), WORD.match(text, word.end() + 1)
            out |= {f"{before[-1]} {word[0]}"} if before and text[:start].endswith(f"{before[-1]} ") else set()
            out |= {text[start:after.end()]} if after and text[word.end()] == " " else set()
        return out

    harmless = counted(examples, phrases).where((F.col("clean") >= MIN_TEXTS) & (odds < 0)).select("key").collect()
    lexicon = Lexicon(terms, tuple(sorted(r["key"] for r in harmless)))

    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        matcher = Matcher(lexicon)
        return pa.array([list(matcher.features(fold(t or ""))) for t in text.to_pylist()], pa.list_(pa.float64()))

    rows = examples.select(features(F.col("text")).alias("x"), "toxic").collect()
    return lexicon._replace(coefficients=fit_logistic(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows])))


def held_out(key: Column) -> Column:
    """True for the fifth of all documents that training leaves out."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def learn_from_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Lexicon:
    """A lexicon from the labelled documents that are not held out, or from an even choice of them if there are many."""
    chosen = (labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col(key)))
              .select(F.col(key).alias("id"), "toxic").orderBy(F.xxhash64("id"), "id").limit(LABELLED_TEXTS))
    # At most LABELLED_TEXTS rows of two numbers are broadcast.
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    return learn(stored(found.select("text", "toxic"), "labelled"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its score, and whether training left it out."""
    docs = corpus_table(spark, data_dir, "documents")
    lexicon = learn_from_labels(docs, corpus_table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), lexicon).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
