"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every piece of the vocabulary in a word.  A Viterbi pass
carries, for each position, only the best score and the number of tokens that reach it.
Ties fall as in the tokenizer itself: of equal scores the one with the longest last piece
stays.  Pieces hold the blank mark at their start only, so words are counted on their own,
and each distinct word of a batch once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import corpus_table

BLANK = "▁"
#: A character outside the vocabulary scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Blanks before a word belong to it.
WORDS = regex.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall

Vocabulary = list[tuple[str, float]]


class PieceCounter:
    """Counts tokens of a vocabulary of (piece, score); characters outside it count as their UTF-8 bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """Tokens of the best split."""
        scores, tokens = [0.0], [0]
        at, best, count, length = 0, -inf, 0, 0
        # Matches come by their end, the longest first; the last entry only closes the word.
        for end, (length_here, value) in chain(self.automaton.iter(word), [(len(word), (0, 0.0))]):
            while at < end:
                if length != 1 and self.unknown + scores[at] > best:
                    best, count = self.unknown + scores[at], tokens[at] + len(word[at].encode())
                scores.append(best)
                tokens.append(count)
                at, best, length = at + 1, -inf, 0
            if length_here:
                length = length_here
                total = value + scores[end + 1 - length]
                if total > best:
                    best, count = total, tokens[end + 1 - length] + 1
        return tokens[-1]


def check(vocabulary: Vocabulary) -> None:
    """Words can only be counted apart if no piece spans two of them, and unknown characters only as bytes."""
    names = {piece for piece, _ in vocabulary}
    if any(BLANK in piece.lstrip(BLANK) for piece in names):
        raise ValueError("a piece of the vocabulary holds a blank after another character")
    if not all(f"<0x{b:02X}>" in names for b in range(256)):
        raise ValueError("the vocabulary lacks pieces for single bytes")


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Tokens of a text column, where blanks become the blank mark and one more goes in front.
    A NULL or empty text has none."""
    check(vocabulary)

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            known: dict[str, int] = {}
            totals = np.zeros(len(batch), np.int64)
            for k, text in enumerate(batch.to_pylist()):
                if text:
                    words = WORDS(BLANK + text.replace(" ", BLANK))
                    for word in set(words).difference(known):
                        known[word] = counter.count(word)
                    totals[k] = sum(map(known.__getitem__, words))
            yield pa.array(totals)

    return counted(text.cast("string"))


def zipf_vocabulary(folder: str | None = None, name: str = "piece_bpe_32k.model") -> Vocabulary:
    """The pieces of a vocabulary file with scores by rank: the log of 1 / (rank + 1).

    The file lists its pieces by falling frequency, which in text is about one over the rank.
    Control pieces never match text."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return [(model.id_to_piece(i), -float(np.log(i + 1.0))) for i in range(model.vocab_size()) if not model.is_control(i)]


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of tokens of every document."""
    docs = corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text"), zipf_vocabulary(tokenizer_dir)).alias("n_tokens"))
