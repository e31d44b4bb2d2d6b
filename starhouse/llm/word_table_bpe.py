"""Byte-level BPE over tables of distinct words.

Byte-level BPE merges only within words, so the ids of a text are the ids of its words in
order.  Each task splits its texts into words, encodes every distinct word once, and joins
the ids back by position.  Decoding joins each id with its piece of bytes.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm.tables import corpus_table

#: How byte-level BPE splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LATIN_WORDS = regex.compile(WORDS).findall
#: Texts are encoded together until they have this many words, which bounds a task's memory.
WORDS_AT_ONCE = 200_000
#: Words that the tokenizer encodes in one call, and words after which a table is started anew.
ENCODED_AT_ONCE = 10_000
TABLE_WORDS = 300_000


class WordTable:
    """Distinct words in order of first sight, with the ids of each."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.around = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.numbers: dict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def split(self, text: str) -> list[str]:
        """Words of a text.  Beyond Latin-1 the two libraries follow different versions of Unicode,
        so the tokenizer splits such texts itself, which takes longer."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return LATIN_WORDS(text)

    def words(self, text: str) -> list[str]:
        if self.around is None or not self.around.search(text):
            return self.split(text)
        return [w for part in self.around.split(text) for w in ([part] if part in self.special else self.split(part))]

    def encode_new(self) -> None:
        ids, lengths = [self.ids], []
        new = islice(self.numbers, len(self.starts) - 1, None)
        while words := list(islice(new, ENCODED_AT_ONCE)):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.int32))
            lengths += map(len, found)
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths, dtype=np.int64)])

    def encode(self, texts: list[str]) -> pa.Array:
        """A list of ids per text."""
        words = [self.words(t) for t in texts]
        ends = np.cumsum([0, *map(len, words)])
        numbers = np.fromiter((self.numbers[w] for ws in words for w in ws), np.int64, ends[-1])
        self.encode_new()
        lengths = self.starts[numbers + 1] - self.starts[numbers]
        before = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.starts[numbers] - before[:-1], lengths) + np.arange(before[-1])
        return pa.ListArray.from_arrays(pa.array(before[ends].astype(np.int32)), pa.array(self.ids[at]))


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer without padding and truncation, once it is known to be byte-level BPE split by WORDS."""
    parts = json.loads(definition)
    split = parts["pre_tokenizer"] or {}
    plain = all(not (t["single_word"] or t["lstrip"] or t["rstrip"]) for t in parts["added_tokens"])
    if (parts["model"]["type"], split.get("type"), split.get("use_regex", True), split.get("add_prefix_space"),
            parts["normalizer"], plain) != ("BPE", "ByteLevel", True, False, None, True):
        raise ValueError("this needs a byte-level BPE tokenizer without normalizer, prefix blank or trimming tokens")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of texts of about WORDS_AT_ONCE words (counted as four characters each)."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1]) // 4
        if size >= WORDS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode(text: Column, definition: str) -> Column:
    """The ids of a text column; a NULL text has none.  ``definition`` is the tokenizer's JSON."""
    load_tokenizer(definition)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            table, parts = WordTable(tokenizer), []
            for texts in slices(batch):
                parts.append(table.encode(texts))
                if len(table.numbers) > TABLE_WORDS:
                    table = WordTable(tokenizer)
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids(text.cast("string"))


def byte_of_character() -> dict[str, int]:
    """Byte-level BPE writes bytes as characters: printable ones as themselves, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def pieces(definition: str) -> list[bytes]:
    """The bytes of every id."""
    tokenizer, byte = load_tokenizer(definition), byte_of_character()
    added = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    names = [tokenizer.id_to_token(i) or "" for i in range(max([tokenizer.get_vocab_size() - 1, *added]) + 1)]
    return [name.encode() if i in added else bytes(byte[c] for c in name) for i, name in enumerate(names)]


def decode(ids: Column, definition: str) -> Column:
    """The text of a column of ids; bytes that are no UTF-8 become U+FFFD.  NULL gives an empty text."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = pieces(definition).__getitem__
        for batch in batches:
            ends, flat = batch.offsets.to_numpy(), batch.values.to_numpy(zero_copy_only=False)
            valid = batch.is_valid().to_numpy(zero_copy_only=False)
            yield pa.array([b"".join(map(piece, flat[a:b].tolist())).decode("utf-8", "replace") if ok else ""
                            for a, b, ok in zip(ends[:-1], ends[1:], valid)], pa.string())

    return text(ids)


def read_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's JSON from a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenized(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, ``ids`` and their number, ``n_tokens``."""
    return docs.select(F.col(key).alias(key), encode(F.col(text), definition).alias("ids")).withColumn(
        "n_tokens", F.size("ids").cast("long"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of ids and decoded text."""
    definition = read_definition(tokenizer_dir)
    encoded = tokenized(corpus_table(spark, data_dir, "documents"), definition)
    return encoded.select("doc_id", "n_tokens",
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(decode(F.col("ids"), definition), 256).alias("decoded_sha256"))
