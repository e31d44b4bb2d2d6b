"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints of 64 bits that differ in at most three places agree in two of any five
blocks.  So each distinct fingerprint goes to ten shards, one per pair of blocks, named by
the bits of the pair.  A shard holds its fingerprints in BK-trees, where the children of a
node are keyed by their Hamming distance to it, and a search follows only edges that lie
within the radius.

A shard of many fingerprints, as a large group of near copies gives, is cut into parts of
bounded size.  Each pair of parts is searched in a task of its own.  Tasks report only as many
links as connect what they found, and those links give the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.components import components
from starhouse.llm.tables import corpus_table, stored

MAX_DISTANCE = 3
SHINGLE_WORDS = 3
#: Fingerprints in one part of a shard.
PART = 2048


def fingerprint(text: bytes, n: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """SimHash over word shingles: a bit is set if it is in over half their hashes."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    ends = ends[min(n, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long; zero for a NULL text or one without words."""

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.array([fingerprint(t.as_buffer().to_pybytes(), shingle_words) if t.is_valid else 0
                              for t in batch.cast(pa.binary())], np.uint64)
            yield pa.array(found.view(np.int64))

    return prints(text.cast("string"))


class BKTree:
    """Numbers by Hamming distance: each child hangs on the edge of its distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node, children = self.root
        while d := (node ^ value).bit_count():
            if d not in children:
                children[d] = (value, {})
                return
            node, children = children[d]

    def within(self, value: int, radius: int) -> Iterator[int]:
        nodes = [self.root] if self.root else []
        while nodes:
            node, children = nodes.pop()
            d = (node ^ value).bit_count()
            if d <= radius:
                yield node
            nodes += [child for edge, child in children.items() if d - radius <= edge <= d + radius]


def connecting_links(left: list[int], right: list[int] | None, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is within the radius: among ``left``, or from ``left`` to ``right``."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    tree, links = BKTree(), []
    for value in right or ():
        tree.add(value)
    for value in left:
        for other in tree.within(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                links.append((value, other))
        if right is None:
            tree.add(value)
    return links


def block_masks(radius: int) -> list[int]:
    """Masks of two out of radius + 2 blocks of bits; values within the radius agree under one of them."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, radius: int = MAX_DISTANCE, part: int = PART) -> DataFrame:
    """Links (a, b) that connect all distinct values of the long column ``fp`` within the radius."""
    masks = F.array(*[F.lit(signed(m)) for m in block_masks(radius)])
    keyed = prints.select("fp", F.posexplode(masks).alias("mask", "bits")).select(
        "fp", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("shard"))
    sizes = keyed.groupBy("mask", "shard").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    parts = F.ceil(F.col("n") / part).cast("int")
    placed = keyed.join(sizes, ["mask", "shard"]).withColumn("parts", parts).withColumn(
        "own", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
    # A part meets itself and every other part of its shard once.
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "fp", "mask", "shard", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cells arrive one after the other; the last one of a batch may go on in the next."""
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            keys = held[["mask", "shard", "i", "j"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            if len(cuts):
                yield linked(held.iloc[:cuts[-1]], cuts[:-1])
                held = held.iloc[cuts[-1]:]
        if held is not None and len(held):
            yield linked(held, [])

    def linked(rows: pd.DataFrame, cuts) -> pd.DataFrame:
        values = rows["fp"].to_numpy().view(np.uint64)
        own, i, j = (rows[c].to_numpy() for c in ("own", "i", "j"))
        found = []
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            if i[a] == j[a]:
                found += connecting_links(values[a:b].tolist(), None, radius)
            else:
                left = own[a:b] == i[a]
                found += connecting_links(values[a:b][left].tolist(), values[a:b][~left].tolist(), radius)
        return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    grouped = cells.repartition("mask", "shard", "i", "j").sortWithinPartitions("mask", "shard", "i", "j")
    return grouped.mapInPandas(search, "a long, b long").distinct()


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                      max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per document: key, ``fp`` and ``component_id``, the smallest key it reaches over links.

    Texts without words, and NULL ones, have fingerprint zero and are linked like others.
    Keys are whole numbers.  Rows with a NULL key belong to the class of their text."""
    prints = stored(docs.select(F.col(key).alias(key), simhash(F.col(text), shingle_words).alias("fp")), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min(key).alias("first")), "distinct-fingerprints")
    links = stored(fingerprint_links(nodes.select("fp"), max_distance), "fingerprint-links")
    # Fingerprints are connected first and named by keys afterwards, as some may have no key but link others.
    members = stored(nodes.join(components(links), F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")), "fingerprint-components")
    least = stored(members.groupBy("component").agg(F.min("first").alias("component_id")), "component-keys")
    classes = members.join(least, "component").select("fp", "component_id")
    return prints.join(classes, "fp").select(key, "fp", "component_id")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its class of near duplicates."""
    classes = duplicate_classes(corpus_table(spark, data_dir, "documents"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
