"""Ranked lexical search by the Best Position Algorithm.

Documents are scored by the weights of the terms that they share with a query item.  Tasks hold
their documents in blocks, with an impact list per term: the documents with the term, highest
score first.  For each item, the lists are read from the top.  A document met in one list is
looked up in all others at once, which also marks its places there.  Each list thus has a best
position, up to which every place was seen.  The scores at these positions bound what unseen
documents can reach; the search stops when this is strictly less than the tenth best score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import corpus_table, stored
from starhouse.operators.relational import top_k_per_key

TOP = 10
#: Items searched for in one pass over the documents.
PASS_ITEMS = 2000
#: Places in impact lists that a task holds at once.
BLOCK_PLACES = 1 << 21
#: Places read from each list in the first step; later steps double it.
STEP = 16

#: Letters, digits and all bytes above ASCII make up terms.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

COUNTS = "doc_id long, n_terms long, terms array<int>, counts array<int>"
HITS = "item int, doc_id long, score long"


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with A-Z in lower case; none for NULL."""
    return text.encode().translate(FOLDED).split() if text else []


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of COUNTS for documents with a term: their number of terms, and the counts of those in the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, terms, counts = [], [], [], []
            for doc, t in zip(batch[0].to_pylist(), batch[1]):
                words = t.as_buffer().to_pybytes().translate(FOLDED).split() if t.is_valid else ()
                if words:
                    found, n = np.unique(np.array([vocabulary[w] for w in words if w in vocabulary], np.int32), return_counts=True)
                    keys.append(doc)
                    sizes.append(len(words))
                    terms.append(found)
                    counts.append(n.astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                                              pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                                             names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col(key).cast("long"), F.col(text).cast("binary")).mapInArrow(count, COUNTS)


class ImpactLists:
    """The documents of a block by term, highest impact first."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts, self.n_docs = docs[order], impacts[order], n_docs
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        # Where a document stands in the list of a term.
        slots = terms[order] * n_docs + self.docs
        self.places = np.argsort(slots, kind="stable")
        self.slots = slots[self.places]

    def look_up(self, docs: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each term (rows) and document: the place in all lists, and whether there is one."""
        wanted = terms[:, None] * self.n_docs + docs
        k = np.minimum(np.searchsorted(self.slots, wanted.ravel()).reshape(wanted.shape), len(self.slots) - 1)
        return self.places[k], self.slots[k] == wanted


def best_documents(lists: ImpactLists, terms: np.ndarray, repeats: np.ndarray, floor: int, top: int = TOP) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents of a block with their scores, and all that tie with the last of them.

    ``floor`` is a score that as many documents elsewhere reach; those below it are left out."""
    starts, ends = lists.starts[terms], lists.starts[terms + 1]
    terms, repeats, starts, ends = (a[ends > starts] for a in (terms, repeats, starts, ends))
    if not len(terms):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    met, seen = np.zeros(lists.n_docs, bool), [np.zeros(n, bool) for n in (ends - starts).tolist()]
    best = np.zeros(len(terms), np.int64)
    docs, scores, step = np.empty(0, np.int64), np.empty(0, np.int64), STEP
    while True:
        read = np.concatenate([lists.docs[a + b:min(a + b + step, e)] for a, b, e in zip(starts.tolist(), best.tolist(), ends.tolist())])
        fresh = np.unique(read[~met[read]])
        met[fresh] = True
        if len(fresh):
            places, present = lists.look_up(fresh, terms)
            sums = (np.where(present, lists.impacts[places], 0) * repeats[:, None]).sum(0)
            for k, marks in enumerate(seen):
                marks[places[k][present[k]] - starts[k]] = True
            docs, scores = np.concatenate([docs, fresh]), np.concatenate([scores, sums])
            if len(scores) > top:
                floor = max(floor, int(np.partition(scores, -top)[-top]))
            docs, scores = docs[scores >= floor], scores[scores >= floor]
        for k, marks in enumerate(seen):
            ahead = marks[best[k]:]
            stop = int(ahead.argmin()) if len(ahead) else 0
            best[k] += len(ahead) if len(ahead) and ahead[stop] else stop
        left = best < ends - starts
        # The next place in each list bounds what a document not met yet can have from it.
        bound = int((lists.impacts[(starts + best)[left]] * repeats[left]).sum())
        if not left.any() or bound < max(floor, 1):
            return docs[scores > 0], scores[scores > 0]
        step *= 2


def ranked(items: dict[int, Counter], docs: DataFrame, key: str, text: str, top: int) -> DataFrame:
    """Rows (item, doc_id, score) with at least the ``top`` best documents of each item."""
    vocabulary = {term: k for k, term in enumerate(sorted({t for item in items.values() for t in item}))}
    counts = stored(term_counts(docs, vocabulary, key, text), "term-counts")
    n_docs, n_all = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, held in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    queries = [(item, np.array([vocabulary[t] for t in found], np.int64), np.array(list(found.values()), np.int64))
               for item, found in items.items()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, list[int]] = {item: [] for item, _, _ in queries}
        held, places = [], 0
        for batch in batches:
            for k in range(0, len(batch), 1000):
                held.append(batch.slice(k, 1000))
                places += len(held[-1]["terms"].flatten())
                if places >= BLOCK_PLACES:
                    yield found_in(pa.Table.from_batches(held).combine_chunks(), floors)
                    held, places = [], 0
        if places:
            yield found_in(pa.Table.from_batches(held).combine_chunks(), floors)

    def found_in(block: pa.Table, floors: dict[int, list[int]]) -> pa.RecordBatch:
        lists = block["terms"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        terms, tf = lists.flatten().to_numpy().astype(np.int64), block["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        length = 100 - 75 + 75 * block["n_terms"].to_numpy() * n_docs // n_all
        owners = np.repeat(np.arange(len(block)), sizes)
        impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length[owners]))
        index = ImpactLists(owners, terms, impacts, len(block), len(weights))
        keys, out = block["doc_id"].to_numpy(zero_copy_only=False), []
        for item, own, repeats in queries:
            best = floors[item]
            docs, scores = best_documents(index, own, repeats, best[0] if len(best) == top else 0, top)
            best[:] = sorted(best + scores.tolist())[-top:]
            out.append((np.full(len(docs), item), keys[docs], scores))
        item, doc, score = (np.concatenate(c) for c in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())],
                                          names=["item", "doc_id", "score"])

    return counts.where("doc_id is not null and size(terms) > 0").mapInArrow(search, HITS)


def search_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                 item_text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: item_key, ``rank`` from 1, key and ``score`` (always above 0).

    Equal scores rank by key.  Repeated items count once; items with one key and different texts
    are ranked apart.  Texts that are NULL or have no terms find nothing and are not found.  Documents
    with a NULL key count in the statistics, but are not returned.  Items are read in passes of
    ``PASS_ITEMS``, so that the driver never holds more of them."""
    spark, hits = docs.sparkSession, None
    wanted = items.select(F.col(item_key).alias("item_key"), F.col(item_text).alias("item_text")).distinct()
    numbered = stored(wanted.withColumn("item", F.monotonically_increasing_id()), "items")
    passes = max(1, -(-numbered.count() // PASS_ITEMS))
    for k in range(passes):
        part = numbered.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).collect() if passes > 1 else numbered.collect()
        terms = {n: found for n, row in enumerate(part) if (found := Counter(text_terms(row["item_text"])))}
        keys = spark.createDataFrame([(n, row["item"]) for n, row in enumerate(part)], "n int, number long")
        rows = ranked(terms, docs, key, text, top).join(keys, F.col("item") == F.col("n")).select("number", "doc_id", "score")
        hits = rows if hits is None else hits.union(rows)
    best = top_k_per_key(hits, "number", [F.desc("score"), F.asc("doc_id")], top)
    return best.join(numbered, F.col("number") == F.col("item")).select(
        F.col("item_key").alias(item_key), F.col("rank").cast("int").alias("rank"), F.col("doc_id").alias(key), "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search_items(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
