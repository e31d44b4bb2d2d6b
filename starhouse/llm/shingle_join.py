"""Documents whose sets of word shingles are nearly equal, found by T-occurrence search.

Two sets can only be nearly equal if both mostly consist of shingles that other documents have,
too.  So documents are first reduced to those shingles, and most documents drop out:

1. Tasks hash the shingles of their documents in batches and deal the hashes out by value.  Each
   slice of values tells every batch which of its hashes occur in a second document.
   It also tells how many batches have them, so that each document can list its rarest ones first.
2. Documents left over are joined to cells: any two that may be nearly equal have a shingle in
   common among the first few of each, and are in the same cell.  As these are rare ones, a passage
   that many documents quote does not put them all into one cell.
3. In a cell, an inverted index is searched for each document.  The short lists are merged, which
   leaves documents that occur in enough of them, and the long lists are only probed for those.

Documents with equal sets are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.components import components
from starhouse.llm.tables import corpus_table, stored

SHINGLE_WORDS = 4
#: Least size of the intersection of two sets in percent of their union.
PERCENT = 85
#: Shingles after which a batch of documents is closed; documents are not cut.
BATCH_SHINGLES = 1 << 20
#: Bytes of text for each slice of hash values.
SLICE_BYTES = 1 << 22
#: Shingles in so many batches or more are ranked by how many have them; the rank stands above the other bits of the hash.
COMMON_BATCHES = 8
RANK_SHIFT = 59
HASH_BITS = (1 << RANK_SHIFT) - 1
#: A cell is cut into parts of so many shingles, but into more than SPREAD parts only if they hold HELD_SHINGLES each.
PART_SHINGLES = 1 << 16
SPREAD = 8
HELD_SHINGLES = 1 << 20
#: Weight of a probe against a merge step when lists are divided into short and long ones.
PROBE_WEIGHT = 0.0085


def shingle_hashes(text: bytes, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; with fewer words, of the whole sequence."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    ends = ends[min(n, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(ends))
    return np.unique(hashes.view(np.int64))


def packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


#: A batch asks slices about hashes that one of its documents has (``owners``), tells them those that
#: several have (no ``owners``), and keeps the latter with their owners in rows with ``answered``.
#: Answers hold ranked hashes; those without ``owners`` give the ranks of common ones among the latter.
#: One row per batch lists its documents.
PIECES = pa.schema([("slice", pa.int32()), ("batch", pa.int64()), ("hashes", pa.binary()), ("owners", pa.binary()),
                    ("answered", pa.bool_()), ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                    ("set_ids", pa.list_(pa.int64()))])
PIECES_DDL = ("slice int, batch long, hashes binary, owners binary, answered boolean, "
              "keys array<long>, sizes array<long>, set_ids array<long>")


def batch_pieces(number: int, keys: list, sets: list[np.ndarray], slices: int) -> pa.RecordBatch:
    """The rows of PIECES for one batch of documents."""
    sizes = np.array([len(s) for s in sets], np.int64)
    hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    several = np.zeros(len(hashes), bool)
    several[order[1:][same]] = several[order[:-1][same]] = True

    rows = []
    for values, held in ((hashes[~several], owners[~several]), (np.unique(hashes[several]), None)):
        where = ((values.view(np.uint64) >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int32)
        by_slice = np.argsort(where, kind="stable")
        where, values = where[by_slice], values[by_slice]
        cuts = np.concatenate([[0], np.flatnonzero(where[1:] != where[:-1]) + 1, [len(where)]]) if len(where) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            rows.append((int(where[a]), number, packed(values[a:b]), None if held is None else packed(held[by_slice[a:b]]),
                         False, None, None, None))
    ids = [xxhash.xxh64_intdigest(packed(s)) - (1 << 63) if len(s) else None for s in sets]
    rows.append((number % slices, number, packed(hashes[several]), packed(owners[several]), True, keys, sizes.tolist(), ids))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)


def shingle_pieces(docs: DataFrame, key: str, text: str, shingle_words: int, slices: int) -> DataFrame:
    """Rows of PIECES for all documents."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbered by place, so that a task that runs again gives the same batches.
        number = TaskContext.get().partitionId() << 32
        keys, sets, held = [], [], 0
        for batch in batches:
            for doc, t in zip(batch[0].to_pylist(), batch[1]):
                found = shingle_hashes(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                if sets and (held + len(found) > BATCH_SHINGLES or len(sets) > 60_000):
                    yield batch_pieces(number, keys, sets, slices)
                    number, keys, sets, held = number + 1, [], [], 0
                keys.append(doc)
                sets.append(found)
                held += len(found)
        if sets:
            yield batch_pieces(number, keys, sets, slices)

    return docs.select(F.col(key).cast("long"), F.col(text).cast("binary")).mapInArrow(pieces, PIECES_DDL)


def ranked_hashes(hashes: np.ndarray, batches: np.ndarray) -> np.ndarray:
    """Hashes that sort by how common they are: first those in few batches, then those in ever twice as many."""
    ranks = np.clip(np.log2(batches / COMMON_BATCHES).astype(np.int64) + 1, 1, 15)
    return (hashes & HASH_BITS) | np.where(batches < COMMON_BATCHES, 0, ranks) << RANK_SHIFT


def answered_pieces(pieces: pa.Table) -> pa.Table:
    """Of the hashes in one slice of values, those that occur in two documents or more, by batch."""
    asked = [(k, np.frombuffer(h, np.int64), o) for k, (h, o, done) in
             enumerate(zip(*(pieces[c].to_pylist() for c in ("hashes", "owners", "answered")))) if not done]
    out = [pieces.filter(pieces["answered"])]
    if asked:
        values, batches = np.unique(np.concatenate([h for _, h, _ in asked]), return_counts=True)
        shared = batches > 1
        for _, hashes, owners in asked:
            if owners is None:
                shared[np.searchsorted(values, hashes)] = True
        ranked = ranked_hashes(values, batches)
        rows = []
        for k, hashes, owners in asked:
            place = np.searchsorted(values, hashes)
            known = shared[place] if owners is not None else batches[place] >= COMMON_BATCHES
            if known.any():
                rows.append((0, pieces["batch"][k].as_py(), packed(ranked[place[known]]),
                             None if owners is None else packed(np.frombuffer(owners, np.uint16)[known]), True, None, None, None))
        if rows:
            out.append(pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES))
    return pa.concat_tables([t.cast(PIECES) for t in out])


SETS = pa.schema([("key", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("shared", pa.list_(pa.int64()))])


def least_overlap(size, percent: int):
    """Shingles that a set of this size shares at least with a nearly equal one."""
    return -(-size * percent // 100)


def batch_sets(pieces: pa.Table, percent: int) -> pa.Table:
    """The documents of one batch, with their shared shingles if these are enough to be nearly equal to another."""
    rows = pieces.select(["hashes", "owners", "keys", "sizes", "set_ids"]).to_pylist()
    head = next(r for r in rows if r["keys"] is not None)
    read = lambda kept: np.concatenate([np.frombuffer(r["hashes"], np.int64) for r in kept] or [np.empty(0, np.int64)])
    own, common = read([head]) & HASH_BITS, read([r for r in rows if r["owners"] is None])
    if len(common):
        common = common[np.argsort(common & HASH_BITS)]
        place = np.minimum(np.searchsorted(common & HASH_BITS, own), len(common) - 1)
        own = np.where(common[place] & HASH_BITS == own, common[place], own)
    answers = [r for r in rows if r["owners"] is not None and r is not head]
    hashes = np.concatenate([own, read(answers)])
    owners = np.concatenate([np.frombuffer(r["owners"], np.uint16) for r in (head, *answers)])
    order = np.lexsort((hashes, owners))
    cuts = np.searchsorted(owners[order], np.arange(len(head["keys"]) + 1))
    sets = [hashes[order[a:b]] if b - a >= max(1, least_overlap(n, percent)) else None
            for a, b, n in zip(cuts[:-1], cuts[1:], head["sizes"])]
    return pa.Table.from_arrays([pa.array(head["keys"], pa.int64()), pa.array(head["sizes"], pa.int64()),
                                 pa.array(head["set_ids"], pa.int64()), pa.array(sets, pa.list_(pa.int64()))], schema=SETS)


def shingle_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                 percent: int = PERCENT, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Per document: ``key``, ``n_shingles``, ``set_id`` (equal for equal sets, NULL without words) and ``shared``,
    the hashes that other documents have, too, or NULL where they are too few for a nearly equal set."""
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("binary")))).first()[0] or 0
    pieces = shingle_pieces(docs, key, text, shingle_words, 1 + size // slice_bytes)
    answers = pieces.groupBy("slice").applyInArrow(answered_pieces, PIECES_DDL)
    return answers.groupBy("batch").applyInArrow(lambda t: batch_sets(t, percent),
                                                 "key long, n_shingles long, set_id long, shared array<long>")


class ListIndex:
    """Inverted lists of sets, which are numbered by place; ``search`` follows DivideSkip."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int):
        self.sizes, self.percent, self.count = sizes, percent, len(sets)
        values, members = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.lexsort((members, values))
        self.members = members[order]
        self.values, self.starts = np.unique(values[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(values))
        # Place and member in one number, to probe a list for a member by binary search.
        self.slots = np.repeat(np.arange(len(self.values)), self.ends - self.starts) * self.count + self.members

    def search(self, hashes: np.ndarray, size: int, wanted: np.ndarray) -> np.ndarray:
        """Members marked in ``wanted`` whose sets are nearly equal to one of ``size`` shingles, of which ``hashes`` are shared."""
        least = least_overlap(size, self.percent)
        lists = np.minimum(np.searchsorted(self.values, hashes), len(self.values) - 1)
        lists = lists[self.values[lists] == hashes]
        if len(lists) < least:
            return np.empty(0, np.int64)
        lengths = self.ends[lists] - self.starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        long = min(least - 1, int(least / (PROBE_WEIGHT * np.log2(lengths.max() + 1) + 1)))
        short, probed = lists[:len(lists) - long], lists[len(lists) - long:]
        # A stable sort merges the lists, each of which is in order already.
        merged = np.sort(np.concatenate([self.members[a:b] for a, b in zip(self.starts[short].tolist(), self.ends[short].tolist())]), kind="stable")
        first = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]]))
        found, seen = merged[first], np.diff(np.append(first, len(merged)))
        enough = wanted[found] & (seen + long >= np.maximum(least, least_overlap(self.sizes[found], self.percent)))
        found, seen = found[enough], seen[enough]
        if long and len(found):
            # In ascending order, as neighbours then take nearly the same way through the lists.
            slots = (np.sort(probed)[:, None] * self.count + found).ravel()
            place = np.minimum(np.searchsorted(self.slots, slots), len(self.slots) - 1)
            seen = seen + (self.slots[place] == slots).reshape(len(probed), -1).sum(0)
        return found[100 * seen >= self.percent * (size + self.sizes[found] - seen)]


def connecting_pairs(left: pa.Table, right: pa.Table | None, percent: int) -> list[tuple[int, int]]:
    """Pairs of set ids that connect all nearly equal sets: among ``left``, or from ``left`` to ``right``.

    Sets that are connected already are not compared again."""
    held = left if right is None else right
    index = ListIndex([s.values.to_numpy() for s in held["shared"]], held["n_shingles"].to_numpy(), percent)
    shift = 0 if right is None else len(left)
    ids = left["set_id"].to_pylist() + ([] if right is None else right["set_id"].to_pylist())
    group = np.arange(len(ids))
    pairs = []
    for own, (size, hashes) in enumerate(zip(left["n_shingles"].to_pylist(), left["shared"])):
        apart = group[shift:] != group[own]
        if apart.any():
            for member in (index.search(hashes.values.to_numpy(), size, apart) + shift).tolist():
                if group[member] != group[own]:
                    group[group == group[member]] = group[own]
                    pairs.append((ids[own], ids[member]))
    return pairs


def near_equal_sets(sets: DataFrame, percent: int = PERCENT, part: int = PART_SHINGLES, held: int = HELD_SHINGLES) -> DataFrame:
    """Links (a, b) that connect all nearly equal ones of distinct sets (set_id, n_shingles, shared)."""
    n = F.size("shared")
    # Sets of which so many are equal have one in common among the first ones, in any order that is the same for all;
    # theirs starts with the rarest.
    spare = n - F.ceil(F.col("n_shingles") * percent / F.lit(100)).cast("int") + 1
    firsts = sets.select("set_id", F.explode(F.slice("shared", F.lit(1), spare)).alias("shingle"))
    firsts = stored(firsts, "first-shingles")
    heads = firsts.groupBy("shingle").agg(F.min("set_id").alias("a"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    near = firsts.join(heads, "shingle").where(F.col("set_id") != F.col("a")).select("a", F.col("set_id").alias("b"))
    cells = components(near)
    cells = stored(cells.union(cells.select("component", "component").distinct()), "cells")
    placed = stored(sets.join(cells, F.col("set_id") == F.col("node")).select("component", "set_id", "n_shingles", "shared"), "cell-sets")
    total = F.sum(n)
    parts = F.least(F.ceil(total / F.lit(part)), F.greatest(F.lit(SPREAD), F.ceil(total / F.lit(held))))
    sizes = placed.groupBy("component").agg(parts.cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    # A part meets itself and every other part of its cell once.
    met = placed.join(sizes, "component").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "component", "set_id", "n_shingles", "shared", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def search(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        i, j = cell["i"][0].as_py(), cell["j"][0].as_py()
        mine = pc.equal(cell["own"], i)
        left, right = (cell, None) if i == j else (cell.filter(mine), cell.filter(pc.invert(mine)))
        pairs = connecting_pairs(left, right, percent) if right is None or (len(left) and len(right)) else []
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return met.groupBy("component", "i", "j").applyInArrow(search, "a long, b long")


def near_equal_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                       percent: int = PERCENT) -> DataFrame:
    """Per document: key, ``n_shingles`` and ``component_id``, the smallest key it reaches over links.

    Keys are whole numbers.  Texts that are NULL or have no words have no shingles and are linked
    with nothing.  Repeated rows are documents with equal sets; a NULL key belongs to the class of
    its text, and names it only if there is no other."""
    sets = stored(shingle_sets(docs, key, text, shingle_words, percent), "shingle-sets")
    distinct = stored(sets.where(F.col("shared").isNotNull()).select("set_id", "n_shingles", "shared").dropDuplicates(["set_id"]), "distinct-sets")
    links = components(near_equal_sets(distinct, percent))
    least = sets.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.min("key").alias("first"))
    named = stored(least.join(links, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first", F.coalesce("component", "set_id").alias("component")), "set-components")
    classes = named.join(named.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("set_id", "component_id")
    return sets.join(stored(classes, "set-classes"), "set_id", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("set_id").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def document_overlap_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its shingles and its class of nearly equal documents."""
    return near_equal_classes(corpus_table(spark, data_dir, "documents"))
