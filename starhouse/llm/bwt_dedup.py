"""Removal of passages that an earlier document already has, by merging Burrows-Wheeler transforms.

A byte goes if it lies in a string of WINDOW bytes that also starts in a document with a
smaller key.  No task could sort the suffixes of a whole corpus, so the work is cut up:

1. Each window is filed under its anchor, the string of ANCHOR bytes in it with the lowest
   hash.  Equal windows have equal anchors.  A first exchange of hashes finds the anchors
   that more than one document has.
2. Neighbouring windows mostly share their anchor, and travel as one segment to the cell of
   that anchor.  A cell sorts its segments in small shards and merges the transforms of the
   shards: starting from any interleaving, each round orders it by more bytes of context,
   taken from the transforms alone.  After WINDOW bytes, the intervals with a common prefix
   of that length hold the windows that repeat.
3. The first document of each interval keeps its bytes; the others report theirs.

Around a common line the bytes differ from document to document, so its anchors may have any
number of distinct segments.  Segments of an anchor with more than MERGED are taken apart into
single windows, each filed under a hash of all its bytes.  Equal windows still meet, and no
merge has more than twice MERGED segments.

Texts travel in compressed blocks of many documents.  A block answers segments that repeat
among its own texts at once and sends on only the first one.  So a passage that a third of
all documents share reaches its cell once per block.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import corpus_table, stored

WINDOW = 50
ANCHOR = 24
#: Bytes before an anchor that its windows can reach, and bytes of a whole segment.
BEFORE = WINDOW - ANCHOR
SEGMENT = BEFORE + WINDOW
#: Bytes of text in a block, and bytes whose segments share a cell.
BLOCK_BYTES = 1 << 22
CELL_BYTES = 1 << 23
#: Segments whose transform is built by one sort, and segments whose shards are merged together.
SHARD = 128
MERGED = 2048
#: Segments that are taken apart at once, which bounds a task's memory.
APART = 1 << 13

#: A segment: hash of its anchor, block, document, place of the segment in it (before the start if negative),
#: first and last window, and the bytes that those windows cover; other bytes are zero.
ROW = np.dtype([("anchor", "<u8"), ("block", "<i8"), ("doc", "<i8"), ("at", "<i4"), ("lo", "u1"), ("hi", "u1"), ("bytes", "u1", SEGMENT)])
BLOCKS = "block long, docs array<long>, sizes array<int>, texts binary"
ANCHORS = "cell int, block long, once binary, shared binary, often binary"
SPANS = "block long, doc array<long>, start array<int>, stop array<int>"
PACKS = "cell int, pack binary, " + SPANS
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


def anchor_hashes(text: np.ndarray) -> np.ndarray:
    """The hash of the ANCHOR bytes from each place on."""
    out, done, power, width = None, 0, mixed(text.astype(np.uint64) + np.uint64(1)), 1
    while width <= ANCHOR:  # hashes of 1, 2, 4 ... bytes, put together by the binary digits of ANCHOR
        if ANCHOR & width:
            part = power[done:]
            out = part if out is None else mixed(out[:len(part)] * ODD + part[:len(out)])
            done += width
        power = mixed(power[:-width] * ODD + power[width:]) if len(power) > width else power[:0]
        width *= 2
    return out[:len(text) - ANCHOR + 1]


def windows(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows of documents that lie in ``text`` from ``starts`` on, as runs with one anchor:
    hash and place of the anchor, number of the document, first and last window."""
    if len(text) < WINDOW:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4
    hashes = anchor_hashes(text)
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < BEFORE + 1:  # the lowest of 2, 4 ... neighbours
        step = min(span, BEFORE + 1 - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    anchors = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(text))))
    inside = number[:len(anchors)] == number[WINDOW - 1:]
    change = np.flatnonzero((anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])) + 1
    first, last = np.append(0, change), np.append(change, len(anchors)) - 1
    first, last = first[inside[first]], last[inside[first]]
    anchor = anchors[first]
    return hashes[anchor], anchor, number[first], first, last


def segments(text: np.ndarray, starts: np.ndarray, docs: np.ndarray, block: int, wanted) -> np.ndarray:
    """ROWs of the windows whose anchors ``wanted(hashes)`` picks."""
    hashes, anchor, number, first, last = windows(text, starts)
    chosen = np.flatnonzero(wanted(hashes))
    anchor, number, first, last = anchor[chosen], number[chosen], first[chosen], last[chosen]
    rows = np.zeros(len(chosen), ROW)
    rows["anchor"], rows["block"], rows["doc"], rows["at"] = hashes[chosen], block, docs[number], anchor - BEFORE - starts[number]
    rows["lo"], rows["hi"] = first - (anchor - BEFORE), last - (anchor - BEFORE)
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), text, np.zeros(WINDOW, np.uint8)])
    place = np.arange(SEGMENT, dtype=np.uint8)
    covered = (place >= rows["lo"][:, None]) & (place < rows["hi"][:, None] + np.uint8(WINDOW))
    rows["bytes"] = sliding_window_view(padded, SEGMENT)[anchor] * covered
    return rows


def segment_keys(rows: np.ndarray) -> np.ndarray:
    """A hash of the anchor, the windows and their bytes for each row."""
    words = np.zeros((len(rows), math.ceil((SEGMENT + 2) / 8) * 8), np.uint8)
    words[:, :SEGMENT], words[:, SEGMENT], words[:, SEGMENT + 1] = rows["bytes"], rows["lo"], rows["hi"]
    key = rows["anchor"].copy()
    for column in words.view(np.uint64).T:
        key = mixed(key * ODD + column)
    return key


def same_segments(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of its distinct segment, and for each of those the row with the smallest document."""
    key = segment_keys(rows)
    order = np.lexsort((rows["doc"], key))
    new = np.append(True, key[order][1:] != key[order][:-1])[:len(rows)]
    which = np.empty(len(rows), np.int64)
    which[order] = np.cumsum(new) - 1
    return which, order[new]


def single_windows(rows: np.ndarray) -> np.ndarray:
    """Each window as a segment of its own, with a hash of all its bytes in place of that of the anchor."""
    count = rows["hi"].astype(np.int64) - rows["lo"] + 1
    out = np.repeat(rows, count)
    out["lo"] += (np.arange(len(out)) - np.repeat(np.cumsum(count) - count, count)).astype(np.uint8)
    out["hi"] = out["lo"]
    place = np.arange(SEGMENT, dtype=np.uint8)
    out["bytes"] *= (place >= out["lo"][:, None]) & (place < out["lo"][:, None] + np.uint8(WINDOW))
    out["anchor"] = segment_keys(out)
    return out


def window_spans(rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Block, document, start and end of what the windows of each row cover."""
    return rows["block"], rows["doc"], rows["at"] + rows["lo"], rows["at"] + rows["hi"].astype(np.int32) + WINDOW


def shard_order(rotated: np.ndarray) -> np.ndarray:
    """Places of a shard, sorted by the WINDOW bytes from each on, around the end of its segment."""
    width = math.ceil(WINDOW / 8) * 8
    keys = np.zeros((rotated.shape[0] * SEGMENT, width), np.uint8)
    keys[:, :WINDOW] = sliding_window_view(rotated, WINDOW, axis=1)[:, :SEGMENT].reshape(-1, WINDOW)
    return np.lexsort(keys.view(">u8").astype(np.uint64).T[::-1])


def repeated_before(rows: np.ndarray) -> np.ndarray:
    """Which windows (rows by BEFORE + 1 places) also stand in a row of a smaller document.

    ``order`` lists the places of each shard in order.  The transform of a shard is the pair of
    bytes before each place, and ``back`` leads from a place to the one two bytes before it.
    ``merged`` is the interleaving, and ``block`` numbers the stretches of it that agree in all
    bytes compared so far."""
    text = rows["bytes"]
    order = np.concatenate([shard_order(np.concatenate([text[k:k + SHARD]] * 2, axis=1)) + k * SEGMENT
                            for k in range(0, len(rows), SHARD)])
    row, place = np.divmod(order, SEGMENT)
    pairs = text[row, place - 2].astype(np.uint16) << np.uint16(8) | text[row, place - 1]
    back = np.empty(len(order), np.int64)
    back[np.lexsort((pairs, row // SHARD))] = np.arange(len(order))
    merged, block = np.arange(len(order)), np.zeros(len(order), np.int32)
    for _ in range(0, WINDOW, 2):
        symbols = pairs[merged]
        moved = np.argsort(symbols, kind="stable")
        symbols, block, merged = symbols[moved], block[moved], back[merged[moved]]
        block = np.cumsum(np.append(False, (symbols[1:] != symbols[:-1]) | (block[1:] != block[:-1])), dtype=np.int32)
    row, place = row[merged], place[merged]
    real = (place >= rows["lo"][row]) & (place <= rows["hi"][row])
    doc = np.where(real, rows["doc"][row], np.iinfo(np.int64).max)
    first = np.minimum.reduceat(doc, np.flatnonzero(np.append(True, block[1:] != block[:-1])))[block]
    found = np.zeros((len(rows), BEFORE + 1), bool)
    later = real & (first < doc)
    found[row[later], place[later]] = True
    return found


def anchor_groups(anchor: np.ndarray) -> Iterator[slice]:
    """Runs of about MERGED rows, sorted by anchor, that keep the rows of an anchor together."""
    ends = np.flatnonzero(np.append(anchor[1:] != anchor[:-1], True)) + 1
    start = 0
    while start < len(anchor):
        stop = int(ends[min(np.searchsorted(ends, start + MERGED), len(ends) - 1)])
        yield slice(start, stop)
        start = stop


def cell_spans(rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """What the documents of a cell have from smaller ones: block, document, start and end."""
    which, first = same_segments(rows)
    smallest = rows["doc"][first]
    yield window_spans(rows[rows["doc"] > smallest[which]])
    _, anchor, found = np.unique(rows["anchor"][first], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(found[anchor] > 1)  # a segment alone with its anchor has nothing to be merged with
    shared = shared[np.argsort(anchor[shared], kind="stable")]
    repeated = np.zeros((len(first), BEFORE + 1), bool)
    for group in anchor_groups(anchor[shared]):
        repeated[shared[group]] = repeated_before(rows[first[shared[group]]])
    own = np.flatnonzero(rows["doc"] == smallest[which])
    at, window = np.nonzero(repeated[which[own]])
    start = rows["at"][own[at]] + window
    yield rows["block"][own[at]], rows["doc"][own[at]], start, start + WINDOW


def united(block: np.ndarray, doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same bytes in spans that neither touch nor overlap, by block, document and start."""
    if not len(doc):
        return block, doc, start, stop
    order = np.lexsort((start, doc, block))
    block, doc, start, stop = block[order], doc[order], start[order].astype(np.int64), stop[order].astype(np.int64)
    change = np.append(False, (doc[1:] != doc[:-1]) | (block[1:] != block[:-1]))
    number = np.cumsum(change)
    reach = np.maximum.accumulate(stop + (number << 32)) - (number << 32)
    new = np.append(True, change[1:] | (start[1:] > reach[:-1]))
    return block[new], doc[new], start[new], reach[np.append(np.flatnonzero(new)[1:], len(doc)) - 1]


def by_block(spans: tuple[np.ndarray, ...]) -> list[tuple]:
    """Rows of SPANS."""
    block, *rest = united(*spans)
    blocks, starts = np.unique(block, return_index=True)
    return list(zip(blocks.tolist(), *[np.split(x, starts[1:]) for x in rest]))


def as_batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=names)


SPAN_NAMES, SPAN_KINDS = ["block", "doc", "start", "stop"], [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]


def text_blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The documents as rows of BLOCKS, each with a number of its own."""
    names, kinds = ["block", "docs", "sizes", "texts"], [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            row = secrets.randbits(62), keys, [len(t) for t in texts], zstandard.compress(b"".join(texts), 1)
            return as_batch([row], names, kinds)

        texts, keys, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
                texts.append(memoryview(text.as_buffer()) if text.is_valid else b"")
                keys.append(doc)
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    texts, keys, size = [], [], 0
        if texts:
            yield block()

    given = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").cast("binary").alias("text"))
    return stored(given.mapInArrow(pack, BLOCKS), "text-blocks")


def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts of a block in a row, where each starts, and the documents; those without a key are left out."""
    text, sizes = np.frombuffer(zstandard.decompress(row["texts"]), np.uint8), np.array(row["sizes"], np.int64)
    keyed = np.array([d is not None for d in row["docs"]], bool)
    if not keyed.all():
        text, sizes = text[np.repeat(keyed, sizes)], sizes[keyed]
    return text, np.cumsum(sizes) - sizes, np.array([d for d in row["docs"] if d is not None], np.int64)


def cell_numbers(anchors: np.ndarray, cells: int) -> np.ndarray:
    return (mixed(anchors) % np.uint64(cells)).astype(np.int64)


def cell_anchors(cell: np.ndarray | int, low: np.ndarray) -> np.ndarray:
    """Cell and lower half of the hash as one number.  The half alone may stand for anchors of several cells."""
    return np.asarray(cell, np.uint64) << np.uint64(32) | low.astype(np.uint64)


def shared_anchors(blocks: DataFrame, cells: int) -> DataFrame:
    """Per block the anchors that more than one document has, by the lower half of their hashes,
    and as ``crowded`` those of them that may have more than MERGED distinct segments."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            text, starts, _ = unpacked(row)
            anchor, _, number, _, _ = windows(text, starts)
            order = np.lexsort((number, anchor))
            anchor, number = anchor[order], number[order]
            distinct, at = np.unique(anchor, return_index=True)
            several = number[at] != number[np.append(at[1:], len(anchor)) - 1] if len(at) else np.zeros(0, bool)
            # Segments of each anchor, rounded up to a power of two, of which the exponent takes one byte.
            often = np.ceil(np.log2(np.diff(np.append(at, len(anchor))))).astype(np.uint8)
            cell, low = cell_numbers(distinct, cells), distinct.astype(np.uint32)
            order = np.lexsort((low, cell))
            numbers, starts = np.unique(cell[order], return_index=True)
            out = [(c, row["block"], x[~y].tobytes(), x[y].tobytes(), z[~y].tobytes() + z[y].tobytes()) for c, x, y, z in zip(
                numbers.tolist(), *[np.split(v[order], starts[1:]) for v in (low, several, often)])]
            yield as_batch(out, ["cell", "block", "once", "shared", "often"], [pa.int32(), pa.int64(), *[pa.binary()] * 3])

    def common(group: pa.Table) -> pa.Table:
        cell, often = group["cell"][0].as_py(), [np.frombuffer(x.as_buffer(), np.uint8) for x in group["often"]]
        rows = [(r["block"], np.frombuffer(r["once"], np.uint32), np.frombuffer(r["shared"], np.uint32))
                for r in group.select(["block", "once", "shared"]).to_pylist()]
        every, found = np.unique(np.concatenate([x for _, *both in rows for x in both]), return_counts=True)
        several = np.union1d(every[found > 1], np.concatenate([x for _, _, x in rows]))
        for (_, *both), exponent in zip(rows, often):  # ``found`` has one segment a block so far
            more = np.flatnonzero(exponent)
            np.add.at(found, np.searchsorted(every, np.concatenate(both)[more]), (1 << exponent[more].astype(np.int64)) - 1)
        crowded = np.intersect1d(every[found > MERGED], several)

        def chosen(anchors: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            """Looked up one by one, so that the work does not grow with blocks times anchors."""
            at = np.minimum(np.searchsorted(wanted, anchors), len(wanted) - 1)
            return anchors[wanted[at] == anchors] if len(wanted) else anchors[:0]

        shared = [chosen(np.concatenate(both), several) for _, *both in rows]
        return pa.table({"block": pa.array([b for b, _, _ in rows], pa.int64()),
                         "anchors": pa.array([x.tobytes() for x in shared], pa.binary()),
                         "crowded": pa.array([cell_anchors(cell, chosen(x, crowded)).tobytes() for x in shared], pa.binary())})

    found = blocks.mapInArrow(hashes, ANCHORS).groupBy("cell").applyInArrow(common, "block long, anchors binary, crowded binary")
    return stored(found.groupBy("block").agg(*[F.collect_list(c).alias(c) for c in ("anchors", "crowded")]), "shared-anchors")


def repeated_spans(blocks: DataFrame, cells: int) -> DataFrame:
    """Rows of SPANS: the bytes that smaller documents have."""

    def answered(rows: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Rows of a block without those that repeat a smaller document of it, and what these cover."""
        which, first = same_segments(rows)
        later = rows["doc"] > rows["doc"][first][which]
        return rows[~later], [(spans[0] % cells, None, *spans) for spans in by_block(window_spans(rows[later]))]

    def packed(rows: np.ndarray, own: list[tuple]) -> pa.RecordBatch:
        cell = cell_numbers(rows["anchor"], cells)
        order = np.lexsort((rows["anchor"], cell))
        numbers, starts = np.unique(cell[order], return_index=True)
        packs = [(c, zstandard.compress(part.tobytes(), 1), None, None, None, None)
                 for c, part in zip(numbers.tolist(), np.split(rows[order], starts[1:]))]
        return as_batch(packs + own, ["cell", "pack", *SPAN_NAMES], [pa.int32(), pa.binary(), *SPAN_KINDS])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shared = np.unique(np.concatenate([np.frombuffer(a, np.uint32) for a in row["anchors"]]))
            rows, own = answered(segments(*unpacked(row), row["block"], lambda hashes: np.isin(hashes.astype(np.uint32), shared)))
            crowded = np.isin(cell_anchors(cell_numbers(rows["anchor"], cells), rows["anchor"].astype(np.uint32)),
                              np.frombuffer(b"".join(row["crowded"]), np.uint64))
            yield packed(rows[~crowded], own)
            apart = np.flatnonzero(crowded)
            apart = apart[np.argsort(rows["anchor"][apart], kind="stable")]  # equal windows mostly come together
            for k in range(0, len(apart), APART):
                yield packed(*answered(single_windows(rows[apart[k:k + APART]])))

    def merge(group: pa.Table) -> pa.Table:
        packs = [np.frombuffer(zstandard.decompress(p.as_buffer()), ROW) for p in group["pack"].drop_null()]
        spans = [*cell_spans(np.concatenate(packs))] if packs else []
        found = by_block(tuple(map(np.concatenate, zip(*spans)))) if spans else []
        known = group.filter(group["block"].is_valid()).select(SPAN_NAMES)
        return pa.concat_tables([known.cast(pa.schema(list(zip(SPAN_NAMES, SPAN_KINDS)))),
                                 pa.Table.from_batches([as_batch(found, SPAN_NAMES, SPAN_KINDS)])])

    wanted = blocks.join(shared_anchors(blocks, cells), "block")
    return stored(wanted.mapInArrow(cut, PACKS).groupBy("cell").applyInArrow(merge, SPANS), "repeated-spans")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the bytes that stay.

    Keys are whole numbers, one text each.  A NULL text counts as an empty one.  Rows with a
    NULL key neither lose bytes nor take any."""
    blocks = text_blocks(docs, key, text)
    size = blocks.select(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).agg(F.sum("n")).first()[0] or 0
    spans = repeated_spans(blocks, math.ceil(size / CELL_BYTES) or 1).groupBy("block").agg(
        *[F.flatten(F.collect_list(c)).alias(c) for c in SPAN_NAMES[1:]])
    names, kinds = [key, "n_bytes", "n_removed", "n_spans", "kept"], [pa.int64()] * 4 + [pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            doc, start, stop = (np.array(row[c] or [], np.int64) for c in SPAN_NAMES[1:])
            _, doc, start, stop = united(np.zeros(len(doc), np.int64), doc, start, stop)
            texts, at, out = memoryview(zstandard.decompress(row["texts"])), 0, []
            for key, size in zip(row["docs"], row["sizes"]):
                mine = slice(*np.searchsorted(doc, [key, key + 1])) if key is not None else slice(0)
                edges = [0, *np.column_stack([start[mine], stop[mine]]).ravel().tolist(), size]
                kept = b"".join(texts[at + a:at + b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((key, size, size - len(kept), len(edges) // 2 - 1, kept))
                at += size
            yield as_batch(out, names, kinds)

    return blocks.join(spans, "block", "left").mapInArrow(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the bytes it loses to earlier ones, and a digest of those that stay."""
    left = without_repeats(corpus_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
