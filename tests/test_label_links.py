"""Misspelt titles against a comparison of all pairs."""

import decimal
import random
import unicodedata

from starhouse.operators.misspelt import within_one_edit
from starhouse.plans import label_links
from starhouse.sources import tables


def edits(a, b):
    """0 or 1 if that many edits part two texts, else None."""
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    return 1 if any(long[:i] + long[i + 1:] == short for i in range(len(long))) else None


def test_pairs_equal_a_comparison_of_all(spark):
    rnd = random.Random(3)
    texts = lambda: ["".join(rnd.choice("abé𝄞") for _ in range(rnd.randrange(6))) for _ in range(60)] + [None]
    left, right = texts(), texts()
    frame = lambda rows, name: spark.createDataFrame([(r,) for r in rows], f"{name} string")
    got = [tuple(r) for r in within_one_edit(frame(left, "a"), frame(right, "b"), "a", "b").collect()]
    want = {(a, b, edits(a, b)) for a in left for b in right if None not in (a, b) and edits(a, b) is not None}
    assert len(got) == len(set(got)) and set(got) == want


def brute_force(records, songs):
    fold = lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c) != "Mn").upper()
    places = lambda d: decimal.Decimal(repr(d)).quantize(decimal.Decimal("0.00001"), decimal.ROUND_HALF_UP)
    known = {(s.song_id, fold(s.title), places(s.duration)) for s in songs}
    for r in records:
        near = {}
        for song_id, title, duration in known:
            n = edits(fold(r.title), title)
            if n is not None and (r.duration is None or abs(duration - places(r.duration)) <= decimal.Decimal("0.5")):
                near.setdefault(n, set()).add(song_id)
        best = min(near, default=None)
        fits = near.get(best, set())
        yield r.record_id, best, len(fits), next(iter(fits)) if len(fits) == 1 else None


def test_links_equal_a_comparison_of_all(spark, sf0001):
    records, songs = tables.label_catalog(spark, sf0001), tables.song_catalog(spark, sf0001)
    # Records with planted faults: a letter too many, one missing, one replaced, and a title like no other.
    first = songs.orderBy("song_id").first()
    planted = [(-1, first.title + "x", first.duration), (-2, first.title[1:], first.duration), (-3, "#" + first.title[1:], None), (-4, "no such title", 1.0)]
    some = records.select("record_id", "title", "duration").unionByName(
        spark.createDataFrame(planted, "record_id bigint, title string, duration double"))
    got = sorted(map(tuple, label_links.link_records(some, songs).collect()))
    assert got == sorted(brute_force(some.collect(), songs.collect()))
    assert [r[1] for r in got[:4]] == [None, 1, 1, 1]
