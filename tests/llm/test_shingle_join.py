import random
from collections import Counter

import pytest

from corpora import documents, odd_texts, words
from starhouse.llm.shingle_join import document_overlap_classes, near_equal_classes, near_equal_sets, shingle_sets


def shingles(text, n=4):
    found = (text or "").encode().lower().split()
    n = min(n, len(found))
    return frozenset(tuple(found[k:k + n]) for k in range(len(found) - n + 1)) if found else frozenset()


def brute_force(texts):
    """Per row: number of shingles and the first row that it reaches."""
    sets, first = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and first[a] != first[b]:
                old, new = max(first[a], first[b]), min(first[a], first[b])
                first = [new if f == old else f for f in first]
    return {k: (len(s), f) for k, (s, f) in enumerate(zip(sets, first))}


def variants(seed):
    """Copies of a few texts with words replaced, so that many pairs lie close to the limit on either side."""
    rng = random.Random(seed)
    texts = []
    for base in (words(80, seed), words(80, seed + 1), words(12, seed + 2)):
        for _ in range(25):
            own = base.split()
            for k in rng.sample(range(len(own)), rng.choice([0, 1, 1, 2, 3])):
                own[k] = rng.choice(["new", "other", own[k].upper()])
            texts.append(" ".join(own) + rng.choice(["", " tail", " common end of many texts"]))
    return texts


@pytest.mark.parametrize("texts", [odd_texts(), variants(5)], ids=["odd", "variants"])
def test_classes_equal_brute_force(spark, texts):
    found = near_equal_classes(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(texts)


def test_shingles_in_many_batches_come_last(spark):
    tail = words(30, 1)
    texts = variants(7) + [words(8, 100 + k // 2) + " " + tail for k in range(60)]
    docs = documents(spark, texts).repartition(24)      # each partition is a batch of its own
    found = near_equal_classes(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(texts)
    sets = [r["shared"] for r in shingle_sets(docs).where("shared is not null and key >= 75").collect()]
    common = set.intersection(*map(set, sets))
    assert sets and len(common) == 27 and all(set(s[-27:]) == common for s in sets)


def test_cells_cut_into_parts_lose_no_link(spark):
    texts = variants(9)
    sets = shingle_sets(documents(spark, texts), slice_bytes=500).where("shared is not null").dropDuplicates(["set_id"]).checkpoint()
    group = {r["set_id"]: r["set_id"] for r in sets.collect()}
    for a, b in near_equal_sets(sets, part=300, held=300).collect():
        group = {k: group[a] if g == group[b] else g for k, g in group.items()}
    sizes = lambda classes: {n: k for n, k in Counter(Counter(classes).values()).items() if n > 1}
    assert sizes(group.values()) == sizes({shingles(t): first for t, (_, first) in zip(texts, brute_force(texts).values())}.values())


def test_missing_keys_repeated_rows_and_empty_tables(spark):
    text = words(30, 3)
    rows = spark.createDataFrame([(5, text), (5, text), (None, text), (None, "only here"), (7, None)], "doc_id long, text string")
    found = near_equal_classes(rows).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter({(5, 5): 2, (None, 5): 1, (None, None): 1, (7, 7): 1})
    assert near_equal_classes(rows.limit(0)).collect() == []


def test_table_of_documents(spark, sf0001):
    found = document_overlap_classes(spark, sf0001)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    keys = sorted(texts)
    want = {keys[k]: (n, keys[f]) for k, (n, f) in brute_force([texts[k] for k in keys]).items()}
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == want
