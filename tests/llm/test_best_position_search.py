import math
import re
from collections import Counter

import pytest

from corpora import documents, odd_texts, words
from starhouse.llm import best_position_search
from starhouse.llm.best_position_search import benchmark_neighbours, search_items

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def brute_force(docs, items, top=10):
    terms = lambda t: [w.translate(LOWER) for w in TERM.findall(t or "")]
    counted = [(doc, Counter(found), len(found)) for doc, text in docs if (found := terms(text))]
    n_docs, n_all = len(counted), sum(n for *_, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    out = set()
    for item, text in set(items):
        scores = []
        for doc, c, n in counted:
            m = 25 + 75 * n * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score and doc is not None:
                scores.append((-score, doc))
        out |= {(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:top])}
    return out


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id string, text string")


@pytest.mark.parametrize("places", [1 << 21, 40], ids=["one block", "small blocks"])
def test_equals_brute_force(spark, monkeypatch, places):
    monkeypatch.setattr(best_position_search, "BLOCK_PLACES", places)
    texts = odd_texts() + [words(15, k % 7) for k in range(60)] + ["Ab-c1 É_x", "ab c1 É É", None]
    asked = [("a", words(15, 3)), ("b", "AB ab é É c1 zzz"), ("c", None), ("d", " .,"), ("a", words(15, 3)), (None, "one two"), ("e", words(120, 1))]
    found = search_items(documents(spark, texts), items(spark, asked))
    assert {tuple(r) for r in found.collect()} == brute_force(list(enumerate(texts)), asked)


def test_several_passes_and_ties(spark, monkeypatch):
    monkeypatch.setattr(best_position_search, "PASS_ITEMS", 2)
    texts = ["same words here"] * 30 + ["other text"] * 3
    asked = [(str(k), t) for k, t in enumerate(["same", "here words", "text", "other here", "none"])]
    found = [tuple(r) for r in search_items(documents(spark, texts), items(spark, asked)).collect()]
    assert set(found) == brute_force(list(enumerate(texts)), asked) and len(found) == len(set(found))


def test_empty_tables(spark):
    docs, asked = documents(spark), items(spark, [("a", "one")])
    assert search_items(docs.limit(0), asked).collect() == []
    assert search_items(docs, asked.limit(0)).collect() == []


def test_table_of_documents(spark, sf0001):
    rows = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(*columns).collect()]
    found = benchmark_neighbours(spark, sf0001)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows("documents", "doc_id", "text"), rows("benchmark", "item_id", "text"))
