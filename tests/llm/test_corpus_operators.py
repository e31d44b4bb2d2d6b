"""Operators across documents against brute force on small corpora."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpora import documents, odd_texts, words
from starhouse.llm import bwt_dedup, components, simhash_bktree, spaced_seeds, url_segmentation, warc_chunks


def classes_by_force(keys, linked):
    top = {k: k for k in keys}
    for a in keys:
        for b in keys:
            if linked(a, b) and top[a] != top[b]:
                low, high = sorted((top[a], top[b]))
                top = {k: low if t == high else t for k, t in top.items()}
    return top


def test_near_duplicate_classes(spark):
    got = {r.doc_id: r for r in simhash_bktree.duplicate_classes(documents(spark)).collect()}
    prints = {k: r.fp & (1 << 64) - 1 for k, r in got.items()}
    want = classes_by_force(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {k: r.component_id for k, r in got.items()} == want
    assert prints[5] == prints[6] == prints[7] == 0 and want[1] == 0
    assert simhash_bktree.duplicate_classes(documents(spark, [])).count() == 0


def test_rows_without_a_key_link_others(spark, monkeypatch):
    """Texts here are fingerprints: groups of three within two bits, one of them without a key."""
    monkeypatch.setattr(simhash_bktree, "simhash", lambda text, _: text.cast("long"))
    rng = random.Random(1)
    rows = [(None if k == g % 3 else 3 * g + k, str(base ^ k)) for g in range(30) for base in [rng.getrandbits(61) << 2] for k in range(3)]
    got = simhash_bktree.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 90
    for g in range(30):
        mine = [r for r in got if r.fp >> 2 == int(rows[3 * g][1]) >> 2]
        assert len(mine) == 3 and {r.component_id for r in mine} == {min(r.doc_id for r in mine if r.doc_id is not None)}


@pytest.mark.parametrize("part", [2, 2048])
def test_links_do_not_hang_on_how_shards_are_cut(spark, part):
    """One dense group: values of 12 bits, each bit alone close to a limit."""
    values = [((v * 2654435761) & 0xFFF) << 30 | 5 for v in range(60)]
    links = simhash_bktree.fingerprint_links(spark.createDataFrame([(v,) for v in set(values)], "fp long"), part=part).collect()
    want = classes_by_force(sorted(set(values)), lambda a, b: (a ^ b).bit_count() <= 3)
    assert all((r.a ^ r.b).bit_count() <= 3 for r in links)
    linked = {frozenset((r.a, r.b)) for r in links}
    assert classes_by_force(sorted(set(values)), lambda a, b: frozenset((a, b)) in linked) == want


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(70, 60), (60, 80), (5, 5)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, 70: 60, 80: 60}


def removed_by_force(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        own = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = {q for p, s in enumerate(own) if s in seen for q in range(p, p + 50)}
        seen.update(own)
        out.append(bytes(b for i, b in enumerate(data) if i not in gone))
    return out


@pytest.mark.parametrize("block", [1 << 22, 2000])
def test_repeated_passages(spark, monkeypatch, block):
    monkeypatch.setattr(bwt_dedup, "BLOCK_BYTES", block)
    monkeypatch.setattr(bwt_dedup, "CELL_BYTES", 20_000)
    monkeypatch.setattr(bwt_dedup, "MERGED", 20)
    monkeypatch.setattr(bwt_dedup, "SHARD", 4)
    shared = words(30, 9)
    texts = [t if t is None or len(t) < 50_000 else t[:3000] for t in odd_texts()] + [
        words(20, 20 + i) + shared[i:len(shared) - 3 * i] + words(20, 50 + i) for i in range(12)] + ["\0" * 70, "\0" * 60, "ab" * 50, "ba" * 50]
    got = {r.doc_id: r for r in bwt_dedup.without_repeats(documents(spark, texts)).collect()}
    for i, kept in enumerate(removed_by_force(texts)):
        assert bytes(got[i].kept) == kept and got[i].n_removed == got[i].n_bytes - len(kept), i


@pytest.mark.parametrize("block", [1 << 22, 2000])
def test_a_common_line_is_merged_in_parts_of_bounded_size(spark, monkeypatch, block):
    """Each document has the line between other words, some of them shared by a few documents."""
    merge = bwt_dedup.repeated_before

    def bounded(rows):
        assert len(rows) <= 40, len(rows)
        return merge(rows)

    monkeypatch.setattr(bwt_dedup, "repeated_before", bounded)
    monkeypatch.setattr(bwt_dedup, "BLOCK_BYTES", block)
    monkeypatch.setattr(bwt_dedup, "CELL_BYTES", 20_000)
    monkeypatch.setattr(bwt_dedup, "MERGED", 20)
    line = words(12, 9)
    texts = [f"{words(15, 100 + i)} {words(2, i % 60)} {line} {words(1, i % 7)} {words(15, 400 + i)}" for i in range(150)]
    got = {r.doc_id: bytes(r.kept) for r in bwt_dedup.without_repeats(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == removed_by_force(texts)


def test_repeated_passages_of_nothing(spark):
    assert bwt_dedup.without_repeats(documents(spark, [])).count() == 0
    assert [r.n_bytes for r in bwt_dedup.without_repeats(documents(spark, ["", None])).collect()] == [0, 0]


def test_benchmark_overlaps(spark):
    item = words(40, 7).split()
    changed = [w if i % 6 else "zzz" for i, w in enumerate(item)]
    halves = item[:15] + ["new"] * 20 + item[15:30]
    texts = [words(30, 8) + " " + " ".join(x) + " " + words(10, 9) for x in (item, changed, item[5:30], item[:10], halves)] + [None, "", words(500, 10)]
    items = spark.createDataFrame([(3, " ".join(item).upper(), "k"), (4, None, "k"), (5, "", "k"), (None, "x " * 30, "k"), (6, "ab", "k")],
                                  "item_id long, text string, key string")
    got = sorted((r.doc_id, r.item_id) for r in spaced_seeds.overlaps(documents(spark, texts), items).collect())
    assert got == [(0, 3), (1, 3), (2, 3)]
    assert spaced_seeds.overlaps(documents(spark, []), items).count() == 0


def test_url_rules_and_words(spark):
    urls = [None, "no url", "http://A.Example.COM/en/1?q", "https://www.example.com/en/x#y", "http://x.net/es/", "http://x.net", "http://net/fr/a",
            "http://cheap.org/pills", "http://cheap.org/pills", "http://buycheappills.org/", "http://garden.org/cheap/buy", "http://notexample.com/en/",
            *[f"http://garden{'s' * (i % 2)}.org/tulips" for i in range(20)], *["http://buy.org/pills"] * 3]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_segmentation.judge_urls(pages).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(7)] == [
        ("", "", None), ("", "", None), ("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/x", "www.example.com/en/"),
        ("x.net", "/es/", "net/es/"), ("x.net", "", None), ("net", "/fr/a", "net/fr/")]
    assert got[11].rule == "com/" and got[9].verdict == "block" and got[12].verdict == "allow"


def test_known_words_are_found_beside_unknown_ones(spark):
    parts = [("luckycasinozone", 1), ("lucky", 40), ("casino", 60), ("garden", 5000), ("zyxwvut", 1)]
    got = {r.part: r.words for r in url_segmentation.segmented(spark.createDataFrame(parts, "part string, n long")).collect()}
    assert got["luckycasinozone"] == ["lucky", "casino", "zone"]
    assert all(got[p] == [p] for p, _ in parts[1:])


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_chunks, "CHUNK_BYTES", 1000)
    big, small = "é\r\nWARC/1.1\r\n" * 900, "x" * 99
    pages = [(1, "http://a/\n", big), (2, None, None), (3, "u", small), (4, "u", small), (5, "u", big), (6, "u", "y" * 100), (7, "u", "y" * 100), (8, "u", "")]
    df = spark.createDataFrame([(*p, "k") for p in pages], "page_id long, url string, html string, digest string")
    rows = warc_chunks.read_chunks(warc_chunks.write_archives(df, str(tmp_path / "warc"))).orderBy("record_id", "chunk_no").collect()
    last = {r.record_id: r for r in rows if r.is_last}
    assert {k: r.refers_to for k, r in last.items()} == {1: None, 2: None, 3: None, 4: None, 5: 1, 6: None, 7: 6, 8: None}
    for key, _, html in pages:
        data = (html or "").encode()
        assert (last[key].payload_bytes, last[key].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        if last[key].record_type == "response":
            chunks = [bytes(r.data) for r in rows if r.record_id == key]
            assert b"".join(chunks) == data and all(len(c) <= 1000 for c in chunks)


def test_pipeline_keeps_clean_documents(spark, sf0001):
    """Each stage hands on the columns of documents, and most documents pass."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    assert 0.5 * docs.count() < out.count() < docs.count()
    assert out.select("doc_id").distinct().count() == out.count()


def test_archives_are_read_in_tasks_of_their_own(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([(k, f"u{k}", f"text {k}" * 30) for k in range(12)], "page_id long, url string, html string").repartition(4)
    archives = warc_chunks.write_archives(pages, str(tmp_path / "warc"))
    chunks = warc_chunks.read_chunks(archives)
    assert archives.count() > 1 and chunks.select(F.spark_partition_id()).distinct().count() == archives.count()
    assert chunks.count() == 12
