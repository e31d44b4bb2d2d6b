import hashlib
import zlib

from pyspark.sql import functions as F

from corpora import odd_texts
from starhouse.llm.merkle_manifest import build_nodes, descend, document_manifest, folded, verified_documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root, and per leaf what stands before and after it on each level."""
    paths, nodes = [[] for _ in leaves], [(d, [k]) for k, d in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 8):
            run = nodes[k:k + 8]
            for j, (_, members) in enumerate(run):
                for m in members:
                    paths[m].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1:])))
            above.append((digest(*[d for d, _ in run]), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], paths


def brute_force(rows, change):
    """Rows are (doc_id, source, lang, n_chars, text)."""
    parts = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for part in parts:
        held = sorted((r for r in rows if r[2] == part), key=lambda r: r[0])
        trees.append((held, *tree([leaf(*r) for r in held])))
    root, tops = tree([t[1] for t in trees])
    out = set()
    for (held, subroot, paths), top in zip(trees, tops):
        for r, path in zip(held, paths):
            path, now = path + top, leaf(*r[:4], change(r[0], r[4]))
            for before, after in path:
                now = digest(before, now, after)
            out.add((r[0], leaf(*r), subroot, root, digest(*[a + b for a, b in path]), now, now == root))
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, part string, rank long, digest string"


def table(spark, rows):
    """Also has columns that share their names with those that the operator uses inside."""
    return spark.createDataFrame([(*r, "p", 1, "d") for r in rows], SCHEMA)


def test_proofs_equal_a_plain_tree(spark):
    texts = odd_texts()
    rows = [(k * 3 - 50, [None, "s", "é"][k % 3], [None, "en", "é", "de", "", "only"][min(k % 5 if k else 5, 5)], k or None, texts[k % len(texts)]) for k in range(330)]
    found = verified_documents(table(spark, rows), F.when(F.col("doc_id") != 10, F.col("text")))
    assert {tuple(r) for r in found.collect()} == brute_force(rows, lambda key, text: None if key == 10 else text)


def test_more_than_eight_parts_and_lone_rows(spark):
    rows = [(k, "s", f"l{k % 70}", 1, "t") for k in range(75)]
    assert {tuple(r) for r in verified_documents(table(spark, rows), F.col("text")).collect()} == brute_force(rows, lambda _, t: t)
    assert {tuple(r) for r in verified_documents(table(spark, rows[:1]), F.col("text")).collect()} == brute_force(rows[:1], lambda _, t: t)


def test_repeated_rows_missing_keys_and_no_rows(spark):
    rows = [(1, "s", "en", 1, "t")] * 20 + [(None, None, None, None, None)] * 3
    found = verified_documents(table(spark, rows), F.col("text")).collect()
    assert len(found) == 23 and all(r["verified"] for r in found)
    assert verified_documents(table(spark, rows).limit(0), F.col("text")).collect() == []


def test_only_requested_leaves_are_reached(spark):
    leaves = spark.range(200).select(F.lit("p").alias("part"), F.col("id").alias("rank"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    levels, roots = build_nodes(leaves)
    found = descend(leaves.where("rank in (0, 77, 199)"), levels, roots)
    assert [r["rank"] for r in found.orderBy("rank").collect()] == [0, 77, 199]
    assert {r[0] for r in found.select(folded(F.col("leaf"), F.col("path"))).collect()} == {roots.first()["digest"]}


def test_table_of_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    lowered = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    change = lambda key, text: text.translate(lowered) if text is not None and zlib.crc32(str(key).encode()) % 3 == 0 else text
    found = document_manifest(spark, sf0001)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows, change)
