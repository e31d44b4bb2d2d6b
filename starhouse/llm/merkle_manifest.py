"""A manifest of a dataset as a content-addressed Merkle DAG, with proofs for single rows.

Every row is a leaf, named by the digest of its values.  The leaves of a part (rows with one value
of ``part``) are put in order, and runs of up to eight nodes become their parent until one node is
left.  The roots of all parts form a tree of their own in the same way.  Nodes are records of a
digest and its children.

A proof is found from the root downwards.  The digits of a leaf's rank in base eight tell which
child to follow.  The other children on the way are the siblings that the proof needs, and turned
round they lead from the leaf to the root.  Requests that share the first digits of their ranks
go down together, so each node is visited once, however many leaves are asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import corpus_table, stored
from starhouse.operators.relational import with_positions

FAN = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SEGMENT = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over values, each with its length before it, so that no two rows read alike."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in (c.cast("string") for c in values)]), 256)


def node_digest(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def ranked_leaves(rows: DataFrame, part: str, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, counted from 0 within each part in ``order``; NULL is a part like others."""
    placed = with_positions(rows, [F.asc_nulls_first(part), *[F.asc_nulls_first(c) for c in order]], "position")
    firsts = placed.groupBy(part).agg(F.min("position").alias("first")).withColumnRenamed(part, "of")
    return placed.join(firsts, F.col(part).eqNullSafe(F.col("of"))).withColumn("rank", F.col("position") - F.col("first")).drop("of", "first", "position")


def build_nodes(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """From leaves (part, rank, digest): the node records of each level, lowest first, and the root of each part.

    A record has ``digest`` and ``children``.  Roots have ``part``, ``digest`` and ``height``."""
    level, levels, roots = leaves.select("part", "rank", "digest"), [], []
    while True:
        sizes = stored(level.groupBy("part").agg(F.count(F.lit(1)).alias("n")), "level-sizes").withColumnRenamed("part", "of")
        same = F.col("part").eqNullSafe(F.col("of"))
        roots.append(level.join(sizes.where("n = 1"), same).select("part", "digest", F.lit(len(levels)).alias("height")))
        if sizes.where("n > 1").isEmpty():
            break
        runs = level.join(sizes.where("n > 1"), same).groupBy("part", F.floor(F.col("rank") / FAN).alias("rank")).agg(
            F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"]).alias("children"))
        level = stored(runs.select("part", "rank", node_digest(F.col("children")).alias("digest"), "children"), "nodes")
        levels.append(level.select("digest", "children").distinct())
    top = roots[0]
    for more in roots[1:]:
        top = top.union(more)
    return levels, stored(top, "roots")


def descend(requests: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Requests (part, rank and any other columns) with ``leaf``, the digest there, the ``root`` of the part, and ``path``.

    ``path`` has the siblings on the way from the leaf to the root: per level what stands before and
    after the node, each joined to one text."""
    front = roots.select("part", "height", "digest", F.col("digest").alias("root"), F.lit(0).cast("long").alias("prefix"), F.array().cast(SEGMENT).alias("path"))
    # Parts of a single row.
    last = front.where("height = 0").select(F.col("part").alias("_of"), F.col("digest").alias("leaf"), "root", "path")
    lone = requests.join(last, F.col("part").eqNullSafe(F.col("_of"))).select(*requests.columns, "leaf", "root", "path")
    for height in range(len(levels), 0, -1):
        nodes = levels[height - 1].withColumnRenamed("digest", "parent")
        here = front.where(F.col("height") >= height).join(nodes, F.col("digest") == F.col("parent")).select(
            F.col("part").alias("_of"), "height", "root", "prefix", "path", "children")
        start = F.floor(F.col("rank") / FAN ** (height - 1))
        wanted = requests.withColumn("start", start) if height == 1 else requests.select("part", start.alias("start")).distinct()
        digit = (F.col("start") % FAN).cast("int")
        siblings = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                            F.array_join(F.slice("children", digit + 2, F.lit(FAN)), "").alias("after"))
        # The path is extended after the join, so that a run of nodes carries it only once.
        below = wanted.join(here, F.col("part").eqNullSafe(F.col("_of")) & (F.floor(F.col("start") / FAN) == F.col("prefix")))
        longer, child = F.concat("path", F.array(siblings)), F.get("children", digit)
        if height == 1:
            return below.select(*requests.columns, child.alias("leaf"), "root", F.reverse(longer).alias("path")).union(lone)
        below = below.select("part", "height", child.alias("digest"), "root", F.col("start").alias("prefix"), longer.alias("path"))
        front = stored(front.where(F.col("height") < height).unionByName(below), "descent")
    return lone


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def proofs(leaves: DataFrame) -> DataFrame:
    """Leaves (part, rank, digest and any other columns) with ``leaf``, the ``subroot`` of their part, ``root``, and
    ``path``, all siblings up to the root."""
    levels, roots = build_nodes(leaves)
    # The roots of the parts are leaves of the top tree, in the order of the parts.
    tops = stored(with_positions(roots.select("part", "digest"), [F.asc_nulls_first("part")], "position").select(
        F.lit("").alias("part"), (F.col("position") - 1).alias("rank"), "digest", F.col("part").alias("of")), "parts")
    above = stored(descend(tops, *build_nodes(tops)).select("of", F.col("root").alias("top"), F.col("path").alias("tail")), "top-paths")
    return descend(leaves, levels, roots).join(above, F.col("part").eqNullSafe(F.col("of"))).select(
        *leaves.columns, "leaf", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "tail").alias("path"))


def verified_documents(docs: DataFrame, altered: Column) -> DataFrame:
    """A manifest of documents by language, and a check of every row against it.

    ``altered`` is the text as it stands now; a row is verified if it still leads to the root.
    Documents with equal keys are told apart by their digests; a NULL key comes first.  Without
    documents there is no manifest."""
    rows = docs.select("doc_id", F.col("lang").alias("part"), leaf_digest(*[F.col(c) for c in LEAF_COLUMNS]).alias("digest"),
                       leaf_digest(*[altered if c == "text" else F.col(c) for c in LEAF_COLUMNS]).alias("now"))
    checked = proofs(stored(ranked_leaves(rows, "part", ["doc_id", "digest", "now"]), "leaves"))
    return checked.select("doc_id", "leaf", "subroot", "root",
                          F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), ""), 256).alias("proof_sha256"),
                          folded(F.col("now"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its proof; a third of the texts are checked in lower case, to see that this is noticed."""
    docs = corpus_table(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", capitals, capitals.lower())
    return verified_documents(docs, F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text")))
