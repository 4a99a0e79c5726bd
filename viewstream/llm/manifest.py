"""A Merkle manifest: one hash that vouches for every row of a documents table.

Rows are hashed, put in order within their language and gathered by eights, level
by level, until one hash is left; the languages' hashes are gathered likewise. One
row per parent holds its children in eight columns: together they give the
parent's hash, and all but a child's own column are the siblings it needs to prove
that it belongs to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from viewstream.llm.texts import materialize

FANOUT = 8
SLOTS = [f"slot{i}" for i in range(FANOUT)]
HASHED = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and its text, or ``-`` for null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def placed(rows: DataFrame, by: list[str]) -> DataFrame:
    """Adds place, the position from 0 of each row within its tree, and nodes, the tree's number of rows.

    Rows are sorted in ranges of about equal size, however large a tree is; only
    the number of rows of each range and tree is then added up.
    """
    ranges = rows.repartitionByRange("tree", *by).sortWithinPartitions("tree", *by)
    ordered = materialize(ranges.withColumn("line", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("part", F.shiftright("line", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("line").alias("from"), F.count("*").alias("size"))
    tree = W.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("tree", "part", (before - F.col("from")).alias("shift"), F.sum("size").over(tree).alias("nodes"))
    return ordered.join(starts, ["tree", "part"]).withColumn("place", F.col("line") + F.col("shift")).drop("line", "part", "shift")


def gather(nodes: DataFrame) -> DataFrame:
    """One row per parent: its children in eight columns, and the hash of them all.

    The only node of a tree is its root; it passes as it is.
    """
    child = F.struct("digest", "row")
    slots = [F.max(F.when(F.col("place") % FANOUT == i, child)).alias(s) for i, s in enumerate(SLOTS)]
    wide = nodes.groupBy("tree", F.expr(f"place div {FANOUT}").alias("place")).agg(F.max("nodes").alias("children"), *slots)
    joined = F.sha2(F.concat_ws("", *(F.col(s)["digest"] for s in SLOTS)), 256)
    return wide.withColumn("digest", F.when(F.col("children") == 1, F.col(SLOTS[0])["digest"]).otherwise(joined))


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents above ``nodes``, and one row (tree, digest) per tree with its root."""
    levels = []
    while True:
        levels.append(materialize(gather(nodes), "parents"))
        most = levels[-1].agg(F.max("children")).first()[0] or 0
        if most <= FANOUT:
            return levels, levels[-1].select("tree", "digest")
        above = F.ceil(F.col("children") / FANOUT).alias("nodes")
        nodes = levels[-1].select("tree", "place", above, "digest", F.lit(None).cast(nodes.schema["row"].dataType).alias("row"))


def prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every node below ``levels`` with its digest, row and proof.

    ``roots`` has, for each tree, the proof that leads on from its root, subroot and
    root. A proof lists, from the bottom up, the siblings before and after the node.
    """
    carried = ["tree", "place", "proof", "subroot", "root"]
    known = roots.withColumn("place", F.lit(0).cast("long"))
    for wide in reversed(levels):
        between = lambda slots: F.concat_ws("", *(F.col(s)["digest"] for s in slots))
        children = F.array(*(
            F.struct(F.lit(i).alias("slot"), F.col(s).alias("node"), F.struct(between(SLOTS[:i]).alias("before"), between(SLOTS[i + 1 :]).alias("after")).alias("siblings"))
            for i, s in enumerate(SLOTS)
        ))
        families = wide.drop("digest").join(known.select(carried), ["tree", "place"])
        each = families.select(*carried, "children", F.explode(F.filter(children, lambda c: c["node"].isNotNull())).alias("c"))
        # The only node of a tree is its root and has no siblings.
        proof = F.when(F.col("children") == 1, F.col("proof")).otherwise(F.concat(F.array("c.siblings"), F.col("proof")))
        place = F.col("place") * FANOUT + F.col("c.slot")
        known = each.select("tree", place.alias("place"), "c.node.digest", "c.node.row", proof.alias("proof"), "subroot", "root")
    return known


def manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The root over all documents and, for each, the proof that it belongs to it.

    Documents of one language form a tree in ascending order of doc_id; rows with
    the same doc_id follow by hash. Trees are joined in the order of their
    languages, null first. Returns doc_id, the columns named in ``keep`` (of types
    that can be ordered), leaf, subroot (the language's hash), root and proof. Every
    row counts, also one given twice or without a doc_id; null differs from empty
    text. No documents give no rows.
    """
    leaf = row_digest(*(docs[c] for c in HASHED))
    # Null comes before every language, the empty one included.
    tree = F.coalesce(F.concat(F.lit("+"), docs["lang"]), F.lit(""))
    rows = docs.select(tree.alias("tree"), leaf.alias("digest"), F.struct("doc_id", *keep).alias("row"))
    levels, subroots = grow(placed(rows, ["row.doc_id", "digest"]))
    trees = subroots.select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("name")).alias("row"))
    upper, root = grow(placed(trees, ["row.name"]))
    end = F.array().cast("array<struct<before: string, after: string>>")
    known = prove(upper, root.select("tree", end.alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")))
    known = known.select(F.col("row.name").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    return prove(levels, known).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def root_from(digest: Column, proof: Column) -> Column:
    """The root that a row's hash leads to by ``proof``; any other than the manifest's means that the row was changed."""
    return F.aggregate(proof, digest, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def all_siblings(proof: Column) -> Column:
    """The hashes of a proof as one text, from the bottom up and left to right."""
    return F.concat_ws("", F.transform(proof, lambda s: F.concat(s["before"], s["after"])))
