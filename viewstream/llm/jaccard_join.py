"""Near-duplicate documents: an exact Jaccard join on word shingles.

If two sets are similar enough, their prefixes share a token whatever global
order the tokens are put in. The join uses that under three orders. The first
ranks one slice of the token space by rarity: most documents hold mostly tokens
that no other document has, so their prefix is theirs alone and they drop out
after a shuffle of that slice. The second ranks all tokens of the remaining
documents by rarity and yields the candidate pairs. The third, by hash, must
agree before a pair is verified on its full sets.

Only links between different sets matter for the groups, and inside a group
only enough links to hold it together. So every document is first tried against
the most central document of each bucket, and then only against documents of
other groups.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from viewstream.llm.graph import components
from viewstream.llm.texts import documents, id_and_text, materialize, mix, slices, text_buffer, word_hashes

WORDS = 4
PERCENT = 85
SLICE_BITS = 62
KEYS = np.random.default_rng(4).integers(1, 2**63, 18, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its shingles; a shorter text is one shingle of all its words."""
    hashes, first = word_hashes(data, offsets)
    n = max(len(hashes) - words + 1, 0)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(words):
        rolled += hashes[k : k + n] * KEYS[k]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            sets.append(mix((hashes[a:b] * KEYS[8 : 8 + b - a]).sum(keepdims=True) + KEYS[16]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def prefix_length(n, percent):
    """How many leading tokens of a set of ``n`` must meet those of any set similar enough to it."""
    return n - -(-percent * n // 100) + 1


def _signed_lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))


def _sketch(batches, words, percent):
    for batch in slices(batches):
        sets = shingle_sets(*text_buffer(batch.column("text")), words)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        in_slice = np.array([np.searchsorted(s, np.uint64(1 << SLICE_BITS)) for s in sets], dtype=np.int64)
        sent = np.maximum(in_slice, np.minimum(sizes, prefix_length(sizes, percent)))
        keys = [pa.array(np.array([mix(s * k).sum() if len(s) else 0 for s in sets], dtype=np.uint64).view(np.int64)) for k in KEYS[-2:]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), *keys, pa.array(in_slice), _signed_lists([s[:m] for s, m in zip(sets, sent)])],
            ["doc_id", "n", "key1", "key2", "in_slice", "tokens"],
        )


def _full_sets(batches, words):
    for batch in slices(batches):
        sets = shingle_sets(*text_buffer(batch.column("text")), words)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _signed_lists(sets)], ["id", "tokens"])


def _prefix(n: Column, percent: int) -> Column:
    return n - F.ceil(n * percent / 100).cast("long") + 1


def _may_link(percent: int) -> Column:
    """Whether a pair can be similar enough if the token it meets at is the first the two sets share.

    Everything before that token's ranks is then missing from the other set.
    """
    shared = F.least(F.col("a.n") - F.col("a.rank"), F.col("b.n") - F.col("b.rank")) + 1
    return 100 * shared >= percent * (F.col("a.n") + F.col("b.n") - shared)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough and whose hash-order prefixes meet."""
    left = sets.select(F.col("id").alias("a"), F.col("tokens").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("tokens").alias("right"))
    head = lambda c: F.slice(c, F.lit(1), _prefix(F.size(c), percent).cast("int"))
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(F.arrays_overlap(head("left"), head("right")))
        .where(100 * shared >= percent * (F.size("left") + F.size("right") - shared))
        .select("a", "b")
    )


def crowded_sets(sketches: DataFrame, percent: int) -> DataFrame:
    """ids whose prefix, with the rare tokens of one slice first, holds a token of another document."""
    tokens = sketches.select("id", "n", "in_slice", F.explode("tokens").alias("token"))
    shared = tokens.withColumn("owners", F.count("*").over(W.partitionBy("token"))).where("owners > 1")
    in_slice = F.col("token").between(0, (1 << SLICE_BITS) - 1)
    return (
        shared.groupBy("id")
        .agg(F.first("n").alias("n"), F.first("in_slice").alias("in_slice"), F.sum(in_slice.cast("long")).alias("met"))
        .where(F.col("in_slice") - F.col("met") < _prefix(F.col("n"), percent))
        .select("id")
    )


def prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """token, id, n, rank: each set's prefix with the rarest tokens first, without tokens nobody shares."""
    tokens = sets.select("id", F.size("tokens").cast("long").alias("n"), F.explode("tokens").alias("token"))
    shared = tokens.withColumn("owners", F.count("*").over(W.partitionBy("token"))).where("owners > 1")
    mine = W.partitionBy("id")
    alone = F.col("n") - F.count("*").over(mine)
    return (
        shared.withColumn("rank", F.row_number().over(mine.orderBy("owners", "token")) + alone)
        .where(F.col("rank") <= _prefix(F.col("n"), percent))
        .select("token", "id", "n", "owners", "rank")
    )


def pairs_across(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) from different groups, each once, at the first prefix token they share.

    In every bucket the group of the most central set is the main one. Its
    members need not meet each other, so only the others meet the whole bucket.
    """
    placed = postings.join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id"))
    buckets = placed.groupBy("token").agg(F.min_by("group", F.struct(F.col("rank") / F.col("n"), "id")).alias("main"), F.min("group").alias("low"), F.max("group").alias("high"))
    mixed = placed.join(buckets.where("low <> high"), "token").select("token", "id", "n", "rank", "group", "main")
    order = F.array_sort(F.collect_list(F.struct("rank", "token")))
    prefixes = postings.join(mixed.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.transform(order, lambda t: t["token"]).alias("prefix"))
    mixed = materialize(mixed.join(prefixes, "id"), "mixed")
    first = F.element_at(F.array_intersect("a.prefix", "b.prefix"), 1)
    return (
        mixed.where("group <> main").alias("a").join(mixed.alias("b"), "token")
        .where("a.group <> b.group and (b.group = b.main or a.id < b.id)")
        .where(_may_link(percent))
        .where(first == F.col("token"))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    )


def similar_groups(sets: DataFrame, percent: int) -> DataFrame:
    """node and component for every set (id, tokens) that is similar to another one."""
    postings = materialize(prefix_postings(sets, percent), "postings")
    central = F.min(F.struct((F.col("rank") / F.col("n")).alias("edits"), "id", "n", "rank"))
    centres = postings.groupBy("token").agg(central.alias("c"), F.count("*").alias("size")).where("size > 1").select("token", "c.id", "c.n", "c.rank")
    near = postings.alias("a").join(centres.alias("b"), "token").where("a.id <> b.id").where(_may_link(percent))
    links = materialize(_verified(near.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct(), sets, percent), "links")
    across = pairs_across(postings, components(links), percent)
    return components(links.unionByName(materialize(_verified(across, sets, percent), "links")))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups documents that are linked, directly or through others, by similar shingle sets.

    Two documents link when ``100 * |A & B| >= percent * |A | B|``. Returns
    doc_id, n_shingles and component_id (the smallest doc_id reachable) for
    every input row. A text without words has an empty set and links with
    nothing; null text counts as empty; rows without a doc_id are left out.
    """
    docs = id_and_text(docs)
    schema = "doc_id long, n long, key1 long, key2 long, in_slice long, tokens array<long>"
    sketches = materialize(docs.mapInArrow(partial(_sketch, words=words, percent=percent), schema), "sketches")
    same = ["n", "key1", "key2"]
    # Written first, so that the joins below meet plain shuffles, whose large groups Spark can split.
    classes = materialize(sketches.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("id")), "classes")
    members = sketches.select("doc_id", *same).join(classes, same, "left").select("doc_id", "n", F.coalesce("id", "doc_id").alias("id"))

    firsts = sketches.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id")
    crowded = materialize(crowded_sets(firsts, percent), "crowded")
    texts = docs.join(crowded, docs["doc_id"] == crowded["id"], "left_semi")
    sets = materialize(texts.mapInArrow(partial(_full_sets, words=words), "id long, tokens array<long>").dropDuplicates(["id"]), "sets")
    groups = similar_groups(sets, percent)
    return members.join(groups, F.col("id") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents share at least 85% of their four-word shingles, as groups."""
    return near_duplicates(documents(spark, root))
