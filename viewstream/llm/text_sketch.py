"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches.

A text is cut into paragraphs (long ones into blocks). Each paragraph digest is
added to one cell in each of three tables; a cell holds a count, a sum of digests
and a sum of check values. Subtracting the cells of two texts leaves only the
paragraphs in which they differ, and peeling cells that hold a single digest
recovers those. When peeling gets stuck, the pair is compared again with larger
sketches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from viewstream.llm.texts import documents, id_and_text, materialize

BLOCK = r"[^\n]{1,120}"
DIGEST_BITS = 40
TABLES = 3
PRINTED_CELLS = 4
PEELING_STEPS = 15
RECOVERED = TABLES


def digests(text: Column) -> Column:
    """The digests of a text's paragraphs, with repeats."""
    return F.transform(F.regexp_extract_all(text, F.lit(BLOCK), F.lit(0)), lambda p: _low_bits(F.xxhash64(p)))


def _low_bits(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << DIGEST_BITS) - 1))


def _check(digest: Column) -> Column:
    return _low_bits(F.xxhash64(digest, F.lit("check")))


def _cell(digest: Column, table: Column | int, cells: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(digest, table if isinstance(table, Column) else F.lit(table), F.lit(seed)), cells)


def fingerprint(digest_list: Column) -> Column:
    """A fixed-size sketch as text: for every cell its count, digest sum and check sum in hexadecimal."""
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)
    cells = []
    for table in range(TABLES):
        for cell in range(PRINTED_CELLS):
            own = F.filter(digest_list, lambda d: _cell(d, table, F.lit(PRINTED_CELLS), 0) == cell)
            cells.append(F.concat_ws(".", F.hex(F.size(own)), F.hex(total(own)), F.hex(total(F.transform(own, _check)))))
    return F.concat_ws("-", *cells)


def _peel(cells: DataFrame, table: int, seed: int) -> DataFrame:
    """Takes each digest that is alone in a cell of ``table`` out of the other tables too."""
    same = ["doc_id", "pair", "size"]
    digest = F.expr("digests div nullif(n, 0)")
    alone = (F.col("table") == table) & (F.col("n") != 0) & (digest * F.col("n") == F.col("digests")) & (_check(digest) * F.col("n") == F.col("checks"))
    alone &= _cell(digest, table, F.col("size"), seed) == F.col("cell")
    row = lambda table, cell, n, digests, checks: F.struct(
        F.lit(table).cast("int").alias("table") if isinstance(table, int) else table.alias("table"),
        cell.cast("long").alias("cell"), n.alias("n"), digests.alias("digests"), checks.alias("checks"),
    )
    zero = F.lit(0).cast("long")
    taken = [row(RECOVERED, zero, F.abs("n"), zero, zero)]
    taken += [row(t, _cell(digest, t, F.col("size"), seed), -F.col("n"), -F.col("digests"), -F.col("checks")) for t in range(TABLES) if t != table]
    kept = row(F.col("table"), F.col("cell"), F.col("n"), F.col("digests"), F.col("checks"))
    rows = cells.select(*same, F.explode(F.when(F.coalesce(alone, F.lit(False)), F.array(*taken)).otherwise(F.array(kept))).alias("c")).select(*same, "c.*")
    return _summed(rows)


def _summed(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy("doc_id", "pair", "size", "table", "cell").agg(*(F.sum(c).alias(c) for c in ("n", "digests", "checks")))
    return sums.where("n <> 0 or digests <> 0 or checks <> 0")


def differences(pairs: DataFrame) -> DataFrame:
    """doc_id, pair and differing: how many paragraphs two texts do not share.

    ``pairs`` holds doc_id, pair, and the digests ``left`` and ``right``; doc_id
    and pair name a row. Sketches have half as many cells per table as the two
    texts have paragraphs; each retry doubles that.
    """
    done, seed, factor = None, 1, 0.5
    while True:
        sized = pairs.repartition("doc_id").withColumn("size", F.ceil((F.size("left") + F.size("right")) * factor + 2).cast("long"))
        signed = F.concat(
            F.transform("left", lambda d: F.struct(d.alias("d"), F.lit(1).cast("long").alias("sign"))),
            F.transform("right", lambda d: F.struct(d.alias("d"), F.lit(-1).cast("long").alias("sign"))),
        )
        single = sized.select("doc_id", "pair", "size", F.explode(signed).alias("s")).select("doc_id", "pair", "size", "s.*")
        cells = single.select(
            "doc_id", "pair", "size", "d", "sign", F.explode(F.array(*(F.lit(t) for t in range(TABLES)))).alias("table")
        ).select(
            "doc_id", "pair", "size", "table", _cell(F.col("d"), F.col("table"), F.col("size"), seed).alias("cell"),
            F.col("sign").alias("n"), (F.col("d") * F.col("sign")).alias("digests"), (_check(F.col("d")) * F.col("sign")).alias("checks"),
        )
        peeled = reduce(lambda rows, step: _peel(rows, step % TABLES, seed), range(PEELING_STEPS), _summed(cells))
        result = materialize(
            peeled.groupBy("doc_id", "pair").agg(
                F.sum(F.when(F.col("table") == RECOVERED, F.col("n")).otherwise(0)).alias("differing"),
                F.sum((F.col("table") != RECOVERED).cast("long")).alias("stuck"),
            ),
            "differences",
        )
        solved = result.where("stuck = 0").select("doc_id", "pair", "differing")
        done = solved if done is None else done.unionByName(solved)
        stuck = result.where("stuck > 0").select("doc_id", "pair")
        if stuck.isEmpty():
            return done
        pairs = pairs.join(stuck, ["doc_id", "pair"], "left_semi")
        seed, factor = seed + 1, factor * 2


def following(ids: DataFrame) -> DataFrame:
    """doc_id, follower and n_chars (of doc_id): the next smaller id, and the largest after the smallest.

    Ids are put in order within ranges that hold similar numbers of them, however
    far apart they lie; only one row per range meets in a single task.
    """
    ranged = materialize(ids.repartitionByRange("doc_id").withColumn("bucket", F.spark_partition_id()), "id-ranges")
    high = ranged.agg(F.max("doc_id")).first()[0]
    tops = ranged.groupBy("bucket").agg(F.max("doc_id").alias("top"))
    tops = tops.select("bucket", F.lead("top").over(W.orderBy(F.desc("bucket"))).alias("below"))
    inside = F.lead("doc_id").over(W.partitionBy("bucket").orderBy(F.desc("doc_id")))
    return ranged.withColumn("inside", inside).join(tops, "bucket").select("doc_id", "n_chars", F.coalesce("inside", "below", F.lit(high)).alias("follower"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version that ends like the next document begins.

    The last third of a text's characters is replaced by as many from the start
    of the next document, in descending order of doc_id (after the last, the
    first). Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next: the share of paragraphs
    common to the text and its edited version, or the next document. Two texts
    without paragraphs are alike. Null text counts as empty; rows without a
    doc_id are left out, and of rows with the same doc_id one is used.
    """
    texts = id_and_text(docs)
    order = following(texts.select("doc_id", F.length("text").cast("long").alias("n_chars")).dropDuplicates(["doc_id"]))
    asked = order.select(F.col("doc_id").alias("asker"), F.floor(F.col("n_chars") / 3).cast("int").alias("cut"), F.col("follower").alias("doc_id"))
    answers = texts.join(asked, "doc_id").select(F.col("asker").alias("doc_id"), "cut", F.substring("text", F.lit(1), F.col("cut")).alias("tail"), digests(F.col("text")).alias("next"))
    size = F.length("text")
    edited = texts.join(answers, "doc_id").withColumn("edited", F.concat(F.substring("text", F.lit(1), size - F.col("cut")), "tail"))
    prints = edited.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("edited"), "next",
    ).dropDuplicates(["doc_id"])
    prints = materialize(prints, "digests")
    compared = prints.select(
        "doc_id", F.explode(F.array(*(F.struct(F.lit(name).alias("pair"), F.col("own").alias("left"), F.col(name).alias("right")) for name in ("edited", "next")))).alias("p")
    ).select("doc_id", "p.*")
    found = differences(compared).groupBy("doc_id").agg(*(F.max(F.when(F.col("pair") == name, F.col("differing"))).alias(f"by_{name}") for name in ("edited", "next")))
    share = lambda name: F.coalesce(1 - F.col(f"by_{name}") / (F.size("own") + F.size(name)), F.lit(1.0)).alias(f"near_{name}")
    return prints.join(found, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"), share("edited"), share("next")
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they are to an edited version and to the next document."""
    return edited_fingerprints(documents(spark, root))
