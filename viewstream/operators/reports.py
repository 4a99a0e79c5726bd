"""Reports over page views: top pages, busiest postcodes, spellings, visitors."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstream.functions.timekeys import day_key, hour_start

# White space removed when comparing postcode spellings: ASCII white space,
# the separators U+001C to U+001F, next line U+0085, and every Unicode space
# separator, which includes the no-break space U+00A0.
POSTCODE_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"


def top_pages(archive: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed pages per postcode and UTC day of the event time.

    Views are counted per exact webpage before ranking, so the window only
    sorts one row per distinct page of a postcode and day, however hot the
    postcode. Ties go to the webpage first by code point.
    """
    per_page = (
        archive.where(F.col("timestamp").isNotNull())
        .groupBy("postcode", day_key("timestamp").alias("day"), "webpage")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    order = Window.partitionBy("postcode", "day").orderBy(F.col("views").desc(), F.col("webpage").asc())
    ranked = per_page.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("postcode", "day", F.col("rank").cast("int"), "webpage", "views")


def busiest_postcodes(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` postcodes with most views and their share of all views.

    The per-postcode counts are pre-aggregated; the top ``k`` is a
    take-ordered (each task keeps its own top ``k``) and the total is a
    scalar subquery over the same counts.
    """
    per_postcode = views.groupBy("postcode").agg(F.count(F.lit(1)).alias("views"))
    total = per_postcode.select(F.sum("views")).scalar()
    top = per_postcode.orderBy(F.col("views").desc(), F.col("postcode").asc()).limit(k)
    order = Window.orderBy(F.col("views").desc(), F.col("postcode").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "postcode",
        "views",
        (F.col("views") / total).cast("double").alias("share"),
    )


def canonical_postcode(postcode):
    """The postcode without any white space, upper-cased."""
    c = F.col(postcode) if isinstance(postcode, str) else postcode
    return F.upper(F.regexp_replace(c, POSTCODE_SPACE, ""))


def spelling_variants(archive: DataFrame) -> DataFrame:
    """Canonical postcodes reached from more than one stored spelling.

    Rows are first counted per stored spelling, so the second grouping sees
    one row per spelling. The most used spelling wins, ties going to the
    first by code point.
    """
    per_spelling = archive.groupBy("postcode").agg(F.count(F.lit(1)).alias("n")).where(F.col("postcode").isNotNull())
    keyed = per_spelling.withColumn("canonical", canonical_postcode("postcode"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("postcode").alias("p")))
    return (
        keyed.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"), best.alias("best"))
        .where(F.col("spellings") > 1)
        .select("canonical", "spellings", F.col("rows").cast("bigint"), F.col("best.p").alias("top_spelling"))
    )


def distinct_visitors(archive: DataFrame) -> DataFrame:
    """Distinct visitors per postcode and UTC hour of the event time.

    Each task sends one sketch per group through the shuffle, however many
    visitors the group has. With 2^14 registers, small groups are counted
    almost exactly and large ones to about 1%.
    """
    return (
        archive.where(F.col("timestamp").isNotNull())
        .groupBy("postcode", hour_start("timestamp").alias("hour_start"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).cast("bigint").alias("visitors"))
    )
