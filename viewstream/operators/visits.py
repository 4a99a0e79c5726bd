"""Visits: grouping each visitor's page views, the pages they move between and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from viewstream.functions.timekeys import MICROS_PER_DAY, hour_start

GAP_MINUTES = 30


def visitor_sessions(archive: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: a view after a longer pause than ``gap_minutes`` starts a new one.

    Views are first cut into visits within each clock hour, so that a busy robot
    is spread over many tasks. Those pieces, a few per visitor and hour, are then
    joined up where one follows the other closely. Rows without a time are left
    out. Of pages viewed at the same first or last moment, the first by code
    point is the entry or exit page.
    """
    gap = F.lit(gap_minutes * 60_000_000)
    late = lambda this, before: F.col(before).isNull() | (F.unix_micros(this) - F.unix_micros(before) > gap)

    views = archive.where(F.col("timestamp").isNotNull()).select("user_id", "timestamp", "webpage")
    in_hour = W.partitionBy("user_id", hour_start("timestamp")).orderBy("timestamp")
    pieces = (
        views.withColumn("before", F.lag("timestamp").over(in_hour))
        .withColumn("piece", F.max(F.when(late("timestamp", "before"), F.col("timestamp"))).over(in_hour))
        .groupBy("user_id", "piece", "webpage")
        .agg(F.count(F.lit(1)).alias("views"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    in_order = W.partitionBy("user_id").orderBy("piece")
    starts = (
        pieces.groupBy("user_id", "piece").agg(F.max("last").alias("end"))
        .withColumn("before", F.lag("end").over(in_order))
        .withColumn("session_start", F.max(F.when(late("piece", "before"), F.col("piece"))).over(in_order))
        .select("user_id", "piece", "session_start")
    )
    pages = pieces.join(starts, ["user_id", "piece"]).groupBy("user_id", "session_start", "webpage").agg(
        F.sum("views").alias("views"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return pages.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("views").alias("views"),
        F.count("webpage").alias("pages"),
        F.min_by("webpage", F.struct("first", "webpage")).alias("entry_page"),
        F.min_by("webpage", F.struct(-F.unix_micros("last"), "webpage")).alias("exit_page"),
    )


def page_flow(archive: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """How often each page is followed by each other page within a visit, and by what share of its views.

    Views at the same moment follow one another by page in code-point order. The next
    view is looked up within each clock hour; only an hour's last view looks at the
    visitor's next hour, so that a busy robot is spread over many tasks.
    """
    views = archive.where(F.col("timestamp").isNotNull()).select(
        "user_id", hour_start("timestamp").alias("hour"), F.struct("timestamp", F.col("webpage").alias("page")).alias("view")
    )
    in_hour = W.partitionBy("user_id", "hour").orderBy("view")
    following = F.lead("view").over(in_hour)
    hours = views.groupBy("user_id", "hour").agg(F.min("view").alias("first"))
    hours = hours.select("user_id", "hour", F.lead("first").over(W.partitionBy("user_id").orderBy("hour")).alias("next_hour"))
    moved = views.withColumn("next", following).join(hours, ["user_id", "hour"]).select("view", F.coalesce("next", "next_hour").alias("next"))
    soon = F.unix_micros("next.timestamp") - F.unix_micros("view.timestamp") <= gap_minutes * 60_000_000
    pairs = moved.groupBy(F.col("view.page").alias("from_page"), F.when(soon, F.col("next.page")).alias("to_page")).agg(F.count(F.lit(1)).alias("moves"))
    totals = pairs.groupBy("from_page").agg(F.sum("moves").alias("views"))
    known = pairs.where(F.col("to_page").isNotNull())
    return known.join(totals, "from_page").select("from_page", "to_page", "moves", (F.col("moves") / F.col("views")).alias("share"))


def visitor_retention(archive: DataFrame) -> DataFrame:
    """For visitors first seen on each UTC day, how many view pages again on each later day."""
    day = F.floor(F.unix_micros("timestamp") / MICROS_PER_DAY).cast("int")
    # A visitor has at most one entry a day, however many views.
    visitors = archive.where(F.col("timestamp").isNotNull()).groupBy("user_id").agg(F.collect_set(day).alias("days"))
    seen = visitors.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
    counts = seen.groupBy("cohort", (F.col("day") - F.col("cohort")).alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(W.partitionBy("cohort"))
    return counts.withColumn("cohort_visitors", size).select(
        F.date_from_unix_date("cohort").cast("string").alias("cohort_day"), "days_later", "visitors", "cohort_visitors",
        (F.col("visitors") / F.col("cohort_visitors")).alias("share"),
    )
