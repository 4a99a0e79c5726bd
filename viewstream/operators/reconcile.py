"""Comparing and merging the stored minute counts with recounts of the archive.

Both sides are aggregated on ``(postcode, window)`` before they meet, so the
full outer join matches two frames that are already hash-partitioned on the
join key and only moves one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstream.functions.timekeys import hour_start
from viewstream.operators.counts import MINUTE, views_per_window, with_window_keys
from viewstream.operators.reports import canonical_postcode

KEY = ("postcode", "window")


def stored_counts(counts: DataFrame) -> DataFrame:
    """One row per stored ``(postcode, window)``: the largest views written for it.

    A window re-emitted after a restart is stored again with the same or a
    larger count, so the largest is the most complete.
    """
    return counts.groupBy(*KEY).agg(F.max("views").alias("views"))


def duplicate_windows(counts: DataFrame) -> DataFrame:
    """Keys written more than once, with the number of copies and their range of views."""
    return (
        counts.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("views").alias("min_views"), F.max("views").alias("max_views"))
        .where(F.col("copies") > 1)
    )


def recount_archive(archive: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Views per postcode and window recounted from archive rows.

    Rows without an event time are left out and the stored keys ignored;
    identical rows count separately.
    """
    return views_per_window(archive, seconds)


def compare_counts(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """Keys where the stored and recounted views differ.

    A key missing on one side is null there and counts as 0 in ``difference``
    (archive less stored).
    """
    s = stored_counts(stored).withColumnRenamed("views", "stored_views")
    a = recount.select(*KEY, F.col("views").alias("archive_views"))
    joined = s.join(a, list(KEY), "full_outer")
    difference = F.coalesce("archive_views", F.lit(0)) - F.coalesce("stored_views", F.lit(0))
    return joined.select(*KEY, "stored_views", "archive_views", difference.alias("difference")).where(
        ~F.col("stored_views").eqNullSafe(F.col("archive_views"))
    )


def compare_hourly_totals(stored: DataFrame, archive: DataFrame) -> DataFrame:
    """Hourly totals of stored counts against archive rows, by the hour the views happened.

    A stored count belongs to the hour of its window start (end less one
    minute); an archive row to the hour of its event time.
    """
    s = (
        stored_counts(stored)
        .groupBy(hour_start(F.col("window") - F.expr("INTERVAL 1 MINUTE")).alias("hour_start"))
        .agg(F.sum("views").alias("stored_views"))
    )
    a = (
        archive.where(F.col("timestamp").isNotNull())
        .groupBy(hour_start("timestamp").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("archive_views"))
    )
    joined = s.join(a, "hour_start", "full_outer")
    stored_views = F.coalesce("stored_views", F.lit(0)).cast("bigint")
    archive_views = F.coalesce("archive_views", F.lit(0)).cast("bigint")
    return joined.select(
        "hour_start",
        stored_views.alias("stored_views"),
        archive_views.alias("archive_views"),
        (archive_views - stored_views).alias("difference"),
    )


def merge_recounts(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """The count table after merging recounts into stored counts.

    One row per key on either side: the recount where there is one, else the
    largest stored views. ``day`` and ``hour`` are recomputed from the window
    end, which also repairs misfiled keys. Merging again with the same
    recounts changes nothing.
    """
    s = stored_counts(stored).withColumnRenamed("views", "stored_views")
    a = recount.select(*KEY, F.col("views").alias("recount_views"))
    merged = s.join(a, list(KEY), "full_outer").select(
        *KEY, F.coalesce("recount_views", "stored_views").alias("views")
    )
    return with_window_keys(merged)


def merge_spellings(counts: DataFrame) -> DataFrame:
    """The count table with one row per place and window, whatever spellings its postcode was stored in.

    Copies of one spelling's window count once, with the largest views; the
    spellings of a place then add up. ``day`` and ``hour`` are recomputed from
    the window end. Merging the result again changes nothing.
    """
    places = stored_counts(counts).groupBy(canonical_postcode("postcode").alias("postcode"), "window")
    return with_window_keys(places.agg(F.sum("views").alias("views")))


def daily_views(counts: DataFrame) -> DataFrame:
    """Views and distinct windows per postcode and UTC date, from stored minute counts.

    Each window covers the minute before its end, so it belongs to the date
    of ``window - 1 minute``; the stored keys are not used.
    """
    from viewstream.functions.timekeys import day_key

    dedup = stored_counts(counts)
    return dedup.groupBy(
        "postcode", day_key(F.col("window") - F.expr("INTERVAL 1 MINUTE")).alias("day")
    ).agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("windows"))
