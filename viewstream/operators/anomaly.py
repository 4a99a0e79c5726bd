"""Scoring per-minute traffic against each postcode's level on earlier days.

For every postcode, day and UTC hour, the normal level is the mean and spread of
views per minute in the same hour of all earlier days; minutes without views
count as zero. A minute is scored by how many spreads it lies from that mean.
The spread is at least the Poisson spread ``sqrt(mean)`` and at least 1, so very
regular traffic does not flag every small wobble.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from viewstream.functions.timekeys import MICROS_PER_DAY, MICROS_PER_HOUR
from viewstream.operators.reconcile import stored_counts

THRESHOLD = 3.0
MINUTES = 60
HOUR_KEY = ("postcode", "day_number", "hour_of_day")


def _by_hour(counts: DataFrame) -> DataFrame:
    """postcode, window and views with the day (since 1970) and hour that each minute began in."""
    start = F.unix_micros("window") - F.lit(60_000_000)
    hour = F.floor(start / F.lit(MICROS_PER_HOUR)).cast("long")
    per_day = MICROS_PER_DAY // MICROS_PER_HOUR
    return counts.select(
        "postcode", "window", "views", F.floor(hour / per_day).cast("long").alias("day_number"), F.pmod(hour, F.lit(per_day)).alias("hour_of_day")
    )


def earlier_levels(hours: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Mean and spread per minute before each day, from views and squares summed by ``HOUR_KEY``.

    The first day has nothing before it and is measured against all days.
    """
    before = W.partitionBy("postcode", "hour_of_day").orderBy("day_number").rowsBetween(W.unboundedPreceding, -1)
    minutes = (F.col("day_number") - F.lit(first_day)) * MINUTES
    overall = lambda column: F.sum(column).over(W.partitionBy("postcode", "hour_of_day")) / ((last_day - first_day + 1) * MINUTES)
    past = lambda column: F.when(minutes > 0, F.coalesce(F.sum(column).over(before), F.lit(0)) / minutes).otherwise(overall(column))
    known = hours.groupBy(*HOUR_KEY).agg(F.sum("views").alias("views"), F.sum("squares").alias("squares"))
    variance = past("squares") - F.col("expected_views") ** 2
    return (
        known.withColumn("expected_views", past("views"))
        .withColumn("spread", F.greatest(F.sqrt(F.greatest(variance, F.lit(0.0))), F.sqrt("expected_views"), F.lit(1.0)))
        .select(*HOUR_KEY, "expected_views", "spread")
    )


def _silent_minutes(recent: DataFrame, levels: DataFrame, first: Column, last: Column, threshold: float) -> DataFrame:
    """Minutes without any view where so many are expected that this is unusual."""
    start = (F.col("day_number") * 24 + F.col("hour_of_day")) * MINUTES
    minute = F.explode(F.sequence(start + 1, start + MINUTES)).alias("minute")
    loud = levels.where(F.col("expected_views") >= threshold * F.col("spread"))
    every = loud.select("*", minute).withColumn("window", F.timestamp_seconds(F.col("minute") * 60)).drop("minute")
    return every.where(F.col("window").between(first, last)).join(recent, ["postcode", "window"], "left_anti").withColumn("views", F.lit(0).cast("long"))


def score_minutes(recent: DataFrame, history: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each recent ``(postcode, window)`` count with its expected level and score.

    ``history`` holds stored counts, of which only days before the scored one are
    used. Between the first and last recent window, minutes without views are
    added, with 0 views, where that is unusual enough to be flagged.
    """
    recent, past = _by_hour(recent), _by_hour(stored_counts(history))
    span = recent.agg(F.min("window"), F.max("window"), F.min("day_number"), F.max("day_number")).first()
    known = [d for d in (*past.agg(F.min("day_number"), F.max("day_number")).first(), *span[2:]) if d is not None]
    first_day, last_day = min(known, default=0), max(known, default=0)
    sums = past.groupBy(*HOUR_KEY).agg(F.sum("views").alias("views"), F.sum(F.col("views") * F.col("views")).alias("squares"))
    # Only hours busy enough to make silence unusual need a level on every day.
    busy = sums.groupBy("postcode", "hour_of_day").agg(F.sum("views").alias("total"), F.min("day_number").alias("since"))
    days = F.explode(F.sequence(F.col("since"), F.greatest("since", F.lit(span[3] or 0)))).alias("day_number")
    blank = busy.where(F.col("total") >= threshold * threshold * MINUTES).select("postcode", days, "hour_of_day").unionByName(recent.select(*HOUR_KEY).distinct())
    none = F.lit(0).cast("long")
    levels = earlier_levels(sums.unionByName(blank.select("*", none.alias("views"), none.alias("squares"))), first_day, last_day)

    first, last = (F.lit(t).cast("timestamp") for t in span[:2])
    columns = ["postcode", "window", "views", "expected_views", "spread"]
    scored = recent.join(levels, list(HOUR_KEY)).select(*columns).unionByName(
        _silent_minutes(recent, levels, first, last, threshold).select(*columns)
    )
    score = (F.col("views") - F.col("expected_views")) / F.col("spread")
    return scored.select(*columns, score.alias("score"), (F.abs(score) >= threshold).alias("anomalous"))
