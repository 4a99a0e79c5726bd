"""The event-time watermark each message meets, computed in batch.

A stream's watermark trails the largest event time seen so far by a delay.
For every valid message in arrival order (``log_time``, ``topic_partition``,
``msg_offset``) the ideal watermark is the largest event time among the valid
messages strictly before it, less the delay. A message is late when its
one-minute window ends at or before that watermark.

The running maximum is split in two so no task ever holds the whole stream:

1. Messages are bucketed by arrival second. One row per bucket holds its
   largest event time, and a prefix maximum over those rows gives the largest
   event time of all earlier buckets. That table grows with the time span,
   not with the number of messages.
2. Within a bucket a window function gives the running maximum of earlier
   messages in the same bucket.

The bucket table joins back on the bucket, which the window has already
hash-partitioned the messages on, so only the small side moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstream.functions.timekeys import window_end
from viewstream.sources.topic import ARRIVAL_ORDER

DEFAULT_DELAY_SECONDS = 5
CANDIDATE_DELAYS = (0, 1, 5, 10, 30, 60, 300)


def with_prior_max(valid: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """Adds ``prior_max``, the largest event time of valid messages before each
    one, and ``final_max``, the largest event time of all of them.

    ``valid`` should carry only the columns its caller needs: they all go
    through one shared shuffle.
    """
    size = bucket_seconds * 1_000_000
    micros = F.unix_micros("log_time")
    # Only messages with an arrival time have a place in arrival order. Stated
    # here, the condition holds in both branches below, which the join would
    # otherwise add to one of them only.
    bucketed = valid.withColumn("arrival_bucket", micros - F.pmod(micros, F.lit(size))).where(
        F.col("arrival_bucket").isNotNull()
    )

    # The other columns follow the arrival keys in the sort. The arrival keys
    # are unique, so they never decide an order, but naming them here makes
    # the bucket branch below carry them too, so both branches share a shuffle.
    carried = [c for c in valid.columns if c not in ARRIVAL_ORDER]
    in_bucket = (
        Window.partitionBy("arrival_bucket")
        .orderBy(*ARRIVAL_ORDER, *carried)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running = bucketed.withColumn("within_bucket", F.max("timestamp").over(in_bucket))
    # The bucket maxima are read off the windowed frame, which is already
    # partitioned by bucket. Going through the window (rather than straight
    # to the messages) gives both uses the same shuffle, which Spark runs
    # once, so the input is decoded once.
    per_bucket = running.groupBy("arrival_bucket").agg(
        F.max(F.greatest("timestamp", "within_bucket")).alias("bucket_max")
    )
    # One row per arrival bucket: bounded by the time span the topic covers.
    earlier = Window.orderBy("arrival_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        "arrival_bucket",
        F.max("bucket_max").over(earlier).alias("before_bucket"),
        F.max("bucket_max").over(Window.partitionBy()).alias("final_max"),
    )
    joined = running.join(prefix, "arrival_bucket", "left")
    return joined.withColumn("prior_max", F.greatest("before_bucket", "within_bucket")).drop(
        "arrival_bucket", "before_bucket", "within_bucket"
    )


def watermark_from(prior_max, delay_seconds: int):
    return prior_max - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))


def with_watermark(valid: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS, window_seconds: int = 60) -> DataFrame:
    """Adds ``watermark``, ``window`` (the one-minute window end), ``late``, and
    ``closed``: whether the window closes before the input ends."""
    marked = with_prior_max(valid)
    watermark = watermark_from(F.col("prior_max"), delay_seconds)
    end = window_end("timestamp", window_seconds)
    return marked.select(
        "*",
        watermark.alias("watermark"),
        end.alias("window"),
        F.coalesce(end <= watermark, F.lit(False)).alias("late"),
        (end <= watermark_from(F.col("final_max"), delay_seconds)).alias("closed"),
    ).drop("prior_max", "final_max")


def delay_coverage(valid: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS, window_seconds: int = 60) -> DataFrame:
    """For each candidate delay, how many valid messages it would make late.

    One pass computes every delay's count as a conditional sum; the result is
    then unpivoted to one row per delay.
    """
    marked = with_prior_max(valid).drop("final_max")
    end = window_end("timestamp", window_seconds)
    sums = [
        F.sum(F.when(end <= watermark_from(F.col("prior_max"), d), 1).otherwise(0)).cast("bigint").alias(f"late_{d}")
        for d in delays
    ]
    wide = marked.agg(F.count(F.lit(1)).alias("valid_messages"), *sums)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(d).cast("int").alias("delay_seconds"), F.col(f"late_{d}").alias("late_messages")) for d in delays])
    )
    return wide.select("valid_messages", stacked.alias("d")).select(
        "d.delay_seconds",
        "d.late_messages",
        "valid_messages",
        (F.col("d.late_messages") / F.col("valid_messages")).cast("double").alias("late_fraction"),
    )
