"""Reports on the topic itself: delivery, volume, payload quality and delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstream.functions.timekeys import day_key, hour_key, minute_start

PERCENTILES = (0.5, 0.9, 0.99, 0.999)


def redelivered(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once within a topic partition.

    Payloads are compared by their SHA-256 digest, so that the shuffle moves 32
    bytes a message, not whole payloads. Null and empty values are left out.
    """
    return (
        messages.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
        .groupBy("topic_partition", F.unhex(F.sha2("value", 256)).alias("digest"))
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select("topic_partition", "first_offset", "last_offset", "copies")
    )


def ingest_rate(messages: DataFrame) -> DataFrame:
    """Messages and payload bytes per topic partition per minute of broker time."""
    return messages.groupBy("topic_partition", minute_start("log_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"),
    )


def invalid_by_hour(invalid: DataFrame) -> DataFrame:
    """Invalid messages per UTC day and hour of arrival and reason."""
    return invalid.groupBy(
        day_key("log_time").alias("day"), hour_key("log_time").alias("hour"), "reason"
    ).agg(F.count(F.lit(1)).alias("messages"))


def arrival_delay_ms(log_time: str = "log_time", event_time: str = "timestamp"):
    """Broker time less event time, in whole milliseconds."""
    return F.unix_millis(F.col(log_time)) - F.unix_millis(F.col(event_time))


def partition_lag(valid: DataFrame) -> DataFrame:
    """Per topic partition: message count, event-time range and mean arrival delay."""
    return valid.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("min_event_time"),
        F.max("timestamp").alias("max_event_time"),
        F.avg(arrival_delay_ms()).cast("double").alias("mean_delay_ms"),
    )


def delay_percentiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th, 99th and 99.9th percentiles of arrival delay per partition.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; with
    ``accuracy`` 10,000 the rank error is at most n / 10,000, and every value
    returned is a delay that occurs.
    """
    pct = F.percentile_approx(arrival_delay_ms(), list(PERCENTILES), accuracy)
    return valid.groupBy("topic_partition").agg(pct.alias("p")).select(
        "topic_partition",
        F.col("p")[0].cast("bigint").alias("p50_ms"),
        F.col("p")[1].cast("bigint").alias("p90_ms"),
        F.col("p")[2].cast("bigint").alias("p99_ms"),
        F.col("p")[3].cast("bigint").alias("p999_ms"),
    )
