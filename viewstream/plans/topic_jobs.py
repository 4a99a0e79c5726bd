"""Jobs over the page-view topic's records (table ``view_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.timekeys import day_key, hour_key
from viewstream.operators import counts, lateness, reports, topic_health
from viewstream.schemas import COUNT_REQUIRED, COUNT_SCHEMA, RAW_REQUIRED, RAW_SCHEMA
from viewstream.session import run_folder
from viewstream.sinks.files import append_partitioned
from viewstream.sinks.topic import publish_files, to_messages
from viewstream.sources.archive import read_archive
from viewstream.sources.topic import invalid_messages as _invalid
from viewstream.sources.topic import valid_page_views
from viewstream.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "view_messages")


def valid_views(spark: SparkSession, root: str, keep=("topic_partition", "msg_offset")) -> DataFrame:
    return valid_page_views(messages(spark, root), keep=keep)


def json_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed page views of every valid message, with its partition and offset."""
    return valid_views(spark, root)


def quarantine_invalid_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid message as stored, with the reason; written to its own table first."""
    invalid = _invalid(messages(spark, root))
    path = run_folder(spark, "quarantine")
    invalid.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def invalid_payload_report(spark: SparkSession, root: str) -> DataFrame:
    """Invalid messages per arrival day, hour and reason."""
    return topic_health.invalid_by_hour(_invalid(messages(spark, root)))


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid page views with their day and hour partition keys."""
    return counts.enrich_events(valid_views(spark, root, keep=()))


def views_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Views per postcode per one-minute window over all valid messages."""
    return counts.views_per_window(valid_views(spark, root, keep=()), counts.MINUTE)


def views_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Views per postcode per one-hour window over all valid messages."""
    return counts.views_per_window(valid_views(spark, root, keep=()), counts.HOUR)


def busiest_postcodes(spark: SparkSession, root: str) -> DataFrame:
    """The ten postcodes with most valid views and their share of all views."""
    return reports.busiest_postcodes(valid_views(spark, root, keep=()), 10)


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Payloads delivered more than once within a partition."""
    return topic_health.redelivered(messages(spark, root))


def topic_ingest_rate(spark: SparkSession, root: str) -> DataFrame:
    """Messages and bytes per partition per minute of broker time."""
    return topic_health.ingest_rate(messages(spark, root))


def partition_event_time_lag(spark: SparkSession, root: str) -> DataFrame:
    """Event-time range and mean arrival delay per topic partition."""
    return topic_health.partition_lag(valid_views(spark, root, keep=("topic_partition", "log_time")))


def lateness_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate arrival-delay percentiles per topic partition."""
    return topic_health.delay_percentiles(valid_views(spark, root, keep=("topic_partition", "log_time")))


def _arrivals(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Valid messages with their arrival keys, event time and ``extra`` fields only.

    Keeping just the columns the watermark needs lets its two uses of the
    bucketed messages share one shuffle, so the topic is decoded once.
    """
    views = valid_views(spark, root, keep=("topic_partition", "msg_offset", "log_time"))
    return views.select("topic_partition", "msg_offset", "log_time", "timestamp", *extra)


def event_watermark(spark: SparkSession, root: str) -> DataFrame:
    """The 5 s watermark in force when each valid message arrives."""
    marked = lateness.with_watermark(_arrivals(spark, root))
    return marked.select("topic_partition", "msg_offset", "timestamp", "watermark")


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages whose one-minute window had closed when they arrived.

    A stream whose watermark moved with every message would leave all of them
    out of its counts. One that runs in batches counts some of them:
    ``live_jobs.late_events`` tells which it leaves out.
    """
    marked = lateness.with_watermark(_arrivals(spark, root, "postcode"))
    return marked.where(F.col("late") & F.col("closed")).select(
        "topic_partition", "msg_offset", "postcode", "timestamp", "window"
    )


def watermark_delay_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many valid messages each candidate watermark delay makes late."""
    return lateness.delay_coverage(_arrivals(spark, root))


def late_rows_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Valid and late messages per UTC hour of arrival under the 5 s watermark."""
    marked = lateness.with_watermark(_arrivals(spark, root))
    return marked.groupBy(day_key("log_time").alias("day"), hour_key("log_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("valid_messages"),
        F.sum(F.col("late").cast("bigint")).cast("bigint").alias("late_messages"),
    )


def raw_sink(spark: SparkSession, root: str) -> DataFrame:
    """Enriched page views appended as JSON lines by day and hour, read back."""
    path = run_folder(spark, "raw-archive")
    append_partitioned(enrich_events(spark, root), path, required=RAW_REQUIRED)
    return read_archive(spark, path, RAW_SCHEMA)


def aggregate_sink(spark: SparkSession, root: str) -> DataFrame:
    """Minute counts appended as JSON lines by day and hour of the window end, read back."""
    path = run_folder(spark, "count-archive")
    append_partitioned(views_per_minute(spark, root), path, required=COUNT_REQUIRED)
    return read_archive(spark, path, COUNT_SCHEMA)


def topic_sink(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows published as keyless JSON messages through the file transport, read back."""
    path = run_folder(spark, "published-messages")
    publish_files(to_messages(read_table(spark, root, "view_archive")), path)
    return spark.read.text(path)
