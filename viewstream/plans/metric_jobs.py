"""Dashboard panels and checks over monitoring samples (``metric_samples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.operators import metrics
from viewstream.tables import read_table

JOB = "broker"
FIVE_MINUTES = 300
ONE_MINUTE = 60


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def _rates(series: DataFrame, range_seconds: int) -> DataFrame:
    return metrics.counter_rates(series, range_seconds)


def _rate_sum(spark, root, metric: str, drop: str, nonempty_label: str | None = None, range_seconds: int = FIVE_MINUTES):
    series = metrics.select_series(samples(spark, root), metric=metric, job=JOB, nonempty_label=nonempty_label)
    return metrics.sum_without(_rates(series, range_seconds), drop, "rate")


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-second growth of every broker counter series over 5 minutes."""
    series = metrics.select_series(samples(spark, root), job=JOB, counters=True)
    return _rates(series, FIVE_MINUTES).select("metric", F.col("labels_str").alias("labels"), "ts", "rate")


def cpu_usage_rate(spark: SparkSession, root: str) -> DataFrame:
    """CPU seconds per second of each broker instance over 1 minute."""
    series = metrics.select_series(samples(spark, root), metric="process_cpu_seconds_total", job=JOB)
    return _rates(series, ONE_MINUTE).select(F.col("labels_str").alias("labels"), "ts", "rate")


def rate_sum_without(spark: SparkSession, root: str) -> DataFrame:
    """CPU seconds per second summed across broker instances."""
    return _rate_sum(spark, root, "process_cpu_seconds_total", "instance")


def gc_time_rate(spark: SparkSession, root: str) -> DataFrame:
    """Garbage-collection seconds per second per instance, summed over collectors."""
    return _rate_sum(spark, root, "jvm_gc_collection_seconds_sum", "gc")


def topic_messages_in_rate(spark: SparkSession, root: str) -> DataFrame:
    """Messages per second into each topic, summed over instances."""
    return _rate_sum(spark, root, "broker_topic_messages_in_total", "instance", "topic")


def topic_bytes_in_rate(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per second into each topic, summed over instances."""
    return _rate_sum(spark, root, "broker_topic_bytes_in_total", "instance", "topic")


def topic_bytes_out_rate(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per second out of each topic, summed over instances."""
    return _rate_sum(spark, root, "broker_topic_bytes_out_total", "instance", "topic")


def _gauge_sum(spark, root, drop: str) -> DataFrame:
    series = metrics.select_series(samples(spark, root), metric="jvm_memory_bytes_used", job=JOB)
    return metrics.sum_without(metrics.latest_values(series, FIVE_MINUTES), drop, "value")


def gauge_sum_without(spark: SparkSession, root: str) -> DataFrame:
    """Broker memory per area, summed across instances."""
    return _gauge_sum(spark, root, "instance")


def jvm_memory_used(spark: SparkSession, root: str) -> DataFrame:
    """Broker memory per instance, summed over heap and non-heap."""
    return _gauge_sum(spark, root, "area")


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Every counter sample below its predecessor."""
    return metrics.counter_resets(metrics.select_series(samples(spark, root), counters=True))


def scrape_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missed scrapes of every series."""
    return metrics.scrape_gaps(metrics.select_series(samples(spark, root), keep_nan=True))
