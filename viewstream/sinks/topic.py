"""Publishing page views to the topic as keyless JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewstream.functions.payload import JSON_OPTIONS, encode_page_view
from viewstream.schemas import PAGE_VIEW_SCHEMA
from viewstream.sources.topic import TOPIC


def to_messages(views: DataFrame) -> DataFrame:
    """One ``value`` per page view: a JSON object with exactly the four fields."""
    return views.select(encode_page_view().alias("value"))


def publish_kafka(messages: DataFrame, bootstrap: str, topic: str = TOPIC) -> None:
    """Writes ``value`` rows to Kafka without a key."""
    messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option(
        "topic", topic
    ).save()


def publish_files(messages: DataFrame, path: str) -> None:
    """Writes ``value`` rows as text lines, one message per line, for a file transport."""
    messages.select("value").write.mode("append").text(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The four fields of every message published to ``path`` by this library."""
    return spark.read.text(path).select(F.from_json("value", PAGE_VIEW_SCHEMA, JSON_OPTIONS).alias("v")).select("v.*")


def start_publish_files(views: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publishes a stream of page views as text lines, one keyless message per line."""
    writer = to_messages(views).writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_publish_kafka(
    views: DataFrame, bootstrap: str, checkpoint: str, topic: str = TOPIC, trigger: dict | None = None
) -> StreamingQuery:
    """Publishes a stream of page views to Kafka without a key."""
    writer = to_messages(views).writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    writer = writer.option("topic", topic).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
