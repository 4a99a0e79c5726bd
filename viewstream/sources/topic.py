"""The page-view topic: reading its records and decoding their payloads.

Records carry ``topic_partition``, ``msg_offset``, ``log_time`` and the raw
``value`` bytes. They come from Kafka in production or from an export of the
topic to files; both give the same columns, and everything after the read is
shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.payload import FIELDS, VALID, decode_page_views
from viewstream.schemas import MESSAGE_SCHEMA

TOPIC = "page_views"
MESSAGE_COLUMNS = ("topic_partition", "msg_offset", "log_time", "value")
# Order in which records reach a reader of the whole topic.
ARRIVAL_ORDER = ("log_time", "topic_partition", "msg_offset")


def read_kafka_stream(
    spark: SparkSession,
    bootstrap: str,
    topic: str = TOPIC,
    group_prefix: str = "streaming-consumer",
    max_offsets_per_trigger: int | None = 1_000_000,
) -> DataFrame:
    """Streams the topic from the earliest retained offset of every partition.

    Offsets are kept in the query's checkpoint, so a restarted query resumes
    after the last committed batch and reads each record once. A batch takes at
    most ``max_offsets_per_trigger`` records, so that the first one does not
    hold the whole retained topic.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("groupIdPrefix", group_prefix)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("log_time"),
        F.col("value"),
    )


def read_export_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streams topic records exported to files under ``path``.

    The file source remembers the files it has read in the query's
    checkpoint, so each record is read once across restarts. ``path`` may be
    a folder or a glob.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(*MESSAGE_COLUMNS)


def split_messages(messages: DataFrame) -> DataFrame:
    """All records with the decoded fields and ``reason`` as flat columns.

    One decode serves both the archive and the quarantine: the two outputs
    filter this frame on ``reason``.
    """
    return decode_page_views(messages.select(*MESSAGE_COLUMNS))


def valid_page_views(messages: DataFrame, keep: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """One row per valid message: ``keep`` columns, then the four fields.

    Redelivered copies each give a row; there is no de-duplication, because
    the topic has no event id and equal views are separate views.
    """
    return split_messages(messages).where(F.col("reason") == F.lit(VALID)).select(*keep, *FIELDS)


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Every message that does not decode to a valid page view, with its reason."""
    return split_messages(messages).where(F.col("reason") != F.lit(VALID)).select(*MESSAGE_COLUMNS, "reason")
