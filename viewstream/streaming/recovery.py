"""Bringing quarantined messages back that failed only through a known fault of their producer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewstream.functions.payload import FIELDS, VALID, decode_page_views
from viewstream.functions.timekeys import day_key, hour_key
from viewstream.schemas import QUARANTINE_SCHEMA
from viewstream.sources.topic import MESSAGE_COLUMNS
from viewstream.streaming.pipeline import FANOUT_SCHEMA, QUARANTINE, RAW, file_sink

# A JSON array with the text of its elements.
ARRAY = r"^[ \t\r\n]*\[((?s:.*))\][ \t\r\n]*\z"


def repaired(quarantined: DataFrame) -> DataFrame:
    """Quarantined messages as outputs of the main job: ``raw`` if valid after repair, else ``quarantine`` as before.

    An object alone in an array counts as that object, and an event time may be in
    ISO form with a zone. Anything else must be as in every message. Recovered views
    keep their partition and offset.
    """
    text = F.col("value").cast("string")
    inner = F.when(F.is_valid_utf8(text) & text.rlike(ARRAY), F.regexp_extract(text, ARRAY, 1)).otherwise(text)
    rows = quarantined.select(*MESSAGE_COLUMNS, F.col("reason").alias("old_reason"), F.when(F.col("value").isNotNull(), inner).alias("object"))
    rows = decode_page_views(rows, "object", any_offset=True)
    valid = F.col("reason") == VALID
    key_time = F.when(valid, F.col("timestamp")).otherwise(F.col("log_time"))
    columns = {c: F.col(c) for c in ("topic_partition", "msg_offset", *FIELDS)} | {
        "kind": F.when(valid, F.lit(RAW)).otherwise(F.lit(QUARANTINE)),
        "log_time": F.when(~valid, F.col("log_time")),
        "value": F.when(~valid, F.col("value")),
        "reason": F.when(~valid, F.col("old_reason")),
        "day": day_key(key_time),
        "hour": hour_key(key_time),
    }
    return rows.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FANOUT_SCHEMA])


def start_recovery(spark: SparkSession, quarantine: str, path: str, checkpoint: str, fmt: str = "parquet") -> StreamingQuery:
    """Repairs what has been quarantined in folder ``quarantine`` since the last run, each message once."""
    messages = spark.readStream.schema(QUARANTINE_SCHEMA).format(fmt).load(quarantine)
    return file_sink(repaired(messages), path, checkpoint, ("kind", "day", "hour"), "json", {"availableNow": True}).start()
