"""Fixed schemas of the tables the jobs read and write.

Schemas are declared, never inferred: JSON archives read back without a schema
would turn the ``day`` key into a date and hour ``00`` into the integer 0.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Records of the page-view topic, as a Kafka source or an export of it yields them.
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("log_time", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

# A decoded page view.
PAGE_VIEW_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("postcode", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("webpage", StringType()),
    ]
)

# The raw archive: page views plus their day and hour partition keys.
RAW_SCHEMA = StructType(
    PAGE_VIEW_SCHEMA.fields
    + [StructField("day", StringType()), StructField("hour", StringType())]
)

# The count archive: views per postcode and window end.
COUNT_SCHEMA = StructType(
    [
        StructField("postcode", StringType()),
        StructField("window", TimestampType()),
        StructField("views", LongType()),
        StructField("day", StringType()),
        StructField("hour", StringType()),
    ]
)

# Raw rows of the random traffic source, before labelling.
DRAW_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("postcode_index", IntegerType()),
        StructField("timestamp", TimestampType()),
        StructField("webpage_index", IntegerType()),
    ]
)

# Named label lists for the traffic source.
OPTION_LIST_SCHEMA = StructType(
    [
        StructField("list_name", StringType()),
        StructField("options", ArrayType(StringType())),
    ]
)

LABEL_SCHEMA = StructType([StructField("name", StringType()), StructField("value", StringType())])

# Monitoring samples: one value of one labelled series at one scrape time.
METRIC_SAMPLE_SCHEMA = StructType(
    [
        StructField("metric", StringType()),
        StructField("labels", ArrayType(LABEL_SCHEMA)),
        StructField("ts", TimestampType()),
        StructField("value", DoubleType()),
    ]
)

# Messages set aside by ingestion, with the reason they were rejected.
QUARANTINE_SCHEMA = StructType(MESSAGE_SCHEMA.fields + [StructField("reason", StringType())])

# Columns a raw-archive row must carry. The event time is required because
# the day and hour keys derive from it.
RAW_REQUIRED = ("user_id", "postcode", "timestamp", "webpage", "day", "hour")
COUNT_REQUIRED = ("postcode", "window", "views", "day", "hour")
PAGE_VIEW_COLUMNS = tuple(f.name for f in PAGE_VIEW_SCHEMA.fields)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)
COUNT_COLUMNS = tuple(f.name for f in COUNT_SCHEMA.fields)
PARTITION_KEYS = ("day", "hour")
