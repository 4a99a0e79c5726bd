"""Named tables for ad-hoc batch SQL.

The topic, its decoded page views, the raw archive and the count archive are
registered as temporary views with their fixed schemas; any Spark SQL can
then run over them, with filters on ``day`` and ``hour`` pruning the archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewstream.schemas import COUNT_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA
from viewstream.sinks.files import publish_partitions, register_partitioned_table
from viewstream.sources.topic import valid_page_views
from viewstream.streaming import pipeline
from viewstream.tables import read_table

VIEWS = {
    "view_messages": "view_messages",
    "page_views": None,
    "page_views_fs": "view_archive",
    "page_views_aggregate": "view_counts",
}

# SQL functions registered with the tables, so ad-hoc SQL derives keys and
# labels by the same rules as the jobs: UTC day and hour keys, window ends,
# and the label picker.
SQL_FUNCTIONS = {
    "day_key": "(ts TIMESTAMP) RETURNS STRING RETURN "
    "CAST(date_from_unix_date(CAST(floor(unix_micros(ts) / 86400000000D) AS INT)) AS STRING)",
    "hour_key": "(ts TIMESTAMP) RETURNS STRING RETURN "
    "lpad(CAST(CAST(floor(pmod(unix_micros(ts), 86400000000L) / 3600000000D) AS INT) AS STRING), 2, '0')",
    "hour_start": "(ts TIMESTAMP) RETURNS TIMESTAMP RETURN "
    "timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), 3600000000L))",
    "window_end": "(ts TIMESTAMP, seconds INT) RETURNS TIMESTAMP RETURN "
    "timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), seconds * 1000000L) + seconds * 1000000L)",
    "pick_option": "(i INT, options ARRAY<STRING>) RETURNS STRING RETURN "
    "CASE WHEN size(options) > 0 THEN try_element_at(options, CAST(pmod(abs(CAST(i AS BIGINT)), size(options)) + 1 AS INT)) END",
}

# Daily totals of the three tables side by side: valid topic views, archived
# rows and stored window counts, by UTC date of the event or window start.
DAILY_TOTALS_SQL = """
WITH topic AS (
  SELECT day_key(timestamp) AS day, count(*) AS topic_views
  FROM page_views GROUP BY 1),
archive AS (
  SELECT day_key(timestamp) AS day, count(*) AS archive_rows
  FROM page_views_fs WHERE timestamp IS NOT NULL GROUP BY 1),
stored AS (
  SELECT day_key(window - INTERVAL 1 MINUTE) AS day, sum(views) AS stored_views
  FROM (SELECT postcode, window, max(views) AS views FROM page_views_aggregate GROUP BY postcode, window)
  GROUP BY 1)
SELECT day,
       coalesce(topic_views, 0) AS topic_views,
       coalesce(archive_rows, 0) AS archive_rows,
       coalesce(stored_views, 0) AS stored_views
FROM topic FULL OUTER JOIN archive USING (day) FULL OUTER JOIN stored USING (day)
"""


# Archived views of each hour by whether the stored counts include them. Views of
# windows that have not closed yet are open; what is missing otherwise came too late.
# The archive is read once: the latest time is taken from its few rows per minute.
HOURLY_AUDIT = """
WITH minutes AS (
  SELECT window_end(timestamp, 60) AS window, count(*) AS views, max(timestamp) AS latest
  FROM live_page_views GROUP BY 1),
archived AS (
  SELECT hour_start(window - INTERVAL 1 MINUTE) AS hour_start, sum(views) AS archived_views,
         sum(CASE WHEN window > closed THEN views ELSE 0 END) AS open_views
  FROM (SELECT window, views, max(latest) OVER () - INTERVAL 5 SECONDS AS closed FROM minutes) GROUP BY 1),
counted AS (
  SELECT hour_start(window - INTERVAL 1 MINUTE) AS hour_start, sum(views) AS counted_views
  FROM live_page_view_counts GROUP BY 1)
SELECT hour_start, archived_views, coalesce(counted_views, 0) AS counted_views, open_views,
       archived_views - coalesce(counted_views, 0) - open_views AS dropped_views
FROM archived LEFT JOIN counted USING (hour_start)
"""

LIVE_TABLES = {
    "live_page_views": (pipeline.RAW, RAW_SCHEMA),
    "live_page_view_counts": (pipeline.AGG, COUNT_SCHEMA),
    "live_quarantine": (pipeline.QUARANTINE, StructType([*QUARANTINE_SCHEMA, *RAW_SCHEMA[-2:]])),
}


def register_live_tables(spark: SparkSession, data: str) -> list[str]:
    """Registers the outputs of the main streaming job in folder ``data`` as tables, and the SQL functions.

    A table of that name is registered anew. ``publish_partitions`` or a
    ``PartitionPublisher`` adds the partitions of later batches. ``day`` and ``hour``
    are text, and filters on them prune.
    """
    register_functions(spark)
    for name, (kind, schema) in LIVE_TABLES.items():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        register_partitioned_table(spark, name, data, schema, kind=kind)
        publish_partitions(spark, name)
    return list(LIVE_TABLES)


def register_functions(spark: SparkSession) -> None:
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")


def register_tables(spark: SparkSession, root: str) -> list[str]:
    """Registers the topic, page views and both archives as temp views, and the SQL functions."""
    register_functions(spark)
    for view, table in VIEWS.items():
        if table is None:
            df = valid_page_views(read_table(spark, root, "view_messages"), keep=("topic_partition", "msg_offset"))
        else:
            df = read_table(spark, root, table)
        df.createOrReplaceTempView(view)
    return list(VIEWS)


def run_sql(spark: SparkSession, root: str, sql: str) -> DataFrame:
    register_tables(spark, root)
    return spark.sql(sql)


def sql_batch(spark: SparkSession, root: str, sql: str = DAILY_TOTALS_SQL) -> DataFrame:
    """Ad-hoc batch SQL over the registered tables; by default daily totals of all three."""
    return run_sql(spark, root, sql)
