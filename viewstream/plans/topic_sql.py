"""DuckDB SQL stating what the topic jobs return, for the tests.

``DECODED_MESSAGES`` restates the payload rules in SQL: UTF-8 text of one JSON
object with unique keys; ``user_id`` a whole number within INT, given as a
number or a string holding one; ``postcode`` and ``webpage`` strings;
``timestamp`` a string ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of 1
to 9 digits naming a real time, read as UTC and cut to milliseconds.
"""

DECODED_MESSAGES = r"""
WITH m AS (
  SELECT topic_partition, msg_offset, log_time AT TIME ZONE 'UTC' AS log_time, value,
         CASE WHEN octet_length(value) > 0 THEN try(decode(value)) END AS txt
  FROM view_messages),
j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                      AND len(json_keys(txt)) = len(list_distinct(json_keys(txt)))
                 THEN txt END AS doc
  FROM m),
f AS (
  SELECT *,
         json_type(doc, '$.user_id') AS uk, json_extract_string(doc, '$.user_id') AS us,
         json_type(doc, '$.postcode') AS pk, json_extract_string(doc, '$.postcode') AS ps,
         json_type(doc, '$.timestamp') AS tk, json_extract_string(doc, '$.timestamp') AS ts_text,
         json_type(doc, '$.webpage') AS wk, json_extract_string(doc, '$.webpage') AS ws
  FROM j),
t AS (
  SELECT *,
         CASE WHEN uk IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(us AS DECIMAL(38, 9))
              WHEN uk = 'VARCHAR' AND regexp_full_match(us, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN try_cast(try_cast(us AS DOUBLE) AS DECIMAL(38, 9)) END AS un,
         CASE WHEN tk = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
              THEN try_strptime(substr(ts_text, 1, 19), '%Y-%m-%d %H:%M:%S')
                   + to_milliseconds(CAST(rpad(coalesce(substr(ts_text, 21, 3), ''), 3, '0') AS INTEGER)) END AS tv
  FROM f),
r AS (
  SELECT *,
         CASE WHEN doc IS NULL THEN 'undecodable'
              WHEN uk IS NULL OR uk = 'NULL' THEN 'user_id_missing'
              WHEN un IS NULL OR un <> floor(un) OR un < -2147483648 OR un > 2147483647 THEN 'user_id_invalid'
              WHEN pk IS NULL OR pk = 'NULL' THEN 'postcode_missing'
              WHEN pk <> 'VARCHAR' THEN 'postcode_invalid'
              WHEN tk IS NULL OR tk = 'NULL' THEN 'timestamp_missing'
              WHEN tv IS NULL THEN 'timestamp_invalid'
              WHEN wk IS NULL OR wk = 'NULL' THEN 'webpage_missing'
              WHEN wk <> 'VARCHAR' THEN 'webpage_invalid'
              ELSE 'valid' END AS reason
  FROM t)
SELECT topic_partition, msg_offset, log_time, value, reason,
       CASE WHEN reason = 'valid' THEN CAST(un AS INTEGER) END AS user_id,
       CASE WHEN reason = 'valid' THEN ps END AS postcode,
       CASE WHEN reason = 'valid' THEN tv END AS "timestamp",
       CASE WHEN reason = 'valid' THEN ws END AS webpage
FROM r
"""

VALID_VIEWS = f"SELECT * FROM ({DECODED_MESSAGES}) WHERE reason = 'valid'"

# Typed page views of every valid message.
JSON_INGEST_SQL = f"""
SELECT topic_partition, msg_offset, user_id, postcode, "timestamp", webpage FROM ({VALID_VIEWS})
"""

# Invalid messages with their reason.
QUARANTINE_SQL = f"""
SELECT topic_partition, msg_offset, log_time, value, reason FROM ({DECODED_MESSAGES}) WHERE reason <> 'valid'
"""

# Invalid messages per arrival day, hour and reason.
INVALID_REPORT_SQL = f"""
SELECT strftime(log_time, '%Y-%m-%d') AS day, strftime(log_time, '%H') AS hour, reason, count(*) AS messages
FROM ({DECODED_MESSAGES}) WHERE reason <> 'valid' GROUP BY 1, 2, 3
"""

# Valid page views with day and hour keys of their event time.
ENRICHED_VIEWS_SQL = f"""
SELECT user_id, postcode, "timestamp", webpage,
       strftime("timestamp", '%Y-%m-%d') AS day, strftime("timestamp", '%H') AS hour
FROM ({VALID_VIEWS})
"""


def window_counts_sql(minutes: int) -> str:
    """Views per postcode per tumbling window of ``minutes``, labelled by the window end."""
    return f"""
SELECT postcode, "window", count(webpage) AS views,
       strftime("window", '%Y-%m-%d') AS day, strftime("window", '%H') AS hour
FROM (SELECT postcode, webpage,
             time_bucket(INTERVAL {minutes} MINUTE, "timestamp") + INTERVAL {minutes} MINUTE AS "window"
      FROM ({VALID_VIEWS}))
GROUP BY postcode, "window"
"""


VIEWS_PER_MINUTE_SQL = window_counts_sql(1)
VIEWS_PER_HOUR_SQL = window_counts_sql(60)

# The ten postcodes with most valid views and their share.
BUSIEST_POSTCODES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY views DESC, postcode COLLATE "binary") AS INTEGER) AS rank,
       postcode, views, views / sum(views) OVER () AS share
FROM (SELECT postcode, count(*) AS views FROM ({VALID_VIEWS}) GROUP BY postcode)
ORDER BY rank LIMIT 10
"""

# Payloads delivered more than once within a partition.
REDELIVERED_SQL = """
SELECT topic_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS copies
FROM view_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic_partition, value HAVING count(*) > 1
"""

# Messages and bytes per partition and minute of broker time.
INGEST_RATE_SQL = """
SELECT topic_partition, date_trunc('minute', log_time AT TIME ZONE 'UTC') AS minute,
       count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS bytes
FROM view_messages GROUP BY 1, 2
"""

# Event-time range and mean arrival delay per partition.
PARTITION_LAG_SQL = f"""
SELECT topic_partition, count(*) AS messages, min("timestamp") AS min_event_time, max("timestamp") AS max_event_time,
       avg(epoch_ms(log_time) - epoch_ms("timestamp")) AS mean_delay_ms
FROM ({VALID_VIEWS}) GROUP BY topic_partition
"""

# The watermark each valid message meets: largest earlier event time less 5 s.
_MARKED = f"""
SELECT *, max("timestamp") OVER (ORDER BY log_time, topic_partition, msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS "window",
       max("timestamp") OVER () AS final_max
FROM ({VALID_VIEWS})
"""

EVENT_WATERMARK_SQL = f"""
SELECT topic_partition, msg_offset, "timestamp", prior_max - INTERVAL 5 SECOND AS watermark FROM ({_MARKED})
"""

# Valid messages whose window had closed when they arrived, among windows closed by the end.
LATE_MESSAGES_SQL = f"""
SELECT topic_partition, msg_offset, postcode, "timestamp", "window" FROM ({_MARKED})
WHERE "window" <= prior_max - INTERVAL 5 SECOND AND "window" <= final_max - INTERVAL 5 SECOND
"""

LATE_ROWS_PER_HOUR_SQL = f"""
SELECT strftime(log_time, '%Y-%m-%d') AS day, strftime(log_time, '%H') AS hour, count(*) AS valid_messages,
       count(*) FILTER (WHERE "window" <= prior_max - INTERVAL 5 SECOND) AS late_messages
FROM ({_MARKED}) GROUP BY 1, 2
"""

DELAY_COVERAGE_SQL = f"""
SELECT CAST(d AS INTEGER) AS delay_seconds,
       count(*) FILTER (WHERE "window" <= prior_max - to_seconds(d)) AS late_messages,
       count(*) AS valid_messages,
       count(*) FILTER (WHERE "window" <= prior_max - to_seconds(d)) / count(*) AS late_fraction
FROM ({_MARKED}), (SELECT unnest([0, 1, 5, 10, 30, 60, 300]) AS d)
GROUP BY d
"""

# Every topic record as stored.
TOPIC_RECORDS_SQL = """
SELECT topic_partition, msg_offset, log_time AT TIME ZONE 'UTC' AS log_time, value FROM view_messages
"""
