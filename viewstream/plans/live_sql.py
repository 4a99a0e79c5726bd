"""DuckDB SQL stating what the jobs over six-hour batches of the topic return, for the tests."""

from viewstream.plans.topic_sql import DECODED_MESSAGES

# Every message with its batch and window, and per batch the watermark it meets and the one it leaves.
_BATCHED = f"""
WITH d AS MATERIALIZED (
  SELECT *, time_bucket(INTERVAL 6 HOUR, log_time) AS batch_start,
         time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS "window"
  FROM ({DECODED_MESSAGES})),
w AS (
  SELECT batch_start, lag, invalid,
         max(latest) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS closed_before,
         max(latest) OVER (ORDER BY batch_start) - INTERVAL 5 SECOND AS watermark
  FROM (SELECT batch_start, count(*) AS lag, count(*) FILTER (WHERE reason <> 'valid') AS invalid, max("timestamp") AS latest
        FROM d GROUP BY batch_start)),
v AS (
  SELECT d.*, closed_before, coalesce("window" <= closed_before, false) AS dropped,
         "window" > (SELECT max(watermark) FROM w) AS open
  FROM d JOIN w USING (batch_start) WHERE reason = 'valid')
"""

# Valid messages that the streamed counts left out.
DROPPED_MESSAGES_SQL = f"""{_BATCHED}
SELECT topic_partition, msg_offset, postcode, "timestamp", "window", batch_start, closed_before AS watermark FROM v WHERE dropped
"""

UNCOUNTED_MESSAGES_SQL = f"""{_BATCHED}
SELECT topic_partition, msg_offset, postcode, "timestamp", "window" FROM v WHERE dropped
"""

# Figures of every batch.
BATCH_HEALTH_SQL = f"""{_BATCHED}
SELECT batch_start, lag, invalid,
       (SELECT count(*) FROM v WHERE v.batch_start = w.batch_start AND dropped) AS dropped,
       (SELECT count(DISTINCT (postcode, "window")) FROM v
        WHERE NOT dropped AND "window" <= w.watermark AND coalesce("window" > w.closed_before, true)) AS windows,
       watermark
FROM w
"""

# Archived views per hour, split by whether the streamed counts include them.
HOURLY_AUDIT_SQL = f"""{_BATCHED}
SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS archived_views,
       count(*) FILTER (WHERE NOT dropped AND NOT open) AS counted_views,
       count(*) FILTER (WHERE open) AS open_views,
       count(*) FILTER (WHERE dropped) AS dropped_views
FROM v GROUP BY 1
"""

# Complete counts of all closed windows, late messages included.
COMPLETE_COUNTS_SQL = f"""{_BATCHED}
SELECT postcode, "window", count(*) AS views, strftime("window", '%Y-%m-%d') AS day, strftime("window", '%H') AS hour
FROM v WHERE NOT open GROUP BY postcode, "window"
"""

# Streamed counts of all closed windows, without late messages.
STREAMED_COUNTS_SQL = f"""{_BATCHED}
SELECT postcode, "window", count(*) AS views, strftime("window", '%Y-%m-%d') AS day, strftime("window", '%H') AS hour
FROM v WHERE NOT open AND NOT dropped GROUP BY postcode, "window"
"""
