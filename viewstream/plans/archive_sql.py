"""DuckDB SQL stating what the archive and count jobs return.

Each constant computes one job's result over the tables registered as views
under their own names; the tests compare the Spark jobs with them. Times are
taken in UTC whatever the DuckDB session zone.
"""

# Minute counts recounted from the raw archive (backfill_minute_counts).
ARCHIVE_MINUTE_COUNTS_SQL = """
SELECT postcode, "window", count(*) AS views,
       strftime("window", '%Y-%m-%d') AS day, strftime("window", '%H') AS hour
FROM (SELECT postcode,
             time_bucket(INTERVAL 1 MINUTE, "timestamp" AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS "window"
      FROM view_archive WHERE "timestamp" IS NOT NULL)
GROUP BY postcode, "window"
"""

# Daily views and distinct windows per postcode from stored counts.
DAILY_VIEWS_SQL = """
SELECT postcode, strftime(("window" AT TIME ZONE 'UTC') - INTERVAL 1 MINUTE, '%Y-%m-%d') AS day,
       sum(views) AS views, count(*) AS windows
FROM (SELECT postcode, "window", max(views) AS views FROM view_counts GROUP BY postcode, "window")
GROUP BY 1, 2
"""

# Stored windows written more than once.
DUPLICATE_WINDOWS_SQL = """
SELECT postcode, "window" AT TIME ZONE 'UTC' AS "window", count(*) AS copies,
       min(views) AS min_views, max(views) AS max_views
FROM view_counts GROUP BY postcode, "window" HAVING count(*) > 1
"""

# Keys where stored counts and the archive recount disagree.
COUNTS_VS_ARCHIVE_SQL = f"""
WITH s AS (SELECT postcode, "window" AT TIME ZONE 'UTC' AS "window", max(views) AS stored_views
           FROM view_counts GROUP BY 1, 2),
     a AS (SELECT postcode, "window", views AS archive_views FROM ({ARCHIVE_MINUTE_COUNTS_SQL}))
SELECT postcode, "window", stored_views, archive_views,
       coalesce(archive_views, 0) - coalesce(stored_views, 0) AS difference
FROM s FULL OUTER JOIN a USING (postcode, "window")
WHERE stored_views IS DISTINCT FROM archive_views
"""

# Hourly totals of stored counts and archive rows by the hour views happened.
HOURLY_TOTALS_SQL = """
WITH s AS (SELECT date_trunc('hour', ("window" AT TIME ZONE 'UTC') - INTERVAL 1 MINUTE) AS hour_start,
                  sum(views) AS stored_views
           FROM (SELECT postcode, "window", max(views) AS views FROM view_counts GROUP BY 1, 2) GROUP BY 1),
     a AS (SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_start, count(*) AS archive_views
           FROM view_archive WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT hour_start, coalesce(stored_views, 0) AS stored_views, coalesce(archive_views, 0) AS archive_views,
       coalesce(archive_views, 0) - coalesce(stored_views, 0) AS difference
FROM s FULL OUTER JOIN a USING (hour_start)
"""

# The three most viewed pages per postcode and UTC day.
TOP_PAGES_SQL = """
SELECT postcode, day, CAST(rank AS INTEGER) AS rank, webpage, views FROM (
  SELECT postcode, day, webpage, views,
         row_number() OVER (PARTITION BY postcode, day ORDER BY views DESC, webpage COLLATE "binary") AS rank
  FROM (SELECT postcode, strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, webpage, count(*) AS views
        FROM view_archive WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 3
"""

# Exact distinct visitors per postcode and hour, the value the estimate approximates.
EXACT_VISITORS_SQL = """
SELECT postcode, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_start, count(DISTINCT user_id) AS visitors
FROM view_archive WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

# Canonical postcodes reached from several stored spellings.
SPELLING_VARIANTS_SQL = """
WITH per AS (
  SELECT postcode, upper(regexp_replace(postcode, '[\\s\\x{001C}-\\x{001F}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]', '', 'g')) AS canonical,
         count(*) AS n
  FROM view_archive WHERE postcode IS NOT NULL GROUP BY postcode)
SELECT canonical, count(*) AS spellings, sum(n) AS rows,
       arg_min(postcode, (-n, postcode)) AS top_spelling
FROM per GROUP BY canonical HAVING count(*) > 1
"""

# Archive rows whose stored keys disagree with their event time.
MISFILED_ARCHIVE_SQL = """
SELECT user_id, postcode, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", webpage, day, hour, expected_day, expected_hour
FROM (SELECT *, strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d') AS expected_day,
                strftime("timestamp" AT TIME ZONE 'UTC', '%H') AS expected_hour
      FROM view_archive WHERE "timestamp" IS NOT NULL)
WHERE day IS DISTINCT FROM expected_day OR hour IS DISTINCT FROM expected_hour
"""

# Stored counts whose keys disagree with their window end.
MISFILED_COUNTS_SQL = """
SELECT postcode, "window" AT TIME ZONE 'UTC' AS "window", views, day, hour, expected_day, expected_hour
FROM (SELECT *, strftime("window" AT TIME ZONE 'UTC', '%Y-%m-%d') AS expected_day,
                strftime("window" AT TIME ZONE 'UTC', '%H') AS expected_hour FROM view_counts)
WHERE day IS DISTINCT FROM expected_day OR hour IS DISTINCT FROM expected_hour
"""

# Archive rows with a null required column.
NOT_NULL_VIOLATIONS_SQL = """
SELECT user_id, postcode, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", webpage, day, hour,
       concat_ws(',', CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN postcode IS NULL THEN 'postcode' END,
                 CASE WHEN "timestamp" IS NULL THEN 'timestamp' END, CASE WHEN webpage IS NULL THEN 'webpage' END,
                 CASE WHEN day IS NULL THEN 'day' END, CASE WHEN hour IS NULL THEN 'hour' END) AS missing
FROM view_archive
WHERE user_id IS NULL OR postcode IS NULL OR "timestamp" IS NULL OR webpage IS NULL OR day IS NULL OR hour IS NULL
"""

# Day and hour keys of every archive row's event time.
TIME_KEYS_SQL = """
SELECT "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d') AS day_key,
       strftime("timestamp" AT TIME ZONE 'UTC', '%H') AS hour_key
FROM view_archive
"""

# Rows of one stored day and hour.
RAW_SCAN_SQL = """
SELECT user_id, postcode, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", webpage, day, hour
FROM view_archive WHERE day = '2026-03-29' AND hour = '02'
"""

RAW_SCAN_DAY_SQL = """
SELECT user_id, postcode, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", webpage, day, hour
FROM view_archive WHERE day = '2026-03-29'
"""

AGGREGATE_SCAN_DAY_SQL = """
SELECT postcode, "window" AT TIME ZONE 'UTC' AS "window", views, day, hour
FROM view_counts WHERE day = '2026-03-29'
"""

AGGREGATE_SCAN_SQL = """
SELECT postcode, "window" AT TIME ZONE 'UTC' AS "window", views, day, hour
FROM view_counts WHERE day = '2026-03-29' AND hour = '02'
"""

# Archive rows with a time, keyed by it (rekey_archive_partitions).
REKEYED_ARCHIVE_SQL = """
SELECT user_id, postcode, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", webpage,
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
       strftime("timestamp" AT TIME ZONE 'UTC', '%H') AS hour
FROM view_archive WHERE "timestamp" IS NOT NULL
"""

# Stored counts merged with archive recounts.
MERGED_COUNTS_SQL = f"""
WITH s AS (SELECT postcode, "window" AT TIME ZONE 'UTC' AS "window", max(views) AS stored_views
           FROM view_counts GROUP BY 1, 2),
     a AS (SELECT postcode, "window", views AS recount FROM ({ARCHIVE_MINUTE_COUNTS_SQL}))
SELECT postcode, "window", coalesce(recount, stored_views) AS views,
       strftime("window", '%Y-%m-%d') AS day, strftime("window", '%H') AS hour
FROM s FULL OUTER JOIN a USING (postcode, "window")
"""

# Rows and partitions of the archive as a published table.
PARTITION_ROWS_SQL = """
SELECT day, hour, count(*) AS rows FROM view_archive GROUP BY day, hour
"""

# Minute counts of the archive's closed windows: ends at or before the largest time less 5 s.
CLOSED_ARCHIVE_COUNTS_SQL = f"""
SELECT * FROM ({ARCHIVE_MINUTE_COUNTS_SQL})
WHERE "window" <= (SELECT max("timestamp" AT TIME ZONE 'UTC') - INTERVAL 5 SECOND FROM view_archive)
"""

# The archive's rows exactly as stored.
ARCHIVE_ROWS_SQL = """
SELECT user_id, postcode, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", webpage, day, hour FROM view_archive
"""

# The count archive's rows exactly as stored.
COUNT_ROWS_SQL = """
SELECT postcode, "window" AT TIME ZONE 'UTC' AS "window", views, day, hour FROM view_counts
"""

# Visits: a view over 30 minutes after the visitor's previous one starts a new visit.
VISITOR_SESSIONS_SQL = """
WITH gaps AS (
  SELECT user_id, "timestamp" AT TIME ZONE 'UTC' AS ts, webpage,
         coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") > INTERVAL 30 MINUTE, true) AS new
  FROM view_archive WHERE "timestamp" IS NOT NULL),
numbered AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS views, count(DISTINCT webpage) AS pages,
       arg_min(webpage, (epoch_us(ts), webpage)) AS entry_page, arg_min(webpage, (-epoch_us(ts), webpage)) AS exit_page
FROM numbered GROUP BY user_id, visit
"""

# Stored counts with the spellings of each postcode added up.
MERGED_SPELLINGS_SQL = """
SELECT upper(regexp_replace(postcode, '[\\s\\x{001C}-\\x{001F}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]', '', 'g')) AS place,
       "window" AT TIME ZONE 'UTC' AS "window", sum(views) AS views,
       strftime("window" AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, strftime("window" AT TIME ZONE 'UTC', '%H') AS hour
FROM (SELECT postcode, "window", max(views) AS views FROM view_counts GROUP BY postcode, "window")
GROUP BY place, "window"
"""

# Moves from page to page within visits.
PAGE_FLOW_SQL = """
WITH v AS (
  SELECT webpage, "timestamp" AS ts,
         lead(webpage) OVER w AS next_page, lead("timestamp") OVER w AS next_ts
  FROM view_archive WHERE "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", webpage COLLATE "binary")),
totals AS (SELECT webpage, count(*) AS views FROM v GROUP BY webpage)
SELECT webpage AS from_page, next_page AS to_page, count(*) AS moves, count(*) / any_value(views) AS share
FROM v JOIN totals USING (webpage) WHERE next_ts - ts <= INTERVAL 30 MINUTE GROUP BY 1, 2
"""

# Visitors of each first day who come back later.
VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM view_archive WHERE "timestamp" IS NOT NULL),
c AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort FROM d),
n AS (SELECT cohort, count(DISTINCT user_id) AS cohort_visitors FROM c GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_day, CAST(day - cohort AS INTEGER) AS days_later, count(*) AS visitors,
       any_value(cohort_visitors) AS cohort_visitors, count(*) / any_value(cohort_visitors) AS share
FROM c JOIN n USING (cohort) GROUP BY cohort, day
"""
