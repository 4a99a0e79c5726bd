"""DuckDB SQL stating what the labelling jobs return, for the tests."""

# Draws labelled with the postcode and page lists: element |index| mod length, from 0.
LABELLED_DRAWS_SQL = """
WITH p AS (SELECT options FROM option_lists WHERE list_name = 'postcodes'),
     w AS (SELECT options FROM option_lists WHERE list_name = 'pages')
SELECT d.user_id,
       p.options[CAST(abs(CAST(d.postcode_index AS BIGINT)) % len(p.options) AS BIGINT) + 1] AS postcode,
       d."timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       w.options[CAST(abs(CAST(d.webpage_index AS BIGINT)) % len(w.options) AS BIGINT) + 1] AS webpage
FROM view_draws d, p, w
"""

# Labelled draws counted per postcode and minute.
LABELLED_MINUTE_COUNTS_SQL = f"""
SELECT postcode, "window", count(webpage) AS views,
       strftime("window", '%Y-%m-%d') AS day, strftime("window", '%H') AS hour
FROM (SELECT postcode, webpage, time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS "window"
      FROM ({LABELLED_DRAWS_SQL}) WHERE "timestamp" IS NOT NULL)
GROUP BY postcode, "window"
"""

# Every draw's postcode index picked from every list.
PICKED_OPTIONS_SQL = """
SELECT l.list_name, d.postcode_index AS "index",
       CASE WHEN len(l.options) > 0
            THEN l.options[CAST(abs(CAST(d.postcode_index AS BIGINT)) % len(l.options) AS BIGINT) + 1] END AS option
FROM view_draws d, option_lists l
"""
