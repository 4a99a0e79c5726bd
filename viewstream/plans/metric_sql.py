"""DuckDB SQL stating what the monitoring jobs return, for the tests."""

# Labels rendered as sorted name=value pairs.
_SERIES = """
  SELECT metric, array_to_string(list_sort(list_transform(labels, lambda x: x.name || '=' || x.value)), ',') AS labels,
         epoch_ms(ts) AS t, max(CASE WHEN CAST(value AS VARCHAR) <> 'nan' THEN value END) AS value
  FROM metric_samples WHERE {where}
  GROUP BY 1, 2, 3
"""

# Every counter reset, any job.
COUNTER_RESETS_SQL = f"""
WITH s AS ({_SERIES.format(where="(metric LIKE '%\\_total' ESCAPE '\\' OR metric LIKE '%\\_sum' ESCAPE '\\')")}),
     l AS (SELECT *, lag(value) OVER (PARTITION BY metric, labels ORDER BY t) AS previous_value
           FROM s WHERE value IS NOT NULL)
SELECT metric, labels, make_timestamp(t * 1000) AS ts, previous_value, value FROM l WHERE value < previous_value
"""

# Missed scrapes of every series.
SCRAPE_GAPS_SQL = f"""
WITH s AS ({_SERIES.format(where="true")}),
     l AS (SELECT metric, labels, lag(t) OVER (PARTITION BY metric, labels ORDER BY t) AS a, t AS b FROM s)
SELECT metric, labels, make_timestamp(a * 1000) AS gap_start, make_timestamp(b * 1000) AS gap_end,
       CAST(round((b - a) / 15000.0) AS BIGINT) - 1 AS missed
FROM l WHERE b - a > 22500
"""


def _render(labels: str) -> str:
    return f"array_to_string(list_transform(list_sort({labels}), lambda x: x.name || '=' || x.value), ',')"


_BROKER = "list_contains(labels, {'name': 'job', 'value': 'broker'})"
_COUNTER = "(metric LIKE '%\\_total' ESCAPE '\\' OR metric LIKE '%\\_sum' ESCAPE '\\')"
_TOPIC_SET = "len(list_filter(labels, lambda x: x.name = 'topic' AND x.value <> '')) > 0"


def _samples(where: str) -> str:
    """One non-NaN sample per series and scrape time, with instants every 15 s over the span."""
    return f"""
WITH raw AS (
  SELECT metric, {_render("labels")} AS labels, any_value(labels) AS label_set, epoch_ms(ts) AS t,
         max(CASE WHEN CAST(value AS VARCHAR) <> 'nan' THEN value END) AS value
  FROM metric_samples WHERE {where} GROUP BY metric, 2, epoch_ms(ts)),
s AS (SELECT * FROM raw WHERE value IS NOT NULL),
i AS (SELECT unnest(range(CAST(ceil(min(t) / 15000.0) * 15000 AS BIGINT), max(t) + 1, 15000)) AS it FROM s)
"""


def rate_sql(where: str, range_ms: int) -> str:
    """Per series and instant: increase over consecutive sample pairs in range, resets counted from zero,
    divided by the seconds between the first and last sample in range."""
    return _samples(where) + f"""
, d AS (SELECT *, lag(t) OVER w AS prev_t,
               CASE WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w ELSE value END AS inc
        FROM s WINDOW w AS (PARTITION BY metric, labels ORDER BY t))
SELECT metric, labels, any_value(label_set) AS label_set, it,
       sum(CASE WHEN prev_t > it - {range_ms} THEN inc ELSE 0 END) / ((max(t) - min(t)) / 1000.0) AS rate
FROM d JOIN i ON d.t <= it AND d.t > it - {range_ms}
GROUP BY metric, labels, it HAVING count(*) >= 2
"""


def _drop(label: str) -> str:
    return _render(f"list_filter(label_set, lambda x: x.name <> '{label}')")


def rate_sum_sql(where: str, drop: str, range_ms: int = 300_000) -> str:
    return f"""
SELECT {_drop(drop)} AS labels, make_timestamp(it * 1000) AS ts, sum(rate) AS value
FROM ({rate_sql(where, range_ms)}) GROUP BY 1, 2
"""


def gauge_sum_sql(where: str, drop: str, range_ms: int = 300_000) -> str:
    return f"""
SELECT {_drop(drop)} AS labels, make_timestamp(it * 1000) AS ts, sum(value) AS value
FROM ({_samples(where)}
      SELECT metric, labels, any_value(label_set) AS label_set, it, arg_max(value, t) AS value
      FROM s JOIN i ON s.t <= it AND s.t > it - {range_ms} GROUP BY metric, labels, it)
GROUP BY 1, 2
"""


COUNTER_RATE_SQL = f"""
SELECT metric, labels, make_timestamp(it * 1000) AS ts, rate FROM ({rate_sql(f"{_COUNTER} AND {_BROKER}", 300_000)})
"""
CPU_USAGE_RATE_SQL = f"""
SELECT labels, make_timestamp(it * 1000) AS ts, rate
FROM ({rate_sql(f"metric = 'process_cpu_seconds_total' AND {_BROKER}", 60_000)})
"""
RATE_SUM_WITHOUT_SQL = rate_sum_sql(f"metric = 'process_cpu_seconds_total' AND {_BROKER}", "instance")
GC_TIME_RATE_SQL = rate_sum_sql(f"metric = 'jvm_gc_collection_seconds_sum' AND {_BROKER}", "gc")
TOPIC_MESSAGES_IN_RATE_SQL = rate_sum_sql(f"metric = 'broker_topic_messages_in_total' AND {_BROKER} AND {_TOPIC_SET}", "instance")
TOPIC_BYTES_IN_RATE_SQL = rate_sum_sql(f"metric = 'broker_topic_bytes_in_total' AND {_BROKER} AND {_TOPIC_SET}", "instance")
TOPIC_BYTES_OUT_RATE_SQL = rate_sum_sql(f"metric = 'broker_topic_bytes_out_total' AND {_BROKER} AND {_TOPIC_SET}", "instance")
GAUGE_SUM_WITHOUT_SQL = gauge_sum_sql(f"metric = 'jvm_memory_bytes_used' AND {_BROKER}", "instance")
JVM_MEMORY_USED_SQL = gauge_sum_sql(f"metric = 'jvm_memory_bytes_used' AND {_BROKER}", "area")
