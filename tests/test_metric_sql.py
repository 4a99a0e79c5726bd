"""Monitoring jobs against DuckDB statements of the same rates and sums."""

import pytest

from tests.helpers import close_rows, duckdb_rows, spark_rows
from viewstream.plans import metric_jobs, metric_sql

CASES = [
    (metric_jobs.counter_rate, metric_sql.COUNTER_RATE_SQL, 3),
    (metric_jobs.cpu_usage_rate, metric_sql.CPU_USAGE_RATE_SQL, 2),
    (metric_jobs.rate_sum_without, metric_sql.RATE_SUM_WITHOUT_SQL, 2),
    (metric_jobs.gc_time_rate, metric_sql.GC_TIME_RATE_SQL, 2),
    (metric_jobs.topic_messages_in_rate, metric_sql.TOPIC_MESSAGES_IN_RATE_SQL, 2),
    (metric_jobs.topic_bytes_in_rate, metric_sql.TOPIC_BYTES_IN_RATE_SQL, 2),
    (metric_jobs.topic_bytes_out_rate, metric_sql.TOPIC_BYTES_OUT_RATE_SQL, 2),
    (metric_jobs.gauge_sum_without, metric_sql.GAUGE_SUM_WITHOUT_SQL, 2),
    (metric_jobs.jvm_memory_used, metric_sql.JVM_MEMORY_USED_SQL, 2),
]


@pytest.mark.parametrize("job, sql, key_len", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, key_len, scale):
    root = f"{data_root}/{scale}"
    close_rows(spark_rows(job(spark, root)), duckdb_rows(root, sql), key_len)
