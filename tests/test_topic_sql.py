"""Topic jobs against DuckDB statements of the same results."""

import pytest

from tests.helpers import duckdb_rows
from viewstream.plans import topic_jobs, topic_sql


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_lateness_percentiles_within_rank_error(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    rows = duckdb_rows(root, f"SELECT topic_partition, epoch_ms(log_time) - epoch_ms(\"timestamp\") FROM ({topic_sql.VALID_VIEWS})")
    by_tp = {}
    for tp, delay in rows:
        by_tp.setdefault(tp, []).append(delay)
    got = topic_jobs.lateness_percentiles(spark, root).collect()
    assert {r.topic_partition for r in got} == set(by_tp)
    for r in got:
        delays = sorted(by_tp[r.topic_partition])
        n = len(delays)
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms), (0.999, r.p999_ms)):
            lo = delays.index(v) + 1
            hi = n - delays[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= max(1, 0.005 * n)
