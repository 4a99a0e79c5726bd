"""Archive and count jobs against DuckDB statements of the same results."""

import datetime as dt

import pytest

from tests.helpers import duckdb_rows, same_multiset, spark_rows
from viewstream.operators.anomaly import score_minutes
from viewstream.plans import archive_jobs, archive_sql
from viewstream.schemas import COUNT_SCHEMA

CASES = [
    (archive_jobs.backfill_counts, archive_sql.ARCHIVE_MINUTE_COUNTS_SQL),
    (archive_jobs.daily_views_per_postcode, archive_sql.DAILY_VIEWS_SQL),
    (archive_jobs.duplicate_count_windows, archive_sql.DUPLICATE_WINDOWS_SQL),
    (archive_jobs.reconcile_counts_with_archive, archive_sql.COUNTS_VS_ARCHIVE_SQL),
    (archive_jobs.reconcile_hourly_totals, archive_sql.HOURLY_TOTALS_SQL),
    (archive_jobs.top_pages_per_postcode, archive_sql.TOP_PAGES_SQL),
    (archive_jobs.postcode_spelling_variants, archive_sql.SPELLING_VARIANTS_SQL),
    (archive_jobs.misfiled_archive_rows, archive_sql.MISFILED_ARCHIVE_SQL),
    (archive_jobs.misfiled_count_rows, archive_sql.MISFILED_COUNTS_SQL),
    (archive_jobs.enforce_not_null, archive_sql.NOT_NULL_VIOLATIONS_SQL),
    (archive_jobs.time_partition_keys, archive_sql.TIME_KEYS_SQL),
    (archive_jobs.raw_scan, archive_sql.RAW_SCAN_SQL),
    (archive_jobs.aggregate_scan, archive_sql.AGGREGATE_SCAN_SQL),
    (archive_jobs.rekey_archive_partitions, archive_sql.REKEYED_ARCHIVE_SQL),
    (archive_jobs.backfill_minute_counts, archive_sql.ARCHIVE_MINUTE_COUNTS_SQL),
    (archive_jobs.upsert_recounted_windows, archive_sql.MERGED_COUNTS_SQL),
    (archive_jobs.visitor_sessions, archive_sql.VISITOR_SESSIONS_SQL),
    (archive_jobs.page_flow, archive_sql.PAGE_FLOW_SQL),
    (archive_jobs.visitor_retention, archive_sql.VISITOR_RETENTION_SQL),
    (archive_jobs.merge_postcode_spellings, archive_sql.MERGED_SPELLINGS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    root = f"{data_root}/{scale}"
    got = spark_rows(job(spark, root))
    want = duckdb_rows(root, sql)
    assert len(got) == len(want)
    assert same_multiset(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_visitors_within_error(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = {(r[0], r[1]): r[2] for r in spark_rows(archive_jobs.approx_visitors_per_postcode_hour(spark, root))}
    want = {(r[0], r[1]): r[2] for r in duckdb_rows(root, archive_sql.EXACT_VISITORS_SQL)}
    assert set(got) == set(want)
    errors = [abs(got[k] - want[k]) / want[k] for k in want]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_scan_reads_only_requested_partitions(spark, scratch):
    from viewstream.schemas import RAW_SCHEMA
    from viewstream.sinks.files import append_partitioned
    from viewstream.sources.archive import raw_scan

    rows = [(1, "A", None, "p", "2026-03-29", "02"), (2, "B", None, "p", "2026-03-29", "03"), (3, "C", None, "p", "2026-03-30", "02")]
    append_partitioned(spark.createDataFrame(rows, RAW_SCHEMA), scratch)
    df = raw_scan(spark, scratch, "2026-03-29", "02")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-03-29" in plan
    assert [(r.user_id, r.hour) for r in df.collect()] == [(1, "02")]
    assert raw_scan(spark, scratch, "2026-03-29").count() == 2
    assert raw_scan(spark, scratch, "2026-01-01").count() == 0


def test_erasure_rewrites_only_partitions_that_hold_the_visitor(spark, scratch):
    from viewstream.schemas import RAW_SCHEMA
    from viewstream.sinks.erasure import erase_visitors
    from viewstream.sinks.files import append_partitioned
    from viewstream.sources.archive import read_archive

    rows = [(1, "A", None, "p", "2026-03-29", "02"), (2, "B", None, "p", "2026-03-29", "02"), (2, "B", None, "p", "2026-03-29", "02"),
            (1, "A", None, "p", "2026-03-29", "03"), (3, "C", None, "p", "2026-03-30", "02")]
    append_partitioned(spark.createDataFrame(rows, RAW_SCHEMA), scratch)
    asked = spark.createDataFrame([(1,), (1,), (99,)], "user_id int")
    untouched = lambda: {f for f in read_archive(spark, scratch, RAW_SCHEMA).inputFiles() if "2026-03-30" in f}
    before = untouched()
    assert sorted(erase_visitors(spark, scratch, asked)) == [("2026-03-29", "02"), ("2026-03-29", "03")]
    assert sorted(r.user_id for r in read_archive(spark, scratch, RAW_SCHEMA).collect()) == [2, 2, 3]
    assert untouched() == before
    assert erase_visitors(spark, scratch, asked) == []


def _counts(spark, views):
    """Made-up minute counts of one place: views by (day, minute after 10:00)."""
    base = dt.datetime(2026, 3, 23, 10, 1, tzinfo=dt.timezone.utc)
    rows = [("A", base + dt.timedelta(days=d, minutes=m), n, "x", "y") for (d, m), n in views.items()]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def test_anomaly_scores_flag_spikes_and_outages(spark):
    views = {(d, m): 19 + m % 3 for d in range(6) for m in range(60)}
    normal = {(r.window, r.expected_views) for r in score_minutes(_counts(spark, views), _counts(spark, views)).collect()}
    views[5, 7] = 900
    del views[4, 30]
    counts = _counts(spark, views)
    scored = score_minutes(counts, counts).collect()
    assert len(scored) == 360
    assert sorted((r.window.day, r.window.minute, r.views) for r in scored if r.anomalous) == [(27, 31, 0), (28, 8, 900)]
    spike = next(r for r in scored if r.views == 900)
    assert spike.expected_views == pytest.approx(dict(normal)[spike.window], abs=0.1)


def test_an_outage_of_a_whole_hour_is_flagged(spark):
    counts = _counts(spark, {(d, m): 20 for d in (0, 1, 3) for m in range(60)})
    silent = [r for r in score_minutes(counts, counts).collect() if r.window.day == 25 and r.views == 0]
    assert len(silent) == 60 and all(r.anomalous for r in silent)
