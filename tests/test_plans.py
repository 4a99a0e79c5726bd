"""Plan checks: everything stays in the JVM, and scans read only what they need."""

import inspect

import pytest

from viewstream.plans import archive_jobs, catalog, metric_jobs, topic_jobs, traffic_jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BATCH_JOBS = [
    f
    for module in (topic_jobs, archive_jobs, metric_jobs, traffic_jobs)
    for name, f in inspect.getmembers(module, inspect.isfunction)
    if f.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[f.__name__ for f in BATCH_JOBS])
def test_no_python_in_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_flagship_reads_only_the_payload(spark, sf0001):
    df = topic_jobs.views_per_minute(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("parseJson") == 1


def test_counts_aggregate_before_the_shuffle(spark, sf0001):
    df = archive_jobs.backfill_counts(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_sql_functions_run_in_the_jvm(spark, sf0001):
    df = catalog.run_sql(spark, sf0001, "SELECT day_key(timestamp) AS d, pick_option(user_id, array('a', 'b')) AS p FROM page_views_fs")
    assert not any(op in _plan(df) for op in PYTHON_OPERATORS)


@pytest.mark.parametrize("job", [topic_jobs.event_watermark, topic_jobs.late_messages], ids=["event_watermark", "late_messages"])
def test_watermark_jobs_decode_once(spark, sf0001, job):
    df = job(spark, sf0001)
    df.collect()
    assert "ReusedExchange" in _plan(df)


@pytest.mark.parametrize("job", [metric_jobs.counter_rate, metric_jobs.counter_resets, metric_jobs.scrape_gaps],
                         ids=["counter_rate", "counter_resets", "scrape_gaps"])
def test_monitoring_jobs_shuffle_samples_once(spark, sf0001, job):
    assert _plan(job(spark, sf0001)).count("Exchange hashpartitioning") == 1
