"""Monitoring jobs against plain-Python evaluations of the same rules."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from tests.helpers import duckdb_rows, same_multiset, spark_rows
from viewstream.plans import metric_jobs, metric_sql

STEP = 15_000


@pytest.fixture(scope="module")
def samples(sf001):
    rows = duckdb_rows(sf001, "SELECT metric, labels, epoch_ms(ts), value FROM metric_samples")
    return rows


def _render(labels, drop=None):
    return ",".join(f"{l['name']}={l['value']}" for l in sorted(labels, key=lambda l: l["name"]) if l["name"] != drop)


def _series(samples, keep):
    out = defaultdict(dict)
    labels_of = {}
    for metric, labels, ts, value in samples:
        if not keep(metric, labels) or math.isnan(value):
            continue
        key = (metric, _render(labels))
        out[key].setdefault(ts, value)
        labels_of[key] = labels
    return {k: sorted(v.items()) for k, v in out.items()}, labels_of


def _instants(series):
    ts = [t for s in series.values() for t, _ in s]
    return range(-(-min(ts) // STEP) * STEP, max(ts) + 1, STEP)


def _job(labels, value="broker"):
    return any(l["name"] == "job" and l["value"] == value for l in labels)


def _rates(series, range_ms):
    out = {}
    for key, points in series.items():
        for t in _instants(series):
            inr = [(a, v) for a, v in points if t - range_ms < a <= t]
            if len(inr) < 2:
                continue
            inc = sum(b - a if b >= a else b for (_, a), (_, b) in zip(inr, inr[1:]))
            out[(key, t)] = inc / ((inr[-1][0] - inr[0][0]) / 1000)
    return out


def _ms(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_counter_rate(spark, sf001, samples):
    series, _ = _series(samples, lambda m, l: (m.endswith("_total") or m.endswith("_sum")) and _job(l))
    want = _rates(series, 300_000)
    got = {((r.metric, r.labels), _ms(r.ts)): r.rate for r in metric_jobs.counter_rate(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9) for k in want)


def test_rate_sum_without_instance(spark, sf001, samples):
    series, labels_of = _series(samples, lambda m, l: m == "process_cpu_seconds_total" and _job(l))
    sums = defaultdict(float)
    for (key, t), rate in _rates(series, 300_000).items():
        sums[(_render(labels_of[key], "instance"), t)] += rate
    got = {(r.labels, _ms(r.ts)): r.value for r in metric_jobs.rate_sum_without(spark, sf001).collect()}
    assert set(got) == set(sums)
    assert all(math.isclose(got[k], sums[k], rel_tol=1e-9) for k in sums)


def test_jvm_memory_sum(spark, sf001, samples):
    series, labels_of = _series(samples, lambda m, l: m == "jvm_memory_bytes_used" and _job(l))
    sums = defaultdict(float)
    for key, points in series.items():
        for t in _instants(series):
            inr = [(a, v) for a, v in points if t - 300_000 < a <= t]
            if inr:
                sums[(_render(labels_of[key], "area"), t)] += inr[-1][1]
    got = {(r.labels, _ms(r.ts)): r.value for r in metric_jobs.jvm_memory_used(spark, sf001).collect()}
    assert set(got) == set(sums)
    assert all(math.isclose(got[k], sums[k], rel_tol=1e-9) for k in sums)


@pytest.mark.parametrize("job, sql", [(metric_jobs.counter_resets, metric_sql.COUNTER_RESETS_SQL), (metric_jobs.scrape_gaps, metric_sql.SCRAPE_GAPS_SQL)])
def test_matches_sql(spark, sf001, job, sql):
    assert same_multiset(spark_rows(job(spark, sf001)), duckdb_rows(sf001, sql))
