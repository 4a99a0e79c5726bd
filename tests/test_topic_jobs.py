"""Topic jobs against brute-force versions over the decoded messages."""

import datetime as dt
from collections import Counter

import pytest

from tests.brute import decode, watermarks
from tests.helpers import duckdb_rows
from viewstream.plans import topic_jobs

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def valid(sf001):
    rows = duckdb_rows(sf001, "SELECT topic_partition, msg_offset, log_time, value FROM view_messages")
    out = []
    for tp, off, lt, value in rows:
        reason, fields = decode(value)
        if reason == "valid":
            log_time = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=lt)
            out.append((log_time, tp, off, fields))
    return out


def _end(ts, seconds=60):
    epoch = int(ts.timestamp() * 1000)
    return (epoch - epoch % (seconds * 1000)) + seconds * 1000


def test_views_per_minute_and_hour(spark, sf001, valid):
    for job, seconds in ((topic_jobs.views_per_minute, 60), (topic_jobs.views_per_hour, 3600)):
        want = Counter((f["postcode"], _end(f["timestamp"], seconds)) for *_, f in valid)
        got = {(r.postcode, int(r.window.replace(tzinfo=UTC).timestamp() * 1000)): r.views for r in job(spark, sf001).collect()}
        assert got == dict(want)


def test_busiest_postcodes(spark, sf001, valid):
    counts = Counter(f["postcode"] for *_, f in valid)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = topic_jobs.busiest_postcodes(spark, sf001).orderBy("rank").collect()
    assert [(r.rank, r.postcode, r.views) for r in got] == [(i + 1, p, n) for i, (p, n) in enumerate(ranked)]
    assert abs(got[0].share - ranked[0][1] / len(valid)) < 1e-12


def test_watermark_and_late_events(spark, sf001, valid):
    marks, largest = watermarks([(lt, tp, off, f["timestamp"]) for lt, tp, off, f in valid])
    got = {(r.topic_partition, r.msg_offset): r.watermark for r in topic_jobs.event_watermark(spark, sf001).collect()}
    assert {k: (v.replace(tzinfo=UTC) if v else None) for k, v in got.items()} == marks
    final = int((largest - dt.timedelta(seconds=5)).timestamp() * 1000)
    late = set()
    for lt, tp, off, f in valid:
        w = marks[(tp, off)]
        end = _end(f["timestamp"])
        if w is not None and end <= int(w.timestamp() * 1000) and end <= final:
            late.add((tp, off))
    got_late = {(r.topic_partition, r.msg_offset) for r in topic_jobs.late_messages(spark, sf001).collect()}
    assert got_late == late


def test_delay_coverage_is_monotone(spark, sf001, valid):
    rows = sorted(topic_jobs.watermark_delay_coverage(spark, sf001).collect(), key=lambda r: r.delay_seconds)
    assert [r.delay_seconds for r in rows] == [0, 1, 5, 10, 30, 60, 300]
    assert all(a.late_messages >= b.late_messages for a, b in zip(rows, rows[1:]))
    assert all(r.valid_messages == len(valid) for r in rows)


def test_quarantine_and_valid_partition_the_topic(spark, sf001):
    total = topic_jobs.messages(spark, sf001).count()
    assert topic_jobs.json_ingest(spark, sf001).count() + topic_jobs.quarantine_invalid_messages(spark, sf001).count() == total


def test_lateness_percentiles_within_rank_error(spark, sf001, valid):
    by_tp = {}
    for lt, tp, off, f in valid:
        by_tp.setdefault(tp, []).append(int(lt.timestamp() * 1000) - int(f["timestamp"].timestamp() * 1000))
    for r in topic_jobs.lateness_percentiles(spark, sf001).collect():
        delays = sorted(by_tp[r.topic_partition])
        n = len(delays)
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms), (0.999, r.p999_ms)):
            assert v in delays
            ranks = [i + 1 for i, d in enumerate(delays) if d == v]
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.005 * n) + 1


def test_sinks_round_trip(spark, sf001):
    enriched = topic_jobs.enrich_events(spark, sf001)
    back = topic_jobs.raw_sink(spark, sf001)
    assert back.exceptAll(enriched).count() == 0 and enriched.exceptAll(back).count() == 0
    counts = topic_jobs.views_per_minute(spark, sf001)
    stored = topic_jobs.aggregate_sink(spark, sf001)
    assert stored.exceptAll(counts).count() == 0 and counts.exceptAll(stored).count() == 0
