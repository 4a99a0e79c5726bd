"""Repairing quarantined messages, and publishing labelled traffic as a stream."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewstream.plans import traffic_jobs
from viewstream.schemas import PAGE_VIEW_SCHEMA, QUARANTINE_SCHEMA
from viewstream.streaming.recovery import repaired

UTC = dt.timezone.utc


def _view(time, page="p"):
    return f'{{"user_id":7,"postcode":"x","timestamp":"{time}","webpage":"{page}"}}'


# Made-up messages with the UTC time they are recovered with, or None for those that stay.
CASES = [
    (_view("2026-04-02T10:00:00"), "2026-04-02 10:00:00.000"),
    (_view("2026-04-02T10:00:00.1239Z"), "2026-04-02 10:00:00.123"),
    (_view("2026-04-02 10:00:00+01:30"), "2026-04-02 08:30:00.000"),
    (_view("2026-04-02 23:00:00.5 -18:00"), "2026-04-03 17:00:00.500"),
    (f"[{_view('2026-04-02 10:00:00')}]", "2026-04-02 10:00:00.000"),
    (f" [ {_view('2026-04-02T10:00:00 Z', '[a]')} \n]\n", "2026-04-02 10:00:00.000"),
    (_view("2026-04-02 10:00:00-18:01"), None),
    (_view("2026-04-02 10:00:00+19:00"), None),
    (_view("2026-04-02 10:00:00+01:60"), None),
    (_view("2026-04-02 10:00:00  Z"), None),
    (_view("2026-04-02 10:00:00z"), None),
    (_view("2026-04-02t10:00:00"), None),
    (_view("2026-02-30T10:00:00Z"), None),
    (_view("2026-04-02"), None),
    (f"[[{_view('2026-04-02 10:00:00')}]]", None),
    (f"[{_view('2026-04-02 10:00:00')},{_view('2026-04-02 10:00:00')}]", None),
    (f"[{_view('2026-04-02 10:00:00')},1]", None),
    ("[]", None),
    ("", None),
    (None, None),
]


def test_only_known_faults_are_repaired(spark):
    arrived = dt.datetime(2026, 4, 2, 12, tzinfo=UTC)
    rows = [(0, i, arrived, text if text is None else text.encode(), "why") for i, (text, _) in enumerate(CASES)]
    rows.append((0, len(CASES), arrived, b"[\xff]", "why"))
    got = repaired(spark.createDataFrame(rows, QUARANTINE_SCHEMA)).select("*", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSS").alias("text")).collect()
    assert {r.msg_offset: r.text for r in got} == {i: want for i, (_, want) in enumerate([*CASES, (None, None)])}
    for r in got:
        if r.text:
            assert (r.kind, r.user_id, r.day, r.hour, r.value) == ("raw", 7, r.text[:10], r.text[11:13], None)
        else:
            assert (r.kind, r.reason, r.value and bytes(r.value), r.hour) == ("quarantine", "why", rows[r.msg_offset][3], "12")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_traffic_is_the_labelled_draws(spark, data_root, scratch, scale):
    root = f"{data_root}/{scale}"
    want = traffic_jobs.label_events(spark, root)
    for _ in range(2):  # the second run finds nothing new to publish
        got = traffic_jobs.publish_traffic_stream(spark, root, scratch)
        assert got.schema.names == PAGE_VIEW_SCHEMA.names
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_traffic_needs_labels(spark, scratch, sf0001):
    draws = spark.read.parquet(f"{sf0001}/view_draws.parquet")
    lists = spark.createDataFrame([("postcodes", ["A", None]), ("pages", [])], "list_name string, options array<string>")
    for name, df in (("view_draws", draws), ("option_lists", lists)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(ValueError):
        traffic_jobs.publish_traffic_stream(spark, scratch, f"{scratch}/out")
    full = lists.withColumn("options", F.when(F.col("list_name") == "pages", F.array(F.lit("p"))).otherwise(F.col("options")))
    full.write.parquet(f"{scratch}/b/option_lists.parquet")
    draws.write.parquet(f"{scratch}/b/view_draws.parquet")
    with pytest.raises(Exception, match="required column is null: postcode"):
        traffic_jobs.publish_traffic_stream(spark, f"{scratch}/b", f"{scratch}/out")
