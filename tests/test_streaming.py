"""Streaming jobs run for real from files landed batch by batch."""

import datetime as dt

from pyspark.sql import functions as F
from viewstream.plans import topic_jobs
from viewstream.schemas import MESSAGE_SCHEMA
from viewstream.sources.topic import read_export_stream
from viewstream.tables import read_table

UTC = dt.timezone.utc


def _message(tp, off, postcode, event):
    # A made-up page-view message for the test.
    payload = f'{{"user_id":1,"postcode":"{postcode}","timestamp":"2024-01-01 {event}","webpage":"/p"}}'
    return (tp, off, dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=off), payload.encode())


def _land(spark, landing, rows, name):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def _chunks(spark, root, n):
    """The topic split into ``n`` arrival-ordered chunks."""
    msgs = read_table(spark, root, "view_messages")
    bounds = msgs.select(F.percentile_approx(F.unix_micros("log_time"), [i / n for i in range(1, n)], 10000)).first()[0]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("log_time") > lo)
        if hi is not None:
            cond = cond & (F.unix_micros("log_time") <= hi)
        yield msgs.where(cond)


def test_stream_partitions_are_published_after_commit(spark, scratch, sf0001):
    import time

    from viewstream.operators.counts import enrich_events
    from viewstream.schemas import RAW_SCHEMA
    from viewstream.sinks.files import register_partitioned_table, start_bounded_stream
    from viewstream.sources.topic import valid_page_views
    from viewstream.streaming.publishing import PartitionPublisher

    landing, out = f"{scratch}/landing", f"{scratch}/archive"
    read_table(spark, sf0001, "view_messages").write.parquet(landing)
    name = "published_stream_table"
    register_partitioned_table(spark, name, out, RAW_SCHEMA)
    rows = enrich_events(valid_page_views(read_export_stream(spark, landing), keep=()))
    query = start_bounded_stream(rows, out, f"{scratch}/ck", max_records_per_file=100, interval="1 second")
    listener = PartitionPublisher(spark, name, str(query.id))
    spark.streams.addListener(listener)
    try:
        query.processAllAvailable()
        expected = topic_jobs.enrich_events(spark, sf0001).count()
        deadline = time.time() + 60
        while spark.table(name).count() < expected and time.time() < deadline:
            time.sleep(0.5)
        assert spark.table(name).count() == expected
    finally:
        query.stop()
        spark.streams.removeListener(listener)
        spark.sql(f"DROP TABLE {name}")
    report = spark.read.schema(RAW_SCHEMA).json(out).groupBy("day", "hour", "_metadata.file_path").count()
    assert report.agg({"count": "max"}).first()[0] <= 100
