"""The synthetic traffic source and the labelling of draws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewstream.plans import traffic_jobs
from viewstream.sources import synthetic
from viewstream.sources.topic import split_messages
from viewstream.tables import read_table

START = dt.datetime(2026, 4, 5, 12, 0, 0)


def _as_messages(values):
    return values.select(F.lit(0).alias("topic_partition"), F.lit(0).cast("bigint").alias("msg_offset"),
                         F.current_timestamp().alias("log_time"), F.col("value").cast("binary").alias("value"))


def test_generated_rows_are_valid_and_repeatable(spark, sf0001):
    a = traffic_jobs.generate_page_views(spark, sf0001, rows=500, seed=7)
    b = traffic_jobs.generate_page_views(spark, sf0001, rows=500, seed=7)
    c = traffic_jobs.generate_page_views(spark, sf0001, rows=500, seed=8)
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() > 0
    decoded = split_messages(_as_messages(a))
    assert decoded.where("reason != 'valid'").count() == 0
    lists = read_table(spark, sf0001, "option_lists")
    postcodes = set(synthetic.option_list(lists, "postcodes"))
    rows = decoded.collect()
    assert {r.postcode for r in rows} <= postcodes
    assert all(0 <= r.user_id <= 1000 for r in rows)


def test_times_trail_emission(spark):
    draws = synthetic.synthetic_draws(spark, 2000, START, rows_per_second=100, max_late_ms=1000, seed=3)
    lag = draws.select((F.unix_millis("emitted") - F.unix_millis("timestamp")).alias("lag")).agg(F.min("lag"), F.max("lag")).first()
    assert lag[0] >= 0 and lag[1] <= 1000


def test_empty_list_rejected(spark, sf0001):
    lists = read_table(spark, sf0001, "option_lists")
    with pytest.raises(ValueError):
        synthetic.option_list(lists, "empty")
    with pytest.raises(ValueError):
        synthetic.label_draws(read_table(spark, sf0001, "view_draws"), [], ["a"])


def test_label_events_brute_force(spark, sf0001):
    lists = read_table(spark, sf0001, "option_lists")
    postcodes = synthetic.option_list(lists, "postcodes")
    pages = synthetic.option_list(lists, "pages")
    draws = read_table(spark, sf0001, "view_draws").collect()
    got = traffic_jobs.label_events(spark, sf0001).collect()
    want = sorted((d.user_id, postcodes[abs(d.postcode_index) % len(postcodes)], d.timestamp, pages[abs(d.webpage_index) % len(pages)]) for d in draws)
    assert sorted(tuple(r) for r in got) == want


def test_pick_option_every_list(spark, sf0001):
    lists = synthetic.all_option_lists(read_table(spark, sf0001, "option_lists"))
    draws = read_table(spark, sf0001, "view_draws").collect()
    got = sorted(tuple(r) for r in traffic_jobs.pick_option(spark, sf0001).collect())
    want = []
    for name, opts in lists:
        for d in draws:
            want.append((name, d.postcode_index, opts[abs(d.postcode_index) % len(opts)] if opts else None))
    assert got == sorted(want, key=lambda r: (r[0], r[1], r[2] is None, r[2] or ""))  or sorted(got, key=str) == sorted(want, key=str)


def test_long_label_lists(spark):
    # Made-up labels, more than would fit a plan one by one.
    labels = [f"x{j}" for j in range(100_001)]
    lists = spark.createDataFrame([("long", labels)], "list_name string, options array<string>")
    draws = spark.createDataFrame([(1, 100_000, None, 7), (2, -100_002, None, 8)], "user_id int, postcode_index int, timestamp timestamp, webpage_index int")
    got = synthetic.label_draws(draws, synthetic.option_list(lists, "long"), ["a"]).collect()
    assert [r.postcode for r in got] == ["x100000", "x1"]
