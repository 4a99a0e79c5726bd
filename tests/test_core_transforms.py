"""The golden cases of the page-view transforms, plus window and hour edges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewstream.functions.options import pick_option
from viewstream.functions.timekeys import day_key, hour_key
from viewstream.operators.counts import enrich_events, views_per_window
from viewstream.schemas import PAGE_VIEW_SCHEMA

UTC = dt.timezone.utc
PAGE = "www.website.com/{}.html"
GOLDEN = [
    (1, "SW1A 1AA", "00:00:05", "faq"),
    (2, "SW1A 1AA", "00:00:47", "index"),
    (3, "SW1A 1AA", "00:00:36", "help"),
    (4, "W1J 7NT", "00:00:03", "index"),
    (5, "W1J 7NT", "00:00:08", "index"),
    (1, "SW1A 1AA", "00:01:53", "index"),
    (2, "SW1A 1AA", "00:01:32", "index"),
    (3, "W1J 7NT", "00:01:31", "index"),
    (4, "W1J 7NT", "00:01:19", "index"),
    (5, "W1J 7NT", "00:01:42", "index"),
]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def _views(spark, rows):
    return spark.createDataFrame(rows, PAGE_VIEW_SCHEMA)


def golden(spark, all_index=False):
    rows = [(u, p, _ts(f"2020-01-01 {t}"), PAGE.format("index" if all_index else page)) for u, p, t, page in GOLDEN]
    return _views(spark, rows)


def test_enrich_keeps_rows_and_adds_keys(spark):
    out = enrich_events(golden(spark)).collect()
    assert len(out) == 10
    assert {(r.day, r.hour) for r in out} == {("2020-01-01", "00")}
    assert sorted(r.user_id for r in out) == sorted(u for u, *_ in GOLDEN)


def test_minute_counts_golden(spark):
    out = views_per_window(golden(spark, all_index=True)).collect()
    got = {(r.postcode, r.window.strftime("%H:%M:%S"), r.views, r.day, r.hour) for r in out}
    assert got == {
        ("SW1A 1AA", "00:01:00", 3, "2020-01-01", "00"),
        ("SW1A 1AA", "00:02:00", 2, "2020-01-01", "00"),
        ("W1J 7NT", "00:01:00", 2, "2020-01-01", "00"),
        ("W1J 7NT", "00:02:00", 3, "2020-01-01", "00"),
    }


@pytest.mark.parametrize(
    "event, window, day, hour",
    [
        ("2020-01-01 00:00:59.999", "2020-01-01 00:01:00", "2020-01-01", "00"),
        ("2020-01-01 00:01:00.000", "2020-01-01 00:02:00", "2020-01-01", "00"),
        ("2020-01-01 00:59:30", "2020-01-01 01:00:00", "2020-01-01", "01"),
        ("2020-12-31 23:59:30", "2021-01-01 00:00:00", "2021-01-01", "00"),
    ],
)
def test_window_edges(spark, event, window, day, hour):
    out = views_per_window(_views(spark, [(1, "A", _ts(event), "p")])).collect()
    assert [(r.window, r.day, r.hour) for r in out] == [(dt.datetime.fromisoformat(window), day, hour)]


def test_null_time_gives_no_window(spark):
    assert views_per_window(_views(spark, [(1, "A", None, "p")])).count() == 0


def test_count_is_not_distinct_and_skips_null_pages(spark):
    t = _ts("2020-01-01 00:00:01")
    out = views_per_window(_views(spark, [(1, "A", t, "p"), (1, "A", t, "p"), (2, "A", t, None)])).collect()
    assert [r.views for r in out] == [2]


def test_keys_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(_ts("2024-03-31 01:30:00"),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        row = df.select(day_key("t").alias("d"), hour_key("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.d, row.h) == ("2024-03-31", "01")


def test_pick_option_golden_and_edges(spark):
    opts = F.array(F.lit("ZERO"), F.lit("ONE"), F.lit("TWO"))
    idx = [0, 1, 2, 3, -1, -4, 2147483647, -2147483648]
    df = spark.createDataFrame([(i,) for i in idx], "i int")
    got = [r.o for r in df.select(pick_option("i", opts).alias("o")).collect()]
    assert got == ["ZERO", "ONE", "TWO", "ZERO", "ONE", "ONE", "ONE", "TWO"]


def test_pick_option_empty_and_null_elements(spark):
    df = spark.createDataFrame([(5, [], ["a", None]), (1, ["x"], ["a", None])], "i int, e array<string>, n array<string>")
    rows = df.select(pick_option("i", "e").alias("a"), pick_option("i", "n").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(None, None), ("x", None)]


def test_keys_and_windows_before_1970(spark):
    df = _views(spark, [(1, "A", _ts("1969-12-31 23:30:59.500"), "p")])
    row = views_per_window(df).first()
    assert (row.window, row.day, row.hour) == (dt.datetime(1969, 12, 31, 23, 31), "1969-12-31", "23")
    keys = df.select(day_key("timestamp").alias("d"), hour_key("timestamp").alias("h")).first()
    assert (keys.d, keys.h) == ("1969-12-31", "23")
