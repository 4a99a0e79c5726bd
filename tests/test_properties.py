"""Properties of the counts and the label picker over generated rows."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewstream.functions.options import pick_option
from viewstream.operators.counts import views_per_window
from viewstream.schemas import PAGE_VIEW_SCHEMA

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 12, 31, 22, 0, tzinfo=UTC)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

rows = st.lists(
    st.tuples(
        st.integers(0, 5),
        st.sampled_from(["A", "a", "A ", "B C", ""]),
        st.one_of(st.none(), st.integers(0, 4 * 3600 * 1000)),
        st.sampled_from(["/p", "/q", None]),
    ),
    min_size=0,
    max_size=60,
)


@SETTINGS
@given(rows)
def test_counts_sum_to_timed_rows(spark, data):
    table = [(u, p, None if ms is None else BASE + dt.timedelta(milliseconds=ms), w) for u, p, ms, w in data]
    got = {(r.postcode, r.window): r.views for r in views_per_window(spark.createDataFrame(table, PAGE_VIEW_SCHEMA)).collect()}
    want = Counter()
    for _, p, t, w in table:
        if t is not None:
            end = t.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
            want[(p, end.replace(tzinfo=None))] += 0 if w is None else 1
    assert {k: v for k, v in got.items()} == {k: v for k, v in want.items()}
    assert sum(got.values()) == sum(1 for _, _, t, w in table if t is not None and w is not None)


@SETTINGS
@given(st.lists(st.integers(-(2**31), 2**31 - 1), min_size=1, max_size=40), st.lists(st.text(max_size=3), min_size=1, max_size=6))
def test_pick_option_laws(spark, indexes, options):
    opts = F.array(*[F.lit(o) for o in options])
    n = len(options)
    df = spark.createDataFrame([(i,) for i in indexes], "i int")
    picked = df.select(
        "i",
        pick_option("i", opts).alias("a"),
        pick_option(-F.col("i").cast("bigint"), opts).alias("b"),
        pick_option(F.abs(F.col("i").cast("bigint")) + F.lit(n), opts).alias("c"),
    ).collect()
    for r in picked:
        assert r.a == r.b == r.c == options[abs(r.i) % n]
