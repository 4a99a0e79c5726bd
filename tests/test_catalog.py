"""Ad-hoc SQL over the registered tables and functions."""

import datetime as dt

from viewstream.plans import catalog


def test_sql_functions_follow_the_job_rules(spark):
    catalog.register_functions(spark)
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        row = spark.sql(
            "SELECT day_key(TIMESTAMP'2024-03-31 01:30:00 UTC') AS d, hour_key(TIMESTAMP'2024-03-31 01:30:00 UTC') AS h, "
            "pick_option(-1, array('ZERO', 'ONE', 'TWO')) AS p, pick_option(-2147483648, array('ZERO', 'ONE', 'TWO')) AS q, "
            "pick_option(3, array()) AS e, unix_micros(window_end(TIMESTAMP'2020-01-01 00:00:59.999 UTC', 60)) AS w"
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.d, row.h, row.p, row.q, row.e) == ("2024-03-31", "01", "ONE", "TWO", None)
    assert row.w == int(dt.datetime(2020, 1, 1, 0, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_daily_totals_cover_all_tables(spark, sf001):
    rows = catalog.sql_batch(spark, sf001).collect()
    assert sum(r.topic_views for r in rows) == catalog.run_sql(spark, sf001, "SELECT count(*) AS n FROM page_views").first().n
    assert sum(r.archive_rows for r in rows) == catalog.run_sql(
        spark, sf001, "SELECT count(*) AS n FROM page_views_fs WHERE timestamp IS NOT NULL").first().n
