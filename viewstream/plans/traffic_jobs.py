"""Jobs of the synthetic traffic source: labelling draws and generating messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewstream.operators import counts
from viewstream.operators.checks import enforce_not_null
from viewstream.schemas import DRAW_SCHEMA
from viewstream.session import run_folder
from viewstream.sinks.topic import read_published, start_publish_files, to_messages
from viewstream.sources import synthetic
from viewstream.tables import read_table, table_path

POSTCODES = "postcodes"
PAGES = "pages"


def _lists(spark: SparkSession, root: str, postcodes: str = POSTCODES, pages: str = PAGES):
    option_lists = read_table(spark, root, "option_lists")
    return synthetic.option_list(option_lists, postcodes), synthetic.option_list(option_lists, pages)


def label_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw draws turned into page views with the postcode and page lists."""
    postcodes, pages = _lists(spark, root)
    return synthetic.label_draws(read_table(spark, root, "view_draws"), postcodes, pages)


def label_and_count_draws(spark: SparkSession, root: str) -> DataFrame:
    """Labelled draws counted per postcode per minute."""
    return counts.views_per_window(label_events(spark, root), counts.MINUTE)


def pick_option(spark: SparkSession, root: str) -> DataFrame:
    """Every draw's postcode index picked from every option list."""
    lists = synthetic.all_option_lists(read_table(spark, root, "option_lists"))
    return synthetic.pick_from_lists(read_table(spark, root, "view_draws"), lists)


def generate_page_views(
    spark: SparkSession,
    root: str,
    rows: int | None = None,
    rows_per_second: int = 1000,
    start: dt.datetime = dt.datetime(2026, 4, 5, 12, 0, 0),
    max_late_ms: int = 1000,
    seed: int = 42,
    postcodes: str = POSTCODES,
    pages: str = PAGES,
) -> DataFrame:
    """Synthetic page views encoded as topic messages.

    By default it draws as many rows as the raw draw table holds, so the job
    grows with the data it is run beside.
    """
    postcode_list, page_list = _lists(spark, root, postcodes, pages)
    if rows is None:
        rows = read_table(spark, root, "view_draws").count()
    draws = synthetic.synthetic_draws(spark, rows, start, rows_per_second, max_late_ms, seed)
    return to_messages(synthetic.label_draws(draws, postcode_list, page_list))


def publish_traffic_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labels the raw draws as a stream, publishes each as a message and returns the topic read back.

    An empty label list fails before anything is published, a null user, postcode or
    page when it comes. Another call with the same folder publishes only new draws.
    """
    postcodes, pages = _lists(spark, root)
    out = out or run_folder(spark, "traffic")
    draws = spark.readStream.schema(DRAW_SCHEMA).parquet(table_path(root, "view_draws") + "*")
    views = enforce_not_null(synthetic.label_draws(draws, postcodes, pages), ("user_id", "postcode", "webpage"))
    query = start_publish_files(views, f"{out}/topic", f"{out}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return read_published(spark, f"{out}/topic")
