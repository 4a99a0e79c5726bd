"""Enrichment and windowed view counts, the core transforms of the pipeline.

Both are ``DataFrame -> DataFrame`` functions that work unchanged on batch and
streaming frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstream.functions.timekeys import day_key, hour_key, window_end
from viewstream.schemas import COUNT_COLUMNS, PAGE_VIEW_COLUMNS

MINUTE = 60
HOUR = 3_600


def enrich_events(views: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Every page view with its four fields, plus ``day`` and ``hour`` of its event time in UTC."""
    return views.select(*PAGE_VIEW_COLUMNS, day_key(time_col).alias("day"), hour_key(time_col).alias("hour"))


def views_per_window(views: DataFrame, seconds: int = MINUTE, time_col: str = "timestamp") -> DataFrame:
    """Views per postcode per epoch-aligned tumbling window, labelled by its end.

    ``views`` counts non-null ``webpage`` values, not distinct ones; rows
    without an event time fall in no window. ``day`` and ``hour`` come from
    the window end, so a view at 23:59:30 counts under the next day's hour 00.
    The count is a partial-then-final hash aggregate: each task pre-counts its
    rows before the shuffle, so a hot postcode sends one row per task and
    window, not one per view.
    """
    end = window_end(time_col, seconds)
    counted = (
        views.where(F.col(time_col).isNotNull())
        .groupBy(F.col("postcode"), end.alias("window"))
        .agg(F.count("webpage").alias("views"))
    )
    return with_window_keys(counted)


def with_window_keys(counts: DataFrame) -> DataFrame:
    """The count columns in order, with ``day`` and ``hour`` from ``window``."""
    return counts.select(
        "postcode", "window", "views", day_key("window").alias("day"), hour_key("window").alias("hour")
    ).select(*COUNT_COLUMNS)


def stream_views_per_window(
    views: DataFrame,
    seconds: int = MINUTE,
    delay: str | None = "5 seconds",
    time_col: str = "timestamp",
) -> DataFrame:
    """The windowed count of a stream, emitted once per window when it closes.

    The watermark trails the largest event time seen by ``delay``. In append
    mode a window is written once the watermark passes its end and its state
    is dropped; rows arriving for a window already closed are left out of the
    counts. Spark's ``window`` keeps the grouping key tied to the watermark,
    which is what lets the state be evicted. Pass ``delay=None`` for a
    stream that already carries its watermark.
    """
    size = f"{seconds} seconds"
    if delay is not None:
        views = views.withWatermark(time_col, delay)
    counted = (
        views
        .groupBy(F.col("postcode"), F.window(time_col, size).alias("w"))
        .agg(F.count("webpage").alias("views"))
    )
    return with_window_keys(counted.select("postcode", F.col("w.end").alias("window"), "views"))
