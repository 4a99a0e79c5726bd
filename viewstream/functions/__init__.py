"""Column functions shared by the jobs. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from viewstream.functions.timekeys import (
    day_key,
    hour_key,
    hour_start,
    minute_start,
    partition_keys,
    window_end,
)
from viewstream.functions.options import pick_option
from viewstream.functions.labels import drop_label, label_value, render_labels
from viewstream.functions.payload import decode_page_views, encode_page_view

__all__ = [
    "day_key",
    "hour_key",
    "hour_start",
    "minute_start",
    "partition_keys",
    "window_end",
    "pick_option",
    "drop_label",
    "label_value",
    "render_labels",
    "decode_page_views",
    "encode_page_view",
]
