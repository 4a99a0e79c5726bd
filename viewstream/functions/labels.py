"""Label sets of monitoring series.

A label set is an array of ``(name, value)`` structs in any order. Rendering
sorts it by name, so equal sets give equal strings and can be grouped on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def render_labels(labels: Column | str) -> Column:
    """``name=value`` pairs sorted by name and joined by commas."""
    pairs = F.transform(F.array_sort(_col(labels)), lambda x: F.concat(x["name"], F.lit("="), x["value"]))
    return F.array_join(pairs, ",")


def drop_label(labels: Column | str, name: str) -> Column:
    """The label set without label ``name``."""
    return F.filter(_col(labels), lambda x: x["name"] != F.lit(name))


def label_value(labels: Column | str, name: str) -> Column:
    """Value of label ``name``, null when the set lacks it."""
    match = F.filter(_col(labels), lambda x: x["name"] == F.lit(name))
    return F.try_element_at(match, F.lit(1))["value"]
