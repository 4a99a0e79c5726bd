"""Mapping integer draws onto label lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pick_option(index: Column | str, options: Column | str) -> Column:
    """The element of ``options`` at position ``|index| mod len(options)``, from 0.

    The absolute value is taken as BIGINT, so -2147483648 maps like
    2147483648 instead of overflowing. An empty or null list gives null, as
    does picking a null element. Because the rule uses the absolute value,
    ``index`` and ``-index`` pick the same label.
    """
    idx = F.col(index) if isinstance(index, str) else index
    opts = F.col(options) if isinstance(options, str) else options
    n = F.size(opts)
    position = F.pmod(F.abs(idx.cast("bigint")), n.cast("bigint")) + F.lit(1)
    return F.when(n > 0, F.try_element_at(opts, position.cast("int")))
