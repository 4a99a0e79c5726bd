"""Day and hour keys and epoch-aligned windows, computed in UTC.

The keys are integer arithmetic on epoch microseconds rather than
``date_format``, which formats in the session time zone: 01:30 on a
daylight-saving day would otherwise land in hour 02. The results are the same
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_micros(ts: Column, size: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(size))


def day_key(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of the UTC date of ``ts``; null for a null time."""
    days = F.floor(_floor_micros(_col(ts), MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def hour_key(ts: Column | str) -> Column:
    """Zero-padded ``HH`` (00 to 23) of ``ts`` in UTC; null for a null time."""
    hours = F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR))
    return F.lpad(hours.cast("int").cast("string"), 2, "0")


def partition_keys(ts: Column | str) -> list[Column]:
    """The ``day`` and ``hour`` partition keys of ``ts``."""
    return [day_key(ts).alias("day"), hour_key(ts).alias("hour")]


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    return F.timestamp_micros(_floor_micros(_col(ts), seconds * MICROS_PER_SECOND))


def window_end(ts: Column | str, seconds: int) -> Column:
    """End of the half-open window ``[start, start + seconds)`` holding ``ts``.

    The count tables label each window by its end, so a view at 00:00:59.999
    belongs to the window 00:01:00 and one at 00:01:00.000 to 00:02:00.
    """
    size = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(_floor_micros(_col(ts), size) + F.lit(size))


def minute_start(ts: Column | str) -> Column:
    return window_start(ts, 60)


def hour_start(ts: Column | str) -> Column:
    return window_start(ts, 3_600)
