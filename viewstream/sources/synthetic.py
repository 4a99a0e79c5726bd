"""Synthetic page-view traffic and labelling of random draws.

Every random column is a hash of the seed, a field tag and the row id, so a
retried task regenerates the same rows and the same parameters always give
the same table. Rows are spread over tasks by ``spark.range``; nothing is
generated on the driver.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.options import pick_option

MAX_USER_ID = 1000


def _draw(seed: int, tag: str, row_id: Column) -> Column:
    """A 64-bit hash of seed, tag and row id."""
    return F.xxhash64(F.lit(seed), F.lit(tag), row_id)


def _int_range(h: Column) -> Column:
    """A value spread over the whole INT range, -2147483648 to 2147483647."""
    return (F.pmod(h, F.lit(2**32)) - F.lit(2**31)).cast("int")


def draw_columns(row_id: Column, emitted: Column, seed: int, max_late_ms: int) -> list[Column]:
    """The generator's raw columns for row ``row_id`` emitted at ``emitted``."""
    lag_ms = F.pmod(_draw(seed, "late", row_id), F.lit(max_late_ms + 1))
    return [
        F.pmod(_draw(seed, "user", row_id), F.lit(MAX_USER_ID + 1)).cast("int").alias("user_id"),
        _int_range(_draw(seed, "postcode", row_id)).alias("postcode_index"),
        F.timestamp_millis(F.unix_millis(emitted) - lag_ms).alias("timestamp"),
        _int_range(_draw(seed, "webpage", row_id)).alias("webpage_index"),
    ]


def synthetic_draws(
    spark: SparkSession,
    rows: int,
    start: dt.datetime,
    rows_per_second: int = 1000,
    max_late_ms: int = 1000,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """A table of ``rows`` raw draws; row ``i`` is emitted at ``start + i / rows_per_second``.

    Each row's time trails its emission by up to ``max_late_ms``.
    """
    ids = spark.range(0, rows, 1, partitions)
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    start_micros = int(start.timestamp()) * 1_000_000 + start.microsecond
    offset = F.floor(F.col("id") * F.lit(1_000_000) / F.lit(rows_per_second)).cast("bigint")
    emitted = F.timestamp_micros(F.lit(start_micros) + offset)
    return ids.select(F.col("id").alias("row_id"), emitted.alias("emitted"), *draw_columns(F.col("id"), emitted, seed, max_late_ms))


def option_list(option_lists: DataFrame, name: str) -> list[str | None]:
    """The labels of list ``name``; raises ``ValueError`` for a missing, repeated or empty list."""
    rows = option_lists.where(F.col("list_name") == F.lit(name)).select("options").limit(2).collect()
    if not rows:
        raise ValueError(f"no label list named {name!r}")
    if len(rows) > 1:
        raise ValueError(f"label list {name!r} is defined twice")
    if not rows[0]["options"]:
        raise ValueError(f"label list {name!r} is empty")
    return list(rows[0]["options"])


def all_option_lists(option_lists: DataFrame) -> list[tuple[str, list[str | None]]]:
    """Every named list with its labels."""
    return [(r["list_name"], list(r["options"] or [])) for r in option_lists.select("list_name", "options").collect()]


def _literal_list(options: list[str | None]) -> Column:
    """The labels as one constant, which stays small in a plan however many there are."""
    return F.from_json(F.lit(json.dumps(options)), "array<string>")


def label_draws(draws: DataFrame, postcodes: list[str | None], pages: list[str | None]) -> DataFrame:
    """Page views from raw draws: the two indexes become a postcode and a page."""
    if not postcodes or not pages:
        raise ValueError("label lists must not be empty")
    return draws.select(
        "user_id",
        pick_option("postcode_index", _literal_list(postcodes)).alias("postcode"),
        "timestamp",
        pick_option("webpage_index", _literal_list(pages)).alias("webpage"),
    )


def pick_from_lists(draws: DataFrame, lists: list[tuple[str, list[str | None]]]) -> DataFrame:
    """Each draw's ``postcode_index`` picked from every list, one row per draw and list."""
    table = F.array(
        *[F.struct(F.lit(name).alias("list_name"), _literal_list(opts).alias("options")) for name, opts in lists]
    )
    return draws.select(F.col("postcode_index").alias("index"), F.explode(table).alias("l")).select(
        F.col("l.list_name").alias("list_name"),
        "index",
        pick_option("index", F.col("l.options")).alias("option"),
    )
