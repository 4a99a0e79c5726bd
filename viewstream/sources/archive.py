"""Batch and streaming reads of the file archives.

The archives are folders of JSON lines partitioned by ``day`` and ``hour``.
They are always read through the fixed schema: without it Spark would infer
``day`` as a date and hour ``00`` as the integer 0. A folder written by a
streaming file sink is read from its root, so the sink's commit log hides
files of unfinished batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.payload import JSON_OPTIONS
from viewstream.schemas import COUNT_SCHEMA, RAW_SCHEMA

READ_OPTIONS = {k: v for k, v in JSON_OPTIONS.items() if k != "ignoreNullFields"}


def read_archive(spark: SparkSession, path: str, schema=RAW_SCHEMA, fmt: str = "json") -> DataFrame:
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.options(**READ_OPTIONS)
    return reader.load(path)


def select_partitions(df: DataFrame, day: str | None = None, hour: str | None = None) -> DataFrame:
    """Rows of one day, or one day and hour, by the stored partition keys.

    On a partitioned folder the predicates become partition filters and only
    the matching folders are listed and read; on a flat Parquet table they are
    pushed into the scan and skip row groups by their statistics.
    """
    if day is not None:
        df = df.where(F.col("day") == F.lit(day))
    if hour is not None:
        df = df.where(F.col("hour") == F.lit(hour))
    return df


def raw_scan(spark: SparkSession, path: str, day: str | None = None, hour: str | None = None, fmt: str = "json") -> DataFrame:
    """Raw-archive rows stored under ``day`` (and ``hour``), all six columns as stored."""
    return select_partitions(read_archive(spark, path, RAW_SCHEMA, fmt), day, hour)


def aggregate_scan(spark: SparkSession, path: str, day: str | None = None, hour: str | None = None, fmt: str = "json") -> DataFrame:
    """Count-archive rows stored under ``day`` (and ``hour``), duplicates included."""
    return select_partitions(read_archive(spark, path, COUNT_SCHEMA, fmt), day, hour)


def replay_stream(
    spark: SparkSession,
    path: str,
    schema=RAW_SCHEMA,
    time_col: str = "timestamp",
    delay: str = "5 seconds",
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reads an archive folder back as a watermarked stream.

    The file source orders files by modification time, not event time, so a
    replay split into many batches would drop rows as late. By default all
    files form one batch.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.options(**READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).withWatermark(time_col, delay)
