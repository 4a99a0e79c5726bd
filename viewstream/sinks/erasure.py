"""Removing visitors from a stored archive on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewstream.schemas import PARTITION_KEYS, RAW_SCHEMA
from viewstream.session import run_folder
from viewstream.sinks.files import clear_partitions, delete_own_folder, overwrite_partitions, written_by_stream
from viewstream.sources.archive import read_archive


def erase_visitors(spark: SparkSession, path: str, requests: DataFrame, fmt: str = "json") -> list[tuple[str, str]]:
    """Removes every view of the visitors in ``requests`` (user_id) from the archive at ``path``.

    Only partitions that hold such a view are rewritten, with all other rows as
    stored. Those rows are written to a scratch folder first. It is kept, and
    named in the error, if replacing the partitions fails. A folder that a stream
    has written is refused: compact it into a second folder and erase there.
    Returns the ``(day, hour)`` partitions rewritten.
    """
    if written_by_stream(spark, path):
        raise ValueError(f"{path} is written by a stream; compact it into a second folder instead")
    keys = list(PARTITION_KEYS)
    asked = requests.select("user_id").distinct()
    stored = read_archive(spark, path, RAW_SCHEMA, fmt)
    staging = run_folder(spark, "erasure")
    stored.join(asked, "user_id", "left_semi").select(*keys).distinct().write.parquet(f"{staging}-partitions")
    touched = spark.read.parquet(f"{staging}-partitions")
    stored.join(touched, keys, "left_semi").join(asked, "user_id", "left_anti").select(*RAW_SCHEMA.names).write.parquet(staging)
    remaining = spark.read.schema(RAW_SCHEMA).parquet(staging)
    try:
        overwrite_partitions(remaining, path, fmt)
        # The lists of partitions are bounded by the hours that the archive spans.
        emptied = touched.join(remaining, keys, "left_anti").collect()
        clear_partitions(spark, path, [(r["day"], r["hour"]) for r in emptied], fmt, RAW_SCHEMA)
    except Exception as error:
        raise RuntimeError(f"could not replace all partitions of {path}; their remaining rows are in {staging}") from error
    rewritten = [(r["day"], r["hour"]) for r in touched.collect()]
    delete_own_folder(spark, staging)
    delete_own_folder(spark, f"{staging}-partitions")
    return rewritten
