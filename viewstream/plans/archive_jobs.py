"""Jobs over the raw archive (``view_archive``) and stored counts (``view_counts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.timekeys import day_key, hour_key
from viewstream.operators import anomaly, checks, reconcile, reports, visits
from viewstream.schemas import COUNT_SCHEMA, RAW_REQUIRED, RAW_SCHEMA
from viewstream.session import run_folder
from viewstream.sinks.files import file_report, overwrite_partitions, write_bounded
from viewstream.sources.archive import aggregate_scan as _aggregate_scan
from viewstream.sources.archive import raw_scan as _raw_scan
from viewstream.sources.archive import read_archive
from viewstream.tables import read_table, table_path

# Default partition for the scan jobs: the day the clocks change in the UK,
# whose early hours hold rows filed under shifted keys.
DEFAULT_DAY = "2026-03-29"
DEFAULT_HOUR = "02"


def archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "view_archive")


def stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "view_counts")


def daily_views_per_postcode(spark: SparkSession, root: str) -> DataFrame:
    """Daily views and windows per postcode from the stored minute counts."""
    return reconcile.daily_views(stored(spark, root))


def duplicate_count_windows(spark: SparkSession, root: str) -> DataFrame:
    """Postcode windows stored more than once."""
    return reconcile.duplicate_windows(stored(spark, root))


def backfill_counts(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.recount_archive(archive(spark, root))


def reconcile_counts_with_archive(spark: SparkSession, root: str) -> DataFrame:
    """Keys where the stored minute counts and an archive recount disagree."""
    return reconcile.compare_counts(stored(spark, root), backfill_counts(spark, root))


def reconcile_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals of stored counts against archive rows."""
    return reconcile.compare_hourly_totals(stored(spark, root), archive(spark, root))


def approx_visitors_per_postcode_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per postcode and event hour."""
    return reports.distinct_visitors(archive(spark, root))


def top_pages_per_postcode(spark: SparkSession, root: str) -> DataFrame:
    """The three most viewed pages per postcode and day."""
    return reports.top_pages(archive(spark, root), 3)


def postcode_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Postcodes archived under several spellings."""
    return reports.spelling_variants(archive(spark, root))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's archived views grouped into visits, split by pauses of over 30 minutes."""
    return visits.visitor_sessions(archive(spark, root))


def page_flow(spark: SparkSession, root: str) -> DataFrame:
    """How often each page is followed by each other page within a visit."""
    return visits.page_flow(archive(spark, root))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many visitors first seen on one day come back on later days."""
    return visits.visitor_retention(archive(spark, root))


def traffic_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Archive minute counts scored against each postcode's stored counts of earlier days."""
    return anomaly.score_minutes(backfill_counts(spark, root), stored(spark, root))


def raw_scan(spark: SparkSession, root: str, day: str = DEFAULT_DAY, hour: str | None = DEFAULT_HOUR) -> DataFrame:
    """Raw-archive rows stored under one day and hour."""
    return _raw_scan(spark, table_path(root, "view_archive"), day, hour, fmt="parquet")


def raw_scan_day(spark: SparkSession, root: str) -> DataFrame:
    """Raw-archive rows stored under one day."""
    return raw_scan(spark, root, DEFAULT_DAY, None)


def aggregate_scan(spark: SparkSession, root: str, day: str = DEFAULT_DAY, hour: str | None = DEFAULT_HOUR) -> DataFrame:
    """Stored counts filed under one day and hour."""
    return _aggregate_scan(spark, table_path(root, "view_counts"), day, hour, fmt="parquet")


def aggregate_scan_day(spark: SparkSession, root: str) -> DataFrame:
    """Stored counts filed under one day."""
    return aggregate_scan(spark, root, DEFAULT_DAY, None)


def misfiled_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows whose stored day or hour disagrees with their event time."""
    return checks.misfiled_rows(archive(spark, root), "timestamp")


def misfiled_count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored counts whose day or hour disagrees with their window end."""
    return checks.misfiled_rows(stored(spark, root), "window")


def enforce_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows breaking a required column, with the null columns named."""
    return checks.not_null_violations(archive(spark, root), RAW_REQUIRED)


def time_partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Day and hour keys of every archive row's event time, in UTC."""
    return archive(spark, root).select(
        "timestamp", day_key("timestamp").alias("day_key"), hour_key("timestamp").alias("hour_key")
    )


def rekey_archive_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The archive rewritten under keys recomputed from event time, read back.

    Rows without an event time go to a quarantine folder beside it.
    """
    out = run_folder(spark, "rekeyed")
    src = archive(spark, root)
    overwrite_partitions(checks.rekeyed_rows(src), f"{out}/archive")
    src.where(F.col("timestamp").isNull()).write.mode("append").json(f"{out}/quarantine")
    return read_archive(spark, f"{out}/archive", RAW_SCHEMA)


def backfill_minute_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Minute counts recounted from the archive, written by day and hour, read back.

    A rerun into the same ``out`` folder replaces only the partitions it writes.
    """
    out = out or run_folder(spark, "backfill")
    overwrite_partitions(backfill_counts(spark, root), out)
    return read_archive(spark, out, COUNT_SCHEMA)


def upsert_recounted_windows(spark: SparkSession, root: str) -> DataFrame:
    """Stored counts merged with archive recounts, written by day and hour, read back."""
    out = run_folder(spark, "merged-counts")
    merged = reconcile.merge_recounts(stored(spark, root), backfill_counts(spark, root))
    overwrite_partitions(merged, out)
    return read_archive(spark, out, COUNT_SCHEMA)


def merge_postcode_spellings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored counts with all spellings of a postcode added up, written by day and hour, read back."""
    out = out or run_folder(spark, "merged-spellings")
    overwrite_partitions(reconcile.merge_spellings(stored(spark, root)), out)
    return read_archive(spark, out, COUNT_SCHEMA)


def bounded_files(spark: SparkSession, root: str) -> DataFrame:
    """The archive written with files near 1 MB, reported per partition."""
    out = run_folder(spark, "bounded")
    write_bounded(archive(spark, root), out)
    return file_report(spark, out, RAW_SCHEMA).select(
        "day", "hour", "rows", F.col("files").cast("bigint"), F.col("max_file_bytes").cast("bigint")
    )

