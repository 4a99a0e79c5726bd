"""Writing, checking, compacting and publishing archive folders."""

import datetime as dt
import glob

import pytest
from viewstream.schemas import RAW_REQUIRED, RAW_SCHEMA
from viewstream.sinks import files as files_module
from viewstream.sinks.files import (
    append_partitioned,
    compact,
    file_report,
    publish_partitions,
    register_partitioned_table,
    write_bounded,
)
from viewstream.sources.archive import read_archive
from viewstream.tables import read_table

UTC = dt.timezone.utc


def _local(path):
    return path.replace("file:", "")


def test_append_never_replaces(spark, scratch, sf0001):
    df = read_table(spark, sf0001, "view_archive")
    append_partitioned(df, scratch)
    append_partitioned(df, scratch)
    back = read_archive(spark, scratch, RAW_SCHEMA)
    assert back.count() == 2 * df.count()
    assert back.where("hour = '00'").count() > 0
    assert glob.glob(f"{_local(scratch)}/day=*/hour=*/*.json")


def test_null_required_column_fails_the_write(spark, scratch):
    rows = [(1, "A", dt.datetime(2024, 1, 1, tzinfo=UTC), "p", "2024-01-01", "00"), (2, "B", None, "p", "2024-01-01", "00")]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    with pytest.raises(Exception):
        append_partitioned(df, scratch, required=RAW_REQUIRED)
    assert not glob.glob(f"{_local(scratch)}/**/*.json", recursive=True)


def test_compaction_keeps_rows_and_merges_files(spark, scratch, sf0001):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    df = read_table(spark, sf0001, "view_archive")
    append_partitioned(df.repartition(4), src, max_records_per_file=5, cluster=False)
    compact(spark, src, dst, RAW_SCHEMA)
    back = read_archive(spark, dst, RAW_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    report = file_report(spark, dst, RAW_SCHEMA).collect()
    assert all(r.files == 1 for r in report)
    # Rerunning one partition replaces it and leaves the others alone.
    one = (report[0].day, report[0].hour)
    compact(spark, src, dst, RAW_SCHEMA, partitions=[one])
    again = read_archive(spark, dst, RAW_SCHEMA)
    assert again.count() == df.count()


def test_bounded_files_respect_the_target(spark, scratch, sf001):
    df = read_table(spark, sf001, "view_archive")
    target = 16_384
    write_bounded(df, scratch, target_bytes=target)
    for r in file_report(spark, scratch, RAW_SCHEMA).collect():
        assert r.max_file_bytes <= target * 1.25 or r.files == r.rows
    assert read_archive(spark, scratch, RAW_SCHEMA).count() == df.count()


def test_published_partitions_become_visible(spark, scratch, sf0001):
    name = "published_test_table"
    register_partitioned_table(spark, name, scratch, RAW_SCHEMA)
    df = read_table(spark, sf0001, "view_archive")
    append_partitioned(df, scratch)
    assert spark.table(name).count() == 0
    publish_partitions(spark, name)
    assert spark.table(name).count() == df.count()
    spark.sql(f"DROP TABLE {name}")


def test_upsert_rewrites_only_changed_partitions(spark, scratch):
    from viewstream.schemas import COUNT_SCHEMA
    from viewstream.sinks.files import upsert_count_archive

    def t(h, m):
        return dt.datetime(2024, 1, 1, h, m, tzinfo=UTC)

    stored = [
        ("A", t(0, 5), 3, "2024-01-01", "00"),
        ("A", t(0, 5), 4, "2024-01-01", "00"),  # written twice after a restart
        ("B", t(1, 0), 2, "2024-01-01", "00"),  # keyed by the window start: belongs in hour 01
        ("C", t(2, 7), 5, "2024-01-01", "02"),  # untouched
        ("E", t(6, 0), 7, "2024-01-01", "05"),  # the only row of its partition, keyed by the window start
    ]
    append_partitioned(spark.createDataFrame(stored, COUNT_SCHEMA), scratch)
    untouched_before = sorted(glob.glob(f"{_local(scratch)}/day=2024-01-01/hour=02/*"))
    recounts = spark.createDataFrame([("A", t(0, 5), 4), ("D", t(1, 30), 1)], "postcode string, window timestamp, views bigint")
    upsert_count_archive(spark, scratch, recounts)
    back = {(r.postcode, r.window.strftime("%H:%M"), r.views, r.hour) for r in read_archive(spark, scratch, COUNT_SCHEMA).collect()}
    assert back == {
        ("A", "00:05", 4, "00"), ("B", "01:00", 2, "01"), ("C", "02:07", 5, "02"), ("D", "01:30", 1, "01"), ("E", "06:00", 7, "06"),
    }
    assert sorted(glob.glob(f"{_local(scratch)}/day=2024-01-01/hour=02/*")) == untouched_before


@pytest.mark.parametrize("long, seconds", [(600, 1), (6_000, 1), (6_000, 10), (400_000, 200), (1_500_000, 4_000)])
def test_long_rows_after_many_short_ones_stay_within_the_file_limit(spark, scratch, long, seconds):
    # Made-up views whose pages turn long towards the end; with few of them, most of an hour is short.
    rows = spark.range(0, 20_000, 1, 1).selectExpr(
        "cast(id as int) user_id", "'A' postcode", "timestamp_seconds(id) timestamp",
        f"if(id < 19000 or id % {seconds} > 0, 'p', repeat('p', {long})) webpage", "'2026-04-01' day", "if(id < 19000, '00', '01') hour",
    )
    write_bounded(rows, scratch)
    report = file_report(spark, scratch, RAW_SCHEMA)
    assert report.agg({"rows": "sum"}).first()[0] == 20_000
    files = read_archive(spark, scratch, RAW_SCHEMA).groupBy("_metadata.file_path", "_metadata.file_size").count()
    assert files.where("file_size > 1310720 and count > 1").count() == 0
    # Files are filled, but for one of each hour and those beside a long row.
    assert files.count() <= files.agg({"file_size": "sum"}).first()[0] / 1_048_576 * 1.5 + 3


def test_huge_hours_are_numbered_in_parts(spark, scratch, sf001, monkeypatch):
    monkeypatch.setattr(files_module, "NUMBERED_BYTES", 20_000)
    df = read_table(spark, sf001, "view_archive")
    write_bounded(df, scratch, target_bytes=8_192)
    back = read_archive(spark, scratch, RAW_SCHEMA)
    assert back.groupBy("_metadata.file_path", "_metadata.file_size").count().where("file_size > 10240 and count > 1").count() == 0
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
