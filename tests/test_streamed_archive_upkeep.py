"""Compacting, merging and publishing folders that the streaming jobs have written."""

import glob

import pytest

from viewstream.plans import archive_jobs
from viewstream.schemas import COUNT_SCHEMA, RAW_SCHEMA


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_second_backfill_replaces_the_first(spark, scratch, sf0001):
    n = archive_jobs.backfill_minute_counts(spark, sf0001, scratch).count()
    files = glob.glob(f"{scratch.replace('file:', '')}/day=*/hour=*/*.json")
    assert archive_jobs.backfill_minute_counts(spark, sf0001, scratch).count() == n
    assert not set(files) & set(glob.glob(f"{scratch.replace('file:', '')}/day=*/hour=*/*.json"))
