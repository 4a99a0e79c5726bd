"""Jobs over the main job's outputs, run batch by batch and compared with DuckDB statements."""

import pytest
from pyspark.sql import functions as F
from viewstream.operators.counts import views_per_window
from viewstream.plans import catalog, topic_jobs
from viewstream.schemas import COUNT_SCHEMA, RAW_SCHEMA
from viewstream.streaming import spans


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_a_large_span_is_landed_in_many_files(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(spans, "MESSAGES_PER_FILE", 100)
    spans.land_spans(topic_jobs.messages(spark, odd), scratch)
    landed = spark.read.parquet(scratch).groupBy("span", "_metadata.file_path").count()
    assert landed.agg(F.max("count")).first()[0] == 100
    assert landed.agg(F.sum("count")).first()[0] == topic_jobs.messages(spark, odd).count()


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
