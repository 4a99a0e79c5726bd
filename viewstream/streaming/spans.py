"""The main job run over one span of arrival time after another.

An exported topic is laid out by the span in which its messages arrived. Each run of
the job takes the next span as one batch from the checkpoint of the run before, and
closes the windows that the batch completes. So the watermark that decides which
messages are too late to be counted is known for every batch: the largest event time
of all earlier batches, less the delay. A table of batches keeps it, with figures
observed while the batch ran.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.functions.timekeys import window_end, window_start
from viewstream.operators.counts import MINUTE
from viewstream.sinks.files import folder_exists
from viewstream.sources.topic import read_export_stream
from viewstream.streaming import pipeline

SIX_HOURS = 21_600
DELAY_SECONDS = 5
# A landed file is read by one task, so a span of many messages needs many files.
MESSAGES_PER_FILE = 50_000
# One row per batch: start of its span and largest event time so far, both in epoch
# microseconds, and its messages, invalid messages and valid messages left uncounted.
BATCH_SCHEMA = "batch_start bigint, lag bigint, invalid bigint, dropped bigint, latest bigint"


def land_spans(messages: DataFrame, landing: str, span_seconds: int = SIX_HOURS) -> None:
    """Writes ``messages`` under ``landing``, one folder per span; a finished landing stays as it is.

    Each folder holds files of at most ``MESSAGES_PER_FILE`` messages, which a batch decodes side by side.
    """
    if folder_exists(messages.sparkSession, f"{landing}/_SUCCESS"):
        return
    spanned = messages.withColumn("span", F.unix_micros(window_start("log_time", span_seconds)))
    writer = spanned.hint("rebalance", "span").write.mode("overwrite").option("maxRecordsPerFile", str(MESSAGES_PER_FILE))
    writer.partitionBy("span").parquet(landing)


def batch_figures(closed: int | None, window_seconds: int = MINUTE) -> list[Column]:
    """Aggregates over a batch's archived and quarantined rows; ``closed`` is its watermark in microseconds."""
    late = F.unix_micros(window_end("timestamp", window_seconds)) <= F.lit(closed).cast("bigint")
    return [
        F.count(F.lit(1)).alias("lag"),
        F.count_if(F.col("kind") == pipeline.QUARANTINE).alias("invalid"),
        F.count_if(late).alias("dropped"),
        F.unix_micros(F.max("timestamp")).alias("latest"),
    ]


def _watermark(latest: int | None, delay_seconds: int) -> int | None:
    return None if latest is None else latest - delay_seconds * 1_000_000


def ingest_by_span(
    spark: SparkSession, landing: str, out: str, delay_seconds: int = DELAY_SECONDS, fmt: str = "json", after_batch=None
) -> None:
    """Runs the main job over every landed span that it has not taken yet, in order.

    Outputs go to ``out/data``, figures to ``out/batches``. A run that stopped
    anywhere is resumed: its checkpoint finishes the span it had begun, and if only
    the span's figures are missing, they are worked out from its messages.
    ``after_batch`` is called after each batch with its start in microseconds.
    """
    done = _batches(spark, out).collect() if folder_exists(spark, f"{out}/batches") else []
    latest = max((r["latest"] for r in done if r["latest"] is not None), default=None)
    known = {r["batch_start"] for r in done}
    # One row per span: bounded by the time that the export covers.
    spans = sorted(r["span"] for r in spark.read.parquet(landing).select("span").distinct().collect())
    for span in (s for s in spans if s not in known):
        figures = batch_figures(_watermark(latest, delay_seconds))
        messages = read_export_stream(spark, f"{landing}/span={span}")
        query = pipeline.start_ingest_and_count(
            messages, f"{out}/data", f"{out}/checkpoint", delay=f"{delay_seconds} seconds", trigger={"availableNow": True}, fmt=fmt, figures=figures, keep_position=True
        )
        query.awaitTermination()
        observed = [p.observedMetrics[pipeline.FIGURES] for p in query.recentProgress if pipeline.FIGURES in p.observedMetrics]
        row = next((r for r in observed if r["lag"]), None)
        if row is None:
            row = pipeline.archive_and_quarantine(spark.read.parquet(f"{landing}/span={span}")).agg(*figures).first()
        latest = max((t for t in (latest, row["latest"]) if t is not None), default=None)
        entry = [(span, row["lag"], row["invalid"], row["dropped"], latest)]
        spark.createDataFrame(entry, BATCH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/batches")
        if after_batch is not None:
            after_batch(span)


def _batches(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(BATCH_SCHEMA).parquet(f"{out}/batches")


def read_batches(spark: SparkSession, out: str, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """One row per batch: batch_start, lag, invalid, dropped, ``closed_before`` and ``watermark``.

    ``closed_before`` is the watermark that the batch met, ``watermark`` the one it
    left; null while no valid message has come.
    """
    batches = _batches(spark, out)
    # Few rows, joined to themselves rather than put in order in one task.
    earlier = batches.select(F.col("batch_start").alias("earlier"), F.col("latest").alias("earlier_latest"))
    met = batches.join(earlier, F.col("earlier") < F.col("batch_start"), "left").groupBy(*batches.columns).agg(F.max("earlier_latest").alias("before"))
    mark = lambda c: F.timestamp_micros(F.col(c) - delay_seconds * 1_000_000)
    return met.select(
        F.timestamp_micros("batch_start").alias("batch_start"), "lag", "invalid", "dropped", mark("before").alias("closed_before"), mark("latest").alias("watermark")
    )


def dropped_messages(views: DataFrame, batches: DataFrame, span_seconds: int = SIX_HOURS, window_seconds: int = MINUTE) -> DataFrame:
    """The valid messages (with ``log_time``) that arrived after their window had closed, with ``window``, ``batch_start`` and ``watermark``."""
    # One row per batch.
    marks = F.broadcast(batches.select("batch_start", F.col("closed_before").alias("watermark")))
    placed = views.withColumn("window", window_end("timestamp", window_seconds)).withColumn("batch_start", window_start("log_time", span_seconds))
    return placed.join(marks, "batch_start").where(F.col("window") <= F.col("watermark"))


def batch_health(batches: DataFrame, counts: DataFrame) -> DataFrame:
    """Figures of each batch with ``windows``, the number of counts that it finished."""
    # One row per minute of event time meets one row per batch.
    minutes = counts.groupBy("window").agg(F.count(F.lit(1)).alias("finished"))
    in_batch = (F.col("window") <= F.col("watermark")) & (F.col("closed_before").isNull() | (F.col("window") > F.col("closed_before")))
    figures = ["batch_start", "lag", "invalid", "dropped", "watermark"]
    joined = batches.join(minutes, in_batch, "left").groupBy(*figures).agg(F.coalesce(F.sum("finished"), F.lit(0)).alias("windows"))
    return joined.select("batch_start", "lag", "invalid", "dropped", "windows", "watermark")
