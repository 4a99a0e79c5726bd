"""Rates and sums over labelled monitoring samples, as a dashboard evaluates them.

A series is a metric name with its whole label set. Samples are evaluated at
instants ``t``, the multiples of the 15 s scrape step over the samples' span;
at each instant a series sees its samples in the trailing range
``(t - range, t]``.

Instead of a range window per instant, each sample is expanded to the few
instants whose range holds it (``range / step`` of them, 20 for five
minutes) and the instants are grouped. That is a plain partial-then-final
aggregate on ``(series, t)``, with no per-series sort beyond the one ``lag``
that finds counter resets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstream.functions.labels import drop_label, label_value, render_labels

STEP_SECONDS = 15
COUNTER_SUFFIXES = ("_total", "_sum")
SERIES = ("metric", "labels_text")


def select_series(
    samples: DataFrame,
    metric: str | None = None,
    job: str | None = None,
    counters: bool = False,
    nonempty_label: str | None = None,
    keep_nan: bool = False,
) -> DataFrame:
    """Samples of the selected series, one per series and scrape time.

    ``labels_text`` renders the label set and ``span_end`` is the latest scrape
    time selected; repeated samples at one time count
    once, keeping the largest value, and, unless ``keep_nan``, NaN samples are
    ignored.
    """
    df = samples
    if metric is not None:
        df = df.where(F.col("metric") == F.lit(metric))
    if counters:
        cond = F.lit(False)
        for suffix in COUNTER_SUFFIXES:
            cond = cond | F.col("metric").endswith(suffix)
        df = df.where(cond)
    if job is not None:
        df = df.where(label_value("labels", "job") == F.lit(job))
    if nonempty_label is not None:
        df = df.where(F.coalesce(label_value("labels", nonempty_label), F.lit("")) != F.lit(""))
    if not keep_nan:
        df = df.where(~F.isnan("value"))
    # The latest scrape time among the selected samples bounds the instants;
    # it is a scalar subquery over the selection, evaluated once.
    df = df.withColumn("labels_text", render_labels("labels")).withColumn("span_end", df.select(F.max("ts")).scalar())
    # Placing each series' samples together once serves every later step: the
    # de-duplication, the ``lag`` over the series and the per-instant
    # aggregates all group by the series first, so none shuffles again. A
    # series holds one sample per scrape, so its size is bounded by the time
    # span it covers.
    df = df.repartition(*SERIES)
    return df.groupBy(*SERIES, "ts").agg(
        F.any_value("labels").alias("labels"), F.max("value").alias("value"), F.any_value("span_end").alias("span_end")
    )


def _instants(samples: DataFrame, range_seconds: int) -> DataFrame:
    """Expands each sample to the instants ``t`` with ``t - range < ts <= t``."""
    step = STEP_SECONDS * 1_000_000
    span = F.unix_micros("span_end")
    last_instant = span - F.pmod(span, F.lit(step))
    micros = F.unix_micros("ts")
    first_t = micros + F.pmod(-micros, F.lit(step))
    last_t = micros + F.lit(range_seconds * 1_000_000 - 1)
    last_t = F.least(last_t - F.pmod(last_t, F.lit(step)), last_instant)
    instants = F.when(first_t <= last_t, F.sequence(first_t, last_t, F.lit(step)))
    return samples.select("*", F.explode(instants).alias("t_micros")).withColumn("t", F.timestamp_micros("t_micros"))


def _increments(series: DataFrame) -> DataFrame:
    """Adds ``inc``: growth since the previous sample, or the value itself after a reset."""
    prev = F.lag("value").over(Window.partitionBy(*SERIES).orderBy("ts"))
    inc = F.when(F.col("value") >= prev, F.col("value") - prev).when(prev.isNotNull(), F.col("value"))
    return series.withColumn("inc", inc)


def counter_rates(series: DataFrame, range_seconds: int = 300) -> DataFrame:
    """Per-second growth of each counter series at each instant, resets allowed for.

    The increase sums, over consecutive samples in range, ``v2 - v1`` or
    ``v2`` after a reset, and is divided by the seconds between the first
    and last sample in range, without extrapolation. Instants with fewer
    than two samples give no row.
    """
    expanded = _instants(_increments(series), range_seconds)
    per_instant = expanded.groupBy(*SERIES, "t").agg(
        F.any_value("labels").alias("labels"),
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(F.coalesce("inc", F.lit(0.0))).alias("inc_sum"),
        F.min_by(F.coalesce("inc", F.lit(0.0)), "ts").alias("first_inc"),
    )
    seconds = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)
    return per_instant.where(F.col("n") >= 2).select(
        "metric",
        "labels",
        F.col("labels_text").alias("labels_str"),
        F.col("t").alias("ts"),
        ((F.col("inc_sum") - F.col("first_inc")) / seconds).alias("rate"),
    )


def latest_values(series: DataFrame, range_seconds: int = 300) -> DataFrame:
    """Each series' latest sample in ``(t - range, t]`` at each instant."""
    expanded = _instants(series, range_seconds)
    return expanded.groupBy(*SERIES, "t").agg(
        F.any_value("labels").alias("labels"), F.max_by("value", "ts").alias("value")
    ).select("metric", "labels", F.col("labels_text").alias("labels_str"), F.col("t").alias("ts"), "value")


def sum_without(values: DataFrame, label: str, value_col: str) -> DataFrame:
    """Sums ``value_col`` over series equal once ``label`` is dropped; the metric name is not kept."""
    kept = render_labels(drop_label("labels", label)).alias("labels")
    return values.groupBy(kept, "ts").agg(F.sum(value_col).alias("value"))


def counter_resets(series: DataFrame) -> DataFrame:
    """Samples below their predecessor in the same series: a process restart."""
    prev = F.lag("value").over(Window.partitionBy(*SERIES).orderBy("ts"))
    return (
        series.select("metric", F.col("labels_text").alias("labels"), "ts", prev.alias("previous_value"), "value")
        .where(F.col("value") < F.col("previous_value"))
    )


def scrape_gaps(series: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Consecutive samples of a series more than 1.5 scrape steps apart."""
    prev = F.lag("ts").over(Window.partitionBy(*SERIES).orderBy("ts"))
    gaps = series.select("metric", F.col("labels_text").alias("labels"), prev.alias("gap_start"), F.col("ts").alias("gap_end"))
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    return gaps.where(seconds > F.lit(1.5 * step_seconds)).select(
        "metric", "labels", "gap_start", "gap_end", (F.round(seconds / F.lit(step_seconds)) - 1).cast("bigint").alias("missed")
    )
