"""Dense grids of hosts, metrics and timestamps, for reports that must show empty cells."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tallytide.functions.times import (
    EPOCH,
    HOUR,
    Instant,
    epoch_micros,
    timestamp_literal,
    micros,
)
from tallytide.operators.buckets import bucket_sum
from tallytide.operators.filters import filter_groups, filter_period
from tallytide.operators.joins import hint_shuffle_join, repartition_across_cores
from tallytide.schemas import SERIES_KEYS

MAX_INLINE_METRICS = 2_000
"""Maximum number of metric names inlined in the query plan. Larger sets use a paged join."""

_METRICS_PER_PAGE = 16
_POINTS_PER_CHUNK = 10_000


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of the given columns, with no time filter."""
    return df.select(*columns).distinct()


def expand_time_grid(
    df: DataFrame,
    start: Instant | Column,
    end: Instant | Column,
    step: timedelta = HOUR,
    name: str = "hour_start",
    long: bool = False,
) -> DataFrame:
    """Explode each row into one row per `step` from `start` up to and including `end`.

    Bounds may vary by row. Reversed or null bounds produce no rows. Timestamps are generated in
    chunks to avoid materializing a whole grid as one array. Set `long` for potentially large
    grids to repartition the chunks across the cluster before they are expanded.
    """
    start_us = unix_micros(timestamp_literal(start))
    end_us = unix_micros(timestamp_literal(end))
    chunk_us = micros(step) * _POINTS_PER_CHUNK
    chunk_starts = when(start_us <= end_us, sequence(start_us, end_us, lit(chunk_us)))
    points = sequence(
        name, least(col(name) + (chunk_us - 1), end_us), lit(micros(step))
    )
    df = df.withColumn(name, explode(chunk_starts))
    df = repartition_across_cores(df) if long else df
    return df.withColumn(name, explode(points)).withColumn(name, timestamp_micros(name))


def cross_join_metrics(df: DataFrame, samples: DataFrame) -> DataFrame:
    """Cross join `df` with the distinct metrics in `samples`."""
    metrics = distinct_keys(samples, "metric")
    metric_names = [row.metric for row in metrics.take(MAX_INLINE_METRICS + 1)]
    if len(metric_names) <= MAX_INLINE_METRICS:
        return df.withColumn("metric", explode(lit(metric_names).cast("array<string>")))

    num_pages = metrics.count() // _METRICS_PER_PAGE + 1
    paged_metrics = metrics.withColumn(
        "_page", pmod(xxhash64("metric"), lit(num_pages))
    )
    replicated = df.withColumn("_page", explode(sequence(lit(0), lit(num_pages - 1))))
    return hint_shuffle_join(replicated).join(paged_metrics, "_page").drop("_page")


def build_series_grid(
    samples: DataFrame,
    groups: Iterable[str] | None,
    start: Instant,
    end: Instant,
    step: timedelta = HOUR,
) -> DataFrame:
    """Cross join the requested hosts found in `samples` with all its metrics and the time grid."""
    hosts = distinct_keys(filter_groups(samples, groups), "group_name")
    if groups is None:
        hosts = repartition_across_cores(hosts, "group_name")
    return expand_time_grid(cross_join_metrics(hosts, samples), start, end, step)


def join_buckets(
    grid: DataFrame,
    samples: DataFrame,
    start: Instant,
    end: Instant,
    step: timedelta = HOUR,
) -> DataFrame:
    """Left join exact sample sums onto a `build_series_grid` result. Empty cells get null.

    The last cell starts at or before `end` and spans a full step, so it extends past `end`.
    Samples are pre-aggregated per cell, which allows an equi-join with no hot keys.
    """
    start_us = epoch_micros(start)
    num_cells = (epoch_micros(end) - start_us) // micros(step) + 1
    grid_end = EPOCH + timedelta(microseconds=start_us) + num_cells * step
    sums = bucket_sum(filter_period(samples, start, grid_end), step, start)
    sums = sums.select(
        *SERIES_KEYS, col("bucket_start").alias("hour_start"), "sum_value"
    )
    return grid.join(sums, [*SERIES_KEYS, "hour_start"], "left")
