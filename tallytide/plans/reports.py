"""The four standard host metric reports, each sorted for presentation."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallytide.functions.times import (
    DEFAULT_TIMEZONE,
    HOUR,
    Instant,
    timestamp_literal,
    add_duration,
)
from tallytide.operators import buckets
from tallytide.operators.filters import filter_groups, filter_period, filter_series
from tallytide.operators.grid import join_buckets, build_series_grid
from tallytide.operators.ranking import sort_report, top_k
from tallytide.schemas import SERIES_KEYS
from tallytide.sources.tables import Table

TOP_VALUES_ORDER = ("-value", "ts")
"""Sort order within a series: value descending with nulls first, ties broken by timestamp."""


def top_values(
    samples: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    k: int = 3,
) -> DataFrame:
    """Return the top `k` samples of each series in [start, end). Null values rank highest."""
    top_samples = top_k(
        filter_period(samples, start, end), SERIES_KEYS, TOP_VALUES_ORDER, k
    )
    return sort_report(
        top_samples.select(*SERIES_KEYS, "ts", "value"), *SERIES_KEYS, *TOP_VALUES_ORDER
    )


def hourly_sum(
    samples: DataFrame,
    start: Instant,
    end: Instant,
    groups: Collection[str] | None = None,
) -> DataFrame:
    """Return the sum for each selected host, metric and hour from `start` to `end` inclusive.

    Hours without values are null, not 0. Every metric in the table is included, regardless of which
    host reports it. Hosts with no samples at all are omitted. `groups=None` selects all hosts.
    """
    return _build_hourly_sum_grid(samples, samples, start, end, groups)


def stored_hourly_sum(
    metrics: Table, start: Instant, end: Instant, groups: Collection[str] | None = None
) -> DataFrame:
    """Compute `hourly_sum` for a stored table, reading only series keys from all partitions."""
    period_samples = metrics.read_period(
        "ts", start, add_duration(timestamp_literal(end), HOUR)
    )
    return _build_hourly_sum_grid(metrics.read(), period_samples, start, end, groups)


def hourly_increment(
    samples: DataFrame,
    group: str,
    metric: str,
    zone: str = DEFAULT_TIMEZONE,
    pick: str = "min",
) -> DataFrame:
    """Return the change in one series' hourly 'min' or 'max' between successive sampled local hours.

    The first hour is omitted, as is any hour that follows one with only null values.
    """
    increments = series_increments(filter_series(samples, group, metric), zone, pick)
    return sort_report(increments.select("hour_start", "increment"), "hour_start")


def series_increments(
    samples: DataFrame, zone: str = DEFAULT_TIMEZONE, pick: str = "min"
) -> DataFrame:
    """Return unsorted `hourly_increment` rows for all series, including the series keys."""
    levels = buckets.bucket_extreme(samples, "hour", zone, pick)
    return buckets.project_increment(buckets.with_previous_bucket(levels))


def daily_min_max(
    samples: DataFrame,
    group: str | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Return the min and max value per host and local day in [start, end), across all metrics."""
    filtered = filter_period(filter_series(samples, group), start, end)
    daily_extremes = buckets.bucket_min_max(filtered, ["group_name"], "day", zone)
    report = daily_extremes.drop("samples").withColumnRenamed("day_start", "day_date")
    return sort_report(report, "group_name", "day_date")


def _build_hourly_sum_grid(
    all_samples: DataFrame,
    values: DataFrame,
    start: Instant,
    end: Instant,
    groups: Collection[str] | None,
) -> DataFrame:
    grid = build_series_grid(all_samples, groups, start, end)
    cells = join_buckets(grid, filter_groups(values, groups), start, end)
    return sort_report(cells, *SERIES_KEYS, "hour_start")
