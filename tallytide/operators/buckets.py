"""Aggregate samples into time buckets and compare each bucket with the previous one.

Samples are aggregated before any window function is applied, so the window partition for a series
has at most one row per calendar hour or day, however dense the series is.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, try_subtract

from tallytide.functions import times
from tallytide.functions.numbers import exact_sum
from tallytide.functions.times import EPOCH, DEFAULT_TIMEZONE, HOUR, Instant
from tallytide.operators.filters import filter_non_null_samples
from tallytide.schemas import SERIES_KEYS

EXTREME_AGGREGATES = {"min": F.min, "max": F.max}


def summary_columns() -> list[Column]:
    """Return aggregate expressions for the sample count, minimum, maximum and exact sum."""
    return [
        count("*").alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        exact_sum("value").alias("sum_value"),
    ]


def merged_summary_columns() -> list[Column]:
    """Return aggregate expressions that merge partial results of `summary_columns`."""
    return [
        F.sum("samples").alias("samples"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"),
    ]


def bucket_sum(
    samples: DataFrame, step: timedelta = HOUR, origin: Instant = EPOCH
) -> DataFrame:
    """Count and sum each series in buckets of length `step`, aligned to `origin`."""
    start = times.bucket_start("ts", step, origin).alias("bucket_start")
    summary_df = samples.groupBy(*SERIES_KEYS, start).agg(*summary_columns())
    end = times.bucket_end("bucket_start", step).alias("bucket_end")
    return summary_df.select(*SERIES_KEYS, "bucket_start", end, "samples", "sum_value")


def bucket_min_max(
    samples: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    unit: str = "hour",
    timezone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Compute the sample count, minimum and maximum per key and local `<unit>_start`."""
    bucket = times.truncate_time("ts", unit, timezone).alias(f"{unit}_start")
    return samples.groupBy(*keys, bucket).agg(*summary_columns()).drop("sum_value")


def bucket_extreme(
    samples: DataFrame,
    unit: str = "hour",
    timezone: str = DEFAULT_TIMEZONE,
    pick: str = "min",
) -> DataFrame:
    """Compute `level`, the min or max per series and local `<unit>_start`; null if all are null."""
    if pick not in EXTREME_AGGREGATES:
        raise ValueError(
            f"pick must be one of {sorted(EXTREME_AGGREGATES)}, not {pick!r}"
        )
    bucket = times.truncate_time("ts", unit, timezone).alias(f"{unit}_start")
    return samples.groupBy(*SERIES_KEYS, bucket).agg(
        EXTREME_AGGREGATES[pick]("value").alias("level")
    )


def hourly_peaks(samples: DataFrame, *metrics: str) -> DataFrame:
    """Compute `peak_value` per series and UTC hour, omitting hours with no non-null values."""
    hourly_groups = filter_non_null_samples(samples, *metrics).groupBy(
        *SERIES_KEYS, times.utc_hour()
    )
    return hourly_groups.agg(F.max("value").alias("peak_value"))


def with_previous_bucket(
    buckets: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    bucket_column: str = "hour_start",
    columns: Sequence[str] = ("level",),
) -> DataFrame:
    """Add `previous_<column>` from the preceding bucket of the same key, regardless of gaps."""
    window = Window.partitionBy(*keys).orderBy(bucket_column)
    return buckets.withColumns(
        {f"previous_{name}": lag(name).over(window) for name in columns}
    )


def project_increment(buckets: DataFrame) -> DataFrame:
    """Replace `level` and `previous_level` with their difference, `increment`.

    Rows without a previous level are dropped. The increment is null if `level` is null or the
    difference overflows 64 bits.
    """
    return (
        buckets.filter(col("previous_level").isNotNull())
        .withColumn("increment", try_subtract("level", "previous_level"))
        .drop("level", "previous_level")
    )
