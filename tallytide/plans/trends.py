"""Trend analysis: correlation, change point detection, exponential smoothing and linear regression.

Except for the regression, which is a plain aggregation, these operate on hourly peaks. Each series
then has at most one row per calendar hour, so it is safe to process in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    least,
    regr_intercept,
    regr_slope,
    row_number,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tallytide.functions.numbers import exact, exact_sum, offset_from, ratio
from tallytide.functions.times import DAY, micros, micros_between
from tallytide.operators.buckets import hourly_peaks
from tallytide.operators.filters import filter_non_null_samples
from tallytide.operators.joins import with_group_aggregates
from tallytide.schemas import SERIES_KEYS


def metric_correlation(samples: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute the Pearson correlation of hourly peaks for each host and metric pair.

    Pairs with fewer than `min_hours` hours in common are excluded. The correlation is null if
    either metric is constant over those hours.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    levels = (
        hourly_peaks(samples)
        .select(
            *SERIES_KEYS,
            "hour_start",
            offset_from("peak_value", F.min("peak_value").over(series_window)).alias(
                "level"
            ),
            count("*").over(series_window).alias("hours"),
        )
        .filter(col("hours") >= min_hours)
        .drop("hours")
    )
    left, right = (
        levels.withColumnsRenamed(
            {"metric": f"metric_{side}", "level": f"level_{side}"}
        )
        for side in "ab"
    )
    # Including the hour in the join key spreads a skewed host across partitions. The join fans out
    # only to the metric pairs that the report needs.
    joined = left.join(right, ["group_name", "hour_start"]).filter(
        "metric_a < metric_b"
    )
    stddev_product = stddev_pop("level_a") * stddev_pop("level_b")
    # Rounding can give a constant series a tiny nonzero stddev, so compare min and max instead.
    both_vary = (F.min("level_a") < F.max("level_a")) & (
        F.min("level_b") < F.max("level_b")
    )
    correlation = when(
        both_vary, try_divide(covar_pop("level_a", "level_b"), stddev_product)
    )
    pairs = joined.groupBy("group_name", "metric_a", "metric_b").agg(
        count("*").alias("shared_hours"), correlation.alias("correlation")
    )
    return pairs.filter(col("shared_hours") >= min_hours)


def level_shifts(
    samples: DataFrame,
    metric: str = "mem_mb",
    min_hours: int = 48,
    min_segment_hours: int = 12,
) -> DataFrame:
    """Find the change point that best splits each host's hourly peaks into two constant levels.

    The split minimizes the sum of squared deviations from each segment's mean, with ties going to
    the earliest hour. A host needs at least `min_hours` peaks and each segment `min_segment_hours`.
    """
    host_window = Window.partitionBy("group_name").orderBy("hour_start")
    preceding_window = host_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = host_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hour_count = count("*")
    peak_sum = exact_sum("peak_value")
    splits = hourly_peaks(samples, metric).select(
        "group_name",
        col("hour_start").alias("shift_at"),
        hour_count.over(preceding_window).alias("hours_before"),
        (hour_count.over(full_window) - hour_count.over(preceding_window)).alias(
            "hours_after"
        ),
        peak_sum.over(preceding_window).alias("sum_before"),
        (peak_sum.over(full_window) - peak_sum.over(preceding_window)).alias(
            "sum_after"
        ),
    )
    n_before = col("hours_before")
    n_after = col("hours_after")
    splits = splits.filter(
        (n_before + n_after >= min_hours)
        & (least(n_before, n_after) >= min_segment_hours)
    )

    # Maximizing the between-segment sum of squares minimizes the within-segment sum of squares.
    contrast = (exact("sum_before") * n_after - exact("sum_after") * n_before).cast(
        "double"
    )
    split_score = try_divide(contrast * contrast, n_before * n_after)
    rank_window = Window.partitionBy("group_name").orderBy(
        split_score.desc(), "shift_at"
    )
    return (
        splits.withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .withColumn("mean_before", ratio("sum_before", n_before))
        .withColumn("mean_after", ratio("sum_after", n_after))
        .drop("place", "sum_before", "sum_after")
    )


def smoothed_level_trend(
    samples: DataFrame, alpha: float = 0.5, beta: float = 0.25
) -> DataFrame:
    """Apply Holt's linear smoothing to each series' hourly peaks and forecast one step ahead.

    `alpha` and `beta` are the smoothing factors for the level and the trend, respectively. Each
    observed hour is one step, regardless of the gap before it.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour_start")
    peaks = hourly_peaks(samples).withColumn(
        "opens", row_number().over(series_window) == 1
    )
    schema = (
        StructType(list(peaks.schema)).add("level", "double").add("outlook", "double")
    )
    ordered = peaks.sortWithinPartitions(*SERIES_KEYS, "hour_start")
    return ordered.mapInArrow(
        partial(_apply_holt_smoothing, alpha=alpha, beta=beta), schema
    ).drop("opens")


def disk_growth_forecast(
    samples: DataFrame,
    metric: str = "disk_mb",
    horizon: timedelta = 30 * DAY,
    min_samples: int = 10,
    min_span: timedelta = DAY,
) -> DataFrame:
    """Fit a linear trend to each host's disk usage and extrapolate `horizon` past the last sample.

    r_squared is null when disk usage is constant.
    """
    values = with_group_aggregates(
        filter_non_null_samples(samples, metric),
        ["group_name"],
        low=F.min("value"),
        last_ts=F.max("ts"),
    )
    value_offset = offset_from("value", "low")
    day_offset = micros_between("last_ts", "ts") / micros(DAY)
    fits = values.groupBy("group_name", "low", "last_ts").agg(
        count("*").alias("samples"),
        F.min("ts").alias("first_ts"),
        regr_slope(value_offset, day_offset).alias("growth_per_day"),
        regr_slope(day_offset, value_offset).alias("days_per_unit"),
        regr_intercept(value_offset, day_offset).alias("rise_so_far"),
    )
    span = micros_between("first_ts", "last_ts")
    slope = col("growth_per_day")
    return fits.filter(
        (col("samples") >= min_samples) & (span >= micros(min_span))
    ).select(
        "group_name",
        "samples",
        "last_ts",
        slope,
        (col("low") + col("rise_so_far") + slope * (horizon / DAY)).alias(
            "forecast_mb"
        ),
        (slope * col("days_per_unit")).alias("r_squared"),
    )


def _apply_holt_smoothing(
    batches: Iterator[pa.RecordBatch], alpha: float, beta: float
) -> Iterator[pa.RecordBatch]:
    level = trend = 0.0
    for batch in batches:
        levels, forecasts = [], []
        start_flags = batch["opens"].to_numpy(zero_copy_only=False).tolist()
        for peak, is_series_start in zip(
            batch["peak_value"].to_numpy().astype(float).tolist(), start_flags
        ):
            if is_series_start:
                level, trend = peak, 0.0
            else:
                prev_level = level
                level = alpha * peak + (1 - alpha) * (level + trend)
                trend = beta * (level - prev_level) + (1 - beta) * trend
            levels.append(level)
            forecasts.append(level + trend)
        batch = batch.append_column("level", pa.array(levels, pa.float64()))
        yield batch.append_column("outlook", pa.array(forecasts, pa.float64()))
