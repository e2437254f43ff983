"""Per-series baselines and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_multiply,
    try_subtract,
    when,
)

from tallytide.functions.columns import prepend_key_hash, once
from tallytide.functions.numbers import BIGINT_MAX, exact, offset_from
from tallytide.functions.times import (
    DEFAULT_TIMEZONE,
    Instant,
    hour_of_day,
    timestamp_literal,
    local_day,
)
from tallytide.operators.buckets import hourly_peaks
from tallytide.operators.crowding import SkewSplit, detect_skewed_keys
from tallytide.operators.filters import filter_non_null_samples
from tallytide.operators.joins import null_safe_join
from tallytide.operators.quantiles import percentile_of, percentiles_from_histogram
from tallytide.schemas import SERIES_KEYS
from tallytide.workspace import pin

STEADY_GAUGES = ("cpu_pct", "mem_mb", "queue_len", "temp_c")
"""Metrics that revert to a baseline, unlike counters and disk usage."""

_SERIES_DAY_KEYS = (*SERIES_KEYS, "local_day")


def robust_outliers(
    samples: DataFrame,
    mad_threshold: int = 6,
    min_samples: int = 10,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Return distinct samples more than `mad_threshold` MADs from their series' daily median.

    The median absolute deviation (MAD) is floored at 1 so that minor noise in a flat series is not
    flagged. Days with fewer than `min_samples` values are skipped.
    """
    non_null_samples = filter_non_null_samples(samples).withColumn(
        "local_day", local_day("ts", zone)
    )
    skew_split = SkewSplit.by(
        non_null_samples, detect_skewed_keys(non_null_samples, _SERIES_DAY_KEYS)
    )
    with_stats = skew_split.apply(
        _with_median_mad_small_days, _with_median_mad_large_days
    ).union()
    high = greatest("value", "median_value")
    low = least("value", "median_value")
    mad = greatest("mad", lit(1))
    is_outlier = coalesce(
        try_subtract(high, low) > try_multiply(mad, lit(mad_threshold)),
        exact(high) - low > exact(mad) * mad_threshold,
    )
    outliers = with_stats.filter((col("samples") >= min_samples) & is_outlier)
    return outliers.select(
        *SERIES_KEYS, "ts", "value", "median_value", "mad"
    ).distinct()


def detect_seasonal_anomalies(
    samples: DataFrame,
    scored_from: Instant,
    metrics: Sequence[str] = STEADY_GAUGES,
    min_hours: int = 5,
    sigmas: float = 3.0,
    margin: float = 0.5,
) -> DataFrame:
    """Score hourly peaks from `scored_from` onward against a baseline for their UTC hour of day.

    The baseline uses peaks before `scored_from`. A peak is anomalous if it deviates from the
    baseline mean by more than `sigmas` sample standard deviations plus `margin`. Hours of day with
    fewer than `min_hours` training observations are not scored.
    """
    seasonal_window = Window.partitionBy(*SERIES_KEYS, hour_of_day("hour_start", "UTC"))
    is_training = col("hour_start") < timestamp_literal(scored_from)
    training_offset = when(is_training, col("rise"))
    hourly_stats = (
        hourly_peaks(samples, *metrics)
        .withColumn(
            "base", F.min(when(is_training, col("peak_value"))).over(seasonal_window)
        )
        .withColumn("rise", offset_from("peak_value", "base"))
        .withColumns(
            {
                "hours": count(training_offset).over(seasonal_window),
                "usual_rise": avg(training_offset).over(seasonal_window),
                "spread": stddev_samp(training_offset).over(seasonal_window),
            }
        )
    )
    abs_deviation = F.abs(col("rise") - col("usual_rise"))
    return hourly_stats.filter(~is_training & (col("hours") >= min_hours)).select(
        *SERIES_KEYS,
        "hour_start",
        "peak_value",
        (col("base") + col("usual_rise")).alias("expected"),
        "spread",
        (abs_deviation > col("spread") * sigmas + margin).alias("anomalous"),
    )


def _distance_from_median(value: Column) -> Column:
    # A distance can overflow bigint but the median distance cannot, so capping leaves the MAD exact.
    high = greatest(value, "median_value")
    low = least(value, "median_value")
    return coalesce(try_subtract(high, low), lit(BIGINT_MAX))


def _with_median_mad_small_days(values: DataFrame) -> DataFrame:
    """Add `samples`, `median_value` and `mad` per series and day, using a single shuffle."""
    distances = sort_array(transform("sorted", _distance_from_median))
    return (
        values.groupBy(prepend_key_hash(*_SERIES_DAY_KEYS))
        .agg(
            collect_list(struct("ts", "value")).alias("points"),
            count("*").alias("samples"),
        )
        .withColumn("sorted", sort_array("points.value"))
        .withColumn("median_value", percentile_of("sorted", 50))
        .withColumn("mad", once(distances, partial(percentile_of, percent=50)))
        .select(*_SERIES_DAY_KEYS, inline("points"), "samples", "median_value", "mad")
    )


def _with_median_mad_large_days(values: DataFrame) -> DataFrame:
    """Add `samples`, `median_value` and `mad` for skewed keys, using distributed histograms."""
    values = values.select(*_SERIES_DAY_KEYS, "ts", "value")
    histogram = pin(values.groupBy(*_SERIES_DAY_KEYS, "value").count())
    medians = pin(
        percentiles_from_histogram(
            histogram, _SERIES_DAY_KEYS, "value", {"median_value": 50}
        )
    )
    distances = null_safe_join(histogram, medians, _SERIES_DAY_KEYS).withColumn(
        "value", _distance_from_median(col("value"))
    )
    group_keys = [*_SERIES_DAY_KEYS, "median_value"]
    distances = distances.groupBy(*group_keys, "value").agg(
        F.sum("count").alias("count")
    )
    daily_stats = percentiles_from_histogram(
        distances, group_keys, "value", {"mad": 50}
    )
    return null_safe_join(values, pin(daily_stats), _SERIES_DAY_KEYS)
