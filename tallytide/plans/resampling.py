"""Resample irregular samples into regular or aligned time series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_subtract,
    unix_micros,
    when,
)

from tallytide.functions import times
from tallytide.functions.numbers import exact, exact_sum, exact_weighted_sum, ratio
from tallytide.functions.picks import earliest_value, latest_value
from tallytide.functions.times import (
    DEFAULT_TIMEZONE,
    HOUR,
    MINUTE,
    micros,
    micros_between,
    utc_hour,
)
from tallytide.operators.buckets import hourly_peaks, with_previous_bucket
from tallytide.operators.filters import filter_non_null_samples
from tallytide.operators.sliding import trailing_stats
from tallytide.operators.timeline import Timeline
from tallytide.schemas import SERIES_KEYS


def build_series_timeline(samples: DataFrame, *metrics: str) -> Timeline:
    """Build a timeline deduplicated by series and timestamp, keeping the maximum value."""
    return Timeline.of(
        filter_non_null_samples(samples, *metrics), SERIES_KEYS
    ).per_instant(value=F.max("value"))


def hourly_first_last(samples: DataFrame) -> DataFrame:
    """Return each series' first and last value per UTC hour, and the change in the first value."""
    grouped = filter_non_null_samples(samples).groupBy(*SERIES_KEYS, utc_hour())
    open_close = grouped.agg(
        F.min("ts").alias("open_ts"),
        earliest_value().alias("open_value"),
        F.max("ts").alias("close_ts"),
        latest_value().alias("close_value"),
    )
    lagged = with_previous_bucket(open_close, columns=["open_value"])
    change = try_subtract("open_value", "previous_open_value")
    return lagged.withColumn("open_change", change).drop("previous_open_value")


def counter_increase(samples: DataFrame, metric: str = "net_kb") -> DataFrame:
    """Return the increase of a cumulative counter per host and UTC hour.

    A decrease is treated as a counter reset to zero, so the new value is the increment. Negative
    values indicate failed readings and are ignored.
    """
    value = col("value")
    previous = col("previous")
    timeline = build_series_timeline(samples.filter(value >= 0), metric).with_previous(
        "value", "previous"
    )
    grouped = (
        timeline.rows().filter(previous.isNotNull()).groupBy(*SERIES_KEYS, utc_hour())
    )
    increases = grouped.agg(
        count("*").alias("steps"),
        count_if(value < previous).alias("resets"),
        exact_sum(when(value < previous, value).otherwise(value - previous)).alias(
            "increase"
        ),
    )
    return increases.drop("metric")


def hourly_gap_fill(samples: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Return each series' hourly peaks, with short gaps forward-filled and linearly interpolated.

    Only gaps between observed hours at most `max_gap_hours` apart are filled.
    """
    window = Window.partitionBy(*SERIES_KEYS).orderBy("hour_start")
    gap_hours = micros_between("hour_start", lead("hour_start").over(window)) / micros(
        HOUR
    )
    peaks = hourly_peaks(samples).withColumns(
        {"apart": gap_hours.cast("int"), "next_peak": lead("peak_value").over(window)}
    )
    gap_hours = col("apart")
    step = col("step")
    peak = col("peak_value")
    last_step = when(gap_hours <= max_gap_hours, gap_hours - 1).otherwise(0)
    interpolated = ratio(
        exact(peak) * (gap_hours - step) + exact("next_peak") * step, gap_hours
    )
    return peaks.withColumn("step", explode(sequence(lit(0), last_step))).select(
        *SERIES_KEYS,
        timestamp_micros(unix_micros("hour_start") + step * micros(HOUR)).alias(
            "hour_start"
        ),
        (step == 0).alias("observed"),
        peak.alias("carried"),
        when(step == 0, peak.cast("double"))
        .otherwise(interpolated)
        .alias("interpolated"),
    )


def time_weighted_mean(
    samples: DataFrame, max_hold: timedelta = HOUR, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return each series' daily mean, time-weighted so that bursts of samples don't dominate.

    Each value is carried forward until the next sample, for at most `max_hold`. Intervals that
    cross midnight are split between the two days.
    """
    if not timedelta(0) < max_hold <= 12 * HOUR:
        raise ValueError("max_hold must be positive and at most 12 hours")
    points = build_series_timeline(samples).with_next("ts", "next_ts").rows()
    day = col("local_day")
    valid_until = col("until")
    midnight = col("midnight")
    intervals = (
        points.withColumn("until", least("next_ts", times.add_duration("ts", max_hold)))
        .withColumn("local_day", times.local_day("ts", zone))
        .withColumn("midnight", times.day_start(date_add(day, 1), zone))
    )
    same_day = struct(
        day, micros_between("ts", least(valid_until, midnight)).alias("held")
    )
    next_day = struct(
        date_add(day, 1).alias("local_day"),
        micros_between(midnight, valid_until).alias("held"),
    )
    segments = when(valid_until > midnight, array(same_day, next_day)).otherwise(
        array(same_day)
    )
    grouped = intervals.select(*SERIES_KEYS, "value", inline(segments)).groupBy(
        *SERIES_KEYS, day
    )
    return grouped.agg(
        F.sum("held").alias("covered_micros"),
        ratio(exact_weighted_sum("value", "held"), F.sum("held")).alias("mean_value"),
    )


def trailing_hour_stats(
    samples: DataFrame, window_duration: timedelta = HOUR
) -> DataFrame:
    """Return each series' count, mean and peak over a trailing window at every sample timestamp."""
    return trailing_stats(
        filter_non_null_samples(samples), SERIES_KEYS, window_duration
    )


def align_metrics(
    samples: DataFrame,
    metric: str,
    other_metric: str,
    tolerance: timedelta = 30 * MINUTE,
) -> DataFrame:
    """As-of join each sample of `metric` to the host's latest non-null sample of `other_metric`.

    other_ts and other_value are null if there is no match within the preceding `tolerance`.
    """
    is_left = col("metric") == metric
    is_right = (col("metric") == other_metric) & col("value").isNotNull()
    lookup_cols = {"wanted": is_left, "other": when(is_right, struct("ts", "value"))}
    timeline = Timeline.of(
        samples.filter(is_left | is_right).withColumns(lookup_cols), ["group_name"]
    )
    match = when(micros_between("other.ts", "ts") <= micros(tolerance), col("other"))
    match_cols = match["ts"].alias("other_ts"), match["value"].alias("other_value")
    return timeline.look_up("wanted", F.max, "other").select(
        "group_name", "ts", "value", *match_cols
    )
