"""Queries for resampling, monitoring, statistics, approximate aggregates and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallytide.plans import (
    baselines,
    clipping,
    estimates,
    forecasts,
    host_profiles,
    monitoring,
    resampling,
    thinning,
    trends,
)
from tallytide.plans.monitoring import CPU
from tallytide.queries.reports import MEMORY
from tallytide.sources.dataset import read_table

SCORED_FROM = "2024-12-30 00:00:00+00"
"""Train/test cutoff: metric models are trained on earlier hours and scored on the rest."""

FORECAST_WEEK = date(2025, 8, 18)


def hourly_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' first and last sample per hour."""
    return resampling.hourly_first_last(read_table(spark, data_dir, "metric_samples"))


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly increases of the network counter, accounting for resets."""
    return resampling.counter_increase(read_table(spark, data_dir, "metric_samples"))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series hourly, filling gaps of up to one day."""
    return resampling.hourly_gap_fill(read_table(spark, data_dir, "metric_samples"))


def time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' daily time-weighted mean."""
    return resampling.time_weighted_mean(read_table(spark, data_dir, "metric_samples"))


def trailing_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and maximum over the trailing hour at each sample timestamp."""
    return resampling.trailing_hour_stats(read_table(spark, data_dir, "metric_samples"))


def align_cpu_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each CPU sample to the host's most recent memory sample."""
    aligned = resampling.align_metrics(
        read_table(spark, data_dir, "metric_samples"), CPU, MEMORY
    )
    return aligned.withColumnsRenamed(
        {"value": CPU, "other_ts": "mem_ts", "other_value": MEMORY}
    )


def compress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points needed to reconstruct each series within 5% of its daily range."""
    return thinning.compress_series(read_table(spark, data_dir, "metric_samples"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in which a series reported no value."""
    return monitoring.reporting_gaps(read_table(spark, data_dir, "metric_samples"))


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CPU overload episodes lasting at least five minutes."""
    return monitoring.overload_episodes(read_table(spark, data_dir, "metric_samples"))


def linked_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts that are overloaded in the same hours."""
    return monitoring.linked_host_groups(read_table(spark, data_dir, "metric_samples"))


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers per series and day using the median absolute deviation (MAD)."""
    return baselines.robust_outliers(read_table(spark, data_dir, "metric_samples"))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gauge's baseline level and dispersion, excluding outliers."""
    return clipping.clipped_baseline(read_table(spark, data_dir, "metric_samples"))


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final week's hourly peaks with their hour-of-day baseline."""
    return baselines.detect_seasonal_anomalies(
        read_table(spark, data_dir, "metric_samples"), SCORED_FROM
    )


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between each pair of a host's metrics."""
    return trends.metric_correlation(read_table(spark, data_dir, "metric_samples"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour of the strongest level shift in each host's memory usage."""
    return trends.level_shifts(read_table(spark, data_dir, "metric_samples"))


def smoothed_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each series' hourly peaks and forecast one step ahead."""
    return trends.smoothed_level_trend(read_table(spark, data_dir, "metric_samples"))


def disk_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's disk growth rate and forecast its usage 30 days ahead."""
    return trends.disk_growth_forecast(read_table(spark, data_dir, "metric_samples"))


def approx_active_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct group count per day and trailing week."""
    return estimates.active_groups(read_table(spark, data_dir, "source_facts"))


def approx_fleet_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide percentiles of each metric, per day and overall."""
    return estimates.fleet_percentiles(read_table(spark, data_dir, "metric_samples"))


def approx_heavy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter groups in the fact feed, with approximate row counts."""
    return estimates.approx_heavy_hitters(read_table(spark, data_dir, "source_facts"))


def cpu_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each host's CPU usage one hour ahead over the final week."""
    samples = read_table(spark, data_dir, "metric_samples")
    return forecasts.cpu_next_hour_forecast(samples, SCORED_FROM)


def overload_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each host's next-hour overload probability over the final week."""
    return forecasts.overload_risk(
        read_table(spark, data_dir, "metric_samples"), SCORED_FROM
    )


def group_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the final week's daily totals for each regularly active group."""
    facts = read_table(spark, data_dir, "source_facts")
    return forecasts.group_count_forecast(facts, FORECAST_WEEK)


def host_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into four clusters by their daily CPU usage profile."""
    return host_profiles.host_profile_clusters(
        read_table(spark, data_dir, "metric_samples")
    )
