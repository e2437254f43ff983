"""Standard reports for a single host or period, the whole fleet, and queued requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallytide.functions.times import day_bounds
from tallytide.plans import fleet_reports, publishing, report_queue, reports
from tallytide.plans.metric_loads import METRIC_PARTITIONING
from tallytide.sources.dataset import read_table, open_standard_table
from tallytide.workspace import create_scratch_folder

MAIN_HUB = "hub-amber"
HUBS = (MAIN_HUB, "hub-birch")
MEMORY = "mem_mb"

REPORT_DAY = date(2025, 1, 1)
RUSH_HOUR = ("2025-01-01 10:00:00+03", "2025-01-01 11:00:00+03")
RUSH_HOUR_TO_NEXT_DAY = ("2025-01-01 10:00:00+03", "2025-01-02 10:00:00+03")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three samples per series during the peak hour."""
    return reports.top_values(read_table(spark, data_dir, "metric_samples"), *RUSH_HOUR)


def hourly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each metric per hub over a dense 25-hour time grid."""
    return reports.hourly_sum(
        read_table(spark, data_dir, "metric_samples"), *RUSH_HOUR_TO_NEXT_DAY, HUBS
    )


def hourly_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour-over-hour change in the main hub's minimum memory usage."""
    return reports.hourly_increment(
        read_table(spark, data_dir, "metric_samples"), MAIN_HUB, MEMORY
    )


def daily_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main hub's minimum and maximum values on the report day."""
    samples = read_table(spark, data_dir, "metric_samples")
    return reports.daily_min_max(samples, MAIN_HUB, *day_bounds(REPORT_DAY))


def top_values_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three samples per series and day."""
    return fleet_reports.top_values_daily(read_table(spark, data_dir, "metric_samples"))


def hourly_sum_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each metric per host over a dense 25-hour time grid."""
    return reports.hourly_sum(
        read_table(spark, data_dir, "metric_samples"), *RUSH_HOUR_TO_NEXT_DAY
    )


def hourly_increment_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour-over-hour change in the minimum and maximum of each series."""
    return fleet_reports.hourly_increment_all_series(
        read_table(spark, data_dir, "metric_samples")
    )


def daily_min_max_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily minimum and maximum per host, with the metric and timestamp of each."""
    return fleet_reports.daily_extremes(read_table(spark, data_dir, "metric_samples"))


def top_hosts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by peak value for each metric and day."""
    return fleet_reports.top_hosts_daily(read_table(spark, data_dir, "metric_samples"))


def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 95th and 99th percentiles per series and day."""
    return fleet_reports.daily_percentiles(
        read_table(spark, data_dir, "metric_samples")
    )


def host_hour_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the main gauges into columns, with one row per host and hour."""
    return fleet_reports.host_hour_wide(read_table(spark, data_dir, "metric_samples"))


def rank_in_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full metric table in report order, with ranks and row numbers."""
    output_path = create_scratch_folder(spark, "export") / "ranked"
    return publishing.export_ranked(
        read_table(spark, data_dir, "metric_samples"), output_path
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four reports for the report day and return their control totals."""
    metrics = open_standard_table(
        spark, data_dir, "metric_samples", METRIC_PARTITIONING
    )
    return publishing.publish_reports(
        metrics, REPORT_DAY, create_scratch_folder(spark, "reports").path
    )


def requested_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued requests for top values."""
    return report_queue.requested_top_values(
        *_read_requests_and_samples(spark, data_dir)
    )


def requested_hourly_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued requests for hourly sums."""
    return report_queue.requested_hourly_sums(
        *_read_requests_and_samples(spark, data_dir)
    )


def requested_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued requests for hourly increments."""
    return report_queue.requested_increments(
        *_read_requests_and_samples(spark, data_dir)
    )


def requested_daily_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued requests for daily minimum and maximum values."""
    return report_queue.requested_daily_min_max(
        *_read_requests_and_samples(spark, data_dir)
    )


def _read_requests_and_samples(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("report_requests", "metric_samples")
    ]
