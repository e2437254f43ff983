"""Individual transformations used by the reports, exposed as standalone queries for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallytide.functions import times
from tallytide.functions.times import HOUR
from tallytide.operators import buckets, filters, grid, ranking
from tallytide.plans.reports import TOP_VALUES_ORDER
from tallytide.queries.reports import HUBS, MAIN_HUB, MEMORY
from tallytide.queries.rollups import PERIOD
from tallytide.schemas import SERIES_KEYS
from tallytide.sources.dataset import read_table

SHIFT_START = "2025-01-01 10:30:00+03"
SHIFT_END = "2025-01-02 10:30:00+03"

ZONE_WITH_DAYLIGHT_SAVING = "Europe/Berlin"


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter facts to the standard period (start inclusive, end exclusive)."""
    return filters.filter_period(read_table(spark, data_dir, "source_facts"), *PERIOD)


def filter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main hub's memory samples."""
    return filters.filter_series(
        read_table(spark, data_dir, "metric_samples"), MAIN_HUB, MEMORY
    )


def filter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all samples from the hubs."""
    return filters.filter_groups(read_table(spark, data_dir, "metric_samples"), HUBS)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (host, metric) pairs."""
    return grid.distinct_keys(
        read_table(spark, data_dir, "metric_samples"), *SERIES_KEYS
    )


def time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each hourly sum request into one row per hour, with both bounds inclusive."""
    requests = read_table(spark, data_dir, "report_requests").filter(
        col("report") == "hourly_sum"
    )
    hourly_grid = grid.expand_time_grid(
        requests, col("start_ts"), col("end_ts"), long=True
    )
    return hourly_grid.select("report_id", "hour_start")


def series_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the (host, metric, hour) grid for a one-day period starting at 10:30."""
    samples = read_table(spark, data_dir, "metric_samples")
    return grid.build_series_grid(samples, None, SHIFT_START, SHIFT_END)


def join_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly sums onto the output of `series_grid`."""
    samples = read_table(spark, data_dir, "metric_samples")
    return grid.join_buckets(
        series_grid(spark, data_dir), samples, SHIFT_START, SHIFT_END
    )


def bucket_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each series in two-hour buckets aligned to the half hour."""
    return buckets.bucket_sum(
        read_table(spark, data_dir, "metric_samples"), 2 * HOUR, SHIFT_START
    )


def bucket_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum per series and local hour in a time zone with DST."""
    samples = read_table(spark, data_dir, "metric_samples")
    return buckets.bucket_min_max(
        samples, SERIES_KEYS, "hour", ZONE_WITH_DAYLIGHT_SAVING
    )


def bucket_extreme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum value per series and local hour."""
    return buckets.bucket_extreme(
        read_table(spark, data_dir, "metric_samples"), pick="max"
    )


def previous_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly maximum with the lagged value from the series' previous sampled hour."""
    return buckets.with_previous_bucket(bucket_extreme(spark, data_dir))


def project_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in the hourly maximum of each series."""
    return buckets.project_increment(previous_bucket(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top three samples per series, with nulls ordered first."""
    return ranking.top_k(
        read_table(spark, data_dir, "metric_samples"), SERIES_KEYS, TOP_VALUES_ORDER, 3
    )


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the rollup table by group, count (descending) and period."""
    stored_rollups = read_table(spark, data_dir, "stored_rollups")
    return ranking.sort_report(stored_rollups, "group_name", "-cnt", "from_ts", "to_ts")


def to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each report request's period bounds to local time in the request's time zone."""
    timezone = times.validate_timezone(coalesce("tz", lit(times.DEFAULT_TIMEZONE)))
    return read_table(spark, data_dir, "report_requests").select(
        "report_id",
        times.to_local("start_ts", timezone).alias("local_start"),
        times.to_local("end_ts", timezone).alias("local_end"),
    )


def truncate_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add columns with each sample's timestamp truncated to the local hour and day."""
    truncated_cols = [
        times.truncate_time("ts", unit).alias(f"{unit}_start")
        for unit in ("hour", "day")
    ]
    return read_table(spark, data_dir, "metric_samples").select("*", *truncated_cols)


def bucket_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the bounds of each sample's one-hour bucket, aligned to the half hour."""
    start = times.bucket_start("ts", HOUR, SHIFT_START)
    bounds = {"bucket_start": start, "bucket_end": times.bucket_end(start, HOUR)}
    return read_table(spark, data_dir, "metric_samples").withColumns(bounds)


def from_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to facts with valid epoch seconds and convert `ts` to a timestamp."""
    facts = filters.filter_dated_facts(read_table(spark, data_dir, "source_facts"))
    return facts.withColumn("ts", times.from_epoch("ts"))


def parse_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded line's raw timestamp and its parsed value, or null if invalid."""
    uploads = read_table(spark, data_dir, "metric_uploads")
    return uploads.select(
        "line_id", "ts_text", times.parse_timestamp("ts_text").alias("ts")
    )
