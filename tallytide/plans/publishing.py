"""Publish the four nightly reports and the ranked export of the full table."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, max_by

from tallytide.concurrency import run_concurrently
from tallytide.functions.numbers import exact, exact_sum
from tallytide.functions.times import DEFAULT_TIMEZONE, MICROSECOND, day_bounds
from tallytide.operators.buckets import (
    bucket_extreme,
    with_previous_bucket,
    project_increment,
)
from tallytide.plans import reports
from tallytide.plans.fleet_reports import rank_in_series
from tallytide.schemas import SERIES_KEYS
from tallytide.sources.tables import DailyPartitioning, Table
from tallytide.sources.versioned import VersionedFolder

# Each nightly report's schema and the measure columns summed in its control total.
NIGHTLY_REPORTS = {
    "top_values": ("metric string, ts timestamp, value bigint", ["value"]),
    "hourly_sum": (
        "metric string, hour_start timestamp, sum_value decimal(38,0)",
        ["sum_value"],
    ),
    "hourly_increment": (
        "metric string, hour_start timestamp_ntz, increment bigint",
        ["increment"],
    ),
    "daily_min_max": (
        "day_date timestamp_ntz, min_value bigint, max_value bigint",
        ["min_value", "max_value"],
    ),
}


def open_report_table(
    spark: SparkSession, output_path: str, report_name: str
) -> VersionedFolder:
    """Return the table for a nightly report, partitioned by report_day."""
    schema = f"report_day date, group_name string, {NIGHTLY_REPORTS[report_name][0]}"
    partitioning = DailyPartitioning("report_day", name="report_day")
    return VersionedFolder(spark, f"{output_path}/{report_name}", schema, partitioning)


def build_nightly_reports(
    metrics: Table, day: date, zone: str = DEFAULT_TIMEZONE
) -> dict[str, DataFrame]:
    """Build the four nightly reports for one local day across all hosts."""
    start, end = day_bounds(day, zone)
    samples = metrics.read_period("ts", start, end)
    # The day's first increment is relative to the previous sampled hour, so lookback is unbounded.
    prior_hours = bucket_extreme(metrics.read_period("ts", None, start), "hour", zone)
    baseline = prior_hours.groupBy(*SERIES_KEYS).agg(
        F.max("hour_start"), max_by("level", "hour_start")
    )
    levels = bucket_extreme(samples, "hour", zone).union(baseline)
    return {
        "top_values": reports.top_values(samples),
        "hourly_sum": reports.stored_hourly_sum(metrics, start, end - MICROSECOND),
        "hourly_increment": project_increment(with_previous_bucket(levels)),
        "daily_min_max": reports.daily_min_max(samples, None, zone=zone),
    }


def publish_reports(
    metrics: Table, day: date, output_path: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Write one day's reports under `output_path` and return control totals of the stored rows.

    A rerun atomically overwrites that day's partition in each report. Other days are unchanged.
    """
    spark = metrics.spark
    nightly_reports = build_nightly_reports(metrics, day, zone)

    def publish_report(name: str) -> DataFrame:
        table = open_report_table(spark, output_path, name)
        report = nightly_reports[name].withColumn("report_day", lit(day))
        table.replace_days([day.isoformat()], report)
        return _control_totals(name, table.read_days([day.isoformat()]))

    return reduce(
        DataFrame.union, run_concurrently(spark, publish_report, nightly_reports)
    )


def export_ranked(samples: DataFrame, output_path: str) -> DataFrame:
    """Write `rank_in_series` to a new directory as globally sorted files, and read it back."""
    with ExitStack() as stack:
        # Unlike a stored table, a cache preserves the order of range partitions. A lost partition
        # is recomputed from the same shuffle, so its range boundaries stay the same.
        def persist_with_cleanup(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist()

        ranked = rank_in_series(samples, persist_with_cleanup)
        ranked.write.parquet(output_path)
    return samples.sparkSession.read.schema(ranked.schema).parquet(output_path)


def _control_totals(report_name: str, report: DataFrame) -> DataFrame:
    measure_cols = NIGHTLY_REPORTS[report_name][1]
    row_total = reduce(lambda a, b: coalesce(a + b, a, b), map(exact, measure_cols))
    return report.groupBy(lit(report_name).alias("report"), "group_name").agg(
        count("*").alias("rows_written"), exact_sum(row_total).alias("total")
    )
