"""Queries that run each streaming job in a new folder until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallytide.sources.dataset import stream_table
from tallytide.streaming import closing, metrics, rollups
from tallytide.streaming.jobs import StreamJob
from tallytide.workspace import create_scratch_folder


def stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each API response as it arrives and append the result."""
    return _run_available_now(rollups.ResponseRollups, spark, data_dir)


def stream_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each slice's sums from its latest valid response."""
    return _run_available_now(rollups.SliceRollups, spark, data_dir)


def stream_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly sums per group, updating them with late-arriving facts."""
    return _run_available_now(rollups.PeriodRollups, spark, data_dir)


def stream_sliding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain sums per group over a one-hour window that slides every 15 minutes."""
    return _run_available_now(rollups.SlidingRollups, spark, data_dir)


def stream_closed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each hourly window's sums once, two hours after the window ends."""
    return _run_available_now(closing.ClosedPeriodRollups, spark, data_dir)


def stream_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads continuously, deduplicating resent records and quarantining late ones."""
    return _run_available_now(metrics.MetricLoader, spark, data_dir)


def stream_hourly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hourly sum, minimum and maximum per series."""
    return _run_available_now(metrics.HourlyAggregates, spark, data_dir)


def stream_hourly_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hourly increment report for all series."""
    return _run_available_now(metrics.HourlyIncrements, spark, data_dir)


def stream_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top three samples per series."""
    return _run_available_now(metrics.TopValues, spark, data_dir)


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest sample per series."""
    return _run_available_now(metrics.LatestValues, spark, data_dir)


def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's samples into periods of continuous reporting."""
    return _run_available_now(metrics.HostSessions, spark, data_dir)


def stream_pressure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a CPU overload is followed by high queue depth."""
    return _run_available_now(metrics.OverloadAlerts, spark, data_dir)


def _run_available_now(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job_dir = create_scratch_folder(spark, "stream").path
    return job(spark, job_dir).catch_up(stream_table(spark, data_dir, job.INPUT))
