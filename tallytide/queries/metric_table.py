"""Queries that load, store and maintain the metric table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallytide.functions.times import local_day
from tallytide.operators.filters import filter_period
from tallytide.plans import metric_loads, metric_upkeep
from tallytide.plans.metric_loads import (
    HOURLY_SUMMARY,
    METRIC_PARTITIONING,
    SUMMARY_PARTITIONING,
    SAMPLES_WITH_LINEAGE,
)
from tallytide.queries.reports import MEMORY, RUSH_HOUR_TO_NEXT_DAY
from tallytide.schemas import METRIC_SAMPLES, REJECTED_UPLOADS
from tallytide.sources.dataset import read_table
from tallytide.sources.tables import ParquetFolder
from tallytide.sources.versioned import VersionedFolder
from tallytide.workspace import create_scratch_folder

DAILY_BEFORE = "2024-12-01 00:00:00+03"
HOURLY_BEFORE = "2024-12-30 00:00:00+03"

SECOND_LOAD_FROM = "2024-12-25 00:00:00+00"


def scan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metric table partitioned by day and read back one day of memory samples."""
    table = ParquetFolder(
        spark, _new_scratch_path(spark), METRIC_SAMPLES, METRIC_PARTITIONING
    )
    table.replace(read_table(spark, data_dir, "metric_samples"))
    return metric_loads.scan_metrics(
        table, *RUSH_HOUR_TO_NEXT_DAY, metric=MEMORY
    ).select("*", local_day())


def reload_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the metric table with the valid uploaded rows."""
    table = VersionedFolder(spark, _new_scratch_path(spark), METRIC_SAMPLES)
    table.replace(read_table(spark, data_dir, "metric_samples"))
    uploads = read_table(spark, data_dir, "metric_uploads")
    metric_loads.reload_metrics(uploads, table, _new_quarantine_table(spark))
    return table.read()


def metric_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the uploaded rows that fail the metric table's validation."""
    quarantine = _new_quarantine_table(spark)
    metric_loads.quarantine_lines(
        read_table(spark, data_dir, "metric_uploads"), quarantine
    )
    return quarantine.read().select("line_id", "ts_text", "reason")


def metric_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploaded corrections and new samples into a copy of the metric table."""
    sort_keys = metric_loads.SAMPLE_KEY
    table = VersionedFolder(
        spark,
        _new_scratch_path(spark),
        SAMPLES_WITH_LINEAGE,
        METRIC_PARTITIONING,
        sort_keys,
    )
    table.replace(
        read_table(spark, data_dir, "metric_samples").withColumn("line_id", lit(None))
    )
    uploads = read_table(spark, data_dir, "metric_uploads")
    metric_loads.upsert_metrics(uploads, table, _new_quarantine_table(spark))
    return table.read()


def metric_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metric table deduplicated to one sample per series and timestamp."""
    table = ParquetFolder(
        spark, _new_scratch_path(spark), metric_upkeep.DEDUPLICATED_SAMPLES
    )
    table.replace(
        metric_upkeep.deduplicate_samples(read_table(spark, data_dir, "metric_samples"))
    )
    return table.read()


def metric_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metric table with older samples downsampled to hourly and daily summaries."""
    samples = read_table(spark, data_dir, "metric_samples")
    table = ParquetFolder(
        spark, _new_scratch_path(spark), metric_upkeep.RETAINED_SAMPLES
    )
    table.replace(
        metric_upkeep.apply_retention_tiers(samples, DAILY_BEFORE, HOURLY_BEFORE)
    )
    return table.read()


def hourly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an hourly summary, merge two incremental loads into it, then replay the second load."""
    summary = VersionedFolder(
        spark, _new_scratch_path(spark), HOURLY_SUMMARY, SUMMARY_PARTITIONING
    )
    summary.replace(
        metric_loads.hourly_summary(read_table(spark, data_dir, "metric_samples"))
    )
    uploads = read_table(spark, data_dir, "metric_uploads")
    quarantine = _new_quarantine_table(spark)
    loads = {
        "first": filter_period(uploads, None, SECOND_LOAD_FROM, "received_at"),
        "second": filter_period(uploads, SECOND_LOAD_FROM, None, "received_at"),
    }
    for load_id in ("first", "second", "second"):
        metric_loads.refresh_hourly_summary(
            loads[load_id], load_id, summary, quarantine
        )
    return summary.read()


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each series with its time range, sample count and whether it is stale."""
    return metric_upkeep.series_catalog(read_table(spark, data_dir, "metric_samples"))


def _new_scratch_path(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "metrics") / "table"


def _new_quarantine_table(spark: SparkSession) -> ParquetFolder:
    return ParquetFolder(spark, _new_scratch_path(spark), REJECTED_UPLOADS)
