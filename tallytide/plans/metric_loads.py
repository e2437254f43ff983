"""Read and load the metric table. Uploaded lines are validated before anything is written."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallytide.functions.times import DEFAULT_TIMEZONE, Instant, utc_hour
from tallytide.operators.buckets import merged_summary_columns, summary_columns
from tallytide.operators.constraints import (
    filter_accepted,
    check_uploads,
    filter_rejected,
)
from tallytide.operators.filters import filter_groups, filter_series
from tallytide.operators.ranking import top_k
from tallytide.schemas import METRIC_SAMPLES, SERIES_KEYS
from tallytide.sources.tables import DailyPartitioning, Table
from tallytide.sources.versioned import IdempotencyKey, VersionedFolder
from tallytide.workspace import pinned

log = logging.getLogger(__name__)

METRIC_PARTITIONING = DailyPartitioning("ts", DEFAULT_TIMEZONE, "local_day")
"""The metric table is partitioned by local day to match the daily report queries."""

SUMMARY_PARTITIONING = DailyPartitioning("hour_start")

SAMPLES_WITH_LINEAGE = f"{METRIC_SAMPLES}, line_id bigint"
"""Sample schema extended with the ID of the source upload line, if any."""

HOURLY_SUMMARY = (
    "group_name string, metric string, hour_start timestamp, samples bigint, uploaded bigint, "
    "min_value bigint, max_value bigint, sum_value decimal(38,0)"
)

SAMPLE_KEY = (*SERIES_KEYS, "ts")
"""The upsert key for uploaded lines, and the sort order in which samples compress best."""


@dataclass(frozen=True)
class LoadReport:
    lines_read: int
    lines_refused: int


def scan_metrics(
    source: Table,
    start: Instant | None = None,
    end: Instant | None = None,
    groups: Iterable[str] | None = None,
    metric: str | None = None,
) -> DataFrame:
    """Read samples from a metric table, pushing all given filters down to storage."""
    return filter_series(
        filter_groups(source.read_period("ts", start, end), groups), None, metric
    )


def quarantine_lines(lines: DataFrame, quarantine: Table) -> None:
    """Quarantine invalid lines in full with their rejection reason, skipping any already stored."""
    quarantine.append_new(filter_rejected(check_uploads(lines)), ["line_id"])


def reload_metrics(lines: DataFrame, target: Table, quarantine: Table) -> LoadReport:
    """Create the metric table if it does not exist and overwrite it with the valid lines."""
    target.create()
    with _validate_and_quarantine(lines, quarantine) as (valid_df, report):
        target.replace(valid_df)
    return report


def upsert_metrics(
    lines: DataFrame, target: VersionedFolder, quarantine: Table
) -> LoadReport:
    """Upsert corrections and new samples, rewriting only the affected daily partitions.

    The latest line received for a series and timestamp replaces all stored rows with that key, even
    if its value is null. The merge is atomic and idempotent.
    """
    with _validate_and_quarantine(lines, quarantine) as (valid_df, report):
        latest_df = top_k(valid_df, SAMPLE_KEY, ["-received_at", "-line_id"], 1)
        with pinned(latest_df.select(target.schema.names)) as samples:
            target.upsert(samples, SAMPLE_KEY, together=[*SERIES_KEYS, utc_hour()])
    return report


def hourly_summary(samples: DataFrame) -> DataFrame:
    """Build the initial rows of an `HOURLY_SUMMARY` table, one per series and UTC hour."""
    hourly = samples.groupBy(*SERIES_KEYS, utc_hour()).agg(*summary_columns())
    return hourly.withColumn("uploaded", lit(0))


def refresh_hourly_summary(
    lines: DataFrame, load_id: str, summary: VersionedFolder, quarantine: Table
) -> LoadReport | None:
    """Incrementally merge a load into the stored summary without rescanning existing samples.

    The load ID is committed atomically with its rows. Replaying a load that was already applied is
    a no-op and returns None.
    """

    def merge_summaries(existing: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = existing.unionByName(updates).groupBy(*SERIES_KEYS, "hour_start")
        return grouped.agg(
            *merged_summary_columns(), F.sum("uploaded").alias("uploaded")
        )

    idempotency_key = IdempotencyKey(f"load {load_id}")
    if summary.holds(idempotency_key):
        log.info("load %s was already applied", load_id)
        return None
    with _validate_and_quarantine(lines, quarantine) as (valid_df, report):
        updates = hourly_summary(valid_df).withColumn("uploaded", col("samples"))
        summary.merge(updates, merge_summaries, idempotency_key)
    return report


@contextmanager
def _validate_and_quarantine(
    lines: DataFrame, quarantine: Table
) -> Iterator[tuple[DataFrame, LoadReport]]:
    """Parse and validate lines once, quarantine invalid ones, and yield the rest with a report."""
    observation = Observation()
    counts = [count("*").alias("lines_read"), count("reason").alias("lines_refused")]
    with pinned(check_uploads(lines).observe(observation, *counts)) as checked_df:
        report = LoadReport(**observation.get)
        log.info("%d lines read, %d refused", report.lines_read, report.lines_refused)
        if report.lines_refused:
            quarantine.append_new(filter_rejected(checked_df), ["line_id"])
        yield filter_accepted(checked_df), report
