"""Queries that aggregate facts, write the rollup table, and audit rollups, facts and polls."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallytide.operators import constraints, decoding
from tallytide.plans import (
    fact_reports,
    poll_audit,
    polled_facts,
    rollup_audit,
    rollup_jobs,
    rollups,
)
from tallytide.plans.rollup_jobs import MERGED_ROLLUPS, ROLLUP_PARTITIONING
from tallytide.schemas import REJECTED_ROLLUPS, STORED_ROLLUPS
from tallytide.sources.dataset import ensure_min_partitions, read_table
from tallytide.sources.tables import ParquetFolder, Table
from tallytide.sources.versioned import VersionedFolder
from tallytide.workspace import create_scratch_folder

PERIOD = (1754475000, 1755510000)
"""The standard period to roll up, in epoch seconds: 6 to 18 August 2025."""

BACKFILL_SPLIT_DATE = date(2025, 8, 11)

ALLOWED_LATENESS_SECONDS = (0, 10, 60, 600, 3600, 7200, 21600, 86400)
"""Candidate thresholds for how long a period accepts late data after it ends, in seconds."""


def explode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored response body into fact rows."""
    responses = _read_responses(spark, data_dir)
    return decoding.explode_payloads(responses.select("response_id", "body"))


def rollup_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each batch of facts within its own period, labelled with the observed time range."""
    requests = read_table(spark, data_dir, "rollup_requests")
    return rollups.with_bigint_count(rollups.rollup_batches(requests))


def rollup_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the facts in the standard period, labelled with the period bounds."""
    facts = read_table(spark, data_dir, "source_facts")
    return rollups.with_bigint_count(rollups.rollup_period(facts, *PERIOD))


def check_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate daily rollups against the table constraints, adding a rejection reason if any."""
    facts = read_table(spark, data_dir, "source_facts")
    checked = constraints.check_rollup(
        rollups.observed_per_period(facts, rollups.DAY_SECONDS)
    )
    return checked.select("group_name", "from_ts", "to_ts", "cnt", "reason")


def append_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the standard period, an empty period and a replay of the first to a table copy."""
    facts = read_table(spark, data_dir, "source_facts")
    target, rejects_table = _copy_rollup_table(spark, data_dir)
    start, end = PERIOD
    for period in ((start, end), (end, end), (start, end)):
        rollup_jobs.append_rollup(
            rollups.rollup_observed(facts, *period), target, rejects_table
        )
    return target.read()


def run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each source's responses once and append the results to a copy of the rollup table."""
    target, rejects_table = _copy_rollup_table(spark, data_dir)
    rollup_jobs.run_rollup(
        *_read_sources_and_responses(spark, data_dir), target, rejects_table
    )
    return target.read()


def rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all hourly rollups in two runs into a table partitioned by day."""
    facts = read_table(spark, data_dir, "source_facts")
    target, rejects_table = _create_partitioned_tables(spark, STORED_ROLLUPS)
    rollup_jobs.backfill_rollups(
        facts, target, rejects_table, before=BACKFILL_SPLIT_DATE
    )
    rollup_jobs.backfill_rollups(facts, target, rejects_table)
    stored_rollups = target.read()
    return stored_rollups.select(ROLLUP_PARTITIONING.of(stored_rollups), "*")


def rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed hourly sums into a copy of the rollup table."""
    target, rejects_table = _create_partitioned_tables(spark, MERGED_ROLLUPS)
    stored_rollups = read_table(spark, data_dir, "stored_rollups")
    target.replace(stored_rollups.withColumn("merge_action", lit("kept")))
    rollup_jobs.upsert_hourly_rollups(
        read_table(spark, data_dir, "source_facts"), target, rejects_table
    )
    return target.read()


def rollup_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated rollup table, flagging periods with conflicting counts."""
    schema = f"{STORED_ROLLUPS}, copies bigint, conflicting boolean"
    target = ParquetFolder(
        spark, create_scratch_folder(spark, "rollups") / "compacted", schema
    )
    target.replace(
        rollup_audit.compact_rollups(read_table(spark, data_dir, "stored_rollups"))
    )
    return target.read()


def rollup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored rollup against the source facts for its period."""
    stored_rollups = read_table(spark, data_dir, "stored_rollups")
    return rollup_audit.reconcile_rollups(
        stored_rollups, read_table(spark, data_dir, "source_facts")
    )


def rollup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous time ranges covered by each group's rollups, and their overlaps."""
    return rollup_audit.rollup_coverage(read_table(spark, data_dir, "stored_rollups"))


def rollup_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored rollups by day, week and month."""
    return rollup_audit.calendar_totals(read_table(spark, data_dir, "stored_rollups"))


def top_groups_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten groups per day, with the remaining groups aggregated into one row."""
    return fact_reports.top_groups_daily(read_table(spark, data_dir, "source_facts"))


def group_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's daily sum, running total, rolling 7-day aggregate and weekly change."""
    return fact_reports.group_daily_trend(read_table(spark, data_dir, "source_facts"))


def group_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a group name that split its totals across multiple keys."""
    return fact_reports.group_name_variants(read_table(spark, data_dir, "source_facts"))


def fact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the facts that a rollup would drop, skip or double-count, per group."""
    return fact_reports.fact_quality(read_table(spark, data_dir, "source_facts"))


def lateness_allowance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the facts and hourly rollups that each lateness threshold would lose, per day."""
    return fact_reports.late_arrival_losses(
        read_table(spark, data_dir, "fact_arrivals"), ALLOWED_LATENESS_SECONDS
    )


def merge_polled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all polls into one fact table, using the latest valid response for each second."""
    target = VersionedFolder(
        spark, create_scratch_folder(spark, "facts").path, polled_facts.POLLED_FACTS
    )
    polled_facts.merge_polled_facts(_read_responses(spark, data_dir), target)
    return target.read()


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's outcome with its input row count and output group count."""
    return poll_audit.poll_outcomes(_read_responses(spark, data_dir))


def poll_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges that must be refetched for each source."""
    return poll_audit.coverage_gaps(*_read_sources_and_responses(spark, data_dir))


def response_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in group sums between polls of the same slice."""
    return poll_audit.response_revisions(_read_responses(spark, data_dir))


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timeouts, errors, invalid payloads and latency per source and day."""
    return poll_audit.source_health(*_read_sources_and_responses(spark, data_dir))


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consecutive poll failures for each source and when it recovered."""
    return poll_audit.source_outages(_read_responses(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types each source sends, and when they were first seen."""
    return poll_audit.payload_field_profile(_read_responses(spark, data_dir))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "api_responses"))


def _read_sources_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "api_sources"), _read_responses(spark, data_dir)


def _copy_rollup_table(spark: SparkSession, data_dir: str) -> tuple[Table, Table]:
    folder = create_scratch_folder(spark, "rollups")
    target = ParquetFolder(spark, folder / "table", STORED_ROLLUPS)
    target.replace(read_table(spark, data_dir, "stored_rollups"))
    return target, ParquetFolder(spark, folder / "refusals", REJECTED_ROLLUPS)


def _create_partitioned_tables(
    spark: SparkSession, schema: str
) -> tuple[VersionedFolder, VersionedFolder]:
    folder = create_scratch_folder(spark, "rollups")
    return (
        VersionedFolder(spark, folder / "table", schema, ROLLUP_PARTITIONING),
        VersionedFolder(
            spark, folder / "refusals", REJECTED_ROLLUPS, ROLLUP_PARTITIONING
        ),
    )
