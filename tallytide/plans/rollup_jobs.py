"""Jobs that write the rollup table. Each validates rows before writing and quarantines rejects."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from tallytide.functions.times import DAY, EPOCH
from tallytide.operators.constraints import (
    filter_accepted,
    check_rollup,
    filter_rejected,
)
from tallytide.operators.filters import (
    Bound,
    filter_dated_facts,
    filter_period,
    in_period,
    is_valid_epoch,
)
from tallytide.operators.joins import null_safe_join
from tallytide.plans import rollups
from tallytide.plans.rollups import DAY_SECONDS, HOUR_SECONDS, with_timestamp_bounds
from tallytide.schemas import STORED_ROLLUPS
from tallytide.sources.tables import DailyPartitioning, Table
from tallytide.sources.versioned import VersionedFolder
from tallytide.workspace import pinned

log = logging.getLogger(__name__)

ROLLUP_PARTITIONING = DailyPartitioning("from_ts")
"""Rollup tables and their quarantine tables are partitioned by the UTC date of the period start."""

MERGED_ROLLUPS = f"{STORED_ROLLUPS}, merge_action string"

_PERIOD_KEY = ("group_name", "from_ts", "to_ts")


@dataclass(frozen=True)
class RollupReport:
    """Row counts for a completed job. A failed job raises instead of returning a report."""

    groups_made: int
    rows_refused: int
    facts_read: int | None = None

    @property
    def rows_written(self) -> int:
        return self.groups_made - self.rows_refused

    @property
    def success(self) -> bool:
        """Whether any rows were written."""
        return self.rows_written > 0

    @property
    def outcome(self) -> str:
        """Job status: 'written', 'empty' (no rows to write) or 'refused' (all rows rejected)."""
        if self.success:
            return "written"
        return "refused" if self.groups_made else "empty"

    def summary(self) -> dict[str, int | str | bool]:
        """Return the non-null job metrics by name, for logs and CLI output."""
        names = (
            "facts_read",
            "groups_made",
            "rows_refused",
            "rows_written",
            "outcome",
            "success",
        )
        return {
            name: getattr(self, name)
            for name in names
            if getattr(self, name) is not None
        }


def append_rollup(
    batch: DataFrame, target: Table, quarantine: Table | None = None
) -> RollupReport:
    """Append valid rollups to `target` and rejected rows to `quarantine`, if provided.

    Not idempotent: the table has no key, so a rerun adds duplicates. An empty batch writes nothing.
    """
    with _validate_batch(batch) as (validated, report):
        if report.rows_refused and quarantine is not None:
            quarantine.append(filter_rejected(validated))
        if report.rows_written:
            target.append(with_timestamp_bounds(filter_accepted(validated)))
    log.info("append: %s", report.summary())
    return report


def rollup_facts(
    facts: DataFrame,
    target: Table,
    quarantine: Table | None = None,
    from_ts: Bound = None,
    to_ts: Bound = None,
    extra_keys: Sequence[str] = (),
) -> RollupReport:
    """Sum one period's facts by group in a single scan and append the result."""
    is_selected = is_valid_epoch() & in_period("ts", from_ts, to_ts)
    sums = rollups.group_sums(facts, [*extra_keys, is_selected.alias("wanted")])
    return _append_selected_sums(sums, target, quarantine)


def run_rollup(
    sources: DataFrame,
    responses: DataFrame,
    target: Table,
    quarantine: Table | None = None,
    from_ts: int | None = None,
    to_ts: int | None = None,
) -> RollupReport:
    """Roll up each source's ingested responses over its configured period and append the result.

    Failed responses are skipped, and repeated polls of a slice are deduplicated to the latest valid
    response. `from_ts` and `to_ts` further restrict each source's period.
    """
    start = greatest("from_ts", lit(from_ts).cast("bigint"))
    end = least("to_ts", lit(to_ts).cast("bigint"))
    joined = null_safe_join(
        responses, sources.select("source_id", "from_ts", "to_ts"), ["source_id"]
    )
    response_sums = rollups.sum_response_facts(
        joined, is_valid_epoch() & in_period("ts", start, end)
    )
    sums = (
        rollups.filter_latest_responses(response_sums)
        .groupBy("source_id", "wanted", "group_name")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.min("from_ts").alias("from_ts"),
            F.max("to_ts").alias("to_ts"),
            F.sum("facts").alias("facts"),
        )
    )
    return _append_selected_sums(sums, target, quarantine)


def upsert_hourly_rollups(
    facts: DataFrame, target: VersionedFolder, quarantine: VersionedFolder
) -> RollupReport:
    """Upsert hourly sums into a `MERGED_ROLLUPS` table, rewriting only affected daily partitions.

    An incoming rollup replaces all existing rows for its group and period ('updated') or is
    'inserted'. The merge is atomic, and idempotent except for merge_action.
    """
    with _validate_batch(rollups.rollup_per_period(facts, HOUR_SECONDS)) as (
        validated,
        report,
    ):
        if report.rows_refused:
            quarantine.upsert(filter_rejected(validated), _PERIOD_KEY)
        incoming = with_timestamp_bounds(filter_accepted(validated))
        target.upsert(
            _with_merge_action(incoming, target.read_around(incoming)), _PERIOD_KEY
        )
    return report


def backfill_rollups(
    facts: DataFrame,
    target: VersionedFolder,
    quarantine: VersionedFolder,
    before: date | None = None,
    facts_per_step: int = 10**9,
) -> list[date]:
    """Backfill hourly rollups for UTC days missing from the target and return the days processed.

    Whole days are batched and committed once their fact count reaches `facts_per_step`. After an
    interruption, or with a later `before`, the job resumes without recomputing completed days.
    """
    facts = filter_period(
        filter_dated_facts(facts), None, before and _day_start_epoch_seconds(before)
    )
    day_col = DailyPartitioning("ts").of(facts)
    completed_days = {date.fromisoformat(name) for name in target.days()}
    # Only one count per calendar day is collected to the driver.
    daily_counts = facts.groupBy(day_col).count().collect()
    pending_days = dict(
        sorted(row for row in daily_counts if row[0] not in completed_days)
    )

    for days in _batch_days(pending_days, facts_per_step):
        in_range = filter_period(
            facts,
            _day_start_epoch_seconds(days[0]),
            _day_start_epoch_seconds(days[-1] + DAY),
        )
        is_completed = day_col.isin(
            [day for day in completed_days if days[0] < day < days[-1]]
        )
        partitions = [day.isoformat() for day in days]
        batch = rollups.observed_per_period(
            in_range.filter(~is_completed), HOUR_SECONDS
        )
        with _validate_batch(batch) as (validated, report):
            if report.rows_refused:
                quarantine.replace_days(partitions, filter_rejected(validated))
            target.replace_days(
                partitions, with_timestamp_bounds(filter_accepted(validated))
            )
        log.info(
            "backfill of %s to %s: %s", partitions[0], partitions[-1], report.summary()
        )
    return list(pending_days)


def _append_selected_sums(
    sums: DataFrame, target: Table, quarantine: Table | None
) -> RollupReport:
    """Append the sums flagged `wanted`, counting all input facts in `facts_read`."""
    observation = Observation()
    batch = sums.observe(observation, F.sum("facts").alias("facts")).filter("wanted")
    report = append_rollup(batch, target, quarantine)
    report = replace(report, facts_read=observation.get["facts"] or 0)
    log.info("rollup: %s", report.summary())
    return report


@contextmanager
def _validate_batch(batch: DataFrame) -> Iterator[tuple[DataFrame, RollupReport]]:
    """Validate and materialize a batch, collecting row counts in the same pass."""
    observation = Observation()
    counts = [
        F.count("*").alias("groups_made"),
        F.count("reason").alias("rows_refused"),
    ]
    with pinned(check_rollup(batch).observe(observation, *counts)) as validated:
        yield validated, RollupReport(**observation.get)


def _day_start_epoch_seconds(day: date) -> int:
    return (day - EPOCH.date()).days * DAY_SECONDS


def _batch_days(
    counts_by_day: dict[date, int], facts_per_step: int
) -> Iterator[list[date]]:
    days, fact_count = [], 0
    for day, count in counts_by_day.items():
        days.append(day)
        fact_count += count
        if fact_count >= facts_per_step:
            yield days
            days, fact_count = [], 0
    if days:
        yield days


def _with_merge_action(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    existing_keys = existing.select(
        *_PERIOD_KEY, lit("updated").alias("merge_action")
    ).distinct()
    return incoming.join(existing_keys, list(_PERIOD_KEY), "left").fillna(
        {"merge_action": "inserted"}
    )
