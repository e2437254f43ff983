"""Streaming rollups of polled API responses and of facts."""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_seconds,
)

from tallytide.functions.numbers import floor_to
from tallytide.operators.constraints import (
    filter_accepted,
    check_rollup,
    filter_rejected,
)
from tallytide.operators.crowding import in_bounded_tasks
from tallytide.operators.filters import filter_complete_facts, in_period
from tallytide.plans import rollups
from tallytide.plans.rollup_jobs import ROLLUP_PARTITIONING
from tallytide.plans.rollups import (
    HOUR_SECONDS,
    with_bigint_count,
    with_timestamp_bounds,
)
from tallytide.schemas import REJECTED_ROLLUPS, STORED_ROLLUPS
from tallytide.sources.dataset import ensure_min_partitions
from tallytide.sources.tables import DailyPartitioning, Table
from tallytide.sources.versioned import IdempotencyKey
from tallytide.streaming.jobs import ForeachBatchJob, IncrementalAggregationJob
from tallytide.workspace import pinned

RESPONSE_ROLLUPS_SCHEMA = f"response_id bigint, {STORED_ROLLUPS}"

_PERIOD_COLUMNS = ("from_ts", "to_ts", "group_name")
_WINDOWS_PER_BLOCK = 96


class ResponseRollups(ForeachBatchJob):
    """Recurring job that rolls up each response as it arrives and appends the rows to a table.

    A failed poll adds no rows and does not stop the job. Rows that violate the table's constraints
    go to `refusals` with a rejection reason.

    `target` may be any table with `RESPONSE_ROLLUPS_SCHEMA`, including a database table. One without
    response_id also works, but may receive a duplicate batch after a crash.
    """

    INPUT = "api_responses"

    def __init__(self, spark: SparkSession, folder: str, target: Table | None = None):
        super().__init__(spark, folder)
        self.target = target or self._table(
            "table", RESPONSE_ROLLUPS_SCHEMA, ROLLUP_PARTITIONING
        )
        self.refusals = self._table(
            "refusals", f"response_id bigint, {REJECTED_ROLLUPS}"
        )

    def apply(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        # Rejected rows are committed first, so their idempotency key identifies a replayed batch.
        is_replay = self.refusals.holds(idempotency_key)
        with pinned(
            check_rollup(rollups.rollup_responses(ensure_min_partitions(batch_df)))
        ) as checked_df:
            self.refusals.append(filter_rejected(checked_df), idempotency_key)
            valid_df = with_timestamp_bounds(filter_accepted(checked_df))
            if self.target in self._tables:
                self.target.append(valid_df, idempotency_key)
            elif is_replay and "response_id" in self.target.schema.names:
                self.target.append_new(valid_df, ["response_id", "group_name"])
            else:
                self.target.append(valid_df)

    def result(self) -> DataFrame:
        return self.target.read()


class SliceRollups(IncrementalAggregationJob):
    """Maintains per-group sums for each polled slice from its latest valid response.

    The latest response also writes a marker row with a null group. If the response was empty, this
    acts as a tombstone so that an older response arriving late cannot restore stale sums.
    """

    INPUT = "api_responses"
    SCHEMA = (
        "source_id bigint, from_ge bigint, to_lt bigint, group_name string, response_id bigint, "
        "cnt bigint, fetched_at timestamp"
    )
    BY_DAY = DailyPartitioning("from_ge")

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        is_countable = (
            in_period("ts", col("from_ge"), col("to_lt")) & col("cnt").isNotNull()
        )
        sums_df = rollups.sum_response_facts(
            ensure_min_partitions(batch_df),
            is_countable & col("group_name").isNotNull(),
        )
        return with_bigint_count(rollups.filter_latest_responses(sums_df)).select(
            self.table.schema.names
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return rollups.filter_latest_responses(df).distinct()

    def result(self) -> DataFrame:
        return super().result().filter(col("group_name").isNotNull()).drop("fetched_at")


class PeriodRollups(IncrementalAggregationJob):
    """Maintains per-group sums over tumbling windows. A late fact updates its own window."""

    INPUT = "source_facts"
    SCHEMA = "from_ts timestamp, to_ts timestamp, group_name string, cnt decimal(38,0), facts bigint"
    BY_DAY = ROLLUP_PARTITIONING

    def __init__(
        self, spark: SparkSession, folder: str, period_seconds: int = HOUR_SECONDS
    ):
        super().__init__(spark, folder)
        self.period_seconds = period_seconds

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return with_timestamp_bounds(
            rollups.rollup_per_period(batch_df, self.period_seconds)
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return _sum_by_period(df)

    def result(self) -> DataFrame:
        return with_bigint_count(super().result())


class SlidingRollups(PeriodRollups):
    """Maintains per-group sums over sliding windows, from facts with a non-null group and count.

    Only the short periods that make up the windows are stored, so a fact is written once rather
    than once per window. On read, periods are repartitioned by group and block of consecutive
    windows before being exploded into their windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = HOUR_SECONDS,
        slide_seconds: int = 900,
    ):
        if not 0 < slide_seconds <= window_seconds:
            raise ValueError(
                "slide_seconds must be positive and at most window_seconds"
            )
        super().__init__(spark, folder, gcd(window_seconds, slide_seconds))
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return super().summarise(filter_complete_facts(batch_df))

    def result(self) -> DataFrame:
        periods_df = self.table.read()
        slide = self.slide_seconds
        estimated_rows = periods_df.count() * self.window_seconds // slide
        period_start = col("at")
        block_start = col("block")
        window_start = col("from_ts")
        first_start = floor_to(period_start - self.window_seconds, slide) + slide
        last_start = floor_to(period_start, slide)
        block_seconds = slide * _WINDOWS_PER_BLOCK
        block_starts = sequence(
            floor_to(first_start, block_seconds), last_start, lit(block_seconds)
        )
        window_starts = sequence(
            greatest(first_start, block_start),
            least(last_start, block_start + block_seconds - 1),
            lit(slide),
        )
        windows_df = (
            periods_df.select(
                "group_name", "facts", "cnt", unix_seconds("from_ts").alias("at")
            )
            .withColumn("block", explode(block_starts))
            .transform(in_bounded_tasks, estimated_rows, "group_name", "block")
            .withColumn("from_ts", explode(window_starts))
            .withColumn("to_ts", window_start + self.window_seconds)
        )
        return with_bigint_count(
            with_timestamp_bounds(_sum_by_period(windows_df, "block"))
        )


def _sum_by_period(df: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = df.groupBy(*extra_keys, *_PERIOD_COLUMNS)
    return grouped.agg(F.sum("facts").alias("facts"), F.sum("cnt").alias("cnt")).drop(
        *extra_keys
    )
