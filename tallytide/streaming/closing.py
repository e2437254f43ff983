"""Finalize the periods of a fact stream, for consumers that need append-only output.

Spark's built-in watermark advances once per batch, so batch size would determine which facts in a
backlog are late. Here the watermark advances per file, in order of arrival.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    broadcast,
    col,
    concat,
    flatten,
    floor,
    get,
    greatest,
    lit,
    sort_array,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tallytide.functions.numbers import floor_to
from tallytide.functions.times import EPOCH_LIMIT, HOUR, SECOND
from tallytide.operators.filters import in_period
from tallytide.operators.ranking import top_k
from tallytide.plans.rollup_jobs import ROLLUP_PARTITIONING
from tallytide.plans.rollups import (
    HOUR_SECONDS,
    rollup_per_period,
    with_bigint_count,
    with_timestamp_bounds,
)
from tallytide.schemas import FACTS
from tallytide.sources.versioned import IdempotencyKey
from tallytide.streaming.jobs import ForeachBatchJob
from tallytide.workspace import pinned

_OPEN_SUMS_SCHEMA = (
    "from_ts bigint, to_ts bigint, group_name string, cnt decimal(38,0), facts bigint"
)
_WATERMARK_EVENTS_SCHEMA = "landed bigint, ts bigint"
_CLOSING_WRITER_ID = "closer"
_FILES_PER_BLOCK = 128


class ClosedPeriodRollups(ForeachBatchJob):
    """Appends each period's final sums exactly once. The input must be a file stream.

    A period closes once `min_events` facts have arrived with event times at least `lateness` past
    its end, so a future-dated outlier cannot close it. Its facts in later files are written to
    `dropped` as 'late'. Facts with no timestamp, or one at or after `believable_until`, are written
    there as 'undated'. Results are independent of batch size and processing time.
    """

    INPUT = "source_facts"
    SCHEMA = "from_ts timestamp, to_ts timestamp, group_name string, cnt bigint, facts bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_seconds: int = HOUR_SECONDS,
        lateness: timedelta = 2 * HOUR,
        min_events: int = 10,
        believable_until: int = EPOCH_LIMIT,
    ):
        super().__init__(spark, folder)
        self.period_seconds = period_seconds
        self.lateness = lateness
        self.witnesses = min_events
        self.believable_until = min(believable_until, EPOCH_LIMIT)
        self.table = self._table("table", self.SCHEMA, ROLLUP_PARTITIONING)
        self.dropped = self._table("dropped", f"{FACTS}, reason string")
        self._open = self._table("open", _OPEN_SUMS_SCHEMA)
        self._newest = self._table("newest", _WATERMARK_EVENTS_SCHEMA)

    def apply(self, batch_df: DataFrame, commit_key: IdempotencyKey) -> None:
        has_valid_ts = in_period("ts", 0, self.believable_until)
        latest_df = top_k(
            batch_df.filter(has_valid_ts), ["landed"], ["-ts"], self.witnesses
        )
        period_end = floor_to("ts", self.period_seconds) + self.period_seconds
        is_late = period_end <= greatest("closed", lit(self._closed_until()))
        drop_reason = when(~has_valid_ts, "undated").when(is_late, "late")
        with pinned(
            self._newest.read().union(latest_df.select("landed", "ts"))
        ) as events_df:
            watermarks_df = broadcast(self._limits(events_df))
            flagged_df = batch_df.join(watermarks_df, "landed", "left").withColumn(
                "reason", drop_reason
            )
            self.dropped.append(flagged_df.filter("reason IS NOT NULL"), commit_key)
            sums_df = rollup_per_period(
                flagged_df.filter("reason IS NULL"), self.period_seconds
            )
            self._open.append(sums_df, commit_key)
            state_df = top_k(
                _with_latest_arrival_flag(events_df),
                ["last"],
                ["-ts", "landed"],
                self.witnesses,
            )
            self._newest.replace(
                state_df.select("landed", "ts").coalesce(1), commit_key
            )
        self._close(caught_up=False)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        super().catch_up(stream_df)
        self._close(caught_up=True)
        return self.result()

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        arrival_time = unix_micros("_metadata.file_modification_time")
        return super()._writer(stream_df.withColumn("landed", arrival_time))

    def _close(self, caught_up: bool) -> None:
        events_df = self._newest.read()
        if not caught_up:
            # Exclude the latest arrival time: the next batch may contain more files that share it.
            events_df = _with_latest_arrival_flag(events_df).filter(~col("last"))
        prev_watermark = self._closed_until()
        watermark = events_df.agg(self._closed_by(array_agg("ts"))).first()[0]
        if watermark > prev_watermark:
            sums_df, to_ts = self._open.read(), col("to_ts")
            closed_df = sums_df.filter((to_ts > prev_watermark) & (to_ts <= watermark))
            closed_df = closed_df.groupBy("from_ts", "to_ts", "group_name").agg(
                F.sum("cnt").alias("cnt"), F.sum("facts").alias("facts")
            )
            self.table.append(
                with_timestamp_bounds(with_bigint_count(closed_df)),
                IdempotencyKey(_CLOSING_WRITER_ID, watermark),
            )
            self._open.replace(sums_df.filter(to_ts > watermark))

    def _closed_until(self) -> int:
        return self.table.last_number(_CLOSING_WRITER_ID) or 0

    def _limits(self, events_df: DataFrame) -> DataFrame:
        """Return the watermark (`closed`) set by earlier files for each arrival time (`landed`).

        The latest event times are accumulated within blocks of files and across blocks, which
        avoids sorting the event times of all preceding files for every file.
        """

        def get_latest_preceding(window: WindowSpec) -> Column:
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return self._latest(flatten(array_agg("times").over(preceding)))

        files_df = events_df.groupBy("landed").agg(
            self._latest(array_agg("ts")).alias("times")
        )
        row_number = F.row_number().over(Window.orderBy("landed"))
        files_df = files_df.withColumn("block", floor(row_number / _FILES_PER_BLOCK))
        block_times = self._latest(flatten(array_agg("times"))).alias("times")
        prior_block_times = get_latest_preceding(Window.orderBy("block")).alias(
            "carried"
        )
        blocks_df = (
            files_df.groupBy("block")
            .agg(block_times)
            .select("block", prior_block_times)
        )
        prior_times = concat(
            "carried",
            get_latest_preceding(Window.partitionBy("block").orderBy("landed")),
        )
        watermark = self._closed_by(prior_times).alias("closed")
        return files_df.join(blocks_df, "block").select("landed", watermark)

    def _latest(self, event_times: Column) -> Column:
        return F.slice(sort_array(event_times, asc=False), 1, self.witnesses)

    def _closed_by(self, event_times: Column) -> Column:
        """Return the end of the last period closed by `event_times`, or 0 if there are too few."""
        watermark = (
            get(self._latest(event_times), self.witnesses - 1) - self.lateness // SECOND
        )
        return zeroifnull(floor_to(watermark, self.period_seconds))


def _with_latest_arrival_flag(events_df: DataFrame) -> DataFrame:
    """Add a `last` column that is true for the facts with the latest arrival time."""
    return events_df.withColumn(
        "last", col("landed") == events_df.agg(F.max("landed")).scalar()
    )
