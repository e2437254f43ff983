"""Streaming jobs over metric samples and uploaded lines."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallytide.concurrency import run_concurrently
from tallytide.functions import times
from tallytide.functions.picks import latest_value
from tallytide.functions.times import (
    DAY,
    DEFAULT_TIMEZONE,
    HOUR,
    MINUTE,
    micros,
    micros_between,
)
from tallytide.operators import buckets
from tallytide.operators.constraints import (
    filter_accepted,
    check_uploads,
    filter_rejected,
)
from tallytide.operators.filters import filter_non_null_samples
from tallytide.operators.grid import expand_time_grid
from tallytide.operators.joins import hint_shuffle_join, anti_join
from tallytide.operators.ranking import top_k
from tallytide.plans.metric_loads import METRIC_PARTITIONING, SUMMARY_PARTITIONING
from tallytide.plans.monitoring import CPU, OVERLOAD_PERCENT
from tallytide.plans.reports import TOP_VALUES_ORDER
from tallytide.schemas import METRIC_SAMPLES, REJECTED_UPLOADS, SERIES_KEYS
from tallytide.sources.tables import DailyPartitioning
from tallytide.sources.versioned import IdempotencyKey
from tallytide.streaming.jobs import ForeachBatchJob, IncrementalAggregationJob
from tallytide.workspace import pinned


class MetricLoader(ForeachBatchJob):
    """Continuously ingests uploaded lines into an 'on_time' and a 'late' table.

    Invalid lines go to `quarantine`. Samples are deduplicated against their target table,
    regardless of how long ago they were first sent.
    """

    INPUT = "metric_uploads"

    def __init__(self, spark: SparkSession, folder: str, late_after: timedelta = HOUR):
        super().__init__(spark, folder)
        self.late_after = late_after
        self.quarantine = self._table("quarantine", REJECTED_UPLOADS)
        self.routes = {
            route: self._table(route, METRIC_SAMPLES, METRIC_PARTITIONING)
            for route in ("on_time", "late")
        }

    def apply(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        is_late = micros_between("ts", "received_at") > micros(self.late_after)
        with pinned(check_uploads(batch_df)) as checked_df:
            self.quarantine.append(filter_rejected(checked_df), idempotency_key)
            valid_df = filter_accepted(checked_df)
            route_dfs = {
                "late": valid_df.filter(is_late),
                "on_time": valid_df.filter(~is_late),
            }
            run_concurrently(
                self.spark,
                lambda route: self.routes[route].append_missing(
                    route_dfs[route], idempotency_key
                ),
                route_dfs,
            )

    def result(self) -> DataFrame:
        route_dfs = [
            table.read().select(lit(route).alias("route"), "*")
            for route, table in self.routes.items()
        ]
        return reduce(DataFrame.union, route_dfs)


class HourlyAggregates(IncrementalAggregationJob):
    """Maintains the count, sum, min and max of each series per UTC hour."""

    INPUT = "metric_samples"
    SCHEMA = (
        "group_name string, metric string, hour_start timestamp, samples bigint, "
        "sum_value decimal(38,0), min_value bigint, max_value bigint"
    )
    BY_DAY = SUMMARY_PARTITIONING

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*SERIES_KEYS, times.utc_hour()).agg(
            *buckets.summary_columns()
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEYS, "hour_start").agg(
            *buckets.merged_summary_columns()
        )


class TopValues(IncrementalAggregationJob):
    """Maintains the all-time top `k` values of each series, breaking ties by timestamp."""

    INPUT = "metric_samples"
    SCHEMA = "group_name string, metric string, place int, ts timestamp, value bigint"

    def __init__(self, spark: SparkSession, folder: str, k: int = 3):
        super().__init__(spark, folder)
        self.k = k

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return top_k(
            filter_non_null_samples(batch_df), SERIES_KEYS, TOP_VALUES_ORDER, self.k
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return self.summarise(df.drop("place"))


class LatestValues(IncrementalAggregationJob):
    """Maintains the latest value of each series. Older samples and nulls never overwrite it."""

    INPUT = "metric_samples"
    SCHEMA = "group_name string, metric string, last_seen timestamp, value_ts timestamp, value bigint"

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        value_ts = when(col("value").isNotNull(), col("ts")).alias("value_ts")
        samples_df = batch_df.select(
            *SERIES_KEYS, col("ts").alias("last_seen"), value_ts, "value"
        )
        return self.combine(samples_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEYS).agg(
            F.max("last_seen").alias("last_seen"),
            F.max("value_ts").alias("value_ts"),
            latest_value("value_ts").alias("value"),
        )


class HostSessions(ForeachBatchJob):
    """Sessionizes each host's samples by inactivity gap. A late sample can merge two sessions."""

    INPUT = "metric_samples"
    SCHEMA = (
        "group_name string, started_at timestamp, ended_at timestamp, samples bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, max_pause: timedelta = 30 * MINUTE
    ):
        super().__init__(spark, folder)
        self.max_pause = max_pause
        self.table = self._table("table", self.SCHEMA, DailyPartitioning("ended_at"))

    def apply(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        partial_sessions_df = self._pieces(batch_df)
        days = (
            self._days_to_rewrite(partial_sessions_df) if self.table.days() else set()
        )
        sessions_df = self._joined(
            self.table.read_days(days).unionByName(partial_sessions_df)
        )
        self.table.replace_days(days, sessions_df, idempotency_key)

    def result(self) -> DataFrame:
        return self.table.read()

    def _pieces(self, batch_df: DataFrame) -> DataFrame:
        # Samples in the same `max_pause` bucket always share a session. Pre-aggregating by bucket
        # caps a high-volume host at one row per time bucket.
        bucket = times.bucket_start("ts", self.max_pause).alias("bucket")
        partial_sessions_df = batch_df.groupBy("group_name", bucket).agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("samples"),
        )
        return partial_sessions_df.drop("bucket")

    def _joined(self, df: DataFrame) -> DataFrame:
        host_window = Window.partitionBy("group_name").orderBy("started_at")
        max_prev_end = F.max("ended_at").over(
            host_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(
                "opens",
                micros_between(max_prev_end, "started_at") > micros(self.max_pause),
            )
            .withColumn("session", count_if("opens").over(host_window))
            .groupBy("group_name", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("samples").alias("samples"),
            )
        )

    def _days_to_rewrite(self, updates_df: DataFrame) -> set[str]:
        """Return the partitions holding each host's sessions on or near its days in the batch."""
        host_days_df = (
            self._on_each_day(updates_df, self.max_pause)
            .select("group_name", "day")
            .distinct()
        )
        earliest_days = self.table.days_of(
            host_days_df.agg(F.min("day").alias("ended_at")).dropna()
        )
        candidate_days = {
            day
            for day in self.table.days()
            for first_day in earliest_days
            if day >= first_day
        }
        existing_df = self._on_each_day(
            self.table.read_days(candidate_days), timedelta(0)
        )
        return self.table.days_of(
            existing_df.join(host_days_df, ["group_name", "day"], "left_semi")
        )

    @staticmethod
    def _on_each_day(sessions_df: DataFrame, margin: timedelta) -> DataFrame:
        first_day = times.bucket_start(times.add_duration("started_at", -margin), DAY)
        return expand_time_grid(
            sessions_df, first_day, times.add_duration("ended_at", margin), DAY, "day"
        )


class HourlyIncrements(IncrementalAggregationJob):
    """Maintains the hourly increment report for all series.

    The table stores each hour's level, and deltas are computed on read. A late sample therefore
    writes one row but updates both its own hour and the next sampled one, however large the gap.
    """

    INPUT = "metric_samples"
    SCHEMA = "group_name string, metric string, hour_start timestamp_ntz, level bigint"
    BY_DAY = DailyPartitioning("hour_start", name="local_day")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone: str = DEFAULT_TIMEZONE,
        pick: str = "min",
    ):
        super().__init__(spark, folder)
        self.zone = zone
        self.pick = pick

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return buckets.bucket_extreme(batch_df, "hour", self.zone, self.pick)

    def combine(self, df: DataFrame) -> DataFrame:
        level = buckets.EXTREME_AGGREGATES[self.pick]("level").alias("level")
        return df.groupBy(*SERIES_KEYS, "hour_start").agg(level)

    def result(self) -> DataFrame:
        return buckets.project_increment(buckets.with_previous_bucket(super().result()))


class OverloadAlerts(ForeachBatchJob):
    """Emits an alert when a minute of CPU overload is followed by one with a long queue.

    The two minutes may arrive out of order and arbitrarily late. Each pair alerts exactly once.
    """

    INPUT = "metric_samples"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        long_queue: int = 100,
        within: timedelta = 15 * MINUTE,
    ):
        super().__init__(spark, folder)
        self.long_queue = long_queue
        self.within = within
        self.minutes = self._table(
            "minutes",
            "group_name string, minute timestamp, hot boolean",
            DailyPartitioning("minute"),
        )
        self.alerts = self._table(
            "table", "group_name string, hot_minute timestamp, queue_minute timestamp"
        )

    def apply(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        metric, value = col("metric"), col("value")
        is_overloaded = (metric == CPU) & (value >= OVERLOAD_PERCENT)
        has_long_queue = (metric == "queue_len") & (value >= self.long_queue)
        minute = times.bucket_start("ts", MINUTE).alias("minute")
        flagged_df = batch_df.filter(is_overloaded | has_long_queue).select(
            "group_name", minute, is_overloaded.alias("hot")
        )

        with pinned(flagged_df.distinct()) as flagged_df:
            existing_df = self.minutes.read_around(
                self._spread(flagged_df, -self.within, "minute")
            )
            new_df = anti_join(flagged_df, existing_df, flagged_df.columns)
            alerts_df = self._pairs(new_df, existing_df.union(new_df)).union(
                self._pairs(existing_df, new_df)
            )
            # Commit alerts first: a replay must see these minutes as new, or both writes committed.
            self.alerts.append(alerts_df, idempotency_key)
            self.minutes.append(new_df, idempotency_key)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _spread(
        self, minutes_df: DataFrame, start_offset: timedelta, output_col: str
    ) -> DataFrame:
        """Explode each minute, renamed hot_minute, over offsets from `start_offset` to `within`."""
        start, end = (
            times.add_duration("hot_minute", offset)
            for offset in (start_offset, self.within)
        )
        anchors_df = minutes_df.withColumnRenamed("minute", "hot_minute")
        return expand_time_grid(anchors_df, start, end, MINUTE, output_col)

    def _pairs(self, earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
        candidates_df = self._spread(
            earlier_df.filter("hot").drop("hot"), timedelta(0), "queue_minute"
        )
        long_queue_df = later_df.filter("NOT hot").select(
            "group_name", col("minute").alias("queue_minute")
        )
        return hint_shuffle_join(candidates_df).join(
            long_queue_df, ["group_name", "queue_minute"]
        )
