"""Skew-aware ordered operations per key: lag/lead, running aggregates and consecutive runs.

A window partitioned by key sends all of a key's rows to one task, so `Timeline` first counts rows
per key. Non-skewed keys use a regular window and a single shuffle. Skewed keys are split into
chunks that are processed in parallel, then combined using only one or two rows per chunk.
The task count scales with the row count, which keeps the rows per task bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, lit, struct, when

from tallytide.functions.columns import alias_columns
from tallytide.functions.times import HOUR, SECOND, bucket_start, micros, micros_between
from tallytide.operators.crowding import (
    SkewSplit,
    Transform,
    compute_skew_stats,
    detect_skewed_keys,
    in_bounded_tasks,
)
from tallytide.operators.joins import null_safe_join
from tallytide.workspace import pin

AggFunction = Callable[[str], Column]
"""An aggregate function that can merge its own partial results, such as sum or max."""

_CHUNK_COL = "_chunk"


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, split into non-skewed and skewed parts.

    The `order` columns must be non-null, start with the time column, and be unique within a key;
    call `per_instant` first to merge any duplicates. `chunk` must be non-decreasing in that order.
    `in_ordinary` and `in_crowded` are the non-skewed and skewed row counts, if known.
    """

    parts: SkewSplit
    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column
    in_ordinary: int = 0
    in_crowded: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = ("ts",),
        chunk: Column | None = None,
        costly: bool = False,
    ) -> Timeline:
        """Build a timeline by counting rows per key and separating the skewed keys.

        Chunks default to hours, or to seconds within an hour that is itself skewed. Combining
        chunks reads the input several times, so set `costly` to materialize a skewed input first.
        """
        is_skewed, *counts = compute_skew_stats(df, keys)
        parts = SkewSplit.by(
            pin(df) if costly and is_skewed is not None else df, is_skewed
        )
        if chunk is None:
            chunk = bucket_start(order[0], HOUR)
            is_skewed_hour = (
                None
                if parts.crowded is None
                else detect_skewed_keys(parts.crowded, [*keys, chunk])
            )
            if is_skewed_hour is not None:
                chunk = when(is_skewed_hour, bucket_start(order[0], SECOND)).otherwise(
                    chunk
                )
        return cls(parts, keys, order, chunk, *counts)

    def rows(self) -> DataFrame:
        return self.parts.union()

    def transform(
        self, func: Transform, order: Sequence[str] | None = None
    ) -> Timeline:
        """Apply a row-wise transformation, optionally refining the sort order."""
        return replace(self._apply(func, func), order=order or self.order)

    def per_instant(self, **aggregates: Column) -> Timeline:
        """Aggregate rows with the same key and order values into one row."""

        def aggregate(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.keys, *self.order).agg(*alias_columns(aggregates))

        # Non-skewed keys share one shuffle with the downstream window. Duplicates in skewed
        # keys are partially aggregated before the shuffle.
        return self._apply(
            lambda df: aggregate(self._by_key(df.repartition(*self.keys))), aggregate
        )

    def with_previous(self, input_col: str, output_col: str) -> Timeline:
        """Add the per-key lag of `input_col`, which must be non-null, as `output_col`."""
        return self._with_neighbour(input_col, output_col, 1)

    def with_next(self, input_col: str, output_col: str) -> Timeline:
        """Add the per-key lead of `input_col`, which must be non-null, as `output_col`."""
        return self._with_neighbour(input_col, output_col, -1)

    def running(self, agg_func: AggFunction, *columns: str) -> Timeline:
        """Replace each column with its running aggregate per key, including the current row."""

        def build_running_aggs(
            window: WindowSpec, frame_end: int = Window.currentRow
        ) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {name: agg_func(name).over(frame) for name in columns}

        def aggregate_by_chunk(df: DataFrame) -> DataFrame:
            df = df.withColumn(_CHUNK_COL, self.chunk)
            totals = df.groupBy(*self.keys, _CHUNK_COL).agg(
                *[agg_func(c).alias(c) for c in columns]
            )
            totals_window = Window.partitionBy(*self.keys).orderBy(_CHUNK_COL)
            # Seed each chunk with a row aggregating all earlier chunks. Its null time sorts first.
            seed_rows = totals.withColumns(build_running_aggs(totals_window, -1))
            return (
                df.unionByName(seed_rows, allowMissingColumns=True)
                .transform(self._by_chunk)
                .withColumns(build_running_aggs(self._window(_CHUNK_COL)))
                .filter(col(self.order[0]).isNotNull())
                .drop(_CHUNK_COL)
            )

        running_aggs = build_running_aggs(self._window())
        return self._apply(
            lambda df: self._by_key(df).withColumns(running_aggs), aggregate_by_chunk
        )

    def look_up(
        self, probe_col: str, agg_func: AggFunction, *columns: str
    ) -> DataFrame:
        """Return rows flagged by `probe_col`, with per-key running aggregates as of their time.

        Aggregates include rows at the same time. Unlike other operations, this allows duplicate times.
        """
        aggregates = {name: agg_func(name) for name in columns}

        def look_up_by_window(df: DataFrame) -> DataFrame:
            running_aggs = {
                name: agg.over(self._window()) for name, agg in aggregates.items()
            }
            return self._by_key(df).withColumns(running_aggs).filter(probe_col)

        def look_up_by_join(df: DataFrame) -> DataFrame:
            per_timestamp = replace(self, parts=SkewSplit(None, df)).per_instant(
                **aggregates
            )
            cumulative = per_timestamp.running(agg_func, *columns).rows()
            return null_safe_join(
                df.filter(probe_col).drop(*columns),
                cumulative,
                [*self.keys, *self.order],
            )

        return self._apply(look_up_by_window, look_up_by_join).rows().drop(probe_col)

    def runs(
        self,
        condition: Column,
        max_gap: timedelta | None = None,
        **measures: tuple[Column, AggFunction],
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows matching `condition` (gaps and islands).

        A time gap longer than `max_gap` also ends a run. The result has the keys, `first` (the
        order columns of the run's first row), `last_at`, `length`, `closed_at` (the time of the
        row that ended the run, if any) and each measure aggregated over the run's rows.
        """
        ts = col(self.order[0])
        fields = {
            "first": (struct(*self.order), F.min),
            "last_at": (when(condition, ts), F.max),
            "length": (condition.cast("bigint"), F.sum),
            "closed_at": (when(~condition, ts), F.max),
            **{
                name: (when(condition, value), agg_func)
                for name, (value, agg_func) in measures.items()
            },
        }
        segment_cols = {name: value for name, (value, _) in fields.items()}
        aggregates = {name: agg_func(name) for name, (_, agg_func) in fields.items()}

        def merge_segments(segments: DataFrame, *extra_keys: str) -> DataFrame:
            return self._join_pieces(segments, extra_keys, max_gap, aggregates)

        def find_runs_by_key(df: DataFrame) -> DataFrame:
            return merge_segments(self._by_key(df).withColumns(segment_cols))

        def find_runs_by_chunk(df: DataFrame) -> DataFrame:
            df = self._by_chunk(df.withColumn(_CHUNK_COL, self.chunk))
            segments = merge_segments(df.withColumns(segment_cols), _CHUNK_COL).drop(
                _CHUNK_COL
            )
            is_boundary = (col("_run") == 1) | col("closed_at").isNull()
            boundary_runs = merge_segments(
                segments.filter(is_boundary).select("*", "first.*")
            )
            return segments.filter(~is_boundary).unionByName(boundary_runs)

        runs = self._apply(find_runs_by_key, find_runs_by_chunk)
        return runs.rows().filter(col("length") > 0).drop("_run")

    def _apply(self, non_skewed_func: Transform, skewed_func: Transform) -> Timeline:
        return replace(self, parts=self.parts.apply(non_skewed_func, skewed_func))

    def _by_key(self, df: DataFrame) -> DataFrame:
        # Spark skips this shuffle if an earlier step already produced the same partitioning.
        return in_bounded_tasks(df, self.in_ordinary, *self.keys)

    def _by_chunk(self, df: DataFrame) -> DataFrame:
        return in_bounded_tasks(df, self.in_crowded, *self.keys, _CHUNK_COL)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _with_neighbour(self, input_col: str, output_col: str, offset: int) -> Timeline:
        key_lag = lag(input_col, offset).over(self._window())
        chunk_window = self._window(_CHUNK_COL)

        def lag_by_chunk(df: DataFrame) -> DataFrame:
            df = self._by_chunk(df.withColumn(_CHUNK_COL, self.chunk)).select(
                "*",
                lag(input_col, offset).over(chunk_window).alias(output_col),
                lead(input_col, offset).over(chunk_window).alias("_opposite"),
            )
            is_boundary = col(output_col).isNull() | col("_opposite").isNull()
            boundary_rows = df.filter(is_boundary).withColumn(
                output_col, coalesce(output_col, key_lag)
            )
            return (
                df.filter(~is_boundary)
                .unionByName(boundary_rows)
                .drop(_CHUNK_COL, "_opposite")
            )

        return self._apply(
            lambda df: self._by_key(df).withColumn(output_col, key_lag), lag_by_chunk
        )

    def _join_pieces(
        self,
        segments: DataFrame,
        extra_keys: Sequence[str],
        max_gap: timedelta | None,
        aggregates: Mapping[str, Column],
    ) -> DataFrame:
        """Merge each run segment into the previous one if that is open and within `max_gap`."""
        window = self._window(*extra_keys)
        continues_run = lag(col("closed_at").isNull()).over(window)
        if max_gap is not None:
            gap = micros_between(lag("last_at").over(window), self.order[0])
            continues_run &= gap <= micros(max_gap)
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (
            segments.withColumn("_continues", continues_run)
            # Keep a segment with no matching rows only if it could close the previous run.
            .filter((col("length") > 0) | coalesce("_continues", lit(True)))
            .withColumn(
                "_run",
                count_if(~coalesce("_continues", lit(False))).over(running_frame),
            )
            .groupBy(*self.keys, *extra_keys, "_run")
            .agg(*alias_columns(aggregates))
        )
