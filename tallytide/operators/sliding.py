"""Linear-time trailing window aggregates over irregularly spaced samples.

Spark recomputes a sliding range frame for every row, which is fine for sparse series but quadratic
for dense ones. Dense series are split into time blocks instead, so each window consists of a suffix
of its first block, some full blocks, and a prefix of its last block. Prefixes and suffixes are
running aggregates, and the blocks are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from math import gcd

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    greatest,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tallytide.functions.numbers import (
    floor_to,
    combine_high_low_bits,
    split_high_low_bits,
)
from tallytide.functions.times import micros
from tallytide.operators.crowding import (
    SkewSplit,
    detect_skewed_keys,
    get_skew_threshold,
)
from tallytide.operators.joins import null_safe_join

_SUM_COLUMNS = ("samples", "high", "low")
_AGG_FUNCTIONS = {**dict.fromkeys(_SUM_COLUMNS, F.sum), "peak": F.max}

_MAX_FRAME_ROWS = 1_000
_BLOCKS_PER_WINDOW = 60


def trailing_stats(
    samples: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """Compute samples, mean_value and max_value over (ts - duration, ts] per key and distinct ts."""
    length = micros(duration)
    high, low = split_high_low_bits("value")
    rows = samples.select(
        *keys,
        unix_micros("ts").alias("at"),
        lit(1).alias("samples"),
        high.alias("high"),
        low.alias("low"),
        col("value").alias("peak"),
    )
    threshold = min(_MAX_FRAME_ROWS, get_skew_threshold(rows.sparkSession))
    is_dense = detect_skewed_keys(rows, keys, threshold, per=[floor_to("at", length)])
    strategies = [
        partial(func, keys=keys, length=length)
        for func in (_aggregate_by_frame, _aggregate_by_blocks)
    ]
    windows = SkewSplit.by(rows, is_dense).apply(*strategies).union()
    return windows.select(
        *keys,
        timestamp_micros("at").alias("ts"),
        "samples",
        (combine_high_low_bits("high", "low") / col("samples")).alias("mean_value"),
        col("peak").alias("max_value"),
    )


def _aggregate_by_frame(rows: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    series_window = Window.partitionBy(*keys).orderBy("at")
    is_duplicate = lag("at").over(series_window).eqNullSafe(col("at"))
    frame = series_window.rangeBetween(1 - length, 0)
    windows = rows.withColumns({**_window_aggregates(frame), "repeated": is_duplicate})
    return windows.filter(~col("repeated")).drop("repeated")


def _aggregate_by_blocks(
    rows: DataFrame, keys: Sequence[str], length: int
) -> DataFrame:
    width = length // gcd(length, _BLOCKS_PER_WINDOW)
    point_aggs = [
        agg_func(name).alias(name) for name, agg_func in _AGG_FUNCTIONS.items()
    ]

    # Emit each point twice: when it enters the window and when it leaves. The points that have
    # yet to leave during a block form the suffix of the block one window length earlier.
    is_leaving = col("leaving")
    block_start = floor_to("at", width)
    # Set the partition count, or Spark would coalesce these narrow rows into fewer, larger sorts.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = (
        rows.groupBy(*keys, "at")
        .agg(*point_aggs)
        .withColumn("leaving", explode(lit([False, True])))
        .withColumn("at", col("at") + when(is_leaving, length).otherwise(0))
        .repartition(num_partitions, block_start, *keys)
        .withColumn("block", block_start)
    )
    block_window = Window.partitionBy("block", *keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    windows = (
        points.withColumns(
            _window_aggregates(
                block_window.orderBy(desc("at"), is_leaving), "other_", is_leaving
            )
        )
        .filter(~is_leaving)
        .withColumns(_window_aggregates(block_window.orderBy("at")))
        .transform(_merge_partial_aggregates)
    )
    if width < length:
        # Block totals reuse the same shuffle, which avoids rescanning the input.
        block_aggs = [
            agg_func(when(~is_leaving, col(name))).alias(name)
            for name, agg_func in _AGG_FUNCTIONS.items()
        ]
        blocks = points.groupBy("block", *keys).agg(
            *block_aggs, bool_or(~is_leaving).alias("sampled")
        )
        blocks = blocks.filter("sampled").drop("sampled")
        interior_frame = (
            Window.partitionBy(*keys)
            .orderBy("block")
            .rangeBetween(width - length, -width)
        )
        full_blocks = blocks.withColumns(
            _window_aggregates(interior_frame, "other_")
        ).drop(*_AGG_FUNCTIONS)
        windows = _merge_partial_aggregates(
            null_safe_join(windows, full_blocks, ["block", *keys], "left")
        )
    return windows.drop("block", "leaving")


def _window_aggregates(
    window: WindowSpec, prefix: str = "", condition: Column | None = None
) -> dict[str, Column]:
    return {
        prefix
        + name: agg_func(
            name if condition is None else when(condition, col(name))
        ).over(window)
        for name, agg_func in _AGG_FUNCTIONS.items()
    }


def _merge_partial_aggregates(windows: DataFrame) -> DataFrame:
    """Merge the nullable `other_` partial aggregates into the main aggregate columns."""
    sums = {name: col(name) + zeroifnull(f"other_{name}") for name in _SUM_COLUMNS}
    merged = windows.withColumns({**sums, "peak": greatest("peak", "other_peak")})
    return merged.drop(*[f"other_{name}" for name in _AGG_FUNCTIONS])
