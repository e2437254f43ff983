"""Aggregation over many arbitrary, overlapping periods without a range join.

A range join multiplies a hot key's rows by its periods. Both approaches here scale with the
number of rows plus periods instead:

* Sums are computed as the difference between the running totals at a period's two boundaries.
* Min, max and top-k cannot be subtracted. Each period is split into a few aligned blocks, each
  block is aggregated once, and the block summaries are merged per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    lit,
    sequence,
    stack,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tallytide.functions.numbers import ceil_to, exact, floor_div, floor_to
from tallytide.functions.times import DAY, HOUR, MINUTE, SECOND, micros
from tallytide.operators.joins import null_safe_join, hint_shuffle_join
from tallytide.operators.timeline import Timeline
from tallytide.workspace import pin

BLOCK_KEYS = ("block_width", "block_start")
"""The columns that identify a block, both in microseconds."""

# From a day down to one microsecond; each width is a multiple of the next.
_BLOCK_WIDTHS = [*map(micros, (DAY, HOUR, 15 * MINUTE, MINUTE, SECOND)), 10_000, 100, 1]


def sum_over_periods(
    periods: DataFrame, values: DataFrame, keys: Sequence[str], chunk_length: int
) -> DataFrame:
    """Compute each distinct period's value count (`terms`) and exact sum (`total`, null if empty).

    Times are integers in any consistent unit. `periods` has the keys and `start` <= `end`, with
    `end` exclusive; `values` has the keys, `at` and a non-null `value`. Skewed keys are split into
    chunks of `chunk_length`.
    """
    boundaries = stack(lit(2), col("start") - 1, lit(-1), col("end") - 1, lit(1))
    probes = periods.select(
        "*", boundaries.alias("at", "sign"), lit(True).alias("probe")
    )
    terms = values.select(
        *keys, "at", lit(1).alias("terms"), exact("value").alias("total")
    )
    events = probes.drop("start", "end").unionByName(terms, allowMissingColumns=True)
    timeline = Timeline.of(
        events, keys, ["at"], floor_div("at", chunk_length), costly=True
    )

    running_totals = timeline.look_up("probe", F.sum, "terms", "total")
    signed_sums = [
        F.sum(col(name) * col("sign")).alias(name) for name in ("terms", "total")
    ]
    sums = running_totals.groupBy(periods.drop("start", "end").columns).agg(
        *signed_sums
    )
    total = when(col("terms") > 0, col("total"))
    return sums.withColumns({"terms": zeroifnull("terms"), "total": total})


def split_periods_into_blocks(
    periods: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Explode each period [start, end) into the largest aligned blocks that cover it exactly."""
    start_us = unix_micros(start_col)
    end_us = unix_micros(end_col)
    width = col("block_width")
    parent_width = col("_wider")
    width_pairs = [
        struct(*[lit(size).cast("bigint") for size in pair])
        for pair in zip(_BLOCK_WIDTHS, [None, *_BLOCK_WIDTHS])
    ]

    def build_blocks(low: Column, high: Column) -> Column:
        return when(low < high, sequence(low, high - width, width)).otherwise(array())

    # Each width fills only the margins not covered by the next larger width.
    low = ceil_to(start_us, width)
    high = floor_to(end_us, width)
    inner_low = ceil_to(start_us, parent_width)
    inner_high = floor_to(end_us, parent_width)
    margins = concat(build_blocks(low, inner_low), build_blocks(inner_high, high))
    block_starts = when(inner_low < inner_high, margins).otherwise(
        build_blocks(low, high)
    )
    return (
        periods.select("*", inline(array(*width_pairs)).alias("block_width", "_wider"))
        .withColumn("block_start", explode(block_starts))
        .drop("_wider", start_col, end_col)
    )


def assign_blocks(df: DataFrame, blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each row to one block for every width that `blocks` uses in the row's hour.

    Rows in hours that overlap no period are dropped. The rest appear at most once per width,
    regardless of how many periods contain them.
    """
    hour_us = micros(HOUR)
    start = col("block_start")
    hours = sequence(start, start + col("block_width") - 1, lit(hour_us))
    widths_by_hour = (
        blocks.select(
            *keys, "block_width", floor_to(start, hour_us).alias("block_start")
        )
        .distinct()
        .select(*keys, "block_width", explode(hours).alias("_hour"))
    )
    ts_us = unix_micros("ts")
    return (
        df.withColumn("_hour", floor_to(ts_us, hour_us))
        .join(pin(widths_by_hour), [*keys, "_hour"])
        .withColumn("block_start", floor_to(ts_us, col("block_width")))
        .drop("_hour")
    )


def join_block_summaries(
    blocks: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join each period's blocks to their summaries, dropping empty blocks."""
    return null_safe_join(hint_shuffle_join(blocks), summaries, [*keys, *BLOCK_KEYS])
