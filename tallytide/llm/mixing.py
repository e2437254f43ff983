"""Mix data sources according to target weights that change over the course of training.

A source's schedule lists its weight at evenly spaced knots from the start to the end of training,
with linear interpolation in between. The schedule's integral sets the source's share of the mix
and, scaled to that share, gives its cumulative word quota at any time. A source's documents are
taken in a seeded random order, repeated every epoch, and each is scheduled when the quota reaches
its midpoint. Its position is the total quota of all sources at that time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    every,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallytide.functions.columns import once
from tallytide.llm.staging import (
    Stage,
    join_annotations,
    staging,
    unique_column_name,
    with_prefix_sum,
)
from tallytide.workspace import pin

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLING_ORDER = ("source", "lot", "doc_id")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    schedule_array = lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    with staging(docs.sparkSession) as stage:
        ranked_sources = with_prefix_sum(
            sources, [asc_nulls_last("source")], lit(1), stage
        )
        schedule_idx = (col("before") % len(schedules)).cast("int")
        return pin(
            ranked_sources.select(
                "source", schedule_array[schedule_idx].alias("schedule")
            )
        )


def assign_mix_positions(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `positions` (one per occurrence in the mix).

    `schedules` has one row of `source` and `schedule` per source. All schedules must have the same
    length (at least 2) and non-negative weights. The sources share `budget` times the total
    document size. Each target is capped at `max_epochs` times its source's size, and the excess is
    redistributed by weight. A source's words in the mix are within half a document of its target.

    `size` defaults to the word count. Null is treated as a regular source. Documents of size 0 and
    sources without a schedule are never sampled. Rows with the same id, source and text are sampled
    as one document of their combined size, so they share positions. The result is deterministic.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    source = col("source").cast("string")
    sampling_hash = xxhash64(lit(seed), "doc_id", "text")
    # Hashes collide across billions of documents, so include the id to tell them apart.
    key = struct(
        source.alias("source"),
        sampling_hash.alias("lot"),
        col("doc_id").alias("doc_id"),
    )
    doc_sizes = docs.select(
        key.alias("key"), greatest(size.cast("long"), lit(0)).alias("size")
    )
    sampling_units = (
        doc_sizes.select("key.*", "size")
        .groupBy(*_SAMPLING_ORDER)
        .agg(F.max("size").alias("size"), F.sum("size").alias("words"))
    )
    with staging(docs.sparkSession) as stage:
        unit_offsets = with_prefix_sum(
            sampling_units, _SAMPLING_ORDER, col("words"), stage
        )
        sources = _compute_source_targets(
            unit_offsets, schedules, budget, max_epochs, stage
        )
        rates_by_knot = (
            sources.select(posexplode("rates"))
            .groupBy("pos")
            .agg(F.sum(_as_decimal("col")))
        )
        total_rates = [float(rate) for _, rate in sorted(rates_by_knot.collect())] or [
            0.0,
            0.0,
        ]
        plan = unit_offsets.join(sources, col("source").eqNullSafe(col("name"))).select(
            struct(*_SAMPLING_ORDER).alias("key"),
            "size",
            "source_size",
            "target",
            _epoch_positions(math.ceil(max_epochs), lit(total_rates)).alias(
                "positions"
            ),
        )
        return join_annotations(docs, key, pin(plan))


def training_order(positioned_docs: DataFrame) -> DataFrame:
    """Explode `positions` into range-sorted rows, each with an `epoch` and a `position`."""
    epoch_col = unique_column_name(positioned_docs, "epoch_")
    position_col = unique_column_name(positioned_docs, "position_")
    samples = positioned_docs.select(
        "*", posexplode("positions").alias(epoch_col, position_col)
    )
    samples = samples.withColumns(
        {"epoch": col(epoch_col), "position": col(position_col)}
    )
    return samples.drop("positions", epoch_col, position_col).orderBy(
        "position", "source", "doc_id", "epoch"
    )


def _compute_source_targets(
    unit_offsets: DataFrame,
    schedules: DataFrame,
    budget: float,
    max_epochs: float,
    stage: Stage,
) -> DataFrame:
    """Compute each source's `target` and scale its schedule to `rates` that integrate to it."""
    n_knots = _validate_schedule_length(schedules)
    source_sizes = unit_offsets.groupBy(col("source").alias("name")).agg(
        F.sum("words").alias("source_size"), F.min("before").alias("source_start")
    )
    source_schedules = schedules.select("source", col("schedule").cast("array<double>"))
    schedule = coalesce("schedule", array_repeat(lit(0.0), n_knots))
    sources = stage(
        source_sizes.join(
            source_schedules, col("name").eqNullSafe(col("source")), "left"
        ).select(
            *source_sizes.columns,
            schedule.alias("schedule"),
            _integral(schedule, lit(n_knots - 1)).alias("weight"),
            (col("source_size") * float(max_epochs)).alias("ceiling"),
        )
    )
    target = least("ceiling", col("weight") * _words_per_weight(sources, budget))
    scale = coalesce(try_divide(target, col("weight")), lit(0.0))
    rates = transform("schedule", lambda weight: weight * scale)
    return stage(
        sources.select(
            *source_sizes.columns, target.alias("target"), rates.alias("rates")
        )
    )


def _validate_schedule_length(schedules: DataFrame) -> int:
    length = coalesce(array_size("schedule"), lit(0))
    has_valid_weights = forall(
        "schedule", lambda weight: (weight >= 0) & (weight < math.inf)
    )
    n_rows, n_sources, min_length, max_length, all_valid = schedules.agg(
        count("*"),
        count_distinct(struct("source")),
        F.min(length),
        F.max(length),
        every(has_valid_weights.eqNullSafe(True)),
    ).first()
    if n_rows and not (
        n_rows == n_sources and 2 <= min_length == max_length and all_valid
    ):
        raise ValueError(
            "give each source one schedule, all of one length, of weights from 0 up"
        )
    return max_length or 2


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find words per unit of weight by water-filling, redistributing capped sources' excess."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= col("ceiling")
        total_size, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, _as_decimal("ceiling")).otherwise(0)),
            F.sum(when(~is_capped, _as_decimal("weight"))),
        ).first()
        next_level = (
            (budget * total_size - float(capped_words)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _as_decimal(col_name: str) -> Column:
    """Cast to decimal so that sums are order-independent and exactly reproducible."""
    return col(col_name).cast("decimal(38,18)")


def _integral(rates: Column, n_segments: Column) -> Column:
    """Integrate the first `n_segments` linear segments of a schedule with the trapezoidal rule."""
    areas = transform(
        F.slice(rates, 1, n_segments), lambda rate, i: (rate + rates[i + 1]) / 2
    )
    return aggregate(areas, lit(0.0), lambda acc, area: acc + area)


def _epoch_positions(n_epochs: int, total_rates: Column) -> Column:
    midpoint = col("before") - col("source_start") + col("words") / 2
    epoch_offsets = transform(
        sequence(lit(0), lit(max(n_epochs - 1, 0))),
        lambda epoch: epoch * col("source_size") + midpoint,
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (col("words") > 0) & (offset <= col("target"))
    )
    return transform(
        sampled_offsets,
        lambda offset: _solve_position(offset, col("rates"), total_rates),
    )


def _solve_position(word_offset: Column, rates: Column, total_rates: Column) -> Column:
    """Return the total quota at the time a source's cumulative quota reaches `word_offset`."""
    interior_knots = F.slice(rates, 2, F.size(rates) - 2)
    segment = F.size(
        F.filter(interior_knots, lambda _, i: _integral(rates, i + 1) < word_offset)
    )

    def solve_in_segment(segment: Column) -> Column:
        remaining = word_offset - _integral(rates, segment)
        rate = rates[segment]
        slope = rates[segment + 1] - rates[segment]
        fraction = (
            2
            * remaining
            / (rate + sqrt(greatest(rate * rate + 2 * slope * remaining, lit(0.0))))
        )
        total_slope = total_rates[segment + 1] - total_rates[segment]
        return _integral(total_rates, segment) + fraction * (
            total_rates[segment] + total_slope * fraction / 2
        )

    return F.round(once(segment, solve_in_segment)).cast("long")
