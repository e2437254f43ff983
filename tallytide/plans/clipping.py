"""Sigma clipping: estimate each series' baseline by iteratively removing outliers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, sqrt, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallytide.functions.numbers import exact, exact_sum, offset_from, ratio
from tallytide.operators.crowding import SkewSplit, detect_skewed_keys
from tallytide.operators.filters import filter_non_null_samples
from tallytide.operators.joins import null_safe_join, with_group_aggregates
from tallytide.plans.baselines import STEADY_GAUGES
from tallytide.schemas import SERIES_KEYS
from tallytide.workspace import CheckpointChain, pin

_BASELINE_SCHEMA = pa.schema(
    [
        ("samples", pa.int64()),
        ("kept", pa.int64()),
        ("rounds", pa.int32()),
        ("low_value", pa.int64()),
        ("high_value", pa.int64()),
        ("mean_value", pa.float64()),
        ("spread", pa.float64()),
    ]
)


def clipped_baseline(
    samples: DataFrame,
    metrics: Sequence[str] = STEADY_GAUGES,
    sigmas: float = 3.0,
    margin: float = 0.5,
) -> DataFrame:
    """Compute each series' mean and standard deviation after sigma clipping to convergence.

    Each iteration drops values more than `sigmas` standard deviations plus `margin` from the
    current mean; `rounds` counts the iterations that dropped any. Clipping runs on a histogram:
    in a single task for small histograms, and as Spark aggregations for skewed series.
    """
    if sigmas < 1 or margin < 0:
        raise ValueError("so narrow a band could discard every value")
    histogram = pin(
        filter_non_null_samples(samples, *metrics)
        .groupBy(*SERIES_KEYS, "value")
        .count()
    )
    clip_kwargs = {"sigmas": sigmas, "margin": margin}
    strategies = partial(_clip_within_tasks, **clip_kwargs), partial(
        _clip_across_tasks, **clip_kwargs
    )
    return (
        SkewSplit.by(histogram, detect_skewed_keys(histogram, SERIES_KEYS))
        .apply(*strategies)
        .union()
    )


def _clip_within_tasks(histogram: DataFrame, sigmas: float, margin: float) -> DataFrame:
    bins = sort_array(collect_list(struct("value", "count"))).alias("bins")
    schema = StructType(
        [*histogram.select(*SERIES_KEYS).schema, *from_arrow_schema(_BASELINE_SCHEMA)]
    )
    clip = partial(_clip_batches, sigmas=sigmas, margin=margin)
    return histogram.groupBy(*SERIES_KEYS).agg(bins).mapInArrow(clip, schema)


def _clip_batches(
    batches: Iterator[pa.RecordBatch], sigmas: float, margin: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        histograms = (
            [field.to_numpy() for field in bins.values.flatten()]
            for bins in batch["bins"]
        )
        rows = [
            _sigma_clip(values, counts, sigmas, margin) for values, counts in histograms
        ]
        stat_arrays = pa.array(rows, pa.struct(_BASELINE_SCHEMA)).flatten()
        yield pa.record_batch(
            batch.select(SERIES_KEYS).columns + stat_arrays,
            [*SERIES_KEYS, *_BASELINE_SCHEMA.names],
        )


def _sigma_clip(
    values: np.ndarray, counts: np.ndarray, sigmas: float, margin: float
) -> tuple:
    """Compute a `_BASELINE_SCHEMA` row from a series' ascending distinct values and their counts."""
    total_count, iterations = counts.sum(), 0
    while True:
        # Viewing as uint64 keeps the offset from the minimum exact even if the subtraction overflows.
        offsets = (values - values[0]).view(np.uint64).astype(np.float64)
        retained_count = counts.sum()
        mean_offset = offsets @ counts / retained_count
        stddev = np.sqrt((offsets - mean_offset) ** 2 @ counts / retained_count)
        is_inlier = np.abs(offsets - mean_offset) <= sigmas * stddev + margin
        if is_inlier.all():
            return (
                total_count,
                retained_count,
                iterations,
                values[0],
                values[-1],
                values[0] + mean_offset,
                stddev,
            )
        values = values[is_inlier]
        counts = counts[is_inlier]
        iterations = iterations + 1


def _clip_across_tasks(histogram: DataFrame, sigmas: float, margin: float) -> DataFrame:
    """Run each clipping iteration as a Spark aggregation, skipping series that have converged."""
    count = col("count")
    deviation = offset_from("value", "low_value") - col("mean_rise")
    is_inlier = F.abs(deviation) <= col("spread") * sigmas + margin
    iteration_stats = []
    checkpoints = CheckpointChain()
    while not iteration_stats or not histogram.isEmpty():
        with_mean = with_group_aggregates(
            histogram,
            SERIES_KEYS,
            kept=F.sum(count),
            low_value=F.min("value"),
            mean_rise=ratio(
                F.sum(exact("value") * count) - exact_sum(count) * F.min("value"),
                F.sum(count),
            ),
        )
        stats = pin(
            with_mean.groupBy(*SERIES_KEYS, "kept", "low_value", "mean_rise").agg(
                F.max("value").alias("high_value"),
                sqrt(F.sum(deviation * deviation * count) / F.sum(count)).alias(
                    "spread"
                ),
                F.max(F.abs(deviation)).alias("reach"),
            )
        )
        iteration_stats.append(stats)
        unconverged = stats.where(col("reach") > col("spread") * sigmas + margin)
        remaining = (
            null_safe_join(histogram, unconverged, SERIES_KEYS)
            .where(is_inlier)
            .select(histogram.columns)
        )
        histogram = checkpoints.pin(remaining)

    mean = col("low_value") + col("mean_rise")
    stats_struct = struct(
        "kept", "low_value", "high_value", mean.alias("mean_value"), "spread"
    )
    stats_by_series = reduce(DataFrame.union, iteration_stats).groupBy(*SERIES_KEYS)
    return stats_by_series.agg(
        F.max("kept").alias("samples"),
        (F.count("*") - 1).cast("int").alias("rounds"),
        F.min(stats_struct).alias("last"),
    ).select(*SERIES_KEYS, "samples", "rounds", "last.*")
