"""Deadband compression for time series: retain a point only when its value leaves the band.

The band is centered on the last retained value (the reference value), so each day is scanned in
order. A skewed day is split into short segments that are processed in parallel, with the same
result. This works because a segment's first retained point is always a new running minimum or
maximum of that segment:

1. List these start candidates for each segment, with the final reference value each would produce.
2. Scan four summary statistics per segment to prune segments that cannot retain a point. This
   skips most of a steadily increasing counter, where every point is a start candidate.
3. Scan the candidate lists of the remaining segments to select the start of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    call_function,
    col,
    collect_list,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallytide.functions.columns import prepend_key_hash
from tallytide.functions.numbers import exact
from tallytide.functions.times import MINUTE, SECOND, bucket_start, local_day
from tallytide.operators.crowding import SkewSplit, detect_skewed_keys
from tallytide.operators.filters import filter_non_null_samples
from tallytide.operators.joins import with_group_aggregates
from tallytide.schemas import SERIES_KEYS
from tallytide.workspace import pin

_SERIES_DAY_KEYS = (*SERIES_KEYS, "day")
_SEGMENT_KEYS = [*SERIES_KEYS, "stretch"]

# Ranges of possible reference values are merged when their gap is at most the band divided by this
# constant. That limits the number of ranges and can only make pruning more conservative.
_MAX_RANGES_PER_BAND = 256


class _StartCandidate(NamedTuple):
    """A point that may be the first one retained in its segment."""

    start: int
    value: int
    held_at_end: int


_START_CANDIDATES_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in _StartCandidate._fields])
)


def compress_series(samples: DataFrame, percent: int = 5) -> DataFrame:
    """Return the points needed to reconstruct each series within `percent` of its UTC daily range.

    Samples are deduplicated to the maximum value per series and timestamp. Each day's first point
    is retained, and every dropped point is within the tolerance of the preceding retained point.
    """
    if not 0 <= percent <= 50:
        raise ValueError("percent must be from 0 to 50")
    values = filter_non_null_samples(samples).withColumn("day", local_day("ts", "UTC"))
    skew_split = SkewSplit.by(values, detect_skewed_keys(values, _SERIES_DAY_KEYS))
    return skew_split.apply(
        lambda df: _explode_retained_points(_collect_small_days(df, percent)),
        lambda df: _explode_retained_points(
            _resolve_segment_starts(_build_segments(df, percent))
        ),
    ).union()


def _deadband_width(low: Column, high: Column, percent: int) -> Column:
    return call_function("div", (exact(high) - low) * percent, lit(100))


def _collect_sorted_points() -> Column:
    return sort_array(collect_list(struct("ts", "value"))).alias("points")


def _extremes() -> tuple[Column, Column]:
    return array_min("points.value"), array_max("points.value")


def _collect_small_days(values: DataFrame, percent: int) -> DataFrame:
    """Collect points into one row per series and day, for days that are not skewed."""

    def is_last_at_timestamp(point: Column, index: Column) -> Column:
        return ~point["ts"].eqNullSafe(get("points", index + 1)["ts"])

    return (
        values.groupBy(prepend_key_hash(*_SERIES_DAY_KEYS))
        .agg(_collect_sorted_points())
        .withColumn("points", F.filter("points", is_last_at_timestamp))
        .withColumns({"band": _deadband_width(*_extremes(), percent), "start": lit(0)})
    )


def _build_segments(values: DataFrame, percent: int) -> DataFrame:
    """Build one row of points and start candidates per minute, or per second in skewed minutes."""
    points = values.groupBy(*_SERIES_DAY_KEYS, "ts").agg(F.max("value").alias("value"))
    bucket = bucket_start("ts", MINUTE)
    if (is_skewed := detect_skewed_keys(values, [*SERIES_KEYS, bucket])) is not None:
        bucket = when(is_skewed, bucket_start("ts", SECOND)).otherwise(bucket)
    segments = pin(
        points.groupBy(*_SERIES_DAY_KEYS, bucket.alias("stretch")).agg(
            _collect_sorted_points()
        )
    )
    low, high = _extremes()
    segments = with_group_aggregates(
        segments,
        _SERIES_DAY_KEYS,
        band=_deadband_width(F.min(low), F.max(high), percent),
    )
    candidates = arrow_udf(
        _batch_start_candidates, from_arrow_type(_START_CANDIDATES_TYPE)
    )("points.value", "band")
    return pin(segments.withColumns({"ways": candidates, "low": low, "high": high}))


def _resolve_segment_starts(segments: DataFrame) -> DataFrame:
    """Return the segments that retain any points, with the index of the first retained point."""
    end_bounds = [array_agg("ways.held_at_end") for array_agg in (array_min, array_max)]
    segment_stats = struct(
        "stretch", F.array("low", "high", *end_bounds).alias("bounds")
    )
    days = segments.groupBy(*_SERIES_DAY_KEYS, "band").agg(
        sort_array(collect_list(segment_stats)).alias("all")
    )
    flags = arrow_udf(_batch_candidate_segment_flags, "array<boolean>")(
        "all.bounds", "band"
    )
    flags = inline(arrays_zip("all.stretch", flags)).alias("stretch", "possible")
    candidate_segments = pin(days.select(*SERIES_KEYS, flags).where("possible"))

    candidates = segments.join(candidate_segments, _SEGMENT_KEYS, "semi").select(
        *_SERIES_DAY_KEYS, "stretch", "band", "ways"
    )
    candidates = candidates.repartition(*_SERIES_DAY_KEYS).sortWithinPartitions(
        *_SERIES_DAY_KEYS, "stretch"
    )
    schema = "group_name string, metric string, stretch timestamp, start bigint"
    return segments.join(
        pin(candidates.mapInArrow(_select_start_indices, schema).dropna()),
        _SEGMENT_KEYS,
    )


def _explode_retained_points(segments: DataFrame) -> DataFrame:
    retained_indices = arrow_udf(_batch_retained_indices, "array<int>")(
        "points.value", "band", "start"
    )
    points = transform("kept", lambda index: col("points")[index])
    return segments.withColumn("kept", retained_indices).select(
        *SERIES_KEYS, inline(points)
    )


def _batch_retained_indices(
    values: pa.Array, bands: pa.Array, starts: pa.Array
) -> pa.Array:
    segments = zip(_iter_lists(values), bands.to_pylist(), starts.to_pylist())
    return pa.array(
        (list(_iter_retained_indices(*segment)) for segment in segments),
        pa.list_(pa.int32()),
    )


def _batch_start_candidates(values: pa.Array, bands: pa.Array) -> pa.Array:
    return pa.array(
        map(_find_start_candidates, _iter_lists(values), bands.to_pylist()),
        _START_CANDIDATES_TYPE,
    )


def _batch_candidate_segment_flags(days: pa.Array, bands: pa.Array) -> pa.Array:
    flags = (
        list(_flag_candidate_segments(day.as_py(), band.as_py()))
        for day, band in zip(days, bands)
    )
    return pa.array(flags, pa.list_(pa.bool_()))


def _select_start_indices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Select each segment's first retained index, or null if it retains no points.

    The input must be sorted by series, day and segment time.
    """
    current_day = reference = None
    for batch in batches:
        starts = []
        for day, candidates in zip(
            batch.select([*_SERIES_DAY_KEYS, "band"]).to_pylist(), batch["ways"]
        ):
            candidate_index = 0
            if day == current_day:
                values = candidates.values.field("value").to_numpy()
                outside_band = (values < reference - day["band"]) | (
                    values > reference + day["band"]
                )
                candidate_index = outside_band.argmax() if outside_band.any() else None
            if candidate_index is None:
                starts.append(None)
            else:
                selected = _StartCandidate(**candidates[candidate_index].as_py())
                current_day, reference = day, selected.held_at_end
                starts.append(selected.start)
        yield batch.select(_SEGMENT_KEYS).append_column(
            "start", pa.array(starts, pa.int64())
        )


def _iter_lists(arrays: pa.Array) -> Iterator[list[int]]:
    return (array.tolist() for array in arrays.to_numpy(zero_copy_only=False))


def _iter_retained_indices(values: list[int], band: int, start: int) -> Iterator[int]:
    """Yield the retained indices, treating `start` as the first retained point."""
    reference = values[start]
    yield start
    for index in range(start + 1, len(values)):
        if abs(values[index] - reference) > band:
            reference = values[index]
            yield index


def _find_start_candidates(values: list[int], band: int) -> list[_StartCandidate]:
    """List new running minima and maxima, stopping once no deadband could contain them all."""
    low = high = values[0]
    starts = [0]
    for index, value in enumerate(values):
        if high - low > 2 * band:
            break
        if not low <= value <= high:
            low, high = min(low, value), max(high, value)
            starts.append(index)
    next_indices = _next_retained_indices(values, band)
    cache = {}
    return [
        _StartCandidate(
            i, values[i], values[_last_retained_index(next_indices, i, cache)]
        )
        for i in starts
    ]


def _next_retained_indices(values: list[int], band: int) -> dict[int, int]:
    """Map each index to the first later index whose value is outside its deadband, if any."""
    next_indices: dict[int, int] = {}
    if max(values) - min(values) <= band:
        return next_indices
    min_heap, max_heap = [], []
    for index, value in enumerate(values):
        for heap, heap_key in ((min_heap, value), (max_heap, -value)):
            while heap and heap[0][0] < heap_key - band:
                next_indices.setdefault(heappop(heap)[1], index)
            heappush(heap, (heap_key, index))
    return next_indices


def _last_retained_index(
    next_indices: dict[int, int], start: int, cache: dict[int, int]
) -> int:
    """Follow `next_indices` from `start` and return the last retained index.

    Paths from different starts converge quickly, so results are memoized in `cache`.
    """
    path = [start]
    while path[-1] in next_indices and path[-1] not in cache:
        path.append(next_indices[path[-1]])
    cache.update(dict.fromkeys(path, cache.get(path[-1], path[-1])))
    return cache[start]


def _flag_candidate_segments(segments: list[list[int]], band: int) -> Iterator[bool]:
    """Yield whether each segment may retain a point, tracking ranges of possible reference values.

    Each segment is [min value, max value, min final reference value, max final reference value].
    """
    ref_ranges: list[list[int]] = []
    for low, high, *end_range in segments:
        in_band_ranges = [
            [max(lower, high - band), min(upper, low + band)]
            for lower, upper in ref_ranges
        ]
        is_candidate = not ref_ranges or in_band_ranges != ref_ranges
        yield is_candidate
        if is_candidate:
            ref_ranges = []
            for lower, upper in sorted(
                [end_range, *(pair for pair in in_band_ranges if pair[0] <= pair[1])]
            ):
                if (
                    ref_ranges
                    and lower <= ref_ranges[-1][1] + band // _MAX_RANGES_PER_BAND
                ):
                    ref_ranges[-1][1] = max(ref_ranges[-1][1], upper)
                else:
                    ref_ranges.append([lower, upper])
