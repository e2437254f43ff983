"""Exact substring deduplication: remove every passage that occurs more than once in the corpus.

Repeated windows are intervals of merged Burrows-Wheeler transforms (see `bwt`). To avoid a
cluster-wide merge, windows are first partitioned by their anchor: the hash of their minimizer
n-gram. Equal windows have equal anchors, and adjacent windows usually share one, so each text
splits into a few overlapping segments.

1. Shuffle only the anchors to find duplicates. Segments with a unique anchor cannot hold a repeat.
2. Deduplicate identical segments into one weighted row before the shuffle.
3. Bucket the segments by anchor, then transform and merge the shards of each bucket.
4. Repartition the segments of skewed anchors using longer n-grams, and finally whole windows, at
   which point each anchor has very few distinct segments.

Anchors only determine partitioning; windows are compared for equality by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from tallytide.functions.columns import once
from tallytide.llm import batches, bwt
from tallytide.llm.staging import Stage, join_annotations, staging
from tallytide.operators.joins import null_safe_join
from tallytide.workspace import pin

_RUNS_SCHEMA = "id long, tag long, anchor long, start int, stop int, sightings long"
_SPANS_SCHEMA = "id long, tag long, spans array<struct<start: int, stop: int>>"
_POSITION_BITS = 15
_ANCHORS_PER_RUN = 32
_SHARDS_PER_BUCKET = 4


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    bucket_bytes: int = 2**17,
    skew_threshold_bytes: int = 2**18,
) -> DataFrame:
    """Add `removed`, the maximal repeated byte ranges `[start, stop)`, and `kept`, the remainder.

    A byte is removed if it lies in a window of `length` UTF-8 bytes that also occurs at another
    position, in the same text or a different one. All occurrences are removed, so duplicate rows
    all lose their text. Null or duplicate ids do not affect the result. Matches are computed on the
    original input and never cross text boundaries. `kept` is binary because a range may end inside
    a character. Nothing is removed from null texts or texts shorter than `length`.

    Each task merges about `bucket_bytes` at a time, plus at most `skew_threshold_bytes`.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    content = coalesce(col("text").cast("string").cast("binary"), lit(b""))
    join_key = struct(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64(content).alias("tag"),
    )
    strings = docs.select(join_key.alias("key"), content.alias("content"))
    strings = strings.select("key.*", "content", lit(1).cast("long").alias("weight"))
    ngram_sizes = sorted({max(length // 4, 1), length - length // 8, length})
    with staging(docs.sparkSession) as stage:
        search = _RepeatSearch(length, bucket_bytes, skew_threshold_bytes, stage)
        spans = search.repeats(strings, ngram_sizes)
        repeats = pin(
            spans.select(struct("id", "tag").alias("key"), spans.spans.alias("removed"))
        )

    empty_spans = array().cast(repeats.schema["removed"].dataType)
    annotated = join_annotations(docs, join_key, repeats).withColumn(
        "removed", coalesce("removed", empty_spans)
    )
    return annotated.withColumn("kept", _remove_spans(content, col("removed")))


@dataclass(frozen=True)
class _RepeatSearch:
    """Finds repeats in `content`, keyed by `id` and `tag`, where `weight` is the copy count."""

    length: int
    bucket_bytes: int
    crowded_bytes: int
    stage: Stage

    def repeats(self, strings: DataFrame, ngram_sizes: list[int]) -> DataFrame:
        """Return the repeated `spans` of each string, omitting strings that have none."""
        candidates = self._suspect_pieces(strings, ngram_sizes[0])
        deduplicated = candidates.groupBy("anchor", "content").agg(
            F.sum("weight").alias("weight")
        )
        segments = self.stage(deduplicated.select("*", *_content_key()))

        anchor_sizes = segments.groupBy("anchor").agg(
            F.sum(F.length("content")).alias("load")
        )
        skewed = self.stage(
            anchor_sizes.filter(col("load") > self.crowded_bytes).select("anchor")
        )
        if len(ngram_sizes) == 1 or skewed.isEmpty():
            segment_spans = self._merge_buckets(segments)
        else:
            segment_spans = self._merge_buckets(
                segments.join(skewed, "anchor", "anti")
            ).union(
                self.repeats(segments.join(skewed, "anchor", "semi"), ngram_sizes[1:])
            )

        joined = candidates.drop("content").join(
            segment_spans.toDF("piece_id", "piece_tag", "spans"),
            ["piece_id", "piece_tag"],
        )
        spans = joined.select("id", "tag", col("start").alias("base"), inline("spans"))
        span = struct(
            *((col("base") + col(name)).alias(name) for name in ("start", "stop"))
        )
        grouped = spans.groupBy("id", "tag").agg(
            sort_array(collect_set(span)).alias("spans")
        )
        return grouped.withColumn("spans", _merge_spans(col("spans")))

    def _suspect_pieces(self, strings: DataFrame, ngram_size: int) -> DataFrame:
        """Return the segments whose anchor occurs more than once, with their source positions."""
        length = self.length

        def compute_anchor_runs(
            partition: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in partition:
                for row_slice in batches.iter_slices(batch["content"]):
                    yield _split_into_runs(batch[row_slice], length, ngram_size)

        def extract_segments(content: Column) -> Column:
            return transform(
                "runs", lambda run: run.withField("piece", _part(content, run))
            )

        strings = strings.select("id", "tag", "content", "weight")
        with staging(strings.sparkSession) as temp_stage:
            runs = temp_stage(strings.mapInArrow(compute_anchor_runs, _RUNS_SCHEMA))
            anchor_counts = runs.groupBy("anchor").agg(
                F.sum("sightings").alias("sightings")
            )
            candidates = null_safe_join(
                runs, anchor_counts.filter(col("sightings") > 1), ["anchor"], "semi"
            )
            run = struct("start", "stop", "anchor")
            runs_by_string = temp_stage(
                candidates.groupBy("id", "tag").agg(
                    sort_array(collect_set(run)).alias("runs")
                )
            )
            segments = strings.join(runs_by_string, ["id", "tag"])
            segments = segments.select(
                "id", "tag", "weight", inline(once(col("content"), extract_segments))
            )
            segments = segments.withColumnRenamed("piece", "content").drop("stop")
            return self.stage(segments.select("*", *_content_key("piece_")))

    def _merge_buckets(self, segments: DataFrame) -> DataFrame:
        length = self.length
        bucket_bytes = self.bucket_bytes

        def merge_buckets(
            partition: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bucket in _iter_buckets(partition, bucket_bytes):
                yield _find_bucket_repeats(
                    bucket, length, max(bucket_bytes // _SHARDS_PER_BUCKET, 1)
                )

        # This stage is CPU-heavy per byte, so fix the partition count to prevent AQE coalescing.
        n_partitions = int(
            segments.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = segments.repartition(n_partitions, "anchor").sortWithinPartitions(
            "anchor"
        )
        return self.stage(partitioned.mapInArrow(merge_buckets, _SPANS_SCHEMA))


def _content_key(prefix: str = "") -> list[Column]:
    """Return a 128-bit content hash used to join segments back to their source strings."""
    return [
        xxhash64(lit(name), "content").alias(prefix + name) for name in ("id", "tag")
    ]


def _part(content: Column, span: Column) -> Column:
    """Slice `content` to `span`. Bind it with `once` first: each read copies the whole binary."""
    return substring(content, span["start"] + 1, span["stop"] - span["start"])


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and stops must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["stop"] < right["start"], lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    def concat_gaps(content: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], F.length(content))
        gaps = arrays_zip(starts.alias("start"), stops.alias("stop"))
        # array_join only accepts strings; the casts preserve the underlying bytes.
        parts = transform(gaps, lambda gap: _part(content, gap).cast("string"))
        return array_join(parts, "").cast("binary")

    return once(content, concat_gaps)


def _split_into_runs(
    strings: pa.RecordBatch, length: int, ngram_size: int
) -> pa.RecordBatch:
    """Split each string's windows into runs that share an anchor; each run covers one segment.

    In periodic text, successive occurrences of the same n-gram become the anchor. These adjacent
    runs are merged and counted in `sightings`, so the segment is searched for internal repeats.
    """
    data, offsets = batches.strings_to_bytes(strings["content"])
    change_points, anchors = _anchor_changes(data, length, ngram_size)
    window_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([change_points, offsets, window_limits]))
    row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < window_limits[row_idx]
    starts = boundaries[:-1][is_valid]
    stops = boundaries[1:][is_valid]
    row_idx = row_idx[is_valid]
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]

    indices = np.arange(len(starts))
    is_new_run = np.ones(len(starts), bool)
    is_new_run[1:] = (anchors[1:] != anchors[:-1]) | (row_idx[1:] != row_idx[:-1])
    first_idx = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * is_new_run)) % _ANCHORS_PER_RUN == 0
    )
    counts = np.diff(first_idx, append=len(starts))
    row_idx = row_idx[first_idx]
    return pa.record_batch(
        {
            "id": strings["id"].take(row_idx),
            "tag": strings["tag"].take(row_idx),
            "anchor": anchors[first_idx].view(np.int64),
            "start": (starts[first_idx] - offsets[row_idx]).astype(np.int32),
            "stop": (
                stops[first_idx + counts - 1] + length - 1 - offsets[row_idx]
            ).astype(np.int32),
            "sightings": counts * strings["weight"].to_numpy()[row_idx],
        }
    )


def _anchor_changes(
    data: np.ndarray, length: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the minimizer changes, and the new minimizers' hashes."""
    step = max(2**_POSITION_BITS - length, length)
    position_mask = np.uint64(2 ** (step + length).bit_length() - 1)
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_position = -1
    for chunk_start in range(0, len(data) - length + 1, step):
        hashes = _gram_hashes(
            data[chunk_start : chunk_start + step + length - 1], ngram_size
        )
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(1, length - ngram_size + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        positions = (minimizers & position_mask).view(np.int64)
        changed = np.flatnonzero(
            np.diff(positions, prepend=prev_position - chunk_start)
        )
        change_points.append(changed + chunk_start)
        anchors.append(hashes[positions[changed]])
        prev_position = positions[-1] + chunk_start
    return np.concatenate(change_points), np.concatenate(anchors)


def _gram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    width = 8 if ngram_size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    for shift in _doubling_shifts(width, ngram_size):
        hashes = batches.mix_bits(hashes[:-shift]) + hashes[shift:]
    return batches.mix_bits(hashes)


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        yield shift
        width += shift


def _iter_buckets(
    partition: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments into buckets of about `size` bytes, keeping anchors whole."""
    remainder = []
    for batch in partition:
        batch = pa.concat_batches([*remainder, batch])
        anchors = batch["anchor"].to_numpy()
        anchor_starts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        offsets = batches.lengths_to_offsets(
            pc.binary_length(batch["content"]).to_numpy()
        )
        boundaries = [
            0,
            *anchor_starts[np.diff(offsets[anchor_starts] // size, prepend=0) > 0],
        ]
        yield from (
            batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )
        remainder = [batch[boundaries[-1] :]]
    yield from (batch for batch in remainder if len(batch))


def _find_bucket_repeats(
    bucket: pa.RecordBatch, length: int, shard_bytes: int
) -> pa.RecordBatch:
    data, offsets = batches.strings_to_bytes(bucket["content"])
    row_idx = batches.offsets_to_parent_indices(offsets)
    is_full_window = np.arange(len(data)) + length <= offsets[1:][row_idx]
    weights = (
        bucket["weight"].to_numpy().clip(max=2).astype(np.uint8)[row_idx]
        * is_full_window
    )
    repeated = bwt.find_repeated_windows(data, weights, length, shard_bytes)

    starts, stops = (
        np.flatnonzero(np.diff(repeated, prepend=False, append=False)).reshape(-1, 2).T
    )
    base = offsets[row_idx[starts]]
    matched_rows, counts = np.unique(row_idx[starts], return_counts=True)
    spans = batches.make_struct_array(
        start=(starts - base).astype(np.int32),
        stop=(stops + length - 1 - base).astype(np.int32),
    )
    return pa.record_batch(
        {
            "id": bucket["id"].take(matched_rows),
            "tag": bucket["tag"].take(matched_rows),
            "spans": batches.make_list_array(batches.lengths_to_offsets(counts), spans),
        }
    )
