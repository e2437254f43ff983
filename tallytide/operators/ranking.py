"""Sorting, ranking and top-k. Nulls sort as the highest values, as they do in PostgreSQL."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallytide.functions.columns import prepend_key_hash
from tallytide.operators.crowding import Transform
from tallytide.workspace import pin

RANGE_ID_COL = "_range"
_KEY_OFFSET_COL = "_before"
_BOUNDARY_COL = "_edge"

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def parse_sort_keys(*keys: str) -> list[Column]:
    """Parse sort keys: 'ts' is ascending with nulls last, '-value' descending with nulls first."""
    return [
        desc_nulls_first(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in keys
    ]


def sort_report(df: DataFrame, *keys: str) -> DataFrame:
    """Sort a report globally by keys in `parse_sort_keys` syntax."""
    return df.orderBy(*parse_sort_keys(*keys))


def get_window_group_limit(spark: SparkSession) -> int:
    """Return the smallest `k` for which `top_k` requires a full sort."""
    return int(spark.conf.get(_GROUP_LIMIT_SETTING))


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` rows per key, numbered from 1 in `place`. Ties never add extra rows.

    Each task limits every key to `k` rows before the shuffle, so hot keys cost no more than others.
    Spark applies this only up to a threshold; larger `k` uses range-partitioned row numbering.
    """
    if k < get_window_group_limit(df.sparkSession):
        window = Window.partitionBy(*prepend_key_hash(*keys)).orderBy(
            *parse_sort_keys(*order_by)
        )
        return df.withColumn("place", row_number().over(window)).filter(
            col("place") <= k
        )
    numbered = add_row_numbers(df, keys, order_by).filter(col("place") <= k)
    return numbered.select(*df.columns, col("place").cast("int"))


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hold: Transform = pin
) -> DataFrame:
    """Sort by `keys` and `order_by`; add global (`line_number`) and per-key (`place`) row numbers.

    Rows are shuffled once and numbered within range partitions, which `hold` must materialize.
    Only a partition's first key can start in an earlier partition, so each partition's first and
    last rows are enough to compute the offsets.
    """
    partitioned = range_partition(
        df, [*keys, *order_by], hold=lambda partitioned: partitioned
    )
    schema = StructType(list(partitioned.schema))
    schema = (
        schema.add("place", "long")
        .add(_KEY_OFFSET_COL, "long")
        .add(_BOUNDARY_COL, "boolean")
    )
    partitioned = hold(
        partitioned.mapInArrow(
            lambda batches: _add_group_row_numbers(batches, list(keys)), schema
        )
    )

    # Both the cache and Parquet track null counts per block, so blocks with no boundary are skipped.
    boundary = struct(_KEY_OFFSET_COL, "place", struct(*keys).alias("key"))
    boundaries = sorted(
        partitioned.filter(col(_BOUNDARY_COL).isNotNull())
        .select(RANGE_ID_COL, boundary)
        .collect()
    )
    first_rows = dict(reversed(boundaries))
    last_rows = dict(boundaries)
    row_offsets, rank_offsets = np.zeros(
        (2, max(last_rows, default=0) + 1), dtype=np.int64
    )
    row_offset, prev_key, prev_rank = 0, None, 0
    for range_id, (key_offset, last_rank, last_key) in last_rows.items():
        row_offsets[range_id] = row_offset
        rank_offsets[range_id] = (
            prev_rank if first_rows[range_id].key == prev_key else 0
        )
        prev_key = last_key
        prev_rank = last_rank + rank_offsets[range_id] * (key_offset == 0)
        row_offset += key_offset + last_rank

    row_offset, rank_offset = (
        lit(offsets)[col(RANGE_ID_COL)] for offsets in (row_offsets, rank_offsets)
    )
    key_offset = col(_KEY_OFFSET_COL)
    rank = col("place")
    return partitioned.select(
        *df.columns,
        (row_offset + key_offset + rank).alias("line_number"),
        when(key_offset == 0, rank + rank_offset).otherwise(rank).alias("place"),
    )


def _add_group_row_numbers(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Number sorted rows within each key, avoiding the extra shuffle a window would need.

    `_KEY_OFFSET_COL` counts the partition's rows with earlier keys. It is constant per key, so it
    is cheap to store. `_BOUNDARY_COL` is true for the partition's first and last rows, else null.
    """
    prev_key, prev_rank, rows_seen = None, 0, 0
    for batch, next_batch in pairwise(chain(batches, [None])):
        indices = np.arange(len(batch))
        group_starts = np.zeros(len(batch), dtype=np.int64)
        for key in keys:
            change_indices = pc.run_end_encode(batch[key]).run_ends.to_numpy()[:-1]
            group_starts[change_indices] = change_indices
        group_starts = np.maximum.accumulate(group_starts)
        first_key, last_key = batch.select(keys).take(indices[[0, -1]]).to_pylist()
        ranks = (
            indices
            - group_starts
            + 1
            + (group_starts == 0) * (first_key == prev_key) * prev_rank
        )
        row_numbers = indices + 1 + rows_seen
        prev_key = last_key
        prev_rank = ranks[-1]
        rows_seen = row_numbers[-1]
        is_boundary = (row_numbers == 1) | (
            (row_numbers == rows_seen) & (next_batch is None)
        )
        yield (
            batch.append_column("place", pa.array(ranks))
            .append_column(_KEY_OFFSET_COL, pa.array(row_numbers - ranks))
            .append_column(_BOUNDARY_COL, pa.array(is_boundary, mask=~is_boundary))
        )


def range_partition(
    df: DataFrame, order_by: Sequence[str], hold: Transform = pin
) -> DataFrame:
    """Sort rows into similarly sized range partitions, numbered in order in `RANGE_ID_COL`.

    Spark samples the data to choose the bounds, so `hold` materializes the result: downstream
    steps must see the same partitions even on recomputation. Large groups of tied rows are split
    by their source partition ID.
    """
    sort_cols = parse_sort_keys(*order_by)
    partitioned = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .sortWithinPartitions(*sort_cols)
        .drop("_origin")
    )
    return hold(partitioned.withColumn(RANGE_ID_COL, spark_partition_id()))
