"""Exact nearest-rank percentiles per group, for groups of any size.

The p-th percentile of n values is the value at rank ceil(p * n / 100). It is always an input
value, with no interpolation and no precision lost by casting to double.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    greatest,
    lit,
    sort_array,
    when,
)

from tallytide.functions.columns import ColumnOrName, prepend_key_hash, alias_columns
from tallytide.functions.numbers import floor_div
from tallytide.operators.crowding import SkewSplit, detect_skewed_keys
from tallytide.operators.joins import with_group_aggregates
from tallytide.operators.ranking import RANGE_ID_COL, range_partition
from tallytide.operators.timeline import Timeline


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute the count (`samples`) and requested percentiles of each key's non-null values.

    Keys with only nulls are omitted. Only non-skewed groups are sorted as a single array.
    """

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        sorted_values = sort_array(collect_list(value_col)).alias(value_col)
        groups = df.groupBy(prepend_key_hash(*keys)).agg(
            count("*").alias("samples"), sorted_values
        )
        percentiles = {
            name: percentile_of(value_col, percent)
            for name, percent in percents.items()
        }
        return groups.select(*keys, "samples", *alias_columns(percentiles))

    def aggregate_large_groups(df: DataFrame) -> DataFrame:
        return percentiles_from_histogram(
            df.groupBy(*keys, value_col).count(), keys, value_col, percents
        )

    df = df.filter(col(value_col).isNotNull())
    return (
        SkewSplit.by(df, detect_skewed_keys(df, keys))
        .apply(aggregate_small_groups, aggregate_large_groups)
        .union()
    )


def percentile_of(sorted_values: ColumnOrName, percent: int) -> Column:
    """Return the nearest-rank percentile of a sorted, non-empty array."""
    rank = _nearest_rank(F.size(sorted_values).cast("bigint"), percent)
    return element_at(sorted_values, rank.cast("int"))


def percentiles_from_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute percentiles by accumulating each value's `count` over parallel range partitions."""
    with_totals = with_group_aggregates(
        range_partition(histogram, [*keys, value_col]), keys, samples=F.sum("count")
    )
    cumulative = Timeline(
        SkewSplit(None, with_totals), keys, [value_col], col(RANGE_ID_COL)
    ).running(F.sum, "count")
    running_count = col("count")
    total_count = col("samples")
    percentiles = [
        F.min(
            when(running_count >= _nearest_rank(total_count, percent), col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return cumulative.rows().groupBy(*keys, "samples").agg(*percentiles)


def _nearest_rank(size: Column, percent: int) -> Column:
    return greatest(floor_div(size * percent + 99, 100), lit(1))
