"""Skew-resistant equi-joins that avoid sending all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallytide.functions.columns import alias_columns

HOT_KEYS_PER_CORE = 4
"""Number of most frequent keys to salt, per core. Other keys have under 1/4 of a core's share."""


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns.

    Put the skewed side on the left. A regular join directly before or after an aggregation on
    the same keys shares its shuffle, which stops adaptive query execution (AQE) from splitting
    skewed partitions. Null-safe join keys get their own shuffle, which AQE can split.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism ahead of a step that multiplies rows.

    AQE sizes tasks by their input and would otherwise run a small input in a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for exploded rows, since Spark uses their pre-explode size estimate."""
    return df.hint("merge")


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Inner join `df` to `lookup`, salting hot keys by `salt_col` to spread them across cores.

    Use this when lookup rows are large or fan out, so input size alone does not reveal the skew.
    The lookup is shuffled once, and only its hot-key rows are replicated.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Equal keys have equal hashes only if they have the same type on both sides.
    key_hash = xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    key_counts = df.groupBy(key_hash).count().filter(col("count") > num_cores)
    hot_hashes = [
        h
        for h, _ in key_counts.orderBy(desc("count")).take(
            HOT_KEYS_PER_CORE * num_cores
        )
    ]

    num_salts = when(key_hash.isin(hot_hashes), num_cores).otherwise(1)
    salted = df.withColumn("_salt", pmod(xxhash64(salt_col), num_salts).cast("int"))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    join_keys = [*keys, "_salt"]
    return (
        repartition_across_cores(salted, *join_keys)
        .join(repartition_across_cores(replicated, *join_keys), join_keys)
        .drop("_salt")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row. Unlike a window, this lets a group span tasks."""
    return null_safe_join(
        df, df.groupBy(*keys).agg(*alias_columns(aggregates)), keys, "left"
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` with no null-safe key match in `right`."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")
