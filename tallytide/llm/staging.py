"""Staging tables and prefix sums for multi-pass operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct

from tallytide.workspace import pinned

Stage = Callable[[DataFrame], DataFrame]

# Once a table is written to shared storage, its upstream shuffle files are no longer needed.
_STAGING_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materialises a DataFrame in the shared checkpoint directory.

    Staged tables survive executor loss. On exit they are deleted and the session config is restored.
    """
    with ExitStack() as stack:
        for key, value in _STAGING_SPARK_CONF.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield lambda df: stack.enter_context(pinned(df))


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, stage: Stage
) -> DataFrame:
    """Add `before`, the sum of `value` over all preceding rows, without a global window."""
    range_window = Window.partitionBy("range").orderBy(*order_by)
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = stage(
        partitioned.withColumn("before", _exclusive_prefix_sum(value, range_window))
    )
    # One row per shuffle partition.
    totals = partitioned.groupBy("range").agg(F.sum(value).alias("total"))
    offsets = totals.select(
        "range",
        _exclusive_prefix_sum(col("total"), Window.orderBy("range")).alias(
            "range_start"
        ),
    )
    joined = partitioned.join(broadcast(offsets), "range")
    return joined.select(
        *df.columns, (col("before") + col("range_start")).alias("before")
    )


def _exclusive_prefix_sum(value: Column, window) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_annotations(
    docs: DataFrame, join_key: Column, annotations: DataFrame
) -> DataFrame:
    """Left join `annotations` to `docs`, matching its unique `key` column against `join_key`.

    Unmatched documents get nulls. Column names in `docs` cannot make the join ambiguous.
    """
    value_cols = [name for name in annotations.columns if name != "key"]
    struct_col = unique_column_name(docs, "note")
    key_col = unique_column_name(docs, "key")
    packed = annotations.select(struct("*").alias(struct_col))
    # Add the key as a column so it is computed once, not in every comparison of the join's sort.
    joined = docs.withColumn(key_col, join_key).join(
        packed, col(key_col) == col(struct_col).key, "left"
    )
    return joined.withColumns(
        {name: col(struct_col)[name] for name in value_cols}
    ).drop(struct_col, key_col)
