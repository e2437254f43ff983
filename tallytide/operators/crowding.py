"""Detect skewed keys, which have too many rows for one task, so they can be handled separately."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tallytide.functions.columns import ColumnOrName

SKEW_THRESHOLD_CONF = "spark.tallytide.crowdedRows"
DEFAULT_SKEW_THRESHOLD = 100_000

TASK_ROWS_CONF = "spark.tallytide.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

MAX_LISTED_KEYS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered skewed and split across tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_CONF, str(DEFAULT_SKEW_THRESHOLD)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count for a task that must sort or group all of its rows."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def in_bounded_tasks(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by key into enough partitions for `count` rows, ahead of a window or aggregation.

    Spark uses a fixed number of shuffle partitions and coalesces them by compressed size, which is
    a poor estimate of memory use. Inputs that fit in one task per core are returned unchanged.
    """
    spark = rows.sparkSession
    n_tasks = ceil(count / get_rows_per_task(spark))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows
    return rows.repartition(n_tasks, *keys)


class SkewStats(NamedTuple):
    """The predicate from `detect_skewed_keys`, with row counts for non-skewed and skewed keys."""

    crowded: Column | None
    in_ordinary: int
    in_crowded: int


def detect_skewed_keys(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    threshold: int | None = None,
    per: Sequence[Column] = (),
) -> Column | None:
    """Return a predicate on the key columns matching all skewed keys, or None if there are none.

    A key is skewed if it has more than `threshold` rows (for a single value of `per`, if given).

    This scans those columns once and collects at most `MAX_LISTED_KEYS` hashes. If there are more,
    the predicate matches all keys. Callers process skewed keys with a slower but equally correct
    method, so false positives are harmless.
    """
    return compute_skew_stats(rows, keys, threshold, per).crowded


def compute_skew_stats(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    threshold: int | None = None,
    per: Sequence[Column] = (),
) -> SkewStats:
    """Compute the `detect_skewed_keys` predicate and the row counts in one pass."""
    threshold = (
        get_skew_threshold(rows.sparkSession) if threshold is None else threshold
    )
    key_hash = xxhash64(*keys)
    key_counts = rows.groupBy(key_hash.alias("fingerprint"), *per).count()
    key_counts = key_counts.groupBy("fingerprint").agg(
        F.max("count").alias("peak"), F.sum("count").alias("total")
    )
    skewed_hash = when(col("peak") > threshold, col("fingerprint"))
    counts_by_hash = dict(
        key_counts.groupBy(skewed_hash).agg(F.sum("total")).take(MAX_LISTED_KEYS + 2)
    )
    non_skewed_count = counts_by_hash.pop(None, 0)
    if len(counts_by_hash) > MAX_LISTED_KEYS:
        return SkewStats(lit(True), 0, rows.count())
    return SkewStats(
        key_hash.isin(*counts_by_hash) if counts_by_hash else None,
        non_skewed_count,
        sum(counts_by_hash.values()),
    )


@dataclass(frozen=True)
class SkewSplit:
    """Rows split into non-skewed (`ordinary`) and skewed (`crowded`) keys. Either may be None."""

    ordinary: DataFrame | None
    crowded: DataFrame | None

    @classmethod
    def by(cls, rows: DataFrame, is_skewed: Column | None) -> SkewSplit:
        """Split `rows` on the predicate from `detect_skewed_keys`."""
        if is_skewed is None:
            return cls(rows, None)
        return cls(rows.filter(~is_skewed), rows.filter(is_skewed))

    def apply(
        self, non_skewed_transform: Transform, skewed_transform: Transform
    ) -> SkewSplit:
        """Apply the corresponding transform to each side of the split."""
        return SkewSplit(
            None if self.ordinary is None else non_skewed_transform(self.ordinary),
            None if self.crowded is None else skewed_transform(self.crowded),
        )

    def union(self) -> DataFrame:
        if self.crowded is None:
            return self.ordinary
        return (
            self.crowded
            if self.ordinary is None
            else self.ordinary.unionByName(self.crowded)
        )
