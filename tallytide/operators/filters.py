"""Row filters. Each compares an untransformed column to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallytide.functions.columns import ColumnOrName, column
from tallytide.functions.times import EPOCH_LIMIT, Instant, timestamp_literal

Bound = Instant | int | Column | None
"""A period bound: a timestamp, epoch seconds, a column of either, or None for unbounded."""


def in_period(ts: ColumnOrName, start: Bound = None, end: Bound = None) -> Column:
    """Check `start <= ts < end`. Missing or null bounds are ignored; a null `ts` never matches."""
    ts = column(ts)
    start = _bound_to_column(start)
    end = _bound_to_column(end)
    return (
        ts.isNotNull() & (start.isNull() | (ts >= start)) & (end.isNull() | (ts < end))
    )


def filter_period(
    df: DataFrame, start: Bound = None, end: Bound = None, ts_col: str = "ts"
) -> DataFrame:
    """Filter rows to the half-open period [start, end)."""
    return df.filter(in_period(ts_col, start, end))


def filter_series(
    samples: DataFrame, group: str | None = None, metric: str | None = None
) -> DataFrame:
    """Filter samples by exact match on host, metric or both."""
    if group is not None:
        samples = samples.filter(col("group_name") == group)
    if metric is not None:
        samples = samples.filter(col("metric") == metric)
    return samples


def filter_groups(df: DataFrame, groups: Iterable[str] | None) -> DataFrame:
    """Filter rows to the given groups. None keeps all rows; an empty list keeps none."""
    if isinstance(groups, str):
        raise TypeError("groups must be a list of names, not one name")
    return df if groups is None else df.filter(col("group_name").isin(list(groups)))


def filter_non_null_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Keep samples with a non-null value, optionally restricted to the given metrics."""
    non_null = samples.filter(col("value").isNotNull())
    return non_null.filter(col("metric").isin(*metrics)) if metrics else non_null


def is_valid_epoch(seconds: ColumnOrName = "ts") -> Column:
    """Check that epoch seconds fall within [0, EPOCH_LIMIT)."""
    return in_period(seconds, 0, EPOCH_LIMIT)


def filter_dated_facts(facts: DataFrame) -> DataFrame:
    """Keep facts with a valid epoch timestamp."""
    return facts.filter(is_valid_epoch())


def filter_complete_facts(facts: DataFrame) -> DataFrame:
    """Keep facts with a valid epoch timestamp and a non-null group and count."""
    return filter_dated_facts(facts).filter(
        col("group_name").isNotNull() & col("cnt").isNotNull()
    )


def _bound_to_column(bound: Bound) -> Column:
    return (
        lit(bound)
        if bound is None or isinstance(bound, int)
        else timestamp_literal(bound)
    )
