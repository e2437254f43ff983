"""Aggregates that select one sample per group, ordered by both timestamp and value.

Taking the min or max of a struct is equivalent but forces a sort-based aggregation. Packing both
columns into one number allows hash aggregation. Null values are never selected.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, max_by, min_by, unix_micros

from tallytide.functions.columns import ColumnOrName, column

# Larger than the difference between any two values, or any two timestamps in microseconds.
_VALUE_SPAN = Decimal(2**64)
_TIME_SPAN = Decimal(10**18)


def earliest_value(ts: ColumnOrName = "ts", value: ColumnOrName = "value") -> Column:
    """Return the earliest non-null value, breaking ties by the largest value."""
    return min_by(value, _scaled(unix_micros(ts), _VALUE_SPAN) - column(value))


def latest_value(ts: ColumnOrName = "ts", value: ColumnOrName = "value") -> Column:
    """Return the latest non-null value, breaking ties by the largest value."""
    return max_by(value, _scaled(unix_micros(ts), _VALUE_SPAN) + column(value))


def peak_time(ts: ColumnOrName = "ts", value: ColumnOrName = "value") -> Column:
    """Return the earliest timestamp at which the maximum value occurs."""
    return max_by(ts, _scaled(column(value), _TIME_SPAN) - unix_micros(ts))


def _scaled(number: Column, factor: Decimal) -> Column:
    return number * lit(factor)
