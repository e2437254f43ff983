"""Validate rows against the rollup and metric table constraints before writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, when

from tallytide.functions.numbers import as_bigint, fits_int
from tallytide.functions.times import DEFAULT_UTC_OFFSET, parse_timestamp

MAX_NAME_LENGTH = 200
"""Maximum length of a group or metric name, in code points."""


def check_rollup(rollups: DataFrame) -> DataFrame:
    """Add `reason`: the first rollup table constraint that the row violates, or null.

    `cnt` may be an exact sum on input. It is cast to a 64-bit integer, or null on overflow.
    """
    reason = (
        when(col("from_ts").isNull() | col("to_ts").isNull(), "null_bound")
        .when(col("group_name").isNull(), "null_group")
        .when(_is_name_too_long("group_name"), "long_group")
        .when(col("cnt").isNull(), "null_cnt")
        .when(~fits_int("cnt"), "cnt_range")
    )
    return rollups.withColumns({"reason": reason, "cnt": as_bigint("cnt")})


def check_uploads(
    uploads: DataFrame, default_offset: str = DEFAULT_UTC_OFFSET
) -> DataFrame:
    """Add the parsed `ts`, and `reason`: the first metric table constraint that the row violates."""
    reason = (
        when(col("ts_text").isNull(), "null_ts")
        .when(col("ts").isNull(), "bad_ts")
        .when(col("group_name").isNull(), "null_group")
        .when(_is_name_too_long("group_name"), "long_group")
        .when(col("metric").isNull(), "null_metric")
        .when(_is_name_too_long("metric"), "long_metric")
    )
    parsed_df = uploads.withColumn("ts", parse_timestamp("ts_text", default_offset))
    return parsed_df.withColumn("reason", reason)


def filter_accepted(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return checked_df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(checked_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their `reason`."""
    return checked_df.filter(col("reason").isNotNull())


def _is_name_too_long(column_name: str) -> Column:
    return length(column_name) > MAX_NAME_LENGTH
