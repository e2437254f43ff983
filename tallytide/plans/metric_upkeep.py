"""Metric table maintenance: deduplication, retention and the series catalog."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallytide.functions import times
from tallytide.functions.numbers import exact
from tallytide.functions.times import DAY, DEFAULT_TIMEZONE, Instant
from tallytide.operators.buckets import summary_columns
from tallytide.operators.filters import filter_period
from tallytide.operators.joins import with_group_aggregates
from tallytide.schemas import SERIES_KEYS
from tallytide.workspace import pin

DEDUPLICATED_SAMPLES = "group_name string, metric string, ts timestamp, value bigint, copies bigint, versions bigint"

RETAINED_SAMPLES = (
    "tier string, group_name string, metric string, ts timestamp, samples bigint, "
    "min_value bigint, max_value bigint, sum_value decimal(38,0)"
)


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by series and timestamp, keeping the maximum value.

    `copies` counts the source rows and `versions` their distinct values; `versions` > 1 indicates
    a conflict.
    """
    value_counts = samples.groupBy(*SERIES_KEYS, "ts", "value").count()
    return value_counts.groupBy(*SERIES_KEYS, "ts").agg(
        F.max("value").alias("value"),
        F.sum("count").alias("copies"),
        count("value").alias("versions"),
    )


def apply_retention_tiers(
    samples: DataFrame,
    daily_before: Instant,
    hourly_before: Instant,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Downsample the oldest samples by local 'day' and newer ones by 'hour', leaving the rest 'raw'.

    Each series' overall count, sum, minimum and maximum are preserved.
    """
    raw_cutoff = max(daily_before, hourly_before, key=times.epoch_micros)
    is_daily_tier = col("ts") < times.timestamp_literal(daily_before)
    tier = when(is_daily_tier, "day").otherwise("hour").alias("tier")
    day_start = times.day_start(times.local_day("ts", zone), zone)
    bucket_start = (
        when(is_daily_tier, day_start).otherwise(times.utc_hour()).alias("ts")
    )
    grouped = filter_period(samples, None, raw_cutoff).groupBy(
        tier, *SERIES_KEYS, bucket_start
    )
    raw = filter_period(samples, raw_cutoff, None).select(
        lit("raw").alias("tier"),
        *SERIES_KEYS,
        "ts",
        lit(1).alias("samples"),
        col("value").alias("min_value"),
        col("value").alias("max_value"),
        exact("value").alias("sum_value"),
    )
    return grouped.agg(*summary_columns()).unionByName(raw)


def series_catalog(samples: DataFrame, stale_after: timedelta = DAY) -> DataFrame:
    """List every series with its time range and sample counts.

    A series is stale if its last sample is more than `stale_after` older than the table's latest.
    """
    timestamp_counts = samples.groupBy(*SERIES_KEYS, "ts").agg(
        count("*").alias("samples"),
        count_if(col("value").isNull()).alias("null_values"),
    )
    series_stats = pin(
        timestamp_counts.groupBy(*SERIES_KEYS).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("samples").alias("samples"),
            F.sum("null_values").alias("null_values"),
            count("*").alias("instants"),
        )
    )
    catalog = with_group_aggregates(
        series_stats, ["group_name"], host_metrics=count("*")
    )
    catalog = with_group_aggregates(catalog, ["metric"], metric_hosts=count("*"))
    idle_micros = times.micros_between(
        "last_ts", series_stats.agg(F.max("last_ts")).scalar()
    )
    return catalog.withColumn("stale", idle_micros > times.micros(stale_after))
