"""Monitoring checks on the metric table: reporting gaps, CPU overloads and correlated hosts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    size,
    sort_array,
    unix_seconds,
)

from tallytide.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    micros,
    micros_between,
    utc_hour,
)
from tallytide.operators.filters import filter_non_null_samples
from tallytide.operators.joins import null_safe_join, with_group_aggregates
from tallytide.operators.similarity import OverlapThreshold, cluster_similar_sets
from tallytide.plans.resampling import build_series_timeline
from tallytide.schemas import SERIES_KEYS
from tallytide.workspace import pin

CPU = "cpu_pct"

OVERLOAD_PERCENT = 90
"""CPU utilization at or above which a host is considered overloaded."""


def reporting_gaps(samples: DataFrame, min_gap: timedelta = 2 * HOUR) -> DataFrame:
    """Return the intervals longer than `min_gap` in which a series has no non-null value.

    resumed_at is null if the gap lasts to the end of the table. null_samples counts the null
    samples received during the gap, which distinguishes a broken sensor from a host outage.
    """
    # A gap cannot fit inside a bucket, so only each bucket's first and last timestamps are needed.
    bucket = bucket_start("ts", min_gap).alias("bucket")
    spans = filter_non_null_samples(samples).groupBy(*SERIES_KEYS, bucket)
    spans = spans.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_seen"))

    # Count null samples in two groups per bucket: before and after its span of non-null samples.
    null_counts = (
        samples.filter(col("value").isNull())
        .groupBy(*SERIES_KEYS, bucket, "ts")
        .count()
    )
    within_span = col("ts").between(col("first_ts"), col("last_seen"))
    null_counts = (
        null_safe_join(null_counts, spans, [*SERIES_KEYS, "bucket"], "left")
        .filter(~coalesce(within_span, lit(False)))
        .groupBy(*SERIES_KEYS, "bucket", col("ts") > col("last_seen"))
        .agg(F.min("ts").alias("at"), F.sum("count").alias("blanks"))
        .select(*SERIES_KEYS, "at", "blanks")
    )
    events = spans.withColumn("at", col("first_ts")).unionByName(
        null_counts, allowMissingColumns=True
    )

    # Backfill the next span's start so that each span is grouped with the null samples after it.
    desc_window = Window.partitionBy(*SERIES_KEYS).orderBy(desc("at"))
    resumed_at = F.min("first_ts").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_gaps = (
        events.withColumn("resumed_at", resumed_at)
        .groupBy(*SERIES_KEYS, "resumed_at")
        .agg(
            F.max("last_seen").alias("last_seen"),
            coalesce(F.sum("blanks"), lit(0)).alias("null_samples"),
        )
    )
    gap_end = coalesce("resumed_at", samples.agg(F.max("ts")).scalar())
    gaps = candidate_gaps.filter(micros_between("last_seen", gap_end) > micros(min_gap))
    return gaps.select(*SERIES_KEYS, "last_seen", "resumed_at", "null_samples")


def overload_episodes(
    samples: DataFrame,
    threshold: int = OVERLOAD_PERCENT,
    min_duration: timedelta = 5 * MINUTE,
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Return each host's CPU overload episodes that last at least `min_duration`.

    An episode ends at a value below `threshold` or at a reporting gap longer than `max_gap`.
    """
    timeline = build_series_timeline(samples, CPU)
    value = col("value")
    runs = timeline.runs(value >= threshold, max_gap, peak_value=(value, F.max))
    return runs.filter(
        micros_between("first.ts", "last_at") >= micros(min_duration)
    ).select(
        "group_name",
        col("first.ts").alias("started_at"),
        col("last_at").alias("ended_at"),
        col("length").alias("points"),
        "peak_value",
    )


def linked_host_groups(
    samples: DataFrame, min_shared_hours: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Cluster hosts that are overloaded in the same UTC hours, which suggests a common cause.

    Two hosts are linked if their sets of overloaded hours have at least `min_shared_hours` in
    common and a Jaccard similarity of at least `min_similarity`. Each cluster is a connected
    component, named after its first host. Matching is approximate: a link is missed with a
    probability of at most 0.001, and there are no false positives.
    """
    overloads = filter_non_null_samples(samples, CPU).filter(
        col("value") >= OVERLOAD_PERCENT
    )
    overload_hours = overloads.select(
        "group_name", unix_seconds(utc_hour()).alias("hour")
    ).distinct()
    # Each host's list is bounded by the number of hours in the data's time range.
    hosts = overload_hours.groupBy("group_name").agg(
        sort_array(collect_list("hour")).alias("hours")
    )
    threshold = OverlapThreshold(min_shared_hours, min_similarity)
    clustered = cluster_similar_sets(pin(hosts), "group_name", "hours", threshold)
    members = clustered.select(
        "group_name", size("hours").cast("bigint").alias("hot_hours"), "cluster_name"
    )
    return with_group_aggregates(
        pin(members), ["cluster_name"], cluster_size=count("*")
    )
