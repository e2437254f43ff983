"""Fact feed reports: top groups, trends and data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from tallytide.functions.names import normalize_name
from tallytide.functions.numbers import as_bigint, exact_sum, fits_int, floor_to
from tallytide.functions.times import (
    EPOCH_LIMIT,
    DEFAULT_TIMEZONE,
    SECOND,
    from_epoch,
    local_day,
    micros,
    micros_between,
)
from tallytide.operators.filters import filter_complete_facts, filter_dated_facts
from tallytide.operators.joins import with_group_aggregates
from tallytide.operators.ranking import top_k
from tallytide.plans.rollups import HOUR_SECONDS
from tallytide.workspace import pin


def daily_sums(facts: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Sum `cnt` exactly per group and local day, using facts with a timestamp, group and count."""
    grouped = filter_complete_facts(facts).groupBy(
        "group_name", local_day(from_epoch("ts"), zone)
    )
    return grouped.agg(exact_sum("cnt").alias("cnt"))


def top_groups_daily(
    facts: DataFrame, k: int = 10, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return each day's top `k` groups, plus a row with a null `group_name` totalling any others."""
    group_sums = daily_sums(facts, zone)
    daily_totals = group_sums.groupBy("local_day").agg(
        count("*").alias("groups"), F.sum("cnt").alias("day_cnt")
    )
    top_groups = top_k(group_sums, ["local_day"], ["-cnt", "group_name"], k).join(
        daily_totals, "local_day"
    )
    others = (
        top_groups.filter(col("groups") > k)
        .groupBy("local_day", "day_cnt", (col("groups") - k).alias("group_count"))
        .agg((col("day_cnt") - F.sum("cnt")).alias("cnt"), lit(k + 1).alias("place"))
    )
    combined = top_groups.withColumn("group_count", lit(1)).unionByName(
        others, allowMissingColumns=True
    )
    bigint_cols = [as_bigint(name).alias(name) for name in ("cnt", "day_cnt")]
    return combined.select(
        "local_day", "place", "group_name", "group_count", *bigint_cols
    )


def group_daily_trend(facts: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Return each group's daily sum, running total, rolling 7-day sum and week-over-week change."""
    window = Window.partitionBy("group_name").orderBy(unix_date("local_day"))
    measures = {
        "cnt": col("cnt"),
        "running_cnt": F.sum("cnt").over(window),
        "week_cnt": F.sum("cnt").over(window.rangeBetween(-6, 0)),
        "week_change": col("cnt") - F.sum("cnt").over(window.rangeBetween(-7, -7)),
    }
    bigint_cols = [as_bigint(expr).alias(name) for name, expr in measures.items()]
    return daily_sums(facts, zone).select("group_name", "local_day", *bigint_cols)


def group_name_variants(facts: DataFrame) -> DataFrame:
    """Find names that differ only in case, whitespace or Unicode form and so split a group's sum.

    `main_name` is the most frequent variant, to be used as the canonical name.
    """
    named_facts = facts.filter(col("group_name").isNotNull())
    name_counts = named_facts.groupBy("group_name").agg(count("*").alias("facts"))
    name_stats = with_group_aggregates(
        pin(name_counts.withColumn("normal_name", normalize_name("group_name"))),
        ["normal_name"],
        spellings=count("*"),
        main_name=min_by("group_name", struct(-col("facts"), "group_name")),
    )
    variants = name_stats.filter(col("spellings") > 1)
    return variants.select(
        "group_name", "normal_name", "main_name", "spellings", "facts"
    )


def fact_quality(facts: DataFrame) -> DataFrame:
    """Count, per group, the facts that a rollup would drop, skip, reject or double-count."""
    ts = col("ts")
    cnt = col("cnt")
    row_count = col("count")
    checks = {
        "null_ts": ts.isNull(),
        "wild_ts": (ts < 0) | (ts >= EPOCH_LIMIT),
        "null_cnt": cnt.isNull(),
        "negative_cnt": cnt < 0,
        "huge_cnt": ~fits_int(cnt),
    }
    distinct_facts = facts.groupBy("group_name", "ts", "cnt").count()
    return distinct_facts.groupBy("group_name").agg(
        F.sum(row_count).alias("facts"),
        *[
            F.sum(when(failed, row_count).otherwise(0)).alias(name)
            for name, failed in checks.items()
        ],
        F.sum(row_count - 1).alias("repeats"),
    )


def late_arrival_losses(
    arrivals: DataFrame,
    grace_periods: Sequence[int],
    period_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Count late-arriving facts and affected rollups per UTC day and grace period (in seconds).

    A fact is late if it arrived at or after the end of its rollup period plus the grace period. A
    rollup is incomplete if any of its facts is late, and lost if all are. Facts are pre-aggregated
    per rollup, so they are read and shuffled once regardless of the number of grace periods.
    """
    period_start = floor_to("ts", period_seconds)
    delay = micros_between(from_epoch(period_start + period_seconds), "arrived_at")
    late_counts = [
        struct(
            lit(seconds).alias("allowance_seconds"),
            count_if(delay >= seconds * micros(SECOND)).alias("late"),
        )
        for seconds in grace_periods
    ]
    utc_day = local_day(from_epoch("start"), "UTC").alias("utc_day")
    return (
        filter_dated_facts(arrivals)
        .groupBy(period_start.alias("start"), "group_name")
        .agg(count("*").alias("facts"), array(*late_counts).alias("late"))
        .select(utc_day, "facts", inline("late"))
        .groupBy("utc_day", "allowance_seconds")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("late").alias("late_facts"),
            count("*").alias("rollups"),
            count_if(col("late") > 0).alias("incomplete_rollups"),
            count_if(col("late") == col("facts")).alias("lost_rollups"),
        )
    )
