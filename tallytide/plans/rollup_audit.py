"""Audit and deduplicate the rollup table, which has no primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    date_sub,
    explode,
    greatest,
    lit,
    stack,
    trunc,
    unix_micros,
    weekday,
    when,
)

from tallytide.functions.numbers import as_bigint, floor_div
from tallytide.functions.times import DEFAULT_TIMEZONE, HOUR, SECOND, local_day, micros
from tallytide.operators.joins import with_group_aggregates
from tallytide.operators.periods import sum_over_periods
from tallytide.operators.timeline import Timeline
from tallytide.plans.rollups import HOUR_SECONDS

_PERIOD_KEY = ("from_ts", "to_ts", "group_name")


def compact_rollups(rollups: DataFrame) -> DataFrame:
    """Deduplicate rollups, recording the number of occurrences in `copies`.

    `conflicting` flags periods that are stored with different counts. All versions are kept,
    because only the source can determine which is correct.
    """
    versions = rollups.groupBy(*_PERIOD_KEY, "cnt").agg(count("*").alias("copies"))
    return with_group_aggregates(
        versions, _PERIOD_KEY, conflicting=F.min("cnt") != F.max("cnt")
    )


def reconcile_rollups(rollups: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile each distinct stored rollup against the source facts in its period.

    A period of exactly one UTC clock hour is end-exclusive. Any other period spans the first to the
    last observed timestamp and is end-inclusive. `verdict` is 'no_facts', 'equal' or 'differs'.
    """
    start = unix_micros("from_ts")
    end = unix_micros("to_ts")
    is_clock_hour = (start % micros(HOUR) == 0) & (end - start == micros(HOUR))
    first_second = -floor_div(-start, micros(SECOND))
    end_second = floor_div(end, micros(SECOND)) + when(is_clock_hour, 0).otherwise(1)

    bounds = {"start": first_second, "end": greatest(first_second, end_second)}
    counts = facts.select(
        "group_name", col("ts").alias("at"), col("cnt").alias("value")
    )
    period_totals = sum_over_periods(
        rollups.distinct().withColumns(bounds),
        counts.dropna(),
        ["group_name"],
        HOUR_SECONDS,
    )
    status = (
        when(col("terms") == 0, "no_facts")
        .when(col("total") == col("cnt"), "equal")
        .otherwise("differs")
    )
    return period_totals.select(
        *_PERIOD_KEY,
        "cnt",
        col("terms").alias("facts"),
        as_bigint("total").alias("source_cnt"),
        status.alias("verdict"),
    )


def rollup_coverage(rollups: DataFrame) -> DataFrame:
    """Merge each group's stored periods into contiguous ranges, with their maximum overlap depth.

    A max_depth above 1 means that summing the rollups in the range double-counts some facts.
    """
    periods = (
        rollups.filter(col("from_ts") <= col("to_ts")).select(*_PERIOD_KEY).distinct()
    )
    deltas = stack(lit(2), "from_ts", lit(1), "to_ts", lit(-1)).alias("ts", "change")
    depths = (
        Timeline.of(periods.select("group_name", deltas), ["group_name"], costly=True)
        .per_instant(depth=F.sum("change"), opened=count_if(col("change") > 0))
        .running(F.sum, "depth")
    )
    # Every boundary belongs to a range, so add a separate stop row to end the run at depth 0.
    stop_flags = explode(
        when(col("depth") == 0, lit([False, True])).otherwise(lit([False]))
    )
    merged_ranges = depths.transform(
        lambda df: df.withColumn("stop", stop_flags), ["ts", "stop"]
    ).runs(
        ~col("stop"),
        periods=(col("opened"), F.sum),
        max_depth=(col("depth"), F.max),
    )
    return merged_ranges.select(
        "group_name",
        col("first.ts").alias("stretch_from"),
        col("last_at").alias("stretch_to"),
        "periods",
        "max_depth",
    )


def calendar_totals(rollups: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Aggregate distinct rollups by the 'day', 'week' and 'month' of their start time.

    Each period has one row per group, plus a total row for all groups with a null group_name.
    """
    daily_totals = rollups.distinct().groupBy(local_day("from_ts", zone), "group_name")
    daily_totals = daily_totals.agg(
        count("*").alias("rollups"), F.sum("cnt").alias("cnt")
    )
    day = col("local_day")
    grains = create_map(
        *(lit("day"), day),
        *(lit("week"), date_sub(day, weekday(day))),
        *(lit("month"), trunc(day, "month")),
    )
    return (
        daily_totals.select("*", explode(grains).alias("grain", "period_start"))
        .withColumn("group_name", explode(array("group_name", lit(None))))
        .groupBy("grain", "period_start", "group_name")
        .agg(F.sum("rollups").alias("rollups"), F.sum("cnt").alias("cnt"))
    )
