"""Batch-process a queue of report requests with one job per report type.

Joining requests to samples would process a frequently requested host's samples once per request.
Instead, samples are pre-aggregated once, and each request combines the partial aggregates it needs.
An invalid request, such as one with an unknown time zone, produces no rows.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    unix_micros,
    when,
)

from tallytide.functions import times
from tallytide.functions.numbers import exact_sum
from tallytide.functions.times import (
    DAY,
    DEFAULT_TIMEZONE,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    micros,
)
from tallytide.operators.buckets import EXTREME_AGGREGATES, project_increment
from tallytide.operators.crowding import SkewSplit, detect_skewed_keys
from tallytide.operators.filters import in_period, filter_non_null_samples
from tallytide.operators.grid import distinct_keys, expand_time_grid, cross_join_metrics
from tallytide.operators.joins import (
    null_safe_join,
    join_salted,
    repartition_across_cores,
)
from tallytide.operators.periods import (
    BLOCK_KEYS,
    assign_blocks,
    join_block_summaries,
    sum_over_periods,
    split_periods_into_blocks,
)
from tallytide.operators.ranking import get_window_group_limit, top_k
from tallytide.plans.reports import TOP_VALUES_ORDER
from tallytide.schemas import SERIES_KEYS
from tallytide.workspace import pin

DEFAULT_TOP_K = 3
MAX_GRID_DURATION = 744 * HOUR

MAX_CELLS_PER_HOUR = 128
"""Maximum number of distinct grid cells overlapping a host's clock hour for join-based sums."""

# Since this date, all UTC offsets and clock changes have been multiples of 15 minutes.
_QUARTER_HOUR_ZONES_SINCE = "2012-01-01 00:00+00"


def requested_top_values(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the top samples per series for each 'top_values' request's hosts and period.

    Requests whose top_k is too large for limit pushdown before the shuffle are processed
    separately, using only their own hosts' samples, so that they do not slow down the others.
    """
    host_requests = _explode_request_hosts(requests, "top_values").fillna(
        {"top_k": DEFAULT_TOP_K}
    )
    host_requests = pin(host_requests.filter(col("top_k") >= 1))
    is_large_k = col("top_k") >= get_window_group_limit(requests.sparkSession)
    batches = host_requests.groupBy(is_large_k).agg(F.max("top_k")).collect() or [
        (False, DEFAULT_TOP_K)
    ]
    results = [
        _top_values(host_requests.filter(is_large_k == flag), samples, max_k)
        for flag, max_k in batches
    ]
    return reduce(DataFrame.union, results)


def _top_values(host_requests: DataFrame, samples: DataFrame, max_k: int) -> DataFrame:
    periods = _split_by_sampled_day(host_requests, samples).select(
        "report_id", "group_name", "top_k", "from", "to"
    )
    request_blocks = split_periods_into_blocks(pin(periods), "from", "to")
    sample_blocks = assign_blocks(samples, request_blocks, ["group_name"])
    block_top_k = top_k(
        sample_blocks, [*SERIES_KEYS, *BLOCK_KEYS], TOP_VALUES_ORDER, max_k
    )

    within_limit = col("place") <= col("top_k")
    candidates = (
        join_block_summaries(request_blocks, block_top_k, ["group_name"])
        .filter(within_limit)
        .drop("place")
    )
    ranked = top_k(
        candidates, ["report_id", *SERIES_KEYS], TOP_VALUES_ORDER, max_k
    ).filter(within_limit)
    return ranked.select("report_id", *SERIES_KEYS, "place", "ts", "value")


def explode_request_hours(
    requests: DataFrame, max_duration: timedelta = MAX_GRID_DURATION
) -> DataFrame:
    """Return a row per request and grid hour, skipping open periods and any over `max_duration`."""
    valid_requests = requests.filter(
        times.micros_between("start_ts", "end_ts") <= micros(max_duration)
    )
    return expand_time_grid(valid_requests, col("start_ts"), col("end_ts"))


def requested_hourly_sums(
    requests: DataFrame, samples: DataFrame, max_duration: timedelta = MAX_GRID_DURATION
) -> DataFrame:
    """Return gap-filled sums for each 'hourly_sum' request, on a grid starting at its start_ts."""
    series = pin(distinct_keys(samples, *SERIES_KEYS))
    host_requests = _explode_request_hosts(requests, "hourly_sum").join(
        series, "group_name", "left_semi"
    )
    hours = explode_request_hours(
        repartition_across_cores(host_requests, "report_id"), max_duration
    )
    hours = hours.select("report_id", "group_name", "hour_start")

    inclusive_end = times.add_duration("hour_start", HOUR - MICROSECOND)
    cells = distinct_keys(hours, "group_name", "hour_start")
    cells = pin(
        expand_time_grid(
            cells, times.utc_hour("hour_start"), inclusive_end, name="clock_hour"
        )
    )
    skewed_keys = detect_skewed_keys(
        cells, ["group_name"], MAX_CELLS_PER_HOUR, per=[col("clock_hour")]
    )

    values = filter_non_null_samples(samples).withColumn("clock_hour", times.utc_hour())
    strategies = partial(_sums_by_join, values), partial(
        _sums_by_running_total, values, series
    )
    sums = SkewSplit.by(cells, skewed_keys).apply(*strategies).union()
    results = null_safe_join(
        cross_join_metrics(hours, series), sums, [*SERIES_KEYS, "hour_start"], "left"
    )
    return results.select("report_id", *SERIES_KEYS, "hour_start", "sum_value")


def requested_increments(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each 'hourly_increment' request's full history, using its time zone and aggregate."""
    host_requests = _explode_request_hosts(requests, "hourly_increment").select(
        "report_id",
        *SERIES_KEYS,
        _request_time_zone(),
        coalesce("pick", lit("min")).alias("pick"),
    )
    host_requests = host_requests.filter(
        col("zone").isNotNull() & col("pick").isin(*EXTREME_AGGREGATES)
    )
    series_zone_keys = [*SERIES_KEYS, "zone"]

    # A cell falls within one local hour in every zone, so it can be aggregated before conversion.
    is_quarter_hour_aligned = col("ts") >= times.timestamp_literal(
        _QUARTER_HOUR_ZONES_SINCE
    )
    cell = when(is_quarter_hour_aligned, times.bucket_start("ts", 15 * MINUTE))
    hourly_extremes = (
        samples.groupBy(
            *SERIES_KEYS, cell.otherwise(times.bucket_start("ts", SECOND)).alias("cell")
        )
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .join(host_requests, list(SERIES_KEYS), "left_semi")
        .repartition(*SERIES_KEYS)
        .join(distinct_keys(host_requests, *series_zone_keys), list(SERIES_KEYS))
        .groupBy(
            *series_zone_keys,
            times.truncate_time("cell", "hour", col("zone")).alias("hour_start"),
        )
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    # Join each series' history to its requests as one row. Its size is bounded by the time range.
    history = sort_array(collect_list(struct("hour_start", "low", "high"))).alias(
        "history"
    )
    histories = hourly_extremes.groupBy(*series_zone_keys).agg(history)
    # Three flat arrays produce much less shuffle data than one array of structs.
    histories = histories.select(
        *series_zone_keys, "history.hour_start", "history.low", "history.high"
    )
    request_histories = join_salted(
        host_requests, histories, series_zone_keys, "report_id"
    )

    levels = when(col("pick") == "min", col("low")).otherwise(col("high"))
    previous_levels = F.slice(array_prepend(levels, None), 1, size("hour_start"))
    zipped_levels = arrays_zip("hour_start", levels, previous_levels)
    level_cols = inline(zipped_levels).alias("hour_start", "level", "previous_level")
    return project_increment(
        request_histories.select("report_id", "group_name", level_cols)
    )


def requested_daily_min_max(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each 'daily_min_max' request's min and max per host and day in its time zone."""
    host_requests = _explode_request_hosts(requests, "daily_min_max").withColumn(
        "zone", _request_time_zone()
    )
    zone, day = col("zone"), col("day")
    local_days = sequence(
        *[unix_date(times.local_day(bound, zone)) for bound in ("from", "to")]
    )
    periods = (
        _split_by_sampled_day(pin(host_requests.filter(zone.isNotNull())), samples)
        .withColumn("day", explode(local_days))
        .withColumn("day", date_from_unix_date(day))
        .select(
            "report_id",
            "group_name",
            day.cast("timestamp_ntz").alias("day_date"),
            greatest("from", times.day_start(day, zone)).alias("from"),
            least("to", times.day_start(date_add(day, 1), zone)).alias("to"),
        )
    )
    request_blocks = split_periods_into_blocks(pin(periods), "from", "to")
    block_extremes = (
        assign_blocks(samples, request_blocks, ["group_name"])
        .groupBy("group_name", *BLOCK_KEYS)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    return (
        join_block_summaries(request_blocks, block_extremes, ["group_name"])
        .groupBy("report_id", "group_name", "day_date")
        .agg(F.min("low").alias("min_value"), F.max("high").alias("max_value"))
    )


def _sums_by_join(values: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute cell sums by joining samples to the few cells that overlap their clock hour."""
    within_cell = in_period(
        "ts", col("hour_start"), times.bucket_end("hour_start", HOUR)
    )
    matched = values.join(cells, ["group_name", "clock_hour"]).filter(within_cell)
    return matched.groupBy(*SERIES_KEYS, "hour_start").agg(
        exact_sum("value").alias("sum_value")
    )


def _sums_by_running_total(
    values: DataFrame, series: DataFrame, cells: DataFrame
) -> DataFrame:
    """Compute cell sums from running totals to avoid join fan-out for hosts with many grids."""
    values = values.join(cells, ["group_name", "clock_hour"], "left_semi")
    start = unix_micros("hour_start")
    periods = distinct_keys(cells, "group_name", "hour_start").join(
        series, "group_name"
    )
    sums = sum_over_periods(
        periods.withColumns({"start": start, "end": start + micros(HOUR)}),
        values.withColumn("at", unix_micros("ts")),
        SERIES_KEYS,
        micros(MINUTE),
    )
    return sums.select(*SERIES_KEYS, "hour_start", col("total").alias("sum_value"))


def _explode_request_hosts(requests: DataFrame, report_name: str) -> DataFrame:
    """Explode the requests for `report_name` into one row per request and distinct host."""
    hosts = explode(array_distinct("group_names"))
    host_requests = requests.filter(col("report") == report_name).withColumn(
        "group_name", hosts
    )
    return host_requests.filter(col("group_name").isNotNull()).drop(
        "report", "group_names"
    )


def _request_time_zone() -> Column:
    return times.validate_timezone(coalesce("tz", lit(DEFAULT_TIMEZONE))).alias("zone")


def _split_by_sampled_day(host_requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Split each period into ranges [from, to), one per UTC day on which its host has samples.

    This bounds the cost of open-ended and very long periods by the data they cover.
    """
    days = samples.select(
        "group_name", times.bucket_start("ts", DAY).alias("utc_day")
    ).distinct()
    # Join each host's days to its requests as one row, then explode them after the shuffle.
    days = days.groupBy("group_name").agg(collect_list("utc_day").alias("utc_day"))
    days = join_salted(host_requests, days, ["group_name"], "report_id")
    bounds = {
        "from": greatest("start_ts", "utc_day"),
        "to": least("end_ts", times.bucket_end("utc_day", DAY)),
    }
    periods = days.withColumn("utc_day", explode("utc_day")).withColumns(bounds)
    return periods.filter(col("from") < col("to"))
