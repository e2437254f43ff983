"""Fleet-wide reports over the full sample history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    struct,
    try_subtract,
    when,
)

from tallytide.functions.numbers import exact_sum, ratio
from tallytide.functions.picks import peak_time
from tallytide.functions.times import (
    DEFAULT_TIMEZONE,
    local_day,
    truncate_time,
    utc_hour,
)
from tallytide.operators.buckets import bucket_min_max, with_previous_bucket
from tallytide.operators.crowding import Transform
from tallytide.operators.filters import filter_non_null_samples
from tallytide.operators.quantiles import exact_percentiles
from tallytide.operators.ranking import add_row_numbers, top_k
from tallytide.plans.reports import TOP_VALUES_ORDER
from tallytide.schemas import SERIES_KEYS
from tallytide.workspace import pin

DASHBOARD_GAUGES = ("cpu_pct", "mem_mb", "disk_mb", "queue_len", "temp_c")


def top_values_daily(
    samples: DataFrame, k: int = 3, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the top `k` samples per series and local day, with their rank in `place`."""
    dated_samples = samples.select(*SERIES_KEYS, local_day("ts", zone), "ts", "value")
    top_samples = top_k(dated_samples, [*SERIES_KEYS, "local_day"], TOP_VALUES_ORDER, k)
    return top_samples.select(*SERIES_KEYS, "local_day", "place", "ts", "value")


def rank_in_series(samples: DataFrame, materialize: Transform = pin) -> DataFrame:
    """Return each sample with its rank within its series and its global row number in report order."""
    rank = col("place").alias("series_rank")
    return add_row_numbers(samples, SERIES_KEYS, TOP_VALUES_ORDER, materialize).select(
        "line_number", *SERIES_KEYS, rank, "ts", "value"
    )


def hourly_increment_all_series(
    samples: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the change in each series' hourly minimum and maximum since `previous_hour`."""
    hourly = bucket_min_max(samples, SERIES_KEYS, "hour", zone)
    with_previous = with_previous_bucket(
        hourly, columns=["hour_start", "min_value", "max_value"]
    )
    return with_previous.filter(col("previous_min_value").isNotNull()).select(
        *SERIES_KEYS,
        "hour_start",
        col("previous_hour_start").alias("previous_hour"),
        try_subtract("min_value", "previous_min_value").alias("min_increment"),
        try_subtract("max_value", "previous_max_value").alias("max_increment"),
    )


def daily_extremes(samples: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Return each host's daily minimum and maximum, with the metric and timestamp of each.

    Ties are broken by earliest timestamp, then by metric name.
    """

    def first_by(sort_key: Column) -> Column:
        candidate = struct(sort_key.alias("key"), "ts", "metric", "value")
        return F.min(when(col("value").isNotNull(), candidate))

    daily = samples.groupBy(
        "group_name", truncate_time("ts", "day", zone).alias("day_date")
    ).agg(
        first_by(col("value")).alias("min"), first_by(bitwise_not("value")).alias("max")
    )
    flattened_cols = [
        col(extreme)[field].alias(f"{extreme}_{field}")
        for extreme in ("min", "max")
        for field in ("value", "metric", "ts")
    ]
    return daily.select("group_name", "day_date", *flattened_cols)


def top_hosts_daily(
    samples: DataFrame, k: int = 10, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the top `k` hosts by peak value per metric and local day, with the total host count."""
    group_keys = ["metric", "local_day"]
    grouped = filter_non_null_samples(samples).groupBy(
        "metric", local_day("ts", zone), "group_name"
    )
    peaks = pin(
        grouped.agg(F.max("value").alias("peak_value"), peak_time().alias("peak_ts"))
    )
    top_hosts = top_k(peaks, group_keys, ["-peak_value", "peak_ts", "group_name"], k)
    host_counts = peaks.groupBy(*group_keys).agg(count("*").alias("hosts"))
    return top_hosts.join(host_counts, group_keys).select(
        *group_keys, "place", "group_name", "peak_value", "peak_ts", "hosts"
    )


def daily_percentiles(
    samples: DataFrame,
    percents: Sequence[int] = (50, 95, 99),
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Compute exact, non-interpolated percentiles per series and local day, named `p50` etc."""
    dated_samples = samples.withColumn("local_day", local_day("ts", zone))
    percentiles = {f"p{percent}": percent for percent in percents}
    return exact_percentiles(
        dated_samples, [*SERIES_KEYS, "local_day"], "value", percentiles
    )


def host_hour_wide(
    samples: DataFrame, gauges: Sequence[str] = DASHBOARD_GAUGES
) -> DataFrame:
    """Pivot samples to one row per host and UTC hour, with a column for each gauge's mean."""
    metric = col("metric")

    def gauge_mean(gauge: str) -> Column:
        value = when(metric == gauge, col("value"))
        return ratio(exact_sum(value), count(value)).alias(gauge)

    other_count = count_if(~metric.isin(*gauges)).alias("other_samples")
    return samples.groupBy("group_name", utc_hour()).agg(
        *map(gauge_mean, gauges), other_count
    )
