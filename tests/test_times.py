from datetime import date, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import lit

from tallytide.functions import numbers, times
from tests.rows import INT64_MAX, at, make_df, collect_tuples


def test_parse_timestamp_supports_all_offset_formats(spark):
    cases = {
        "2025-01-01 10:00:00+03": "2025-01-01 07:00",
        "2025-01-01 10:00:00 +0300": "2025-01-01 07:00",
        "2025-01-01 10:00:00": "2025-01-01 07:00",
        "2025-01-01 10:00:00.5+05:30": "2025-01-01 04:30:00.5",
        "2024-02-29 23:59:59.999999 -15:59": "2024-03-01 15:58:59.999999",
        "1582-10-10 12:00:00-00": "1582-10-10 12:00",
    }
    parsed_df = make_df(spark, zip(cases), "text string").select(
        times.parse_timestamp("text")
    )
    assert collect_tuples(parsed_df) == [(at(expected),) for expected in cases.values()]


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    # Synthetic inputs, each invalid in a different way.
    invalid_inputs = [
        *(None, "", "now", "2025-01-01", "2025-01-01 10:00", "2025-1-1 10:00:00"),
        *(" 2025-01-01 10:00:00", "2025-01-01 10:00:00 ", "2025-01-01 10:00:00\n"),
        *("2025-02-29 10:00:00", "2025-13-01 10:00:00", "0000-01-01 10:00:00"),
        *("2025-01-01 24:00:00", "2025-01-01 10:00:60", "2025-01-01T10:00:00"),
        *(
            "2025-01-01 10:00:00.",
            "2025-01-01 10:00:00.1234567",
            "２025-01-01 10:00:00",
        ),
        *(
            "2025-01-01 10:00:00+16",
            "2025-01-01 10:00:00+3",
            "2025-01-01 10:00:00+03:60",
        ),
    ]
    parsed_df = make_df(spark, zip(invalid_inputs), "text string").select(
        times.parse_timestamp("text")
    )
    assert collect_tuples(parsed_df) == [(None,)] * len(invalid_inputs)


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu", "America/Havana"]
)
def test_local_time_functions_match_zoneinfo(spark, configure, zone):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    starts = [
        "2024-03-10 00:00",
        "2024-03-31 00:00",
        "2024-10-26 20:00",
        "2024-11-03 00:00",
    ]
    offsets = [timedelta(minutes=20 * n, microseconds=-(n % 2)) for n in range(30)]
    timestamps = [
        at(start) + offset
        for start in [*starts, "1969-12-31 17:00"]
        for offset in offsets
    ]
    result_df = make_df(spark, zip(timestamps), "ts timestamp").select(
        times.to_local("ts", zone),
        times.truncate_time("ts", "hour", zone),
        times.local_day("ts", zone),
        times.hour_of_day("ts", zone),
        times.day_start(times.local_day("ts", zone), zone),
    )
    local_times = [
        ts.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for ts in timestamps
    ]
    assert collect_tuples(result_df) == [
        (
            local_time,
            local_time.replace(minute=0, second=0, microsecond=0),
            local_time.date(),
            local_time.hour,
            times.day_bounds(local_time.date(), zone)[0],
        )
        for local_time in local_times
    ]


def test_day_bounds_span_25_hours_when_dst_ends():
    start, end = times.day_bounds(date(2024, 10, 27), "Europe/Berlin")
    assert end - start == timedelta(hours=25)


def test_validate_timezone_accepts_only_exact_names(spark):
    valid_zones = [
        "UTC",
        "Europe/Moscow",
        "America/Argentina/Buenos_Aires",
        "America/Port-au-Prince",
    ]
    invalid_zones = ["utc", "europe/moscow", "+03:00", "EST", "Mars/Olympus", "", None]
    result_df = make_df(spark, zip(valid_zones + invalid_zones), "tz string").select(
        times.validate_timezone("tz")
    )
    assert collect_tuples(result_df) == list(
        zip(valid_zones + [None] * len(invalid_zones))
    )


def test_bucket_start_handles_timestamps_before_and_after_origin(spark):
    timestamps = map(
        at, ["2025-01-01 10:29:59.999999", "2025-01-01 10:30", "1960-01-01 00:00"]
    )
    start = times.bucket_start("ts", timedelta(hours=2), "2025-01-01 10:30+00")
    assert collect_tuples(
        make_df(spark, zip(timestamps), "ts timestamp").select(start)
    ) == [
        (at("2025-01-01 08:30"),),
        (at("2025-01-01 10:30"),),
        (at("1959-12-31 22:30"),),
    ]


def test_from_epoch_preserves_fractional_seconds(spark):
    result_df = spark.range(1).select(times.from_epoch(lit(1.25)))
    assert collect_tuples(result_df) == [(at("1970-01-01 00:00:01.25"),)]


def test_invalid_arguments_raise_value_error(spark):
    with pytest.raises(ValueError, match="offset"):
        times.timestamp_literal("2025-01-01 10:00")
    with pytest.raises(ValueError, match="unit"):
        times.truncate_time("ts", "fortnight")
    with pytest.raises(ValueError, match="positive"):
        times.bucket_start("ts", timedelta(0))


@pytest.mark.parametrize("ansi", [True, False])
def test_arithmetic_is_exact_at_the_64_bit_limits(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    values = [INT64_MAX, INT64_MAX, INT64_MAX, -INT64_MAX - 1, -1, 0, 86400, -86400]
    df = make_df(spark, zip(values), "n bigint")
    assert collect_tuples(df.select(numbers.floor_div("n", 86400))) == [
        (n // 86400,) for n in values
    ]
    weighted_sum_df = df.agg(numbers.exact_weighted_sum("n", lit(10**11)))
    assert collect_tuples(weighted_sum_df) == [(sum(values) * 10**11,)]
    total = numbers.exact_sum("n")
    assert collect_tuples(df.agg(total, numbers.as_bigint(total))) == [
        (Decimal(sum(values)), None)
    ]
