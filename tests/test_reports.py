"""Tests for the four standard reports, covering a worked example and edge cases."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tallytide.functions.times import day_bounds
from tallytide.operators import grid
from tallytide.operators.filters import filter_groups, filter_period
from tallytide.plans import publishing, reports
from tallytide.plans.metric_loads import METRIC_PARTITIONING
from tallytide.schemas import METRIC_SAMPLES
from tallytide.sources.versioned import VersionedFolder
from tests.rows import (
    INT64_MAX,
    at,
    collect_multiset,
    make_df,
    collect_tuples,
    parse_naive_datetime,
)

# The worked example: samples from two hosts on 1 January 2025, by local time of day.
MINUTES = [f"10:0{minute}" for minute in range(10)]
EXAMPLE_SERIES = {
    ("host-1", "ram"): zip(MINUTES, [100, 110, 120, 130, 170, 190, 100, 190, 180, 90]),
    ("host-2", "ram"): zip(
        [
            "10:00",
            "10:01",
            "10:02",
            "10:53",
            "10:54",
            "11:35",
            "11:36",
            "12:07",
            "12:08",
            "12:49",
        ],
        [1100, 1110, 1120, 1130, 1140, 1130, 1100, 1190, 1180, 1090],
    ),
    ("host-1", "hdd"): zip(
        MINUTES, [2190, 2180, 2180, 2160, 2150, 2140, 2130, 2181, 2191, 2150]
    ),
}


def local_timestamp(time_of_day, day="2025-01-01"):
    return at(f"{day} {time_of_day}+03")


EXAMPLE_ROWS = [
    *[
        (local_timestamp(time_of_day), *key, value)
        for key, pairs in EXAMPLE_SERIES.items()
        for time_of_day, value in pairs
    ],
    (local_timestamp("19:00", "2024-12-31"), "host-1", "hdd", 2000),
    (local_timestamp("10:00", "2025-01-02"), "host-1", "hdd", 2450),
]


@pytest.fixture(scope="module")
def example(spark):
    return make_df(spark, EXAMPLE_ROWS, METRIC_SAMPLES)


def make_samples_df(spark, *readings):
    rows = [
        (local_timestamp(time_of_day), "h", "m", value)
        for time_of_day, value in readings
    ]
    return make_df(spark, rows, METRIC_SAMPLES)


def test_top_values_on_example_data(example):
    assert collect_tuples(
        reports.top_values(example, local_timestamp("10:00"), local_timestamp("11:00"))
    ) == [
        ("host-1", "hdd", local_timestamp("10:08"), 2191),
        ("host-1", "hdd", local_timestamp("10:00"), 2190),
        ("host-1", "hdd", local_timestamp("10:07"), 2181),
        ("host-1", "ram", local_timestamp("10:05"), 190),
        ("host-1", "ram", local_timestamp("10:07"), 190),
        ("host-1", "ram", local_timestamp("10:08"), 180),
        ("host-2", "ram", local_timestamp("10:54"), 1140),
        ("host-2", "ram", local_timestamp("10:53"), 1130),
        ("host-2", "ram", local_timestamp("10:02"), 1120),
    ]


def test_hourly_sum_on_example_data(example):
    end = local_timestamp("10:00", "2025-01-02")
    rows = collect_tuples(
        reports.hourly_sum(example, local_timestamp("10:00"), end, ["host-1", "host-2"])
    )
    assert len(rows) == 2 * 2 * 25
    assert rows == sorted(rows, key=lambda row: row[:3])
    assert [row for row in rows if row[3] is not None] == [
        ("host-1", "hdd", local_timestamp("10:00"), 21652),
        ("host-1", "hdd", end, 2450),
        ("host-1", "ram", local_timestamp("10:00"), 1380),
        ("host-2", "ram", local_timestamp("10:00"), 5600),
        ("host-2", "ram", local_timestamp("11:00"), 2230),
        ("host-2", "ram", local_timestamp("12:00"), 3460),
    ]


@pytest.mark.parametrize(
    ("pick", "increments"), [("min", [0, -10]), ("max", [-10, 60])]
)
def test_hourly_increment_on_example_data(example, pick, increments):
    hours = [
        parse_naive_datetime("2025-01-01 11:00"),
        parse_naive_datetime("2025-01-01 12:00"),
    ]
    report = reports.hourly_increment(example, "host-2", "ram", pick=pick)
    assert collect_tuples(report) == list(zip(hours, increments))


def test_daily_min_max_aggregates_across_metrics(example):
    report = reports.daily_min_max(example, "host-1", *day_bounds(date(2025, 1, 1)))
    assert collect_tuples(report) == [
        ("host-1", parse_naive_datetime("2025-01-01 00:00"), 90, 2191)
    ]


@pytest.mark.parametrize(
    ("start", "end", "kept"),
    [
        (2, 4, [2, 3]),
        (None, 2, [1]),
        (4, None, [4]),
        (None, None, [1, 2, 3, 4]),
        (2, 2, []),
        (4, 1, []),
    ],
)
def test_filter_period_includes_start_and_excludes_end(spark, start, end, kept):
    df = make_df(spark, zip([None, 1, 2, 3, 4]), "ts bigint")
    assert collect_tuples(filter_period(df, start, end)) == list(zip(kept))


def test_filter_groups_matches_listed_names_exactly(example):
    counts = [
        filter_groups(example, groups).count()
        for groups in (None, [], [""], ["host-2"])
    ]
    assert counts == [32, 0, 0, 10]
    with pytest.raises(TypeError):
        filter_groups(example, "host-2")


def test_nulls_rank_first_and_ties_add_no_rows(spark):
    samples = make_samples_df(
        spark, ("10:03", 5), ("10:01", 5), ("10:02", 5), ("10:04", None)
    )
    assert [row[2:] for row in collect_tuples(reports.top_values(samples))] == [
        (local_timestamp("10:04"), None),
        (local_timestamp("10:01"), 5),
        (local_timestamp("10:02"), 5),
    ]


def test_grid_aligns_to_start_and_sums_can_exceed_int64(spark):
    readings = {
        "10:29": 1,
        "10:30": INT64_MAX,
        "11:29": INT64_MAX,
        "12:29": 4,
        "12:30": 8,
    }
    samples = make_samples_df(spark, *readings.items())
    report = reports.hourly_sum(
        samples, local_timestamp("10:30"), local_timestamp("11:45"), ["h", "unknown"]
    )
    assert collect_tuples(report) == [
        ("h", "m", local_timestamp("10:30"), 2 * INT64_MAX),
        ("h", "m", local_timestamp("11:30"), 4),
    ]


def test_grid_is_empty_when_start_is_after_end(example):
    assert reports.hourly_sum(
        example, local_timestamp("11:00"), local_timestamp("10:00")
    ).isEmpty()


def test_long_grid_has_no_gaps_or_duplicates(spark):
    start = at("2000-01-01 00:00")
    step = timedelta(hours=1)
    hours = grid.expand_time_grid(spark.range(1), start, start + 25_000 * step).drop(
        "id"
    )
    assert collect_tuples(hours) == [(start + n * step,) for n in range(25_001)]


def test_grid_is_unchanged_above_inline_metric_limit(spark, monkeypatch):
    rows = [(local_timestamp("10:00"), f"h{n % 3}", f"m{n}", n) for n in range(50)]
    args = (
        make_df(spark, rows, METRIC_SAMPLES),
        local_timestamp("10:00"),
        local_timestamp("11:00"),
    )
    inline_result = collect_tuples(reports.hourly_sum(*args))
    monkeypatch.setattr(grid, "MAX_INLINE_METRICS", 10)
    assert collect_tuples(reports.hourly_sum(*args)) == inline_result
    assert len(inline_result) == 3 * 50 * 2


def test_increments_span_missing_hours_but_not_all_null_hours(spark):
    samples = make_samples_df(
        spark, ("01:00", 1), ("05:00", 4), ("06:00", None), ("07:00", 9), ("08:00", 7)
    )
    assert collect_tuples(reports.hourly_increment(samples, "h", "m")) == [
        (parse_naive_datetime("2025-01-01 05:00"), 3),
        (parse_naive_datetime("2025-01-01 06:00"), None),
        (parse_naive_datetime("2025-01-01 08:00"), -2),
    ]


def test_day_boundaries_use_given_time_zone(spark):
    samples = make_samples_df(spark, ("21:29", 1), ("21:30", 2))
    assert collect_tuples(reports.daily_min_max(samples, "h", zone="Asia/Kolkata")) == [
        ("h", parse_naive_datetime("2025-01-01 00:00"), 1, 1),
        ("h", parse_naive_datetime("2025-01-02 00:00"), 2, 2),
    ]


def test_republishing_overwrites_only_target_day(spark, example, tmp_path):
    metrics = VersionedFolder(
        spark, tmp_path / "metrics", METRIC_SAMPLES, METRIC_PARTITIONING
    )
    metrics.replace(example)
    publishing.publish_reports(metrics, date(2025, 1, 1), tmp_path)
    publishing.publish_reports(metrics, date(2025, 1, 2), tmp_path)
    metrics.replace(make_samples_df(spark, ("10:00", 5)))
    assert collect_multiset(
        publishing.publish_reports(metrics, date(2025, 1, 1), tmp_path)
    ) == collect_multiset(
        [
            ("top_values", "h", 1, 5),
            ("hourly_sum", "h", 24, 5),
            ("daily_min_max", "h", 1, 10),
        ]
    )
    assert collect_tuples(
        publishing.open_report_table(spark, tmp_path, "hourly_increment").read()
    ) == [
        (
            date(2025, 1, 2),
            "host-1",
            "hdd",
            parse_naive_datetime("2025-01-02 10:00"),
            320,
        )
    ]


@pytest.mark.parametrize("crowding", ["crowded"], indirect=True)
def test_export_files_are_ordered_by_line_number(example, crowding, tmp_path):
    publishing.export_ranked(example, str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*.parquet"))
    line_numbers = [
        n for file in files for n in pq.read_table(file)["line_number"].to_pylist()
    ]
    assert len(files) > 1
    assert line_numbers == list(range(1, 33))
