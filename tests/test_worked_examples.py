"""Edge-case tests for the built-in queries, with small inputs and hand-computed results.

All names and API responses are synthetic.
"""

import json
from datetime import date, timedelta

import pytest

from tallytide.queries.catalog import QUERIES
from tests import odd_tables
from tests.rows import INT64_MAX, at, collect_multiset, parse_naive_datetime

MIDNIGHT = at("2025-01-01 00:00+03")
MIDNIGHT_EPOCH_SECONDS = int(MIDNIGHT.timestamp())
EVE, DAY = date(2024, 12, 31), date(2025, 1, 1)
HOST_METRIC_KEY = ("h", "m")


def ts_after_midnight(hours=0, minutes=0, us=0):
    """Return a timestamp offset from local midnight at the start of `DAY`."""
    return MIDNIGHT + timedelta(hours=hours, minutes=minutes, microseconds=us)


def clock(hours):
    return parse_naive_datetime("2025-01-01 00:00") + timedelta(hours=hours)


def make_series_rows(*points, host="h", metric="m"):
    return [(ts, host, metric, value) for ts, value in points]


def make_report_request(
    request_id,
    report_type,
    hosts=("h",),
    start=None,
    end=None,
    tz=None,
    k=None,
    pick=None,
):
    return request_id, report_type, hosts and list(hosts), "m", start, end, tz, k, pick


def make_json_body(*facts):
    return json.dumps([dict(zip(("ts", "group_name", "cnt"), fact)) for fact in facts])


def poll(
    response_id, body="[]", bounds=(0, 10), status=200, source=1, ms=None, minute=None
):
    return (
        response_id,
        source,
        ts_after_midnight(12, response_id if minute is None else minute),
        *bounds,
        status,
        ms,
        body,
    )


@pytest.fixture
def check(spark, tmp_path, request):
    """Return a helper that runs the query matching the test's name and asserts its result."""

    def assert_query_result(expected, **tables):
        query = QUERIES[request.function.__name__.removeprefix("test_")]
        assert collect_multiset(
            query(spark, odd_tables.write(tmp_path, tables))
        ) == collect_multiset(expected)

    return assert_query_result


def test_requested_top_values(check):
    samples = make_series_rows(
        (ts_after_midnight(0, us=-1), 9),
        (ts_after_midnight(0), 5),
        (ts_after_midnight(1), 5),
        (ts_after_midnight(2), None),
        (ts_after_midnight(3, us=-1), 1),
        (ts_after_midnight(3), 8),
    )
    requests = [
        make_report_request(
            1,
            "top_values",
            ["h", "h", None],
            ts_after_midnight(0),
            ts_after_midnight(3),
        ),
        make_report_request(2, "top_values", end=ts_after_midnight(0), k=5000),
        make_report_request(3, "top_values", k=0),
        make_report_request(4, "top_values", None),
    ]
    expected = [
        (1, *HOST_METRIC_KEY, 1, ts_after_midnight(2), None),
        (1, *HOST_METRIC_KEY, 2, ts_after_midnight(0), 5),
        (1, *HOST_METRIC_KEY, 3, ts_after_midnight(1), 5),
    ]
    check(
        [*expected, (2, *HOST_METRIC_KEY, 1, ts_after_midnight(0, us=-1), 9)],
        report_requests=requests,
        metric_samples=samples,
    )


def test_requested_hourly_sums(check):
    samples = make_series_rows(
        (ts_after_midnight(0, 30, -1), 1),
        (ts_after_midnight(0, 30), INT64_MAX),
        (ts_after_midnight(1), INT64_MAX),
        (ts_after_midnight(2, 29), 4),
        (ts_after_midnight(2, 30), 8),
    )
    samples += make_series_rows((ts_after_midnight(99), 1), host="other", metric="n")
    requests = [
        make_report_request(
            1,
            "hourly_sum",
            ["h", "unknown"],
            ts_after_midnight(0, 30),
            ts_after_midnight(1, 30),
        ),
        make_report_request(
            2,
            "hourly_sum",
            start=ts_after_midnight(0),
            end=ts_after_midnight(744, us=1),
        ),
        make_report_request(
            3, "hourly_sum", start=ts_after_midnight(1), end=ts_after_midnight(0)
        ),
    ]
    expected = [
        (1, *HOST_METRIC_KEY, ts_after_midnight(0, 30), 2 * INT64_MAX),
        (1, *HOST_METRIC_KEY, ts_after_midnight(1, 30), 4),
    ]
    expected += [
        (1, "h", "n", ts_after_midnight(0, 30), None),
        (1, "h", "n", ts_after_midnight(1, 30), None),
    ]
    check(expected, report_requests=requests, metric_samples=samples)


def test_requested_increments(check):
    # DST ended in Berlin that night, so the 02:00 local hour occurred twice.
    dst_points = [
        (at(f"2024-10-27 0{hour}:10"), value) for hour, value in enumerate([3, 10, 14])
    ]
    requests = [
        make_report_request(1, "hourly_increment", tz="Europe/Berlin"),
        make_report_request(
            2,
            "hourly_increment",
            tz="Europe/Berlin",
            pick="max",
            end=at("2000-01-01 00:00"),
        ),
        make_report_request(3, "hourly_increment", tz="europe/berlin"),
    ]
    expected = [
        (1, "h", parse_naive_datetime("2024-10-27 03:00"), 11),
        (2, "h", parse_naive_datetime("2024-10-27 03:00"), 4),
    ]
    check(
        expected, report_requests=requests, metric_samples=make_series_rows(*dst_points)
    )


def test_increments_with_hot_key_duplicate_and_empty_requests(spark, tmp_path):
    points = [
        (ts_after_midnight(hour), value)
        for hour, value in enumerate([1, None, 5, 7, -INT64_MAX, INT64_MAX])
    ]
    samples = (
        make_series_rows(*points) * 2
        + make_series_rows(*points, host="")
        + make_series_rows(*points, host=None)
    )
    request_ids = [*range(40), 0]
    requests = [
        make_report_request(request_id, "hourly_increment")
        for request_id in request_ids
    ]
    requests += [
        make_report_request(41, "hourly_increment", ["", None]),
        make_report_request(42, "hourly_increment", []),
    ]
    data_dir = odd_tables.write(
        tmp_path, {"report_requests": requests, "metric_samples": samples}
    )

    request_keys = [*((request_id, "h") for request_id in request_ids), (41, "")]
    increments = [(clock(1), None), (clock(3), 2), (clock(4), None), (clock(5), None)]
    expected = [(*key, *increment) for key in request_keys for increment in increments]
    assert collect_multiset(
        QUERIES["requested_increments"](spark, data_dir)
    ) == collect_multiset(expected)


def test_requested_daily_min_max(check):
    samples = make_series_rows(
        (ts_after_midnight(0, us=-1), 1),
        (ts_after_midnight(0), 5),
        (ts_after_midnight(3), None),
    ) + make_series_rows((ts_after_midnight(1), 7), metric="n")
    requests = [
        make_report_request(1, "daily_min_max", end=ts_after_midnight(1)),
        make_report_request(2, "daily_min_max", tz="UTC"),
    ]
    expected = [(1, "h", clock(-24), 1, 1), (1, "h", clock(0), 5, 5)]
    expected += [(2, "h", clock(-24), 1, 7), (2, "h", clock(0), None, None)]
    check(expected, report_requests=requests, metric_samples=samples)


def test_time_grid(check):
    requests = [
        make_report_request(
            1, "hourly_sum", start=ts_after_midnight(0), end=ts_after_midnight(25_000)
        ),
        make_report_request(2, "hourly_sum"),
    ]
    check(
        [(1, ts_after_midnight(hour)) for hour in range(25_001)],
        report_requests=requests,
    )


def test_poll_outcomes(check):
    responses = [
        poll(1, status=None),
        poll(2, make_json_body((1, "a", 1)), status=300),
        poll(3, ""),
        poll(4, "null"),
        poll(5, make_json_body((10, "a", 1), (-1, "a", 1)), (None, 10)),
        poll(6, make_json_body((0, "a", 2**31 - 1), (9, "a", 1), (9, "b", 1))),
        poll(7, make_json_body((0, "a", 2**31), (9, "a", -1)), status=299),
    ]
    failures = enumerate(["no_answer", "http_error", "bad_json", "not_array"], 1)
    expected = [
        (response_id, outcome, False, 0, 0, 0) for response_id, outcome in failures
    ]
    expected += [(5, "empty", False, 2, 0, 0), (6, "rejected", False, 3, 2, 1)]
    check([*expected, (7, "written", True, 2, 1, 0)], api_responses=responses)


def test_poll_coverage_gaps(check):
    sources = [(1, "a", None, None, 50), (2, "b", None, 7, None), (3, "c", None, 9, 3)]
    responses = [
        poll(1, bounds=(5, 10)),
        poll(2, bounds=(10, 20)),
        poll(3, "{}", (20, 30)),
    ]
    responses += [poll(4, bounds=(25, 25)), poll(5, bounds=(40, None))]
    check(
        [(1, 0, 5), (1, 20, 40), (2, 7, 10**10)],
        api_sources=sources,
        api_responses=responses,
    )


def test_response_revisions(check):
    responses = [
        poll(
            9, make_json_body((1, "same", 2), (1, "gone", 1), (1, "grown", 1)), minute=0
        ),
        poll(2, "<html>"),
        poll(
            3,
            make_json_body(
                (99, "same", 1), (1, "same", 1), (1, "grown", 5), (1, "new", 3)
            ),
        ),
        poll(4, bounds=(0, 11)),
    ]
    expected = [
        (3, 9, 1, "gone", 1, None),
        (3, 9, 1, "grown", 1, 5),
        (3, 9, 1, "new", None, 3),
    ]
    check(expected, api_responses=responses)


def test_source_health(check):
    responses = [
        poll(1, status=None, ms=1000),
        poll(2, status=500, ms=30),
        poll(3, "7", ms=10),
    ]
    responses += [poll(4, ms=20), poll(5), poll(6, source=2)]
    expected = [
        (1, "a", DAY, 5, 1, 1, 1, 2, 20, 1000),
        (2, None, DAY, 1, 0, 0, 0, 1, None, None),
    ]
    check(expected, api_sources=[(1, "a", None, None, None)], api_responses=responses)


def test_source_outages(check):
    responses = [poll(1, None), poll(2), poll(3, status=None), poll(4, "{}"), poll(5)]
    responses += [poll(6, status=404), poll(7, status=404)]
    expected = [
        (
            1,
            3,
            ts_after_midnight(12, 3),
            ts_after_midnight(12, 4),
            2,
            1,
            ts_after_midnight(12, 5),
        ),
        (1, 6, ts_after_midnight(12, 6), ts_after_midnight(12, 7), 2, 0, None),
    ]
    check(expected, api_responses=responses)


def test_payload_field_profile(check):
    responses = [
        poll(1, '[{"a": "x", "a": 1}, {"a": 2, "A": {"deep": 1}}, 5]'),
        poll(2, '[{"a": 3}, {"a": 1e2}]'),
        poll(3, '[{"b": 1}]', status=500),
    ]
    expected = [
        (1, "a", "integer", 3, 2, ts_after_midnight(12, 1), ts_after_midnight(12, 2)),
        (1, "a", "number", 1, 1, ts_after_midnight(12, 2), ts_after_midnight(12, 2)),
        (1, "A", "object", 1, 1, ts_after_midnight(12, 1), ts_after_midnight(12, 1)),
    ]
    check(expected, api_responses=responses)


def test_merge_polled_facts(check):
    responses = [
        poll(
            1,
            make_json_body(*((ts, "old", 1) for ts in (-1, 4, 5, 10, 11, 20))),
            (None, None),
        ),
        poll(
            2,
            make_json_body((4, "outside", 1), (5, None, None), (5, None, None)),
            (5, 11),
        ),
        poll(3, bounds=(20, 21)),
        poll(4, bounds=(0, 99), status=500),
        poll(
            5,
            make_json_body((-INT64_MAX - 1, "far", 1), (INT64_MAX - 1, "far", 1)),
            (-INT64_MAX - 1, INT64_MAX),
            source=2,
        ),
    ]
    expected = [(1, 1, 1, 4, "old", 1), (1, 1, 4, 11, "old", 1)]
    expected += [(1, 2, 1, 5, None, None), (1, 2, 2, 5, None, None)]
    check(
        [
            *expected,
            (2, 5, 0, -INT64_MAX - 1, "far", 1),
            (2, 5, 1, INT64_MAX - 1, "far", 1),
        ],
        api_responses=responses,
    )


def test_lateness_allowance_report(check):
    noon = MIDNIGHT_EPOCH_SECONDS + 12 * 3600
    arrivals = [
        (1, ts_after_midnight(13, us=-1), noon, "a", 1),
        (2, ts_after_midnight(13), noon + 3599, "a", None),
    ]
    arrivals += [
        (3, ts_after_midnight(13, 1), noon, None, 1),
        (4, ts_after_midnight(99), -1, "a", 1),
    ]
    expected = [
        (DAY, 0, 3, 2, 2, 2, 1),
        (DAY, 10, 3, 1, 2, 1, 1),
        (DAY, 60, 3, 1, 2, 1, 1),
    ]
    expected += [
        (DAY, seconds, 3, 0, 2, 0, 0) for seconds in (600, 3600, 7200, 21600, 86400)
    ]
    check(expected, fact_arrivals=arrivals)


def test_rollup_compact(check):
    duplicated = (ts_after_midnight(0), ts_after_midnight(1), "a", 1)
    conflicting = (ts_after_midnight(0), ts_after_midnight(1), "a", 2)
    unique = (ts_after_midnight(0), ts_after_midnight(2), "a", 2)
    expected = [(*duplicated, 2, True), (*conflicting, 1, True), (*unique, 1, False)]
    check(expected, stored_rollups=[duplicated, duplicated, conflicting, unique])


def test_rollup_reconcile(check):
    facts = [
        (MIDNIGHT_EPOCH_SECONDS, "a", 1),
        (MIDNIGHT_EPOCH_SECONDS, "a", 1),
        (MIDNIGHT_EPOCH_SECONDS + 3600, "a", 5),
        (MIDNIGHT_EPOCH_SECONDS + 1, "a", None),
    ]
    matching = (ts_after_midnight(0), ts_after_midnight(1), "a", 2)
    mismatched = (ts_after_midnight(0, us=-1), ts_after_midnight(1), "a", 2)
    reversed_range = (ts_after_midnight(1), ts_after_midnight(0), "a", 2)
    expected = [
        (*matching, 2, 2, "equal"),
        (*mismatched, 3, 7, "differs"),
        (*reversed_range, 0, None, "no_facts"),
    ]
    check(
        expected,
        stored_rollups=[matching, matching, mismatched, reversed_range],
        source_facts=facts,
    )


def test_rollup_coverage(check):
    periods = [(0, 1), (0, 1), (1, 2), (3, 6), (4, 5), (7, 7), (9, 0)]
    rollups = [
        (ts_after_midnight(start), ts_after_midnight(end), "a", count)
        for count, (start, end) in enumerate(periods)
    ]
    expected = [
        ("a", ts_after_midnight(0), ts_after_midnight(2), 2, 1),
        ("a", ts_after_midnight(3), ts_after_midnight(6), 2, 2),
        ("a", ts_after_midnight(7), ts_after_midnight(7), 1, 0),
    ]
    check(expected, stored_rollups=rollups)


def test_rollup_calendar_totals(check):
    rollups = [
        (ts_after_midnight(0, us=-1), ts_after_midnight(5), "", 1),
        (ts_after_midnight(0), ts_after_midnight(1), "", 2),
        (ts_after_midnight(0), ts_after_midnight(1), "", 2),
    ]
    totals = [
        ("day", EVE, 1, 1),
        ("day", DAY, 1, 2),
        ("week", date(2024, 12, 30), 2, 3),
    ]
    totals += [("month", date(2024, 12, 1), 1, 1), ("month", DAY, 1, 2)]
    check(
        [(*row[:2], name, *row[2:]) for row in totals for name in ("", None)],
        stored_rollups=rollups,
    )


def test_top_groups_daily(check):
    facts = [(MIDNIGHT_EPOCH_SECONDS, name, 2) for name in "abcdefghijk"] + [
        (MIDNIGHT_EPOCH_SECONDS, "z", 3),
        (MIDNIGHT_EPOCH_SECONDS, None, 9),
    ]
    expected = [(DAY, rank, name, 1, 2, 25) for rank, name in enumerate("abcdefghi", 2)]
    check(
        [(DAY, 1, "z", 1, 3, 25), *expected, (DAY, 11, None, 2, 4, 25)],
        source_facts=facts,
    )


def test_group_daily_trend(check):
    facts = [
        (MIDNIGHT_EPOCH_SECONDS, "a", 1),
        (MIDNIGHT_EPOCH_SECONDS + 7 * 86400 - 1, "a", 10),
        (MIDNIGHT_EPOCH_SECONDS + 7 * 86400, "a", 100),
    ]
    expected = [("a", DAY, 1, 1, 1, None), ("a", date(2025, 1, 7), 10, 11, 11, None)]
    check([*expected, ("a", date(2025, 1, 8), 100, 111, 110, 99)], source_facts=facts)


def test_group_name_variants(check):
    names = [
        "caf\xe9 x",
        "caf\xe9 x",
        " CAFE\N{COMBINING ACUTE ACCENT}\t\nx",
        "cafe x",
        None,
    ]
    expected = [
        (names[0], names[0], names[0], 2, 2),
        (names[2], names[0], names[0], 2, 1),
    ]
    check(expected, source_facts=[(None, name, None) for name in names])


def test_fact_quality(check):
    facts = [(None, None, None)] * 3 + [
        (10**10, None, -(2**31) - 1),
        (0, None, -(2**31)),
    ]
    check([(None, 5, 3, 1, 3, 2, 1, 2)], source_facts=facts)


def test_metric_dedup(check):
    samples = make_series_rows(
        (ts_after_midnight(0), 1),
        (ts_after_midnight(0), 1),
        (ts_after_midnight(0), 2),
        (ts_after_midnight(0), None),
        (ts_after_midnight(0, us=1), None),
    )
    check(
        [
            (*HOST_METRIC_KEY, ts_after_midnight(0), 2, 4, 2),
            (*HOST_METRIC_KEY, ts_after_midnight(0, us=1), None, 1, 0),
        ],
        metric_samples=samples,
    )


def test_metric_retention(check):
    hourly_cutoff, raw_cutoff = -31 * 24, -48
    samples = make_series_rows(
        (ts_after_midnight(hourly_cutoff, us=-1), INT64_MAX),
        (ts_after_midnight(hourly_cutoff - 24), INT64_MAX),
        (ts_after_midnight(hourly_cutoff), None),
        (ts_after_midnight(raw_cutoff, us=-1), 3),
    )
    expected = [
        (
            "day",
            *HOST_METRIC_KEY,
            ts_after_midnight(hourly_cutoff - 24),
            2,
            INT64_MAX,
            INT64_MAX,
            2 * INT64_MAX,
        ),
        (
            "hour",
            *HOST_METRIC_KEY,
            ts_after_midnight(hourly_cutoff),
            1,
            None,
            None,
            None,
        ),
        ("hour", *HOST_METRIC_KEY, ts_after_midnight(raw_cutoff - 1), 1, 3, 3, 3),
        *[("raw", *HOST_METRIC_KEY, ts_after_midnight(raw_cutoff), 1, 4, 4, 4)] * 2,
    ]
    check(
        expected,
        metric_samples=samples
        + make_series_rows((ts_after_midnight(raw_cutoff), 4)) * 2,
    )


def test_series_catalog(check):
    samples = make_series_rows(
        (ts_after_midnight(0), 1),
        (ts_after_midnight(0), None),
        (ts_after_midnight(24), None),
    ) + make_series_rows((ts_after_midnight(0), 1), metric="n")
    expected = [
        (
            *HOST_METRIC_KEY,
            ts_after_midnight(0),
            ts_after_midnight(24),
            3,
            2,
            2,
            2,
            2,
            False,
        ),
        ("h", "n", ts_after_midnight(0), ts_after_midnight(0), 1, 0, 1, 2, 1, False),
        (
            "g",
            "m",
            ts_after_midnight(0, us=-1),
            ts_after_midnight(0, us=-1),
            1,
            0,
            1,
            1,
            2,
            True,
        ),
    ]
    check(
        expected,
        metric_samples=samples
        + make_series_rows((ts_after_midnight(0, us=-1), 1), host="g"),
    )


def test_top_values_daily(check):
    samples = make_series_rows(
        (ts_after_midnight(0, us=-1), 1),
        (ts_after_midnight(1), 5),
        (ts_after_midnight(0), 5),
        (ts_after_midnight(0), 5),
        (ts_after_midnight(2), None),
    )
    expected = [
        (*HOST_METRIC_KEY, DAY, 1, ts_after_midnight(2), None),
        (*HOST_METRIC_KEY, DAY, 2, ts_after_midnight(0), 5),
        (*HOST_METRIC_KEY, DAY, 3, ts_after_midnight(0), 5),
    ]
    check(
        [(*HOST_METRIC_KEY, EVE, 1, ts_after_midnight(0, us=-1), 1), *expected],
        metric_samples=samples,
    )


def test_hourly_increment_all_series(check):
    samples = make_series_rows(
        (ts_after_midnight(0), 1),
        (ts_after_midnight(0, 59), 9),
        (ts_after_midnight(5), 4),
        (ts_after_midnight(6), None),
        (ts_after_midnight(7), 2),
    )
    expected = [
        (*HOST_METRIC_KEY, clock(5), clock(0), 3, -5),
        (*HOST_METRIC_KEY, clock(6), clock(5), None, None),
    ]
    check(expected, metric_samples=samples)


def test_daily_min_max_all_groups(check):
    samples = make_series_rows(
        (ts_after_midnight(2), 1),
        (ts_after_midnight(3), 9),
        (ts_after_midnight(24), None),
    ) + make_series_rows(
        (ts_after_midnight(1), 1), (ts_after_midnight(3), 9), metric="n"
    )
    expected = [
        ("h", clock(0), 1, "n", ts_after_midnight(1), 9, "m", ts_after_midnight(3)),
        ("h", clock(24), *[None] * 6),
    ]
    check(expected, metric_samples=samples)


def test_top_hosts_daily(check):
    samples = [(ts_after_midnight(2), host, "m", 5) for host in "abcdefghijz"]
    samples += [
        (ts_after_midnight(1), "z", "m", 5),
        (ts_after_midnight(1), "mute", "m", None),
    ]
    expected = [
        ("m", DAY, rank, host, 5, ts_after_midnight(2), 11)
        for rank, host in enumerate("abcdefghi", 2)
    ]
    check(
        [("m", DAY, 1, "z", 5, ts_after_midnight(1), 11), *expected],
        metric_samples=samples,
    )


def test_daily_percentiles(check):
    samples = make_series_rows(
        (ts_after_midnight(0), None),
        *((ts_after_midnight(0), INT64_MAX - 20 + rank) for rank in range(1, 21)),
    )
    check(
        [(*HOST_METRIC_KEY, DAY, 20, INT64_MAX - 10, INT64_MAX - 1, INT64_MAX)],
        metric_samples=samples,
    )


def test_host_hour_wide(check):
    samples = make_series_rows(
        (ts_after_midnight(0), -1),
        (ts_after_midnight(0, 59), 4),
        (ts_after_midnight(0), None),
        metric="cpu_pct",
    )
    samples += make_series_rows((ts_after_midnight(1), None), metric="CPU_PCT")
    check(
        [
            ("h", ts_after_midnight(0), 1.5, *[None] * 4, 0),
            ("h", ts_after_midnight(1), *[None] * 5, 1),
        ],
        metric_samples=samples,
    )


def test_hourly_first_last(check):
    samples = make_series_rows(
        (ts_after_midnight(0), None),
        (ts_after_midnight(0, 1), 3),
        (ts_after_midnight(0, 1), 7),
        (ts_after_midnight(0, 59), 1),
        (ts_after_midnight(30), 2),
    )
    expected = [
        (
            *HOST_METRIC_KEY,
            ts_after_midnight(0),
            ts_after_midnight(0, 1),
            7,
            ts_after_midnight(0, 59),
            1,
            None,
        ),
        (
            *HOST_METRIC_KEY,
            ts_after_midnight(30),
            ts_after_midnight(30),
            2,
            ts_after_midnight(30),
            2,
            -5,
        ),
    ]
    check(expected, metric_samples=samples)


def test_counter_increase(check):
    points = [
        (ts_after_midnight(0), 10),
        (ts_after_midnight(2), 12),
        (ts_after_midnight(2), 15),
        (ts_after_midnight(2, 1), -1),
        (ts_after_midnight(2, 2), 15),
        (ts_after_midnight(2, 3), 4),
    ]
    check(
        [("h", ts_after_midnight(2), 3, 1, 9)],
        metric_samples=make_series_rows(*points, metric="net_kb"),
    )


def test_hourly_gap_fill(check):
    samples = make_series_rows(
        (ts_after_midnight(0), 0),
        (ts_after_midnight(0), 10),
        (ts_after_midnight(1), None),
        (ts_after_midnight(24), 58),
        (ts_after_midnight(49), 1),
    )
    expected = [
        (*HOST_METRIC_KEY, ts_after_midnight(hour), hour == 0, 10, 10 + 2 * hour)
        for hour in range(24)
    ]
    check(
        [
            *expected,
            (*HOST_METRIC_KEY, ts_after_midnight(24), True, 58, 58),
            (*HOST_METRIC_KEY, ts_after_midnight(49), True, 1, 1),
        ],
        metric_samples=samples,
    )


def test_time_weighted_mean(check):
    samples = make_series_rows(
        (ts_after_midnight(-1, 30), 2),
        (ts_after_midnight(-1, 30), 8),
        (ts_after_midnight(5), 4),
        (ts_after_midnight(5, 10), None),
        (ts_after_midnight(5, 30), 1),
    )
    check(
        [
            (*HOST_METRIC_KEY, EVE, 1800 * 10**6, 8),
            (*HOST_METRIC_KEY, DAY, 7200 * 10**6, 3.5),
        ],
        metric_samples=samples,
    )


def test_trailing_hour_stats(check):
    samples = make_series_rows(
        (ts_after_midnight(0), 9),
        (ts_after_midnight(1, us=-1), 1),
        (ts_after_midnight(1), 4),
        (ts_after_midnight(1), 4),
        (ts_after_midnight(2), None),
    )
    expected = [
        (*HOST_METRIC_KEY, ts_after_midnight(0), 1, 9, 9),
        (*HOST_METRIC_KEY, ts_after_midnight(1, us=-1), 2, 5, 9),
        (*HOST_METRIC_KEY, ts_after_midnight(1), 3, 3, 4),
    ]
    check(expected, metric_samples=samples)


def test_align_cpu_memory(check):
    memory_samples = make_series_rows(
        (ts_after_midnight(0), 5),
        (ts_after_midnight(0), 6),
        (ts_after_midnight(0, 20), None),
        metric="mem_mb",
    )
    cpu_samples = make_series_rows(
        (ts_after_midnight(0, us=-1), 1),
        (ts_after_midnight(0), 2),
        (ts_after_midnight(0, 30), None),
        (ts_after_midnight(0, 30, 1), 4),
        metric="cpu_pct",
    )
    expected = [
        ("h", ts_after_midnight(0, us=-1), 1, None, None),
        ("h", ts_after_midnight(0), 2, ts_after_midnight(0), 6),
    ]
    expected += [
        ("h", ts_after_midnight(0, 30), None, ts_after_midnight(0), 6),
        ("h", ts_after_midnight(0, 30, 1), 4, None, None),
    ]
    check(expected, metric_samples=memory_samples + cpu_samples)


def test_reporting_gaps(check):
    samples = make_series_rows(
        (ts_after_midnight(0), 1),
        (ts_after_midnight(2), 1),
        (ts_after_midnight(2), None),
        (ts_after_midnight(3), None),
        (ts_after_midnight(4, us=1), 1),
        (ts_after_midnight(7), None),
    )
    check(
        [
            (*HOST_METRIC_KEY, ts_after_midnight(2), ts_after_midnight(4, us=1), 1),
            (*HOST_METRIC_KEY, ts_after_midnight(4, us=1), None, 1),
        ],
        metric_samples=samples,
    )


def test_overload_episodes(check):
    points = [
        (ts_after_midnight(-1), 90),
        (ts_after_midnight(0), 5),
        (ts_after_midnight(0), 97),
        (ts_after_midnight(1, us=1), 99),
        (ts_after_midnight(1, 5), 99),
        (ts_after_midnight(1, 6), 89),
    ]
    points += [
        (ts_after_midnight(1, 7), 90),
        (ts_after_midnight(1, 8), None),
        (ts_after_midnight(1, 12), 91),
    ]
    expected = [
        ("h", ts_after_midnight(-1), ts_after_midnight(0), 2, 97),
        ("h", ts_after_midnight(1, 7), ts_after_midnight(1, 12), 2, 91),
    ]
    check(expected, metric_samples=make_series_rows(*points, metric="cpu_pct"))


def test_robust_outliers(check):
    samples = make_series_rows(
        *[(ts_after_midnight(0), 50)] * 7,
        (ts_after_midnight(1), 56),
        (ts_after_midnight(2), 43),
        (ts_after_midnight(2), 43),
    )
    samples += make_series_rows(
        *[(ts_after_midnight(0), 50)] * 8,
        (ts_after_midnight(1), 999),
        host="nine values",
    )
    check([(*HOST_METRIC_KEY, ts_after_midnight(2), 43, 50, 0)], metric_samples=samples)


def test_seasonal_anomalies(check):
    history = [(ts_after_midnight(-24 * days), 10) for days in range(3, 8)]
    insufficient_history = [
        (ts_after_midnight(1 - 24 * days), 10) for days in range(3, 7)
    ]
    samples = make_series_rows(
        *history,
        *insufficient_history,
        (ts_after_midnight(0), 10),
        (ts_after_midnight(1), 99),
        (ts_after_midnight(24), 11),
        metric="temp_c",
    )
    expected = [
        ("h", "temp_c", ts_after_midnight(0), 10, 10, 0, False),
        ("h", "temp_c", ts_after_midnight(24), 11, 10, 0, True),
    ]
    check(expected, metric_samples=samples)


def test_level_shifts(check):
    def make_memory_series(host, values):
        return make_series_rows(
            *((ts_after_midnight(2 * n), value) for n, value in enumerate(values)),
            host=host,
            metric="mem_mb",
        )

    samples = make_memory_series("step", [1] * 30 + [7] * 18) + make_memory_series(
        "flat", [3] * 48
    )
    samples += make_memory_series("short", [1] * 47)
    check(
        [
            ("step", ts_after_midnight(60), 30, 18, 1, 7),
            ("flat", ts_after_midnight(24), 12, 36, 3, 3),
        ],
        metric_samples=samples,
    )
