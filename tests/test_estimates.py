"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from tallytide.plans import estimates
from tallytide.schemas import FACTS, METRIC_SAMPLES
from tests.rows import INT64_MAX, at, make_df, collect_tuples


def test_active_groups_within_relative_error(spark):
    rng = Random(1)
    sizes_by_day = {0: 1, 1: 30_000, 2: 50, 7: 9_000, 8: 3, 20: 2}
    names_by_day = {
        day: ["", *map(str, rng.choices(range(10**5), k=n))]
        for day, n in sizes_by_day.items()
    }
    rows = [
        (day * 86400 + 75599, name, None)
        for day in names_by_day
        for name in names_by_day[day] * 2
    ]
    rows += [(None, "a", 1), (-1, "a", 1), (10**10, "a", 1), (86400 * 4, None, 1)]
    result = collect_tuples(
        estimates.active_groups(make_df(spark, rows, FACTS)).orderBy("local_day")
    )

    assert [row[0] for row in result] == [
        date(1970, 1, 1 + day) for day in sizes_by_day
    ]
    for day, (_, fact_count, day_groups, week_groups) in zip(sizes_by_day, result):
        week_names = {
            name
            for window_day in range(day - 6, day + 1)
            for name in names_by_day.get(window_day, [])
        }
        assert fact_count == 2 * len(names_by_day[day])
        assert day_groups == pytest.approx(len(set(names_by_day[day])), rel=0.03)
        assert week_groups == pytest.approx(len(week_names), rel=0.03)


def test_fleet_percentiles_within_rank_error(spark):
    rng = Random(2)
    noon = at("2025-01-01 12:00")
    days = [noon + timedelta(days=n) for n in range(3)]
    rows = [
        (day, "h", "wide", INT64_MAX - rng.randrange(10**6)) for day in days * 30_000
    ]
    rows += [(noon, "h", "few", value) for value in (None, -INT64_MAX - 1, 4, 4)]
    rows += [(noon, "h", "blank", None)]
    groups = defaultdict(list)
    non_null_rows = [row for row in rows if row[3] is not None]
    for ts, _, metric, value in sorted(non_null_rows, key=lambda row: row[3]):
        groups[metric, ts.date()].append(value)
        groups[metric, None].append(value)

    result = collect_tuples(
        estimates.fleet_percentiles(make_df(spark, rows, METRIC_SAMPLES))
    )
    assert Counter(row[:2] for row in result) == Counter(list(groups))
    for metric, day, sample_count, *quantiles in result:
        values = groups[metric, day]
        assert sample_count == len(values)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert estimate in values
            assert (
                bisect_left(values, estimate)
                <= (probability + 0.002) * sample_count + 1
            )
            assert (
                bisect_right(values, estimate)
                >= (probability - 0.002) * sample_count - 1
            )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {"hot": 40_000, "": 300, **{f"edge {n}": 80 + 10 * n for n in range(25)}}
    )
    counts.update(f"rare {n}" for n in range(70_000))
    names = list(counts.elements())
    rows = [
        (None, name, None)
        for name in Random(3).sample(names, len(names)) + [None] * 999
    ]
    result = collect_tuples(estimates.approx_heavy_hitters(make_df(spark, rows, FACTS)))

    total = len(names)
    reported_names = {row[0] for row in result}
    assert len(reported_names) == len(result)
    assert reported_names >= {
        name for name, count in counts.items() if count >= 0.002 * total
    }
    for name, estimate, reported_total in result:
        assert reported_total == total and counts[name] >= 0.001 * total
        assert abs(estimate - counts[name]) <= 0.0005 * total
