"""Check results that SQL cannot express against brute force on small edge-case series."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, combinations
from random import Random
from statistics import pstdev

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from tallytide.operators import similarity
from tallytide.plans import thinning
from tallytide.plans.clipping import clipped_baseline
from tallytide.plans.monitoring import linked_host_groups
from tallytide.plans.thinning import compress_series
from tallytide.plans.trends import (
    disk_growth_forecast,
    metric_correlation,
    smoothed_level_trend,
)
from tallytide.schemas import METRIC_SAMPLES
from tallytide.sources.dataset import read_table
from tests.rows import INT64_MAX, at, collect_multiset, make_df, collect_tuples

START = at("2025-01-01 23:00")
HOUR = timedelta(hours=1)


def make_samples_df(spark, series, step, metric="mem_mb"):
    rows = [
        (START + n * step, host, metric, value)
        for host, values in series.items()
        for n, value in enumerate(values)
    ]
    return make_df(spark, rows, METRIC_SAMPLES)


def max_values_per_timestamp(samples, group_key, time_key):
    """Return each group's maximum value per time key, in chronological order."""
    groups = defaultdict(dict)
    for row in sorted(collect_tuples(samples.dropna())):
        groups[group_key(row)][time_key(row[0])] = max(
            row[3], groups[group_key(row)].get(time_key(row[0]), row[3])
        )
    return groups


def test_clipped_baseline(spark, crowding):
    rng = Random(1)
    series = {
        "tails": [round(rng.gauss(500, 9)) for _ in range(300)]
        + [10**6, 9000, 700, -1, None],
        "flat": [INT64_MAX] * 30 + [INT64_MAX - 50],
        "extremes": [*range(40), INT64_MAX, -INT64_MAX - 1],
        "one": [7],
        "blank": [None],
    }
    samples = make_samples_df(spark, series, HOUR).union(
        make_samples_df(spark, series, HOUR, "net_kb")
    )
    result = {row[0]: row[2:] for row in collect_tuples(clipped_baseline(samples))}

    assert set(result) == set(series) - {"blank"}
    for host, row in result.items():
        values = retained = [value for value in series[host] if value is not None]
        iterations = 0
        while True:
            mean, stddev = Fraction(sum(retained), len(retained)), pstdev(retained)
            inliers = [
                value for value in retained if abs(value - mean) <= 3 * stddev + 0.5
            ]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        assert row[:5] == (
            len(values),
            len(retained),
            iterations,
            min(retained),
            max(retained),
        )
        assert row[5:] == pytest.approx((float(mean), stddev), rel=1e-12)


def test_smoothing_preserves_state_across_arrow_batches(spark, configure, odd_dir):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    samples = read_table(spark, odd_dir, "metric_samples")
    hourly_peaks = max_values_per_timestamp(
        samples,
        lambda row: row[1:3],
        lambda ts: ts.replace(minute=0, second=0, microsecond=0),
    )
    expected = []
    for series_key, peaks in hourly_peaks.items():
        level, trend = None, 0.0
        for hour, peak in peaks.items():
            if level is None:
                level = float(peak)
            else:
                previous_level = level
                level = 0.5 * peak + 0.5 * (level + trend)
                trend = 0.25 * (level - previous_level) + 0.75 * trend
            expected.append((*series_key, hour, peak, level, level + trend))
    assert collect_multiset(smoothed_level_trend(samples)) == collect_multiset(expected)


def reference_deadband(samples):
    """Yield (points, tolerance, retained rows) per series and day, using a sequential deadband."""
    daily_points = max_values_per_timestamp(
        samples, lambda row: (*row[1:3], row[0].date()), lambda ts: ts
    )
    for (host, metric, _), points in daily_points.items():
        tolerance = Fraction(max(points.values()) - min(points.values()), 20)
        retained = []
        for ts, value in points.items():
            if not retained or abs(value - retained[-1][3]) > tolerance:
                retained.append((host, metric, ts, value))
        yield points, tolerance, retained


def test_compression_matches_sequential_deadband(spark, crowding, odd_dir):
    rng = Random(4)
    series = {
        "noise": [rng.randrange(100) for _ in range(1500)],
        "drift": list(accumulate(rng.randint(-3, 3) for _ in range(1500))),
        "saw": [n % 37 for n in range(1500)],
        "flat": [5] * 100,
    }
    samples = make_samples_df(spark, series, timedelta(seconds=3), "made_up")
    samples = samples.union(read_table(spark, odd_dir, "metric_samples"))
    expected = [row for *_, retained in reference_deadband(samples) for row in retained]
    assert collect_multiset(compress_series(samples)) == collect_multiset(expected)


@pytest.mark.parametrize("crowding", ["crowded"], indirect=True)
def test_dense_counter_compression_matches_sequential_deadband(spark, crowding):
    rng = Random(6)
    counter = list(accumulate(rng.randrange(1000) for _ in range(60_000)))
    series = {"rising": counter, "resetting": [value % 4_000_000 for value in counter]}
    samples = make_samples_df(spark, series, timedelta(milliseconds=50))
    assert collect_multiset(compress_series(samples)) == collect_multiset(
        row for *_, retained in reference_deadband(samples) for row in retained
    )


def test_dense_day_compression_retains_no_point_inside_deadband(spark):
    # Retaining a ramp value below tolerance + 1 would force every later oscillation to be retained.
    tolerance, day_start = 1_024_000, START + HOUR
    points = [(0, 0), *((60 + n / 2, tolerance - 100 + n) for n in range(102))]
    points += [(120 + n / 2, 1 if n % 2 else 2 * tolerance + 1) for n in range(100_000)]
    points += [(60_000, 20 * tolerance)]
    rows = [
        (day_start + timedelta(seconds=second), "h", "m", value)
        for second, value in points
    ]
    compressed = compress_series(make_df(spark, rows, METRIC_SAMPLES))
    assert collect_multiset(compressed.select("value")) == collect_multiset(
        [(0,), (tolerance + 1,), (20 * tolerance,)]
    )


def test_most_counter_segments_are_pruned_by_bounds():
    segments = [[start, start + 99] * 2 for start in range(0, 8_640_000, 100)]
    assert (
        20
        <= sum(thinning._flag_candidate_segments(segments, 8_640_000 // 20))
        < len(segments) / 50
    )


def test_dissimilar_hosts_in_one_bucket_avoid_all_pairs_comparison(spark):
    rng = Random(2)
    comparison_count = spark.sparkContext.accumulator(0)

    @arrow_udf("boolean")
    def count_comparisons(matches: pa.Array) -> pa.Array:
        comparison_count.add(len(matches))
        return matches

    class CountingOverlapThreshold(similarity.OverlapThreshold):
        def links(self, left, right):
            return count_comparisons(super().links(left, right))

    hosts = [(n, [0, 1, 2, *sorted(rng.sample(range(3, 400), 7))]) for n in range(5000)]
    host_hours = make_df(spark, hosts, "host int, hours array<int>")
    clustered = similarity.cluster_similar_sets(
        host_hours, "host", "hours", CountingOverlapThreshold(3, 0.5)
    )
    assert clustered.filter("host = cluster_name").count() > 4900
    assert 0 < comparison_count.value < 0.15 * 5000 * 4999 / 2


@pytest.mark.parametrize("pivots", [similarity.PIVOTS, 2])
def test_linked_host_groups_match_brute_force_clusters(spark, monkeypatch, pivots):
    monkeypatch.setattr(similarity, "PIVOTS", pivots)
    rng = Random(8)
    high_cpu_hours = {
        f"noisy {n}": {0, 1, 2, *rng.sample(range(3, 30), n % 7)} for n in range(25)
    }
    high_cpu_hours |= {
        f"chain {n}": set(range(100 + 2 * n, 106 + 2 * n)) for n in range(8)
    }
    high_cpu_hours |= {
        "": {50, 51},
        "short twin": {50, 51},
        "￮": {60, 61, 62},
        "🧪": {60, 61, 62},
    }
    high_cpu_hours |= {
        "half": {70, 71, 72},
        "whole": set(range(70, 76)),
        "under half": {*range(73, 77)},
    }
    rows = [
        (START + hour * HOUR, host, "cpu_pct", 90)
        for host in high_cpu_hours
        for hour in high_cpu_hours[host]
    ]
    rows += [(START, "calm", "cpu_pct", 89), (START, "calm", "mem_mb", 95), *rows[:9]]

    clusters = {host: {host} for host in high_cpu_hours}
    for a, b in combinations(high_cpu_hours, 2):
        if len(high_cpu_hours[a] & high_cpu_hours[b]) >= max(
            3, len(high_cpu_hours[a] | high_cpu_hours[b]) / 2
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    assert collect_multiset(
        linked_host_groups(make_df(spark, rows, METRIC_SAMPLES))
    ) == collect_multiset(
        (host, len(high_cpu_hours[host]), min(cluster), len(cluster))
        for host, cluster in clusters.items()
    )


def test_small_deltas_between_large_values_keep_precision(spark):
    rising = make_samples_df(
        spark, {"h": [INT64_MAX - 99 + 2 * n for n in range(30)]}, HOUR, "disk_mb"
    )
    falling = make_samples_df(spark, {"h": [-n for n in range(30)]}, HOUR)
    assert metric_correlation(
        rising.union(falling)
    ).first().correlation == pytest.approx(-1)
    forecast = disk_growth_forecast(rising).first()
    assert (forecast.growth_per_day, forecast.r_squared) == pytest.approx((48, 1))


@pytest.mark.parametrize("crowding", ["crowded"], indirect=True)
def test_correlation_is_null_for_metric_constant_in_overlapping_hours(
    spark, configure, crowding
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    constant = make_samples_df(
        spark, {f"h{n}": [n] * 150 + [0] for n in range(1, 99)}, HOUR, "disk_mb"
    )
    varying = make_samples_df(spark, {f"h{n}": range(150) for n in range(1, 99)}, HOUR)
    assert collect_multiset(
        metric_correlation(constant.union(varying)).select("correlation")
    ) == {(None,): 98}
