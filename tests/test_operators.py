"""Test that distributed operators match a sequential pass over sorted data."""

from datetime import timedelta
from itertools import accumulate, groupby
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_micros

from tallytide.operators import crowding as crowding_module
from tallytide.operators import ranking
from tallytide.operators.components import connected_components
from tallytide.operators.crowding import detect_skewed_keys
from tallytide.operators.joins import join_salted
from tallytide.operators.periods import split_periods_into_blocks
from tallytide.operators.quantiles import exact_percentiles
from tallytide.operators.sliding import trailing_stats
from tallytide.operators.timeline import Timeline
from tests.rows import INT64_MAX, at, collect_multiset, make_df, collect_tuples

START = at("1969-12-31 23:50")
SCHEMA = "key string, ts timestamp, value bigint"


def generate_series():
    rng = Random(3)
    return {
        key: [
            (START + timedelta(seconds=second), rng.choice([0, 1, 5, 9]))
            for second in sorted(rng.sample(range(1200), size))
        ]
        for key, size in (("hot", 200), (None, 40), ("small", 9), ("", 1))
    }


SERIES = generate_series()


@pytest.fixture(scope="module")
def points(spark):
    return make_df(
        spark,
        [(key, *point) for key, series in SERIES.items() for point in series],
        SCHEMA,
    )


def test_skew_detection_respects_row_threshold_and_key_limit(
    points, configure, monkeypatch
):
    assert detect_skewed_keys(points, ["key"]) is None
    configure({"spark.tallytide.crowdedRows": 9})
    assert points.filter(detect_skewed_keys(points, ["key"])).count() == 240
    monkeypatch.setattr(crowding_module, "MAX_LISTED_KEYS", 1)
    assert points.filter(detect_skewed_keys(points, ["key"])).count() == 250


@pytest.mark.parametrize("keys", [200, 2], ids=["ordinary", "crowded"])
def test_timeline_partition_count_scales_with_row_count(spark, configure, keys):
    df = spark.range(2000).selectExpr(
        f"id % {keys} AS key",
        f"timestamp_seconds(id div {keys} * 600) AS ts",
        "id % 7 AS value",
    )

    def compute_totals_and_runs():
        timeline = Timeline.of(df, ["key"]).per_instant(value=F.max("value"))
        totals = timeline.with_previous("value", "before").running(F.sum, "value")
        runs_df = timeline.runs(col("value") > 1)
        return totals.rows(), runs_df.withColumn("first", col("first.ts"))

    expected = [collect_multiset(result_df) for result_df in compute_totals_and_runs()]
    configure({"spark.tallytide.rowsPerTask": 100, "spark.tallytide.crowdedRows": 50})
    totals_df, runs_df = compute_totals_and_runs()
    assert [collect_multiset(totals_df), collect_multiset(runs_df)] == expected
    partition_sizes = (
        totals_df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
    )
    assert (
        len(partition_sizes) > 8
        and max(partition_sizes.field("counts").to_pylist()) <= 200
    )


def test_lag_lead_and_running_totals(points, crowding):
    timeline = Timeline.of(points, ["key"]).with_previous("value", "before")
    timeline = timeline.with_next("value", "after").running(F.sum, "value")
    expected = []
    for key, series in SERIES.items():
        values = [value for _, value in series]
        window_results = zip(accumulate(values), [None, *values], [*values[1:], None])
        expected += [
            (key, ts, *result) for (ts, _), result in zip(series, window_results)
        ]
    assert collect_multiset(timeline.rows()) == collect_multiset(expected)


def test_as_of_lookup_includes_rows_at_or_before_probe_timestamp(points, crowding):
    probes_df = points.union(points).select("key", "ts", lit(True).alias("probe"))
    timeline = Timeline.of(
        probes_df.unionByName(points, allowMissingColumns=True), ["key"]
    )
    assert collect_multiset(
        timeline.look_up("probe", F.sum, "value")
    ) == collect_multiset(
        (key, ts, sum(value for sample_ts, value in series if sample_ts <= ts))
        for key, series in SERIES.items()
        for ts, _ in series * 2
    )


@pytest.mark.parametrize("pause", [8, 100])
def test_runs_end_at_non_matching_rows_and_time_gaps(points, crowding, pause):
    max_gap = timedelta(seconds=pause)
    expected = []
    for key, series in SERIES.items():
        pairs = zip([series[0], *series], series)
        run_ids = accumulate(
            not previous[1] or current[0] - previous[0] > max_gap
            for previous, current in pairs
        )
        matching_rows = [
            (run_id, *point) for run_id, point in zip(run_ids, series) if point[1]
        ]
        for _, run in groupby(matching_rows, key=lambda row: row[0]):
            _, timestamps, values = zip(*run)
            expected.append(
                (key, timestamps[0], timestamps[-1], len(values), sum(values))
            )

    value = col("value")
    runs_df = Timeline.of(points, ["key"]).runs(
        value > 0, max_gap, total=(value, F.sum)
    )
    assert collect_multiset(
        runs_df.select("key", "first.ts", "last_at", "length", "total")
    ) == collect_multiset(expected)


@pytest.mark.parametrize(
    "span", [timedelta(minutes=5), timedelta(seconds=7, microseconds=1)]
)
def test_trailing_windows_of_any_length(points, crowding, span):
    expected = []
    for key, series in SERIES.items():
        for ts, _ in series:
            window_values = [
                value for sample_ts, value in series if ts - span < sample_ts <= ts
            ]
            expected.append(
                (
                    key,
                    ts,
                    len(window_values),
                    sum(window_values) / len(window_values),
                    max(window_values),
                )
            )
    assert collect_multiset(trailing_stats(points, ["key"], span)) == collect_multiset(
        expected
    )


def test_trailing_windows_handle_duplicates_null_keys_and_gaps(spark, crowding):
    span = timedelta(minutes=5)
    seconds = [0, 0, 1, 4, 5, 150, 299, 300, 301, 450, 2000, 2299, 2300]
    rows = [
        (key, START + timedelta(seconds=second), index % 5 - 3)
        for key in ("", None)
        for index, second in enumerate(seconds)
    ] * 3
    expected = []
    for key, ts in {row[:2] for row in rows}:
        window_values = [
            value
            for sample_key, sample_ts, value in rows
            if sample_key == key and ts - span < sample_ts <= ts
        ]
        expected.append(
            (
                key,
                ts,
                len(window_values),
                sum(window_values) / len(window_values),
                max(window_values),
            )
        )
    assert collect_multiset(
        trailing_stats(make_df(spark, rows, SCHEMA), ["key"], span)
    ) == collect_multiset(expected)
    assert (
        collect_tuples(trailing_stats(make_df(spark, [], SCHEMA), ["key"], span)) == []
    )


def test_exact_percentiles_use_nearest_rank_without_precision_loss(spark, crowding):
    groups = {
        "big": [INT64_MAX - n // 2 for n in range(101)],
        None: [3] * 50 + [1],
        "two": [-INT64_MAX - 1, 4],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows = make_df(spark, [*rows, ("blank", None)], "key string, value bigint")
    percentiles = {f"p{percentile}": percentile for percentile in (1, 50, 95, 100)}
    assert collect_multiset(
        exact_percentiles(rows, ["key"], "value", percentiles)
    ) == collect_multiset(
        (
            key,
            size,
            *[sorted(values)[ceil(p * size / 100) - 1] for p in percentiles.values()],
        )
        for key, values in groups.items()
        for size in [len(values)]
    )


@pytest.mark.parametrize("crowding", ["crowded"], indirect=True)
def test_top_k_returns_same_rows_above_window_group_limit_threshold(
    points, crowding, configure
):
    expected = collect_multiset(ranking.top_k(points, ["key"], ["-value", "ts"], 30))
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": 5})
    assert (
        collect_multiset(ranking.top_k(points, ["key"], ["-value", "ts"], 30))
        == expected
    )
    assert expected.total() == 30 + 30 + 9 + 1


@pytest.mark.parametrize("size", [0, 1, 5, 300])
@pytest.mark.parametrize("crowding", ["crowded"], indirect=True)
def test_row_numbers_handle_null_keys_and_duplicates_across_partitions(
    spark, crowding, configure, size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = Random(size)
    keys = ["", "a", "hot", "é", None]
    values = [None, INT64_MAX, 0, -INT64_MAX - 1]
    rows = list(
        zip(rng.choices(keys, [1, 1, 9, 1, 5], k=size), rng.choices(values, k=size))
    )
    numbered_df = ranking.add_row_numbers(
        make_df(spark, rows, "key string, value bigint"), ["key"], ["-value"]
    )
    rows.sort(key=lambda row: (keys.index(row[0]), values.index(row[1])))
    group_row_numbers = [
        n
        for _, group in groupby(rows, lambda row: row[0])
        for n, _ in enumerate(group, 1)
    ]
    assert collect_multiset(numbered_df) == collect_multiset(
        (*row, i + 1, group_row_numbers[i]) for i, row in enumerate(rows)
    )


@pytest.mark.parametrize("crowding", ["crowded"], indirect=True)
def test_range_partition_distributes_identical_rows(spark, crowding):
    duplicates_df = spark.range(0, 8000, numPartitions=16).select(
        lit("same").alias("key")
    )
    sizes_df = (
        ranking.range_partition(duplicates_df, ["key"])
        .groupBy(ranking.RANGE_ID_COL)
        .count()
    )
    assert max(size for _, size in collect_tuples(sizes_df)) <= 2000


def test_salted_join_splits_only_hot_keys_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    keys = [0] * 300 + [None] * 50 + [*range(1, 20)] * 2
    skewed_df = make_df(spark, enumerate(keys), "id bigint, key int")
    lookup_rows = [(key, 7) for key in [0, 0, None, 99, *range(1, 19)]]
    lookup_df = make_df(spark, lookup_rows, "key bigint, value int")

    joined_df = join_salted(skewed_df, lookup_df, ["key"], "id")
    assert collect_multiset(joined_df) == collect_multiset(
        skewed_df.join(lookup_df, "key")
    )
    partitions_per_key = collect_multiset(
        key
        for key, _ in set(collect_tuples(joined_df.select("key", spark_partition_id())))
    )
    assert partitions_per_key.pop(0) > 1 and set(partitions_per_key.values()) == {1}
    assert (
        collect_tuples(join_salted(skewed_df.limit(0), lookup_df, ["key"], "id")) == []
    )


def test_reports_sort_nulls_as_the_highest_values(spark):
    df = make_df(
        spark,
        [(None, 1), ("b", 1), ("b", None), ("B", 1), ("b", 2)],
        "key string, n int",
    )
    assert collect_tuples(ranking.sort_report(df, "key", "-n")) == [
        ("B", 1),
        ("b", None),
        ("b", 2),
        ("b", 1),
        (None, 1),
    ]


def test_split_periods_covers_each_period_exactly_with_few_aligned_blocks(spark):
    rng = Random(5)
    starts = [
        rng.randrange(-(10**11), 10**11) // unit * unit
        for unit in [1, 10**6, 10**9] * 20
    ]
    periods = [
        (start, start + rng.randrange(10 ** rng.randrange(13))) for start in starts
    ]
    df = make_df(spark, [*periods, (9, 2)], "low bigint, high bigint").distinct()
    df = df.withColumns({"a": timestamp_micros("low"), "b": timestamp_micros("high")})
    blocks = sorted(
        collect_tuples(split_periods_into_blocks(df, "a", "b")),
        key=lambda block: (block[:2], block[3]),
    )

    assert {block[:2] for block in blocks} == {
        (low, high) for low, high in periods if low < high
    }
    for (low, high), period_blocks in groupby(blocks, key=lambda block: block[:2]):
        _, _, widths, starts = zip(*period_blocks)
        assert [*starts, high] == list(accumulate(widths, initial=low))
        assert all(start % width == 0 for start, width in zip(starts, widths))
        assert len(starts) < 700


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = Random(2).sample(range(200), 200)
    edges = [*zip(path_nodes, path_nodes[1:]), *[(399, n) for n in range(300, 400)]]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]
    assert collect_multiset(
        connected_components(make_df(spark, edges, "a int, b int"))
    ) == collect_multiset(
        (node, root)
        for root, size in ((0, 200), (300, 100), (500, 3))
        for node in range(root + 1, root + size)
    )
