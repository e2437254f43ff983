"""Test that models beat naive baselines on held-out data, avoid data leakage and are deterministic."""

from datetime import date, timedelta
from math import cos, tau
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from tallytide.plans import forecasts
from tallytide.plans.host_profiles import host_profile_clusters
from tallytide.queries import analysis
from tallytide.queries.definitions import load_sql_definition
from tallytide.schemas import FACTS, METRIC_SAMPLES
from tests.comparing import assert_same_rows, run_sql
from tests.rows import INT64_MAX, at, collect_multiset, make_df, collect_tuples

START = at("2025-01-01 00:00")
SPLIT = at("2025-01-09 00:00")
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def fleet(spark):
    """Generate CPU samples with daily seasonality, per-host peak hours and some missing or invalid values."""
    rng = Random(1)
    rows = []
    for host in range(6):
        for hour in range(24 * 11):
            load = round(52 + 40 * cos((hour - 4 * host) / 24 * tau) + rng.gauss(0, 2))
            values = rng.choice(
                [[load, load]] * 20 + [[], [None], [load, -1], [load, None]]
            )
            rows += [
                (START + hour * HOUR, f"h{host}", "cpu_pct", value) for value in values
            ]
    rows += [
        (SPLIT + n * HOUR, "", "cpu_pct", value)
        for n, value in enumerate([INT64_MAX, 0, 100])
    ]
    return make_df(spark, rows, METRIC_SAMPLES)


def mean_squared_error(pdf, prediction_col, label_col):
    return ((pdf[prediction_col] - pdf[label_col]) ** 2).mean()


def mse_ratio_to_baseline(pdf, baseline_col):
    return mean_squared_error(pdf, "predicted", "actual") / mean_squared_error(
        pdf, baseline_col, "actual"
    )


def test_cpu_forecast_beats_previous_hour_baseline(fleet):
    pdf = forecasts.cpu_next_hour_forecast(fleet, SPLIT).toPandas()
    assert pdf.predicted.between(0, 100).all()
    # The host with an empty name has no history or seasonality, so only the range check applies to it.
    pdf = pdf[pdf.group_name != ""]
    assert mse_ratio_to_baseline(pdf, "previous_mean") < 0.3


def test_overload_risk_beats_constant_baseline(fleet):
    pdf = forecasts.overload_risk(fleet, SPLIT).toPandas()
    assert pdf.risk.between(0, 1).all()
    assert mean_squared_error(pdf, "risk", "overloaded") < 0.5 * pdf.overloaded.var()


@pytest.mark.parametrize(
    ("model", "output"),
    [
        (forecasts.cpu_next_hour_forecast, "predicted"),
        (forecasts.overload_risk, "risk"),
    ],
)
def test_predictions_are_independent_of_future_data_and_partitioning(
    fleet, model, output
):
    cutoff = SPLIT + 30 * HOUR
    value = col("value")
    perturbed_value = when((col("ts") >= lit(cutoff)) & (value >= 0), 99).otherwise(
        value
    )
    is_unaffected = col("hour_start") <= lit(cutoff)
    results = [
        collect_multiset(
            model(samples_df, SPLIT)
            .where(is_unaffected)
            .select("group_name", "hour_start", output)
        )
        for samples_df in (
            fleet,
            fleet.withColumn("value", perturbed_value).repartition(3),
        )
    ]
    assert results[0] and results[0] == results[1]


def test_models_beat_baselines_with_short_history(spark):
    def cpu_load_at(hour):
        return round(52 + 45 * cos(hour / 24 * tau))

    rows = [
        (SPLIT + hour * HOUR, "h", "cpu_pct", cpu_load_at(hour))
        for hour in range(-50, 1200)
    ]
    samples_df = make_df(spark, rows, METRIC_SAMPLES)
    forecast_pdf = forecasts.cpu_next_hour_forecast(samples_df, SPLIT).toPandas()
    assert mse_ratio_to_baseline(forecast_pdf, "previous_mean") < 0.5
    risk_pdf = forecasts.overload_risk(samples_df, SPLIT).toPandas()
    assert (
        mean_squared_error(risk_pdf, "risk", "overloaded")
        < 0.5 * risk_pdf.overloaded.var()
    )


@pytest.mark.parametrize("past", [[50, 50], [50, 50, 50], [10, 95, 10]])
def test_models_fit_with_one_or_two_training_examples(spark, past):
    hourly_loads = enumerate([*past, 60, 70], -len(past))
    samples_df = make_df(
        spark,
        [(SPLIT + n * HOUR, "h", "cpu_pct", load) for n, load in hourly_loads],
        METRIC_SAMPLES,
    )
    forecast_pdf = forecasts.cpu_next_hour_forecast(samples_df, SPLIT).toPandas()
    assert forecast_pdf.predicted.between(0, 100).all()
    assert (
        forecasts.overload_risk(samples_df, SPLIT).toPandas().risk.between(0, 1).all()
    )


def test_models_fall_back_to_baselines_without_training_data(spark):
    hour = SPLIT + HOUR
    rows = [(SPLIT, "h", "cpu_pct", 80), (hour, "h", "cpu_pct", 90)]
    samples_df = make_df(spark, rows, METRIC_SAMPLES)
    assert collect_tuples(forecasts.cpu_next_hour_forecast(samples_df, SPLIT)) == [
        ("h", hour, 80, 90, 80)
    ]
    assert collect_tuples(forecasts.overload_risk(samples_df, SPLIT)) == [
        ("h", hour, True, 0.5)
    ]


def test_cpu_forecast_on_sample_data(spark, data_root):
    result_df = analysis.cpu_next_hour_forecast(spark, str(data_root / "sf0.01"))
    sql = load_sql_definition("scored_cpu_hours")
    assert_same_rows(result_df.drop("predicted"), run_sql(sql, data_root / "sf0.01"))
    pdf = result_df.toPandas()
    assert mse_ratio_to_baseline(pdf, "previous_mean") < 0.8


def test_overload_risk_on_sample_data(spark, data_root):
    result_df = analysis.overload_risk(spark, str(data_root / "sf0.01"))
    sql = load_sql_definition("scored_overload_hours")
    assert_same_rows(result_df.drop("risk"), run_sql(sql, data_root / "sf0.01"))
    pdf = result_df.toPandas()
    assert mean_squared_error(pdf, "risk", "overloaded") < 0.7 * pdf.overloaded.var()


def test_count_forecast_beats_previous_week_baseline_despite_outlier(spark):
    rng = Random(2)
    daily_totals = {
        (f"g{group}", day): round(
            rng.uniform(0.5, 1.5) * 10 * (group + 1) * (1 + (day % 7 < 5))
        )
        for group in range(40)
        for day in range(28)
        if rng.random() < 0.95
    }
    daily_totals["g0", 3] = INT64_MAX
    daily_totals |= {("negative", day): -5 for day in range(28)}
    daily_totals |= {("young", day): 5 for day in range(8, 28)}
    rows = [(day * 86400, group, cnt) for (group, day), cnt in daily_totals.items()]
    rows += [(None, "g1", 1), (5, None, 1), (5, "g1", None), (10**10, "g1", 1)]
    facts_df = make_df(spark, rows, FACTS)
    forecast_start = date(1970, 1, 22)
    result_df = forecasts.group_count_forecast(facts_df, forecast_start)

    assert collect_multiset(result_df.drop("predicted")) == collect_multiset(
        (
            group,
            date(1970, 1, 1 + day),
            daily_totals.get((group, day - 7), 0),
            daily_totals.get((group, day), 0),
        )
        for group in {group for group, _ in daily_totals} - {"young"}
        for day in range(21, 28)
    )
    rows = result_df.toPandas()
    assert (rows.predicted >= 0).all()
    assert mse_ratio_to_baseline(rows, "week_before") < 0.7

    history_only_result_df = forecasts.group_count_forecast(
        facts_df.where(col("ts") < 21 * 86400), forecast_start
    )
    assert_same_rows(history_only_result_df.drop("actual"), result_df.drop("actual"))


def make_profile_samples_df(spark, profiles):
    rows = [
        (at("2025-01-01 00:00+03") + hour * HOUR, host, "cpu_pct", value)
        for host, profile in profiles.items()
        for hour, load in enumerate(profile)
        for value in (load, load, None, -1, 101)
    ]
    return make_df(spark, rows, METRIC_SAMPLES)


def test_clustering_recovers_synthetic_daily_patterns(spark):
    rng = Random(3)
    profiles = {
        f"{cluster_id}-{n}": [
            20 + 60 * (hour // 6 == cluster_id) + rng.randrange(9) for hour in range(24)
        ]
        for cluster_id, size in enumerate([40, 12, 5, 1])
        for n in range(size)
    }
    samples_df = make_profile_samples_df(spark, {**profiles, "incomplete": [50] * 23})
    result = collect_tuples(host_profile_clusters(samples_df))

    assert sorted(row[0] for row in result) == sorted(profiles)
    for host, mean, cluster_name, distance in result:
        centroid = np.mean(
            [
                profile
                for other_host, profile in profiles.items()
                if other_host[0] == host[0]
            ],
            axis=0,
        )
        assert cluster_name == f"{host[0]}-0"
        assert mean == pytest.approx(np.mean(profiles[host]))
        assert distance == pytest.approx(np.linalg.norm(profiles[host] - centroid))


def test_clustering_random_profiles_is_independent_of_row_order(spark):
    rng = Random(4)
    profiles = {f"h{n}": [rng.randrange(101) for _ in range(24)] for n in range(30)}
    samples_df = make_profile_samples_df(spark, profiles)
    input_dfs = samples_df.coalesce(1), samples_df.repartition(5).sortWithinPartitions(
        desc("group_name")
    )
    results = [host_profile_clusters(df) for df in input_dfs]
    assert_same_rows(*results)
    assert results[0].select("cluster_name").distinct().count() == 4


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    samples_df = make_profile_samples_df(
        spark, {"a": [1] * 24, "b": [2] * 24, "c": [1] * 24}
    )
    assert collect_multiset(host_profile_clusters(samples_df)) == collect_multiset(
        [("a", 1, "a", 0), ("b", 2, "b", 0), ("c", 1, "a", 0)]
    )
