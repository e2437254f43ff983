"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallytide import workspace
from tallytide.operators.joins import with_group_aggregates
from tallytide.plans import fleet_reports, publishing, report_queue
from tallytide.plans.metric_loads import METRIC_PARTITIONING
from tallytide.queries.catalog import QUERIES
from tallytide.queries.reports import REPORT_DAY
from tallytide.schemas import METRIC_SAMPLES, REPORT_REQUESTS
from tallytide.sources.dataset import read_table
from tallytide.sources.tables import ParquetFolder
from tallytide.streaming.rollups import SliceRollups
from tests.rows import make_df


@pytest.fixture
def plan(spark, configure, odd_dir):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return lambda name: plan_of(QUERIES[name](spark, odd_dir))


@pytest.fixture
def pinned_plans(monkeypatch):
    """Capture the plan of every intermediate table materialized during a test."""
    plans, original_store = [], workspace._store

    def store_spy(rows, folder):
        plans.append(plan_of(rows))
        return original_store(rows, folder)

    monkeypatch.setattr(workspace, "_store", store_spy)
    return plans


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(rows):
    """Run the query and return its final AQE plan, in which reused exchanges have no children."""
    rows.collect()
    return plan_of(rows).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("name", "filters"),
    [
        ("top_values", ["GreaterThanOrEqual(ts", "LessThan(ts"]),
        ("hourly_sum", ["In(group_name", "GreaterThanOrEqual(ts", "LessThan(ts"]),
        (
            "hourly_increment",
            ["EqualTo(group_name,hub-amber)", "EqualTo(metric,mem_mb)"],
        ),
        ("daily_min_max", ["EqualTo(group_name,hub-amber)", "GreaterThanOrEqual(ts"]),
        (
            "rollup_period",
            ["GreaterThanOrEqual(ts,1754475000)", "LessThan(ts,1755510000)"],
        ),
    ],
)
def test_filters_are_pushed_down(plan, name, filters):
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan(name)))
    assert [predicate for predicate in filters if predicate not in pushed_filters] == []


@pytest.mark.parametrize("name", ["top_values", "top_values_daily", "top_hosts_daily"])
def test_top_k_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "hourly_sum_all_groups",
        "requested_hourly_sums",
        "requested_top_values",
        "rollup_reconcile",
        "align_cpu_memory",
        "reporting_gaps",
    ],
)
def test_queries_use_equi_joins_without_forced_broadcast(plan, name):
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan(name))


@pytest.mark.parametrize(
    "name",
    ["explode_payloads", "source_outages", "source_health", "payload_field_profile"],
)
def test_response_bodies_are_parsed_by_one_operator(plan, name):
    # Skip FileScan nodes, which list downstream filters without evaluating them.
    operators = [line for line in plan(name).splitlines() if "FileScan" not in line]
    assert sum("from_json(ArrayType" in line for line in operators) == 1


def test_parsed_facts_are_aggregated_before_shuffle(
    spark, plan, pinned_plans, odd_dir, tmp_path
):
    plan("run_rollup")
    (batch_plan,) = [text for text in pinned_plans if "from_json" in text]
    responses = read_table(spark, odd_dir, "api_responses")
    for plan_text in (
        batch_plan,
        plan_of(SliceRollups(spark, str(tmp_path)).summarise(responses)),
    ):
        downstream_plan = plan_text[: plan_text.rindex("from_json")]
        assert "partial_sum" in downstream_plan.rpartition("Exchange")[2]
        # Superseded responses are dropped before the shuffle that groups responses by slice.
        assert re.search(r"WindowGroupLimit .* Partial", plan_text)


def test_rank_in_series_shuffles_once(spark, plan, pinned_plans, odd_dir):
    ranked = fleet_reports.rank_in_series(read_table(spark, odd_dir, "metric_samples"))
    assert "".join([*pinned_plans, plan_of(ranked)]).count("Exchange") == 1


def test_export_computes_offsets_without_full_rescan(
    spark, configure, monkeypatch, odd_dir, tmp_path
):
    num_partitions, batch_size = 4, 10
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.inMemoryColumnarStorage.batchSize": batch_size,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_size,
        }
    )
    samples = read_table(spark, odd_dir, "metric_samples")
    original_collect = type(samples).collect
    scanned_row_counts = []

    def collect_spy(rows):
        result = original_collect(rows)
        scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.longMetric("numOutputRows").value())
        return result

    monkeypatch.setattr(type(samples), "collect", collect_spy)
    publishing.export_ranked(samples, str(tmp_path / "export"))
    assert (
        0 < sum(scanned_row_counts) <= 2 * num_partitions * batch_size < samples.count()
    )


@pytest.mark.parametrize("columns", ["*", "max_value"])
def test_trailing_windows_scan_dense_series_once(spark, configure, odd_dir, columns):
    configure({"spark.tallytide.crowdedRows": 12})
    windows = QUERIES["trailing_hour_stats"](spark, odd_dir).select(columns)
    # One scan is for the sparse series and one for the dense ones.
    assert get_executed_plan(windows).count("FileScan") == 2


def test_hourly_histories_join_to_requests_in_one_shuffle(plan):
    lines = plan("requested_increments").splitlines()
    nodes = [(re.search(r"\w", line).start(), line) for line in lines]
    aggregate_index = next(
        index for index, line in enumerate(lines) if "[collect_list" in line
    )
    # A plan node's ancestors are the preceding lines with progressively less indentation.
    depth, ancestors = nodes[aggregate_index][0], ""
    for indent, line in reversed(nodes[:aggregate_index]):
        if indent < depth:
            depth, ancestors = indent, ancestors + line
    assert ancestors.count("Exchange") == 1


def test_large_top_k_request_preserves_limit_pushdown_for_others(
    spark, pinned_plans, odd_dir
):
    large_request = make_df(
        spark,
        [(-1, "top_values", ["nobody"], *[None] * 4, 10**6, None)],
        REPORT_REQUESTS,
    )
    requests = read_table(spark, odd_dir, "report_requests").union(large_request)
    result = report_queue.requested_top_values(
        requests, read_table(spark, odd_dir, "metric_samples")
    )
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan_of(result))) == 2
    # The exploded requests are materialized before any join, so their size is known.
    assert not any("group_names" in text and "Join" in text for text in pinned_plans)


def test_nightly_reports_prune_day_partitions(spark, plan, odd_dir, tmp_path):
    metrics = ParquetFolder(spark, tmp_path, METRIC_SAMPLES, METRIC_PARTITIONING)
    metrics.append(read_table(spark, odd_dir, "metric_samples"))
    plans = "".join(
        map(plan_of, publishing.build_nightly_reports(metrics, REPORT_DAY).values())
    )
    scans = [
        line
        for line in plans.splitlines()
        if "FileScan" in line and "value:bigint" in line
    ]
    assert len(scans) == 5 and not any("PartitionFilters: []" in scan for scan in scans)


def test_group_aggregate_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, numPartitions=8)
    df = df.withColumn("key", when(col("id") % 3 > 0, 0).otherwise(col("id") % 500))
    with_totals = with_group_aggregates(df, ["key"], total=F.sum("id"))
    result = with_totals.groupBy("key").agg(F.max(col("id") / col("total")))
    result.collect()
    assert "skew=true" in plan_of(result)
