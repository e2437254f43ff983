"""Check each query against its reference SQL definition, where one exists."""

from pathlib import Path

import pytest

from tallytide.plans import report_queue
from tallytide.queries.catalog import QUERIES
from tallytide.queries.definitions import load_sql_definition, has_sql_definition
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_DEFINITION = [name for name in QUERIES if has_sql_definition(name)]

# Queries that switch execution strategy for skewed keys.
RANGE_SPLIT_QUERIES = [
    "align_cpu_memory",
    "counter_increase",
    "daily_percentiles",
    "merge_polled_facts",
    "overload_episodes",
    "poll_coverage_gaps",
    "rank_in_series",
    "requested_hourly_sums",
    "response_revisions",
    "robust_outliers",
    "rollup_coverage",
    "rollup_reconcile",
    "source_health",
    "source_outages",
    "time_weighted_mean",
    "trailing_hour_stats",
]


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    rows = [f"| `{name}` | {query.__doc__} |" for name, query in QUERIES.items()]
    assert [row for row in rows if row not in docs] == []


def assert_matches_reference(spark, name, data_dir):
    expected = run_sql(load_sql_definition(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, str(data_dir)), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITION)
def test_matches_sql_on_edge_cases_in_non_default_time_zone(
    spark, configure, odd_dir, name
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    assert_matches_reference(spark, name, odd_dir)


@pytest.mark.parametrize("name", RANGE_SPLIT_QUERIES)
@pytest.mark.parametrize("crowding", ["crowded"], indirect=True)
def test_matches_sql_with_skewed_keys(spark, crowding, monkeypatch, odd_dir, name):
    monkeypatch.setattr(report_queue, "MAX_CELLS_PER_HOUR", 3)
    assert_matches_reference(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    ["top_values", "hourly_sum", "hourly_increment", "daily_min_max", "run_rollup"],
)
def test_matches_sql_on_sample_data(spark, data_root, name):
    assert_matches_reference(spark, name, data_root / "sf0.001")
