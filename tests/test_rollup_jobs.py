from datetime import date

import pytest
from pyspark.sql.functions import col

from tallytide import schemas
from tallytide.plans import rollup_jobs, rollups
from tallytide.plans.rollup_jobs import (
    MERGED_ROLLUPS,
    ROLLUP_PARTITIONING,
    RollupReport,
)
from tallytide.sources.dataset import read_table
from tallytide.sources.tables import ParquetFolder
from tallytide.sources.versioned import VersionedFolder
from tests.crashing import Crash, crash_at_commit
from tests.rows import INT64_MAX, at, collect_multiset, make_df, collect_tuples

# The worked example: five facts across two groups.
FACTS = [
    (1754460000, "группа 1", 100),
    (1754470000, "группа 1", 200),
    (1754480000, "группа 2", 300),
    (1755490000, "группа 1", 400),
    (1755500000, "группа 2", 500),
]


@pytest.fixture(scope="module")
def facts(spark):
    return make_df(spark, FACTS, schemas.FACTS)


@pytest.fixture
def tables(spark, tmp_path):
    return (
        ParquetFolder(spark, tmp_path / "table", schemas.STORED_ROLLUPS),
        ParquetFolder(spark, tmp_path / "refusals", schemas.REJECTED_ROLLUPS),
    )


def create_day_partitioned_tables(spark, base_dir, schema=schemas.STORED_ROLLUPS):
    return (
        VersionedFolder(spark, base_dir / "table", schema, ROLLUP_PARTITIONING),
        VersionedFolder(
            spark, base_dir / "refusals", schemas.REJECTED_ROLLUPS, ROLLUP_PARTITIONING
        ),
    )


def test_observed_rollups_use_min_and_max_event_times(facts):
    assert sorted(
        collect_tuples(rollups.rollup_observed(facts, 1754475000, 1755510000))
    ) == [
        ("группа 1", 400, 1755490000, 1755490000),
        ("группа 2", 800, 1754480000, 1755500000),
    ]


def test_period_rollups_store_period_bounds_as_timestamps(spark, tables):
    batch = rollups.rollup_period(
        make_df(spark, FACTS[2:3], schemas.FACTS), 1754450000, 1754490000
    )
    assert collect_tuples(batch) == [("группа 2", 300, 1754450000, 1754490000)]
    rollup_jobs.append_rollup(batch, *tables)
    assert collect_tuples(tables[0].read()) == [
        (at("2025-08-06 03:13:20"), at("2025-08-06 14:20"), "группа 2", 300)
    ]


def test_adjacent_periods_sum_to_full_period(spark, odd_dir):
    facts = read_table(spark, odd_dir, "source_facts")
    start = 1754475000
    middle = 1754870400
    end = 1755510000
    first_period = rollups.rollup_period(facts, start, middle)
    both_periods = first_period.union(rollups.rollup_period(facts, middle, end))
    full_period = rollups.rollup_period(facts.repartition(5), start, end)
    assert collect_multiset(
        both_periods.groupBy("group_name").sum("cnt")
    ) == collect_multiset(full_period.select("group_name", "cnt"))


def test_rerun_appends_duplicate_rows(facts, tables):
    for expected_count in (2, 4):
        report = rollup_jobs.rollup_facts(facts, *tables, 1754475000, 1755510000)
        assert report == RollupReport(groups_made=2, rows_refused=0, facts_read=5)
        assert (report.rows_written, report.outcome, report.success) == (
            2,
            "written",
            True,
        )
        assert tables[0].read().count() == expected_count


@pytest.mark.parametrize(
    ("rows", "period"), [(FACTS, (5, 6)), (FACTS, (6, 5)), ([], (None, None))]
)
def test_empty_run_writes_nothing(spark, tables, tmp_path, rows, period):
    report = rollup_jobs.rollup_facts(
        make_df(spark, rows, schemas.FACTS), *tables, *period
    )
    assert report == RollupReport(groups_made=0, rows_refused=0, facts_read=len(rows))
    assert (report.outcome, report.success) == ("empty", False)
    assert not any(tmp_path.iterdir())


def test_rejected_rollups_are_stored_with_reason(spark, tables):
    rows = [(1, None, 1), (1, "x" * 201, 1), (1, "blank", None), (1, "big", 2**31)]
    rows += [(1, "huge", INT64_MAX), (2, "huge", INT64_MAX), (1, "📦" * 200, -(2**31))]
    report = rollup_jobs.rollup_facts(make_df(spark, rows, schemas.FACTS), *tables)
    assert (report.rows_written, report.rows_refused) == (1, 5)
    assert collect_multiset(
        tables[1].read().select("group_name", "cnt", "reason")
    ) == collect_multiset(
        [
            (None, 1, "null_group"),
            ("x" * 201, 1, "long_group"),
            ("blank", None, "null_cnt"),
            ("big", 2**31, "cnt_range"),
            ("huge", None, "cnt_range"),
        ]
    )


def test_run_rollup_deduplicates_slices_and_filters_by_source_and_run_periods(
    spark, tables
):
    def make_response(response_id, status, *timestamps):
        body = ",".join(
            f'{{"ts": {ts}, "group_name": "a", "cnt": {ts}}}' for ts in timestamps
        )
        return response_id, 1, at("2025-01-01 00:00"), None, 99, status, 5, f"[{body}]"

    sources = make_df(spark, [(1, "one", None, 10, 40)], schemas.API_SOURCES)
    rows = [
        make_response(1, 200, 11),
        make_response(2, 200, 9, 10, 20, 30),
        make_response(3, 500, 12),
    ]
    responses = make_df(spark, rows, schemas.API_RESPONSES)
    report = rollup_jobs.run_rollup(sources, responses, *tables, 0, 30)
    assert report == RollupReport(groups_made=1, rows_refused=0, facts_read=4)
    assert collect_tuples(tables[0].read().select("cnt")) == [(30,)]


def test_backfill_resumes_without_reprocessing_completed_days(spark, facts, tmp_path):
    tables = create_day_partitioned_tables(spark, tmp_path)
    with pytest.raises(Crash), crash_at_commit(2):
        rollup_jobs.backfill_rollups(facts, *tables, facts_per_step=1)
    assert tables[0].days() == {"2025-08-06"}

    doubled = facts.withColumn("cnt", col("cnt") * 2)
    assert rollup_jobs.backfill_rollups(doubled, *tables) == [date(2025, 8, 18)]
    assert rollup_jobs.backfill_rollups(doubled, *tables) == []
    assert collect_multiset(tables[0].read().select("cnt")) == collect_multiset(
        zip([100, 200, 300, 800, 1000])
    )


def test_backfill_treats_day_with_only_rejected_rollups_as_complete(spark, tmp_path):
    tables = create_day_partitioned_tables(spark, tmp_path)
    facts = make_df(spark, [(5, None, 1)], schemas.FACTS)
    assert rollup_jobs.backfill_rollups(facts, *tables) == [date(1970, 1, 1)]
    assert rollup_jobs.backfill_rollups(facts, *tables) == []
    assert collect_tuples(tables[1].read()) == [(5, 5, None, 1, "null_group")]


def test_interrupted_upsert_preserves_data_and_can_be_rerun(spark, tmp_path):
    target, rejects = create_day_partitioned_tables(spark, tmp_path, MERGED_ROLLUPS)
    hour = at("1970-01-01 00:00"), at("1970-01-01 01:00")
    existing_rows = [
        (*hour, "a", 1, "kept"),
        (*hour, "a", 2, "kept"),
        (*hour, "b", 3, "kept"),
    ]
    target.replace(make_df(spark, existing_rows, MERGED_ROLLUPS))
    facts = make_df(spark, [(5, "a", 7), (6, "b", 2**31), (7, "c", 9)], schemas.FACTS)

    with pytest.raises(Crash), crash_at_commit(2):
        rollup_jobs.upsert_hourly_rollups(facts, target, rejects)
    assert collect_multiset(target.read()) == collect_multiset(existing_rows)

    for action in ("inserted", "updated"):
        rollup_jobs.upsert_hourly_rollups(facts, target, rejects)
        expected = [
            (*hour, "a", 7, "updated"),
            (*hour, "b", 3, "kept"),
            (*hour, "c", 9, action),
        ]
        assert collect_multiset(target.read()) == collect_multiset(expected)
    assert collect_tuples(rejects.read()) == [(0, 3600, "b", 2**31, "cnt_range")]
