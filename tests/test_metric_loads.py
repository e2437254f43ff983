import pytest
from pyspark.sql import DataFrameWriter

from tallytide import schemas
from tallytide.plans import metric_loads
from tallytide.plans.metric_loads import (
    HOURLY_SUMMARY,
    METRIC_PARTITIONING,
    SUMMARY_PARTITIONING,
    LoadReport,
)
from tallytide.sources.tables import ParquetFolder
from tallytide.sources.versioned import VersionedFolder
from tests.crashing import Crash, crash_at_commit
from tests.rows import at, collect_multiset, make_df, collect_tuples

NOON = at("2025-01-01 12:00")
EARLIER = at("2024-12-01 12:00")
SAMPLES = [(NOON, "h", "m", 1), (NOON, "h", "m", 2), (EARLIER, "h", "m", 3)]

# Synthetic upload lines: a sample, its correction and a line with a malformed timestamp.
LINES = [
    (1, NOON, "2025-01-01 15:00:00", "h", "m", 10),
    (2, NOON, "2025-01-01 12:00:00+00", "h", "m", None),
    (3, NOON, "n/a", "h", "m", 30),
]


@pytest.fixture
def lines(spark):
    return make_df(spark, LINES, schemas.METRIC_UPLOADS)


@pytest.fixture
def quarantine(spark, tmp_path):
    return ParquetFolder(spark, tmp_path / "quarantine", schemas.REJECTED_UPLOADS)


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedFolder(
        spark, tmp_path / "table", schemas.METRIC_SAMPLES, METRIC_PARTITIONING
    )
    table.replace(make_df(spark, SAMPLES, schemas.METRIC_SAMPLES))
    return table


@pytest.mark.parametrize(
    ("job", "content"),
    [
        (metric_loads.reload_metrics, [(NOON, "h", "m", 10), (NOON, "h", "m", None)]),
        (metric_loads.upsert_metrics, [(NOON, "h", "m", None), (EARLIER, "h", "m", 3)]),
    ],
)
def test_load_is_atomic_and_idempotent(lines, table, quarantine, job, content):
    with pytest.raises(Crash), crash_at_commit(1):
        job(lines, table, quarantine)
    assert collect_multiset(table.read()) == collect_multiset(SAMPLES)

    for _ in range(2):
        assert job(lines, table, quarantine) == LoadReport(
            lines_read=3, lines_refused=1
        )
        assert collect_multiset(table.read()) == collect_multiset(content)
    assert collect_tuples(quarantine.read()) == [(*LINES[2], "bad_ts")]


def test_upsert_does_not_rewrite_unaffected_partitions(lines, table, quarantine):
    original_files = table.read_days(["2024-12-01"]).inputFiles()
    metric_loads.upsert_metrics(lines, table, quarantine)
    assert (
        original_files
        and table.read_days(["2024-12-01"]).inputFiles() == original_files
    )


def test_upsert_shuffles_existing_rows_once(
    lines, table, quarantine, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    metric_loads.upsert_metrics(lines, table, quarantine)
    assert plans[-1].count(" Exchange ") == 1


@pytest.mark.parametrize("by_day", [METRIC_PARTITIONING, None], ids=["by day", "whole"])
def test_upsert_splits_high_volume_day_across_files(
    spark, lines, quarantine, configure, tmp_path, by_day
):
    configure({"spark.tallytide.rowsPerTask": 50})
    unmatched_rows = [(NOON, f"h{i}", "m", i) for i in range(100)] * 2
    table = VersionedFolder(spark, tmp_path / "busy", schemas.METRIC_SAMPLES, by_day)
    table.replace(make_df(spark, SAMPLES[:2] + unmatched_rows, schemas.METRIC_SAMPLES))
    for batch_df in (lines, lines.filter("line_id = 3")):
        metric_loads.upsert_metrics(batch_df, table, quarantine)
        assert collect_multiset(table.read()) == collect_multiset(
            [(NOON, "h", "m", None), *unmatched_rows]
        )
        assert len(table.read().inputFiles()) == 5


def test_summary_refresh_applies_each_load_exactly_once_across_runs(
    spark, lines, quarantine, tmp_path
):
    def open_summary():
        return VersionedFolder(
            spark, tmp_path / "summary", HOURLY_SUMMARY, SUMMARY_PARTITIONING
        )

    open_summary().replace(
        metric_loads.hourly_summary(make_df(spark, SAMPLES, schemas.METRIC_SAMPLES))
    )
    with pytest.raises(Crash), crash_at_commit(1):
        metric_loads.refresh_hourly_summary(lines, "monday", open_summary(), quarantine)
    assert metric_loads.refresh_hourly_summary(
        lines, "monday", open_summary(), quarantine
    )
    assert (
        metric_loads.refresh_hourly_summary(lines, "monday", open_summary(), quarantine)
        is None
    )
    assert collect_multiset(open_summary().read()) == collect_multiset(
        [("h", "m", NOON, 4, 2, 1, 10, 13), ("h", "m", EARLIER, 1, 0, 3, 3, 3)]
    )
