"""Tests for behavior shared by Parquet, catalog and JDBC tables, and for table versioning."""

from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql.functions import lit

from tallytide import workspace
from tallytide.files import Folder
from tallytide.plans.metric_loads import METRIC_PARTITIONING, scan_metrics
from tallytide.queries import steps
from tallytide.schemas import METRIC_SAMPLES
from tallytide.sources import versioned
from tallytide.sources.addresses import open_table
from tallytide.sources.dataset import stream_table
from tallytide.sources.tables import JdbcTable, ParquetFolder
from tallytide.sources.versioned import IdempotencyKey, VersionedFolder
from tests.rows import INT64_MAX, at, collect_multiset, make_df

SAMPLES = [
    (at("2024-12-31 23:59:59.999999+03"), "узел", "mem", INT64_MAX),
    (at("2025-01-01 00:00+03"), "узел", "mem", None),
    (at("2025-01-01 00:00+03"), "узел", "mem", None),
    (at("2025-01-01 12:00+03"), "", "mem", 2),
    (at("2025-01-01 12:00+03"), "узел", "cpu", 3),
    (at("2025-01-02 00:00+03"), "узел", "mem", 4),
]
NEW_YEAR_RANGE = "2025-01-01 00:00+03", "2025-01-02 00:00+03"


@pytest.fixture
def samples(spark):
    return make_df(spark, SAMPLES, METRIC_SAMPLES)


@pytest.fixture
def table(request, spark, tmp_path):
    """Open a table of the requested type. JDBC uses in-memory Derby, so needs no server or port."""
    name = f"t{uuid4().hex}"
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    addresses = {
        "plain": str(tmp_path / name),
        "versioned": f"versioned:{tmp_path / name}",
        "catalog": f"catalog:{name}",
        "database": f"jdbc:derby:memory:tests;create=true#{name}",
    }
    table_type = getattr(request, "param", "versioned")
    return open_table(spark, addresses[table_type], METRIC_SAMPLES, METRIC_PARTITIONING)


@pytest.mark.parametrize(
    "table", ["plain", "versioned", "catalog", "database"], indirect=True
)
def test_create_append_and_scan(table, samples):
    table.create()
    assert table.read().dtypes == samples.dtypes and table.read().isEmpty()

    table.append(samples.filter("value IS NULL"))
    table.create()
    table.append_new(samples, ["ts", "value"])
    assert collect_multiset(table.read()) == collect_multiset(SAMPLES)
    assert collect_multiset(scan_metrics(table, *NEW_YEAR_RANGE)) == collect_multiset(
        SAMPLES[1:5]
    )
    assert collect_multiset(
        scan_metrics(table, *NEW_YEAR_RANGE, ["узел"], "mem")
    ) == collect_multiset(SAMPLES[1:3])


@pytest.mark.parametrize("table", ["versioned", "catalog", "database"], indirect=True)
def test_replace_overwrites_all_rows(table, samples):
    table.replace(samples)
    table.replace(samples.filter("value = 4"))
    assert collect_multiset(table.read()) == collect_multiset(SAMPLES[5:])


@pytest.mark.parametrize("table", ["plain"], indirect=True)
def test_parquet_folder_rejects_overwrite(table, samples):
    table.replace(samples)
    with pytest.raises(FileExistsError):
        table.replace(samples)
    assert collect_multiset(table.read()) == collect_multiset(SAMPLES)


@pytest.mark.parametrize("table", ["plain", "versioned"], indirect=True)
def test_time_range_scan_prunes_partitions(table, samples):
    table.append(samples)
    # Corrupt the other daily partitions so the read fails unless they are pruned.
    pruned_files = [
        file
        for file in Path(table.path).rglob("*.parquet")
        if "2025-01-01" not in str(file)
    ]
    for file in pruned_files:
        file.write_bytes(b"not parquet")
    assert len(pruned_files) == 2
    assert scan_metrics(table, *NEW_YEAR_RANGE).count() == 4


@pytest.mark.parametrize("table", ["database"], indirect=True)
def test_jdbc_read_is_partitioned(table, samples):
    table.append(samples)
    assert isinstance(table, JdbcTable)
    assert table.read().rdd.getNumPartitions() == 8


@pytest.mark.parametrize("table", ["database"], indirect=True)
@pytest.mark.parametrize(
    ("column", "value", "complaint"),
    [("ts", None, "NULL value"), ("metric", "x" * 201, "truncation")],
)
def test_created_jdbc_table_enforces_constraints(
    table, samples, column, value, complaint
):
    with pytest.raises(Exception, match=complaint):
        table.append(samples.withColumn(column, lit(value)))
    assert table.read().isEmpty()


def test_overwritten_rows_are_not_visible_to_readers(spark, samples, tmp_path):
    table = VersionedFolder(
        spark, tmp_path / "metric_samples.parquet", METRIC_SAMPLES, METRIC_PARTITIONING
    )
    for df in (samples, samples, samples.filter("value = 3")):
        table.replace(df)
    assert collect_multiset(
        steps.distinct_keys(spark, str(tmp_path))
    ) == collect_multiset([("узел", "cpu")])
    assert spark.read.schema(METRIC_SAMPLES).parquet(table.path).isEmpty()
    with pytest.raises(ValueError, match="versioned"):
        stream_table(spark, str(tmp_path), "metric_samples")


def test_existing_table_preserves_storage_layout(spark, table, samples, tmp_path):
    ParquetFolder(spark, tmp_path / "flat", METRIC_SAMPLES).append(samples)
    VersionedFolder(spark, tmp_path / "whole", METRIC_SAMPLES).append(samples)
    table.append(samples)
    for path in (tmp_path / "flat", tmp_path / "whole", table.path):
        reopened = open_table(spark, str(path), METRIC_SAMPLES, METRIC_PARTITIONING)
        reopened.append(samples)
        assert scan_metrics(reopened, *NEW_YEAR_RANGE).count() == 8


def test_replace_rejects_schema_with_missing_columns(spark, table, samples):
    table.append(samples)
    with pytest.raises(ValueError, match="schema"):
        VersionedFolder(spark, table.path, "ts timestamp").replace(samples)


def test_append_is_applied_once_per_idempotency_key(table, samples):
    for key in (
        IdempotencyKey("a", 0),
        IdempotencyKey("a", 0),
        IdempotencyKey("a", 1),
        IdempotencyKey("a", 0),
        IdempotencyKey("b", 0),
    ):
        table.append(samples, key)
    assert collect_multiset(table.read()) == collect_multiset(SAMPLES * 3)


def test_compaction_preserves_rows_and_reduces_file_count(table, samples):
    table.append(samples)
    table.append(samples)
    table.compact()
    assert collect_multiset(table.read()) == collect_multiset(SAMPLES * 2)
    assert len(table.read().inputFiles()) == 3


def test_reads_have_snapshot_isolation(table, samples):
    table.append(samples)
    snapshot_df = table.read()
    table.replace(samples.limit(0))
    assert (snapshot_df.count(), table.read().count()) == (6, 0)


def test_writer_deletes_only_its_own_superseded_files(
    spark, table, samples, monkeypatch
):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    table.replace(samples)
    second_writer = VersionedFolder(
        spark, table.path, METRIC_SAMPLES, METRIC_PARTITIONING
    )
    for _ in range(4):
        second_writer.replace(samples)
    remaining_changes = sorted(
        folder.name.split("-")[0]
        for folder in Path(table.path).glob("_changes/change=*")
    )
    assert remaining_changes == ["change=1", "change=4", "change=5"]
    assert collect_multiset(table.read()) == collect_multiset(SAMPLES)


def test_stale_partitions_and_manifests_are_deleted_or_listed(
    spark, table, samples, monkeypatch
):
    def list_suffixes_excluding(paths):
        files = [
            *Path(table.path).rglob("*.parquet"),
            *Path(table.path).rglob("*.json"),
        ]
        return sorted(
            file.suffix for file in files if not any(map(file.is_relative_to, paths))
        )

    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 0)
    expected_suffixes = [".json", *[".parquet"] * 3]
    last_day_df = samples.filter("value = 4")
    table.replace(samples)
    table.replace_days(["2025-01-02"], last_day_df)
    assert list_suffixes_excluding([]) == expected_suffixes

    second_writer = VersionedFolder.existing(spark, table.path)
    second_writer.replace_days(
        ["2024-12-31", "2025-01-02"], samples.filter("value >= 4")
    )
    assert len(list_suffixes_excluding([])) == len(expected_suffixes) + 3
    assert (
        list_suffixes_excluding(second_writer.unused_paths(kept_versions=0))
        == expected_suffixes
    )
    assert second_writer.unused_paths(kept_versions=1) == []
    assert collect_multiset(table.read()) == collect_multiset(SAMPLES)


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_pinned_materializes_to_shared_root_and_cleans_up_on_exit(spark, samples):
    with workspace.pinned(samples) as materialized_df:
        files = [
            Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
        ]
        root = workspace.get_shared_root(spark).removeprefix("file:")
        assert files and all(
            file.exists() and file.is_relative_to(root) for file in files
        )
    assert not any(file.exists() for file in files)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert workspace.get_shared_root(cluster_session) == "hdfs:///shared"
