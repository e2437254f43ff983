"""A Parquet table with atomic replacement of daily partitions, for merges and streaming sinks.

Spark cannot overwrite files that it is reading, and an interrupted overwrite loses rows. Each
change is therefore written to a new subfolder and committed by publishing a small versioned
manifest that maps each day to its subfolders. A table supports only one writer at a time.

The subfolders live under `_changes` so that plain Parquet readers, which cannot distinguish
current files from superseded ones, skip them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, rank, xxhash64

from tallytide.files import Folder, OwnedFile, OwnedFolder
from tallytide.functions.columns import ColumnOrName
from tallytide.operators.crowding import in_bounded_tasks, get_rows_per_task
from tallytide.operators.joins import anti_join
from tallytide.sources.tables import DailyPartitioning, Table

KEPT_VERSIONS = 20
"""Number of further commits for which superseded files are retained for active readers."""

_UNPARTITIONED_KEY = "all"
_CHANGES_DIR = "_changes"
_MANIFEST_GLOB = "_versions/*.json"

# Above this many shuffle partitions, Spark by default buffers and spills a task's entire output.
_UNBUFFERED_PARTITIONS = 200


class IdempotencyKey(NamedTuple):
    """Identifies a commit so that replaying it is a no-op. Numbers must increase per writer."""

    writer: str
    number: int = 0


@dataclass
class _Manifest:
    version: int = 0
    schema: str | None = None
    by_day: dict[str, str] | None = None
    days: dict[str, list[str]] = field(default_factory=dict)
    stamps: dict[str, int] = field(default_factory=dict)

    def holds(self, commit_key: IdempotencyKey | None) -> bool:
        return (
            commit_key is not None
            and self.stamps.get(commit_key.writer, -1) >= commit_key.number
        )

    def scattered_days(self) -> set[str]:
        return {day for day, folders in self.days.items() if len(folders) > 1}


def is_versioned(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).last_name(_MANIFEST_GLOB) is not None


def _manifest_name(version: int) -> str:
    return f"_versions/{version:012}.json"


def _read_manifest(folder: Folder, version: int) -> _Manifest:
    return _Manifest(**json.loads(folder.read_text(_manifest_name(version))))


def _read_latest_manifest(folder: Folder) -> _Manifest:
    name = folder.last_name(_MANIFEST_GLOB)
    return (
        _read_manifest(folder, int(name.removesuffix(".json"))) if name else _Manifest()
    )


def _repartition_by_day(df: DataFrame, day: str, salt: Column) -> DataFrame:
    """Repartition by `_task`, keeping small days whole and splitting large days by `salt`."""
    spark = df.sparkSession
    # Only one count per calendar day is collected to the driver.
    counts_by_day = dict(sorted(df.groupBy(day).count().collect()))
    total_rows = sum(counts_by_day.values())
    max_tasks = max(
        _UNBUFFERED_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    max_rows = max(get_rows_per_task(spark), total_rows // max_tasks + 1)
    target_rows = min(max_rows, total_rows // spark.sparkContext.defaultParallelism + 1)
    task_ranges, offset = [], 0
    for date, count in counts_by_day.items():
        task_ranges.append(
            {
                day: date,
                "_first": offset // target_rows,
                "_tasks": ceil(count / max_rows),
            }
        )
        offset += count
    schema = pa.schema({day: pa.date32(), "_first": pa.int32(), "_tasks": pa.int32()})
    task_ranges = spark.createDataFrame(pa.Table.from_pylist(task_ranges, schema))
    joined_df = df.join(broadcast(task_ranges), day)
    task_id = (col("_first") + pmod(salt, col("_tasks"))).cast("int").alias("_task")
    return joined_df.select(*df.columns, task_id).repartitionById(
        total_rows // target_rows + 1, "_task"
    )


class VersionedFolder(Table):
    """A versioned Parquet table with days keyed by ISO date. It reads as empty until written to.

    The first commit fixes the schema and partitioning. Rows are sorted by the `order` columns on
    write, since clustering similar rows reduces the size of the files and of later shuffles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by_day: DailyPartitioning | None = None,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, schema, by_day)
        self.order = order
        self.path = str(path)
        self._folder = Folder(spark, path)
        self._own_manifests: list[OwnedFile] = []
        self._last_used: dict[OwnedFolder, dict[str, int]] = {}
        if (manifest := self._manifest()).version:
            self.by_day = manifest.by_day and DailyPartitioning(**manifest.by_day)

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> VersionedFolder:
        """Open an existing table using its stored schema."""
        if not (schema := _read_latest_manifest(Folder(spark, path)).schema):
            raise FileNotFoundError(f"{path} is no versioned folder")
        return cls(spark, path, schema)

    def create(self) -> None:
        manifest = self._manifest()
        if not manifest.version:
            self._publish(manifest)

    def holds(self, commit_key: IdempotencyKey) -> bool:
        """Return whether the commit with this idempotency key has been applied."""
        return self._manifest().holds(commit_key)

    def last_number(self, writer_id: str) -> int | None:
        """Return the sequence number of this writer's latest idempotency key."""
        return self._manifest().stamps.get(writer_id)

    def days(self) -> set[str]:
        """Return the days that have been written, including empty ones."""
        return set(self._manifest().days)

    def days_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct days in `df`. The result is small: one value per calendar day."""
        if not self.by_day:
            return {_UNPARTITIONED_KEY}
        days_df = df.select(self.by_day.of(df)).distinct()
        return {
            day
            for (day,) in days_df.select(col(self.by_day.name).cast("string")).collect()
        }

    def read_days(self, days: Collection[str]) -> DataFrame:
        return self._conform(self._scan(days))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions for the days present in `df`."""
        return self.read_days(self._stored_days_of(df))

    def append(self, df: DataFrame, commit_key: IdempotencyKey | None = None) -> None:
        self._change(self._dealt(df), (), commit_key)

    def append_missing(
        self, df: DataFrame, commit_key: IdempotencyKey | None = None
    ) -> None:
        """Append the distinct rows not already in the table, using null-safe equality."""
        df = self._conform(df).distinct()
        self.append(anti_join(df, self.read_around(df), self.schema.names), commit_key)

    def replace(self, df: DataFrame, commit_key: IdempotencyKey | None = None) -> None:
        self._change(self._dealt(df), None, commit_key)

    def replace_days(
        self,
        days: Collection[str],
        df: DataFrame,
        commit_key: IdempotencyKey | None = None,
    ) -> None:
        """Atomically delete the rows of `days` and append `df`. Other days are untouched."""
        self._change(self._dealt(df), days, commit_key)

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        commit_key: IdempotencyKey | None = None,
    ) -> None:
        """Overwrite the affected partitions with `combine(existing rows, updates_df)`.

        `updates_df` is evaluated twice, so pin or persist it if it is expensive to compute.
        """
        if not self._manifest().holds(commit_key):
            days = self._stored_days_of(updates_df)
            self.replace_days(
                days, combine(self.read_days(days), updates_df), commit_key
            )

    def upsert(
        self,
        updates_df: DataFrame,
        key: Sequence[str],
        together: Sequence[ColumnOrName] = (),
    ) -> None:
        """Upsert `updates_df`, replacing all existing rows with the same key (null-safe).

        Only affected partitions are rewritten, with a single shuffle for both matching and writing.
        The key must determine both the day and `together`. Within a day, rows with equal `together`
        values are written to the same file. `updates_df` is evaluated several times.
        """
        updates_df = self._conform(updates_df)
        days = self._stored_days_of(updates_df)
        existing_df = self._scan(days).select(self._stored_schema().names)
        df = existing_df.withColumn("_new", lit(False))
        df = df.unionByName(self._as_stored(updates_df).withColumn("_new", lit(True)))
        salt = xxhash64(*(together or key))
        if self.by_day:
            df = _repartition_by_day(df, self.by_day.name, salt)
        else:
            df = in_bounded_tasks(df.withColumn("_task", salt), df.count(), "_task")
        key_window = Window.partitionBy(*self._day_columns(), "_task", *key).orderBy(
            desc("_new")
        )
        latest_df = df.withColumn("_age", rank().over(key_window)).filter(
            col("_age") == 1
        )
        self._change(latest_df.select(existing_df.columns), days, None)

    def read_combined(self, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge fragmented partitions on read, giving the same rows as `compact(combine)` would."""
        manifest = self._manifest()
        fragmented_days = manifest.scattered_days()
        compacted_df = self._conform(
            self._scan(manifest.days.keys() - fragmented_days, manifest)
        )
        if not fragmented_days:
            return compacted_df
        return compacted_df.union(
            self._conform(combine(self._conform(self._scan(fragmented_days, manifest))))
        )

    def compact(
        self, combine: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Rewrite partitions that appends have fragmented across subfolders, applying `combine`."""
        if fragmented_days := self._manifest().scattered_days():
            self.replace_days(fragmented_days, combine(self.read_days(fragmented_days)))

    def unused_paths(self, kept_versions: int = KEPT_VERSIONS) -> list[str]:
        """List paths from earlier runs that no retained version needs, for the owner to delete.

        A job only cleans up files it wrote in the same run. In-progress commits are excluded.
        """
        latest_version = self._manifest().version
        versions = [
            int(name.removesuffix(".json"))
            for name in self._folder.names(_MANIFEST_GLOB)
        ]
        expired = {
            version for version in versions if version < latest_version - kept_versions
        }
        referenced = {
            partition
            for version in set(versions) - expired
            for partition in self._parts(_read_manifest(self._folder, version))
        }
        unused = [_manifest_name(version) for version in expired]
        for name in self._folder.names(f"{_CHANGES_DIR}/change=*"):
            folder = f"{_CHANGES_DIR}/{name}"
            if int(name.removeprefix("change=").partition("-")[0]) <= latest_version:
                partitions = {self._part(folder, day) for day in self._days_in(folder)}
                unused += (
                    partitions - referenced if partitions & referenced else [folder]
                )
        return [self._folder / name for name in sorted(unused)]

    def _day_columns(self) -> list[str]:
        return [self.by_day.name] if self.by_day else []

    def _dealt(self, df: DataFrame) -> DataFrame:
        df = super()._dealt(df)
        return (
            df.sortWithinPartitions(*self._day_columns(), *self.order)
            if self.order
            else df
        )

    def _stored_days_of(self, df: DataFrame) -> set[str]:
        existing_days = self.days()
        return existing_days & self.days_of(df) if existing_days else existing_days

    def _scan(
        self, days: Collection[str] | None = None, manifest: _Manifest | None = None
    ) -> DataFrame:
        paths = [
            self._folder / part
            for part in self._parts(manifest or self._manifest(), days)
        ]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self._stored_schema())
        return reader.option("basePath", self._folder / _CHANGES_DIR).parquet(*paths)

    def _parts(
        self, manifest: _Manifest, days: Collection[str] | None = None
    ) -> list[str]:
        return [
            self._part(folder, day)
            for day, folders in manifest.days.items()
            if days is None or day in days
            for folder in folders
        ]

    def _part(self, folder: str, day: str) -> str:
        return f"{folder}/{self.by_day.name}={day}" if self.by_day else folder

    def _manifest(self) -> _Manifest:
        return _read_latest_manifest(self._folder)

    def _change(
        self,
        df: DataFrame,
        replaced_days: Collection[str] | None,
        commit_key: IdempotencyKey | None,
    ):
        """Write the repartitioned `df` and commit it, overwriting `replaced_days` (all if None)."""
        manifest = self._manifest()
        if manifest.holds(commit_key):
            return
        if manifest.schema not in (None, self.schema.simpleString()):
            raise ValueError(f"{self.path} has the schema {manifest.schema}")
        folder = self._folder.create_child(
            f"{_CHANGES_DIR}/change={manifest.version + 1}"
        )
        self._writer_as_dealt(df).parquet(
            folder.path, mode="append", compression="zstd"
        )

        manifest.days = (
            {}
            if replaced_days is None
            else manifest.days | {day: [] for day in replaced_days}
        )
        written_days = self._days_in(folder.name)
        for day in written_days:
            manifest.days.setdefault(day, []).append(folder.name)
        if commit_key:
            manifest.stamps[commit_key.writer] = commit_key.number
        self._publish(manifest)

        self._last_used[folder] = dict.fromkeys(written_days, manifest.version)
        self._remove_own_stale_folders(manifest)

    def _publish(self, manifest: _Manifest) -> None:
        manifest.version += 1
        manifest.schema = self.schema.simpleString()
        manifest.by_day = self.by_day and asdict(self.by_day)
        name = _manifest_name(manifest.version)
        text = json.dumps(asdict(manifest))
        self._own_manifests.append(self._folder.publish_text(name, text))
        if len(self._own_manifests) > KEPT_VERSIONS + 1:
            self._own_manifests.pop(0).remove()

    def _days_in(self, folder: str) -> list[str]:
        if not self.by_day:
            return [_UNPARTITIONED_KEY]
        prefix = f"{self.by_day.name}="
        return [
            name.removeprefix(prefix)
            for name in self._folder.names(f"{folder}/{prefix}*")
        ]

    def _remove_own_stale_folders(self, manifest: _Manifest) -> None:
        """Delete this instance's expired files so a long-running stream does not fill storage."""
        for folder, last_version_by_day in list(self._last_used.items()):
            for day, version in list(last_version_by_day.items()):
                if folder.name in manifest.days.get(day, ()):
                    last_version_by_day[day] = manifest.version
                elif version < manifest.version - KEPT_VERSIONS:
                    del last_version_by_day[day]
                    if self.by_day:
                        folder.remove_part(f"{self.by_day.name}={day}")
            if not last_version_by_day:
                folder.remove()
                del self._last_used[folder]
