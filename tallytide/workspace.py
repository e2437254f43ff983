"""Scratch space in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallytide.files import Folder, OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallytide-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = Folder(spark, get_shared_root(spark)).create_child(label)
    folder.remove_at_exit()
    return folder


def pin(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size stats.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, "pinned"))


@contextmanager
def pinned(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `pin`, but delete the materialized files when the context exits."""
    folder = create_scratch_folder(rows.sparkSession, "pinned")
    try:
        yield _store(rows, folder)
    finally:
        folder.remove()


class CheckpointChain:
    """Checkpoints DataFrames that each derive from the previous one, retaining only the latest."""

    def __init__(self):
        self._newest: OwnedFolder | None = None

    def pin(self, rows: DataFrame) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "pinned")
        materialized_df = _store(rows, folder)
        if self._newest:
            self._newest.remove()
        self._newest = folder
        return materialized_df


def _store(rows: DataFrame, folder: OwnedFolder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
