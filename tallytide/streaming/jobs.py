"""Base classes for streaming jobs: storage layout, checkpointing and exactly-once batches.

Most jobs must count a row however late it arrives. A watermark would drop late rows, and without
one Spark's state store would grow without bound. The stored table therefore serves as the state:
each batch is aggregated and appended with an idempotency key, so replaying a batch is a no-op.
"""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta
from typing import ClassVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallytide.sources.tables import DailyPartitioning
from tallytide.sources.versioned import IdempotencyKey, VersionedFolder

log = logging.getLogger(__name__)

POLL_INTERVAL = timedelta(seconds=10)

BATCHES_PER_COMPACTION = 100
"""Number of batches between compactions of the small files created by appends."""


def with_trigger(writer: DataStreamWriter, every: timedelta | None) -> DataStreamWriter:
    """Set a processing-time trigger, or an available-now trigger if `every` is None."""
    if every is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
    )


def run_with_restarts(
    start: Callable[[], StreamingQuery],
    retry_delay: timedelta = POLL_INTERVAL,
    restarts: int = 30,
) -> None:
    """Run a query until it terminates, restarting it on failures such as a database outage.

    Re-raise the error after `restarts` consecutive restarts that complete no batch.
    """
    failures = 0
    while True:
        query = start()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            failures = 1 if query.recentProgress else failures + 1
            if failures > restarts:
                raise
            log.exception("the stream failed; starting it again in %s", retry_delay)
            time.sleep(retry_delay.total_seconds())


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables live under one folder on shared storage.

    Restarting a job with the same folder resumes it from its checkpoint.
    """

    INPUT: ClassVar[str]
    """Name of the standard table that defines the input stream's schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def start(
        self, stream_df: DataFrame, every: timedelta | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start the query at the given interval, or process available input and stop if None."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return with_trigger(writer, every).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df, None).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with the job's sink."""


class ForeachBatchJob(StreamJob):
    """A job that applies each micro-batch to its tables as a static DataFrame."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._tables: list[VersionedFolder] = []

    @abstractmethod
    def apply(self, batch_df: DataFrame, commit_key: IdempotencyKey) -> None:
        """Apply one micro-batch. After a crash it is replayed with the same idempotency key."""

    def compact(self) -> None:
        """Compact the files appended by earlier batches without changing the result."""
        for table in self._tables:
            table.compact()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # With a stale checkpoint, new input would be mistaken for a replay and silently skipped.
        if any(
            table.holds(IdempotencyKey("stream", batch_id + 1))
            for table in self._tables
        ):
            raise RuntimeError(
                f"the checkpoint in {self.folder} is older than its tables"
            )
        self.apply(batch_df, IdempotencyKey("stream", batch_id))
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self.compact()

    def _table(
        self, name: str, schema: str, partitioning: DailyPartitioning | None = None
    ) -> VersionedFolder:
        self._tables.append(
            VersionedFolder(self.spark, f"{self.folder}/{name}", schema, partitioning)
        )
        return self._tables[-1]


class IncrementalAggregationJob(ForeachBatchJob):
    """Maintains a table of partial aggregates whose merge is associative and commutative.

    Each batch appends its aggregates without reading the table, so its cost is independent of table
    size. Fragmented daily partitions are merged on read, and compaction persists the merged rows.
    """

    SCHEMA: ClassVar[str]
    BY_DAY: ClassVar[DailyPartitioning | None] = None

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._table("table", self.SCHEMA, self.BY_DAY)

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for a single batch."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates as if all their input had arrived in a single batch."""

    def apply(self, batch_df: DataFrame, commit_key: IdempotencyKey) -> None:
        self.table.append(self.summarise(batch_df), commit_key)

    def compact(self) -> None:
        self.table.compact(self.combine)

    def result(self) -> DataFrame:
        return self.table.read_combined(self.combine)
