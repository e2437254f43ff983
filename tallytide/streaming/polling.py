"""Incremental polling of live web sources, writing every response to a landing table."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    try_add,
    try_multiply,
    try_subtract,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallytide.functions.payloads import is_valid_response, is_success
from tallytide.sources.tables import Table
from tallytide.sources.versioned import IdempotencyKey, VersionedFolder
from tallytide.sources.web_api import PARTS_PER_OVERSIZED_SLICE, WebClient
from tallytide.streaming.jobs import POLL_INTERVAL, with_trigger
from tallytide.workspace import pinned, create_scratch_folder

log = logging.getLogger(__name__)

_CURSOR_SCHEMA = (
    "source_id bigint, url string, to_ts bigint, from_ge bigint, span bigint"
)
_WRITER_ID = "poller"


class Poller:
    """Requests the time slice after each source's last valid response and appends the result.

    Failed responses are stored too, and their slice is retried so that an outage leaves no gap. A
    response over the client's size limit is stored without its body, and that source is polled with
    shorter slices. A slice never extends into the future or past the source's own period; a source
    without a start time begins one slice before the current time.

    Each source's cursor is persisted in `folder` so that a new poller can resume from it. On resume,
    it reads only the landed responses whose cursor update was lost in a crash.
    """

    def __init__(
        self,
        sources: DataFrame,
        landing: Table,
        folder: str,
        client: WebClient = WebClient(),
        slice_seconds: int = 3600,
        clock: Callable[[], float] = time.time,
    ):
        self.spark = sources.sparkSession
        self.landing = landing
        self.client = client
        self.slice_seconds = slice_seconds
        self.clock = clock
        self.cursors = VersionedFolder(self.spark, f"{folder}/cursors", _CURSOR_SCHEMA)
        self._last_id = self.cursors.last_number(_WRITER_ID) or 0
        self._resume(sources.filter(col("url").isNotNull()))

    def start(
        self, every: timedelta = POLL_INTERVAL, max_polls: float = math.inf
    ) -> StreamingQuery:
        """Poll at the given interval until the returned query is stopped. Polls never overlap."""
        ticks_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks_df.writeStream.foreachBatch(
            lambda _, batch_id: self.poll() if batch_id < max_polls else None
        )
        checkpoint_path = create_scratch_folder(self.spark, "ticks").path
        return with_trigger(
            writer.option("checkpointLocation", checkpoint_path), every
        ).start()

    def run(self, num_polls: int, every: timedelta = POLL_INTERVAL) -> None:
        """Poll `num_polls` times at the given interval, then stop."""
        query = self.start(every, num_polls)
        try:
            while not query.awaitTermination(0.05):
                if (
                    query.lastProgress
                    and query.lastProgress["batchId"] + 1 >= num_polls
                ):
                    break
        finally:
            query.stop()

    def poll(self) -> None:
        """Send one request to every source that is due, in parallel."""
        now = int(self.clock())
        cursors_df = self.cursors.read().fillna(
            {"from_ge": max(now - self.slice_seconds, 0)}
        )
        span = least("span", lit(self.slice_seconds))
        slice_end = least(try_add("from_ge", span), "to_ts", lit(now))
        requests_df = cursors_df.withColumn("to_lt", slice_end).filter(
            "url IS NOT NULL AND from_ge < to_lt"
        )
        # Interleave new IDs across the fetch tasks to keep them unique and nearly contiguous.
        num_tasks = self.client.tasks(self.spark)
        row_index = monotonically_increasing_id() % 2**33
        new_id = row_index * num_tasks + spark_partition_id() + self._last_id + 1
        with pinned(
            self.client.ask(requests_df, num_tasks).withColumn("response_id", new_id)
        ) as responses_df:
            response_count, last_id = responses_df.agg(
                count("*"), F.max("response_id")
            ).first()
            if response_count:
                self._last_id = last_id
                self.landing.append(responses_df)
                self.cursors.replace(
                    _advance_cursors(cursors_df, responses_df),
                    IdempotencyKey(_WRITER_ID, last_id),
                )
        log.info("landed %d answers", response_count)

    def _resume(self, sources: DataFrame) -> None:
        self.landing.create()
        # A source that is no longer listed loses its URL but keeps its cursor position.
        cursors_df = sources.join(
            self.cursors.read().drop("url", "to_ts"), "source_id", "full"
        )
        cursors_df = cursors_df.withColumn("from_ge", greatest("from_ts", "from_ge"))
        unprocessed_df = self.landing.read().filter(col("response_id") > self._last_id)
        if last_id := unprocessed_df.agg(F.max("response_id")).first()[0]:
            self._last_id = last_id
            self.cursors.replace(
                _advance_cursors(cursors_df, unprocessed_df),
                IdempotencyKey(_WRITER_ID, last_id),
            )
        else:
            self.cursors.replace(cursors_df)


def _advance_cursors(cursors_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Advance each cursor to the end of a valid response's slice, or the start of a failed one.

    `span` caps a source's slice length after an oversized response, and doubles on each advance.
    """
    next_position = when(is_valid_response(), col("to_lt")).otherwise(col("from_ge"))
    oversized_span = when(
        is_success() & col("body").isNull(), try_subtract("to_lt", "from_ge")
    )
    progress_df = responses_df.groupBy("source_id").agg(
        F.max(next_position).alias("reached"),
        F.min(when(oversized_span > 0, oversized_span)).alias("too_long"),
    )
    scaled_span = try_multiply(
        "span", when(col("reached") > col("from_ge"), 2).otherwise(1)
    )
    updates = {
        "from_ge": greatest("from_ge", "reached"),
        "span": coalesce(
            ceil(col("too_long") / PARTS_PER_OVERSIZED_SLICE), scaled_span
        ),
    }
    return cursors_df.join(progress_df, "source_id", "left").withColumns(updates)
