"""Fetch facts from HTTP sources. Each request is a DataFrame row and is sent from an executor.

A source responds to `GET <url>?from_ge=<epoch seconds>&to_lt=<epoch seconds>` with a JSON array of
the facts in that half-open range. Omitting a bound leaves that side unbounded.
"""

from __future__ import annotations

import codecs
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from http.client import HTTPException
from mmap import ACCESS_READ, mmap
from tempfile import SpooledTemporaryFile
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlencode, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    format_string,
    least,
    lit,
    raise_error,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallytide.functions.payloads import is_json, is_success
from tallytide.functions.times import EPOCH_LIMIT
from tallytide.operators.decoding import explode_records, parse_fact_records
from tallytide.operators.filters import filter_period
from tallytide.workspace import pin

DEFAULT_TIMEOUT_MS = 1000
CONNECTIONS_PER_CORE = 16
PARTS_PER_OVERSIZED_SLICE = 16

Fetch = Callable[[str, float], tuple[int, Iterable[bytes]]]
"""Takes a URL and a timeout in seconds. Returns the status and body chunks, or raises OSError."""

_RESPONSE_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("http_status", pa.int32()),
        ("elapsed_ms", pa.int32()),
        ("body", pa.string()),
    ]
)

_CHUNK_BYTES = 2**16
_MAX_IN_MEMORY_BODY_BYTES = 2**16
_MAX_BODY_BYTES = 2**28


class _SourceError(Exception):
    """A source or network failure, as opposed to a local disk error on the executor."""


def http_get(url: str, timeout: float) -> tuple[int, Iterator[bytes]]:
    """Send a GET request (the default `Fetch`). The timeout applies to connecting and each read."""
    # URLs come from a table, and urlopen would also open local files on the executor.
    if urlsplit(url).scheme not in ("http", "https"):
        raise OSError(f"not a web address: {url}")
    try:
        response = urlopen(
            Request(url, headers={"Accept": "application/json"}), timeout=timeout
        )
    except HTTPError as http_error:
        response = http_error
    return response.status, _iter_response_chunks(response)


def build_slice_url(url: str, from_ge: int | None, to_lt: int | None) -> str:
    """Build the request URL for one time slice."""
    parts = urlsplit(url)
    bounds = {"from_ge": from_ge, "to_lt": to_lt}
    query = [pair for pair in parse_qsl(parts.query, True) if pair[0] not in bounds]
    query += [(name, bound) for name, bound in bounds.items() if bound is not None]
    return parts._replace(query=urlencode(query)).geturl()


@dataclass(frozen=True)
class WebClient:
    """A distributed HTTP client. Override `fetch` to add authentication or change the transport.

    A request that gets no response, a 429 or a 5xx is tried up to `attempts` times in total.
    `connections` limits concurrent requests and defaults to 16 per cluster core. A body larger than
    `max_answer_bytes` is discarded, unless its slice is too short to split. A body over 256 MiB is
    treated as no response.

    Bodies over 64 KiB spill to the executor's temporary directory until Spark consumes them, so a
    task holds only one of them in memory at a time, regardless of its number of connections.
    """

    fetch: Fetch = http_get
    timeout_ms: int = DEFAULT_TIMEOUT_MS
    attempts: int = 1
    retry_pause_ms: int = 200
    connections: int | None = None
    max_answer_bytes: int | None = 8 * 2**20

    def tasks(self, spark: SparkSession) -> int:
        """Return the number of Spark tasks used to send requests."""
        cores = spark.sparkContext.defaultParallelism
        return min(self.connections or cores, cores)

    def ask(self, requests_df: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Fetch each (url, from_ge, to_lt) row and add fetched_at, http_status, elapsed_ms, body.

        The status is null if there was no response, and the body is null if it was oversized. Each
        evaluation of the result resends the requests, so materialize it before reusing it.
        """
        num_tasks = num_tasks or self.tasks(requests_df.sparkSession)
        num_threads = (
            self.connections // num_tasks if self.connections else CONNECTIONS_PER_CORE
        )
        schema = StructType([*requests_df.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
        partitioned_df = requests_df.repartition(num_tasks, "url", "from_ge")
        return partitioned_df.mapInArrow(
            lambda batches: self._ask_each(batches, num_threads), schema
        )

    def _ask_each(
        self, batches: Iterator[pa.RecordBatch], num_threads: int
    ) -> Iterator[pa.RecordBatch]:
        # Yield responses as they complete, so that at most one body per thread is buffered.
        with ThreadPoolExecutor(num_threads) as pool:
            in_flight = set()
            for batch in batches:
                for index in range(len(batch)):
                    in_flight.add(pool.submit(self._answered, batch.slice(index, 1)))
                    if len(in_flight) >= num_threads:
                        yield _pop_completed(in_flight)
            while in_flight:
                yield _pop_completed(in_flight)

    def _answered(self, request: pa.RecordBatch) -> pa.RecordBatch:
        (params,) = request.select(["url", "from_ge", "to_lt"]).to_pylist()
        response = self._ask_one(**params)
        return pa.record_batch(
            request.columns + response.columns,
            request.schema.names + _RESPONSE_SCHEMA.names,
        )

    def _ask_one(
        self, url: str, from_ge: int | None, to_lt: int | None
    ) -> pa.RecordBatch:
        slice_seconds = (EPOCH_LIMIT if to_lt is None else to_lt) - (from_ge or 0)
        max_bytes = self.max_answer_bytes if slice_seconds > 1 else None
        for attempt in range(max(self.attempts, 1)):
            time.sleep(self.retry_pause_ms / 1000 * (2**attempt - 1))
            fetched_at = datetime.now(timezone.utc)
            start_time = time.monotonic()
            try:
                with _wrap_source_errors():
                    slice_url = build_slice_url(url, from_ge, to_lt)
                    status, chunks = self.fetch(slice_url, self.timeout_ms / 1000)
                body = _read_utf8_body(_iter_source_chunks(chunks), max_bytes)
            except _SourceError:
                status, body = None, None
            if status is not None and status != 429 and status < 500:
                break
        elapsed_ms = round((time.monotonic() - start_time) * 1000)
        columns = [[fetched_at], [status], [elapsed_ms], _to_arrow_string_array(body)]
        return pa.record_batch(columns, schema=_RESPONSE_SCHEMA)


def build_time_slices(
    spark: SparkSession, from_ts: int | None, to_ts: int | None, slice_seconds: int
) -> DataFrame:
    """Split a period into contiguous [from_ge, to_lt) slices, clamping the last to the period end.

    A period that is unbounded on either side yields a single slice.
    """
    if slice_seconds <= 0:
        raise ValueError("slice_seconds must be positive")
    if from_ts is None or to_ts is None:
        bounds = [lit(bound).cast("bigint") for bound in (from_ts, to_ts)]
        return spark.range(1).select(bounds).toDF("from_ge", "to_lt")
    starts_df = spark.range(from_ts, to_ts, slice_seconds).toDF("from_ge")
    return starts_df.withColumn(
        "to_lt", least(col("from_ge") + slice_seconds, lit(to_ts))
    )


def read_api(
    spark: SparkSession,
    url: str,
    from_ts: int | None,
    to_ts: int | None,
    slice_seconds: int = 3600,
    client: WebClient = WebClient(),
) -> DataFrame:
    """Fetch [from_ts, to_ts) in parallel slices and return one row per fact with its slice bounds.

    Facts are fetched once and materialized on shared storage. A slice with an oversized response is
    split and refetched. A timeout, a non-2xx status or invalid JSON fails the read, because a
    missing slice would make the totals wrong. Valid JSON that is not an array yields no facts.

    A bound of None is unbounded. Each response is filtered to its requested range, so the facts do
    not depend on how the period is sliced, even if the source returns out-of-range records.
    """
    slices_df = build_time_slices(spark, from_ts, to_ts, slice_seconds)
    requests_df = slices_df.withColumn("slice", struct("from_ge", "to_lt"))
    fetched_dfs = []
    while not fetched_dfs or not requests_df.isEmpty():
        responses_df = client.ask(requests_df.withColumn("url", lit(url)))
        responses_df = responses_df.withColumn("abandoned", col("body").isNull())
        records_df = explode_records(
            responses_df, _parse_facts_or_raise(), keep_empty=True
        )
        fetched_dfs.append(pin(records_df.drop("url", *_RESPONSE_SCHEMA.names)))
        requests_df = _split_slices(
            fetched_dfs[-1].where("abandoned").select(requests_df.columns)
        )
    facts_df = filter_period(
        reduce(DataFrame.union, fetched_dfs), col("from_ge"), col("to_lt")
    )
    return facts_df.select("slice.*", "ts", "group_name", "cnt")


def _parse_facts_or_raise() -> Column:
    """Parse a response's facts, raising on failure. Return null if the body was oversized."""
    message = format_string(
        "no usable answer for the slice [%s, %s): %s",
        "from_ge",
        "to_lt",
        when(col("http_status").isNull(), "timeout or no connection")
        .when(is_success(), "invalid JSON")
        .otherwise(format_string("status %d", "http_status")),
    )
    facts = coalesce(
        parse_fact_records(), when(is_json(), array()), raise_error(message)
    )
    return when(~is_success(), raise_error(message)).when(
        col("body").isNotNull(), facts
    )


def _split_slices(requests_df: DataFrame) -> DataFrame:
    """Split each slice into smaller ones, preserving its outer bounds even if they are null."""
    start = coalesce("from_ge", lit(0))
    end = coalesce("to_lt", lit(EPOCH_LIMIT))
    step = ceil((end - start) / PARTS_PER_OVERSIZED_SLICE)
    split_point = col("cut")
    bounds = {
        "from_ge": when(split_point > start, split_point).otherwise(col("from_ge")),
        "to_lt": when(split_point + step < end, split_point + step).otherwise(
            col("to_lt")
        ),
    }
    splits_df = requests_df.withColumn("cut", explode(sequence(start, end - 1, step)))
    return splits_df.withColumns(bounds).drop("cut")


def _iter_response_chunks(response: BinaryIO) -> Iterator[bytes]:
    with response:
        while chunk := response.read(_CHUNK_BYTES):
            yield chunk


def _pop_completed(in_flight: set[Future]) -> pa.RecordBatch:
    """Wait for any response and remove its future from the set so that its body can be freed."""
    future = wait(in_flight, return_when=FIRST_COMPLETED).done.pop()
    in_flight.remove(future)
    return future.result()


@contextmanager
def _wrap_source_errors() -> Iterator[None]:
    try:
        yield
    except (OSError, HTTPException, ValueError) as exc:
        raise _SourceError from exc


def _iter_source_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    with _wrap_source_errors():
        yield from chunks


def _read_utf8_body(
    chunks: Iterable[bytes], max_bytes: int | None
) -> memoryview | None:
    """Read a body as valid UTF-8 without a BOM, or return None if it exceeds `max_bytes`."""
    # Decode incrementally: a single emoji makes a Python string use four bytes per character.
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    bytes_received = 0
    with SpooledTemporaryFile(_MAX_IN_MEMORY_BODY_BYTES) as body:
        for chunk in chunks:
            bytes_received += len(chunk)
            if max_bytes is not None and bytes_received > max_bytes:
                return None
            if bytes_received > _MAX_BODY_BYTES:
                raise _SourceError("the answer is too long to hold")
            for start in range(0, len(chunk), _CHUNK_BYTES):
                body.write(decoder.decode(chunk[start : start + _CHUNK_BYTES]).encode())
        body.write(decoder.decode(b"", final=True).encode())
        return _view_without_bom(body)


def _view_without_bom(body: SpooledTemporaryFile) -> memoryview:
    """Return a view of the written bytes after any BOM. It stays valid once the file is closed."""
    length = body.tell()
    body.seek(0)
    if length <= _MAX_IN_MEMORY_BODY_BYTES:
        return memoryview(body.read().removeprefix(codecs.BOM_UTF8))
    start = (
        len(codecs.BOM_UTF8)
        if body.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
        else 0
    )
    body.flush()
    # The mmap is paged in lazily, and releasing it also frees the unnamed temporary file.
    return memoryview(mmap(body.fileno(), length, access=ACCESS_READ))[start:]


def _to_arrow_string_array(body: memoryview | None) -> pa.Array:
    """Wrap the body in a single-element Arrow string array without copying it."""
    if body is None:
        return pa.nulls(1, pa.string())
    _, offsets = pa.array([0, len(body)], pa.int32()).buffers()
    return pa.StringArray.from_buffers(1, offsets, pa.py_buffer(body))
