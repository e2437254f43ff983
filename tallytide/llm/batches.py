"""Handing texts to NumPy inside tasks, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 2 * 2**20


def sanitized_text() -> Column:
    """The `text` column, with null as the empty text and broken UTF-8 as U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def make_text_udf(
    function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """An Arrow UDF over texts and further columns that sees about `SLICE_BYTES` of text at once."""

    def by_slice(*columns: pa.Array) -> pa.Array:
        parts = [
            function(*(column[rows] for column in columns))
            for rows in iter_slices(columns[0])
        ]
        return pa.concat_arrays(parts)

    by_slice.__name__ = function.__name__
    return arrow_udf(by_slice, returns)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive row ranges of about `SLICE_BYTES`. A longer text is a range of its own."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        fitting = int(np.searchsorted(starts, starts[first] + SLICE_BYTES, "right")) - 1
        stop = max(fitting, first + 1)
        yield slice(first, stop)
        first = stop


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive parts of these lengths start, followed by their total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the part that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def make_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column without nulls, and the offsets of its rows."""
    lengths = pc.list_value_length(column).to_numpy()
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths)


def strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, uncopied, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `bytes_of`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """The words of several texts: text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space, so that later work is done once per distinct word."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    filled = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    offsets = lengths_to_offsets(filled)[
        lengths_to_offsets(parts.value_lengths().to_numpy())
    ]
    return Words(encoded.dictionary, codes[filled], offsets)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit numbers that spreads their bits."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


class PerWorker:
    """An object that each Python worker builds from broadcast arguments, once for all tasks."""

    def __init__(self, spark: SparkSession, build: Callable[..., Any], *arguments):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        slot = self._shared.value
        if "built" not in slot:
            slot["built"] = self._build(*slot["arguments"])
        return slot["built"]
