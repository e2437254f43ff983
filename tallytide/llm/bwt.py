"""Burrows-Wheeler transforms (BWTs) of small shards, merged by interleave refinement.

The merge follows Holt and McMillan, "Merging of Multi-String BWTs with Applications" (2014). As in
Egidi and Manzini, "Lightweight BWT and LCP Merging via the Gap Algorithm" (2017), resolved rows are
skipped, and the pass that first separates two adjacent rows gives their longest common prefix
(LCP).
"""

from __future__ import annotations

import numpy as np

from tallytide.llm.batches import lengths_to_offsets

_KEY_BYTES = 8
_STRIDE = 8


def transform(shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of a cyclic byte string and the start offset of each sorted rotation."""
    size = len(shard)
    wrapped = np.resize(shard, size + _KEY_BYTES)
    keys = np.ndarray(size, ">u8", wrapped, strides=1).astype(np.uint64)
    starts = np.arange(size)
    slots = np.arange(size)
    rank = np.empty(size, np.int64)
    depth = _KEY_BYTES
    while True:
        order = np.argsort(keys)
        keys = keys[order]
        sorted_starts = starts[slots][order]
        is_boundary = _group_boundaries(keys[1:] != keys[:-1])
        starts[slots] = sorted_starts
        rank[sorted_starts] = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        if not len(tied) or depth >= size:
            return shard[starts - 1], starts
        slots = slots[tied]
        sorted_starts = sorted_starts[tied]
        keys = rank[sorted_starts] * size + rank.take(
            sorted_starts + depth, mode="wrap"
        )
        depth *= 2


def merge(bwts: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs, sorted by their first `depth` bytes.

    Rows are indexed consecutively across all BWTs. Returns the row indices in merged order and the
    LCP length of each row with the previous one, capped at `depth`. The source text is not needed.

    The first passes refine by one byte each, which resolves most rows. The remaining blocks then
    serve as symbols of `_STRIDE` bytes, so long repeats need few additional passes.
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts])
    sort_orders = [
        offset + np.argsort(bwt, kind="stable") for offset, bwt in zip(offsets, bwts)
    ]
    successor = np.concatenate(sort_orders)
    first_byte = np.concatenate(bwts)[successor]
    interleave = np.arange(offsets[-1])
    lcp = np.full(offsets[-1], depth, np.int32)
    lcp[0] = 0
    _refine_interleave(
        interleave, lcp, first_byte, successor, range(min(depth, _STRIDE))
    )

    stride_successor = successor
    for _ in range(_STRIDE.bit_length() - 1):
        stride_successor = stride_successor[stride_successor]
    is_boundary = _group_boundaries(lcp[1:] < _STRIDE)
    block_ids = np.cumsum(is_boundary[:-1] & ~is_boundary[1:])
    symbols = np.empty(len(block_ids), np.min_scalar_type(block_ids[-1]))
    symbols[interleave] = block_ids
    _refine_interleave(
        interleave, lcp, symbols, stride_successor, range(_STRIDE, depth, _STRIDE)
    )

    # Strided passes only give a lower bound on the LCP, so extend it byte by byte.
    inexact = np.flatnonzero((lcp >= _STRIDE) & (lcp < depth))
    pairs = _advance_rows(
        interleave[inexact - [[1], [0]]], stride_successor, lcp[inexact] // _STRIDE
    )
    while len(inexact):
        matching = np.flatnonzero(first_byte[pairs[0]] == first_byte[pairs[1]])
        inexact = inexact[matching]
        pairs = successor[pairs.take(matching, axis=1)]
        lcp[inexact] += 1
    return interleave, lcp.clip(max=depth)


def _refine_interleave(
    interleave: np.ndarray,
    lcp: np.ndarray,
    symbols: np.ndarray,
    successor: np.ndarray,
    depths: range,
) -> None:
    """Sort rows that share their first `depths.start` bytes by one more symbol per pass, in place.

    Each row consists of its symbol followed by its `successor` row. Stably sorting ordered rows by
    their preceding symbol therefore gives rows that are ordered by one more symbol.
    """
    rows = interleave.copy()
    slots = np.arange(len(interleave))
    predecessor = np.empty_like(successor)
    predecessor[successor] = slots
    is_boundary = _group_boundaries(lcp[1:] < depths.start)
    for depth in depths:
        is_singleton = is_boundary[:-1] & is_boundary[1:]
        tied = np.flatnonzero(~is_singleton)
        if not len(tied):
            break
        predecessor[successor[rows.compress(is_singleton)]] = -1
        slots = slots[tied]
        was_boundary = is_boundary[tied]

        rows = predecessor[rows]
        active = np.flatnonzero(rows >= 0)
        keys = symbols[rows[active]]
        order = np.argsort(keys, kind="stable")
        active, keys = active[order], keys[order]
        rows = rows[active]
        block_ids = np.cumsum(is_boundary, dtype=np.int32)[active]
        is_boundary = _group_boundaries(
            (block_ids[1:] != block_ids[:-1]) | (keys[1:] != keys[:-1])
        )
        interleave[slots] = rows
        lcp[slots.compress(is_boundary[:-1] & ~was_boundary)] = depth


def _advance_rows(
    rows: np.ndarray, successor: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Advance each column of `rows` along `successor` by its step count, using binary lifting."""
    while steps.any():
        rows = np.where(steps & 1, successor[rows], rows)
        successor = successor[successor]
        steps = steps >> 1
    return rows


def find_repeated_windows(
    data: np.ndarray, weights: np.ndarray, length: int, shard_bytes: int
) -> np.ndarray:
    """Return a mask of the positions whose `length`-byte window has a total weight of at least 2.

    `weights` is the number of occurrences each position represents. It must be 0 where a window
    would run past the end of its string. Shards start only after such a run of zeros, so no window
    spans two shards.
    """
    string_starts = np.flatnonzero((weights[1:] > 0) & (weights[:-1] == 0)) + 1
    is_shard_start = np.diff(string_starts // shard_bytes, prepend=0) > 0
    bounds = [0, *string_starts[is_shard_start], len(data)]
    shards = [transform(data[start:stop]) for start, stop in zip(bounds, bounds[1:])]
    interleave, lcp = merge([bwt for bwt, _ in shards], length)
    positions = np.concatenate(
        [base + starts for base, (_, starts) in zip(bounds, shards)]
    )[interleave]

    interval_starts = np.flatnonzero(lcp < length)
    has_duplicates = (
        np.add.reduceat(weights[positions], interval_starts, dtype=np.int64) > 1
    )
    is_repeated = np.empty(len(data), bool)
    is_repeated[positions] = np.repeat(
        has_duplicates, np.diff(interval_starts, append=len(data))
    )
    return is_repeated & (weights > 0)


def _group_boundaries(differs: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, plus an end sentinel."""
    return np.concatenate(([True], differs, [True]))
