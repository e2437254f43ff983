"""Exact top-k search by integer inner product, with block-max pruning.

Implements Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning"
(2024), extended to signed weights. A block is a range of documents, with a forward index and each
term's maximum and minimum weight. A query uses these to compute an upper bound per block, scores
blocks in descending order of bound, and stops when the bound falls below its kth score. Queries are
processed together in waves of increasing size, so one matrix product scores a block for every query
that needs it.

Index shards are paired with query batches to form tiles of bounded size. Each tile emits at most k
rows per query, and Spark applies a partial top-k again before the final shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallytide.llm import batches

_SHARD_SCHEMA = "shard long, ids array<long>, width int, dtype string, forward binary, extremes binary"
_HITS_SCHEMA = "query_id long, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)
_FIRST_WAVE = 2
_WAVE_GROWTH = 4
# Floats are fast, and exact as long as every partial sum stays below these limits.
_NUMBER_TYPES = (np.float32, np.float64, object)
_EXACT_BELOW = (2**23, 2**52)


def quantise(embedding: Column, scale: int) -> Column:
    """Quantise each component to `floor(scale * x)`. Non-finite components become null."""

    def quantise_component(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(x.cast("double") * scale))

    return transform(embedding, quantise_component)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = 16,
    shard_rows: int = 16384,
    batch_rows: int = 8192,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have `vec_id` and `weights`, an array of integers. A query never matches a vector
    with its own id. Ties are broken by ascending id. Rows with a null id, null weights or any null
    weight are ignored. Shorter vectors are zero-padded, and scores saturate at the int64 limits.
    Vectors with duplicate ids are all candidates; hits of queries sharing an id are ranked together.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    block_key = expr(f"vec_id div {int(block_rows)}")
    parallelism = spark.sparkContext.defaultParallelism
    sharded, n_shards = _dealt(
        _filter_valid_vectors(vectors), "shard", block_key, shard_rows, k, parallelism
    )
    batched, n_batches = _dealt(
        _filter_valid_vectors(queries), "batch", col("vec_id"), batch_rows, k
    )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    def index_shard(table: pa.Table) -> pa.Table:
        return build_shard(table, block_rows)

    def search_tile(shards: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_tile(shards, batch, k, block_rows)

    index = sharded.groupBy("shard").applyInArrow(index_shard, _SHARD_SCHEMA)

    # Tiles are small but CPU-heavy, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped_shards, grouped_queries = (
        df.repartition(n_partitions, "shard", "batch").groupBy("shard", "batch")
        for df in (
            index.withColumn("batch", explode_range(n_batches)),
            batched.withColumn("shard", explode_range(n_shards)),
        )
    )
    hits = grouped_shards.cogroup(grouped_queries).applyInArrow(
        search_tile, _HITS_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("weights").cast("array<long>"))
    return df.filter(
        col("vec_id").isNotNull() & forall("weights", lambda x: x.isNotNull())
    )


def _dealt(
    df: DataFrame,
    partition_col: str,
    key: Column,
    part_rows: int,
    k: int,
    min_partitions: int = 1,
) -> tuple[DataFrame, int]:
    """Add `partition_col` by hashing `key`, and return the result with the partition count.

    If duplicate ids would overflow a partition, the weights are included in the hash. Identical
    rows are then capped at `k` copies, since no more than that can appear in the top k.
    """
    n_rows, max_key_rows = (
        df.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    )
    n_partitions = max(math.ceil((n_rows or 0) / part_rows), min_partitions)
    key_hash = xxhash64(key)
    if n_rows and max_key_rows > part_rows:
        copies = explode(sequence(lit(1), least("count", lit(k))))
        df = (
            df.groupBy("vec_id", "weights")
            .count()
            .withColumn("count", copies)
            .drop("count")
        )
        key_hash = xxhash64(key, "weights")
    return df.withColumn(partition_col, pmod(key_hash, n_partitions)), n_partitions


def _to_matrix(weights: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    values, offsets = batches.flatten_list_array(weights)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def build_shard(table: pa.Table, block_rows: int) -> pa.Table:
    """Pack vectors into a single-row block index, using the smallest dtype that fits the weights."""
    table = table.sort_by("vec_id")
    matrix = _to_matrix(table["weights"])
    matrix = matrix.astype(
        np.min_scalar_type(min(int(matrix.min()), -1 - int(matrix.max()), -1))
    )
    padded = np.pad(matrix, ((0, -len(matrix) % block_rows), (0, 0)), "edge")
    blocks = padded.reshape(-1, block_rows, matrix.shape[1])
    return pa.table(
        {
            "shard": table["shard"][:1],
            "ids": [table["vec_id"].to_numpy()],
            "width": pa.array([matrix.shape[1]], pa.int32()),
            "dtype": [matrix.dtype.str],
            "forward": [blocks.tobytes()],
            "extremes": [np.hstack([blocks.max(axis=1), blocks.min(axis=1)]).tobytes()],
        }
    )


class BlockIndex:
    """A deserialised index shard. `blocks_scored` counts the query-block pairs not pruned."""

    def __init__(self, shard: dict, block_rows: int):
        self.ids = np.array(shard["ids"], np.int64)
        self.width = shard["width"]
        self._block_rows = block_rows
        self._forward = np.frombuffer(shard["forward"], shard["dtype"])
        self._forward = self._forward.reshape(-1, self.width)[: len(self.ids)]
        self._extremes = np.frombuffer(shard["extremes"], shard["dtype"])
        self._extremes = self._extremes.reshape(-1, 2 * self.width)
        self.blocks_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top `k` in rank order as three rows: query ids, vector ids, scores."""
        max_weight = np.abs(self._extremes.astype(float)).max()
        dtype_codes = np.digitize(
            np.abs(queries.astype(float)).sum(axis=1) * max_weight, _EXACT_BELOW
        )
        hits = [np.empty((3, 0), np.int64)]
        for dtype_code in np.unique(dtype_codes):
            mask = dtype_codes == dtype_code
            selected_ids = query_ids[mask]
            top_hits = self._descend(
                selected_ids, queries[mask].astype(_NUMBER_TYPES[dtype_code]), k
            )
            query_idx, ranks = np.nonzero(top_hits.rows != _TopKAccumulator.VACANT)
            vec_ids = self.ids[top_hits.rows[query_idx, ranks]]
            hits.append(
                np.stack(
                    [
                        selected_ids[query_idx],
                        vec_ids,
                        top_hits.scores[query_idx, ranks],
                    ]
                )
            )
        return np.hstack(hits)

    def _descend(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> _TopKAccumulator:
        forward_index = self._forward.astype(queries.dtype)
        queries_by_sign = np.hstack([queries.clip(min=0), queries.clip(max=0)])
        bounds = _to_int64(self._extremes.astype(queries.dtype) @ queries_by_sign.T)
        top_hits = _TopKAccumulator(len(queries), min(k, len(self.ids)))
        pending = np.ones(bounds.shape, bool)
        for threshold in _wave_thresholds(bounds):
            candidates = pending & (
                bounds >= np.maximum(threshold, top_hits.scores[:, -1])
            )
            pending ^= candidates
            for block in np.flatnonzero(candidates.any(axis=1)).tolist():
                first_row = block * self._block_rows
                row_slice = slice(first_row, first_row + self._block_rows)
                query_idx = np.flatnonzero(candidates[block])
                query_idx = query_idx[
                    top_hits.admit(query_idx, bounds[block, query_idx], first_row)
                ]
                self.blocks_scored += len(query_idx)
                scores = forward_index[row_slice] @ queries.take(query_idx, axis=0).T
                can_improve = top_hits.admit(
                    query_idx, _to_int64(scores.max(axis=0)), first_row
                )
                if can_improve.any():
                    query_idx = query_idx[can_improve]
                    eligible = self.ids[row_slice] != query_ids[query_idx, None]
                    top_hits.enter(
                        query_idx, _to_int64(scores.T[can_improve]), first_row, eligible
                    )
        return top_hits


class _TopKAccumulator:
    """Tracks each query's top k rows. Shards are sorted by id, so ties go to the lower row index."""

    VACANT = _INT64_INFO.max

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), _INT64_INFO.min, order="F")
        self.rows = np.full((n_queries, k), self.VACANT, order="F")

    def admit(
        self, query_idx: np.ndarray, scores: np.ndarray, first_row: int
    ) -> np.ndarray:
        """Check per query whether a row from `first_row` on with this score could enter the top k."""
        kth_score = self.scores[:, -1][query_idx]
        kth_row = self.rows[:, -1][query_idx]
        return (scores > kth_score) | ((scores == kth_score) & (first_row < kth_row))

    def enter(
        self,
        query_idx: np.ndarray,
        scores: np.ndarray,
        first_row: int,
        eligible: np.ndarray,
    ) -> None:
        rows = np.where(eligible, first_row + np.arange(scores.shape[1]), self.VACANT)
        rows = np.hstack([self.rows[query_idx], rows])
        scores = np.hstack(
            [self.scores[query_idx], np.where(eligible, scores, _INT64_INFO.min)]
        )
        order = np.lexsort((rows, ~scores))[:, : self.rows.shape[1]]
        top_idx = np.arange(len(query_idx))[:, None], order
        self.scores[query_idx], self.rows[query_idx] = scores[top_idx], rows[top_idx]


def _wave_thresholds(bounds: np.ndarray) -> np.ndarray:
    """Return the minimum block bound for each wave and query. The last wave covers all blocks."""
    block_counts = [_FIRST_WAVE]
    while block_counts[-1] < len(bounds):
        block_counts.append(block_counts[-1] * _WAVE_GROWTH)
    return np.sort(bounds, axis=0)[-np.minimum(block_counts, len(bounds))]


def _to_int64(sums: np.ndarray) -> np.ndarray:
    return (
        sums.clip(_INT64_INFO.min, _INT64_INFO.max) if sums.dtype == object else sums
    ).astype(np.int64)


def _search_tile(
    shards: pa.Table, batch: pa.Table, k: int, block_rows: int
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    for shard in shards.to_pylist():
        index = BlockIndex(shard, block_rows)
        queries = _to_matrix(batch["weights"], index.width)[:, : index.width]
        hits.append(index.search(batch["vec_id"].to_numpy(), queries, k))
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])
