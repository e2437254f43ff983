"""Token ids for training, stored as ORC.

`<folder>/shards` holds one file per range partition of the training order, with one row per
document. ORC stores the ids run-length encoded and bit-packed, in stripes that are read in
parallel. Row indexes and Bloom filters on `doc_id` let lookups skip files, stripes and row groups
even when the ids are unsorted. `<folder>/index` has one row per shard with its starting token
offset, and is written last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, least, lit, xxhash64

from tallytide.llm import batches
from tallytide.llm.encoding import broadcast_encoder

_SHARDS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_INDEX_SCHEMA = "shard int, shard_start long, n_docs long, shard_tokens long"


class TokenStore:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._shards = f"{folder}/shards"
        self._index = f"{folder}/index"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_token_id: int,
        order: Sequence[Column | str] = ("doc_id",),
        stripe_bytes: int = 16 * 2**20,
        row_index_stride: int = 1000,
    ) -> None:
        """Encode each text in full, append `eos_token_id`, and write the rows in ascending `order`.

        A null or empty text yields only the EOS token. Nulls sort first, ties are broken by a hash
        of the text, and duplicate rows are kept. An existing store is never overwritten.
        """
        sort_keys = [f"key_{i}" for i in range(len(order) + 1)]
        keyed_df = docs.select(
            col("doc_id").cast("long"),
            batches.sanitized_text(),
            *order,
            xxhash64("text"),
        ).toDF("doc_id", "text", *sort_keys)
        sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        encoder = broadcast_encoder(self._spark, tokenizer_path)
        shards = sorted_df.select("doc_id", "text").mapInArrow(
            lambda partition: _encode_shard(partition, encoder, eos_token_id),
            _SHARDS_SCHEMA,
        )
        orc_options = {
            "orc.stripe.size": stripe_bytes,
            "orc.row.index.stride": row_index_stride,
            "orc.rows.between.memory.checks": 1000,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.001,
        }
        shards.write.options(**orc_options).orc(self._shards, compression="zstd")

        shard_sizes = (
            self._read_shards()
            .groupBy("shard")
            .agg(count("*").alias("n_docs"), F.sum("n_tokens").alias("shard_tokens"))
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
            "shard_tokens"
        )
        shard_sizes.withColumn("shard_start", shard_start).write.orc(self._index)

    def index(self) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMA).orc(self._index)

    def read(self) -> DataFrame:
        """Read all documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
        return self._placed(self._read_shards())

    def lookup(self, doc_ids: Iterable[int]) -> DataFrame:
        """Read the given documents, using predicate pushdown to prune by ORC metadata."""
        return self.read().filter(col("doc_id").isin(list(doc_ids)))

    def between(self, start: int, stop: int) -> DataFrame:
        """Read the token range `[start, stop)` of the training order, e.g. to resume a run.

        Returns the rows of `read`, trimmed to the range. Other files are pruned by metadata.
        """
        shard_start = col("shard_start")
        overlapping_shards = self.index().filter(
            (shard_start < stop) & (shard_start + col("shard_tokens") > start)
        )
        min_shard, max_shard = overlapping_shards.agg(
            F.min("shard"), F.max("shard")
        ).first()
        docs = self._placed(
            self._read_shards().filter(col("shard").between(min_shard, max_shard))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        return docs.filter(length > 0).withColumns(
            {"start": slice_start, "n_tokens": length, "ids": ids}
        )

    def _placed(self, shards: DataFrame) -> DataFrame:
        start = (col("shard_start") + col("offset")).alias("start")
        # The index is small enough to broadcast: one row per shuffle partition of the write job.
        joined_df = shards.join(broadcast(self.index()), "shard")
        return joined_df.select("doc_id", start, "n_tokens", "ids")

    def _read_shards(self) -> DataFrame:
        return self._spark.read.schema(_SHARDS_SCHEMA).orc(self._shards)


def _encode_shard(
    partition: Iterator[pa.RecordBatch], encoder: batches.PerWorker, eos_token_id: int
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in partition:
        for row_slice in batches.iter_slices(batch["text"]):
            pieces = encoder.get().encode(batch["text"][row_slice])
            doc_bounds = pieces.id_offsets[pieces.firsts]
            ids = np.insert(pieces.ids, doc_bounds[1:], eos_token_id)
            offsets = doc_bounds + np.arange(len(doc_bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "shard": np.full(len(offsets) - 1, shard_id, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": batches.make_list_array(offsets, ids),
                }
            )
            tokens_written += len(ids)
