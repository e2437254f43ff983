"""Predefined corpus jobs, each taking a Spark session and a data directory.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding), each as `<name>.parquet`.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
)

from tallytide.llm import (
    batches,
    decontamination,
    jaccard,
    mixing,
    quality,
    repeats,
    search,
    surrogates,
    token_counts,
    toxicity,
)
from tallytide.llm.encoding import resolve_tokenizer_path
from tallytide.llm.staging import staging
from tallytide.llm.token_store import TokenStore
from tallytide.workspace import pin, create_scratch_folder

QUALITY_CUTOFF = 0.7
TOXICITY_CUTOFF = 0.3

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOKEN_STORE_CONF = "spark.tallytide.tokenStore"

# Weights at the start, middle and end of training. On average they are 5, 2 and 1.
CURRICULUM = ((7, 5, 3), (2, 2, 2), (0.5, 1, 1.5))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

SURROGATE_KEY_CONF = "spark.tallytide.surrogates.secret"
# This key is public, so its surrogates are open to dictionary attacks. Set your own for real data.
TRIAL_SURROGATE_KEY = "trial"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are never used in training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load one `label` per id outside the holdout split, taking the maximum for duplicate ids."""
    labels = read(spark, data_dir, "labels").filter(
        ~held_out() & col(label_col).isin(0, 1)
    )
    return labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))


def load_benchmark_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items and their 32-word passages for training data decontamination."""
    return decontamination.with_passages(read(spark, data_dir, "benchmark"), words=32)


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Assign each document its positions in the standard curriculum."""
    return mixing.assign_mix_positions(
        docs,
        mixing.assign_schedules_round_robin(docs, CURRICULUM),
        MIX_BUDGET,
        MAX_EPOCHS,
    )


def write_standard_token_store(
    docs: DataFrame, order_by: list[Column | str]
) -> TokenStore:
    """Write token ids to the configured folder, defaulting to a scratch folder for this run."""
    spark = docs.sparkSession
    folder = (
        spark.conf.get(TOKEN_STORE_CONF, None)
        or create_scratch_folder(spark, "tokens").path
    )
    store = TokenStore(spark, folder)
    store.write(docs, resolve_tokenizer_path(TRAINING_TOKENIZER), END_ID, order_by)
    return store


def _select_predictions(scored_docs: DataFrame, cutoff: float) -> DataFrame:
    predicted = (col("score") >= cutoff).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is at least 0.7."""
    docs = read(spark, data_dir, "documents")
    features_df = pin(quality.with_statistics(docs).select("doc_id", "statistics"))
    model = quality.fit(
        features_df.join(load_training_labels(spark, data_dir, "quality"), "doc_id")
    )
    return _select_predictions(model.score(features_df), QUALITY_CUTOFF)


def edited_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after PII masking."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    indexed_docs = token_counts.with_token_trees(
        read(spark, data_dir, "documents"), tokenizer_path
    )
    indexed_docs = indexed_docs.select(
        "doc_id", "text", "token_tree", col("n_tokens").alias("before")
    )
    with staging(spark):
        indexed_docs = pin(token_counts.with_masking_edits(indexed_docs))
    return token_counts.apply_edits(indexed_docs, tokenizer_path).select(
        "doc_id",
        col("before").alias("n_tokens"),
        "n_edits",
        "reencoded_chars",
        col("n_tokens").alias("n_tokens_edited"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and mix positions, sorted by first position."""
    positioned_docs = build_standard_mix(read(spark, data_dir, "documents"))
    sampled_words = (col("size") * size("positions")).alias("taken")
    plan = positioned_docs.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte passages and return per-document removal statistics."""
    cleaned_docs = repeats.remove_repeats(
        read(spark, data_dir, "documents"), length=200
    )
    removed_bytes = aggregate(
        "removed", lit(0), lambda acc, span: acc + (span.stop - span.start)
    )
    return cleaned_docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full or partial benchmark items in each document, allowing up to 10% edits."""
    docs = read(spark, data_dir, "documents")
    return decontamination.with_matches(
        docs, load_benchmark_texts(spark, data_dir)
    ).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_matches"),
        "matches",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector by quantised inner product."""
    weights = search.quantise(col("embedding"), 256).alias("weights")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", weights)
    return search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with realistic surrogate values."""
    secret_key = spark.conf.get(SURROGATE_KEY_CONF, TRIAL_SURROGATE_KEY).encode()
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, secret_key)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    clusters = jaccard.cluster_near_duplicates(
        read(spark, data_dir, "documents"), 4, 0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids in `doc_id` order, read them back and return a checksum per document."""

    @arrow_udf("long")
    def compute_checksum(token_ids: pa.Array) -> pa.Array:
        values, offsets = batches.flatten_list_array(token_ids)
        values, bounds = values.astype("<i4", copy=False), offsets.tolist()
        checksums = [
            zlib.crc32(values[start:stop]) for start, stop in zip(bounds, bounds[1:])
        ]
        return pa.array(checksums, pa.int64())

    store = write_standard_token_store(read(spark, data_dir, "documents"), ["doc_id"])
    return store.read().select(
        "doc_id", "start", "n_tokens", compute_checksum("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it is at least 0.3."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit(docs, load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(model.score(docs), TOXICITY_CUTOFF)


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        edited_token_counts,
        curriculum_mix,
        repeated_passages,
        benchmark_matches,
        nearest_vectors,
        surrogate_texts,
        similar_documents,
        stored_tokens,
        toxicity_scores,
    )
}
