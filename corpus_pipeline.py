"""Pipeline that converts raw documents to token ids in training order.

Each stage takes the session, the output of the previous stage, and the data directory containing
`labels` and `benchmark`. Every stage except the last preserves its input columns. Empty input
produces an empty result, and null text is treated as an empty string.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    size,
    struct,
)

from tallytide.llm import decontamination, jaccard, mixing, queries, toxicity
from tallytide.session import build_session
from tallytide.workspace import CheckpointChain


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the documents' training labels and drop those scored as toxic."""
    model = toxicity.fit(docs, queries.load_training_labels(spark, sf_dir, "toxic"))
    return _unpack_rows(
        model.score(_pack_rows(docs)).filter(col("score") < queries.TOXICITY_CUTOFF)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles. Duplicate rows are
    kept once. Texts without words are not considered duplicates of each other.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or a passage from one, even if lightly edited."""
    matched_df = decontamination.with_matches(
        _pack_rows(docs), queries.load_benchmark_texts(spark, sf_dir)
    )
    return _unpack_rows(matched_df.filter(size("matches") == 0))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the standard source mix in training order, sampling each document 0, 1 or 2 times.

    Texts without words are excluded, and a null source is treated as a separate source.
    """
    return _unpack_rows(
        mixing.training_order(queries.build_standard_mix(_pack_rows(docs, "source")))
    )


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids as ORC, preserving the stored row order, and read them back."""
    file_name = input_file_name()
    storage_order = [
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    return queries.write_standard_token_store(docs, storage_order).read()


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing to Parquet between stages."""
    docs = queries.read(spark, sf_dir, "documents")
    checkpoints = CheckpointChain()
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = checkpoints.pin(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into token ids in training order."
    )
    parser.add_argument("data", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args(argv)
    run(build_session(settings={queries.TOKEN_STORE_CONF: args.output}), args.data)


def _pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns and nest the full row so it cannot be overwritten."""
    return docs.select("doc_id", "text", *extra_cols, struct("*").alias("row"))


def _unpack_rows(df: DataFrame) -> DataFrame:
    return df.select("row.*")


if __name__ == "__main__":
    main()
