import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallytide.llm import definitions, queries, search
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, run_sql, table

VECTORS_SCHEMA = "vec_id long, weights array<long>"


def build_block_index(weights: np.ndarray, block_rows: int) -> search.BlockIndex:
    ids = np.arange(len(weights))
    rows = pa.table({"shard": ids * 0, "vec_id": ids, "weights": weights.tolist()})
    return search.BlockIndex(
        search.build_shard(rows, block_rows).to_pylist()[0], block_rows
    )


def test_nearest_vectors_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    expected = run_sql(definitions.NEAREST_VECTORS_SQL, data_dir, "embeddings")
    assert_same_rows(queries.nearest_vectors(spark, str(data_dir)), expected)


@pytest.mark.parametrize("largest", [1, 128, 10**6, 2**40])
def test_tiled_top_k_matches_brute_force(spark, chance, many_partitions, largest):
    rows = [
        (
            3 * i - 40,
            [chance.randint(-largest, largest) for _ in range(chance.randint(0, 5))],
        )
        for i in range(150)
    ]
    query_rows = rows[::7]
    rows.append(rows[1])
    expected = []
    for query_id, query in query_rows:
        scores = [
            (sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in rows
        ]
        scores = [
            (min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        ]
        top_hits = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:4]
        expected += [
            (query_id, rank, hit[1], -hit[0]) for rank, hit in enumerate(top_hits, 1)
        ]

    invalid_rows = [(None, [largest]), (1000, None), (1001, [largest, None])]
    input_dfs = (
        make_documents_df(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
        for valid_rows in (query_rows, rows)
    )
    result_df = search.top_k(*input_dfs, k=4, block_rows=4, shard_rows=50, batch_rows=8)
    assert sorted(result_df.collect()) == expected


def test_splits_skewed_id_across_shards(spark):
    rows = (
        [(7, [weight]) for weight in range(300)]
        + [(7, [298])] * 500
        + [(8, [1]), (9, [299])]
    )
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    sharded_df, _ = search._dealt(vectors_df, "shard", col("vec_id"), part_rows=50, k=4)
    assert sharded_df.groupBy("shard").count().agg(F.max("count")).first()[0] <= 50

    queries_df = table(spark, [(8, [1])] + [(1, [-1])] * 30, VECTORS_SCHEMA)
    result_df = search.top_k(queries_df, vectors_df, k=4, shard_rows=50, batch_rows=8)
    assert sorted(result_df.collect()) == [
        *((1, rank, 7, 0) for rank in (1, 2, 3, 4)),
        *((8, 1, 7, 299), (8, 2, 9, 299), (8, 3, 7, 298), (8, 4, 7, 298)),
    ]


def test_excludes_null_and_non_finite_vectors(spark, tmp_path):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (2, [-1.0, 0.0]), (3, [math.nan, 1.0])]
    rows += [
        (4, [-math.inf, 1.0]),
        (5, [None, 1.0]),
        (50, None),
        (100, [math.inf, 0.0]),
    ]
    embeddings_df = table(spark, rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = queries.nearest_vectors(spark, str(tmp_path))
    assert sorted(result_df.collect()) == [(0, 1, 1, 127 * 256), (0, 2, 2, -128 * 256)]


def test_prunes_blocks_from_other_topics():
    topics = np.repeat(np.eye(32, dtype=np.int64), 64, axis=0)
    weights = topics * 100 + np.random.default_rng(1).integers(-5, 6, topics.shape)
    index = build_block_index(weights, 16)
    _, _, scores = index.search(np.array([-1]), weights[[700]], 5)
    assert scores.tolist() == sorted(weights @ weights[700], reverse=True)[:5]
    assert index.blocks_scored <= 4


def test_prunes_blocks_that_cannot_win_tiebreak():
    identical_vectors = np.full((2048, 3), 7)
    index = build_block_index(identical_vectors, 16)
    _, hit_ids, _ = index.search(np.array([2, 900]), identical_vectors[:2], 3)
    assert hit_ids.tolist() == [0, 1, 3, 0, 1, 2]
    assert index.blocks_scored == 2


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.tuples(*[st.integers(-2, 2) | st.integers(-(2**63), 2**63 - 1)] * 2),
        min_size=1,
    ),
    st.integers(1, 5),
    st.integers(1, 6),
)
def test_mixed_magnitude_query_batch_matches_brute_force(vectors, block_rows, k):
    expected = []
    for query_id, (a, b) in enumerate(vectors):
        scores = [min(max(a * x + b * y, -(2**63)), 2**63 - 1) for x, y in vectors]
        top_hits = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        expected += [
            [query_id, vec_id, -negated_score] for negated_score, vec_id in top_hits
        ]
    weights = np.array(vectors, np.int64)
    actual = build_block_index(weights, block_rows).search(
        np.arange(len(weights)), weights, k
    )
    assert sorted(actual.T.tolist()) == sorted(expected)
