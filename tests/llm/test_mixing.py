import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tallytide.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    table,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES_SCHEMA = "source string, schedule array<double>"


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            s: 2 * sizes[s] if s in capped else budget_per_weight * weights[s]
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 2 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_sampled_sizes_approximate_capped_targets(
    spark, chance, tmp_path, many_partitions
):
    source_names = ["", "B", "a", "b", "hollow", "é", "￮", "😀", None]
    sources = chance.choices(source_names, [2, 30, 5, 9, 0, 1, 12, 4, 7], k=900)
    rows = [
        (doc_id, "w " * chance.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(900 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, None, "hollow")]
    make_documents_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.curriculum_mix(spark, str(tmp_path)).collect()

    doc_sizes = {
        doc_id: len(re.findall(mixing.WORD_PATTERN, text or ""))
        for doc_id, text, _ in rows
    }
    source_sizes = {
        name: sum(doc_sizes[row[0]] for row in rows if row[2] == name)
        for name in source_names
    }
    targets = reference_targets(source_sizes, dict(zip(source_names, [5, 2, 1] * 3)))
    assert {row.doc_id: row.size for row in actual} == doc_sizes and len(actual) == len(
        rows
    )
    sampled_sizes = Counter()
    for row in actual:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(abs(sampled_sizes[name] - targets[name]) <= 30 for name in source_names)

    spark.conf.set("spark.sql.shuffle.partitions", 2)
    assert queries.curriculum_mix(spark, str(tmp_path)).collect() == actual


def test_training_order_follows_schedules(spark, many_partitions):
    rows = [
        (doc_id, "one two three", ["early", "late"][doc_id % 2])
        for doc_id in range(2000)
    ]
    schedules_df = table(
        spark, [("early", [4.0, 1.0, 0.0]), ("late", [0.0, 3.0, 4.0])], SCHEDULES_SCHEMA
    )
    mix_df = mixing.training_order(
        mixing.assign_mix_positions(
            make_documents_df(spark, rows, DOCUMENTS_SCHEMA), schedules_df, 1, 2
        )
    )
    actual = mix_df.collect()

    deciles = np.array_split([row.source == "early" for row in actual], 10)
    expected = np.interp(np.arange(0.05, 1, 0.1), [0, 0.5, 1], [1, 0.25, 0])
    assert [decile.mean() for decile in deciles] == pytest.approx(expected, abs=0.01)
    assert [row.position for row in actual] == pytest.approx(range(0, 6000, 3), abs=6)
    assert Counter(row.epoch for row in actual if row.source == "late") == {
        0: 1000,
        1: 250,
    }
    assert_extra_columns_preserved(mix_df, "size")


def test_handles_duplicate_rows_long_texts_and_unscheduled_sources(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "w " * 200_000, "x"),
        (3, "c", "unlisted"),
    ]
    schedules_df = table(
        spark, [("x", [1.0, 1.0]), ("absent", [9.0, 9.0])], SCHEDULES_SCHEMA
    )
    positions_df = mixing.assign_mix_positions(
        make_documents_df(spark, rows, DOCUMENTS_SCHEMA), schedules_df, 5, 2
    ).orderBy("doc_id")
    assert [
        (row.size, row.target, len(row.positions)) for row in positions_df.collect()
    ] == [
        (2, 400_008, 2),
        (2, 400_008, 2),
        (200_000, 400_008, 2),
        (1, 0, 0),
    ]


def test_hash_collision_preserves_document_sizes(spark):
    # Spark's hash skips nulls and reads a long as its eight bytes, so these two rows collide.
    rows = [(None, "a b c de", "x"), (int.from_bytes(b"a b c de", "little"), None, "x")]
    docs_df = make_documents_df(spark, rows, DOCUMENTS_SCHEMA)
    assert docs_df.select(xxhash64(lit(0), "doc_id", "text")).distinct().count() == 1
    positions_df = mixing.assign_mix_positions(
        docs_df, table(spark, [("x", [1.0, 1.0])], SCHEDULES_SCHEMA)
    ).orderBy("doc_id")
    assert [(row.size, len(row.positions)) for row in positions_df.collect()] == [
        (4, 1),
        (0, 0),
    ]


@pytest.mark.parametrize(
    "second", [("y", [1.0]), ("y", [1.0, -1.0]), ("y", None), ("x", [1.0, 1.0])]
)
def test_rejects_invalid_schedules(spark, second):
    schedules_df = table(spark, [("x", [1.0, 1.0]), second], SCHEDULES_SCHEMA)
    with pytest.raises(ValueError, match="schedule"):
        mixing.assign_mix_positions(
            make_documents_df(spark, [(1, "a", "x")], DOCUMENTS_SCHEMA), schedules_df
        )
