import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import md5

from tallytide.llm import bwt, queries, repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    replace_random_words,
)


def reference_remove_repeats(
    texts, length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [data[offset : offset + length] for offset in range(len(data) - length + 1)]
        for data in encoded_texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded_texts, windows):
        removed_mask = np.zeros(len(data), bool)
        for offset, window in enumerate(doc_windows):
            removed_mask[offset : offset + length] |= window_counts[window] > 1
        bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append((list(zip(bounds[::2], bounds[1::2])), retained_bytes))
    return results


@pytest.mark.parametrize("depth", [1, 3, 40])
def test_bwt_merge_sorts_all_rotations(chance, depth):
    for _ in range(100):
        alphabet = chance.choice([b"a", b"ab", b"\x00\xffabc"])
        shards = [
            bytes(chance.choices(alphabet, k=chance.randint(1, 30))) for _ in range(3)
        ]
        transforms = [bwt.transform(np.frombuffer(shard, np.uint8)) for shard in shards]
        rotations = [
            (shard * 70)[start : start + depth]
            for shard, (_, starts) in zip(shards, transforms)
            for start in starts
        ]
        interleave, common_prefix_lengths = bwt.merge(
            [symbols for symbols, _ in transforms], depth
        )
        merged = [rotations[row] for row in interleave]
        assert sorted(interleave) == list(range(len(rotations))) and merged == sorted(
            rotations
        )
        assert list(common_prefix_lengths) == [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
        ]


@pytest.mark.parametrize(
    ("length", "crowded_bytes"), [(200, 2**20), (200, 2000), (24, 300), (5, 2**20)]
)
def test_removes_exactly_the_repeated_bytes(
    spark, chance, many_partitions, length, crowded_bytes
):
    passage = random_text(chance, 60)
    original = random_text(chance, 300)
    at_threshold, below_threshold = (
        "".join(chance.choices("pqwxy", k=size)) for size in (length, length - 1)
    )
    texts = [
        f"{random_text(chance, 30)} {passage} {random_text(chance, 30)}"
        for _ in range(40)
    ]
    texts += [
        replace_random_words(chance, original, num_changes) for num_changes in range(12)
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += [
        at_threshold[:3],
        at_threshold[3:],
        "h" * length,
        "g" * (length + 1),
        "jf" * 4000,
    ]
    texts += [
        f"{repeated}#{random_text(chance, 12_000)}@{repeated}"
        for repeated in [random_text(chance, 50)]
    ]
    texts += EDGE_CASE_TEXTS + [random_text(chance, 70)] * 2
    ids = [None, None, 7, 7, *range(10, len(texts) + 4), 3, 3]
    docs_df = make_documents_df(
        spark, zip(ids, texts, range(len(texts))), "doc_id long, text string, n int"
    )

    cleaned_df = repeats.remove_repeats(docs_df, length, 4000, crowded_bytes)
    actual = [
        (list(map(tuple, row.removed)), row.kept)
        for row in cleaned_df.orderBy("n").collect()
    ]
    assert actual == reference_remove_repeats(texts, length)
    assert_extra_columns_preserved(cleaned_df)


def test_distinguishes_null_id_texts_despite_32_bit_hash_collision(spark):
    texts_df = spark.range(400_000).select(md5(F.hex("id")).alias("text"))
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    _, repeated, unique = hash_groups_df.filter("a != b").first()
    docs_df = make_documents_df(
        spark, [(None, repeated), (None, unique), (1, repeated)]
    )
    retained_bytes = [row.kept for row in repeats.remove_repeats(docs_df, 24).collect()]
    assert sorted(retained_bytes) == [b"", b"", unique.encode()]


def test_report_matches_reference_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = queries.read(spark, data_dir, "documents").orderBy("doc_id").collect()
    expected = [
        (
            doc.doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc, (spans, retained_bytes) in zip(
            docs, reference_remove_repeats([doc.text for doc in docs], 200)
        )
        for size in [len(doc.text.encode())]
    ]
    assert (
        queries.repeated_passages(spark, data_dir).orderBy("doc_id").collect()
        == expected
    )
