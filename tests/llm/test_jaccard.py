import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, chain, combinations

import numpy as np
import pytest

from tallytide.llm import batches, definitions, divide_skip, jaccard, queries
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    replace_random_words,
    run_sql,
    random_words,
)


def reference_shingles(text: str | None, width: int) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_clusters(sets: list[set], threshold: Fraction) -> list[int]:
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def build_inverted_index(sets: list[set]) -> divide_skip.InvertedIndex:
    offsets = batches.lengths_to_offsets([len(members) for members in sets])
    return divide_skip.InvertedIndex(np.array(list(chain(*sets))), offsets)


def test_merge_skip_returns_all_items_meeting_min_count(chance):
    for _ in range(300):
        posting_lists = [
            sorted(chance.sample(range(30), chance.randint(0, 20))) for _ in range(7)
        ]
        min_count, counts = chance.randint(1, 7), Counter(chain(*posting_lists))
        offsets = list(accumulate(map(len, posting_lists), initial=0))
        actual = divide_skip.merge_skip(list(chain(*posting_lists)), offsets, min_count)
        assert list(actual) == sorted(
            item for item in counts.items() if item[1] >= min_count
        )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(2, 3), Fraction(17, 20), Fraction(1)]
)
def test_single_block_clusters_match_brute_force(chance, threshold):
    for _ in range(25):
        sets = [set(chance.sample(range(16), chance.randint(1, 14))) for _ in range(40)]
        actual = divide_skip.unite_similar(
            build_inverted_index(sets), np.arange(40), np.zeros(40, bool), threshold
        )
        assert actual.tolist() == reference_clusters(sets, threshold)


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(4, 0.85, 256), (4, 0.85, 6), (2, 0.5, 3)]
)
def test_clusters_match_brute_force(
    spark, chance, monkeypatch, width, threshold, block_sets
):
    monkeypatch.setattr(jaccard, "_REACH_GROWTH", 4)
    original = random_text(chance, 150)
    footer = random_text(chance, 40)
    words = random_words(chance, 200)
    texts = [
        replace_random_words(chance, original, chance.randint(0, 6)) for _ in range(80)
    ]
    texts += [
        f"{random_text(chance, chance.randint(1, 12))} {footer}" for _ in range(30)
    ]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 100, 4)]
    texts += [" ".join(map(str, range(num_words))) for num_words in (19, 20, 23, 27)]
    texts += [
        "One two",
        "one\tTWO",
        "one two three",
        "Élan",
        "élan",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        replace_random_words(chance, long_text, 20)
        for long_text in [random_text(chance, 8000)] * 2
    ]
    chance.shuffle(texts)

    shingle_sets = [reference_shingles(text, width) for text in texts]
    expected = zip(
        range(len(texts)),
        map(len, shingle_sets),
        reference_clusters(shingle_sets, Fraction(str(threshold))),
    )
    clusters_df = jaccard.cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), width, threshold, block_sets
    )
    assert sorted(clusters_df.drop("text_hash").collect()) == [
        (doc_id, size, cluster_id, cluster_id != doc_id)
        for doc_id, size, cluster_id in expected
    ]


def test_counts_links_across_blocks_and_exact_duplicates(spark, chance):
    original = random_text(chance, 100)
    texts = [
        replace_random_words(chance, original, chance.randint(0, 3)) for _ in range(40)
    ]
    texts += [random_text(chance, 30), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    shingle_sets = [reference_shingles(text, 5) for text in texts]
    expected = [
        (
            sum(
                5 * len(left & right) >= 4 * len(left | right) for right in shingle_sets
            )
            - 1
            if left
            else 0
        )
        for left in shingle_sets
    ]
    docs_df = make_documents_df(spark, [(None, original), *enumerate(texts)])
    clusters_df = jaccard.cluster_near_duplicates(
        docs_df, block_sets=8, count_links=True
    ).orderBy("doc_id")
    assert [row.n_links for row in clusters_df.collect()] == [0, *expected]


def test_similar_documents_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = run_sql(definitions.SIMILAR_DOCUMENTS_SQL, data_dir, "documents")
    assert_same_rows(queries.similar_documents(spark, str(data_dir)), expected)


def test_keeps_one_row_per_cluster(spark, chance, many_partitions):
    first, second, third = (random_text(chance, 200) for _ in range(3))
    expected_rows = [
        (1, first),
        (2, second),
        (5, third),
        (6, None),
        (7, ""),
        (8, ""),
        (None, first),
    ]
    duplicate_rows = [
        (2, second),
        (3, first),
        (4, replace_random_words(chance, first, 2)),
        (5, second),
        (5, second),
    ]
    deduped_df = jaccard.drop_near_duplicates(
        make_documents_df(spark, duplicate_rows + expected_rows)
    )
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text").collect())
    ) == Counter(expected_rows)
    assert_extra_columns_preserved(deduped_df)


def test_keeps_one_row_per_cluster_when_near_duplicates_share_an_id(spark, chance):
    pages = [random_text(chance, 200) for _ in range(3)]
    rows = [
        (9, replace_random_words(chance, page, 1), n)
        for n, page in enumerate(pages)
        for _ in range(40)
    ]
    deduped_df = jaccard.drop_near_duplicates(
        make_documents_df(spark, rows, "doc_id long, text string, n int")
    )
    assert sorted(row.n for row in deduped_df.collect()) == [0, 1, 2]
