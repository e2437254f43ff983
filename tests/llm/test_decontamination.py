import math

import pytest

from tallytide.llm import decontamination
from tallytide.llm.decontamination import (
    Matcher,
    substring_edit_distance,
    normalised,
    with_matches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    levenshtein,
    add_typos,
    random_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_bit_parallel_distance_matches_reference(chance):
    for _ in range(200):
        pattern, text = (
            "".join(chance.choices("abé", k=chance.randint(1, 90))) for _ in range(2)
        )
        assert substring_edit_distance(pattern, text) == levenshtein(
            pattern, text, anywhere=True
        )


@pytest.mark.parametrize("error_rate", [0, 0.05, 0.1, 0.25])
def test_finds_all_matches_within_error_rate(chance, monkeypatch, error_rate):
    monkeypatch.setattr(decontamination, "_HITS_PER_SCREEN", 50)
    items = [random_text(chance, num_words) for num_words in (4, 9, 22)] + [
        "ka ka ka ka ka ka ka ka lo"
    ]
    texts = [
        random_text(chance, chance.randint(0, 4))
        + add_typos(
            chance, item, chance.randint(0, 1 + int(len(item) * error_rate * 3))
        )
        + random_text(chance, chance.randint(0, 4))
        for item in items * 30
    ]
    expected = [
        [
            (item_id, distance)
            for item_id, item in enumerate(map(normalised, items))
            for distance in [levenshtein(item, normalised(text), anywhere=True)]
            if distance <= math.floor(len(item) * error_rate + 1e-9)
        ]
        for text in texts
    ]
    actual = Matcher(list(enumerate(items)), error_rate, 1).match(texts)
    assert list(map(sorted, actual)) == expected
    assert 30 < sum(map(bool, expected)) < len(texts)


@pytest.mark.parametrize("batch_chars", [10**6, 250])
def test_handles_edge_cases_with_single_or_multiple_item_batches(
    spark, chance, batch_chars
):
    first = random_text(chance, 40)
    second = random_text(chance, 30) + " straße"
    items_df = table(
        spark,
        [(1, first), (1, first), (2, second), (3, None), (4, ""), (5, "x")],
        ITEMS_SCHEMA,
    )
    cases = [
        (f"{random_text(chance, 30_000)} {first}", [(1, 0)]),
        (
            second.upper().replace(" ", "\n\t") + first[:50] + "§§" + first[50:],
            [(1, 2), (2, 0)],
        ),
        (first[:100], []),
        (first[100:], []),
        *[(second, [(2, 0)])] * 2,
        *[(text, []) for text in EDGE_CASE_TEXTS],
    ]
    rows = [(index // 2 or None, text, index) for index, (text, _) in enumerate(cases)]
    docs_df = make_documents_df(spark, rows, "doc_id long, text string, n int")
    matched_df = with_matches(docs_df, items_df, batch_chars=batch_chars)
    assert [row.matches for row in matched_df.orderBy("n").collect()] == [
        expected for _, expected in cases
    ]
    assert_extra_columns_preserved(matched_df)


def test_empty_benchmark_matches_nothing(spark):
    (row,) = with_matches(
        make_documents_df(spark, [(1, "text")]), table(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert row.matches == []


@pytest.mark.parametrize("batch_chars", [10**6, 2500])
def test_excerpt_of_long_item_matches_once(spark, chance, batch_chars):
    item_words = random_text(chance, 203).split()
    excerpts = [item_words[start : start + 47] for start in range(0, 157, 13)] + [
        item_words[-32:],
        item_words,
    ]
    texts = [
        f"{random_text(chance, 20)} {' '.join(words)}"
        for words in [item_words[50:70], *excerpts]
    ]
    items_df = table(
        spark, [(4, "\n".join(item_words)), (5, None), (None, "")], ITEMS_SCHEMA
    )
    passages_df = decontamination.with_passages(items_df, words=32)
    matched_df = with_matches(
        make_documents_df(spark, enumerate(texts)), passages_df, batch_chars=batch_chars
    )
    actual = [row.matches for row in matched_df.orderBy("doc_id").collect()]
    assert actual == [[], *[[(4, 0)]] * len(excerpts)]


def test_passage_matches_at_any_word_offset(spark, chance):
    item_words = random_text(chance, 90).split()
    excerpts = [
        " ".join(item_words[start : start + 32])
        for start in range(len(item_words) - 31)
    ]
    texts = excerpts + [f"{text[:60]}§§{text[60:]}" for text in excerpts]
    passages_df = decontamination.with_passages(
        table(spark, [(4, " ".join(item_words))], ITEMS_SCHEMA), words=32
    )
    matched_df = with_matches(make_documents_df(spark, enumerate(texts)), passages_df)
    actual = [row.matches for row in matched_df.orderBy("doc_id").collect()]
    assert actual == [[(4, edits)] for edits in (0, 2) for _ in excerpts]
