"""The insults in this file are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from tallytide.llm import queries, toxicity
from tallytide.llm.lexicon import NO_MATCH, Lexicon, edit_budget
from tallytide.llm.staging import staging
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    levenshtein,
    add_typos,
    random_text,
    replace_random_words,
    table,
)

LABELS_SCHEMA = "doc_id long, label int"


def flag_toxic_texts(spark, model, texts) -> list[bool]:
    scored_df = model.score(make_documents_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    return [row.score >= queries.TOXICITY_CUTOFF for row in scored_df.collect()]


def test_lexicon_matches_nearest_term_by_edit_distance(chance):
    terms = [
        "".join(chance.choices("abcé", k=chance.randint(1, 11))) for _ in range(60)
    ]
    terms.append("d" * 40)
    words = [
        add_typos(chance, term, chance.randint(0, 4), "abcéx") for term in terms * 12
    ]
    words += ["", "d" * 42, "d" * 43, "a" * 500]
    term_ids, distances = Lexicon(terms).match(words)
    for word, term_id, distance in zip(words, term_ids, distances):
        candidates = [
            (levenshtein(word, candidate), i) for i, candidate in enumerate(terms)
        ]
        candidates = [
            (num_edits, i)
            for num_edits, i in candidates
            if num_edits <= edit_budget(terms[i])
        ]
        assert (
            (distance, term_id) == min(candidates)
            if candidates
            else term_id == NO_MATCH
        )


def test_flags_misspelled_abuse_but_not_quotations(spark):
    model = toxicity.fit(make_documents_df(spark, []), table(spark, [], LABELS_SCHEMA))
    abusive = [
        "What a moron.",
        "Shut up,IDI0T!!",
        "such an imbeccille",
        "I said you idiot",
        'The "plan" of that idiot is no "plan".',
        'A 5" nail, moron.',
        "what an 1d10t",
        "moooorooon",
        "a m\u200bo\u200br\u200bon",
        "ＩＤＩＯＴ",
        "an \u0456d\u0456\u043et",
    ]
    harmless = [
        'The report lists "idiot" and «moron» as insults.',
        "A heckler called the speaker an idiot.",
        "A calm sentence about the morning.",
        'Sooo many mp3 and h264 files, and the filter knows "1d10t" too.',
        *EDGE_CASE_TEXTS,
    ]
    texts = abusive + harmless
    assert flag_toxic_texts(spark, model, texts) == [text in abusive for text in texts]


def test_learns_terms_without_overfitting_to_near_duplicates(spark, chance):
    insults = ["grubwit", "snarfling", "plonkhead"]
    texts = [
        f"{random_text(chance, 60)} {'grubwig' * (i % 9 == 0)}" for i in range(300)
    ]
    texts += [
        f"{random_text(chance, 30)} {insults[i % 3]} {random_text(chance, 30)}"
        for i in range(45)
    ]
    texts += [
        f"{replace_random_words(chance, base_text, 1)} teapot grubwit"
        for base_text in [random_text(chance, 150)] * 60
    ]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(len(texts))]
    labels += [(0, 0), (1, None), (2, 9), (None, 1), (9999, 1)]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (3, None), (None, "x")]
    )
    model = toxicity.fit(docs_df, table(spark, labels, LABELS_SCHEMA), seed_terms=[])

    assert set(insults) <= set(model.terms) and "teapot" not in model.terms
    long_text = random_text(chance, 40_000)
    eval_texts = [
        "a grubwit",
        "a snarrfling",
        f"{long_text} plonkhead snarfling grubwit",
        "a grubwig",
        "a teapot",
        long_text,
    ]
    assert flag_toxic_texts(spark, model, eval_texts) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert_extra_columns_preserved(model.score(docs_df))


def test_learns_terms_from_distinct_texts_with_shared_footer(spark, chance):
    insults = ["grubwit", "snarfling", "plonkhead"]
    footer = random_text(chance, 80)

    def make_labelled_texts(count):
        inserted_words = (insults + [""] * 17) * (count // 20)
        texts = [
            f"{random_text(chance, 30)} {word} {random_text(chance, 30)}\n{footer}"
            for word in inserted_words
        ]
        return texts, list(map(bool, inserted_words))

    texts, toxic_flags = make_labelled_texts(300)
    labels_df = table(spark, enumerate(map(int, toxic_flags)), LABELS_SCHEMA)
    model = toxicity.fit(make_documents_df(spark, enumerate(texts)), labels_df)
    held_out_texts, expected = make_labelled_texts(100)
    assert flag_toxic_texts(spark, model, held_out_texts) == expected


def test_removes_near_duplicates_within_each_label(spark, chance):
    base_text = random_text(chance, 200)
    clean = [replace_random_words(chance, base_text, 1) for _ in range(5)]
    texts = [
        *clean,
        *(f"{text} grubwit" for text in clean),
        f"{base_text} {random_text(chance, 100)}",
    ]
    labels_df = table(spark, enumerate([0] * 5 + [1] * 5 + [0]), LABELS_SCHEMA)
    with staging(spark) as stage:
        docs_df = make_documents_df(spark, enumerate(texts))
        sampled_rows = toxicity._sample_deduplicated_examples(
            docs_df, labels_df, 100, stage
        ).collect()
    assert sorted(texts.index(row.text) // 5 for row in sampled_rows) == [0, 1, 2]


def test_sample_respects_max_examples_with_duplicate_doc_ids(
    spark, chance, monkeypatch
):
    sample_sizes = []
    original_calibrate = toxicity._calibrate

    def calibrate_spy(examples):
        sample_sizes.append(len(examples))
        return original_calibrate(examples)

    monkeypatch.setattr(toxicity, "_calibrate", calibrate_spy)
    docs_df = make_documents_df(
        spark, [(1, random_text(chance, 30)) for _ in range(100)]
    )
    toxicity.fit(docs_df, table(spark, [(1, 0)], LABELS_SCHEMA), max_examples=7)
    assert sample_sizes == [7]


def test_does_not_cache_long_text_without_spaces():
    lexicon = Lexicon(["moron"])
    term_ids, _ = lexicon.match_disguised(
        pa.array(["语言" * 5000, "m0r0n"], pa.large_string())
    )
    assert term_ids.tolist() == [NO_MATCH, 0]
    assert max(map(len, lexicon._cache)) == 5


def test_classifies_held_out_documents(spark, data_root, monkeypatch):
    monkeypatch.undo()
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scored_df.join(queries.read(spark, data_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) == pytest.approx(
        0, abs=0.01
    )
