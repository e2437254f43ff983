import numpy as np
import pytest

from tallytide.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    table,
    random_words,
)

NUM_STATISTICS = len(quality.STATISTICS)
LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, label int"


def test_classifies_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    rows = scored_df.join(queries.read(spark, data_dir, "labels"), "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )


def test_statistics_match_hand_computed_values(spark):
    (row,) = quality.with_statistics(
        make_documents_df(spark, [(1, "go go go NOW,\n#42")])
    ).collect()
    actual = dict(zip(quality.STATISTICS, row.statistics))
    expected_ratios = {
        "short_words": 4 / 5,
        "upper_case_words": 1 / 5,
        "commonest_word": 2 / 5,
        "echoed_words": 2 / 5,
        "repeated_word_pairs": 1 / 5,
        "punctuation": 1 / 17,
        "symbols": 1 / 17,
        "digits": 2 / 17,
    }
    assert {
        name: np.sin(actual[name]) ** 2 for name in expected_ratios
    } == pytest.approx(expected_ratios)
    assert np.expm1([actual["words"], actual["words_per_line"]]) == pytest.approx(
        [5, 2.5]
    )


def test_scores_match_regularized_gaussian_posteriors(spark):
    rng = np.random.default_rng(3)
    # The classes have almost the same mean, so separating them needs a quadratic decision boundary.
    class_samples = [
        rng.normal(0, 2, (300, NUM_STATISTICS)),
        rng.normal(0.1, 1, (500, NUM_STATISTICS)),
    ]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(class_samples)
        for point in points
    ]
    labelled_df = table(spark, rows, "statistics array<double>, label int")
    scores = [
        row.score
        for row in quality.fit(labelled_df, 0.2, 0.1).score(labelled_df).collect()
    ]

    points = np.vstack(class_samples)
    class_covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_covariance = (300 * class_covariances[0] + 500 * class_covariances[1]) / 800
    densities = []
    for samples, covariance in zip(class_samples, class_covariances):
        covariance = 0.9 * (0.8 * covariance + 0.2 * pooled_covariance) + 0.1 * np.diag(
            points.var(axis=0)
        )
        centred = points - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-4)
    assert np.mean((np.array(scores) > 0.5) == [label for _, label in rows]) > 0.9


def test_scores_edge_case_rows(spark, chance):
    rows = [(doc_id, random_text(chance, 80), 1) for doc_id in range(60)]
    rows += [
        (doc_id, " ".join(random_words(chance, 1) * 80), 0) for doc_id in range(60, 80)
    ]
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (80, random_text(chance, 50_000), 7),
        rows[0],
    ]
    features_df = quality.with_statistics(
        make_documents_df(spark, rows, LABELLED_DOCUMENTS_SCHEMA)
    )
    scored_df = quality.fit(features_df).score(features_df)
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert min(scores[:60]) > 0.7 > max(scores[60:80])
    assert scores[-1] == pytest.approx(scores[0])
    assert_extra_columns_preserved(scored_df, "label")


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([None], 0.5), ([1, 1], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    examples_df = quality.with_statistics(
        make_documents_df(
            spark, [(1, "a", label) for label in labels], LABELLED_DOCUMENTS_SCHEMA
        )
    )
    model = quality.fit(examples_df)
    assert model.score(examples_df).count() == len(labels)
    (row,) = model.score(
        quality.with_statistics(make_documents_df(spark, [(2, "b c")]))
    ).collect()
    assert row.score == pytest.approx(expected)
