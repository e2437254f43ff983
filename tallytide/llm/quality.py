"""A quality classifier: regularised quadratic discriminant analysis over document statistics.

Each class is a Gaussian whose covariance is shrunk, as in Friedman's "Regularized Discriminant
Analysis" (1989), towards the pooled covariance and towards a diagonal. Fitting is one aggregation
over all labelled rows; only the moments of the two classes are collected to the driver.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from tallytide.llm import batches

STATISTICS = (
    "words",
    "words_per_line",
    "word_length",
    "word_length_spread",
    "short_words",
    "upper_case_words",
    "vocabulary_growth",
    "commonest_word",
    "echoed_words",
    "repeated_word_pairs",
    "punctuation",
    "symbols",
    "digits",
)

_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "punctuation": _PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))),
    "digits": string.digits,
    "line_breaks": "\n",
}
_MIN_VARIANCE = 1e-6


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add `statistics`, the full text's `STATISTICS` features, transformed to be more Gaussian.

    Sizes are log-transformed and proportions use the arcsine square root transform. A text without
    words gets zeros.
    """
    statistics_udf = batches.make_text_udf(_statistics, "array<double>")
    return docs.withColumn("statistics", statistics_udf(batches.sanitized_text()))


def _statistics(texts: pa.Array) -> pa.Array:
    vocabulary, word_ids, offsets = batches.split_words(texts)
    text_idx = batches.offsets_to_parent_indices(offsets)
    n_words = np.diff(offsets)
    divisor = np.maximum(n_words, 1)

    def average_per_word(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)) / divisor

    def arcsine_sqrt(fraction: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(np.clip(fraction, 0, 1)))

    log_lengths = np.log1p(pc.utf8_length(vocabulary).to_numpy())[word_ids]
    mean_log_length = average_per_word(text_idx, log_lengths)
    is_upper_case = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)[
        word_ids
    ]

    vocab_size = max(len(vocabulary), 1)
    word_keys = text_idx * vocab_size + word_ids
    unique_keys, frequencies = np.unique(word_keys, return_counts=True)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, unique_keys // vocab_size, frequencies - 1)
    n_distinct = np.bincount(unique_keys // vocab_size, minlength=len(texts))

    bigram_keys = np.sort(
        (word_keys[:-1] * vocab_size + word_ids[1:])[text_idx[:-1] == text_idx[1:]]
    )
    byte_counts, n_bytes = _count_bytes(texts)
    features = {
        "words": np.log1p(n_words),
        "words_per_line": np.log1p(n_words / (byte_counts.pop("line_breaks") + 1)),
        "word_length": mean_log_length,
        "word_length_spread": np.sqrt(
            average_per_word(text_idx, (log_lengths - mean_log_length[text_idx]) ** 2)
        ),
        "short_words": arcsine_sqrt(
            average_per_word(text_idx[log_lengths <= np.log1p(3)])
        ),
        "upper_case_words": arcsine_sqrt(average_per_word(text_idx[is_upper_case])),
        "vocabulary_growth": np.log1p(n_distinct) / np.log1p(divisor),
        "commonest_word": arcsine_sqrt(max_repeats / divisor),
        "echoed_words": arcsine_sqrt(
            average_per_word(text_idx[1:][word_keys[1:] == word_keys[:-1]])
        ),
        "repeated_word_pairs": arcsine_sqrt(
            average_per_word(
                bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] // vocab_size**2
            )
        ),
        **{
            name: arcsine_sqrt(count / np.maximum(n_bytes, 1))
            for name, count in byte_counts.items()
        },
    }
    matrix = np.column_stack([features[name] for name in STATISTICS])
    return batches.make_list_array(
        np.arange(len(texts) + 1) * len(STATISTICS), matrix.ravel()
    )


def _count_bytes(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    data, offsets = batches.strings_to_bytes(texts)
    lookup_table = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES.values(), 1):
        lookup_table[list(characters.encode())] = class_id
    byte_classes = lookup_table[data]
    counts = {
        name: np.diff(
            np.searchsorted(np.flatnonzero(byte_classes == class_id), offsets)
        )
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }
    return counts, np.diff(offsets)


class Gaussian:
    """A class-conditional Gaussian.

    The covariance is Cholesky-factored once, so scoring only needs a triangular matrix product.
    """

    def __init__(self, prior: float, mean: np.ndarray, covariance: np.ndarray):
        self.prior, self.mean = prior, mean
        self.cholesky = np.linalg.cholesky(covariance)
        self._whitening = np.linalg.inv(self.cholesky).T
        self._log_scale = np.log(prior) - np.log(np.diag(self.cholesky)).sum()

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of the prior-weighted density, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self._whitening).sum(axis=1)
        return self._log_scale - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, to rows from `with_statistics`.

        Rows are scored independently, so ids are ignored and duplicate rows get the same score.
        """

        @arrow_udf("double")
        def predict_quality(statistics: pa.Array) -> pa.Array:
            features = batches.flatten_list_array(statistics)[0].reshape(
                -1, len(STATISTICS)
            )
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return features_df.withColumn("score", predict_quality("statistics"))


def fit(
    labelled_df: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> QualityModel:
    """Fit on all rows from `with_statistics` whose `label` is 0 or 1; other labels are ignored.

    Each class covariance is shrunk by `pooling` towards the pooled covariance (more if the class
    has few rows), then by `shrinkage` towards the diagonal of the overall variances. If either
    label is missing, every text scores the smoothed proportion of label 1 (0.5 for empty input).
    """
    counts, sums, products = _compute_class_moments(labelled_df)
    n_features = len(STATISTICS)
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                Gaussian(prior, np.zeros(n_features), np.eye(n_features))
                for prior in priors
            )
        )

    means = sums / counts[:, None]
    scatter_matrices = products - sums[:, :, None] * means[:, None, :]
    pooled_cov = scatter_matrices.sum(axis=0) / counts.sum()
    overall_mean = sums.sum(axis=0) / counts.sum()
    variances = np.diag(products.sum(axis=0)) / counts.sum() - overall_mean**2

    def estimate_covariance(label: int) -> np.ndarray:
        pooling_weight = max(pooling, n_features / (counts[label] + n_features))
        blended_cov = (1 - pooling_weight) * scatter_matrices[label] / counts[
            label
        ] + pooling_weight * pooled_cov
        return (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * variances + _MIN_VARIANCE
        )

    return QualityModel(
        *(Gaussian(priors[c], means[c], estimate_covariance(c)) for c in (0, 1))
    )


def _compute_class_moments(
    labelled_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row count, feature sums and sum of feature outer products for each class."""
    n_features = len(STATISTICS)
    upper_idx = np.triu_indices(n_features)
    terms = [f"statistics[{i}]" for i in range(n_features)]
    terms += [f"statistics[{i}] * statistics[{j}]" for i, j in zip(*upper_idx)]
    totals = expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    valid_df = labelled_df.filter(col("label").isin(0, 1))
    class_moments = valid_df.groupBy(col("label").cast("int")).agg(F.count("*"), totals)

    counts = np.zeros(2)
    sums = np.zeros((2, n_features))
    products = np.zeros((2, n_features, n_features))
    for label, count, values in class_moments.collect():
        counts[label], sums[label] = count, values[:n_features]
        products[label][upper_idx] = products[label].T[upper_idx] = values[n_features:]
    return counts, sums, products
