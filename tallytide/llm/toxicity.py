"""Toxicity scoring with fuzzy lexicon matching and context-weighted hits.

The lexicon starts from a few seed terms and learns the rest from labels. Each hit is weighted by
how well its term, at that edit distance, predicted toxic documents in training, and is discounted
if a text of that length is likely to contain it by chance. Fuzzy matches that occur in clean
documents are allowlisted as ordinary words. Hits in quotations or reported speech are heavily
down-weighted, and only the strongest occurrence of a repeated term counts. A logistic regression,
fitted on leave-one-out evidence, converts the sum to a probability.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    when,
    xxhash64,
)

from tallytide.llm import batches
from tallytide.llm.jaccard import cluster_near_duplicates
from tallytide.llm.lexicon import MAX_EDITS, MAX_TERM_CHARS, NO_MATCH, Lexicon
from tallytide.llm.staging import Stage, staging

# Common English insults, treated as toxic even without labeled data.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "motherfucker",
    "scumbag",
    "shithead",
)
# Cue words for reported speech and for directly addressing the reader.
REPORTING_WORDS = (
    "called",
    "quote",
    "quoted",
    "said",
    "says",
    "shouted",
    "slur",
    "term",
    "word",
    "wrote",
    "nannte",
    "sagte",
    "schrieb",
    "zitiert",
    "déclaré",
    "écrit",
    "traité",
    "dijo",
    "escribió",
)
ADDRESSING_WORDS = (
    "you",
    "your",
    "yourself",
    "bist",
    "dich",
    "toi",
    "vous",
    "eres",
    "usted",
)

QUOTED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.25
QUOTATION_WORDS = 40
CONTEXT_WORDS = 5

_QUOTATION_MARKS = '["“”„«»]'
# Symbols used as substitutes for letters. Other punctuation separates words.
_LETTER_SUBSTITUTES = "!$*@"
_SEPARATORS = "".join(sorted(set(string.punctuation) - set(_LETTER_SUBSTITUTES + '"')))
_TO_SPACES = np.frombuffer(
    bytes.maketrans(_SEPARATORS.encode(), b" " * len(_SEPARATORS)), np.uint8
)

# Priors: the number of toxic terms in a vocabulary, the precision of a term, its decay per edit,
# and the coefficients for `_build_features`.
_EXPECTED_TERMS = 100
_TERM_PRECISION = 0.9
_EDIT_DECAY = 0.9
_COEFFICIENTS = np.array([-4.0, 7.0, 0.0, -0.5])

_DISTANCES = range(MAX_EDITS + 1)
_MIN_WEIGHT = 0.1
_MAX_ORDINARY_WORDS = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. `weights` and `chance_rates` are indexed by term and edit distance."""

    terms: list[str]
    weights: np.ndarray
    chance_rates: np.ndarray
    ordinary_words: list[str]
    coefficients: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the whole text is toxic, without a shuffle.

        Null and empty texts are scored as texts with no hits. Each row is scored independently.
        """
        lexicon = batches.PerWorker(docs.sparkSession, Lexicon, self.terms)

        def score_toxicity(texts: pa.Array) -> pa.Array:
            hits = find_hits(texts, lexicon.get())
            is_allowlisted = pc.is_in(
                hits.word, pa.array(self.ordinary_words, hits.word.type)
            )
            expected_chance_hits = (
                self.chance_rates[hits.term, hits.distance] * hits.n_words[hits.text]
            )
            hit_scores = (
                self.weights[hits.term, hits.distance]
                * hits.context
                * np.exp(-expected_chance_hits)
            )
            hit_scores[is_allowlisted.to_numpy(zero_copy_only=False)] = 0
            score_order = np.argsort(-hit_scores)
            dedup_keys = (hits.text * len(self.terms) + hits.term) * len(
                _DISTANCES
            ) + hits.distance
            best_indices = score_order[
                np.unique(dedup_keys[score_order], return_index=True)[1]
            ]
            evidence, fuzzy_evidence = (
                np.bincount(hits.text[best_indices], values[best_indices], len(texts))
                for values in (hit_scores, hit_scores * (hits.distance > 0))
            )
            features = _build_features(evidence, fuzzy_evidence, hits.n_words)
            return pa.array(_logistic(features @ self.coefficients))

        return docs.withColumn(
            "score",
            batches.make_text_udf(score_toxicity, "double")(batches.sanitized_text()),
        )


class Hits(NamedTuple):
    """Lexicon matches, with one entry per matching word, plus the word count of each text."""

    text: np.ndarray
    word: pa.Array
    term: np.ndarray
    distance: np.ndarray
    context: np.ndarray
    n_words: np.ndarray


def find_hits(texts: pa.Array, lexicon: Lexicon) -> Hits:
    words = _tokenize(texts)
    terms, distances = lexicon.match_disguised(words.vocabulary)
    positions = np.flatnonzero((terms != NO_MATCH)[words.codes])
    codes = words.codes[positions]
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    context_weights = _context_scores(words, positions, text_indices)
    matched_words = words.vocabulary.take(codes)
    return Hits(
        text_indices,
        matched_words,
        terms[codes],
        distances[codes],
        context_weights,
        np.diff(words.offsets),
    )


def _tokenize(texts: pa.Array) -> batches.Words:
    """Split texts into lowercase words without punctuation, keeping quotation marks as tokens."""
    data, offsets = batches.strings_to_bytes(
        pc.replace_substring_regex(texts, _QUOTATION_MARKS, ' " ')
    )
    raw_words = batches.split_words(batches.bytes_to_strings(_TO_SPACES[data], offsets))
    normalized = pc.utf8_trim(
        pc.utf8_lower(raw_words.vocabulary), _LETTER_SUBSTITUTES + "¡¿…‘’"
    ).dictionary_encode()
    return batches.Words(
        normalized.dictionary,
        normalized.indices.to_numpy()[raw_words.codes],
        raw_words.offsets,
    )


def _context_scores(
    words: batches.Words, positions: np.ndarray, text: np.ndarray
) -> np.ndarray:
    """Down-weight hits in short quotations, or in reported speech not addressing the reader."""
    text_start = words.offsets[text]
    text_end = words.offsets[text + 1]

    def make_cue_counter(cues: Sequence[str]):
        is_cue = pc.is_in(words.vocabulary, pa.array(cues, words.vocabulary.type))
        cue_positions = np.flatnonzero(
            is_cue.to_numpy(zero_copy_only=False)[words.codes]
        )
        return lambda before, after: (
            np.searchsorted(cue_positions, np.minimum(positions + after + 1, text_end))
            - np.searchsorted(cue_positions, np.maximum(positions - before, text_start))
        )

    count_quotes = make_cue_counter(['"'])
    has_open_quote = count_quotes(positions - text_start, 0) % 2 == 1
    is_quoted = (
        has_open_quote
        & (count_quotes(QUOTATION_WORDS, 0) > 0)
        & (count_quotes(0, QUOTATION_WORDS) > 0)
    )
    is_reported = make_cue_counter(REPORTING_WORDS)(CONTEXT_WORDS, 0) > 0
    addresses_reader = (
        make_cue_counter(ADDRESSING_WORDS)(CONTEXT_WORDS, CONTEXT_WORDS) > 0
    )
    return np.select(
        [is_quoted, is_reported & ~addresses_reader],
        [QUOTED_WEIGHT, REPORTED_WEIGHT],
        1.0,
    )


def _build_features(
    evidence: np.ndarray, fuzzy_evidence: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(evidence)), *np.log1p([evidence, fuzzy_evidence, n_words / 500])]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = 20_000,
    max_terms: int = 1000,
) -> ToxicityModel:
    """Fit on a hash-based sample of at most `max_examples` texts with `labels` (`doc_id`, `label`).

    Labels other than 0 and 1 are ignored, and duplicate ids use their maximum label. Exact and near
    duplicates count once, so that their shared words are not mistaken for toxic terms; near
    duplicates with different labels count once per label. At most `max_terms` terms are learned.
    Without labels, the model uses only the seed terms.
    """
    spark = docs.sparkSession
    with staging(spark) as stage:
        examples = _sample_deduplicated_examples(docs, labels, max_examples, stage)
        n_examples, n_toxic = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        base_rate = (n_toxic + 1) / (n_examples + 10)
        seeds = list(dict.fromkeys(term.lower() for term in seed_terms))

        word_counts = examples.mapInArrow(
            _count_words, "word string, toxic long, clean long"
        )
        word_counts = stage(
            word_counts.groupBy("word").agg(
                *(F.sum(name).alias(name) for name in ("toxic", "clean"))
            )
        )
        vocab_size, n_occurrences = word_counts.agg(
            count("*"), F.sum(col("toxic") + col("clean"))
        ).first()
        estimator = _WeightEstimator(
            base_rate, vocab_size or 1, n_occurrences or 1, len(seeds)
        )
        weight = estimator.learned(col("toxic"), col("clean"))
        is_eligible = length("word").between(3, MAX_TERM_CHARS) & ~col("word").isin(
            seeds
        )
        ranked_words = word_counts.filter(
            is_eligible & (weight >= _MIN_WEIGHT)
        ).orderBy(weight.desc(), "word")
        terms = seeds + [row.word for row in ranked_words.limit(max_terms).collect()]

        hits = stage(_hits(examples, batches.PerWorker(spark, Lexicon, terms)))
        return _fit_term_weights(hits, terms, estimator, stage)


def _sample_deduplicated_examples(
    docs: DataFrame, labels: DataFrame, limit: int, stage: Stage
) -> DataFrame:
    """Sample labeled texts, keeping one per label in each near-duplicate cluster.

    Near duplicates have a Jaccard similarity of at least 0.8 on five-word shingles. Texts that only
    share a line or a footer remain separate examples.
    """
    valid_labels = labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
    sampled_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", batches.sanitized_text().alias("text"))
    texts = texts.join(broadcast(sampled_labels), "doc_id")
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    texts = texts.groupBy("text").agg(F.max("label").alias("label"))
    texts = stage(
        texts.withColumn("example", xxhash64("text")).repartition(
            parallelism, "example"
        )
    )

    clusters = cluster_near_duplicates(
        texts.withColumnRenamed("example", "doc_id"), 5, 0.8
    )
    members = clusters.withColumnRenamed("doc_id", "example").join(
        texts.drop("text"), "example"
    )
    representatives = members.groupBy("component_id", "label").agg(
        F.min("example").alias("example")
    )
    # One id can map to any number of texts, so limiting the labels does not bound the sample size.
    representatives = stage(
        representatives.select("example").orderBy("example").limit(limit)
    )
    return texts.join(broadcast(representatives), "example")


def _count_words(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in partition:
        for row_slice in batches.iter_slices(batch["text"]):
            vocabulary, codes, offsets = _tokenize(batch["text"][row_slice])
            vocab_size = len(vocabulary)
            pair_keys = np.sort(
                batches.offsets_to_parent_indices(offsets) * vocab_size + codes
            )
            text_indices, word_codes = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], max(vocab_size, 1)
            )
            is_toxic = batch["label"][row_slice].to_numpy()[text_indices] == 1
            yield pa.record_batch(
                {
                    "word": vocabulary.cast(pa.string()),
                    "toxic": np.bincount(word_codes[is_toxic], minlength=vocab_size),
                    "clean": np.bincount(word_codes[~is_toxic], minlength=vocab_size),
                }
            )


def _hits(examples: DataFrame, lexicon: batches.PerWorker) -> DataFrame:
    """Return one row per example and matching word, with null hit fields if there is no match."""

    def find_lexicon_hits(texts: pa.Array) -> pa.Array:
        matches = find_hits(texts, lexicon.get())
        hits = batches.make_struct_array(
            word=matches.word.cast(pa.string()),
            term=matches.term,
            distance=matches.distance,
            context=matches.context,
        )
        offsets = np.searchsorted(matches.text, np.arange(len(texts) + 1))
        return batches.make_struct_array(
            n_words=matches.n_words, hits=batches.make_list_array(offsets, hits)
        )

    hit_schema = "struct<word: string, term: long, distance: long, context: double>"
    hits_udf = batches.make_text_udf(
        find_lexicon_hits, f"struct<n_words: long, hits: array<{hit_schema}>>"
    )
    matches_df = examples.select("example", "label", hits_udf("text").alias("found"))
    exploded_df = matches_df.select(
        "example", "label", "found.n_words", inline_outer("found.hits")
    )
    group_keys = [name for name in exploded_df.columns if name != "context"]
    return exploded_df.groupBy(*group_keys).agg(F.max("context").alias("context"))


@dataclass(frozen=True)
class _WeightEstimator:
    """Estimates weights between 0 and 1 from toxic and clean example counts."""

    base_rate: float
    distinct_words: int
    word_uses: int
    n_seeds: int

    def learned(self, toxic: Column, clean: Column) -> Column:
        return self._is_term(toxic, clean) * self._precision(toxic, clean, lit(0.0))

    def hit(
        self, has_exact_hit: Column, has_hit_at_distance: Column, label: Column
    ) -> tuple[Column, Column]:
        """Return the weight of a `term` at a `distance` and its per-word rate of chance matches.

        Counts are leave-one-out: the current example's contribution to its `label` is subtracted.
        """

        def leave_one_out(prefix: str, contribution: Column) -> tuple[Column, Column]:
            toxic = col(f"{prefix}toxic")
            clean = col(f"{prefix}clean")
            return toxic - contribution * label, clean - contribution * (1 - label)

        (toxic, clean), (near_toxic, near_clean) = leave_one_out(
            "", has_exact_hit
        ), leave_one_out("near_", has_hit_at_distance)
        is_seed = col("term") < self.n_seeds
        term_prob = when(is_seed, 1.0).otherwise(self._is_term(toxic, clean))
        exact_weight = term_prob * self._precision(
            toxic, clean, is_seed.cast("int") * _TERM_PRECISION
        )
        fuzzy_prior = exact_weight * term_prob * F.pow(_EDIT_DECAY, "distance")
        fuzzy_weight = self._precision(near_toxic, near_clean, fuzzy_prior)
        weight = when(col("distance") == 0, exact_weight).otherwise(
            least(fuzzy_weight, exact_weight)
        )
        chance_hits = greatest(clean, near_clean) + greatest(toxic, near_toxic) * (
            1 - term_prob
        )
        return weight, chance_hits / self.word_uses

    def _is_term(self, toxic: Column, clean: Column) -> Column:
        """Return the posterior probability that a word with these counts is a toxic term."""
        log_odds = (
            toxic * math.log(_TERM_PRECISION / self.base_rate)
            + clean * math.log((1 - _TERM_PRECISION) / (1 - self.base_rate))
            + math.log(min(_EXPECTED_TERMS / self.distinct_words, 0.01))
        )
        return 1 / (1 + exp(-log_odds))

    def _precision(self, toxic: Column, clean: Column, prior: Column) -> Column:
        """Return the toxic fraction above the base rate, smoothed with `prior` as one example."""
        excess = toxic - clean * self.base_rate / (1 - self.base_rate)
        return greatest((excess + prior) / (toxic + clean + 1), lit(0.0))


def _fit_term_weights(
    hits: DataFrame, terms: list[str], estimator: _WeightEstimator, stage: Stage
) -> ToxicityModel:
    label = col("label")
    is_fuzzy = col("distance") > 0
    clean_counts = hits.filter(is_fuzzy & (label == 0)).groupBy("word").count()
    allowlist_rows = (
        clean_counts.orderBy(desc("count"), "word").limit(_MAX_ORDINARY_WORDS).collect()
    )

    # Avoid label leakage: an example must not allowlist its own words, since unseen texts cannot.
    is_allowlisted = coalesce("count", lit(0)) > 1 - label
    hits = hits.join(clean_counts, "word", "left").withColumn(
        "term", when(~is_allowlisted, col("term"))
    )
    context_by_distance = [
        F.max(when(col("distance") == d, col("context"))) for d in _DISTANCES
    ]
    occurrences = stage(
        hits.groupBy("example", "label", "n_words", "term").agg(
            array(*context_by_distance).alias("uses")
        )
    )

    def count_by_distance(label_value: int) -> Column:
        hit_flags = [col("uses")[distance].isNotNull() for distance in _DISTANCES]
        return array(
            *(count_if(has_hit & (label == label_value)) for has_hit in hit_flags)
        )

    all_terms = (
        occurrences.sparkSession.range(len(terms))
        .toDF("term")
        .join(occurrences, "term", "left")
    )
    term_counts = all_terms.groupBy("term").agg(
        count_by_distance(1).alias("toxic"), count_by_distance(0).alias("clean")
    )
    term_counts = term_counts.withColumn(
        "distance", explode(lit(list(_DISTANCES)))
    ).select(
        "term",
        "distance",
        *(col(name)[0].alias(name) for name in ("toxic", "clean")),
        *(
            col(name)[col("distance")].alias(f"near_{name}")
            for name in ("toxic", "clean")
        ),
    )
    term_counts = broadcast(stage(term_counts))
    weights, chance_rates = np.zeros((2, len(terms), len(_DISTANCES)))
    inference_columns = estimator.hit(lit(0), lit(0), lit(0))
    for term, distance, weight, rate in term_counts.select(
        "term", "distance", *inference_columns
    ).collect():
        weights[term, distance], chance_rates[term, distance] = weight, rate

    has_exact_hit = col("uses")[0].isNotNull().cast("int")
    context_weight = col("uses")[col("distance")]
    weight, rate = estimator.hit(
        has_exact_hit, context_weight.isNotNull().cast("int"), label
    )
    hit_score = context_weight * weight * exp(-rate * col("n_words"))
    evidence = (
        occurrences.join(term_counts, "term", "left")
        .groupBy("example", "label", "n_words")
        .agg(
            F.sum(hit_score).alias("evidence"),
            F.sum(when(is_fuzzy, hit_score)).alias("misspelled"),
        )
    )
    coefficients = _calibrate(evidence.fillna(0.0).toArrow().sort_by("example"))
    return ToxicityModel(
        terms, weights, chance_rates, [row.word for row in allowlist_rows], coefficients
    )


def _calibrate(examples: pa.Table) -> np.ndarray:
    """Fit a logistic regression with unit-variance Gaussian priors using damped Newton steps."""
    features = _build_features(
        *(examples[name].to_numpy() for name in ("evidence", "misspelled", "n_words"))
    )
    labels = examples["label"].to_numpy()
    coefficients = _COEFFICIENTS.copy()
    for _ in range(200):
        predictions = _logistic(features @ coefficients)
        gradient = features.T @ (predictions - labels) + coefficients - _COEFFICIENTS
        hessian = features.T * (predictions * (1 - predictions)) @ features + np.eye(
            len(gradient)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return coefficients.round(6)
