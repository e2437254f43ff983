"""Benchmark contamination detection using approximate string matching.

By the pigeonhole principle, if an item occurs with at most k edits, at least one of its k + 1
segments occurs exactly. A single Aho-Corasick pass finds all segments. Each hit is prefiltered
using its neighbouring segments, by the same principle, and the remaining candidates are verified
against the full item. Both steps use Myers's "A Fast Bit-Vector Algorithm for Approximate String
Matching Based on Dynamic Programming" (1999); neither produces false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallytide.functions.columns import once
from tallytide.llm import batches
from tallytide.llm.staging import join_annotations
from tallytide.workspace import pin

_MATCHES_SCHEMA = "array<struct<item_id: long, distance: int>>"
_MATCH_ARROW_TYPE = pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])
_WORD_BITS = 64
# The prefilter compares code points modulo this value, so collisions only add false positives.
_NUM_CHAR_CLASSES = 64
_HITS_PER_SCREEN = 16384


def with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 16,
    batch_chars: int = 2_000_000,
) -> DataFrame:
    """Add a `matches` column with the `item_id` and minimum edit `distance` of each item found.

    `benchmark` has `item_id` and `text` columns. Matching ignores case and normalises whitespace.
    An item of m characters may have up to floor(`error_rate` * m) edits. Null items never match,
    nor do items shorter than `min_chars`, which would occur by chance. Items that share an id are
    deduplicated to the closest match. Each document row is matched on its own text.

    A benchmark of up to `batch_chars` characters is broadcast and the corpus is scanned without a
    shuffle. A larger one is split into batches of about that size, with one scan per batch.
    """
    if not 0 <= error_rate <= 0.5:
        raise ValueError("error_rate must lie between 0 and 0.5")
    items = benchmark.select(
        col("item_id").cast("long"), batches.sanitized_text().alias("text")
    )
    items = items.distinct()
    total_chars = items.agg(F.sum(length("text") + 1)).first()[0] or 1
    n_batches = math.ceil(total_chars / batch_chars)

    def match_batch(batch: int) -> Column:
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), n_batches) == batch
        ).collect()
        matcher = batches.PerWorker(
            docs.sparkSession, Matcher, list(map(tuple, rows)), error_rate, min_chars
        )

        def match_items(texts: pa.Array) -> pa.Array:
            return pa.array(
                matcher.get().match(texts.to_pylist()), pa.list_(_MATCH_ARROW_TYPE)
            )

        return batches.make_text_udf(match_items, _MATCHES_SCHEMA)(
            batches.sanitized_text()
        )

    if n_batches == 1:
        return docs.withColumn("matches", _best_match_per_item(match_batch(0)))

    join_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    batch_matches = [
        pin(
            docs.select(
                join_key.alias("key"), explode(match_batch(batch)).alias("match")
            )
        )
        for batch in range(n_batches)
    ]
    grouped = reduce(DataFrame.union, batch_matches).groupBy("key")
    doc_matches = grouped.agg(collect_set("match").alias("matches"))
    empty_matches = array().cast(_MATCHES_SCHEMA)
    return join_annotations(docs, join_key, doc_matches).withColumn(
        "matches", _best_match_per_item(coalesce("matches", empty_matches))
    )


def with_passages(benchmark: DataFrame, words: int = 32) -> DataFrame:
    """Return the items plus every sliding window of `words` words in them, under the same ids.

    Matching against these finds every excerpt of at least that length, whichever word it starts at.
    """
    if words < 2:
        raise ValueError("a passage has at least 2 words")
    items = benchmark.select("item_id", batches.sanitized_text().alias("text"))
    tokenized = items.withColumn(
        "words", regexp_extract_all("text", lit(r"(?U)\S+"), 0)
    )
    last_start = greatest(size("words") - words + 1, lit(1))
    starts = sequence(lit(1), last_start)
    passages = transform(
        starts, lambda start: array_join(F.slice("words", start, words), " ")
    )
    return items.union(
        tokenized.filter(last_start > 1).select("item_id", explode(passages))
    )


def _best_match_per_item(matches: Column) -> Column:
    def deduplicate(sorted_matches: Column) -> Column:
        def is_first_for_item(match: Column, idx: Column) -> Column:
            return (idx == 0) | ~match.item_id.eqNullSafe(
                get(sorted_matches, idx - 1).item_id
            )

        return F.filter(sorted_matches, is_first_for_item)

    return once(sort_array(matches), deduplicate)


def normalised(text: str) -> str:
    return " ".join(text.casefold().split())


class Matcher:
    """Approximate matcher that indexes the segments of a batch of benchmark items.

    Consecutive segments form groups that fit in a machine word. Since the group sizes sum to k + 1,
    some group of g segments occurs with fewer than g edits, and one of its segments occurs exactly.
    """

    def __init__(
        self, items: list[tuple[int | None, str]], error_rate: float, min_chars: int
    ):
        rate = Fraction(str(error_rate))
        texts = ((item_id, normalised(text)) for item_id, text in items)
        self._items = [
            (item_id, text, math.floor(rate * len(text)))
            for item_id, text in texts
            if len(text) >= max(min_chars, 1)
        ]
        postings: dict[str, list[tuple[int, int]]] = {}
        groups, masks = [], []
        for item_idx, (_, text, max_edits) in enumerate(self._items):
            bounds = [
                len(text) * segment // (max_edits + 1)
                for segment in range(max_edits + 2)
            ]
            group_size = max(_WORD_BITS // math.ceil(len(text) / (max_edits + 1)), 1)
            for segments in np.array_split(
                range(max_edits + 1), math.ceil((max_edits + 1) / group_size)
            ):
                start = bounds[segments[0]]
                pattern = text[start : bounds[segments[-1] + 1]][:_WORD_BITS]
                for segment in segments:
                    entry = (len(groups), bounds[segment + 1] - 1 - start)
                    postings.setdefault(
                        text[bounds[segment] : bounds[segment + 1]], []
                    ).append(entry)
                groups.append((item_idx, start, len(pattern), len(segments) - 1))
                masks.append(_build_char_class_masks(pattern))

        self._groups = np.array(groups, np.int64).reshape(-1, 4)
        self._masks = np.array(masks, np.uint64).ravel()
        self._uses = np.array(list(chain(*postings.values())), np.int64).reshape(-1, 2)
        self._use_offsets = batches.lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for segment_id, segment in enumerate(postings):
            self._automaton.add_word(segment, segment_id)
        self._automaton.make_automaton()

    def match(self, texts: list[str]) -> list[list[tuple[int | None, int]]]:
        texts = [normalised(text) for text in texts]
        min_distances: dict[tuple[int, int], int] = {}
        for text_idx, item_idx, start, stop in self._windows(texts):
            min_distance = min_distances.get((text_idx, item_idx), math.inf)
            if min_distance:
                distance = substring_edit_distance(
                    self._items[item_idx][1], texts[text_idx][start:stop]
                )
                min_distances[text_idx, item_idx] = min(distance, min_distance)
        matches = [[] for _ in texts]
        for (text_idx, item_idx), distance in min_distances.items():
            item_id, _, max_edits = self._items[item_idx]
            if distance <= max_edits:
                matches[text_idx].append((item_id, distance))
        return matches

    def _windows(self, texts: list[str]) -> Iterator[list[int]]:
        """Yield candidate match windows as `[text_idx, item_idx, start, stop]`."""
        if not self._items:
            return
        joined = "\n".join(texts)
        text_starts = batches.lengths_to_offsets([len(text) + 1 for text in texts])
        char_classes = _to_char_classes(joined)
        for ends, groups, starts in self._hits(joined):
            passed = self._screen(char_classes, groups, starts)
            item_indices, offsets = self._groups[groups[passed], :2].T
            text_indices = np.searchsorted(text_starts, ends[passed], "right") - 1
            diagonals = starts[passed] - offsets - text_starts[text_indices]
            windows: list[list[int]] = []
            for text_idx, item_idx, start in np.unique(
                [text_indices, item_indices, diagonals], axis=1
            ).T.tolist():
                _, text, max_edits = self._items[item_idx]
                stop = start + len(text) + max_edits
                if (
                    windows
                    and windows[-1][:2] == [text_idx, item_idx]
                    and start < windows[-1][3]
                ):
                    windows[-1][3] = stop
                else:
                    windows.append(
                        [text_idx, item_idx, max(start - max_edits, 0), stop]
                    )
            yield from windows

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield exact hits in bounded batches of (end offsets, groups, implied group starts)."""
        hits = self._automaton.iter(text)
        while chunk := list(chain.from_iterable(islice(hits, _HITS_PER_SCREEN))):
            ends, segment_ids = np.array(chunk).reshape(-1, 2).T
            posting_starts = self._use_offsets[segment_ids]
            offsets = batches.lengths_to_offsets(
                self._use_offsets[segment_ids + 1] - posting_starts
            )
            for batch_start in range(0, offsets[-1], _HITS_PER_SCREEN):
                indices = np.arange(
                    batch_start, min(batch_start + _HITS_PER_SCREEN, offsets[-1])
                )
                hit = np.searchsorted(offsets, indices, "right") - 1
                groups, relative_ends = self._uses[
                    posting_starts[hit] + indices - offsets[hit]
                ].T
                yield ends[hit], groups, ends[hit] - relative_ends

    def _screen(
        self, char_classes: np.ndarray, groups: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the groups that match near their start within their edit limit.

        Each hit's bit vectors fit in a single machine word.
        """
        lengths, max_edits = self._groups[groups, 2:].T
        last_bit = (lengths - 1).astype(np.uint64)
        v_pos = ~np.zeros(len(groups), np.uint64)
        v_neg = np.zeros(len(groups), np.uint64)
        distance = lengths.astype(np.uint64)
        min_distance = distance.copy()
        mask_offsets = groups * _NUM_CHAR_CLASSES
        scan_starts = starts - max_edits
        for column in range((lengths + 2 * max_edits).max()):
            eq_mask = self._masks[
                mask_offsets + char_classes.take(scan_starts + column, mode="clip")
            ]
            v_pos, v_neg, h_pos, h_neg = _myers_step(eq_mask, v_pos, v_neg)
            distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
            np.minimum(min_distance, distance, out=min_distance)
        return min_distance <= max_edits


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`."""
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    all_bits = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg = all_bits, 0
    distance = min_distance = len(pattern)
    for character in text:
        v_pos, v_neg, h_pos, h_neg = _myers_step(
            masks.get(character, 0), v_pos & all_bits, v_neg
        )
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        if not min_distance:
            break
    return min_distance


def _myers_step(eq_mask, v_pos, v_neg):
    """Advance by one character and return the new vertical and horizontal delta bit vectors."""
    x_v = eq_mask | v_neg
    x_h = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask
    h_pos, h_neg = v_neg | ~(x_h | v_pos), v_pos & x_h
    return h_neg << 1 | ~(x_v | h_pos << 1), h_pos << 1 & x_v, h_pos, h_neg


def _to_char_classes(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), "<u4") % _NUM_CHAR_CLASSES).astype(
        np.uint8
    )


def _build_char_class_masks(pattern: str) -> np.ndarray:
    masks = np.zeros(_NUM_CHAR_CLASSES, np.uint64)
    np.bitwise_or.at(
        masks, _to_char_classes(pattern), 1 << np.arange(len(pattern), dtype=np.uint64)
    )
    return masks
