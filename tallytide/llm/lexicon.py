"""Fuzzy term lookup that runs each word's Levenshtein automaton over a trie of the lexicon.

An automaton's state is one bit vector per edit count, where bit i is set if the first i characters
of the word can be matched with that many edits. A batch of words traverses the trie breadth-first,
and a branch is pruned as soon as its edit budget is exceeded.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallytide.llm import batches

MAX_EDITS = 2
MAX_TERM_CHARS = 40
NO_MATCH = -1

# Digits, symbols and Cyrillic letters used as substitutes for Latin letters.
HOMOGLYPHS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}

_MAX_WORD_CHARS = MAX_TERM_CHARS + MAX_EDITS
_WORD_CACHE_SIZE = 600_000
_MASK_CELLS = 2**16

_HOMOGLYPH_TABLE = str.maketrans(HOMOGLYPHS)
_HOMOGLYPH_PATTERN = f"[{''.join(HOMOGLYPHS)}]"
# Invisible, full-width and mathematical characters.
_DECORATIVE_CHAR_PATTERN = r"[\p{Cf}\x{FF01}-\x{FF5E}\x{1D400}-\x{1D7FF}]"
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = f"[a-z]{_HOMOGLYPH_PATTERN}|{_HOMOGLYPH_PATTERN}[a-z]|{_DECORATIVE_CHAR_PATTERN}|{_REPEATED_LETTER_PATTERN}"


def edit_budget(term: str) -> int:
    """Return the edits allowed for a term; short terms get fewer to avoid false positives."""
    return min(len(term) // 4, MAX_EDITS)


def unmasked(word: str) -> str:
    """Normalise case and homoglyphs, strip invisible characters and collapse runs of 3 or more."""
    normalised = unicodedata.normalize("NFKC", word).lower().translate(_HOMOGLYPH_TABLE)
    visible = "".join(
        character for character in normalised if unicodedata.category(character) != "Cf"
    )
    return re.sub(r"(.)\1{2,}", r"\1", visible)


class Lexicon:
    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_CHARS for term in terms):
            raise ValueError(f"a term has 1 to {MAX_TERM_CHARS} characters")
        # Sort the prefixes in breadth-first order so that each node's children are contiguous.
        prefixes = {
            "",
            *(term[:end] for term in terms for end in range(1, len(term) + 1)),
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [prefix_to_node[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._n_children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = batches.lengths_to_offsets(self._n_children)[:-1] + 1
        last_characters = [ord(prefix[-1:] or "\0") for prefix in prefixes]
        self._alphabet, self._letter = np.unique(last_characters, return_inverse=True)

        self._term = np.full(len(prefixes), NO_MATCH)
        self._term_budget = np.array([edit_budget(prefix) for prefix in prefixes])
        self._branch_budget = np.zeros(len(prefixes), np.int64)
        self._branch_lengths = np.zeros(len(prefixes), np.int64)
        for term_idx, term in reversed(list(enumerate(terms))):
            budget = edit_budget(term)
            path = [prefix_to_node[term[:end]] for end in range(len(term) + 1)]
            self._term[path[-1]] = term_idx
            self._branch_budget[path] = self._branch_budget[path].clip(min=budget)
            self._branch_lengths[path] |= (2 ** (2 * budget + 1) - 1) << (
                len(term) - budget
            )
        self._cache: dict[str, int] = {}

    def match(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term (or `NO_MATCH`) and its edit distance.

        Ties resolve to the first term.
        """
        if len(self._cache) > _WORD_CACHE_SIZE:
            self._cache = {}
        uncached = [word for word in words if word not in self._cache]
        batch_size = max(_MASK_CELLS // len(self._alphabet), 1)
        for start in range(0, len(uncached), batch_size):
            batch = uncached[start : start + batch_size]
            self._cache.update(zip(batch, self._descend(batch).tolist()))
        codes = np.fromiter(map(self._cache.get, words), np.int64, len(words))
        return np.divmod(codes, MAX_EDITS + 1)

    def match_disguised(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `match`, but retry unmatched obfuscated words via `unmasked`, for one extra edit."""
        # In scripts without spaces a word can be a whole paragraph, which must not be cached.
        words = pc.if_else(
            pc.greater(pc.utf8_length(words), _MAX_WORD_CHARS), "", words
        )
        word_array = words.to_numpy(zero_copy_only=False)
        terms, distances = self.match(word_array.tolist())
        is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN).to_numpy(
            zero_copy_only=False
        )
        needs_retry = is_obfuscated & (terms == NO_MATCH)
        terms[needs_retry], edits = self.match(
            list(map(unmasked, word_array[needs_retry]))
        )
        distances[needs_retry] = np.minimum(edits + 1, MAX_EDITS)
        return terms, distances

    def _descend(self, words: list[str]) -> np.ndarray:
        words = [word if len(word) <= _MAX_WORD_CHARS else "" for word in words]
        accept_bits = 1 << np.array([len(word) for word in words])
        masks = self._position_masks(words)
        word_idx = np.flatnonzero(accept_bits & self._branch_lengths[0])
        node_idx = np.zeros(len(word_idx), np.int64)
        states = np.repeat(
            (2 << np.arange(MAX_EDITS + 1))[:, None] - 1, len(word_idx), axis=1
        )
        matches_by_level = [np.empty((3, 0), np.int64)]
        while len(word_idx):
            child_counts = self._n_children[node_idx]
            node_idx = batches.concat_ranges(self._first_child[node_idx], child_counts)
            parent_idx = np.repeat(np.arange(len(word_idx)), child_counts)
            candidate_idx = np.flatnonzero(
                accept_bits[word_idx][parent_idx] & self._branch_lengths[node_idx]
            )
            node_idx = node_idx[candidate_idx]
            parent_idx = parent_idx[candidate_idx]
            word_idx = word_idx[parent_idx]
            states = _advance_states(
                states.take(parent_idx, axis=1), masks[word_idx, self._letter[node_idx]]
            )
            states &= 2 * accept_bits[word_idx] - 1
            active_idx = np.flatnonzero(
                states[self._branch_budget[node_idx], np.arange(len(node_idx))]
            )
            word_idx = word_idx[active_idx]
            node_idx = node_idx[active_idx]
            states = states.take(active_idx, axis=1)

            terminal_idx = np.flatnonzero(self._term[node_idx] != NO_MATCH)
            distances = (
                states[:, terminal_idx] & accept_bits[word_idx[terminal_idx]] == 0
            ).sum(axis=0)
            matches = np.stack(
                [self._term[node_idx[terminal_idx]], distances, word_idx[terminal_idx]]
            )
            matches_by_level.append(
                matches[:, distances <= self._term_budget[node_idx[terminal_idx]]]
            )

        matches = np.hstack(matches_by_level)
        term_idx, distances, word_idx = matches[:, np.lexsort(matches)]
        word_idx, best_idx = np.unique(word_idx, return_index=True)
        codes = np.full(len(words), NO_MATCH)
        codes[word_idx] = term_idx[best_idx] * (MAX_EDITS + 1) + distances[best_idx]
        return codes

    def _position_masks(self, words: list[str]) -> np.ndarray:
        """Return a bitmask per word and lexicon letter, marking where the letter occurs."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = batches.lengths_to_offsets([len(word) for word in words])
        letter_idx = np.searchsorted(self._alphabet, code_points).clip(
            max=len(self._alphabet) - 1
        )
        known_idx = np.flatnonzero(self._alphabet[letter_idx] == code_points)
        word_idx = batches.offsets_to_parent_indices(offsets)[known_idx]
        masks = np.zeros(len(words) * len(self._alphabet), np.int64)
        np.add.at(
            masks,
            word_idx * len(self._alphabet) + letter_idx[known_idx],
            1 << known_idx - offsets[word_idx],
        )
        return masks.reshape(len(words), -1)


def _advance_states(states: np.ndarray, match_masks: np.ndarray) -> np.ndarray:
    """Consume one term character, allowing a match, deletion, substitution or insertion."""
    next_states = (states & match_masks) << 1
    for edits in range(MAX_EDITS):
        next_states[edits + 1] |= (
            states[edits] | (states[edits] | next_states[edits]) << 1
        )
    return next_states
