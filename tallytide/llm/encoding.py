"""Cached, piecewise text encoding with a pretrained tokenizer.

A tokenizer first splits a text into pre-tokens and never merges across them. A text can therefore
be split wherever two adjacent bytes are enough to identify a pre-token boundary, and each distinct
piece only needs to be encoded once.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallytide.llm import batches

CACHE_BYTES = 96 * 2**20
_BYTES_PER_ENTRY = 120
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Synthetic text covering every kind of split point, next to input that tokenizers treat specially.
_PROBE_TEXT = (
    "A word, it's  two.\n\nEnd.. 'll x,y z!? w%% 3.14 é ́o  \tΟΔΟΣ. ΟΣ 语言 a.\r\n b  "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class EncodedPieces(NamedTuple):
    """A batch of encoded texts. Text `i` consists of pieces `[firsts[i], firsts[i + 1])`."""

    ids: np.ndarray
    id_offsets: np.ndarray
    byte_offsets: np.ndarray
    firsts: np.ndarray


class PieceEncoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Falls back to encoding each text as a single piece if splitting changes the ids of a probe text,
    for example with a tokenizer that adds a prefix space.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenize = self._tokenizer.model.tokenize
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._spelling = _spelling(self._tokenizer, added_tokens)
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0
        self._cuts = _build_split_table(added_tokens)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT])).ids.tolist() != expected_ids:
            self._cuts[:] = False

    def encode(self, texts: pa.Array) -> EncodedPieces:
        data, text_offsets = batches.strings_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = batches.bytes_to_strings(data, bounds).dictionary_encode()
        packed = self._packed_ids(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = batches.strings_to_bytes(packed.take(pieces.indices))
        return EncodedPieces(
            ids.view(np.int32),
            offsets // 4,
            bounds,
            np.searchsorted(bounds, text_offsets),
        )

    def _packed_ids(self, pieces: list[str]) -> pa.Array:
        if self._cached_bytes > CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        packed = list(map(self._cache.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index in cache_misses:
            piece = pieces[index]
            packed[index] = self._cache[piece] = array("i", self._ids(piece)).tobytes()
            self._cached_bytes += _BYTES_PER_ENTRY + len(piece) + len(packed[index])
        return pa.array(packed, pa.large_binary())

    def _ids(self, piece: str) -> list[int]:
        if self._spelling and _PLAIN_WORD.fullmatch(piece):
            return [
                token.id for token in self._tokenize(piece.translate(self._spelling))
            ]
        return self._tokenizer.encode(piece, add_special_tokens=False).ids


def _spelling(tokenizer: Tokenizer, added_tokens: list[str]) -> list[str] | None:
    """Build a `str.translate` table that maps a plain word to its single pre-token.

    Translated words can go straight to the model, which is much cheaper than normalising and
    pre-tokenizing. Returns None if the tokenizer does not support this fast path.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if not tokenizer.pre_tokenizer or any(map(_PLAIN_WORD.fullmatch, added_tokens)):
        return None
    char_map = ["".join(pre_tokenize(chr(code))) for code in range(256)]
    letters = "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))
    probe_words = [letters * 2, f" {letters[::-1]}"]
    is_valid = all(
        pre_tokenize(word) == [word.translate(char_map)] for word in probe_words
    )
    return char_map if is_valid else None


def broadcast_encoder(spark: SparkSession, path: str) -> batches.PerWorker:
    """Make a `PieceEncoder` available on every worker. Only the driver needs the file."""
    return batches.PerWorker(
        spark, PieceEncoder, Path(path).read_text(encoding="utf-8")
    )


def _build_split_table(added_tokens: list[str]) -> np.ndarray:
    """Flag the byte pairs to split at: the start of whitespace, or punctuation after a letter."""
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(b" \n")] = True
    can_split[np.ix_(list(string.ascii_letters.encode()), list(b".,!?:;#$%&*"))] = True
    spaces = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    can_split[[space.encode()[-1] for space in spaces]] = False
    for token in map(str.encode, added_tokens):
        can_split[list(token[:-1]), list(token[1:])] = False
    return can_split.ravel()
