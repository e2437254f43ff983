"""Sets of word shingles, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallytide.llm import batches


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the distinct hashes of each text's `width`-word shingles, in ascending order.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words yields a single shingle of all its words, and a text with no words yields none.
    """
    vocabulary, codes, offsets = batches.split_words(pc.ascii_lower(texts))
    words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    # Zero-pad each text so that a short text's shingle cannot include words from the next one.
    n_words = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(codes) + len(texts) * width, np.uint64)
    padded[batches.concat_ranges(starts, n_words)] = word_hashes[codes]
    hashes = padded
    for shift in range(1, width):
        hashes = batches.mix_bits(hashes[:-1]) + padded[shift:]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hashes = hashes[batches.concat_ranges(starts, n_shingles)].view(np.int64)
    offsets = batches.lengths_to_offsets(n_shingles)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return batches.make_list_array(
        batches.lengths_to_offsets(is_first)[offsets], hashes[is_first[:-1]]
    )
