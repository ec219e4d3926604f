"""Word shingles: hashed for signatures, or encoded exactly to compare small sets of texts.

Text is lowercased and split on ASCII whitespace. A text shorter than the shingle width produces a
single shingle of all its words, and a text with no words produces none.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm.ragged import lengths_to_offsets, offsets_to_row_indices
from feedmill.llm.words import EncodedWords, splitmix64_finalize, split_words

_MAX_MATMUL_ELEMENTS = 4_000_000
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each shingle in text order, and the per-text offsets."""
    words = split_words(pc.utf8_lower(texts))
    offsets = _shingle_offsets(words, width)
    word_hashes = np.append(words.hashes(), np.uint64(0))
    hashes = np.zeros(offsets[-1], np.uint64)
    for codes in _shingle_words(words, width):
        hashes = hashes * _ODD_MULTIPLIER + word_hashes[codes]
    return splitmix64_finalize(hashes), offsets


def jaccard_matrix(
    texts: pa.Array, width: int, rows: slice, columns: slice
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between `texts[rows]` and `texts[columns]`.

    Every text must contain at least one word.
    """
    words = split_words(pc.utf8_lower(texts))
    offsets = _shingle_offsets(words, width)
    shingle_ids = np.zeros(offsets[-1], np.int64)
    for codes in _shingle_words(words, width):
        shingle_ids = pd.factorize(shingle_ids * (len(words.distinct) + 1) + codes)[0]
    packed_pairs = np.sort(
        pd.unique(shingle_ids * len(texts) + offsets_to_row_indices(offsets))
    )
    shingle_ids, text_indices = np.divmod(packed_pairs, len(texts))
    sizes = np.bincount(text_indices, minlength=len(texts))

    # Only shared shingles add to an intersection. Multiply their incidence matrix in blocks.
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    shingle_ids = lengths_to_offsets(is_shared)[shingle_ids[shared_mask]]
    text_indices = text_indices[shared_mask]
    num_shared = is_shared.sum()
    block_size = max(_MAX_MATMUL_ELEMENTS // len(texts), 1)
    intersections = np.zeros((len(sizes[rows]), len(sizes[columns])))
    for start in range(0, num_shared, block_size):
        block = slice(*np.searchsorted(shingle_ids, [start, start + block_size]))
        incidence = np.zeros(
            (len(texts), min(block_size, num_shared - start)), np.float32
        )
        incidence[text_indices[block], shingle_ids[block] - start] = 1
        intersections += incidence[rows] @ incidence[columns].T
    indices = np.arange(len(texts))
    is_self_pair = indices[rows, None] == indices[columns]
    return np.where(
        is_self_pair,
        1.0,
        intersections / (sizes[rows, None] + sizes[columns] - intersections),
    )


def _shingle_offsets(words: EncodedWords, width: int) -> np.ndarray:
    lengths = np.diff(words.offsets)
    return lengths_to_offsets(np.maximum(lengths - width + 1, lengths > 0))


def _shingle_words(words: EncodedWords, width: int) -> Iterator[np.ndarray]:
    """Yield the word codes at each shingle position, padding short texts with an extra code."""
    offsets = _shingle_offsets(words, width)
    counts = np.diff(offsets)
    starts = np.arange(offsets[-1]) + np.repeat(
        words.offsets[:-1] - offsets[:-1], counts
    )
    lengths = np.diff(words.offsets)
    for position in range(width):
        codes = words.codes.take(starts + position, mode="clip")
        codes[offsets[:-1][(counts > 0) & (lengths <= position)]] = len(words.distinct)
        yield codes
