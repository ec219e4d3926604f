"""Split batches of text into dictionary-encoded words, so each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedmill.llm.ragged import from_binary_array, lengths_to_offsets, to_binary_array


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    `codes[offsets[i]:offsets[i + 1]]` holds the words of text `i` as indices into `distinct`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. `texts` must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    # Arrow emits an empty token for leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets -= np.searchsorted(empty_indices, offsets)
    return EncodedWords(encoded.dictionary, np.delete(codes, empty_indices), offsets)


def split_before_spaces(texts: pa.Array) -> EncodedWords:
    """Split texts losslessly before each space that follows a visible ASCII character."""
    data, offsets = from_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, bounds).view(pa.string()).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
