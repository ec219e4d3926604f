"""Encode text with a `tokenizers` vocabulary, caching the token ids of each distinct word."""

import functools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedmill.llm.ragged import from_list_array, lengths_to_offsets, to_list_array
from feedmill.llm.words import EncodedWords, split_before_spaces, split_words

# About 60 MB per Python worker.
WORD_CACHE_SIZE = 1_500_000

_WORDS_PER_CALL = 500
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = " It's  a\tprobe,\r\none of the 1 2 . . é "


def _load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, single-threaded by default as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Caching encoder that matches the tokenizer's full-text ids, without added special tokens.

    If the tokenizer drops whitespace or starts a new token at each space, it runs only on words
    missing from an LRU cache. This behavior is detected with a probe string. Any other tokenizer
    falls back to encoding full texts.
    """

    def __init__(self, definition: str, cache_size: int = WORD_CACHE_SIZE):
        self.tokenizer = _load_tokenizer(definition)
        self._capacity = cache_size
        self._recent_words = pa.array([], pa.string())
        self._recent_ids = pa.array([], _TOKEN_IDS_TYPE)
        self._split = next(
            filter(self._keeps_ids, (split_words, split_before_spaces)), None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. `texts` must not contain nulls."""
        if self._split is None:
            encoded = [
                np.array(self._encode_text(text.as_py()), np.uint32) for text in texts
            ]
            return from_list_array(pa.array(encoded, _TOKEN_IDS_TYPE))
        words = self._split(texts.cast(pa.string()))
        # The split and the lookup each leave several times the input size unused in Arrow's pool.
        pa.default_memory_pool().release_unused()
        ids_per_word = self._look_up(words.distinct)
        pa.default_memory_pool().release_unused()
        ids, word_offsets = from_list_array(ids_per_word.take(words.codes))
        return ids, word_offsets[words.offsets]

    def _keeps_ids(self, split_fn: Callable[[pa.Array], EncodedWords]) -> bool:
        words = split_fn(pa.array([_PROBE_TEXT]))
        ids_from_words = self._encode_words(words.distinct).take(words.codes).flatten()
        return ids_from_words.to_pylist() == self._encode_text(_PROBE_TEXT)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the distinct `words` and cache them as most recently used."""
        query_indices = pc.index_in(self._recent_words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._recent_ids) + np.arange(len(misses))
        all_ids = pa.concat_arrays(
            [self._recent_ids, self._encode_words(words.take(misses))]
        )
        ids = all_ids.take(cache_indices)

        retained_indices = np.flatnonzero(query_indices < 0)[
            : max(self._capacity - len(words), 0)
        ]
        self._recent_words = pa.concat_arrays(
            [words, self._recent_words.take(retained_indices)]
        )
        self._recent_ids = pa.concat_arrays(
            [ids, self._recent_ids.take(retained_indices)]
        )
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            chunks.append(
                to_list_array(
                    np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths)
                )
            )
        return pa.concat_arrays(chunks)

    def _encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return a cached encoder that is reused across tasks in the same Python worker."""
    return TextEncoder(definition)
