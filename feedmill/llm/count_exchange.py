"""Aggregate counts across a corpus and return to each chunk the totals for its keys.

Each chunk pre-aggregates its counts and sends one packed request row to each key bucket. A bucket
sums its requests and responds to each in the same order, without repeating the keys. This avoids
broadcasting a count table, and even the most frequent key costs only one entry per chunk.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from feedmill.llm.ragged import lengths_to_offsets, encode_varints, decode_varints
from feedmill.llm.words import splitmix64_finalize

REQUEST_SCHEMA = "bucket bigint, chunk bigint, keys binary, counts binary"
RESPONSE_SCHEMA = "chunk bigint, bucket bigint, answers binary"


class ChunkKeys:
    """A chunk's distinct `keys` in request order; `slots` maps each occurrence to its key index."""

    def __init__(self, occurrences: np.ndarray, num_buckets: int):
        codes, keys = pd.factorize(occurrences)
        key_order = np.argsort(keys)
        buckets = (splitmix64_finalize(keys[key_order]) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        bucket_order = np.argsort(buckets, kind="stable")
        order = key_order[bucket_order]
        inverse_order = np.empty(len(order), np.int32)
        inverse_order[order] = np.arange(len(order))
        self.keys = keys[order]
        self.slots = inverse_order[codes]
        self._homes = buckets[bucket_order]

    def questions(self, chunk_id: int, counts: np.ndarray) -> pa.Table:
        """Build one `REQUEST_SCHEMA` row per bucket from `counts`, which has one row per key."""
        buckets, sizes = np.unique(self._homes, return_counts=True)
        offsets = lengths_to_offsets(sizes)
        # Delta-encode the sorted keys to get shorter varints.
        deltas = np.diff(self.keys, prepend=np.uint64(0))
        deltas[offsets[:-1]] = self.keys[offsets[:-1]]
        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "chunk": np.full(len(buckets), chunk_id),
                "keys": encode_varints(deltas, offsets),
                "counts": encode_varints(counts.ravel(), offsets * counts.shape[1]),
            }
        )


class BucketTotals:
    """A bucket's aggregated `totals`: one row of `width` counts per distinct key, sorted by key."""

    def __init__(self, requests: pa.Table, width: int):
        self.number = requests["bucket"][0].as_py()
        self._askers = requests.select(["chunk", "bucket"])
        deltas, self._offsets = decode_varints(requests["keys"].combine_chunks())
        prefix_sums = np.cumsum(deltas)
        starts = self._offsets[:-1]
        keys = prefix_sums - np.repeat(
            prefix_sums[starts] - deltas[starts], np.diff(self._offsets)
        )
        self._slots = pd.factorize(keys, sort=True)[0]
        counts = decode_varints(requests["counts"].combine_chunks())[0].reshape(
            -1, width
        )
        sums = [np.bincount(self._slots, column) for column in counts.T]
        self.totals = np.stack(sums, axis=1).astype(np.int64)

    def answers(self, values: np.ndarray) -> pa.Table:
        """Build one `RESPONSE_SCHEMA` row per requesting chunk with the `values` for its keys."""
        packed = encode_varints(
            values[self._slots].ravel(), self._offsets * values.shape[1]
        )
        return self._askers.append_column("answers", packed)


def decode_responses(responses: pa.Table, width: int) -> np.ndarray:
    """Decode a chunk's responses into one row of values per key, in `ChunkKeys` order."""
    packed = responses.sort_by("bucket")["answers"].combine_chunks()
    return decode_varints(packed)[0].view(np.int64).reshape(-1, width)
