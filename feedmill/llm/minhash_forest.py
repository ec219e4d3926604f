"""An LSH forest over MinHash signatures (Bawa et al., 2005).

Each document has one path of MinHash labels per tree. A tree is a prefix trie stored as sorted
paths, so documents under the same node are adjacent and a document's longest common prefix is
always shared with one of its two neighbours. Two documents with similarity `s` match to depth `d`
of a tree with probability `s ** d`, so shorter prefixes produce more candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, substring, xxhash64

from feedmill.llm.ragged import from_binary_array, to_binary_array
from feedmill.llm.tasks import BatchIterator, map_batches
from feedmill.llm.words import splitmix64_finalize


@dataclass(frozen=True)
class MinHashForest:
    """An LSH forest of `trees` prefix tries, each with `height` levels.

    A path is encoded as the tree index followed by one byte per level.
    """

    trees: int = 32
    height: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.trees <= 256 and self.height >= 1):
            raise ValueError("a forest has 1 to 256 trees of at least one level")

    def recall(self, similarity: float, depth: int) -> float:
        """Return the probability that a pair with `similarity` matches to `depth` in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depths(self, similarity: float, min_recall: float) -> Iterator[int]:
        """Yield the prefix depths that achieve `min_recall` at `similarity`, deepest first."""
        if self.recall(similarity, 1) < min_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {min_recall}"
            )
        for depth in range(self.height, 0, -1):
            if self.recall(similarity, depth) >= min_recall:
                yield depth

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Compute a signature (all tree paths concatenated) for each row of shingle hashes."""
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        hashes = (shingles >> 32).astype(np.uint32)
        starts = offsets[nonempty_rows]
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=self.trees * self.height, dtype=np.uint32) | 1
        )
        permuted = np.empty_like(hashes)
        min_hashes = np.array(
            [
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ],
            np.uint64,
        )
        paths = np.zeros((len(offsets) - 1, self.trees, 1 + self.height), np.uint8)
        paths[:, :, 0] = np.arange(self.trees)
        labels = splitmix64_finalize(min_hashes) >> 56
        paths[nonempty_rows, :, 1:] = labels.T.reshape(
            len(nonempty_rows), self.trees, self.height
        )
        return to_binary_array(paths.ravel(), np.arange(len(offsets)) * paths[0].size)

    def shared_nodes(self, documents: DataFrame, depth: int) -> DataFrame:
        """Return `id` and `node` for each prefix at `depth` that another document may share.

        Paths are range-partitioned and sorted, which also spreads skewed nodes across tasks. The
        first and last leaves of a batch can't be compared with both neighbours and are always kept.
        """
        path_size = 1 + self.height
        paths = [
            substring("signature", tree * path_size + 1, path_size)
            for tree in range(self.trees)
        ]
        leaves = documents.select(explode(array(*paths)).alias("path"), "id")
        sorted_leaves = leaves.repartitionByRange("path", "id").sortWithinPartitions(
            "path"
        )

        def filter_shared_prefixes(batches: BatchIterator) -> BatchIterator:
            for batch in batches:
                prefixes = from_binary_array(batch["path"])[0].reshape(-1, path_size)[
                    :, : 1 + depth
                ]
                adjacent_matches = np.ones(len(batch) + 1, bool)
                adjacent_matches[1:-1] = (prefixes[:-1] == prefixes[1:]).all(axis=1)
                yield batch.filter(adjacent_matches[:-1] | adjacent_matches[1:])

        candidates = map_batches(
            sorted_leaves, filter_shared_prefixes, "path binary, id bigint"
        )
        return candidates.select(
            "id", xxhash64(substring("path", 1, 1 + depth)).alias("node")
        )

    def count_unmatched(
        self,
        signatures: pa.Array,
        left_rows: np.ndarray,
        right_rows: np.ndarray,
        depth: int,
    ) -> int:
        """Count the (`left_rows`, `right_rows`) pairs that do not match to `depth` in any tree."""
        paths = from_binary_array(signatures)[0].reshape(
            -1, self.trees, 1 + self.height
        )
        for tree in range(self.trees):
            if not len(left_rows):
                break
            prefixes = paths[:, tree, : 1 + depth]
            unmatched = (prefixes[left_rows] != prefixes[right_rows]).any(axis=1)
            left_rows = left_rows[unmatched]
            right_rows = right_rows[unmatched]
        return len(left_rows)
