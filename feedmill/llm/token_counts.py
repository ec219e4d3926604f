"""Count tokens under a unigram model using dynamic programming over a shared prefix trie."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.llm.ragged import offsets_to_row_indices
from feedmill.llm.tasks import (
    MEGABYTE,
    BatchIterator,
    select_id_and_text,
    map_batches,
    rebatch_by_text_size,
)
from feedmill.llm.unigram import PrefixLattice, worker_model

TOKEN_COUNTS_SCHEMA = (
    "doc_id bigint, n_pretokens bigint, n_tokens bigint, expected_tokens double, "
    "log_likelihood double"
)


def count_tokens(
    documents: DataFrame, model_path: str, trie_bytes: int = 4 * MEGABYTE
) -> DataFrame:
    """Count the tokens in each document using the SentencePiece model at `model_path`.

    `n_tokens` is the length of the most likely (Viterbi) segmentation, with ties going to the
    shortest. `expected_tokens` is the expected length over all segmentations, and `log_likelihood`
    is the log of their total probability. See `UnigramModel` for the probabilities.

    No token ids are produced and no shuffle is needed. One trie is built per `trie_bytes` of text,
    and a document's counts are summed over its terminal nodes. All metrics are zero for null or
    empty text. Rows with null ids and duplicate rows are counted like any other row.
    """
    model_file = Path(model_path).read_bytes()

    def count_partition_tokens(batches: BatchIterator) -> BatchIterator:
        for batch in rebatch_by_text_size(batches, trie_bytes):
            lattice = PrefixLattice(worker_model(model_file), batch["text"])
            row_indices = offsets_to_row_indices(lattice.offsets)
            viterbi_counts, expected_counts, log_likelihoods = (
                np.bincount(
                    row_indices, node_values[lattice.terminals], len(batch)
                ).astype(float)
                for node_values in (*_count_prefix_tokens(lattice), lattice.forward)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pretokens": np.diff(lattice.offsets),
                    "n_tokens": viterbi_counts.astype(np.int64),
                    "expected_tokens": expected_counts,
                    "log_likelihood": log_likelihoods,
                }
            )

    return map_batches(
        select_id_and_text(documents), count_partition_tokens, TOKEN_COUNTS_SCHEMA
    )


def _count_prefix_tokens(lattice: PrefixLattice) -> tuple[np.ndarray, np.ndarray]:
    """Return the Viterbi and expected token counts for each node's prefix."""
    viterbi_scores, viterbi_counts, expected_counts = np.zeros(
        (3, len(lattice.forward))
    )
    for nodes, edges, edge_offsets in lattice.levels():
        source = lattice.source[edges]
        target = lattice.target[edges]
        score = lattice.score[edges]
        incoming_scores = viterbi_scores[source] + score
        viterbi_scores[nodes] = np.maximum.reduceat(incoming_scores, edge_offsets)
        candidate_counts = np.where(
            incoming_scores == viterbi_scores[target], viterbi_counts[source], np.inf
        )
        viterbi_counts[nodes] = np.minimum.reduceat(candidate_counts, edge_offsets) + 1
        edge_probs = np.exp(lattice.forward[source] + score - lattice.forward[target])
        expected_counts[nodes] = (
            np.add.reduceat(edge_probs * expected_counts[source], edge_offsets) + 1
        )
    return viterbi_counts, expected_counts
