"""Pack tokenised documents into full sequences with balanced training cost.

With attention masked to each document, `n` tokens of one document cost `n + n**2 / break_even`.
The terms model the linear layers and attention, which cost the same at `break_even` tokens.
Documents are assigned greedily, longest first, to the lowest-cost sequence with enough capacity.
"""

import heapq
import math
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from feedmill.llm.ragged import lengths_to_offsets, to_binary_array
from feedmill.llm.tasks import MEGABYTE, BatchIterator, select_id_and_text, map_batches
from feedmill.llm.tokenizing import worker_encoder
from feedmill.operators.evaluation import measure

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, cost double"
)

_SEQUENCES_PER_TASK = 2**32


class Piece(NamedTuple):
    """A document slice of `length` tokens from `start`, placed at `offset` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 4096,
    break_even: float = 12_288,
    pool_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each document is tokenised and terminated with `eos_token_id`, and every token belongs to
    exactly one piece. `ids` holds a piece's token ids as little-endian uint32 values. Pieces in a
    sequence are contiguous from offset 0; sequence ids are unique but not consecutive.

    The input is read twice: to measure its size, then to distribute it into partitions of about
    `pool_bytes`. Partitions are stratified by document length, so each gets a similar mix even if
    the input is skewed. Each partition uses the minimum number of sequences, so its unused
    capacity is less than one sequence.

    Null or empty text is encoded as just `eos_token_id`. Rows with null ids and duplicate rows are
    packed like any other. Ties in length are broken by document id.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: BatchIterator) -> BatchIterator:
        base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        if buffered_batches := list(batches):
            partition = pa.concat_batches(buffered_batches)
            ids, offsets = worker_encoder(tokenizer_json).encode(partition["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4")
            sizes = np.diff(offsets) + 1
            # Sort by document and start so that the pieces are consecutive slices of `ids`.
            pieces = sorted(
                pack_balanced_sequences(sizes.tolist(), capacity, break_even)
            )
            doc_index, start, length, sequence, offset = np.array(pieces).T
            yield pa.record_batch(
                {
                    "doc_id": partition["doc_id"].take(doc_index),
                    "start": start,
                    "length": length,
                    "ids": to_binary_array(
                        ids, lengths_to_offsets(length) * ids.itemsize
                    ),
                    "doc_tokens": sizes[doc_index],
                    "sequence_id": base_sequence_id + sequence,
                    "offset": offset,
                    "cost": training_cost(length, break_even),
                }
            )

    # Sort each partition so packing is deterministic on task retries, regardless of shuffle order.
    partitioned = _partition_by_length(select_id_and_text(documents), pool_bytes)
    return map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"),
        pack_partition,
        PIECES_SCHEMA,
    )


def _partition_by_length(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Distribute each task's texts round-robin, longest first, to `pool_bytes`-sized partitions."""
    n_partitions = max(math.ceil(measure(texts).byte_count / pool_bytes), 1)
    sorted_texts = texts.sortWithinPartitions(
        octet_length("text").desc(), "doc_id", "text"
    )
    # Start each round at a hashed offset so that no partition always gets the round's longest text.
    slot = col("rank") % n_partitions
    partition_id = (
        slot + pmod(xxhash64(col("rank") - slot), lit(n_partitions))
    ) % n_partitions
    return (
        sorted_texts.withColumn("rank", monotonically_increasing_id())
        .repartitionById(n_partitions, partition_id.cast("int"))
        .drop("rank")
    )


def training_cost[N: (int, np.ndarray)](length: N, break_even: float) -> N:
    return length + length**2 / break_even


def pack_balanced_sequences(
    sizes: list[int], capacity: int, break_even: float
) -> Iterator[Piece]:
    """Pack documents of the given sizes into the minimum number of sequences.

    A document is split only if it does not fit in any sequence. Its first piece then fills the
    sequence with the most free capacity, and the remainder is requeued by length.
    """
    pending = [(-size, doc_index, 0) for doc_index, size in enumerate(sizes)]
    heapq.heapify(pending)
    # Candidate sequences are ordered by cost. Those too full for the current length move to a
    # second heap, ordered by tokens used, until a shorter document fits.
    cost_heap = [(0.0, 0, sequence) for sequence in range(-(-sum(sizes) // capacity))]
    deferred_heap: list[tuple[int, float, int]] = []
    while pending:
        negated_size, doc_index, start = heapq.heappop(pending)
        remaining = -negated_size
        required_space = min(remaining, capacity)
        while deferred_heap and capacity - deferred_heap[0][0] >= required_space:
            used, cost, sequence = heapq.heappop(deferred_heap)
            heapq.heappush(cost_heap, (cost, used, sequence))
        while cost_heap and capacity - cost_heap[0][1] < required_space:
            cost, used, sequence = heapq.heappop(cost_heap)
            heapq.heappush(deferred_heap, (used, cost, sequence))
        if cost_heap:
            cost, used, sequence = heapq.heappop(cost_heap)
        else:
            used, cost, sequence = heapq.heappop(deferred_heap)

        length = min(remaining, capacity - used)
        yield Piece(doc_index, start, length, sequence, used)
        if length < remaining:
            heapq.heappush(pending, (length - remaining, doc_index, start + length))
        if used + length < capacity:
            cost += training_cost(length, break_even)
            heapq.heappush(cost_heap, (cost, used + length, sequence))
