"""Tests for sequence packing: token ID round trips and a brute-force check of placement."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedmill.llm import plans
from feedmill.llm.packing import pack_balanced_sequences, pack_documents, training_cost
from feedmill.llm.tasks import get_tokenizer_path
from feedmill.llm.tokenizing import TextEncoder
from tests.helpers import collect_dicts, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)


def get_sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_with_word_cache_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), 300
    )
    rng = random.Random(1)
    alphabet = "".join(EDGE_CASE_TEXTS[1:])
    for seed in range(8):
        noise = ["".join(rng.choices(alphabet, k=50)) for _ in range(5 * seed)]
        for texts in (
            [*EDGE_CASE_TEXTS[1:], *noise, generate_text(seed, 100 * seed, 900)],
            [""],
        ):
            ids, offsets = encoder.encode(pa.array(texts))
            expected = [
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            ]
            assert [
                text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
            ] == expected


@pytest.mark.parametrize("seed", range(20))
def test_assigns_each_document_to_lowest_cost_sequence_with_capacity(seed):
    rng = random.Random(seed)
    remaining = [
        rng.choice([1, 64, 128, *rng.choices(range(1, 150), k=5)]) for _ in range(60)
    ]
    free_space = np.full(-(-sum(remaining) // 64), 64)
    cost = np.zeros(-(-sum(remaining) // 64))
    for piece in pack_balanced_sequences(list(remaining), 64, 16):
        assert remaining[piece.document] == max(remaining)
        fits = free_space >= min(remaining[piece.document], 64)
        assert piece.length == min(remaining[piece.document], free_space.max())
        assert not fits.any() or cost[piece.sequence] == cost[fits].min()
        remaining[piece.document] -= piece.length
        free_space[piece.sequence] -= piece.length
        cost[piece.sequence] += training_cost(piece.length, 16)
    assert not any(remaining) and free_space.min() >= 0


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    sizes = np.random.default_rng(1).integers(10, 1_000, 3_000)
    balanced_costs = Counter()
    for piece in pack_balanced_sequences(sizes.tolist(), 4096, 1_000):
        balanced_costs[piece.sequence] += training_cost(piece.length, 1_000)
    offsets = np.union1d(sizes.cumsum(), np.arange(0, sizes.sum(), 4096))
    sequential_costs = np.bincount(
        offsets[:-1] // 4096, training_cost(np.diff(offsets), 1_000)
    )[:-1]
    assert np.std(list(balanced_costs.values())) < sequential_costs.std() / 5


def test_adjacent_long_documents_are_distributed_across_pools(spark):
    texts = [generate_text(seed, 150 if seed < 100 else 8) for seed in range(2_000)]
    docs_df = documents(spark, list(enumerate(texts)))
    path = get_tokenizer_path("word_bpe_49k.json")
    pool_bytes = sum(map(len, texts)) // 3
    costs, lengths = Counter(), Counter()
    for piece in collect_dicts(
        pack_documents(docs_df, path, 2, break_even=100, pool_bytes=pool_bytes)
    ):
        costs[piece["sequence_id"]] += piece["cost"]
        lengths[piece["sequence_id"]] += piece["length"]
    cost_per_token = np.array(
        [costs[sequence] / lengths[sequence] for sequence in costs]
    )
    assert cost_per_token.std() < 0.15 * cost_per_token.mean()


def test_every_token_is_packed_exactly_once(spark):
    path = get_tokenizer_path("word_bpe_49k.json")
    rows = with_edge_case_rows(
        [
            *(generate_text(seed, 7 * seed + 1) for seed in range(60)),
            generate_text(0, 100_000),
        ]
    )
    pieces = collect_dicts(
        pack_documents(documents(spark, rows), path, 2, capacity=128, pool_bytes=9_000)
    )
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    tokenizer = Tokenizer.from_file(path)
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    assert max(get_sequence_lengths(pieces)) == 128
    assert pack_documents(documents(spark, []), path, 2).collect() == []


def test_plan_has_correct_checksums_and_low_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    ids_by_doc = {
        row["doc_id"]: np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        for row in read_rows(f"{sample_dir}/documents.parquet")
    }
    pieces = collect_dicts(plans.packed_pieces(spark, sample_dir))
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
    lengths = get_sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.99 * 4096 * len(lengths)
    )
