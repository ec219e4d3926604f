"""Tests for unigram token counts and sampled segmentations against brute-force enumeration."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from feedmill.llm.segmentations import decode_segmentations, sample_segmentations
from feedmill.llm.tasks import get_tokenizer_path
from feedmill.llm.token_counts import count_tokens
from feedmill.llm.unigram import MAX_PRE_TOKEN_LENGTH, PrefixLattice, UnigramModel
from tests.helpers import row_multiset, collect_dicts, make_df
from tests.llm.corpus import documents, generate_text, with_edge_case_rows

SHORT_TEXTS = (
    "a|the|then, the|in  to\n|   |é▁\U0001f680\U00010348x|漢字 12|...!|tests".split("|")
)


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path) -> UnigramModel:
    return UnigramModel(Path(path).read_bytes())


def enumerate_segmentations(
    model: UnigramModel, text: str | None
) -> dict[tuple[int, ...], float]:
    """Map every segmentation of the full text to its log probability, without pre-tokenizing."""
    ids = {piece: token_id for token_id, piece in model.pieces.items()}

    def segment(suffix: str) -> list[tuple[int, ...]]:
        if not suffix:
            return [()]
        heads = [
            (end, (ids[suffix[:end]],))
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in ids
        ]
        heads = heads or [
            (1, tuple(model.byte_ids[byte] for byte in suffix[0].encode()))
        ]
        return [head + tail for end, head in heads for tail in segment(suffix[end:])]

    return {
        seg: model.log_probs[list(seg)].sum()
        for seg in segment(f" {text}" if text else "")
    }


def compute_segmentation_probabilities(
    model: UnigramModel, text: str | None, sharpness: float
) -> dict[tuple[int, ...], float]:
    scores = {
        seg: sharpness * score
        for seg, score in enumerate_segmentations(model, text).items()
    }
    log_normalizer = np.logaddexp.reduce(list(scores.values()))
    return {seg: math.exp(score - log_normalizer) for seg, score in scores.items()}


def test_trie_has_one_node_per_distinct_prefix(model):
    lattice = PrefixLattice(model, pa.array(["then the then", "", "there then"]))
    prefixes = {
        word[:end]
        for word in (" then", " the", " there")
        for end in range(len(word) + 1)
    }
    assert len(lattice.forward) == len(prefixes)
    assert lattice.offsets.tolist() == [0, 3, 3, 5] and len(set(lattice.terminals)) == 3


def test_oversized_word_is_split_losslessly_at_character_boundaries(model):
    pre_tokens, offsets = model.pre_tokens(pa.array(["ée" * 500_000]))
    parts = [part.decode() for part in pre_tokens.to_pylist()]
    assert "".join(parts) == " " + "ée" * 500_000 and offsets.tolist() == [
        0,
        len(parts),
    ]
    assert max(map(len, parts)) == MAX_PRE_TOKEN_LENGTH


def test_token_counts_match_brute_force_enumeration(spark, path, model):
    texts = [*SHORT_TEXTS, "", None]
    for row in collect_dicts(
        count_tokens(documents(spark, list(enumerate(texts))).coalesce(1), path)
    ):
        text = texts[row["doc_id"]]
        scores = enumerate_segmentations(model, text)
        expected = sum(
            len(seg) * prob
            for seg, prob in compute_segmentation_probabilities(model, text, 1).items()
        )
        assert row["n_tokens"] == len(max(scores, key=scores.get))
        assert row["log_likelihood"] == pytest.approx(
            np.logaddexp.reduce(list(scores.values()))
        )
        assert row["expected_tokens"] == pytest.approx(expected)


def test_token_counts_are_independent_of_trie_batch_size(spark, path):
    rows = with_edge_case_rows(
        [generate_text(1, 100), " ".join([generate_text(1, 100)] * 2_000), "a" * 5_000]
    )
    batched, unbatched = (
        row_multiset(count_tokens(documents(spark, rows).coalesce(1), path, size))
        for size in (10**7, 1)
    )
    assert batched == unbatched and batched.total() == len(rows)
    token_counts = {row[0]: row[2] for row in batched}
    assert token_counts[1] == 2_000 * token_counts[0]


def test_requesting_excess_samples_returns_each_segmentation_once(spark, path, model):
    texts = [*SHORT_TEXTS, "", None]
    docs_df = documents(spark, list(enumerate(texts))).coalesce(1)
    rows = collect_dicts(sample_segmentations(docs_df, path, samples=500))
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in rows if row["doc_id"] == doc_id]
        actual = {tuple(row["ids"]): math.exp(row["log_prob"]) for row in doc_rows}
        assert actual == pytest.approx(
            compute_segmentation_probabilities(model, text, 0.5)
        ) and len(actual) == len(doc_rows)
        assert {row["log_inclusion"] for row in doc_rows} == {0}


def test_sample_distribution_matches_sampling_without_replacement(spark, path, model):
    text, n_docs = "to the", 6_000
    exact_probs = compute_segmentation_probabilities(model, text, 0.15)
    docs_df = documents(spark, [(doc_id, text) for doc_id in range(n_docs)])
    frequencies = Counter()
    weights = defaultdict(float)
    for row in collect_dicts(
        sample_segmentations(docs_df, path, samples=3, sharpness=0.15)
    ):
        frequencies[row["rank"], tuple(row["ids"])] += 1 / n_docs
        weights[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / n_docs
        )

    def compute_rank_probability(rank: int, seg: tuple, probs: dict) -> float:
        if rank == 1:
            return probs[seg] / sum(probs.values())
        after_each_draw = (
            {key: probs[key] for key in probs if key != drawn}
            for drawn in probs
            if drawn != seg
        )
        return sum(
            (1 - sum(remaining.values()) / sum(probs.values()))
            * compute_rank_probability(rank - 1, seg, remaining)
            for remaining in after_each_draw
        )

    for seg, prob in exact_probs.items():
        for rank in (1, 2, 3):
            expected = compute_rank_probability(rank, seg, exact_probs)
            assert frequencies[rank, seg] == pytest.approx(
                expected, abs=4 * math.sqrt(expected / n_docs) + 1 / n_docs
            )
        assert weights[seg] == pytest.approx(prob, abs=0.012)


def test_samples_are_distinct_deterministic_and_round_trip(spark, path):
    rows = with_edge_case_rows(
        [
            generate_text(1, 50),
            generate_text(1, 50),
            generate_text(2, 100_000),
            "a" * 1_000_000,
        ]
    )
    docs_df = documents(spark, rows)
    samples_df = sample_segmentations(docs_df.coalesce(1), path)
    assert row_multiset(samples_df) == row_multiset(
        sample_segmentations(docs_df.repartition(3), path, lattice_bytes=1)
    )
    assert row_multiset(samples_df) != row_multiset(
        sample_segmentations(docs_df, path, seed=1)
    )

    segs_by_doc = defaultdict(set)
    for row in collect_dicts(decode_segmentations(samples_df, path)):
        assert row["round_trips"] and row["text"] == (dict(rows)[row["doc_id"]] or "")
        assert -math.inf < row["log_inclusion"] <= 0
        segs_by_doc[row["doc_id"]].add(tuple(row["ids"]))
    assert [len(segs_by_doc[doc_id]) for doc_id in range(4)] == [3] * 4 and segs_by_doc[
        0
    ] != segs_by_doc[1]
    processor = SentencePieceProcessor(model_file=path)
    assert {processor.decode(list(seg)) for seg in segs_by_doc[0]} == {rows[0][1]}


def test_handles_malformed_ids_and_empty_input(spark, path, model):
    ids_df = make_df(
        spark, [(None,), ([1, None, 2],), ([model.byte_ids[0xFF]],)], "ids array<int>"
    )
    assert row_multiset(decode_segmentations(ids_df, path), "text") == Counter(
        [(None,), ("",), ("�",)]
    )
    assert count_tokens(documents(spark, []), path).collect() == []
    assert sample_segmentations(documents(spark, []), path).collect() == []
