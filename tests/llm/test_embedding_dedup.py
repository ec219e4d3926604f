"""Tests for near-duplicate embedding detection against the full cosine similarity matrix."""

import math
from collections import Counter

import numpy as np
import pytest

from feedmill.llm import embedding_dedup
from feedmill.llm.embedding_dedup import GraphSearch, find_embedding_duplicates
from feedmill.llm.pruned_graph import range_search, robust_prune
from feedmill.operators.evaluation import materialize
from tests.helpers import row_multiset, collect_dicts, make_df
from tests.llm.corpus import reference_components, with_conflicting_columns


def generate_vectors_with_duplicates(n_base: int, cluster_size: int) -> np.ndarray:
    """Generate random unit vectors, near duplicates (cosine ~0.9), a dense cluster and copies."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(n_base, 32))
    near_dups = base[: n_base // 2] + 0.45 * rng.normal(size=(n_base // 2, 32))
    vectors = np.vstack(
        [
            base,
            near_dups,
            base[-1] + 0.1 * rng.normal(size=(cluster_size, 32)),
            near_dups[:20],
        ]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_sparse_near_duplicates(n_base: int, n_pairs: int) -> np.ndarray:
    """Generate random unit vectors, then near duplicates (cosine 0.905) of the first `n_pairs`."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(n_base, 64))
    orthogonal = rng.normal(size=(n_pairs, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base[:n_pairs]).sum(axis=1, keepdims=True) * base[
        :n_pairs
    ]
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.vstack(
        [base, 0.905 * base[:n_pairs] + math.sqrt(1 - 0.905**2) * orthogonal]
    )


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def test_pruned_graph_is_sparse_and_range_search_finds_entire_clusters():
    vectors = generate_vectors_with_duplicates(400, 300)
    edges = robust_prune(vectors, 16, 1.2)
    assert edges.sum(axis=1).max() <= 16 and not edges.diagonal().any()
    similarities = vectors @ vectors.T
    matches = range_search(vectors, edges, vectors, 0.9, beam=8)
    assert (
        matches[similarities >= 0.9].all() and not matches[similarities < 0.899].any()
    )


def test_search_retries_when_audited_recall_is_low(spark, monkeypatch):
    audits = []
    original_audit = embedding_dedup._audit
    monkeypatch.setattr(
        embedding_dedup,
        "_audit",
        lambda *args: audits.append(original_audit(*args)) or audits[-1],
    )
    vectors = generate_vectors_with_duplicates(600, 450)
    search = GraphSearch(shard_size=150, overlap=1, fanout=5, recall=0.9)
    actual = collect_dicts(
        find_embedding_duplicates(
            create_embeddings_df(spark, list(enumerate(vectors.tolist()))), search
        )
    )
    assert audits[0] < 0.9 <= audits[-1] == actual[0]["recall"]

    pairs = np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1)).tolist()
    expected = reference_components(list(range(len(vectors))), pairs)
    assert sorted(row["vec_id"] for row in actual) == list(expected)
    recalls = []
    for row in actual:
        degree, root = expected[row["vec_id"]]
        assert row["n_links"] <= degree and expected[row["component_id"]][1] == root
        assert degree < 100 or (row["n_links"], row["component_id"]) == (degree, root)
        recalls += [row["n_links"] / degree] if degree else []
    assert np.mean(recalls) >= 0.9


def test_finds_rare_duplicates_outside_initial_audit_sample(spark):
    rows = list(enumerate(generate_sparse_near_duplicates(1_000, 19).tolist()))
    search = GraphSearch(shard_size=150, overlap=1, audit_size=1)
    actual = collect_dicts(
        find_embedding_duplicates(create_embeddings_df(spark, rows), search)
    )
    dropped = {row["vec_id"]: row["component_id"] for row in actual if not row["kept"]}
    assert dropped == {1_000 + base_id: base_id for base_id in range(19)}


def test_audit_sample_scales_with_table_and_counts_links_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_BYTES_PER_AUDIT_BLOCK", 60_000)
    rows = [
        (vec_id, 2, vector)
        for vec_id, vector in enumerate(
            generate_sparse_near_duplicates(1_000, 1_000).tolist()
        )
    ]
    distinct_vectors = materialize(
        make_df(spark, rows, "id bigint, copies bigint, vector array<double>")
    )
    link_counts = embedding_dedup._compute_exact_link_counts(
        distinct_vectors, GraphSearch(audit_size=5, audit_linked=1)
    )
    assert 70 < link_counts.row_count < 130 and row_multiset(
        link_counts.rows, "exact"
    ) == {(2,): link_counts.row_count}


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    angle = math.acos(0.9)
    chain = [
        [math.cos(theta), math.sin(theta)]
        for theta in (0, angle - 1e-9, 2 * angle, 3 * angle - 1e-9)
    ]
    valid = [*chain, [1e300, 0.0], [1e-300, 0.0], [1.0, 0.0, 0.0], [1.0, 0.0, 0.0]]
    rows = [
        *enumerate(valid),
        *enumerate(invalid, 100),
        (0, chain[0]),
        (None, chain[0]),
    ]
    pairs = [(0, 1), (2, 3), (0, 4), (0, 5), (4, 5), (1, 4), (1, 5), (6, 7)]
    expected = reference_components([vec_id for vec_id, _ in rows[:-2]], pairs)
    assert row_multiset(
        find_embedding_duplicates(create_embeddings_df(spark, rows))
    ) == Counter(
        (vec_id, degree, root, vec_id == root, 1.0)
        for vec_id, (degree, root) in expected.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(create_embeddings_df(spark, [])).collect() == []


def test_unreachable_recall_target_raises(spark):
    with pytest.raises(RuntimeError, match="did not reach"):
        find_embedding_duplicates(
            create_embeddings_df(spark, []), GraphSearch(recall=1.1, attempts=1)
        )
