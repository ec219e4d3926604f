"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm import plans
from feedmill.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from feedmill.llm.minhash_forest import MinHashForest
from feedmill.llm.shingles import jaccard_matrix, shingle_hashes
from tests.helpers import row_multiset, collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    generate_text,
    query_duckdb,
)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_jaccard_matrix_matches_set_based_reference():
    texts = [generate_text(seed, 1 + seed, vocabulary=2) for seed in range(40)]
    sets = [shingles(text) for text in texts]
    expected = [
        [len(left & right) / len(left | right) for right in sets[3:]]
        for left in sets[:9]
    ]
    assert (
        jaccard_matrix(pa.array(texts), 5, slice(9), slice(3, None)).tolist()
        == expected
    )


def test_measured_recall_matches_theoretical_recall_at_each_prefix_depth():
    forest, n_pairs = MinHashForest(trees=4), 1_500
    base_docs = [generate_text(seed, 54).split() for seed in range(n_pairs)]
    texts = pa.array([" ".join(words[:end]) for words in base_docs for end in (54, 44)])
    signatures = forest.signatures(*shingle_hashes(texts, 5))
    left_ids = 2 * np.arange(n_pairs)
    for depth in range(1, forest.height + 1):
        recall = (
            1
            - forest.count_unmatched(signatures, left_ids, left_ids + 1, depth)
            / n_pairs
        )
        assert recall == pytest.approx(forest.recall(0.8, depth), abs=0.04)
    assert list(forest.depths(0.8, 0.9)) == [3, 2, 1]
    with pytest.raises(ValueError, match="cannot reach"):
        list(forest.depths(0.8, 0.9999))


@pytest.mark.usefixtures("either_size")
def test_clusters_and_link_counts_match_brute_force(spark):
    base = generate_text(1, 150)
    words = generate_text(2, 400).split()
    shared_prefix = generate_text(3, 80)
    texts = [
        *(apply_random_edits(base, seed % 5, seed) for seed in range(120)),
        *(" ".join(words[start : start + 49]) for start in range(0, 150, 5)),
        *(" ".join(words[start : start + 49]) for start in range(200, 350, 6)),
        *(
            f"{shared_prefix} {generate_text(seed, seed - 99)}"
            for seed in range(100, 140)
        ),
        *(generate_text(seed, 30) for seed in range(200, 230)),
        *(
            apply_random_edits(generate_text(4, 30_000), n_edits, 0)
            for n_edits in (0, 300)
        ),
        *[base.upper().replace(" ", "\n"), "Word", "one two", "two one"],
        *EDGE_CASE_TEXTS * 2,
    ]
    ids = random.Random(1).sample(range(-500, 500), len(texts))
    sets = dict(zip(ids, map(shingles, texts)))
    pairs = [
        (left, right)
        for left, right in itertools.combinations(ids, 2)
        if 0
        < 4 * (len(sets[left]) + len(sets[right]))
        <= 9 * len(sets[left] & sets[right])
    ]
    rows = list(zip(ids, texts))
    corpus_df = documents(spark, [*rows, *rows[:5], (None, base)])
    clusters_df = cluster_near_duplicates(corpus_df, JaccardJoin(block_bytes=100_000))
    assert row_multiset(clusters_df) == Counter(
        (doc_id, degree, root, doc_id == root)
        for doc_id, (degree, root) in reference_components(ids, pairs).items()
    )


def test_retries_with_shorter_prefixes_when_measured_recall_is_low(spark, monkeypatch):
    depths = []
    shared_nodes = MinHashForest.shared_nodes
    monkeypatch.setattr(MinHashForest, "recall", lambda *_: 1.0)
    monkeypatch.setattr(
        MinHashForest,
        "shared_nodes",
        lambda *args: depths.append(args[2]) or shared_nodes(*args),
    )
    rows = [
        (seed, apply_random_edits(generate_text(1, 100), 1, seed)) for seed in range(60)
    ]
    join = JaccardJoin(recall=0.9, forest=MinHashForest(trees=3, height=6))
    actual = collect_dicts(cluster_near_duplicates(documents(spark, rows), join))
    assert sum(row["n_links"] for row in actual) >= join.recall * 60 * 59
    assert depths == [6, 5, 4]


def test_keeps_one_complete_row_per_cluster(spark):
    base = generate_text(1, 100)
    expected = [
        (1, apply_random_edits(base, 1, 0)),
        (4, generate_text(2, 100)),
        (5, None),
        (6, ""),
        (7, ""),
    ]
    extra = [
        (2, base),
        (3, base),
        (None, generate_text(3, 9)),
        *expected,
        (8, "either"),
        (8, "or"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, [*extra, *expected]))
    assert row_multiset(deduped_df.filter("doc_id != 8")) == row_multiset(
        documents(spark, expected)
    )
    assert deduped_df.filter("doc_id = 8").count() == 1


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_plan_matches_reference_sql(spark, sample_dir):
    actual = collect_dicts(plans.jaccard_classes(spark, sample_dir).orderBy("doc_id"))
    assert actual == query_duckdb(plans.get_plan_sql("jaccard_classes"), sample_dir)
