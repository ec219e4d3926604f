"""Tests for cross-entropy difference against leave-one-out reference language models."""

import itertools
import math
import random
import re
from collections import Counter

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit

from feedmill.llm import plans
from feedmill.llm.cross_entropy import cross_entropy_difference
from tests.helpers import collect_dicts, read_rows
from tests.llm.corpus import documents, generate_text, with_edge_case_rows

BOUNDARY, UNKNOWN = " ", "  "


def compute_reference_losses(
    texts: list[str | None], in_target: list[bool], prior: float
) -> list[tuple]:
    lowercased = (pc.utf8_lower(text or "").as_py() for text in texts)
    words = [[*re.findall(r"[^ \t-\r]+", text), BOUNDARY] for text in lowercased]
    target_counts = Counter(itertools.chain(*itertools.compress(words, in_target)))
    vocabulary = {word for word, count in target_counts.items() if count >= 2} | {
        UNKNOWN
    }
    tokens = [
        [word if word in vocabulary else UNKNOWN for word in doc] for doc in words
    ]
    doc_bigrams = [Counter(itertools.pairwise([doc[-1], *doc])) for doc in tokens]
    doc_unigrams = [Counter(doc) for doc in tokens]

    def loss(held_out: int, train_mask: list[bool]) -> float:
        train_ids = [
            i for i, included in enumerate(train_mask) if included and i != held_out
        ]
        bigrams, unigrams = (
            sum((counts[i] for i in train_ids), Counter())
            for counts in (doc_bigrams, doc_unigrams)
        )
        bits = 0.0
        for (prev_word, word), count in doc_bigrams[held_out].items():
            unigram_prob = (unigrams[word] + 1) / (unigrams.total() + len(vocabulary))
            bits -= count * math.log2(
                (bigrams[prev_word, word] + prior * unigram_prob)
                / (unigrams[prev_word] + prior)
            )
        return bits / len(tokens[held_out])

    in_background = [True] * len(texts)
    return [
        (len(doc), loss(i, in_target), loss(i, in_background))
        for i, doc in enumerate(tokens)
    ]


@pytest.mark.parametrize("chunk_bytes", [40_000, 10**9])
def test_losses_match_reference_models(spark, chunk_bytes):
    texts = [
        generate_text(seed, 5 + 3 * seed, vocabulary=10 + 9 * seed)
        for seed in range(30)
    ]
    rows = with_edge_case_rows([*texts, generate_text(0, 100_000, vocabulary=20)])
    in_target = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    expected = dict(
        zip(
            (doc_id for doc_id, _ in rows),
            compute_reference_losses([text for _, text in rows], in_target, 7),
        )
    )
    corpus_df = documents(spark, rows)
    is_target = col("doc_id") % 3 == 0
    actual = collect_dicts(
        cross_entropy_difference(
            corpus_df, is_target, prior_weight=7, chunk_bytes=chunk_bytes
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        losses = row["n_tokens"], row["target_loss"], row["background_loss"]
        assert losses == pytest.approx(expected[row["doc_id"]])
        assert row["score"] == row["target_loss"] - row["background_loss"]


def test_word_order_alone_distinguishes_held_out_target_documents(spark):
    def generate_sequence(seed: int, step: int) -> str:
        start = random.Random(seed).randrange(50)
        return " ".join(f"w{(start + step * position) % 50}" for position in range(40))

    rows = [
        (doc_id, generate_sequence(doc_id, 1 if doc_id < 200 else -1))
        for doc_id in range(400)
    ]
    actual = collect_dicts(
        cross_entropy_difference(documents(spark, rows), col("doc_id") < 100)
    )
    scores = [row["score"] for row in sorted(actual, key=lambda row: row["doc_id"])]
    assert max(scores[100:200]) < min(scores[200:])


def test_empty_target_scores_zero_and_empty_input_returns_no_rows(spark):
    actual = collect_dicts(
        cross_entropy_difference(
            documents(spark, with_edge_case_rows(["a b"])), lit(False)
        )
    )
    assert [row["score"] for row in actual] == pytest.approx([0] * len(actual))
    assert cross_entropy_difference(documents(spark, []), lit(True)).collect() == []


def test_plan_scores_every_document_and_shuffles_texts_once(spark, sample_dir, capsys):
    scores_df = plans.cross_entropy_scores(spark, sample_dir)
    ids = [row["doc_id"] for row in read_rows(f"{sample_dir}/documents.parquet")]
    assert sorted(row.doc_id for row in scores_df.collect()) == sorted(ids)
    scores_df.explain()
    assert re.search(
        r"ReusedExchange \[chunk#\w+, doc_id#\w+, text", capsys.readouterr().out
    )
