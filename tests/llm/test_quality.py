"""Tests for quality metrics against a Python reference, rule ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, length, lit

from feedmill.llm import plans
from feedmill.llm.quality import (
    REPETITIVE,
    TOO_SHORT,
    RuleObservation,
    Rule,
    filter_documents,
    evaluate_documents,
    profile_rules,
    order_rules,
)
from tests.helpers import row_multiset, collect_dicts, read_rows
from tests.llm.corpus import documents, generate_text, query_duckdb, with_edge_case_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic low-quality texts, each designed to violate one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repetitive": f"{generate_text(2, 20)} {generate_text(3, 40)} {generate_text(2, 20)}",
    "symbol_heavy": generate_text(4, 50).replace(" ", "# "),
    "repeated_lines": generate_text(5, 50).replace(" ", "\nmenu\n"),
    "odd_word_length": generate_text(6, 50).replace(" ", "x" * 20 + " "),
    "few_letters": " ".join(map(str, range(100, 150))),
    "shouting": generate_text(7, 50).upper(),
    "garbled": generate_text(8, 50).replace(" ", "� "),
}


def compute_reference_metrics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "b ", "ab ", "#\n", "\n", " \n", "\U0001f680\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    rows = with_edge_case_rows(
        [*texts, "a a a a a", "a a a a a a", generate_text(0, 200_000, vocabulary=12)]
    )
    evaluated_df = evaluate_documents(
        documents(spark, rows), report=METRIC_COLUMNS, sample_rows=50
    )
    assert row_multiset(evaluated_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_its_violation_and_clean_rows_are_unchanged(spark):
    clean_rows = [
        (-1, generate_text(9, 10)),
        (-2, generate_text(10, 400)),
        (-2, generate_text(10, 400)),
        (None, generate_text(11, 30)),
    ]
    docs_df = documents(spark, [*enumerate(LOW_QUALITY_TEXTS.values()), *clean_rows])
    rejected_df = evaluate_documents(docs_df).filter(~col("kept"))
    assert row_multiset(rejected_df, "doc_id", "rejected_by") == Counter(
        enumerate(LOW_QUALITY_TEXTS)
    )
    assert row_multiset(filter_documents(docs_df)) == row_multiset(
        documents(spark, clean_rows)
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        Rule(name, lambda doc: lit(False))
        for name in ("dear", "shadowed", "rare", "cheap")
    ]
    costs = {"dear": 1_000, "shadowed": 2, "rare": 3, "cheap": 1}

    def make_observation(count: int, *rejected_by: str) -> RuleObservation:
        return RuleObservation(
            frozenset(rejected_by), count, {name: count * costs[name] for name in costs}
        )

    observations = [
        make_observation(50, "cheap", "shadowed", "dear"),
        make_observation(5, "rare"),
        make_observation(45, "dear"),
        make_observation(99),
    ]
    order = [rule.name for rule in order_rules(rules, observations)]
    assert order == ["cheap", "rare", "shadowed", "dear"]


def test_profiling_distinguishes_expensive_and_cheap_rules(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 5_000, 3) if doc_id % 2 else "")
            for doc_id in range(40)
        ],
    )
    observations = profile_rules(docs_df, [REPETITIVE, TOO_SHORT], ["n_words"], 100)
    assert {
        (*observation.rejected_by, observation.documents)
        for observation in observations
    } == {
        ("repetitive", 20),
        ("too_short", 20),
    }
    assert order_rules([REPETITIVE, TOO_SHORT], observations) == [TOO_SHORT, REPETITIVE]


def test_rules_short_circuit_after_first_rejection(spark):
    fails_without_words = Rule(
        "fragile", lambda doc: length(doc["text"]) / doc["n_words"] > 99
    )
    docs_df = documents(spark, [(1, ""), (2, generate_text(1, 20))])
    filtered_df = filter_documents(
        docs_df, [TOO_SHORT, fails_without_words], sample_rows=0
    )
    assert row_multiset(filtered_df, "doc_id") == {(2,): 1}


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(documents(spark, [])).isEmpty()
    assert filter_documents(documents(spark, [])).isEmpty()


def test_plan_avoids_udfs_and_shuffles_and_matches_sql_and_labels(
    spark, sample_dir, capsys
):
    verdicts_df = plans.quality_verdicts(spark, sample_dir)
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    rows = sorted(collect_dicts(verdicts_df), key=lambda row: row["doc_id"])
    assert rows == query_duckdb(plans.get_plan_sql("quality_verdicts"), sample_dir)
    predictions = {row["doc_id"]: row["kept"] for row in rows if not row["base_failed"]}
    labels = [
        row
        for row in read_rows(f"{sample_dir}/labels.parquet")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)
