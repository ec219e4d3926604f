"""Quality rules, evaluated as a cascade that short-circuits on a document's first rejection.

Each rule's cost and selectivity are profiled on a sample, and rules with the most rejections per
unit of cost run first. The order affects performance but never which documents are kept.
All rules are Spark expressions: no Python runs on the executors and no documents are shuffled.

Null text is treated as empty, which the default rules reject as too short. Each row is evaluated
independently on its full text, so null ids and duplicate rows need no special handling.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    java_method,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from feedmill.llm.tasks import sanitize_text
from feedmill.llm.text_measures import METRICS
from feedmill.operators.evaluation import with_column_once

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """A rejection predicate over `text` and the `METRICS`, keyed by name. A null result passes."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


class RuleObservation(NamedTuple):
    """Count and total per-rule runtime for sampled documents rejected by the same set of rules."""

    rejected_by: frozenset[str]
    documents: int
    nanoseconds: Mapping[str, int]


TOO_SHORT = Rule("too_short", lambda doc: doc["n_words"] < 10)
REPETITIVE = Rule(
    "repetitive", lambda doc: 100 * doc["n_repeat_words"] > 20 * doc["n_words"]
)

# The thresholds allow for short, valid texts that repeat a line or contain a few numbers.
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbol_heavy", lambda doc: 10 * doc["n_symbols"] > doc["n_words"]),
    Rule("repeated_lines", lambda doc: 10 * (doc["n_dup_lines"] - 2) > doc["n_words"]),
    Rule(
        "odd_word_length",
        lambda doc: ~try_divide(doc["word_chars"], doc["n_words"]).between(2, 15),
    ),
    Rule("few_letters", lambda doc: 3 * doc["n_letterless_words"] > 2 * doc["n_words"]),
    Rule("shouting", lambda doc: 2 * doc["n_capitals"] > length(doc["text"])),
    Rule("garbled", lambda doc: 20 * doc["n_garbled"] > length(doc["text"])),
)


def evaluate_documents(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = ("n_words",),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return `doc_id`, the metrics named in `report`, `kept` and `rejected_by` for each row.

    Reported metrics are computed once per document; the rest only when a rule that needs them is
    evaluated. `rejected_by` is the first rule to reject the document, so if several would, it
    depends on the profiled rule order.
    """
    ordered_rules = order_rules(
        rules, profile_rules(documents, rules, report, sample_rows)
    )
    metrics_df, doc = _with_metrics(documents.select("doc_id", "text"), report)
    report_columns = [doc[name].alias(name) for name in report]
    evaluated_df = metrics_df.select(
        "doc_id",
        *report_columns,
        _first_rejection_reason(ordered_rules, doc).alias("rejected_by"),
    )
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


def filter_documents(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    precomputed = ["n_words"]
    ordered_rules = order_rules(
        rules, profile_rules(documents, rules, precomputed, sample_rows)
    )
    metrics_df, doc = _with_metrics(documents, precomputed)
    return metrics_df.filter(_first_rejection_reason(ordered_rules, doc).isNull()).drop(
        metrics_df.columns[-1]
    )


def profile_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    precomputed: Sequence[str],
    sample_rows: int,
) -> list[RuleObservation]:
    """Evaluate and time every rule on about `sample_rows` documents.

    Timings exclude the cost of the `precomputed` metrics.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample_df, doc = _with_metrics(
        documents.select("text").sample(fraction, seed=0), precomputed
    )

    # Array elements are evaluated in order, so each rule runs between two JVM timestamps.
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")
    readings = [nano_time]
    for rule in rules:
        readings += [when(rule.rejects(doc), 1).otherwise(0).cast("bigint"), nano_time]
    timed_df = with_column_once(sample_df, "readings", array(*readings))

    def get_reading(index: int) -> Column:
        return col("readings")[index]

    outcome_indices = range(1, 2 * len(rules), 2)
    stats_df = timed_df.groupBy(array(*map(get_reading, outcome_indices))).agg(
        F.count("*"),
        array(
            *(F.sum(get_reading(i + 1) - get_reading(i - 1)) for i in outcome_indices)
        ),
    )
    rule_names = [rule.name for rule in rules]
    return [
        RuleObservation(
            frozenset(name for name, rejected in zip(rule_names, outcomes) if rejected),
            count,
            dict(zip(rule_names, durations_ns)),
        )
        for outcomes, count, durations_ns in stats_df.collect()
    ]


def order_rules(
    rules: Sequence[Rule], observations: Sequence[RuleObservation]
) -> list[Rule]:
    """Order rules greedily by rejections per unit of cost on documents that pass earlier rules."""
    pending_rules, ordered_rules, passing = list(rules), [], list(observations)

    def rejections_per_cost(rule: Rule) -> float:
        rejections = sum(
            group.documents for group in passing if rule.name in group.rejected_by
        )
        cost = sum(group.nanoseconds[rule.name] for group in passing)
        # Smooth by 0.5 so that rules with no rejections in the sample are ordered by cost.
        return (rejections + 0.5) / max(cost, 1)

    while pending_rules:
        best_rule = max(pending_rules, key=rejections_per_cost)
        pending_rules.remove(best_rule)
        ordered_rules.append(best_rule)
        passing = [
            group for group in passing if best_rule.name not in group.rejected_by
        ]
    return ordered_rules


def _with_metrics(
    df: DataFrame, precomputed: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Append the `precomputed` metrics as a struct column, and also return the rule inputs by name.

    All other metrics remain unevaluated expressions.
    """
    text = sanitize_text()
    metrics = {name: metric(text).cast("bigint") for name, metric in METRICS.items()}
    temp_column = "measures" + "_" * max(map(len, df.columns))
    df = with_column_once(
        df, temp_column, struct(*(metrics[name].alias(name) for name in precomputed))
    )
    return df, {
        **metrics,
        **{name: col(temp_column)[name] for name in precomputed},
        "text": text,
    }


def _first_rejection_reason(rules: Sequence[Rule], doc: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that rejects the document, or null if none does.

    `coalesce` short-circuits, so later rules are not evaluated.
    """
    reasons = [when(rule.rejects(doc), lit(rule.name)) for rule in rules]
    return coalesce(*reasons, lit(None).cast("string"))
