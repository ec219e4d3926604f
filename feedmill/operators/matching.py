"""Match tweets against keyword rules and rule expressions."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    col,
    explode,
    explode_outer,
    length,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.functions.rules import (
    STEPS_SCHEMA,
    RuleError,
    compile_rule,
    is_plain_keyword,
    evaluate_steps,
    steps_literal,
    tweet_anchors,
    tweet_features,
    tweet_views,
)
from feedmill.functions.text import distinct_tokens, contains_all_terms, matches_keyword
from feedmill.functions.times import DAY, MICROS_PER_SECOND
from feedmill.operators.evaluation import MeasuredFrame, measure, with_column_once
from feedmill.operators.joins import lookup_join
from feedmill.operators.ordering import with_exclusive_running_aggregate, latest_per_key
from feedmill.sources.shipping import ship_package


def filter_by_rule(responses: DataFrame, rule: str) -> DataFrame:
    """Return the feed responses whose tweet matches `rule`, a keyword or rule expression.

    Keep-alives and errors have no tweet. A plain keyword filters out most texts before tokenizing.
    """
    if is_plain_keyword(rule):
        return responses.where(matches_keyword("data.text", rule))
    is_match = evaluate_steps(steps_literal(rule), col("views"))
    return _with_features(responses).where(is_match).select(*responses.columns)


def compile_expressions(expressions: DataFrame) -> DataFrame:
    """Compile each rule's `expression` to `anchors` and `steps`, or set `reason` if it is invalid."""
    schema = f"rule_id long, expression string, anchors array<string>, steps {STEPS_SCHEMA}, reason string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules = batch.to_pylist()
            for rule in rules:
                try:
                    rule |= compile_rule(rule["expression"])._asdict()
                except RuleError as error:
                    rule["reason"] = str(error)
            yield pa.RecordBatch.from_pylist(rules, arrow_schema)

    ship_package(expressions.sparkSession)
    return expressions.select("rule_id", "expression").mapInArrow(
        compile_batches, schema
    )


def build_expression_index(compiled_rules: DataFrame) -> MeasuredFrame:
    """Build an inverted index of the valid rules, with one row per rule and anchor."""
    return measure(
        compiled_rules.select(
            "rule_id", "anchors", "steps", explode("anchors").alias("anchor")
        )
    )


def match_expressions(responses: DataFrame, index: MeasuredFrame) -> DataFrame:
    """Return one row per feed response and `rule_id` that its tweet matches.

    Features are extracted once per tweet, and only rules sharing an anchor with it are evaluated.
    """
    tweets = with_column_once(
        _with_features(responses), "offered", tweet_anchors(col("features"))
    )
    candidates = lookup_join(
        tweets.withColumn("anchor", explode_outer("offered")), index, ["anchor"]
    )
    # A tweet can join to a rule on several anchors. Deduplicate by keeping only the first.
    is_first_anchor = col("anchor") == array_intersect("anchors", "offered")[0]
    is_match = ((size("anchors") == 1) | is_first_anchor) & evaluate_steps(
        col("steps"), col("views")
    )
    matches = with_column_once(candidates, "is_match", is_match).where("is_match")
    return matches.select(*responses.columns, "rule_id")


def keyword_terms(keyword: Column | str) -> Column:
    """Return a keyword's sorted distinct tokens. Keywords with equal terms match the same tweets."""
    return sort_array(distinct_tokens(keyword))


def build_rule_index(rules: DataFrame) -> MeasuredFrame:
    """Index rules with non-empty `terms` by `anchor`: their longest, and likely rarest, term."""
    terms_with_length = transform(
        "terms", lambda term: struct(length(term), term.alias("term"))
    )
    anchored_rules = rules.withColumn("anchor", array_max(terms_with_length)["term"])
    return measure(anchored_rules.where(size("terms") > 0))


def match_rules(tweets: DataFrame, index: MeasuredFrame) -> DataFrame:
    """Return one row per tweet and rule whose `terms` are all in the tweet's distinct `tokens`.

    A tweet is joined only to rules anchored on one of its tokens, so its cost does not grow with
    the total number of rules.
    """
    candidates = lookup_join(
        tweets.withColumn("anchor", explode_outer("tokens")), index, ["anchor"]
    )
    return candidates.where(
        (size("terms") == 1) | contains_all_terms("tokens", "terms")
    ).drop("anchor")


def rule_validity_periods(rules: DataFrame) -> DataFrame:
    """Return every rule that took effect, valid from `added_at` to `replaced_at` (null if current).

    A new rule replaces all earlier ones; ties on `added_at` go to the highest `rule_id`.
    """
    return with_exclusive_running_aggregate(
        latest_per_key(rules, ["added_at"], ["rule_id"], ["rule_id", "keyword"]),
        "replaced_at",
        F.min,
        col("added_at"),
        position=-unix_micros("added_at"),
        block_sizes=[DAY * MICROS_PER_SECOND],
    )


def _with_features(responses: DataFrame) -> DataFrame:
    """Keep responses with a tweet, adding its `features` and the `views` used to evaluate rules."""
    tweets = responses.where(col("data").isNotNull())
    tweets = with_column_once(tweets, "features", tweet_features(col("data")))
    return with_column_once(tweets, "views", tweet_views(col("features")))
