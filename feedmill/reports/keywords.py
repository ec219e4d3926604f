"""Keyword rule backtesting, keyword suggestions and term frequency reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    asc,
    call_function,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
)

from feedmill.functions.text import distinct_tokens, tokenize
from feedmill.functions.times import MINUTE, period_number, utc_day
from feedmill.operators.evaluation import (
    MeasuredFrame,
    materialize,
    measure,
    with_column_once,
)
from feedmill.operators.joins import lookup_join
from feedmill.operators.matching import keyword_terms, match_rules, build_rule_index
from feedmill.operators.ordering import top_per_group

# Sentinel token that matches every tweet. It cannot collide because real tokens are never empty.
_ANY = ""

# At this sketch size, the count error is at most 3.5 / 16,384 of all occurrences.
_TRACKED_TOKENS = 10_000
_SKETCH_GROUPS = 256


def backtest_rules(tweets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's distinct matching tweet count, number of active days and peak minute."""
    rules = _with_search_key(rules)
    texts = tweets.dropna(subset=["id", "created_at", "text"]).select(
        "id",
        period_number("created_at", MINUTE).alias("minute"),
        distinct_tokens("text").alias("tokens"),
    )
    # Count each match under its own minute and under a null minute that holds the rule's total.
    per_minute = (
        match_rules(texts, _build_search_index(rules))
        .select("search", "id", explode(array("minute", lit(None))).alias("minute"))
        .groupBy("search", "minute")
        .agg(count_distinct("id").alias("tweets"))
    )
    minute_start = timestamp_seconds(col("minute") * MINUTE)
    is_minute_row = col("minute").isNotNull()
    peak_sort_key = when(is_minute_row, struct("tweets", -col("minute")))
    volumes = per_minute.groupBy("search").agg(
        F.max("tweets").alias("tweet_count"),
        count_distinct(utc_day(minute_start)).alias("active_days"),
        F.max(when(is_minute_row, col("tweets"))).alias("peak_count"),
        max_by(minute_start, peak_sort_key).alias("peak_minute"),
    )
    count_cols = ["tweet_count", "active_days", "peak_count"]
    return (
        rules.join(volumes, "search", "left")
        .fillna(0, count_cols)
        .select("rule_id", "keyword", *count_cols, "peak_minute")
    )


def suggest_keywords(
    tweets: DataFrame, rules: DataFrame, places: int = 10, min_together: int = 3
) -> DataFrame:
    """Suggest new tokens for each rule, ranked by the Jaccard similarity of their tweet sets."""
    rules = _with_search_key(rules).select("rule_id", "terms", "search")
    sentinel = array(lit(_ANY))
    texts = tweets.select("id", "text").dropna().distinct()
    texts = with_column_once(texts, "tokens", concat(distinct_tokens("text"), sentinel))
    # The catch-all search and sentinel token match every tweet, so the same pass also computes
    # the tweet totals per token and per search.
    catch_all = rules.withColumns({"terms": sentinel, "search": lit(_ANY)})
    pair_counts = materialize(
        match_rules(texts, _build_search_index(rules.union(catch_all)))
        .select("search", explode("tokens").alias("token"))
        .groupBy("search", "token")
        .agg(count("*").alias("together"))
        .filter(col("together") >= min_together)
    ).rows
    token_totals = pair_counts.filter(col("search") == _ANY).select(
        "token", col("together").alias("token_tweets")
    )
    search_totals = pair_counts.filter(col("token") == _ANY).select(
        "search", col("together").alias("rule_tweets")
    )
    candidates = pair_counts.filter((col("search") != _ANY) & (col("token") != _ANY))
    candidates = lookup_join(candidates, measure(token_totals), ["token"])
    union_size = col("rule_tweets") + col("token_tweets") - col("together")
    scored = (
        lookup_join(
            candidates, materialize(rules.join(search_totals, "search")), ["search"]
        )
        .filter(~array_contains("terms", col("token")))
        .select(
            "rule_id",
            "token",
            "together",
            (col("together") / union_size).alias("overlap"),
        )
    )
    top_tokens = top_per_group(
        scored, ["rule_id"], [desc("overlap"), asc("token")], places
    )
    return top_tokens.select("rule_id", "place", "token", "together", "overlap")


def frequent_terms(tweets: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the tokens estimated to make up at least `min_share` of a language's occurrences.

    Each task builds a frequent-items sketch per language, so shuffle size does not grow with the
    vocabulary. Sketches are merged in two stages so that no task merges all of a language's.
    """
    top_k = int(1 / min_share) + 1
    occurrences = tweets.select(
        "lang",
        pmod(spark_partition_id(), lit(_SKETCH_GROUPS)).alias("sketch_group"),
        explode(tokenize("text")).alias("token"),
    )
    sketch = call_function(
        "approx_top_k_accumulate", col("token"), lit(_TRACKED_TOKENS)
    )
    merged = call_function("approx_top_k_combine", col("sketch"), lit(_TRACKED_TOKENS))
    top_tokens = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        occurrences.groupBy("lang", "sketch_group")
        .agg(sketch.alias("sketch"), count("*").alias("total_tokens"))
        .groupBy("lang")
        .agg(merged.alias("sketch"), F.sum("total_tokens").alias("total_tokens"))
        .select(
            "lang", inline(top_tokens).alias("token", "occurrences"), "total_tokens"
        )
        .filter(col("occurrences") >= min_share * col("total_tokens"))
    )


def _with_search_key(rules: DataFrame) -> DataFrame:
    """Add `terms` and their space-joined key `search`, so equivalent rules are evaluated once."""
    terms = keyword_terms("keyword")
    return rules.withColumns({"terms": terms, "search": array_join(terms, " ")})


def _build_search_index(rules: DataFrame) -> MeasuredFrame:
    return build_rule_index(rules.select("terms", "search").distinct())
