"""Predict a tweet's source (the app that posted it) from its text and language.

The model is a sparse naive Bayes classifier stored as a table. With thousands of sources and an
open vocabulary, MLlib's dense source-by-feature matrix would not fit on one machine. Only features
significantly associated with a source are retained, and prediction is a join against them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    when,
)

from feedmill.functions.text import distinct_tokens
from feedmill.operators.evaluation import materialize, measure
from feedmill.operators.joins import lookup_join
from feedmill.schemas import DOUBLE, STRING, columns
from feedmill.sources.tables import SnapshotTable

SOURCE_MODEL = columns(feature=STRING, source=STRING, evidence=DOUBLE, log_prior=DOUBLE)

# Selection thresholds for a (feature, source) pair: its count, its standard deviations above the
# expected count, and its share of the feature's total. MIN_SHARE caps a feature at 20 sources.
MIN_OCCURRENCES = 3
MIN_DEVIATIONS = 3.0
MIN_SHARE = 0.05

# Pseudocount added to each feature, distributed across sources according to the prior.
SMOOTHING_PSEUDOCOUNT = 20

# Present in every tweet. Provides the per-source tweet counts and the fallback prediction.
_BIAS_FEATURE = ""


def train_source_model(tweets: DataFrame, model: str) -> None:
    """Train on the `tweets` with a non-null source and overwrite the `model` table."""
    is_bias = col("feature") == _BIAS_FEATURE
    pair_counts = materialize(
        tweets.filter(col("source").isNotNull())
        .select("source", explode(_extract_features()).alias("feature"))
        .groupBy("feature", "source")
        .agg(count("*").alias("uses")),
        tweets=F.sum(when(is_bias, col("uses"))),
        commonest=max_by("source", when(is_bias, struct("uses", "source"))),
    )
    priors = pair_counts.rows.filter(is_bias).select(
        "source", (col("uses") / lit(pair_counts.totals["tweets"])).alias("prior")
    )
    feature_totals = (
        pair_counts.rows.groupBy("feature")
        .agg(F.sum("uses").alias("total"), F.max("uses").alias("most"))
        .filter(col("most") >= MIN_OCCURRENCES)
    )
    candidates = lookup_join(pair_counts.rows, measure(priors), ["source"])
    candidates = lookup_join(candidates, measure(feature_totals), ["feature"], "left")

    observed = col("uses")
    total = col("total")
    prior = col("prior")
    expected = total * prior
    is_significant = (
        (observed >= MIN_OCCURRENCES)
        & (observed >= MIN_SHARE * total)
        & (observed > expected + MIN_DEVIATIONS * sqrt(expected))
    )
    is_fallback = is_bias & (col("source") == lit(pair_counts.totals["commonest"]))
    # The odds ratio also accounts for the feature's evidence against all other sources.
    posterior = (observed + SMOOTHING_PSEUDOCOUNT * prior) / (
        total + SMOOTHING_PSEUDOCOUNT
    )
    odds_ratio = posterior / (1 - posterior) * (1 - prior) / prior
    evidence = when(is_fallback, 0.0).otherwise(log(odds_ratio))
    selected_features = candidates.filter(is_significant | is_fallback)
    SnapshotTable(tweets.sparkSession, model, SOURCE_MODEL).replace(
        selected_features.withColumns({"evidence": evidence, "log_prior": log(prior)})
    )


def predict_sources(tweets: DataFrame, model: str) -> DataFrame:
    """Return one row per tweet id with its `known_source`, if any, and its `predicted_source`."""
    weights = measure(SnapshotTable(tweets.sparkSession, model, SOURCE_MODEL).read())
    features = (
        tweets.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("source").alias("known_source"),
            F.min(struct("text", "lang")).alias("row"),
        )
        .select("id", "known_source", "row.*")
        .select("id", "known_source", explode(_extract_features()).alias("feature"))
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(F.max("log_prior") + F.sum("evidence"), 9)
    return (
        lookup_join(features, weights, ["feature"], "left")
        .groupBy("id", "known_source", "source")
        .agg(score.alias("score"))
        .groupBy("id", "known_source")
        .agg(max_by("source", struct("score", "source")).alias("predicted_source"))
    )


def _extract_features() -> Column:
    language = concat(lit("lang:"), coalesce("lang", lit("")))
    tokens = distinct_tokens(coalesce("text", lit("")))
    return concat(tokens, array(language, lit(_BIAS_FEATURE)))
