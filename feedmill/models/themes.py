"""Discover themes in tweets with a topic model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from feedmill.functions.text import distinct_tokens
from feedmill.functions.times import utc_day
from feedmill.models.term_mixture import (
    fit_mixture,
    in_blocks,
    predict_themes,
    build_theme_labels,
)
from feedmill.operators.evaluation import MeasuredFrame, materialize, measure
from feedmill.operators.joins import lookup_join

# Minimum document frequency for a term to be included in the vocabulary.
MIN_TWEETS = 5

# A term this many times as frequent in one language as in the others is a language marker. Unless
# these terms are removed, the model clusters tweets by language instead of by topic.
LANGUAGE_MARKER_RATIO = 4

_TWEET_NOISE_PATTERN = r"https?://\S+|@\w+|\ART\b"


def daily_themes(
    tweets: DataFrame,
    themes: int = 12,
    stop_word_share: float = 0.1,
    label_terms: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Return the distinct tweet count and share of the daily total for each UTC day and theme.

    Each tweet is assigned to its most likely `topic`, labelled with its highest-weighted
    `top_terms`. Terms in more than `stop_word_share` of a language's tweets are ignored. Tweets
    with no in-vocabulary terms are counted under a null topic, so each day's shares sum to 1.
    """
    cleaned_text = regexp_replace("text", _TWEET_NOISE_PATTERN, " ")
    documents = materialize(
        tweets.filter(col("id").isNotNull() & col("text").isNotNull())
        .groupBy("id", "text")
        .agg(
            utc_day(F.min("created_at")).alias("created_day"),
            coalesce(F.min("lang"), lit("")).alias("lang"),
        )
        .select("created_day", "lang", distinct_tokens(cleaned_text).alias("terms"))
        .withColumn("document", monotonically_increasing_id())
    )
    vocabulary = _build_vocabulary(documents, stop_word_share)
    # Count every tweet under the null topic, then subtract those that are assigned a theme.
    counts = documents.rows.groupBy("created_day").agg(
        lit(None).cast("int").alias("topic"),
        lit(None).cast("string").alias("top_terms"),
        count("*").alias("tweets"),
    )
    if vocabulary.row_count:
        theme_counts = _fit_and_count_themes(
            documents.rows, vocabulary, themes, label_terms, seed
        )
        adjustments = theme_counts.select(
            "created_day", lit(None), lit(None), -col("count")
        )
        counts = counts.union(theme_counts).union(adjustments)

    # Each day has one row per topic here, so the window partitions are small.
    day_total = F.sum("tweet_count").over(Window.partitionBy("created_day"))
    return (
        counts.groupBy("created_day", "topic", "top_terms")
        .agg(F.sum("tweets").alias("tweet_count"))
        .filter(col("tweet_count") > 0)
        .withColumn("share", col("tweet_count") / day_total)
    )


def _build_vocabulary(
    documents: MeasuredFrame, stop_word_share: float
) -> MeasuredFrame:
    """Build the vocabulary, excluding rare terms, stop words and language markers."""
    lang_counts = measure(
        documents.rows.groupBy("lang").agg(count("*").alias("lang_tweets"))
    )
    term_counts = (
        documents.rows.select("lang", explode("terms").alias("term"))
        .groupBy("term", "lang")
        .agg(count("*").alias("uses"))
    )
    is_stop_word = col("uses") > MIN_TWEETS + stop_word_share * col("lang_tweets")
    main_count = col("main.uses")
    main_tweets = col("main.lang_tweets")
    expected_elsewhere = main_count / main_tweets * (documents.row_count - main_tweets)
    is_lang_marker = expected_elsewhere > LANGUAGE_MARKER_RATIO * (
        col("tweets") - main_count + 1
    )
    terms = (
        lookup_join(term_counts, lang_counts, ["lang"])
        .groupBy("term")
        .agg(
            F.sum("uses").alias("tweets"),
            bool_or(is_stop_word).alias("is_stop_word"),
            F.max(struct("uses", "lang_tweets")).alias("main"),
        )
        .filter((col("tweets") >= MIN_TWEETS) & ~col("is_stop_word") & ~is_lang_marker)
    )
    return materialize(terms.select("term"))


def _fit_and_count_themes(
    documents: DataFrame,
    vocabulary: MeasuredFrame,
    themes: int,
    label_terms: int,
    seed: int,
) -> DataFrame:
    """Fit the model and count the documents with in-vocabulary terms by day and theme."""
    all_occurrences = documents.select(
        "document", "created_day", explode("terms").alias("term")
    )
    occurrences = materialize(
        lookup_join(all_occurrences, vocabulary, ["term"], "left_semi")
    )
    with in_blocks(occurrences) as blocks:
        model = fit_mixture(blocks, themes, seed)
        counts = predict_themes(blocks, model).groupBy("created_day", "theme").count()
        labelled = counts.join(build_theme_labels(model, label_terms), "theme")
        return materialize(
            labelled.select("created_day", "theme", "label", "count")
        ).rows
