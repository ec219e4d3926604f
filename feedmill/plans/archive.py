"""Plans over the raw tweet table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit

from feedmill.jobs import (
    current_tweets,
    distinct_sketches,
    raw_table,
    staged_loads,
    topic_repair,
)
from feedmill.models import source_classifier, themes, volume_forecast
from feedmill.plans.inputs import ARCHIVE, DELIVERIES, QUOTES, RULES
from feedmill.reports import cashtags, hashtags, keywords, retweets, tweets
from feedmill.schemas import RAW_TWEET
from feedmill.sources.scratch import create_scratch_folder
from feedmill.sources.tables import AppendTable
from feedmill.sources.topics import FolderTopic

TRAINING_END = datetime.datetime(2023, 4, 14, tzinfo=datetime.UTC)
FORECAST_START = datetime.datetime(2023, 4, 20, tzinfo=datetime.UTC)


def append_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery backlog to a copy of the raw table and return its growth per day."""
    output_dir = create_scratch_folder(spark, "append")
    archive = ARCHIVE.read(spark, data_dir)
    AppendTable(spark, f"{output_dir}/table", RAW_TWEET).append(archive)
    backlog = DELIVERIES.read(spark, data_dir)
    updated = raw_table.append_backlog(
        backlog, f"{output_dir}/table", f"{output_dir}/dead_letters"
    )
    return tweets.daily_change(archive, updated).drop("conflicting_ids")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the raw table by day; return the daily changes and id conflicts."""
    archive = ARCHIVE.read(spark, data_dir)
    compacted = raw_table.compact_tweets(
        archive, f"{create_scratch_folder(spark, 'compact')}/table"
    )
    return tweets.daily_change(archive, compacted).drop("distinct_ids")


def tweet_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the raw table by tweet id, upsert the deliveries and return the result."""
    output_dir = create_scratch_folder(spark, "upsert")
    table_path = f"{output_dir}/table"
    current_tweets.seed_keyed_tweets(
        ARCHIVE.read(spark, data_dir), table_path, f"{output_dir}/rows_without_id"
    )
    backlog = DELIVERIES.read(spark, data_dir)
    merged = current_tweets.upsert_tweets(
        backlog, table_path, f"{output_dir}/dead_letters"
    )
    return merged.select(*RAW_TWEET.names, "outcome")


def latest_tweet_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the latest version of each tweet."""
    table_path = f"{create_scratch_folder(spark, 'latest')}/table"
    return current_tweets.write_latest_versions(
        ARCHIVE.read(spark, data_dir), table_path
    )


def replay_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw table into a topic and return each message's tweet id and payload text."""
    topic_path = f"{create_scratch_folder(spark, 'replay')}/topic"
    topic_repair.replay_tweets(ARCHIVE.read(spark, data_dir), topic_path)
    payload = col("payload").cast("string")
    tweet_id = get_json_object(payload, "$.id").cast("bigint")
    return (
        FolderTopic(spark, topic_path)
        .read()
        .select(tweet_id.alias("id"), payload.alias("payload"))
    )


def tweet_csv_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw table losslessly through staged CSV files and return the copy."""
    output_dir = create_scratch_folder(spark, "tweet-csv")
    return staged_loads.load_tweets(
        ARCHIVE.read(spark, data_dir),
        f"{output_dir}/table",
        f"{output_dir}/staging",
        retry_delay_seconds=0,
    )


def edit_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all versions of each edited tweet together."""
    return tweets.version_families(ARCHIVE.read(spark, data_dir))


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace retweets back to their original tweets."""
    return retweets.retweet_cascades(ARCHIVE.read(spark, data_dir))


def source_language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets by source, by language, by both and overall."""
    return tweets.totals_by_source_and_language(ARCHIVE.read(spark, data_dir))


def approx_distinct_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily id sketches and use them to estimate distinct tweet counts by day and month."""
    table_path = f"{create_scratch_folder(spark, 'sketches')}/table"
    sketches = distinct_sketches.write_daily_sketches(
        ARCHIVE.read(spark, data_dir), table_path
    )
    return distinct_sketches.estimate_distinct(sketches)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each language's most frequent tokens with bounded error."""
    return keywords.frequent_terms(ARCHIVE.read(spark, data_dir))


def keyword_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each logged keyword rule on the raw table to measure its volume and peak rate."""
    return keywords.backtest_rules(
        ARCHIVE.read(spark, data_dir), RULES.read(spark, data_dir)
    )


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten additional keywords for each logged rule."""
    return keywords.suggest_keywords(
        ARCHIVE.read(spark, data_dir), RULES.read(spark, data_dir)
    )


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most used hashtags per day and language."""
    return hashtags.top_hashtags(ARCHIVE.read(spark, data_dir))


def hashtag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags by centrality in the co-occurrence graph."""
    return hashtags.central_hashtags(ARCHIVE.read(spark, data_dir))


def cashtag_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker mention to its last adjusted close before the tweet's date."""
    archive = ARCHIVE.read(spark, data_dir)
    quotes = QUOTES.read(spark, data_dir)
    return cashtags.prices_before_mentions(archive, quotes)


def cashtag_buzz_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker's daily return to the number of tweets mentioning it."""
    return cashtags.buzz_and_returns(
        ARCHIVE.read(spark, data_dir), QUOTES.read(spark, data_dir)
    )


def source_imputation(
    spark: SparkSession, data_dir: str, training_end: datetime.datetime = TRAINING_END
) -> DataFrame:
    """Train a source app classifier on tweets before `training_end` and predict on later ones."""
    model_path = f"{create_scratch_folder(spark, 'sources')}/model"
    archive = ARCHIVE.read(spark, data_dir)
    in_training_set = col("created_at") < lit(training_end)
    source_classifier.train_source_model(archive.filter(in_training_set), model_path)
    return source_classifier.predict_sources(
        archive.filter(~in_training_set), model_path
    )


def source_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime.datetime = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly volume per source, alongside the actuals."""
    return volume_forecast.forecast_volume(ARCHIVE.read(spark, data_dir), start)


def tweet_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the collected tweets and return each topic's daily share."""
    return themes.daily_themes(ARCHIVE.read(spark, data_dir))
