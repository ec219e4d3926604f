"""Streaming jobs that filter the live feed and print or publish the matching tweets."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, struct

from feedmill.functions.json_writing import tweet_to_json
from feedmill.functions.text import distinct_tokens
from feedmill.operators.evaluation import cached, materialize, repartition_small_scan
from feedmill.operators.matching import (
    compile_expressions,
    build_expression_index,
    keyword_terms,
    match_expressions,
    match_rules,
    build_rule_index,
    filter_by_rule,
    rule_validity_periods,
)
from feedmill.operators.messages import encode_feed_messages, with_decoded_tweet
from feedmill.schemas import (
    BIGINT,
    FEED_RESPONSE,
    FEED_TWEET,
    RULE_EXPRESSION,
    STREAM_RULE,
    STRING,
    columns,
)
from feedmill.sources.storage import Location, draft_folder
from feedmill.sources.tables import AppendTable, SnapshotTable, read_table, stream_table
from feedmill.sources.topics import open_topic, publish_by_rule, read_by_rule
from feedmill.streaming.running import StreamJob, StreamRun

MATCHED_TWEET = columns(columns(response_id=BIGINT), FEED_TWEET)
REJECTED_RULE = columns(RULE_EXPRESSION, reason=STRING)


def watch_feed(
    spark: SparkSession,
    feed: str,
    keyword: str,
    run: StreamRun,
    table: str | None = None,
) -> StreamJob:
    """Print every tweet that matches `keyword`, which may be any rule expression, as a JSON line.

    Printing happens in the tasks, so on a cluster the lines go to executor stdout. Each batch's
    lines are also written under `matches` in the checkpoint, and the driver prints that directory
    and its row count. The matches are also appended to `table` if one is given.
    """
    matches_df = filter_by_rule(stream_feed(spark, feed, run), keyword).select(
        "response_id", *(f"data.{name}" for name in FEED_TWEET.names)
    )
    output_table = (
        AppendTable(spark, table, MATCHED_TWEET).create_if_absent() if table else None
    )
    output_dir = Location(spark, f"{run.checkpoint}/matches")

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df) as tweets_df:
            if output_table:
                output_table.append(tweets_df, load_id)
            _write_lines(
                tweets_df.select(tweet_to_json(struct(*FEED_TWEET.names))),
                output_dir,
                load_id,
            )

    return StreamJob(matches_df, write_batch, run)


def publish_feed(
    spark: SparkSession, feed: str, keyword: str, topic: str, run: StreamRun
) -> StreamJob:
    """Publish each tweet that matches `keyword` (a word or rule expression) to `topic` as JSON."""
    messages_df = encode_feed_messages(
        filter_by_rule(stream_feed(spark, feed, run), keyword)
    )
    return StreamJob(
        messages_df, open_topic(spark, topic).create_if_absent().publish, run
    )


def route_feed(
    spark: SparkSession, feed: str, rules: str, topics: str, run: StreamRun
) -> StreamJob:
    """Publish each tweet to `<topics>/rule_id=<id>` for every keyword rule that it matches.

    The rule table is reloaded for each micro-batch, so new rules apply without a restart.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        matches_df = _match_keywords(
            batch_df, read_table(spark, rules, STREAM_RULE).drop("added_at")
        )
        publish_by_rule(encode_feed_messages(matches_df, "rule_id"), topics, load_id)

    return StreamJob(_select_tweets(stream_feed(spark, feed, run)), write_batch, run)


def publish_under_changing_rule(
    spark: SparkSession, feed: str, rules: str, topic: str, run: StreamRun
) -> StreamJob:
    """Publish each tweet that matches the rule active at its arrival time, tagged with the rule id.

    The rule table is reloaded for each micro-batch, so new rules apply without a restart.
    """
    output_topic = open_topic(spark, topic).create_if_absent()
    received_at = col("received_at")
    is_active = (col("added_at") <= received_at) & (
        col("replaced_at").isNull() | (received_at < col("replaced_at"))
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        periods_df = materialize(
            rule_validity_periods(read_table(spark, rules, STREAM_RULE))
        ).rows
        matches_df = _match_keywords(batch_df, periods_df).filter(is_active)
        output_topic.publish(encode_feed_messages(matches_df, "rule_id"), load_id)

    return StreamJob(_select_tweets(stream_feed(spark, feed, run)), write_batch, run)


def route_feed_by_expression(
    feed: str, expressions: DataFrame, topic: str, rejected: str, run: StreamRun
) -> StreamJob:
    """Publish each tweet to `topic` once per matching rule expression, tagged with the rule id.

    See `feedmill.functions.rules` for the syntax. There may be any number of `expressions`; they
    are read when the job starts. The `rejected` table is overwritten with the invalid expressions
    and their rejection reasons.
    """
    spark = expressions.sparkSession
    rules_df = materialize(compile_expressions(expressions)).rows
    SnapshotTable(spark, rejected, REJECTED_RULE).replace(
        rules_df.dropna(subset="reason")
    )
    index = build_expression_index(rules_df)
    output_topic = open_topic(spark, topic).create_if_absent()

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        tweets_df = repartition_small_scan(batch_df, "response_id", splits_per_core=0.5)
        output_topic.publish(
            encode_feed_messages(match_expressions(tweets_df, index), "rule_id"),
            load_id,
        )

    responses_df = stream_feed(spark, feed, run).select(
        "response_id", "received_at", "data"
    )
    return StreamJob(responses_df, write_batch, run)


def read_routed(spark: SparkSession, topics: str) -> DataFrame:
    """Read the tweets in a directory of per-rule topics, with their rule and response ids."""
    return _decode_tagged_tweets(read_by_rule(spark, topics))


def read_tagged(spark: SparkSession, topic: str) -> DataFrame:
    """Read the tweets on a single topic, with their rule and response ids."""
    return _decode_tagged_tweets(open_topic(spark, topic).read_tagged())


def stream_feed(spark: SparkSession, feed: str, run: StreamRun) -> DataFrame:
    """Stream the responses that the feed capture writes to the `feed` directory."""
    return stream_table(spark, feed, FEED_RESPONSE, run.batch_limit)


def _write_lines(lines_df: DataFrame, output_dir: Location, load_id: str) -> None:
    """Print a batch's lines on the executors and save them. The save is idempotent on replay."""

    def print_partition(rows: Iterable[Row]) -> None:
        for (line,) in rows:
            # Write the line and its newline together, since concurrent tasks share stdout.
            print(f"{line}\n", end="", flush=True)

    if count := lines_df.count():
        load_dir = output_dir / f"load={load_id}"
        if not load_dir.exists():
            with draft_folder(output_dir) as staging_dir:
                lines_df.write.text(f"{staging_dir.path}/lines")
                staging_dir.publish("lines", load_dir)
        lines_df.foreachPartition(print_partition)
        print(f"{count} matching tweets in {load_dir.path}", flush=True)


def _select_tweets(responses_df: DataFrame) -> DataFrame:
    return responses_df.filter(col("data.text").isNotNull()).select(
        "response_id", "received_at", "data"
    )


def _decode_tagged_tweets(deliveries_df: DataFrame) -> DataFrame:
    return with_decoded_tweet(deliveries_df).select(
        "rule_id",
        col("message_id").alias("response_id"),
        col("publish_time").alias("received_at"),
        "tweet.*",
    )


def _match_keywords(tweets_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    index = build_rule_index(
        rules_df.withColumn("terms", keyword_terms("keyword")).drop("keyword")
    )
    return match_rules(
        tweets_df.withColumn("tokens", distinct_tokens("data.text")), index
    )
