"""Plans that process the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_object_keys, lit, size

from feedmill.operators.messages import with_decoded_tweet
from feedmill.plans.inputs import DELIVERIES, EXPRESSIONS, FEED, RULES
from feedmill.reports.counts import flow_summary
from feedmill.reports.feed import connection_health
from feedmill.schemas import RAW_TWEET
from feedmill.sources.scratch import create_scratch_folder
from feedmill.sources.tables import read_table
from feedmill.sources.topics import FolderTopic
from feedmill.streaming import counts, feed, monitoring
from feedmill.streaming.running import StreamRun
from feedmill.streaming.warehouse import Warehouse, run_tweet_flow
from feedmill.streaming.windowed import read_latest_revisions

DEFAULT_KEYWORD = "cloud"


def stream_filtered_tweets(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Filter the feed by keyword, print each matching tweet and return all matches."""
    output_dir = create_scratch_folder(spark, "watch")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    feed.watch_feed(
        spark, FEED.path(data_dir), keyword, run, f"{output_dir}/table"
    ).wait()
    return read_table(spark, f"{output_dir}/table", feed.MATCHED_TWEET)


def publish_filtered_tweets(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Publish tweets matching a keyword to a topic and return the decoded messages."""
    output_dir = create_scratch_folder(spark, "publish")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    feed.publish_feed(
        spark, FEED.path(data_dir), keyword, f"{output_dir}/topic", run
    ).wait()
    member_count = size(json_object_keys(col("payload").cast("string")))
    return with_decoded_tweet(FolderTopic(spark, f"{output_dir}/topic").read()).select(
        "publish_time", "tweet.*", member_count.alias("member_count")
    )


def feed_to_warehouse(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Run the publish, export and count jobs and summarise both output tables by source."""
    output_dir = create_scratch_folder(spark, "flow")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    warehouse = Warehouse(f"{output_dir}/warehouse")
    run_tweet_flow(
        spark, FEED.path(data_dir), keyword, f"{output_dir}/topic", warehouse.root, run
    )
    return flow_summary(
        read_table(spark, warehouse.raw_tweets, RAW_TWEET),
        counts.read_counts(spark, warehouse.source_counts),
    )


def stream_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed by the rule active at arrival time and return the published tweets."""
    output_dir = create_scratch_folder(spark, "rule-changes")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    feed_path = FEED.path(data_dir)
    rule_path = RULES.path(data_dir)
    feed.publish_under_changing_rule(
        spark, feed_path, rule_path, f"{output_dir}/topic", run
    ).wait()
    published = feed.read_tagged(spark, f"{output_dir}/topic")
    return published.select("response_id", "received_at", "rule_id", "id")


def stream_rule_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the feed to one topic per logged keyword rule and return the routed tweets."""
    output_dir = create_scratch_folder(spark, "routing")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    feed.route_feed(
        spark, FEED.path(data_dir), RULES.path(data_dir), f"{output_dir}/topics", run
    ).wait()
    return feed.read_routed(spark, f"{output_dir}/topics").select(
        "rule_id", "response_id", "id", "source"
    )


def rule_expression_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed by all rule expressions and by all logged keywords parsed as expressions."""
    output_dir = create_scratch_folder(spark, "expressions")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")

    def apply_rules(name: str, rules: DataFrame) -> DataFrame:
        topic = f"{output_dir}/{name}/topic"
        rejects_path = f"{output_dir}/{name}/rejected"
        feed_path = FEED.path(data_dir)
        feed.route_feed_by_expression(
            feed_path, rules, topic, rejects_path, run.for_part(name)
        ).wait()
        tagged = feed.read_tagged(spark, topic).withColumn("rule_table", lit(name))
        return tagged.select(
            "rule_table", "rule_id", "response_id", "id", "lang", "source", "text"
        )

    keyword_rules = RULES.read(spark, data_dir).withColumnRenamed(
        "keyword", "expression"
    )
    expression_matches = apply_rules(
        EXPRESSIONS.name, EXPRESSIONS.read(spark, data_dir)
    )
    return expression_matches.union(apply_rules(RULES.name, keyword_rules))


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags whose count at least doubles between consecutive ten-minute windows."""
    output_dir = create_scratch_folder(spark, "trends")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    monitoring.find_trends(
        spark, FEED.path(data_dir), f"{output_dir}/table", run
    ).wait()
    return read_latest_revisions(spark, f"{output_dir}/table", monitoring.TREND)


def stream_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed tweet to its first topic message within two minutes."""
    output_dir = create_scratch_folder(spark, "delay")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    feed_path = FEED.path(data_dir)
    subscription = DELIVERIES.path(data_dir)
    monitoring.measure_publish_delay(
        spark, feed_path, subscription, f"{output_dir}/table", run
    ).wait()
    return read_latest_revisions(spark, f"{output_dir}/table", monitoring.PUBLISH_DELAY)


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each connection's lifetime, tweets, keep-alives, errors and longest tweet gap."""
    return connection_health(FEED.read(spark, data_dir))
