"""Jobs that watch the live flow: what is trending, and how fast tweets get published."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from feedmill.functions.text import hashtags
from feedmill.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    period_end,
    add_seconds,
)
from feedmill.operators.intervals import with_min_covering_value
from feedmill.operators.messages import with_tweet_id
from feedmill.schemas import BIGINT, STRING, TIMESTAMP, columns
from feedmill.sources.topics import open_topic
from feedmill.streaming.feed import stream_feed
from feedmill.streaming.running import StreamJob, StreamRun
from feedmill.streaming.windowed import RevisingJob

TREND = columns(
    window_start=TIMESTAMP, hashtag=STRING, tweet_count=BIGINT, previous_count=BIGINT
)
PUBLISH_DELAY = columns(
    response_id=BIGINT, id=STRING, message_id=BIGINT, delay_ms=BIGINT
)


def find_trends(
    spark: SparkSession,
    feed: str,
    table: str,
    run: StreamRun,
    window_seconds: int = 600,
    min_tweets: int = 3,
    min_growth: float = 2.0,
) -> StreamJob:
    """Append, per closed window, the hashtags that far more tweets use than in the one before.

    Read `table` with `read_revised`.
    """

    # A use is held for its own window and again for the next, where it counts as a previous use.
    def role(windows_later: int) -> Column:
        closes_at = add_seconds(
            period_end("received_at", window_seconds), windows_later * window_seconds
        )
        return struct(
            closes_at.alias("closes_at"), lit(windows_later == 0).alias("is_current")
        )

    is_tagged = col("data.id").isNotNull() & col("data.text").contains("#")
    tags = when(is_tagged, hashtags("data.text")).alias("hashtags")
    tweets = stream_feed(spark, feed, run).select("received_at", "data.id", tags)

    def uses(batch: DataFrame) -> DataFrame:
        tagged = batch.withColumn("hashtag", explode("hashtags"))
        return tagged.select(
            "hashtag", "id", inline(array(role(0), role(1)))
        ).distinct()

    def trends(held: DataFrame) -> DataFrame:
        needed = greatest(lit(min_tweets), min_growth * col("previous_count"))
        return (
            held.distinct()
            .groupBy("closes_at", "hashtag")
            .agg(
                count_if("is_current").alias("tweet_count"),
                count_if(~col("is_current")).alias("previous_count"),
            )
            .filter(col("tweet_count") >= needed)
            .withColumn("window_start", add_seconds("closes_at", -window_seconds))
        )

    return RevisingJob(tweets, ["received_at"], uses, trends, table, TREND, run)


def measure_publish_delay(
    spark: SparkSession,
    feed: str,
    subscription: str,
    table: str,
    run: StreamRun,
    patience_seconds: int = 120,
    period_seconds: int = 300,
) -> StreamJob:
    """Append, for each tweet on the feed, its first message on the topic and how long that took.

    A message counts if it was published and delivered within `patience_seconds` of the response;
    without one the response gets nulls. A stream-stream join would pair all responses and messages
    of an often repeated id. Instead, both are stored by period: a period's responses settle
    together, against the deliveries that can serve them, once both streams are past its end and
    the patience. Read `table` with `read_revised`.
    """
    patience = patience_seconds * MICROS_PER_SECOND
    period = period_seconds * MICROS_PER_SECOND
    closes_at = timestamp_micros((col("period") + 1) * period + patience)

    responses = (
        stream_feed(spark, feed, run)
        .select("data.id", "response_id", "received_at")
        .withColumn("point", unix_micros("received_at"))
        .withColumn("period", floor_div(col("point"), period))
        .withColumn("closes_at", closes_at)
    )

    # A delivery serves the responses that were received from `low` to `high`.
    published = unix_micros("publish_time")
    delivered = unix_micros("delivered_at")
    low, high = col("low"), col("high")
    served_periods = sequence(floor_div(low, period), floor_div(high, period))
    deliveries = (
        with_tweet_id(open_topic(spark, subscription).subscribe(run.batch_limit))
        .select(
            "id",
            "delivered_at",
            (greatest(published, delivered) - patience).alias("low"),
            least(published, delivered).alias("high"),
            struct(published.alias("published"), "message_id").alias("value"),
        )
        .withColumn("period", explode_outer(when(low <= high, served_periods)))
        .withColumn("closes_at", closes_at)
    )

    key = ["closes_at", "id"]
    point = ["response_id", "point"]
    interval = ["low", "high", "value"]

    def matchable(batch: DataFrame) -> DataFrame:
        return batch.dropna(subset=key).select(*key, *point, *interval)

    def pair_up(held: DataFrame) -> DataFrame:
        points = held.filter(col("point").isNotNull()).select(*key, *point)
        intervals = held.filter(col("point").isNull()).select(*key, *interval)
        delay_ms = floor_div(col("value.published") - col("point"), 1_000)
        settled = with_min_covering_value(points, intervals, key)
        return settled.select("*", "value.message_id", delay_ms.alias("delay_ms"))

    both = responses.unionByName(deliveries, allowMissingColumns=True)
    arrivals = ["received_at", "delivered_at"]
    return RevisingJob(both, arrivals, matchable, pair_up, table, PUBLISH_DELAY, run)
