"""Health metrics for feed connections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lag, size, unix_micros, when

from feedmill.functions.times import MINUTE, floor_div, millis_between, period_number

_COUNTERS = ("tweets", "error_responses", "keep_alives")


def connection_health(responses: DataFrame) -> DataFrame:
    """Return each connection's lifetime, response counts by type and longest gap between tweets.

    Responses are aggregated by millisecond, then by minute, then by connection, to avoid sorting
    all rows of a high-volume connection in a single task.
    """
    has_tweet = col("data").isNotNull()
    has_error = col("errors").isNotNull() & (size("errors") > 0)
    tweet_time = when(has_tweet, col("received_at"))
    millisecond = floor_div(unix_micros("received_at"), 1_000)
    per_millisecond = responses.groupBy("connection_id", millisecond).agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        count_if(has_tweet).alias("tweets"),
        count_if(has_error).alias("error_responses"),
        count_if(~has_tweet & ~has_error).alias("keep_alives"),
        when(count_if(has_tweet) > 1, 0).alias("longest_silence_ms"),
        F.min(tweet_time).alias("first_tweet"),
        F.max(tweet_time).alias("last_tweet"),
    )
    per_minute = _merge_interval_summaries(
        per_millisecond.withColumn("minute", period_number("first_seen", MINUTE)),
        ["connection_id", "minute"],
    )
    return _merge_interval_summaries(per_minute, ["connection_id"]).drop(
        "first_tweet", "last_tweet"
    )


def _merge_interval_summaries(summaries: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge summaries of disjoint time intervals into one row per group."""
    # Intervals without tweets sort first (nulls first), so they never separate two with tweets.
    window_spec = Window.partitionBy(*group_cols).orderBy("first_tweet")
    preceding_gap_ms = millis_between(
        lag("last_tweet").over(window_spec), "first_tweet"
    )
    return (
        summaries.withColumn(
            "silence", greatest("longest_silence_ms", preceding_gap_ms)
        )
        .groupBy(*group_cols)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *(F.sum(name).alias(name) for name in _COUNTERS),
            F.max("silence").alias("longest_silence_ms"),
            F.min("first_tweet").alias("first_tweet"),
            F.max("last_tweet").alias("last_tweet"),
        )
    )
