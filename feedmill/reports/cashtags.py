"""Reports that join cashtag mentions in tweets to ticker prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode

from feedmill.functions.text import cashtags
from feedmill.functions.times import utc_day
from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import asof_join_by_day
from feedmill.operators.prices import daily_prices, daily_returns


def prices_before_mentions(tweets: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each (tweet, ticker) mention with the latest price before the tweet's day, if any."""
    mentions = materialize(
        _mentions(tweets)
        .groupBy("id", "symbol")
        .agg(F.min("created_at").alias("created_at"))
        .withColumn("day", utc_day("created_at"))
    ).rows
    prices = daily_prices(quotes).withColumnRenamed("trade_date", "price_date")
    return asof_join_by_day(
        mentions, prices, "symbol", "day", "price_date", "before"
    ).select("id", "symbol", "created_at", "price_date", "adj_close")


def buzz_and_returns(tweets: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the distinct tweet count and daily return per ticker and trading day.

    Tweets from days without a price count toward the next day that has one.
    """
    mentions = materialize(
        _mentions(tweets)
        .select("id", "symbol", utc_day("created_at").alias("day"))
        .distinct()
    ).rows
    returns = daily_returns(quotes).drop("adj_close")
    return (
        asof_join_by_day(
            mentions, returns, "symbol", "day", "trade_date", "on_or_after"
        )
        .filter(col("trade_date").isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(
            count_distinct("id").alias("tweet_count"),
            F.max("daily_return").alias("daily_return"),
        )
    )


def _mentions(tweets: DataFrame) -> DataFrame:
    return (
        tweets.filter(col("text").contains("$"))
        .dropna(subset=["id", "created_at"])
        .select("id", "created_at", explode(cashtags("text")).alias("symbol"))
    )
