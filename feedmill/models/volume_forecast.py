"""Forecast hourly tweet volume per source.

Most sources have too few tweets to estimate their own seasonality, so daily and weekly seasonality
are fitted on all tweets, and the total forecast is scaled by each source's share of past volume.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    timestamp_seconds,
    zeroifnull,
)

from feedmill.functions.times import HOUR, floor_div, period_number
from feedmill.operators.evaluation import materialize

HOURS_PER_WEEK = 168

# Volume above this quantile of the hourly totals is treated as a burst, equally likely at any hour.
BURST_QUANTILE = 0.95

# Pseudocount, in tweets, that shrinks each seasonal factor toward 1.
SMOOTHING_TWEETS = 20


def forecast_volume(
    tweets: DataFrame,
    start: datetime.datetime,
    hours: int = HOURS_PER_WEEK,
    min_tweets: int = 20,
) -> DataFrame:
    """Forecast `hours` hours from the hour containing `start`, training only on earlier tweets.

    Only sources with at least `min_tweets` earlier tweets are included. Each row has the `forecast`
    and the `actual_count` observed in `tweets` for that hour.
    """
    first_hour = int(start.timestamp() // HOUR)
    is_past = col("hour") < first_hour
    volumes = materialize(
        tweets.groupBy("source", period_number("created_at", HOUR).alias("hour"))
        .agg(count("*").alias("tweets"))
        .filter(col("hour") < first_hour + hours)
    ).rows

    forecast_hours = explode(sequence(lit(first_hour), lit(first_hour + hours - 1)))
    totals = (
        volumes.filter(is_past).groupBy("hour").agg(F.sum("tweets").alias("tweets"))
    )
    forecasts = (
        volumes.filter(is_past)
        .groupBy("source")
        .agg(F.sum("tweets").alias("past_tweets"))
        .filter(col("past_tweets") >= min_tweets)
        .withColumn("hour", forecast_hours)
        .withColumn(
            "forecast", col("past_tweets") * _expected_hourly_rate(totals, first_hour)
        )
    )
    return (
        forecasts.unionByName(volumes.filter(~is_past), allowMissingColumns=True)
        .groupBy("source", timestamp_seconds(col("hour") * HOUR).alias("hour_start"))
        .agg(
            zeroifnull(F.sum("tweets")).alias("actual_count"),
            F.max("forecast").alias("forecast"),
        )
        .filter(col("forecast").isNotNull())
    )


def _expected_hourly_rate(totals: DataFrame, end_hour: int) -> Column:
    """Estimate the volume in `hour` as a fraction of all past volume, from the hourly `totals`."""
    start_hour, total_tweets, burst_threshold = totals.agg(
        F.min("hour"), F.sum("tweets"), percentile_approx("tweets", BURST_QUANTILE)
    ).first()
    if not total_tweets:
        return lit(0.0)

    # The model is just 168 sums: the baseline (non-burst) volume for each hour of the week.
    baseline_counts = dict(
        totals.groupBy(pmod("hour", lit(HOURS_PER_WEEK)))
        .agg(F.sum(least("tweets", lit(burst_threshold))))
        .collect()
    )
    past_hours = end_hour - start_hour
    baseline_rate = sum(baseline_counts.values()) / past_hours
    burst_rate = total_tweets / past_hours - baseline_rate

    def seasonal_factor(week_hours: range) -> float:
        first_hours = (
            start_hour + (hour - start_hour) % HOURS_PER_WEEK for hour in week_hours
        )
        num_hours = sum(
            len(range(first, end_hour, HOURS_PER_WEEK)) for first in first_hours
        )
        observed = sum(baseline_counts.get(hour, 0) for hour in week_hours)
        return (observed + SMOOTHING_TWEETS) / (
            baseline_rate * num_hours + SMOOTHING_TWEETS
        )

    daily_factors = lit(
        [seasonal_factor(range(hour, HOURS_PER_WEEK, 24)) for hour in range(24)]
    )
    weekly_factors = lit(
        [seasonal_factor(range(day * 24, (day + 1) * 24)) for day in range(7)]
    )
    hour_of_day = pmod("hour", lit(24)).cast("int")
    day_of_week = pmod(floor_div(col("hour"), 24), lit(7)).cast("int")
    seasonality = get(daily_factors, hour_of_day) * get(weekly_factors, day_of_week)
    return (baseline_rate * seasonality + burst_rate) / total_tweets
