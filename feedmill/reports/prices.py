"""Daily price reports, based on the latest quote for each symbol and day."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    equal_null,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import lookup_join
from feedmill.operators.ordering import top_per_group
from feedmill.operators.prices import (
    PRICE_COLUMNS,
    daily_prices,
    daily_returns,
    is_usable,
    latest_quotes,
    symbol_window,
)
from feedmill.schemas import TRACKED_TICKERS


def fill_calendar(quotes: DataFrame) -> DataFrame:
    """Forward-fill each symbol over every trading day between its first and last price."""
    calendar = materialize(quotes.select("trade_date").distinct())
    fill_end_date = date_sub(lead("trade_date").over(symbol_window()), 1)
    filled_prices = (
        daily_prices(quotes)
        .withColumn("last_day", coalesce(fill_end_date, "trade_date"))
        .withColumnRenamed("trade_date", "price_date")
        .withColumn(
            "offset", explode(sequence(lit(0), datediff("last_day", "price_date")))
        )
        .withColumn("trade_date", date_add("price_date", "offset"))
    )
    return lookup_join(filled_prices, calendar, ["trade_date"], "left_semi").select(
        "symbol",
        "trade_date",
        "adj_close",
        "price_date",
        (col("offset") > 0).alias("is_filled"),
    )


def missing_ranges(quotes: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing between a symbol's prices, for backfilling."""
    return (
        fill_calendar(quotes)
        .filter("is_filled")
        .groupBy("symbol", "price_date")
        .agg(
            F.min("trade_date").alias("first_day"),
            F.max("trade_date").alias("last_day"),
            count("*").alias("trading_days"),
        )
        .drop("price_date")
    )


def prices_known_at(versions: DataFrame, moment: datetime.datetime) -> DataFrame:
    """Return each adjusted close in the version table as of `moment`, with its current value."""
    known_version_no = when(col("valid_from") <= lit(moment), col("version_no"))
    return (
        versions.groupBy("symbol", "trade_date")
        .agg(
            max_by("adj_close", known_version_no).alias("adj_close"),
            max_by("adj_close", "version_no").alias("current_adj_close"),
            count(known_version_no).alias("known_versions"),
        )
        .filter(col("known_versions") > 0)
        .drop("known_versions")
        .withColumn("is_restated", ~equal_null("adj_close", "current_adj_close"))
    )


def rolling_stats(quotes: DataFrame, days: int = 20) -> DataFrame:
    """Compute daily returns with rolling mean price and volatility over `days` priced days."""
    window = symbol_window().rowsBetween(1 - days, 0)

    def aggregate_full_window(agg_func, column: str) -> Column:
        return when(count(column).over(window) == days, agg_func(column).over(window))

    return daily_returns(quotes).withColumns(
        {
            f"mean_{days}": aggregate_full_window(avg, "adj_close"),
            f"volatility_{days}": aggregate_full_window(stddev_samp, "daily_return"),
        }
    )


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Build monthly OHLCV bars per symbol from the days on which all five prices are valid."""
    return (
        latest_quotes(quotes, [*PRICE_COLUMNS, "volume"])
        .filter(least(*map(is_usable, PRICE_COLUMNS)))
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(
            min_by("open_price", "trade_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "trade_date").alias("close_price"),
            max_by("adj_close", "trade_date").alias("adj_close"),
            F.sum(greatest("volume", lit(0))).alias("volume"),
            count("*").alias("trading_days"),
        )
    )


def worst_drawdowns(quotes: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery dates."""
    running_window = symbol_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earliest_first = -unix_date("trade_date")
    peak = F.max(struct("adj_close", earliest_first, "trade_date")).over(running_window)
    drawdown = (1 - col("adj_close") / col("peak.adj_close")).alias("drawdown")
    max_drawdown = F.max(struct(drawdown, earliest_first, "trade_date", "peak")).over(
        full_window
    )

    has_drawdown = col("worst.drawdown") > 0
    has_recovered = (col("trade_date") > col("worst.trade_date")) & (
        col("adj_close") >= col("worst.peak.adj_close")
    )
    return (
        daily_prices(quotes)
        .withColumn("peak", peak)
        .withColumn("worst", max_drawdown)
        .groupBy("symbol")
        .agg(
            F.max("worst.drawdown").alias("max_drawdown"),
            F.min(when(has_drawdown, col("worst.peak.trade_date"))).alias("peak_date"),
            F.min(when(has_drawdown, col("worst.trade_date"))).alias("trough_date"),
            F.min(when(has_drawdown & has_recovered, col("trade_date"))).alias(
                "recovery_date"
            ),
        )
    )


def correlations(
    quotes: DataFrame, tickers: Sequence[str] = TRACKED_TICKERS, min_days: int = 20
) -> DataFrame:
    """Compute each symbol's return correlation and beta against a few benchmark `tickers`."""

    def get_returns(df: DataFrame) -> DataFrame:
        return (
            daily_returns(df).filter(col("daily_return").isNotNull()).drop("adj_close")
        )

    def has_variance(column: str) -> Column:
        return F.min(column) != F.max(column)

    benchmarks = get_returns(
        quotes.filter(col("symbol").isin(*tickers))
    ).withColumnsRenamed({"symbol": "ticker", "daily_return": "ticker_return"})
    covariance = covar_pop("daily_return", "ticker_return")
    stddev_product = stddev_pop("daily_return") * stddev_pop("ticker_return")
    correlation = when(
        has_variance("daily_return"), try_divide(covariance, stddev_product)
    )
    beta = try_divide(covariance, var_pop("ticker_return"))
    return (
        lookup_join(get_returns(quotes), materialize(benchmarks), ["trade_date"])
        .groupBy("symbol", "ticker")
        .agg(
            count("*").alias("shared_days"),
            when(has_variance("ticker_return"), correlation).alias("correlation"),
            when(has_variance("ticker_return"), beta).alias("beta"),
        )
        .filter(col("shared_days") >= min_days)
    )


def top_movers(quotes: DataFrame, places: int = 5) -> DataFrame:
    """Return the biggest gainers and losers for each trading day."""
    moves = (
        daily_returns(quotes)
        .filter(col("daily_return") != 0)
        .withColumn("side", when(col("daily_return") > 0, "gain").otherwise("loss"))
    )
    order_by = [F.abs("daily_return").desc(), asc("symbol")]
    return top_per_group(moves, ["trade_date", "side"], order_by, places).select(
        "trade_date", "side", "place", "symbol", "daily_return"
    )
