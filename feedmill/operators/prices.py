"""Deduplicate downloaded quotes to one price per symbol and day.

Repeated downloads are partially aggregated before any shuffle. After deduplication a symbol has at
most one row per day, which bounds every per-symbol window regardless of the number of downloads.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, struct, when

from feedmill.operators.ordering import latest_per_key

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")

# Deduplication keeps the last quote in this order for each symbol and day.
DOWNLOAD_ORDER = ("fetched_at", "quote_id")


def is_finite(price: str) -> Column:
    """Return whether a price is not null, NaN or infinite. The result is never null."""
    return col(price).isNotNull() & (F.abs(price) < float("inf"))


def is_usable(price: str) -> Column:
    """Return whether a price is finite and positive. The result is never null."""
    return is_finite(price) & (col(price) > 0)


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def latest_quotes(quotes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return `value_cols` from the latest quote for each symbol and day."""
    return latest_per_key(quotes, ["symbol", "trade_date"], DOWNLOAD_ORDER, value_cols)


def daily_prices(quotes: DataFrame) -> DataFrame:
    """Return the latest `adj_close` per symbol and day, dropping days where it is unusable."""
    return latest_quotes(quotes, ["adj_close"]).filter(is_usable("adj_close"))


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Return `daily_prices` with `daily_return` since the previous close (null on the first day)."""
    previous_close = lag("adj_close").over(symbol_window())
    return daily_prices(quotes).withColumn(
        "daily_return", col("adj_close") / previous_close - 1
    )


def select_quotes(
    quotes: DataFrame, tickers: Sequence[str], start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return the quotes for `tickers` from `start` (inclusive) to `end` (exclusive)."""
    trade_date = col("trade_date")
    return quotes.filter(
        col("symbol").isin(*tickers) & (trade_date >= start) & (trade_date < end)
    )


def pivot_prices(quotes: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Pivot to one row per `Date` with each ticker's latest adjusted close, even if invalid."""

    def latest_close(ticker: str) -> Column:
        sort_key = when(col("symbol") == ticker, struct(*DOWNLOAD_ORDER))
        return max_by("adj_close", sort_key).alias(ticker)

    return quotes.groupBy(col("trade_date").alias("Date")).agg(
        *map(latest_close, tickers)
    )
