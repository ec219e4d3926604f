"""Plans that process downloaded quotes."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from feedmill.jobs import quote_tables, staged_loads
from feedmill.models import symbol_peers
from feedmill.plans.inputs import QUOTES
from feedmill.reports import prices
from feedmill.sources.scratch import create_scratch_folder

RUN_DATE = datetime.date(2023, 4, 28)
SECOND_LOAD_FROM = datetime.datetime(2023, 4, 1, tzinfo=datetime.UTC)
QUARTER_END = datetime.datetime(2023, 4, 1, tzinfo=datetime.UTC)


def staged_price_load(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Load the tracked tickers' adjusted closes through a staged CSV and return the wide table."""
    output_dir = create_scratch_folder(spark, "prices")
    quotes = QUOTES.read(spark, data_dir)
    return staged_loads.load_prices(
        quotes,
        f"{output_dir}/table",
        f"{output_dir}/staging",
        run_date=run_date,
        retry_delay_seconds=0,
    )


def quote_upsert(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime.datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Load the earlier downloads, upsert the later ones and return the long-format price table."""
    table_path = f"{create_scratch_folder(spark, 'quotes')}/table"
    quotes = QUOTES.read(spark, data_dir)
    is_initial_load = col("fetched_at") < lit(second_load_from)
    quote_tables.current_quote_table(spark, table_path).seed(
        quotes.filter(is_initial_load)
    )
    return quote_tables.upsert_quotes(
        quotes.filter(~is_initial_load), table_path
    ).select(
        "symbol",
        "trade_date",
        "quote_id",
        "adj_close",
        "volume",
        "fetched_at",
        "outcome",
    )


def quote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine missing or invalid price bars and return one row per quote and error."""
    output_dir = create_scratch_folder(spark, "screen")
    quotes = QUOTES.read(spark, data_dir)
    quarantined = quote_tables.screen_quotes(
        quotes, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )
    problem = explode("problems").alias("problem")
    return quarantined.select("quote_id", problem, "symbol", "trade_date")


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each adjusted close with its validity interval (SCD Type 2)."""
    table_path = f"{create_scratch_folder(spark, 'versions')}/table"
    return quote_tables.write_price_versions(QUOTES.read(spark, data_dir), table_path)


def prices_as_of(
    spark: SparkSession, data_dir: str, moment: datetime.datetime = QUARTER_END
) -> DataFrame:
    """Return each adjusted close as of `moment`, along with its current value."""
    return prices.prices_known_at(price_version_history(spark, data_dir), moment)


def missing_quote_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of trading days that need a backfill for each symbol."""
    return prices.missing_ranges(QUOTES.read(spark, data_dir))


def price_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all symbols to the trading calendar and forward-fill missing prices."""
    return prices.fill_calendar(QUOTES.read(spark, data_dir))


def price_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, 20-day moving average prices and 20-day volatility."""
    return prices.rolling_stats(QUOTES.read(spark, data_dir))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to calendar months."""
    return prices.monthly_bars(QUOTES.read(spark, data_dir))


def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's maximum drawdown and its recovery."""
    return prices.worst_drawdowns(QUOTES.read(spark, data_dir))


def ticker_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations between each symbol and the tracked tickers."""
    return prices.correlations(QUOTES.read(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trading day's five biggest gainers and losers."""
    return prices.top_movers(QUOTES.read(spark, data_dir))


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by the similarity of their returns."""
    return symbol_peers.cluster_symbols(QUOTES.read(spark, data_dir))
