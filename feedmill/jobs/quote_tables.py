"""Validate, upsert and version long-format price tables for all symbols."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    greatest,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from feedmill.functions.times import DAY, MICROS_PER_SECOND
from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import find_hot_keys, lookup_join, rows_per_task
from feedmill.operators.ordering import with_exclusive_running_aggregate
from feedmill.operators.prices import DOWNLOAD_ORDER, PRICE_COLUMNS, is_finite
from feedmill.schemas import DATE, DOUBLE, INT, QUOTE, STRING, TIMESTAMP, columns
from feedmill.sources.tables import KeyedTable, SnapshotTable

QUARANTINED_QUOTE = columns(QUOTE, problems=ArrayType(STRING))
PRICE_VERSION = columns(
    symbol=STRING,
    trade_date=DATE,
    version_no=INT,
    adj_close=DOUBLE,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)

_BAR_KEY = ("symbol", "trade_date")


def screen_quotes(quotes: DataFrame, clean: str, quarantine: str) -> DataFrame:
    """Split `quotes` into clean and quarantine tables and return invalid rows with `problems`."""
    spark = quotes.sparkSession
    checks = _quote_checks()
    has_problem = greatest(*checks.values())
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    quarantine_table = SnapshotTable(spark, quarantine, QUARANTINED_QUOTE)
    quarantine_table.replace(
        quotes.filter(has_problem).withColumn("problems", problems)
    )
    SnapshotTable(spark, clean, QUOTE).replace(quotes.filter(~has_problem))
    return quarantine_table.read()


def current_quote_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the latest quote per symbol and day, partitioned by month."""
    month = year("trade_date") * 100 + F.month("trade_date")
    return KeyedTable(spark, path, QUOTE, _BAR_KEY, struct(*DOWNLOAD_ORDER), month)


def upsert_quotes(quotes: DataFrame, table: str) -> DataFrame:
    """Upsert into `table`, created if absent, and return it. Older quotes never replace newer."""
    current_table = current_quote_table(quotes.sparkSession, table)
    current_table.merge(quotes)
    return current_table.read()


def write_price_versions(quotes: DataFrame, table: str) -> DataFrame:
    """Overwrite `table` with the history of restated adjusted closes and return it."""
    version_table = SnapshotTable(quotes.sparkSession, table, PRICE_VERSION)
    version_table.replace(build_price_history(quotes))
    return version_table.read()


def build_price_history(quotes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of `adj_close` for each symbol and day.

    Consecutive downloads with the same value form one version. Each key is sorted in a single task,
    except for hot keys, which are sorted in stages: within each second, by second within each day,
    and then by day.
    """
    quotes = quotes.select(*_BAR_KEY, *DOWNLOAD_ORDER, "adj_close")
    hot_keys = find_hot_keys(quotes, _BAR_KEY, rows_per_task(quotes))
    if not hot_keys.row_count:
        return _build_price_versions(quotes.repartition(*_BAR_KEY))
    regular_quotes = lookup_join(quotes, hot_keys, _BAR_KEY, "left_anti").repartition(
        *_BAR_KEY
    )
    hot_key_quotes = lookup_join(quotes, hot_keys, _BAR_KEY, "left_semi")
    return _build_price_versions(regular_quotes).union(
        _build_price_versions(hot_key_quotes, block_sizes=[MICROS_PER_SECOND, DAY])
    )


def _build_price_versions(
    quotes: DataFrame, block_sizes: Sequence[int] = ()
) -> DataFrame:
    def with_running_agg(
        df: DataFrame, name: str, agg_func, value: Column, sort_key: Column
    ) -> DataFrame:
        df = materialize(df).rows if block_sizes else df
        return with_exclusive_running_aggregate(
            df, name, agg_func, value, sort_key, block_sizes, _BAR_KEY
        )

    fetched_micros = unix_micros("fetched_at")
    downloads = quotes.groupBy(*_BAR_KEY, "fetched_at").agg(
        max_by("adj_close", "quote_id").alias("adj_close")
    )
    with_previous = with_running_agg(
        downloads, "previous", F.max, struct("fetched_at", "adj_close"), fetched_micros
    )
    is_unchanged = col("previous").isNotNull() & equal_null(
        "adj_close", "previous.adj_close"
    )
    versions = with_running_agg(
        with_previous.filter(~is_unchanged), "earlier", F.sum, lit(1), fetched_micros
    )
    return with_running_agg(
        versions, "valid_to", F.min, col("fetched_at"), -fetched_micros
    ).select(
        *_BAR_KEY,
        (zeroifnull("earlier") + 1).cast("int").alias("version_no"),
        "adj_close",
        col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def _quote_checks() -> dict[str, Column]:
    """Map each problem name to a predicate that detects it and never evaluates to null."""
    low = col("low_price")
    high = col("high_price")
    bar_is_finite = least(
        *(is_finite(name) for name in PRICE_COLUMNS if name != "adj_close")
    )
    within_range = col("open_price").between(low, high) & col("close_price").between(
        low, high
    )
    not_positive = (is_finite(name) & (col(name) <= 0) for name in PRICE_COLUMNS)
    return {
        "missing_price": ~least(*map(is_finite, PRICE_COLUMNS)),
        "not_positive": greatest(*not_positive),
        "bad_range": bar_is_finite & ~within_range,
        "bad_volume": col("volume").isNull() | (col("volume") < 0),
        "bad_symbol": col("symbol").isNull() | col("symbol").rlike(r"\A\z|[a-z ]"),
    }
