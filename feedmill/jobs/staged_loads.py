"""Full-refresh table loads via staged CSV files."""

import datetime
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit, replace, to_json

from feedmill.operators.prices import pivot_prices, select_quotes
from feedmill.schemas import RAW_TWEET, TRACKED_TICKERS, wide_price_schema
from feedmill.sources.staging import (
    PRICE_FILE,
    create_staging_folder,
    read_csv,
    write_csv,
)
from feedmill.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)

# Default start date of the price load, and the delay before the single retry of a failed step.
DEFAULT_START = datetime.date(2023, 1, 1)
RETRY_DELAY_SECONDS = 300

_TEXT_COLUMNS = ("lang", "source", "text")

# Null is encoded as \N and backslashes in text are escaped, so text is never mistaken for null. An
# explicit line separator stops the reader from converting CRLF to LF inside a field.
_TWEET_DIALECT = {"nullValue": r"\N", "lineSep": "\n", "quoteAll": "true"}


def load_prices(
    quotes: DataFrame,
    table: str,
    staging_root: str,
    tickers: tuple[str, ...] = TRACKED_TICKERS,
    start: datetime.date = DEFAULT_START,
    run_date: datetime.date | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Overwrite `table` with the tickers' adjusted closes, one row per day, and return it.

    Dates range from `start` (inclusive) to `run_date` (exclusive), which defaults to today in UTC.
    """
    run_date = run_date or datetime.datetime.now(datetime.UTC).date()
    price_table = SnapshotTable(quotes.sparkSession, table, wide_price_schema(tickers))
    wide_prices = pivot_prices(select_quotes(quotes, tickers, start, run_date), tickers)
    _load_through_staging(
        wide_prices, price_table.replace, staging_root, PRICE_FILE, retry_delay_seconds
    )
    return price_table.read()


def load_tweets(
    tweets: DataFrame,
    table: str,
    staging_root: str,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Overwrite `table` with an exact copy of the raw `tweets`, staged as CSV, and return it."""
    target_table = SnapshotTable(tweets.sparkSession, table, RAW_TWEET)
    history_column = "edit_history_tweet_ids"
    backslash = lit("\\")
    escaped_backslash = lit("\\\\")

    def load(staged: DataFrame) -> None:
        unescaped_columns = {
            name: replace(name, escaped_backslash, backslash) for name in _TEXT_COLUMNS
        }
        history_ids = from_json(
            history_column, RAW_TWEET[history_column].dataType, {"mode": "FAILFAST"}
        )
        target_table.replace(
            staged.withColumns({**unescaped_columns, history_column: history_ids})
        )

    escaped_columns = {
        name: replace(name, backslash, escaped_backslash) for name in _TEXT_COLUMNS
    }
    serialized = tweets.withColumns(
        {**escaped_columns, history_column: to_json(history_column)}
    ).select(*RAW_TWEET.names)
    _load_through_staging(
        serialized,
        load,
        staging_root,
        "tweets.csv",
        retry_delay_seconds,
        **_TWEET_DIALECT,
    )
    return target_table.read()


def _load_through_staging(
    rows: DataFrame,
    load: Callable[[DataFrame], None],
    staging_root: str,
    file_name: str,
    retry_delay_seconds: float,
    **dialect: str,
) -> None:
    """Write `rows` to a per-run staging folder, read them back and pass them to `load`.

    The folder is removed only after success, so a failed run leaves its files for inspection.
    Folders from other runs are never accessed.
    """
    spark = rows.sparkSession

    def run_with_retry[Result](step_name: str, action: Callable[[], Result]) -> Result:
        try:
            return action()
        except Exception:
            logger.warning(
                "%s failed, retrying in %s s",
                step_name,
                retry_delay_seconds,
                exc_info=True,
            )
        time.sleep(retry_delay_seconds)
        return action()

    folder = run_with_retry(
        "creating the staging folder",
        lambda: create_staging_folder(spark, staging_root),
    )
    path = f"{folder.path}/{file_name}"
    run_with_retry(
        f"writing {path}", lambda: write_csv(rows, folder, file_name, **dialect)
    )
    run_with_retry(
        f"loading {path}", lambda: load(read_csv(spark, path, rows.schema, **dialect))
    )
    run_with_retry(f"removing {folder.path}", folder.remove)
