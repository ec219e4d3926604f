"""Load and compact the raw tweet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, coalesce, col, format_string, when

from feedmill.functions.times import utc_day
from feedmill.operators.evaluation import cached
from feedmill.operators.messages import decode_tweets
from feedmill.schemas import DEAD_LETTER, RAW_TWEET
from feedmill.sources.tables import AppendTable, SnapshotTable


class RowCountError(RuntimeError):
    """Raised when a rewritten table has the wrong row count. The new version is not committed."""


class RawTable:
    """The append-only raw tweet table, partitioned by creation date, and its dead-letter table.

    Both are created if absent, and an existing table with a different schema is rejected. With
    `strict`, an invalid delivery fails the append instead of going to the dead-letter table.
    """

    def __init__(
        self, spark: SparkSession, path: str, dead_letters: str, strict: bool = False
    ):
        self.tweets = AppendTable(
            spark, path, RAW_TWEET, day_of="created_at"
        ).create_if_absent()
        self.dead_letters = AppendTable(
            spark, dead_letters, DEAD_LETTER
        ).create_if_absent()
        self._strict = strict

    def append(self, decoded: DataFrame, load: str | None = None) -> None:
        """Append each decoded delivery to exactly one table. Idempotent for a named `load`."""
        is_valid = col("reason").isNull()
        if self._strict:
            error_message = format_string(
                "invalid delivery %d: %s", "delivery_id", "reason"
            )
            self.tweets.append(
                decoded.filter(assert_true(is_valid, error_message).isNull()), load
            )
            return
        with cached(decoded) as df:
            self.tweets.append(df.filter(is_valid), load)
            self.dead_letters.append(df.filter(~is_valid), load)


def decode_for_storage(deliveries: DataFrame, require_id: bool = False) -> DataFrame:
    """Decode deliveries, keeping the payload only for rejected rows to halve the data size."""
    decoded = decode_tweets(deliveries)
    if require_id:
        missing_id_reason = when(col("id").isNull(), "missing_id")
        decoded = decoded.withColumn("reason", coalesce("reason", missing_id_reason))
    return decoded.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def append_backlog(
    deliveries: DataFrame, table: str, dead_letters: str, load: str | None = None
) -> DataFrame:
    """Append a backlog of deliveries to the raw table and return the table.

    Existing rows are unchanged and nothing is merged. Pass a `load` name to make reruns idempotent.
    """
    raw_table = RawTable(deliveries.sparkSession, table, dead_letters)
    raw_table.append(decode_for_storage(deliveries), load)
    return raw_table.tweets.read()


def compact_tweets(tweets: DataFrame, table: str) -> DataFrame:
    """Replace `table` with the distinct rows of `tweets`, divided by UTC day, and return it.

    `tweets` is read once. The new version is only put to use if its files hold as many rows as
    that pass has counted.
    """
    compacted_table = SnapshotTable(tweets.sparkSession, table, RAW_TWEET)

    def validate_row_count(written: DataFrame, expected: int) -> None:
        if (actual := written.count()) != expected:
            raise RowCountError(
                f"the new files of {table} hold {actual} of {expected} rows"
            )

    compacted_table.replace(
        tweets.select(*RAW_TWEET.names).distinct(),
        utc_day("created_at"),
        validate_row_count,
    )
    return compacted_table.read()
