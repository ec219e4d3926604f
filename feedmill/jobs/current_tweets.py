"""Deduplicated tweet tables derived from the append-only raw table and the topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    shiftright,
    struct,
    transform,
)

from feedmill.jobs.raw_table import decode_for_storage
from feedmill.operators.evaluation import cached
from feedmill.schemas import BIGINT, DEAD_LETTER, RAW_TWEET, STRING, TIMESTAMP, columns
from feedmill.sources.tables import AppendTable, KeyedTable, SnapshotTable

KEYED_TWEET = columns(RAW_TWEET, publish_time=TIMESTAMP, delivery_id=BIGINT)
LATEST_VERSION = columns(
    id=BIGINT,
    first_version_id=BIGINT,
    known_versions=BIGINT,
    created_at=TIMESTAMP,
    text=STRING,
)

# Tweet ids increase over time. Dropping these low bits gives one shard per three days of tweets,
# so merging recent messages rewrites only recent shards. It also caps the shard count at 16,384.
_BITS_WITHIN_SHARD = 50


def keyed_tweet_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the tweet table keyed by id. Deliveries override earlier ones and seeded rows."""
    precedence = struct("publish_time", "delivery_id")
    shard = shiftright("id", _BITS_WITHIN_SHARD)
    return KeyedTable(spark, path, KEYED_TWEET, ["id"], precedence, shard)


def seed_keyed_tweets(tweets: DataFrame, table: str, rows_without_id: str) -> DataFrame:
    """Seed the keyed table from the raw table and return it, quarantining rows with a null id.

    Rows are deduplicated by id, keeping the first in ascending order of `created_at`, `lang`,
    `source`, `text` and edit history, with nulls last.
    """
    spark = tweets.sparkSession
    keyed_table = keyed_tweet_table(spark, table)
    quarantine_table = AppendTable(spark, rows_without_id, RAW_TWEET).create_if_absent()
    scalar_columns = ("created_at", "lang", "source", "text")
    sort_key = struct(
        *(part for name in scalar_columns for part in (isnull(name), name)),
        transform("edit_history_tweet_ids", _nulls_last).alias("history"),
    )
    min_sort_key = F.min(sort_key)
    selected_row = struct(
        *(min_sort_key[name].alias(name) for name in scalar_columns),
        min_sort_key["history"]["value"].alias("edit_history_tweet_ids"),
        lit(None).cast(TIMESTAMP).alias("publish_time"),
        lit(None).cast(BIGINT).alias("delivery_id"),
    )
    keyed_table.seed(
        tweets.select(*RAW_TWEET.names), selected_row, keyless=quarantine_table
    )
    return keyed_table.read()


def upsert_tweets(
    deliveries: DataFrame, table: str, dead_letters: str, load: str | None = None
) -> DataFrame:
    """Upsert deliveries into `table` by tweet id and return the table.

    Invalid deliveries and those without an id go to the dead-letter table, once per named `load`.
    """
    spark = deliveries.sparkSession
    keyed_table = keyed_tweet_table(spark, table)
    dead_letter_table = AppendTable(spark, dead_letters, DEAD_LETTER).create_if_absent()
    with cached(decode_for_storage(deliveries, require_id=True)) as decoded:
        keyed_table.merge(decoded.filter(col("reason").isNull()))
        dead_letter_table.append(decoded.filter(col("reason").isNotNull()), load)
    return keyed_table.read()


def write_latest_versions(tweets: DataFrame, table: str) -> DataFrame:
    """Overwrite `table` with the latest version of each tweet and return it."""
    latest_table = SnapshotTable(tweets.sparkSession, table, LATEST_VERSION)
    latest_table.replace(get_latest_versions(tweets))
    return latest_table.read()


def get_latest_versions(tweets: DataFrame) -> DataFrame:
    """Return one row per id that is not in the edit history of any row with a greater id.

    Tweets, edit-history edges and superseded flags are unioned and aggregated by id in one step,
    which shuffles the text only once and avoids a potentially skewed join.
    """
    tweets_with_id = tweets.filter(col("id").isNotNull())
    edges = (
        tweets_with_id.select("id", explode("edit_history_tweet_ids").alias("version"))
        .filter(col("version") != col("id"))
        .distinct()
    )
    superseded_ids = edges.filter(col("version") < col("id")).select(
        col("version").alias("id"), lit(True).alias("superseded")
    )
    return (
        tweets_with_id.select("id", "created_at", "text")
        .unionByName(edges, allowMissingColumns=True)
        .unionByName(superseded_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            least("id", F.min("version")).alias("first_version_id"),
            (count("version") + 1).alias("known_versions"),
            F.min("created_at").alias("created_at"),
            F.min("text").alias("text"),
            count("superseded").alias("successors"),
        )
        .filter(col("successors") == 0)
        .drop("successors")
    )


def _nulls_last(value: Column) -> Column:
    return struct(value.isNull().alias("is_null"), value.alias("value"))
