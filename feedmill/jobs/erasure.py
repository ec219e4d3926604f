"""Erase deleted tweets and all their versions from stored tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_min,
    coalesce,
    col,
    decode,
    explode,
    lit,
    regexp_extract_all,
    replace,
    transform,
)

from feedmill.operators.components import find_connected_components
from feedmill.operators.evaluation import MeasuredFrame, materialize
from feedmill.operators.joins import lookup_join
from feedmill.schemas import BIGINT, RAW_TWEET, columns
from feedmill.sources.rewriting import remove_rows
from feedmill.sources.scratch import scratch_scope
from feedmill.sources.tables import AppendTable, empty_dataframe, read_table

logger = logging.getLogger(__name__)

ERASED_ID = columns(id=BIGINT)


def erase_tweets(
    notices: DataFrame,
    tweet_tables: Sequence[str],
    dead_letter_tables: Sequence[str],
    ledger: str,
) -> list[str]:
    """Remove the tweets in the deletion `notices`, and all their versions, from stored tables.

    `tweet_tables` are raw or keyed tables. Each row links its id to the ids in its edit history,
    and all transitively connected ids are versions of the same tweet. A dead letter is removed if
    its payload, with NUL bytes stripped, contains an erased id with no adjacent digits.

    Erased ids are appended to the `ledger` table first, so a rerun can still find versions whose
    linking rows have already been removed. Returns the folders of stale files from earlier runs.
    These are no longer visible to readers, but their owner must delete them to complete the erasure.
    """
    spark = notices.sparkSession
    with scratch_scope():
        erased_ids = _record_erased_ids(
            notices, tweet_tables, AppendTable(spark, ledger, ERASED_ID)
        )
        stale_folders = []
        for table in tweet_tables:
            stale_folders += remove_rows(
                spark, table, _get_referenced_ids(), lambda df: _mark(df, erased_ids)
            )
        for table in dead_letter_tables:
            stale_folders += remove_rows(
                spark, table, _extract_ids_from_text(), lambda df: _mark(df, erased_ids)
            )
    if stale_folders:
        logger.warning(
            "delete these folders to complete the erasure: %s", ", ".join(stale_folders)
        )
    return stale_folders


def _record_erased_ids(
    notices: DataFrame, tables: Sequence[str], ledger: AppendTable
) -> MeasuredFrame:
    recorded_ids = ledger.create_if_absent().read()
    deleted_ids = (
        notices.select(col("tweet_id").alias("id"))
        .dropna()
        .union(recorded_ids)
        .distinct()
    )

    edges = empty_dataframe(ledger.spark, columns(a=BIGINT, b=BIGINT))
    for table in tables:
        tweets = read_table(ledger.spark, table, RAW_TWEET)
        edges = edges.union(
            tweets.select(
                array_min(_get_referenced_ids()), explode(_get_referenced_ids())
            )
        )
    components = find_connected_components(edges).rows.withColumnRenamed("node", "id")
    roots = deleted_ids.join(components, "id", "left").select(
        coalesce("root", "id").alias("root")
    )
    distinct_roots = materialize(roots.distinct())
    version_ids = lookup_join(components, distinct_roots, ["root"], "left_semi").select(
        "id"
    )
    erased_ids = materialize(version_ids.union(distinct_roots.rows))
    ledger.append(erased_ids.rows.join(recorded_ids, "id", "left_anti"))
    return erased_ids


def _mark(df: DataFrame, erased_ids: MeasuredFrame) -> DataFrame:
    """Return the rows whose `key` array contains an erased id, once per matching id."""
    return lookup_join(
        df.withColumn("id", explode("key")), erased_ids, ["id"], "left_semi"
    )


def _get_referenced_ids() -> Column:
    history = coalesce("edit_history_tweet_ids", array().cast("array<bigint>"))
    return _distinct_ids(array_append(history, col("id")))


def _extract_ids_from_text() -> Column:
    text = replace(decode("payload", "ISO-8859-1"), lit("\0"))
    numbers = regexp_extract_all(text, lit("(?<![0-9])(?:0|[1-9][0-9]*+)(?![0-9])"), 0)
    return _distinct_ids(transform(numbers, lambda digits: digits.try_cast("bigint")))


def _distinct_ids(ids: Column) -> Column:
    """Drop nulls and duplicates from `ids`. An edit history usually includes the tweet's own id."""
    return array_except(ids, array(lit(None).cast(BIGINT)))
