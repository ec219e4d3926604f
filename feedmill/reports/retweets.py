"""Match retweets in the raw table to their original tweets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lower,
    regexp_extract,
    sha2,
    struct,
    substr,
    unhex,
    unix_micros,
    when,
)

from feedmill.functions.times import HOUR, MICROS_PER_SECOND
from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import lookup_join
from feedmill.operators.ordering import with_exclusive_running_aggregate

_RETWEET_PREFIX_PATTERN = r"\ART @([A-Za-z0-9_]+): "


def retweet_cascades(tweets: DataFrame) -> DataFrame:
    """Return the retweet count, time range and original tweet per retweeted handle and text.

    Tweets are deduplicated by id, keeping the earliest row. The original is the latest non-retweet
    with identical text created at or before the first retweet, or null if none was collected.
    """
    handle = regexp_extract("first.text", _RETWEET_PREFIX_PATTERN, 1)
    prefix_length = when(handle != "", length(handle) + len("RT @: ")).otherwise(0)
    body = substr("first.text", prefix_length + 1)
    # Keep the text only for retweets. Originals are joined on the text's digest.
    posts = materialize(
        tweets.dropna(subset=["id", "created_at", "text"])
        .groupBy("id")
        .agg(F.min(struct("created_at", "text")).alias("first"))
        .select(
            "id",
            "first.created_at",
            lower(handle).alias("handle"),
            when(handle != "", body).alias("body"),
            unhex(sha2(body, 256)).alias("digest"),
        )
    ).rows
    cascades = materialize(
        posts.filter(col("handle") != "")
        .groupBy("handle", "body", "digest")
        .agg(
            count("*").alias("retweet_count"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    ).rows
    originals = _latest_originals(posts.filter(col("handle") == ""), cascades)
    return lookup_join(
        cascades, materialize(originals), ["digest", "first_at"], "left"
    ).select(
        *("handle", "body", "retweet_count", "first_at", "last_at"),
        col("original.id").alias("original_id"),
        col("original.created_at").alias("original_at"),
    )


def _latest_originals(candidates: DataFrame, cascades: DataFrame) -> DataFrame:
    """Find the `original` for each `digest` as of `first_at`, using a running maximum per digest.

    The maximum is computed in hourly blocks, which avoids a many-to-many join for texts that are
    posted and retweeted very often.
    """
    retweeted_digests = materialize(cascades.select("digest").distinct())
    originals = (
        lookup_join(candidates, retweeted_digests, ["digest"], "left_semi")
        .groupBy("digest", "created_at")
        .agg(F.max("id").alias("id"))
    )
    lookup_keys = cascades.select(
        "digest", col("first_at").alias("created_at")
    ).distinct()
    is_lookup_row = col("id").isNull()
    timeline = with_exclusive_running_aggregate(
        materialize(originals.unionByName(lookup_keys, allowMissingColumns=True)).rows,
        "original",
        F.max,
        when(~is_lookup_row, struct("created_at", "id")),
        position=2 * unix_micros("created_at") + is_lookup_row.cast("int"),
        block_sizes=[2 * HOUR * MICROS_PER_SECOND],
        group=["digest"],
    )
    return timeline.filter(is_lookup_row).select(
        "digest", col("created_at").alias("first_at"), "original"
    )
