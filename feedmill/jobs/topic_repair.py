"""Quarantine a topic's invalid deliveries and republish its missing messages."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from feedmill.functions.json_writing import tweet_to_json
from feedmill.functions.times import millis_between
from feedmill.operators.evaluation import materialize
from feedmill.operators.mending import with_repaired_tweet
from feedmill.operators.messages import (
    decode_sources,
    decode_tweets,
    encode_raw_tweets,
    encode_feed_messages,
    with_tweet_id,
)
from feedmill.operators.ordering import latest_per_key
from feedmill.operators.windows import (
    LATENESS_SECONDS,
    WINDOW_SECONDS,
    with_lateness_status,
    with_windows,
)
from feedmill.schemas import DEAD_LETTER, DELIVERY, STRING, TIMESTAMP, columns
from feedmill.sources.tables import SnapshotTable
from feedmill.sources.topics import open_topic

LATE_DELIVERY = columns(
    DELIVERY, source=STRING, window_start=TIMESTAMP, window_end=TIMESTAMP
)


def quarantine_deliveries(deliveries: DataFrame, table: str) -> DataFrame:
    """Overwrite `table` with deliveries that would break the export or count job and return it."""
    dead_letter_table = SnapshotTable(deliveries.sparkSession, table, DEAD_LETTER)
    decoded = decode_tweets(deliveries, require_source=True)
    dead_letter_table.replace(decoded.filter(col("reason").isNotNull()))
    return dead_letter_table.read()


def replay_dead_letters(
    dead_letters: DataFrame, topic: str, load: str | None = None
) -> DataFrame:
    """Repair dead letters where possible and publish them to `topic`, deduplicated by message id.

    Returns every dead letter with its tweet `id`, which is null if no tweet was recovered. Pass a
    `load` name to make reruns idempotent.
    """
    repaired = materialize(with_repaired_tweet(dead_letters).drop("payload")).rows
    tweets = latest_per_key(
        repaired.dropna(subset="data"),
        ["message_id"],
        ["delivered_at", "delivery_id"],
        ["data"],
    )
    payload = tweet_to_json(col("data")).cast("binary")
    _publish_now(tweets.withColumn("payload", payload), topic, load)
    tweet_id = col("data.id").cast("bigint")
    return repaired.select("delivery_id", "message_id", "reason", tweet_id.alias("id"))


def audit_lateness(
    deliveries: DataFrame,
    table: str,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Overwrite `table` with the deliveries that the windowed count drops as late.

    Returns delivery counts per window: total, unreadable, on time, late but kept, and dropped.
    """
    classified = with_lateness_status(
        with_windows(deliveries, window_seconds), lateness_seconds
    )
    status = when(col("reason").isNotNull(), "unreadable").otherwise(col("timing"))

    dropped = decode_sources(classified.filter(col("timing") == "dropped"))
    late_data_table = SnapshotTable(deliveries.sparkSession, table, LATE_DELIVERY)
    late_data_table.replace(dropped.filter(col("reason").isNull()))

    lateness_ms = when(
        status == "dropped", millis_between("window_end", "delivered_at")
    )
    return (
        decode_sources(classified)
        .groupBy("window_start")
        .agg(
            count("*").alias("deliveries"),
            count_if(status == "unreadable").alias("unreadable"),
            count_if(status == "on_time").alias("on_time"),
            count_if(status == "late").alias("late_kept"),
            count_if(status == "dropped").alias("dropped"),
            F.max(lateness_ms).alias("worst_late_ms"),
        )
    )


def replay_tweets(tweets: DataFrame, topic: str, load: str | None = None) -> None:
    """Publish every row of the raw table to `topic`, in the publisher's exact format.

    Pass a `load` name to make reruns idempotent.
    """
    # Duplicate rows are separate messages, so each row gets its own id. A random XOR mask avoids
    # collisions with ids from other replays.
    message_id = monotonically_increasing_id().bitwiseXOR(lit(secrets.randbits(63)))
    _publish_now(
        encode_raw_tweets(tweets).withColumn("message_id", message_id), topic, load
    )


def republish_lost(
    responses: DataFrame, deliveries: DataFrame, topic: str, load: str | None = None
) -> DataFrame:
    """Publish feed tweets missing from the readable deliveries to `topic`, deduplicated by id.

    Returns each missing tweet with its number of `responses` and its first response. Retries are
    idempotent: `load` defaults to a name derived from a digest of the missing tweets.
    """
    first_response = min_by(
        struct("response_id", "received_at", "data"),
        struct("received_at", "response_id"),
    )
    received = (
        responses.filter(col("data.id").isNotNull())
        .groupBy("data.id")
        .agg(count("*").alias("responses"), first_response.alias("first"))
    )
    published_ids = with_tweet_id(deliveries).select("id").distinct()
    # Materialize before publishing so the result stays valid if `deliveries` is read from `topic`.
    missing = materialize(
        received.join(published_ids, "id", "left_anti").select(
            "id", "responses", "first.*"
        ),
        digest=F.hex(bit_xor(xxhash64("id", "response_id"))),
    )
    _publish_now(
        encode_feed_messages(missing.rows),
        topic,
        load or f"lost-{missing.totals['digest']}",
    )
    return missing.rows.select(
        "id", "responses", "response_id", "received_at", "data.source"
    )


def _publish_now(messages: DataFrame, topic: str, load: str | None = None) -> None:
    timestamped = messages.select(
        "message_id", current_timestamp().alias("publish_time"), "payload"
    )
    open_topic(messages.sparkSession, topic).create_if_absent().publish(
        timestamped, load
    )
