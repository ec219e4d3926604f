"""Streaming jobs that export a subscription's deliveries to tables as individual rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
)

from feedmill.jobs.raw_table import RawTable, decode_for_storage
from feedmill.operators.evaluation import measure
from feedmill.operators.joins import fits_broadcast, lookup_join
from feedmill.schemas import BIGINT, DELIVERY, TIMESTAMP, columns
from feedmill.sources.storage import Location
from feedmill.sources.tables import (
    AppendTable,
    append_to_partitions,
    empty_dataframe,
    read_table,
)
from feedmill.sources.topics import open_topic
from feedmill.streaming.running import StreamJob, StreamRun

DEDUPLICATED_MESSAGE = columns(DELIVERY, replaces=BIGINT)
MESSAGE_KEY = columns(message_id=BIGINT, delivered_at=TIMESTAMP, delivery_id=BIGINT)

# Keys are grouped into ranges of 2^18 message IDs, assigned round-robin to a fixed set of buckets.
_ID_RANGE_BITS = 18
_KEY_BUCKETS = 4096


def export_tweets(
    spark: SparkSession,
    subscription: str,
    table: str,
    dead_letters: str,
    run: StreamRun,
    strict: bool = False,
) -> StreamJob:
    """Append valid deliveries to the raw tweet table and invalid ones to `dead_letters`.

    With `strict`, an invalid delivery fails the job instead, and none of its batch is written.
    """
    raw_table = RawTable(spark, table, dead_letters, strict)
    deliveries = open_topic(spark, subscription).subscribe(run.batch_limit)
    return StreamJob(decode_for_storage(deliveries), raw_table.append, run)


def deduplicate_messages(
    spark: SparkSession, subscription: str, table: str, run: StreamRun
) -> StreamJob:
    """Write each message's earliest delivery, by `delivered_at` then `delivery_id`, to `table`.

    Redeliveries can arrive at any time, so streaming state could never be evicted. Seen keys are
    instead stored in a narrow index table under `<table>/_keys`, and each batch reads only the ID
    ranges it needs. If an earlier delivery is processed after a later one, it is appended with the
    later one's ID in `replaces`. `read_deduplicated` filters out the superseded rows.
    """
    output_table = AppendTable(spark, table, DEDUPLICATED_MESSAGE).create_if_absent()
    key_index = output_table.location / "_keys"
    arrival_order = struct("delivered_at", "delivery_id")
    delivery = struct("delivery_id", "publish_time", "delivered_at", "payload")

    def write_batch(batch: DataFrame, load: str) -> None:
        existing = read_existing_keys(key_index, batch).select(
            "message_id", arrival_order.alias("known")
        )
        incoming = batch.select(
            "message_id", arrival_order.alias("arrival"), delivery.alias("delivery")
        )
        new_rows = (
            existing.unionByName(incoming, allowMissingColumns=True)
            .groupBy("message_id")
            .agg(
                F.min("known").alias("known"),
                F.min("arrival").alias("arrival"),
                min_by("delivery", "arrival").alias("delivery"),
            )
            .filter(col("known").isNull() | (col("arrival") < col("known")))
            .select(
                "message_id", "delivery.*", col("known.delivery_id").alias("replaces")
            )
        )
        output_table.append(new_rows, load)
        # Read keys from the committed load so a replay completes a partial index write consistently.
        if output_table.location.holds(f"load={load}"):
            new_keys = read_table(
                spark, f"{output_table.path}/load={load}", MESSAGE_KEY
            )
            append_to_partitions(
                new_keys.withColumn("shelf", _key_bucket()), key_index, "shelf", load
            )

    return StreamJob(
        open_topic(spark, subscription).subscribe(run.batch_limit), write_batch, run
    )


def read_deduplicated(spark: SparkSession, table: str) -> DataFrame:
    """Read the output of `deduplicate_messages`, returning one delivery per message."""
    rows = AppendTable(spark, table, DEDUPLICATED_MESSAGE).read()
    superseded_ids = rows.filter(col("replaces").isNotNull()).select(
        col("replaces").alias("delivery_id")
    )
    return lookup_join(
        rows, measure(superseded_ids), ["delivery_id"], "left_anti"
    ).drop("replaces")


def read_existing_keys(key_index: Location, batch: DataFrame) -> DataFrame:
    """Return a superset of the stored keys whose message IDs appear in `batch`.

    Only the buckets (`shelf=` partitions) for the batch's IDs are listed. The IDs are broadcast to
    filter out other keys before the shuffle; if they are too large to broadcast, those buckets are
    shuffled in full.
    """
    if not (existing_buckets := set(key_index.find("shelf=*"))):
        return empty_dataframe(key_index.spark, MESSAGE_KEY)
    id_range = array(F.min("message_id"), F.max("message_id"))
    ids = measure(
        batch.select("message_id"), span=id_range, shelves=collect_set(_key_bucket())
    )
    if not (
        buckets_to_read := existing_buckets
        & {f"shelf={bucket_id}" for bucket_id in ids.totals["shelves"]}
    ):
        return empty_dataframe(key_index.spark, MESSAGE_KEY)
    reader = key_index.spark.read.schema(MESSAGE_KEY).option(
        "recursiveFileLookup", True
    )
    keys = reader.parquet(*(f"{key_index.path}/{bucket}" for bucket in buckets_to_read))
    keys = keys.filter(col("message_id").between(*ids.totals["span"]))
    return (
        lookup_join(keys, ids, ["message_id"], "left_semi")
        if fits_broadcast(ids)
        else keys
    )


def _key_bucket() -> Column:
    return pmod(shiftright("message_id", _ID_RANGE_BITS), lit(_KEY_BUCKETS))
