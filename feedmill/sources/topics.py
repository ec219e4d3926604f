"""Message topics backed by a Parquet directory or by Kafka (requires Spark's Kafka connector).

Publishers provide `message_id`, `publish_time`, `payload` and an optional `rule_id` tag.
Consumers receive deliveries and track their offsets in their own checkpoints, so any number of
them can read the same topic independently.
"""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, shiftleft, struct
from pyspark.sql.streaming import DataStreamReader

from feedmill.schemas import BIGINT, DELIVERY, columns
from feedmill.sources.storage import Location
from feedmill.sources.tables import (
    AppendTable,
    append_to_partitions,
    read_table,
    stream_table,
)

TAGGED_DELIVERY = columns(DELIVERY, rule_id=BIGINT)

# Message columns sent as Kafka headers.
_HEADERS = ("message_id", "rule_id")


class FolderTopic:
    """A topic backed by a Parquet directory. A named load is published exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = AppendTable(spark, path, TAGGED_DELIVERY)

    def create_if_absent(self) -> "FolderTopic":
        self._table.location.make_folder()
        return self

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        self._table.append(to_deliveries(_with_rule_tag(messages)), load)

    def subscribe(self, batch_limit: int | None = None) -> DataFrame:
        """Stream deliveries, reading at most `batch_limit` files per micro-batch."""
        return stream_table(self._spark, self._table.path, DELIVERY, batch_limit)

    def read(self) -> DataFrame:
        """Read all retained deliveries as a batch DataFrame."""
        return self.read_tagged().drop("rule_id")

    def read_tagged(self) -> DataFrame:
        """Read all retained deliveries with their `rule_id`, which is null if untagged."""
        return read_table(self._spark, self._table.path, TAGGED_DELIVERY)


class KafkaTopic:
    """A Kafka topic. Publishing is at-least-once, so a retried load appears as redeliveries."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self._spark = spark
        self._name = name
        self._connection = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "includeHeaders": "true",
        }

    def create_if_absent(self) -> "KafkaTopic":
        """Do nothing, as Kafka topics are created by the broker or an administrator."""
        return self

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(topic=self._name, **self._connection).save()

    def subscribe(self, batch_limit: int | None = None) -> DataFrame:
        """Stream deliveries, reading at most `batch_limit` records per micro-batch."""
        limit_options = (
            {} if batch_limit is None else {"maxOffsetsPerTrigger": batch_limit}
        )
        return self._load(self._spark.readStream.options(**limit_options)).drop(
            "rule_id"
        )

    def read(self) -> DataFrame:
        """Read all retained deliveries as a batch DataFrame."""
        return self.read_tagged().drop("rule_id")

    def read_tagged(self) -> DataFrame:
        """Read all retained deliveries with their `rule_id`, which is null if untagged."""
        return self._load(self._spark.read)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.format("kafka").options(
            subscribe=self._name, startingOffsets="earliest"
        )
        return from_kafka_records(reader.options(**self._connection).load())


def open_topic(spark: SparkSession, address: str) -> FolderTopic | KafkaTopic:
    """Return a `KafkaTopic` for `kafka://host:port/name`, or a `FolderTopic` for any other path."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.lstrip("/"))
    return FolderTopic(spark, address)


def publish_by_rule(messages: DataFrame, root: str, load: str) -> None:
    """Publish each message to the folder topic `<root>/rule_id=<rule_id>` in a single pass."""
    root_location = Location(messages.sparkSession, root)
    append_to_partitions(to_deliveries(messages), root_location, "rule_id", load)


def read_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Read deliveries, including `rule_id`, from all topics written by `publish_by_rule`."""
    return (
        spark.read.schema(TAGGED_DELIVERY).parquet(root).select(*TAGGED_DELIVERY.names)
    )


def to_deliveries(messages: DataFrame) -> DataFrame:
    """Convert messages to folder topic deliveries: one per message, delivered at publish time."""
    return messages.withColumns(
        {"delivery_id": col("message_id"), "delivered_at": col("publish_time")}
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema. Kafka sets the publish timestamp itself."""

    def build_header(name: str) -> Column:
        encoded_value = col(name).cast("string").cast("binary")
        return struct(lit(name).alias("key"), encoded_value.alias("value"))

    headers = array(*map(build_header, _HEADERS)).alias("headers")
    return _with_rule_tag(messages).select(col("payload").alias("value"), headers)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to tagged deliveries, with IDs derived from partition and offset."""

    def parse_header(name: str) -> Column:
        first_match = get(F.filter("headers", lambda header: header["key"] == name), 0)
        return first_match["value"].cast("string").try_cast("bigint")

    delivery_id = shiftleft(col("partition").cast("bigint"), 48) + col("offset")
    return records.select(
        delivery_id.alias("delivery_id"),
        coalesce(parse_header("message_id"), delivery_id).alias("message_id"),
        col("timestamp").alias("publish_time"),
        col("timestamp").alias("delivered_at"),
        coalesce("value", lit(b"")).alias("payload"),
        parse_header("rule_id").alias("rule_id"),
    )


def _with_rule_tag(messages: DataFrame) -> DataFrame:
    if "rule_id" in messages.columns:
        return messages
    return messages.withColumn("rule_id", lit(None).cast(BIGINT))
