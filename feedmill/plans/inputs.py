"""Definitions of the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmill import schemas
from feedmill.sources.tables import read_table


@dataclass(frozen=True)
class InputTable:
    """A table stored in the data directory as the Parquet file or directory `<name>.parquet`."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, self.path(data_dir), self.schema)


FEED = InputTable("feed_responses", schemas.FEED_RESPONSE)
RULES = InputTable("stream_rules", schemas.STREAM_RULE)
DELIVERIES = InputTable("topic_messages", schemas.DELIVERY)
ARCHIVE = InputTable("tweet_archive", schemas.RAW_TWEET)
COUNTS = InputTable("count_history", schemas.SOURCE_COUNT)
QUOTES = InputTable("daily_quotes", schemas.QUOTE)
STAGED = InputTable("staged_objects", schemas.STAGED_OBJECT)
EXPRESSIONS = InputTable("rule_expressions", schemas.RULE_EXPRESSION)
NOTICES = InputTable("deletion_notices", schemas.DELETION_NOTICE)

INPUT_TABLES = (
    FEED,
    RULES,
    DELIVERIES,
    ARCHIVE,
    COUNTS,
    QUOTES,
    STAGED,
    EXPRESSIONS,
    NOTICES,
)
