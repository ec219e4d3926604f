"""Explicit schemas for job inputs and outputs. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def columns(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of `bases` followed by the nullable `fields`."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# The six requested tweet fields, as they appear in feed responses and message payloads.
FEED_TWEET = columns(
    created_at=STRING,
    edit_history_tweet_ids=ArrayType(STRING),
    id=STRING,
    lang=STRING,
    source=STRING,
    text=STRING,
)

FEED_RESPONSE = columns(
    response_id=BIGINT,
    connection_id=BIGINT,
    received_at=TIMESTAMP,
    data=columns(FEED_TWEET, author_id=STRING, possibly_sensitive=BOOLEAN),
    errors=ArrayType(columns(title=STRING, detail=STRING)),
)

STREAM_RULE = columns(rule_id=BIGINT, keyword=STRING, added_at=TIMESTAMP)

RULE_EXPRESSION = columns(rule_id=BIGINT, expression=STRING)

DELETION_NOTICE = columns(notice_id=BIGINT, tweet_id=BIGINT, noticed_at=TIMESTAMP)

DELIVERY = columns(
    delivery_id=BIGINT,
    message_id=BIGINT,
    publish_time=TIMESTAMP,
    delivered_at=TIMESTAMP,
    payload=BINARY,
)

DEAD_LETTER = columns(DELIVERY, reason=STRING)

RAW_TWEET = columns(
    created_at=TIMESTAMP,
    edit_history_tweet_ids=ArrayType(BIGINT),
    id=BIGINT,
    lang=STRING,
    source=STRING,
    text=STRING,
)

SOURCE_COUNT = columns(processing_time=TIMESTAMP, source=STRING, tweet_count=BIGINT)

WINDOW_COUNT = columns(SOURCE_COUNT, window_start=TIMESTAMP, window_end=TIMESTAMP)

QUOTE = columns(
    quote_id=BIGINT,
    symbol=STRING,
    trade_date=DATE,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    adj_close=DOUBLE,
    volume=BIGINT,
    fetched_at=TIMESTAMP,
)

STAGED_OBJECT = columns(
    object_id=BIGINT,
    bucket_name=STRING,
    object_name=STRING,
    updated_at=TIMESTAMP,
    body=STRING,
)

# The tickers of the wide price table, in column order.
TRACKED_TICKERS = ("AMZN", "GOOGL", "MSFT")


def wide_price_schema(tickers: tuple[str, ...] = TRACKED_TICKERS) -> StructType:
    """Build the wide price table schema: a `Date` column and one price column per ticker."""
    return columns(Date=DATE, **dict.fromkeys(tickers, DOUBLE))
