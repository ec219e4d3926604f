"""Encode tweets as messages and decode deliveries into typed rows, in batch or streaming jobs.

Decoding never raises on a bad payload. It adds a rejection `reason`, null for valid deliveries:

    encoding        the bytes are not valid UTF-8
    corrupt         the text is not exactly one JSON object
    missing_source  the object has no `source` field; an explicit null is allowed
    cast            an id is not a 64-bit integer, or `created_at` is not a valid ISO-8601 timestamp
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    from_json,
    is_variant_null,
    isnull,
    struct,
    substring,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import MapType, StructType

from feedmill.functions.json_reading import (
    parse_timestamp,
    parse_int64,
    parse_int64_array,
    validate_parsed_object,
    is_string_member,
    parse,
)
from feedmill.functions.json_writing import (
    escape_unprintable,
    raw_tweet_to_json,
    tweet_to_json,
)
from feedmill.operators.evaluation import with_column_once
from feedmill.schemas import FEED_TWEET, RAW_TWEET, STRING, VARIANT, columns

_EDIT_HISTORY_FIELD = "edit_history_tweet_ids"

# Read schema for payloads. Fields whose JSON type or presence matters are read as variants.
PAYLOAD_FIELDS = columns(
    created_at=STRING,
    edit_history_tweet_ids=VARIANT,
    id=STRING,
    lang=STRING,
    source=VARIANT,
    text=STRING,
)


def encode_feed_messages(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode each feed response as a message published at `received_at`, keeping `extra_cols`."""
    return responses.select(
        col("response_id").alias("message_id"),
        col("received_at").alias("publish_time"),
        tweet_to_json(col("data")).cast("binary").alias("payload"),
        *extra_cols,
    )


def with_decoded_tweet(messages: DataFrame) -> DataFrame:
    """Decode the output of `encode_feed_messages`, adding a `tweet` struct in the feed schema."""
    json_text = col("payload").cast("string")
    return messages.withColumn(
        "tweet", from_json(json_text, FEED_TWEET, {"mode": "FAILFAST"})
    )


def encode_raw_tweets(tweets: DataFrame) -> DataFrame:
    """Add `payload` to raw table rows, serialized as it was originally published."""
    encoded_payload = escape_unprintable(col("payload")).cast("binary")
    json_text = raw_tweet_to_json(struct(*RAW_TWEET.names))
    return with_column_once(tweets, "payload", json_text).withColumn(
        "payload", encoded_payload
    )


def decode_tweets(deliveries: DataFrame, require_source: bool = False) -> DataFrame:
    """Add the six typed columns of the raw table and a rejection `reason`."""
    raw, typed = col("_members"), col("_typed")
    coerced = struct(
        parse_timestamp(raw["created_at"]).alias("created_at"),
        parse_int64_array(raw[_EDIT_HISTORY_FIELD]).alias(_EDIT_HISTORY_FIELD),
        parse_int64(raw["id"]).alias("id"),
    )
    has_history = raw[_EDIT_HISTORY_FIELD].isNotNull() & ~is_variant_null(
        raw[_EDIT_HISTORY_FIELD]
    )
    has_cast_error = (
        (raw["created_at"].isNotNull() & typed["created_at"].isNull())
        | (raw["id"].isNotNull() & typed["id"].isNull())
        | (has_history & typed[_EDIT_HISTORY_FIELD].isNull())
        | exists(typed[_EDIT_HISTORY_FIELD], isnull)
    )
    reason = _count_rejection_reason() if require_source else _parse_failure_reason()
    parsed = _with_payload_fields(deliveries, *PAYLOAD_FIELDS.names)
    return with_column_once(parsed, "_typed", coerced).select(
        *deliveries.columns,
        "_typed.created_at",
        coalesce(typed[_EDIT_HISTORY_FIELD], array().cast("array<bigint>")).alias(
            _EDIT_HISTORY_FIELD
        ),
        "_typed.id",
        "_members.lang",
        _source_column(),
        "_members.text",
        reason.when(has_cast_error, "cast").alias("reason"),
    )


def decode_sources(deliveries: DataFrame) -> DataFrame:
    """Add `source` and a rejection `reason`. Counting uses no other field, so none is validated."""
    return _with_payload_fields(deliveries, "source").select(
        *deliveries.columns, _source_column(), _count_rejection_reason().alias("reason")
    )


def filter_countable(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries whose payload has a `source` field, and add it as a column."""
    return decode_sources(deliveries).filter(col("reason").isNull()).drop("reason")


def with_created_at(deliveries: DataFrame) -> DataFrame:
    """Add the parsed `created_at`, dropping deliveries where it is missing or invalid."""
    created_at = parse_timestamp(col("_members.created_at"))
    parsed = with_column_once(
        _with_payload_fields(deliveries, "created_at"), "created_at", created_at
    )
    return parsed.filter(col("created_at").isNotNull()).drop("_members")


def with_tweet_id(deliveries: DataFrame) -> DataFrame:
    """Add `id` as a string, keeping only deliveries where it is a JSON string or number."""
    # Reading as a string preserves every digit. Only ambiguous values like `true` are parsed again.
    id_text = col("id")
    is_type_ambiguous = id_text.isin("true", "false") | substring(id_text, 1, 1).isin(
        "[", "{", '"'
    )
    is_string = is_string_member(payload_text(), "id")
    return (
        _with_payload_fields(deliveries, "id")
        .select(*deliveries.columns, "_members.id")
        .filter(when(is_type_ambiguous, is_string).otherwise(id_text.isNotNull()))
    )


def payload_text() -> Column:
    """Return the `payload` column as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def with_json_object(
    df: DataFrame,
    output_col: str,
    json_text: Column,
    schema: StructType | MapType,
    single_quotes: bool = False,
) -> DataFrame:
    """Add `output_col`: the JSON object in `json_text`, or null. Valid input is parsed only once."""
    parsed = df.withColumn(output_col, parse(json_text, schema, single_quotes))
    return with_column_once(
        parsed,
        output_col,
        validate_parsed_object(json_text, col(output_col), schema, single_quotes),
    )


def _with_payload_fields(deliveries: DataFrame, *names: str) -> DataFrame:
    parsed, validated = _payload_parse_expressions(names)
    return with_column_once(
        deliveries.withColumn("_members", parsed), "_members", validated
    )


@functools.cache
def _payload_parse_expressions(names: tuple[str, ...]) -> tuple[Column, Column]:
    """Build the two `with_json_object` expressions. Cached because this takes half a second."""
    json_text = payload_text()
    schema = StructType([PAYLOAD_FIELDS[name] for name in names])
    return parse(json_text, schema), validate_parsed_object(
        json_text, col("_members"), schema
    )


def _source_column() -> Column:
    return col("_members.source").cast("string").alias("source")


def _parse_failure_reason() -> Column:
    reason = when(payload_text().isNull(), "encoding").otherwise("corrupt")
    return when(col("_members").isNull(), reason)


def _count_rejection_reason() -> Column:
    return _parse_failure_reason().when(
        col("_members.source").isNull(), "missing_source"
    )
