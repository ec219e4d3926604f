"""Recover tweets from payloads rejected by the strict decoder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    decode,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
    try_element_at,
    when,
)

from feedmill.functions.json_reading import (
    parse_timestamp,
    parse_int64,
    parse_int64_array,
)
from feedmill.operators.messages import PAYLOAD_FIELDS, with_json_object

# Hex-encoded valid UTF-16: a byte order mark, then single code units and surrogate pairs.
_UTF16_HEX_PATTERN = (
    r"\AFEFF(?:(?:[^D].|D[0-7])..|D[89AB]..D[C-F]..)*+\z"
    r"|\AFFFE(?:..(?:[^D].|D[0-7])|..D[89AB]..D[C-F])*+\z"
)
_OUTER_BRACKETS_PATTERN = r"(?s)\A\s*+\[(.*)\]\s*+\z"


def with_repaired_tweet(dead_letters: DataFrame) -> DataFrame:
    """Add `data`: the payload's tweet in the feed schema, or null if no id can be recovered.

    No values are imputed. UTF-16, single quotes and an array-wrapped object are accepted, and
    invalid UTF-8 bytes become U+FFFD. An invalid timestamp becomes null and invalid edit history
    entries are dropped. An invalid id falls back to the last edit history entry, which is the
    tweet's own id. Truncated payloads are not repaired, because part of their text is lost.
    """
    raw_fields = col("_members")
    edit_history = parse_int64_array(raw_fields["edit_history_tweet_ids"])
    tweet_id = coalesce(
        parse_int64(raw_fields["id"]), try_element_at(edit_history, lit(-1))
    )
    tweet = struct(
        when(
            parse_timestamp(raw_fields["created_at"]).isNotNull(),
            raw_fields["created_at"],
        ).alias("created_at"),
        array_compact(edit_history)
        .cast("array<string>")
        .alias("edit_history_tweet_ids"),
        tweet_id.cast("string").alias("id"),
        *(
            raw_fields[name].cast("string").alias(name)
            for name in ("lang", "source", "text")
        ),
    )
    json_text = regexp_replace(_decode_payload(), _OUTER_BRACKETS_PATTERN, "$1")
    parsed = with_json_object(
        dead_letters, "_members", json_text, PAYLOAD_FIELDS, single_quotes=True
    )
    return parsed.withColumn("data", when(tweet_id.isNotNull(), tweet)).drop("_members")


def _decode_payload() -> Column:
    utf8 = make_valid_utf8(col("payload").cast("string"))
    without_bom = regexp_replace(utf8, "\\A\N{BYTE ORDER MARK}", "")
    is_utf16 = F.hex("payload").rlike(_UTF16_HEX_PATTERN)
    return when(is_utf16, decode("payload", "UTF-16")).otherwise(without_bom)
