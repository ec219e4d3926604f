"""Serialize tweets as JSON messages. Both output formats decode to the same six fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    date_format,
    encode,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from feedmill.functions.times import DAY, MICROS_PER_SECOND, utc_day
from feedmill.schemas import FEED_TWEET

# JSON's two-character escape sequences. The backslash must be replaced first.
_SHORT_ESCAPES = {
    "\\": r"\\",
    '"': r"\"",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}


def tweet_to_json(tweet: Column) -> Column:
    """Serialize a struct with the six `FEED_TWEET` fields as compact UTF-8 JSON."""
    fields = struct(*(tweet[name].alias(name) for name in FEED_TWEET.names))
    return to_json(fields, {"ignoreNullFields": "false"})


def raw_tweet_to_json(tweet: Column) -> Column:
    """Serialize a raw table struct as JSON with quoted ids and the spacing of historical messages.

    Only two-character escapes are applied. Use `escape_unprintable` to finish escaping the result.
    """
    history = transform(
        tweet["edit_history_tweet_ids"], lambda id_: _quote(id_.cast("string"))
    )
    fields = {
        "created_at": _quote(format_feed_timestamp(tweet["created_at"])),
        "edit_history_tweet_ids": _wrap_or_null("[", array_join(history, ", "), "]"),
        "id": _quote(tweet["id"].cast("string")),
        **{
            name: _quote(_apply_short_escapes(tweet[name]))
            for name in ("lang", "source", "text")
        },
    }
    serialized = (concat(lit(f'"{name}": '), value) for name, value in fields.items())
    return _wrap_or_null("{", concat_ws(", ", *serialized), "}")


def escape_unprintable(json_text: Column) -> Column:
    """Escape all but printable ASCII as \\u plus four lowercase hex digits per UTF-16 code unit."""
    runs = regexp_extract_all(json_text, lit("[ -~]+|[^ -~]+"), 0)
    return array_join(transform(runs, _escape_run), "")


def format_feed_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in the feed's format: ISO-8601 in UTC, truncated to milliseconds."""
    # Format the time of day on a date with no clock transition in any session time zone.
    micros_of_day = pmod(unix_micros(timestamp), lit(DAY * MICROS_PER_SECOND))
    midnight = lit("1970-01-15").cast("timestamp_ntz")
    time_of_day = midnight + expr("INTERVAL 1 MICROSECOND") * micros_of_day
    return concat(
        utc_day(timestamp).cast("string"),
        date_format(time_of_day, "'T'HH:mm:ss.SSS'Z'"),
    )


def _quote(text: Column) -> Column:
    return _wrap_or_null('"', text, '"')


def _wrap_or_null(prefix: str, text: Column, suffix: str) -> Column:
    return coalesce(concat(lit(prefix), text, lit(suffix)), lit("null"))


def _apply_short_escapes(text: Column) -> Column:
    for character, escape in _SHORT_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _escape_run(run: Column) -> Column:
    utf16_units = lower(F.hex(encode(run, "UTF-16BE")))
    escaped = regexp_replace(utf16_units, "....", r"\\u$0")
    return when(F.ascii(run).between(ord(" "), ord("~")), run).otherwise(escaped)
