"""Strict parsing of JSON objects.

Plain `from_json` accepts single quotes and ignores trailing content; here the input must be exactly
one object. For duplicate keys, the last value is used. A string field receives any JSON value as
text. A variant field preserves the JSON type, and is SQL null only if the key is missing. Variants
cannot represent objects with duplicate keys, so such input is parsed a second time without
variants.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    date_add,
    from_json,
    get,
    lit,
    make_date,
    map_keys,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from feedmill.schemas import STRING, VARIANT, columns

STRING_MARKER = "s"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'

# Sentinel key that ends the wrapper around the input. Randomized so the input cannot spoof it.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

# Infinity literals that Spark's parser accepts but no JSON serializer emits.
_NONSTANDARD_INFINITY = r"\+I|-INF"

_UTC_OFFSET = r"(Z|[+-]\d\d(?::?\d\d)?)"
_COMMON_TIMESTAMP = rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?{_UTC_OFFSET}\z"
_ISO_TIMESTAMP = rf"\A(\d{{4}})(-?)(\d\d)\2(\d\d)T(\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d++))?)?)?{_UTC_OFFSET}\z"
_WEEK_OR_ORDINAL_DATE = r"\A(\d{4})(-?)(?:W(\d\d)\2([1-7])|(\d{3}))(T.*+)\z"


def parse(
    text: Column, schema: StructType | MapType, allow_single_quotes: bool = False
) -> Column:
    """Parse `text` for `only_object`. This is expensive, so store the result in a column."""
    # With this wrapper, trailing content either causes a syntax error or appears as a third item.
    wrapped = concat(lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":""}}]}}'))
    item_schema = (
        columns(schema, **{_END_SENTINEL: STRING})
        if isinstance(schema, StructType)
        else schema
    )
    options = {
        "allowSingleQuotes": allow_single_quotes,
        "columnNameOfCorruptRecord": "malformed",
    }
    return from_json(
        wrapped, columns(items=ArrayType(item_schema), malformed=STRING), options
    )


def only_object(parsed: Column) -> Column:
    """Return the parsed object, or null if the input was not exactly one JSON object."""
    items = parsed["items"]
    is_well_formed = (
        parsed["malformed"].isNull() & get(items, 1)[_END_SENTINEL].isNotNull()
    )
    return when(is_well_formed & (size(items) == 2), get(items, 0))


def validate_parsed_object(
    text: Column,
    parsed: Column,
    schema: StructType | MapType,
    allow_single_quotes: bool = False,
) -> Column:
    """Apply `only_object`, correcting cases where Spark's parser is too lenient or too strict."""
    may_have_invalid_infinity = text.contains("+I") | text.contains("-INF")
    has_invalid_infinity = may_have_invalid_infinity & regexp_replace(
        text, _STRING_LITERAL, ""
    ).rlike(_NONSTANDARD_INFINITY)
    obj = only_object(parsed)
    if isinstance(schema, StructType) and VARIANT in (
        field.dataType for field in schema
    ):
        obj = (
            obj
            if allow_single_quotes
            else coalesce(obj, _parse_object_fallback(text, schema))
        )
    return when(~has_invalid_infinity, obj)


def is_string_member(text: Column, name: str) -> Column:
    """Check whether field `name` of a valid object is a JSON string. Re-parses `text`."""
    value = from_json(text, columns(**{name: VARIANT}))[name]
    return schema_of_variant(value) == "STRING"


def mark_strings(text: Column) -> Column:
    """Prefix every string, including keys, with `STRING_MARKER` so `json_type` can identify it.

    Parsing unknown fields as variants instead would fail on nested objects with duplicate keys.
    """
    return regexp_replace(text, _STRING_LITERAL, f'"{STRING_MARKER}$1')


def json_type(marked_value: Column) -> Column:
    """Return the JSON type of a field parsed as a string from `mark_strings` output."""
    return (
        when(marked_value.startswith(STRING_MARKER), "string")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isNull(), "null")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def parse_int64(text: Column) -> Column:
    """Parse a quoted or unquoted integer as a bigint, returning null if invalid or on overflow."""
    return when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("bigint"))


def parse_int64_array(value: Column) -> Column:
    """Apply `parse_int64` to each element of a variant, returning null if it is not an array."""

    def parse_item(item: Column) -> Column:
        # Once cast to string, the decimal 1.0 is indistinguishable from the integer 1.
        is_decimal = schema_of_variant(item).startswith("DECIMAL")
        return when(~is_decimal, parse_int64(item.cast("string")))

    return transform(value.try_cast("array<variant>"), parse_item)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in Z or a UTC offset, returning null if invalid."""
    normalized = transform(array(text), _normalize_to_calendar_date)
    fallback = when(
        text.rlike(_WEEK_OR_ORDINAL_DATE),
        transform(normalized, _parse_calendar_timestamp)[0],
    )
    return coalesce(_parse_calendar_timestamp(text), fallback)


def _normalize_to_calendar_date(text: Column) -> Column:
    """Rewrite a timestamp's week date (2023-W17-4) or ordinal date (2023-117) as a calendar date.

    Returns null if the day does not exist in that year.
    """
    year, separator, week, weekday, ordinal, time_part = (
        regexp_extract(text, _WEEK_OR_ORDINAL_DATE, group) for group in range(1, 7)
    )
    year, week, weekday, ordinal = (
        part.try_cast("int") for part in (year, week, weekday, ordinal)
    )
    # ISO week 1 contains January 4, and each week belongs to the year of its Thursday.
    january_4 = make_date(year, lit(1), lit(4))
    thursday = date_add(january_4, 7 * (week - 1) + 3 - F.weekday(january_4))
    ordinal_date = date_add(january_4, ordinal - 4)
    calendar_date = coalesce(
        when(F.year(thursday) == year, date_add(thursday, weekday - 4)),
        when(F.year(ordinal_date) == year, ordinal_date),
    )
    return concat(replace(calendar_date.cast("string"), lit("-"), separator), time_part)


def _parse_calendar_timestamp(text: Column) -> Column:
    # Prefix minutes and seconds with 0 so missing ones default to zero, then strip any extra 0.
    padded = regexp_replace(text, _ISO_TIMESTAMP, "$1-$3-$4T$5:0$7:0$8.$9\\0$10")
    rewritten = regexp_replace(padded, r":0(\d\d)", ":$1")
    normalized = when(text.rlike(_COMMON_TIMESTAMP), text).when(
        text.rlike(_ISO_TIMESTAMP), rewritten
    )
    return normalized.try_cast("timestamp")


def _parse_object_fallback(text: Column, schema: StructType) -> Column:
    """Parse all fields as strings, then rebuild variant fields from their text and JSON type.

    Objects and arrays that cannot be represented as variants are kept as strings.
    """
    string_schema = columns(**dict.fromkeys(schema.names, STRING))
    marked_schema = columns(**{STRING_MARKER + name: STRING for name in schema.names})

    def rebuild_struct(obj: Column) -> Column:
        def build_variant(name: str) -> Column:
            marked = mark_strings(text)
            marked_keys = map_keys(from_json(marked, MapType(STRING, STRING)))
            is_string = (
                json_type(from_json(marked, marked_schema)[STRING_MARKER + name])
                == "string"
            )
            value = coalesce(obj[name], lit("null"))
            variant = coalesce(
                when(~is_string, try_parse_json(value)), value.cast(VARIANT)
            )
            return when(array_contains(marked_keys, STRING_MARKER + name), variant)

        values = [
            (
                build_variant(field.name)
                if field.dataType == VARIANT
                else obj[field.name]
            ).alias(field.name)
            for field in columns(schema, **{_END_SENTINEL: STRING})
        ]
        return when(obj.isNotNull(), struct(*values))

    # Inside `transform`, each step is evaluated once, and only for rows that need the fallback.
    parsed = transform(array(text), lambda json_text: parse(json_text, string_schema))
    return transform(transform(parsed, only_object), rebuild_struct)[0]
