"""Parse a column of RFC 4180 CSV text into records, fields and typed values.

Spark's CSV reader works on files rather than columns, does not number records, and accepts padded
or loosely formatted values. All regex quantifiers are possessive, so matching takes linear time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

# An opening quote only counts at the start of a field; if unclosed, it consumes the remaining text.
_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = r'\A"(?:[^"]++|"")*+"\z'

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DECIMAL = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def split_records(body: Column | str) -> Column:
    """Split CSV text into records on LF or CRLF line endings, skipping empty lines."""
    return regexp_extract_all(body, lit(_RECORD), 0)


def fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Malformed quoting is left as is."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def parse_date(field: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is malformed or not a valid calendar date."""
    return when(field.rlike(rf"\A{_DATE}\z"), field.try_cast("date"))


def parse_decimal(field: Column) -> Column:
    """Parse a decimal with optional sign and exponent as a double, returning null if invalid."""
    return when(field.rlike(rf"\A{_DECIMAL}\z"), field.try_cast("double"))


def is_price_record(record: Column, price_count: int) -> Column:
    """Check whether a record is a date and `price_count` numbers or NaNs. Fields may be empty."""

    def build_field_pattern(value_pattern: str) -> str:
        return f'(?:{value_pattern}|"(?:{value_pattern})?+")?+'

    record_pattern = rf"\A{build_field_pattern(_DATE)}(?:,{build_field_pattern(f'{_DECIMAL}|NaN')}){{{price_count}}}+\z"
    date = btrim(substring_index(record, ",", 1), lit('"'))
    return record.rlike(record_pattern) & (
        (date == "") | date.try_cast("date").isNotNull()
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    unescaped = replace(inner, lit('""'), lit('"'))
    return when(field.rlike(_QUOTED_FIELD), unescaped).otherwise(field)
