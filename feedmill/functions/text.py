"""Tokenization, tag extraction and keyword matching for tweet text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    contains,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    upper,
)

TOKEN = r"[\p{L}\p{N}_]+"


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of letters, numbers and underscores, preserving order."""
    return regexp_extract_all(lower(text), lit(TOKEN), 0)


def distinct_tokens(text: Column | str) -> Column:
    """Return the distinct tokens in `text`."""
    return array_distinct(tokenize(text))


def hashtags(text: Column | str) -> Column:
    """Extract the distinct tokens that directly follow a '#'."""
    return _extract_prefixed_tokens("#", text)


def mentions(text: Column | str) -> Column:
    """Extract the distinct tokens that directly follow an '@'."""
    return _extract_prefixed_tokens("@", text)


def cashtags(text: Column | str) -> Column:
    """Extract the distinct ASCII letter sequences that directly follow a '$', in uppercase."""
    # Uppercase after matching, since uppercasing maps some non-ASCII letters (e.g. U+00DF) to ASCII.
    tags = regexp_extract_all(text, lit(r"\$([A-Za-z]+)"), 1)
    return array_distinct(transform(tags, lambda tag: upper(tag)))


def contains_all_terms(text_tokens: Column | str, terms: Column | str) -> Column:
    """Check whether `terms` is a non-empty subset of `text_tokens`."""
    return (size(terms) > 0) & (size(array_except(terms, text_tokens)) == 0)


def matches_keyword(text: Column | str, keyword: str) -> Column:
    """Check whether every token of `keyword` is a token of `text`. Null text never matches."""
    terms = tokenize(lit(keyword))
    # The substring check is much cheaper than tokenizing and filters out most rows.
    return contains(lower(text), get(terms, 0)) & contains_all_terms(
        tokenize(text), terms
    )


def _extract_prefixed_tokens(prefix: str, text: Column | str) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(f"{prefix}({TOKEN})"), 1))
