"""Per-document text metrics, implemented as Spark expressions that need no shuffle.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WINDOW_WORDS = 5

_SPACE = r"\x20\x09-\x0D"
_WORD = f"[^{_SPACE}]+"
_LETTERLESS_WORD = rf"(?<![^{_SPACE}])[^{_SPACE}\p{{L}}]++(?![^{_SPACE}])"
_POSITION_BITS = 32


def word_count(text: Column) -> Column:
    return size(_extract_words(text))


def word_characters(text: Column) -> Column:
    return length(concat_ws("", _extract_words(text)))


def symbols(text: Column) -> Column:
    return regexp_count(text, lit("[#*$%&|<>]"))


def capitals(text: Column) -> Column:
    return regexp_count(text, lit(r"\p{Lu}"))


def garbled_characters(text: Column) -> Column:
    """Count replacement characters and non-whitespace control characters."""
    return regexp_count(text, lit(r"[\x00-\x08\x0E-\x1F�]"))


def letterless_words(text: Column) -> Column:
    return regexp_count(text, lit(_LETTERLESS_WORD))


def duplicate_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def count_duplicates(sorted_lines: Column) -> Column:
        return size(
            F.filter(sorted_lines, lambda line, i: line == get(sorted_lines, i - 1))
        )

    return _let(sort_array(lines), count_duplicates)


def repeated_words(text: Column) -> Column:
    """Count words covered by any occurrence of a word 5-gram that appears more than once.

    Sorting the numeric n-gram hashes narrows the search to a few candidates. Only those are built
    and compared as strings, which keeps the count exact despite hash collisions.
    """

    def count_repeated(words: Column) -> Column:
        def get_ngram(start: Column) -> list[Column]:
            return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

        def pack_hash_and_position(start: Column) -> Column:
            return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
                start
            )

        def resolve_ngram(candidate: Column) -> Column:
            start = candidate.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
            return struct(
                concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
            )

        hashes = transform(
            sequence(lit(0), size(words) - WINDOW_WORDS), pack_hash_and_position
        )
        candidates = _filter_duplicate_entries(
            hashes, lambda entry: shiftright(entry, _POSITION_BITS)
        )
        duplicates = _filter_duplicate_entries(
            transform(candidates, resolve_ngram), lambda entry: entry["words"]
        )
        num_covered = _let(
            sort_array(transform(duplicates, lambda entry: entry["start"])),
            _count_covered_words,
        )
        return when(size(words) > WINDOW_WORDS, num_covered).otherwise(0)

    return _let(_extract_words(text), count_repeated)


METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": word_characters,
    "n_symbols": symbols,
    "n_capitals": capitals,
    "n_garbled": garbled_characters,
    "n_letterless_words": letterless_words,
    "n_dup_lines": duplicate_lines,
    "n_repeat_words": repeated_words,
}


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _filter_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return all entries with a non-unique key. `key_fn` must return the leading sort key."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return (key_fn(entry) == key_fn(prev_entry)) | (
                key_fn(entry) == key_fn(next_entry)
            )

        return F.filter(sorted_entries, is_duplicate)

    return _let(sort_array(entries), filter_sorted)


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the n-grams at `starts`, which must be sorted."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it per element."""
    return transform(array(value), body)[0]
