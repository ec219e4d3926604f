"""Compile feed rules into anchors that prefilter candidate tweets and steps that evaluate them.

A rule is a boolean expression of terms. Adjacent terms are implicitly ANDed, `OR` has lower
precedence, a leading `-` negates, and parentheses group:

    (cloud OR "rain cloud" OR #outage) -is:retweet lang:en

    word  "a phrase"  #hashtag  $CASHTAG  @handle  an emoji
    from:AUTHOR_ID  retweets_of:HANDLE  url:TEXT
    lang:CODE  source:"APP"  is:retweet|reply|edit|sensitive  has:hashtags|cashtags|mentions|links

The operators on the last line only narrow a rule: like negations, they cannot be used standalone.
"""

import re
import unicodedata
from collections import deque
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from feedmill.functions.text import TOKEN, cashtags, hashtags, mentions, tokenize

STEPS_SCHEMA = "array<struct<view: int, needle: string, if_found: int, otherwise: int>>"

# Indexes of the tweet views (searchable strings) returned by `tweet_views`.
_WORDS, _LINK_WORDS, _FACTS, _TEXT = range(4)
_MATCH, _MISS = -1, -2

_RULE_TOKEN = re.compile(r'[()]|-(?=\S)|(?:\w+:)?"(?:[^"\\]|\\.)*"|[^\s()"]+|"')
_OPERATOR = re.compile(r"([a-z_]+):(?!//)(.+)", re.DOTALL)
_FLAGS = {
    "is": ("retweet", "reply", "edit", "sensitive"),
    "has": ("hashtags", "cashtags", "mentions", "links"),
}
_URL = r"https?://\S+"
_ATTRIBUTE_DELIMITER = "\0"


class RuleError(ValueError):
    """A rule is malformed, uses an unknown operator or would match nearly every tweet."""


class Step(NamedTuple):
    """A substring test on a tweet view that branches to another step or a terminal state."""

    view: int
    needle: str
    if_found: int
    otherwise: int


class CompiledRule(NamedTuple):
    """A rule's prefilter anchors and evaluation steps.

    Every matching tweet has at least one of the `anchors`. Evaluation starts at the last step.
    """

    anchors: list[str]
    steps: list[Step]


class _Clause(NamedTuple):
    """A parse tree node: a term with its view and substring, or `and`/`or`/`not` with subclauses.

    `anchors` is None if the clause can match a tweet without requiring any specific anchor.
    """

    kind: str
    parts: tuple
    anchors: frozenset[str] | None


def is_plain_keyword(rule: str) -> bool:
    """Check whether a rule consists only of implicitly ANDed words."""
    words = rule.split()
    return bool(words) and all(
        re.fullmatch(r"\w+", word) and word != "OR" for word in words
    )


def compile_rule(rule: str | None) -> CompiledRule:
    """Compile a rule into anchors and steps, with one step per term regardless of grouping."""
    tokens = deque(_RULE_TOKEN.findall(rule or ""))
    steps = []
    try:
        clause = _parse_or(tokens)
        if tokens:
            raise RuleError("unmatched ')'")
        if clause.anchors is None:
            raise RuleError(
                "every alternative needs a word, phrase, tag or author to look for"
            )
        _add_steps(clause, _MATCH, _MISS, steps)
    except RuleError as error:
        raise RuleError(f"bad rule {rule!r}: {error}") from None
    except RecursionError:
        raise RuleError(f"bad rule {rule!r}: nested too deeply") from None
    return CompiledRule(sorted(clause.anchors), steps)


def tweet_features(data: Column) -> Column:
    """Extract rule-matching features from a feed response's `data`. Store them in a column."""
    text = coalesce(data["text"], lit(""))
    links = regexp_extract_all(text, lit(_URL), 0)
    return struct(
        text.alias("text"),
        tokenize(text).alias("words"),
        tokenize(array_join(links, " ")).alias("link_words"),
        _extract_attributes(data, text).alias("facts"),
    )


def tweet_anchors(features: Column) -> Column:
    """Return a tweet's distinct words, bigrams, attributes and symbols."""
    words = features["words"]
    bigrams = transform(words, lambda word, i: concat_ws(" ", word, get(words, i + 1)))
    symbols = regexp_extract_all(features["text"], lit(r"[^\p{L}\p{N}\p{ASCII}]"), 0)
    return array_distinct(
        concat(words, bigrams, features["link_words"], features["facts"], symbols)
    )


def tweet_views(features: Column) -> Column:
    """Build the array of searchable strings indexed by `Step.view`."""

    def join_and_wrap(name: str, delimiter: str) -> Column:
        return concat(
            lit(delimiter), array_join(features[name], delimiter), lit(delimiter)
        )

    attributes = join_and_wrap("facts", _ATTRIBUTE_DELIMITER)
    return array(
        join_and_wrap("words", " "),
        join_and_wrap("link_words", " "),
        attributes,
        features["text"],
    )


def evaluate_steps(steps: Column, views: Column) -> Column:
    """Evaluate a rule's `steps` against a tweet's `views` and return whether the rule matches."""

    def advance(state: Column, _: Column) -> Column:
        step = get(steps, state)
        found = contains(get(views, step["view"]), step["needle"])
        return (
            when(state < 0, state)
            .when(found, step["if_found"])
            .otherwise(step["otherwise"])
        )

    return aggregate(steps, size(steps) - 1, advance) == _MATCH


def steps_literal(rule: str) -> Column:
    """Compile a rule's steps into a literal column for `evaluate_steps`."""
    return array(*(struct(*map(lit, step)) for step in compile_rule(rule).steps)).cast(
        STEPS_SCHEMA
    )


def _extract_attributes(data: Column, text: Column) -> Column:
    def add_prefix(prefix: str, tags: Column) -> Column:
        prefixed = transform(tags, lambda tag: concat(lit(prefix), tag))
        return when(text.contains(prefix), prefixed).otherwise(array())

    values = {
        "from": data["author_id"],
        "retweets_of": nullif(regexp_extract(text, rf"\ART @({TOKEN})", 1), lit("")),
        "lang": data["lang"],
        "source": data["source"],
    }
    flags = {
        "is:retweet": text.startswith("RT @"),
        "is:reply": text.startswith("@"),
        "is:edit": size(data["edit_history_tweet_ids"]) > 1,
        "is:sensitive": data["possibly_sensitive"],
        "has:hashtags": text.rlike(f"#{TOKEN}"),
        "has:cashtags": text.rlike(r"\$[A-Za-z]"),
        "has:mentions": text.rlike(f"@{TOKEN}"),
        "has:links": text.rlike(_URL),
    }
    attributes = array(
        *(concat(lit(f"{name}:"), lower(value)) for name, value in values.items()),
        *(when(condition, lit(name)) for name, condition in flags.items()),
    )
    tags = (
        add_prefix("#", hashtags(text)),
        add_prefix("@", mentions(text)),
        add_prefix("$", cashtags(text)),
    )
    return concat(array_compact(attributes), *tags)


def _add_steps(clause: _Clause, if_true: int, if_false: int, steps: list[Step]) -> int:
    """Append the steps that evaluate `clause` and return the index of its entry step."""
    if clause.kind == "term":
        steps.append(Step(*clause.parts, if_true, if_false))
    elif clause.kind == "not":
        _add_steps(clause.parts[0], if_false, if_true, steps)
    elif clause.kind == "and":
        for part in reversed(clause.parts):
            if_true = _add_steps(part, if_true, if_false, steps)
    else:
        for part in reversed(clause.parts):
            if_false = _add_steps(part, if_true, if_false, steps)
    return len(steps) - 1


def _parse_or(tokens: deque[str]) -> _Clause:
    clauses = [_parse_and(tokens)]
    while tokens and tokens[0] == "OR":
        tokens.popleft()
        clauses.append(_parse_and(tokens))
    anchors = [clause.anchors for clause in clauses]
    return _Clause(
        "or", tuple(clauses), None if None in anchors else frozenset().union(*anchors)
    )


def _parse_and(tokens: deque[str]) -> _Clause:
    clauses = [_parse_unary(tokens)]
    while tokens and tokens[0] not in ("OR", ")"):
        clauses.append(_parse_unary(tokens))
    candidates = [clause.anchors for clause in clauses if clause.anchors is not None]
    # Longer anchors tend to be more selective.
    most_selective = min(
        candidates,
        key=lambda anchors: sum(0.5 ** len(anchor) for anchor in anchors),
        default=None,
    )
    return _Clause("and", tuple(clauses), most_selective)


def _parse_unary(tokens: deque[str]) -> _Clause:
    token = tokens.popleft() if tokens else None
    if token in (None, "OR", ")"):
        raise RuleError("a term is missing")
    if token == '"':
        raise RuleError("unclosed quote")
    if token == "-":
        return _Clause("not", (_parse_unary(tokens),), None)
    if token == "(":
        clause = _parse_or(tokens)
        if not tokens:
            raise RuleError("unclosed '('")
        tokens.popleft()
        return clause
    if operator := _OPERATOR.fullmatch(token):
        return _parse_operator_term(operator[1], _unquote(operator[2]))
    return _parse_text_term(token)


def _parse_text_term(term: str) -> _Clause:
    prefix = term[0]
    if prefix in "#@$":
        return _build_attribute_clause(
            term.upper() if prefix == "$" else term.lower(), stands_alone=True
        )
    if unicodedata.category(prefix) == "So":
        symbols = term.removesuffix("\N{VARIATION SELECTOR-16}")
        return _Clause("term", (_TEXT, symbols), frozenset(prefix))
    words = _extract_words(_unquote(term))
    if prefix == '"' or len(words) < 2:
        return _build_phrase_clause(_WORDS, words, anchor_words=2)
    word_clauses = tuple(
        _build_phrase_clause(_WORDS, [word], anchor_words=1) for word in words
    )
    return _Clause("and", word_clauses, frozenset([max(words, key=len)]))


def _parse_operator_term(name: str, argument: str) -> _Clause:
    if name == "url":
        return _build_phrase_clause(
            _LINK_WORDS, _extract_words(argument), anchor_words=1
        )
    if name in ("from", "retweets_of", "lang", "source") or argument in _FLAGS.get(
        name, ()
    ):
        return _build_attribute_clause(
            f"{name}:{argument.lower()}", stands_alone=name in ("from", "retweets_of")
        )
    raise RuleError(f"unknown operator {name}:{argument}")


def _build_phrase_clause(view: int, words: list[str], anchor_words: int) -> _Clause:
    """Build a clause that matches consecutive words. An empty word list never matches."""
    needle = f" {' '.join(words) or '?'} "
    return _Clause(
        "term", (view, needle), frozenset([" ".join(words[:anchor_words])]) - {""}
    )


def _build_attribute_clause(attribute: str, stands_alone: bool) -> _Clause:
    needle = f"{_ATTRIBUTE_DELIMITER}{attribute}{_ATTRIBUTE_DELIMITER}"
    return _Clause(
        "term", (_FACTS, needle), frozenset([attribute]) if stands_alone else None
    )


def _extract_words(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def _unquote(argument: str) -> str:
    return (
        re.sub(r"\\(.)", r"\1", argument[1:-1])
        if argument.startswith('"')
        else argument
    )
