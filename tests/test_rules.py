"""Test rule expressions on synthetic tweets."""

import random
from collections import Counter
from collections.abc import Callable

import pytest

from feedmill.functions.rules import RuleError
from feedmill.operators.matching import filter_by_rule
from feedmill.schemas import FEED_RESPONSE, RULE_EXPRESSION
from feedmill.sources.tables import read_table
from feedmill.sources.topics import FolderTopic
from feedmill.streaming.feed import (
    REJECTED_RULE,
    publish_feed,
    read_tagged,
    route_feed_by_expression,
)
from feedmill.streaming.running import StreamRun, Until
from tests.helpers import (
    row_multiset,
    collect_dicts,
    make_df,
    make_response,
    write_rows,
)

FEED = [
    make_response(
        1, 0, "Rain, cloud and wind", lang="en", source="Web App", author_id="7"
    ),
    make_response(
        2, 0, "cloud rain #Outage $msft", lang="de", edit_history_tweet_ids=["1", "2"]
    ),
    make_response(
        3, 0, "RT @Ana: cloudy market https://example.org/Sky-Report", lang="EN"
    ),
    make_response(4, 0, "@ana für \U0001f680 outage or not", possibly_sensitive=True),
    make_response(5, 0, None, lang="en", author_id="7"),
    {**make_response(6, 0, None), "data": None},
]
EXPECTED_MATCHES = {
    "CLOUD": {1, 2},
    "rain cloud": {1, 2},
    '"rain cloud"': {1},
    '"loud rain"': set(),
    "wind OR market": {1, 3},
    "outage or": {4},
    "market OR cloud lang:de": {2, 3},
    "(market OR cloud) lang:en": {1, 3},
    "outage -lang:de": {4},
    "(cloud OR outage) -(wind OR für)": {2},
    "#outage": {2},
    "$MSFT": {2},
    "@ANA": {3, 4},
    "@ana -is:retweet": {4},
    "ana is:reply is:sensitive": {4},
    "retweets_of:ana": {3},
    "from:7": {1, 5},
    "from:7 -cloud": {5},
    'url:"sky report"': {3},
    "url:market": set(),
    'cloud source:"web app"': {1},
    "cloud is:edit has:hashtags has:cashtags": {2},
    "ana has:mentions -has:links": {4},
    "\U0001f680": {4},
    "!!!": set(),
}
INVALID_RULES = [
    "",
    "(a",
    "a)",
    "a OR",
    "OR a",
    '"a',
    "-a",
    "lang:en",
    "a OR is:retweet",
    "a is:big",
]


def run_rule_routing(spark, base_dir, rules: list[str | None]) -> Counter:
    rules_df = make_df(spark, list(enumerate(rules)), RULE_EXPRESSION)
    run = StreamRun(f"{base_dir}/checkpoint", Until.CAUGHT_UP)
    topic_path = f"{base_dir}/topic"
    rejected_path = f"{base_dir}/rejected"
    route_feed_by_expression(
        f"{base_dir}/feed", rules_df, topic_path, rejected_path, run
    ).wait()
    return row_multiset(read_tagged(spark, topic_path), "rule_id", "response_id")


def generate_random_rule(
    rng: random.Random, depth: int
) -> tuple[str, Callable[[str], bool]]:
    """Return a valid rule over the words a-h and an equivalent predicate on space-separated text."""
    if depth == 0:
        phrase = " ".join(rng.choices("abcdefgh", k=rng.randint(1, 3)))
        return f'"{phrase}"', lambda text: f" {phrase} " in f" {text} "
    (left, matches_left), (right, matches_right) = (
        generate_random_rule(rng, rng.randrange(depth)) for _ in range(2)
    )
    return rng.choice(
        [
            (
                f"({left} {right})",
                lambda text: matches_left(text) and matches_right(text),
            ),
            (
                f"({left} OR {right})",
                lambda text: matches_left(text) or matches_right(text),
            ),
            (
                f"(-{left} {right})",
                lambda text: not matches_left(text) and matches_right(text),
            ),
        ]
    )


@pytest.mark.parametrize("rule", EXPECTED_MATCHES)
def test_rule_matches_expected_tweets(spark, rule):
    matched_df = filter_by_rule(make_df(spark, FEED, FEED_RESPONSE), rule)
    assert row_multiset(matched_df, "response_id") == {
        (response_id,): 1 for response_id in EXPECTED_MATCHES[rule]
    }


@pytest.mark.parametrize("rule", INVALID_RULES)
def test_malformed_or_overly_broad_rule_is_rejected(spark, rule):
    with pytest.raises(RuleError, match="bad rule"):
        filter_by_rule(make_df(spark, FEED, FEED_RESPONSE), rule)


@pytest.mark.usefixtures("either_size")
def test_routing_applies_valid_rules_and_rejects_invalid_rules_across_restart(
    spark, tmp_path
):
    invalid_rules = [*INVALID_RULES, None, "(" * 5_000 + "a" + ")" * 5_000]
    for part in range(2):
        write_rows(tmp_path / "feed" / f"{part}.parquet", FEED[part::2], FEED_RESPONSE)
        routed = run_rule_routing(spark, tmp_path, [*EXPECTED_MATCHES, *invalid_rules])
    assert routed == {
        (rule_id, response_id): 1
        for rule_id, rule in enumerate(EXPECTED_MATCHES)
        for response_id in EXPECTED_MATCHES[rule]
    }
    rejected = collect_dicts(
        read_table(spark, f"{tmp_path}/rejected", REJECTED_RULE).orderBy("rule_id")
    )
    assert [row["expression"] for row in rejected] == invalid_rules
    assert rejected[1]["reason"] == "bad rule '(a': unclosed '('"


def test_routing_applies_five_thousand_rules(spark, tmp_path):
    rng = random.Random(1)
    rules, predicates = zip(
        *(generate_random_rule(rng, rng.randrange(6)) for _ in range(5_000))
    )
    texts = [" ".join(rng.choices("abcdefgh", k=i % 9)) for i in range(25)]
    responses = [
        make_response(response_id, 0, text) for response_id, text in enumerate(texts)
    ]
    write_rows(tmp_path / "feed" / "rows.parquet", responses, FEED_RESPONSE)
    assert run_rule_routing(spark, tmp_path, rules) == {
        (rule_id, response_id): 1
        for rule_id, predicate in enumerate(predicates)
        for response_id, text in enumerate(texts)
        if predicate(text)
    }


@pytest.mark.parametrize(
    "rule", ["outage or", "wind OR market", "#outage", "from:7 -cloud"]
)
def test_publish_feed_accepts_keyword_or_rule_expression(spark, tmp_path, rule):
    write_rows(tmp_path / "feed" / "rows.parquet", FEED, FEED_RESPONSE)
    run = StreamRun(f"{tmp_path}/checkpoint", Until.CAUGHT_UP)
    publish_feed(spark, f"{tmp_path}/feed", rule, f"{tmp_path}/topic", run).wait()
    messages_df = FolderTopic(spark, f"{tmp_path}/topic").read()
    assert row_multiset(messages_df, "message_id") == {
        (response_id,): 1 for response_id in EXPECTED_MATCHES[rule]
    }
