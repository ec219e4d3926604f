"""Test decoding and encoding against Python's json module. Malformed payloads are synthetic."""

import datetime
import json
import random
import re
from collections import Counter

import pytest

from feedmill.operators.messages import (
    decode_sources,
    decode_tweets,
    encode_raw_tweets,
    encode_feed_messages,
    with_tweet_id,
)
from feedmill.plans.archive import replay_archive_messages
from feedmill.plans.inputs import ARCHIVE
from feedmill.reports.deliveries import member_census
from feedmill.schemas import DELIVERY, FEED_RESPONSE, FEED_TWEET, RAW_TWEET
from tests.awkward_tables import MALFORMED_PAYLOADS
from tests.helpers import (
    row_multiset,
    make_delivery,
    collect_dicts,
    make_df,
    read_rows,
    make_response,
)

SEED_PAYLOAD = (
    b'{"created_at": "2023-04-27T10:00:00.120Z", "edit_history_tweet_ids": ["12", 34], '
    b'"id": "56", "source": "a\\"b", "text": "\xc3\xa9\\n[1]", "x": {"id": [null, true, NaN]}}'
)
LATIN_1 = "".join(map(chr, range(256)))
EDGE_CASE_TEXTS = ["", None, LATIN_1, "\\u00e9 \\ / \U0001f680\u2028\uffff", '"[1]']
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def generate_mutated_payloads(count: int) -> list[bytes]:
    rng = random.Random(1)
    payloads = []
    for _ in range(count):
        payload = bytearray(SEED_PAYLOAD)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(payload) + 1)
            noise = rng.choices(b"{}[]\",:\\' 019-\n\xff", k=rng.randrange(3))
            payload[start : start + rng.choice([0, 1, 1, 20])] = bytes(noise)
        payloads.append(bytes(payload))
    return payloads


def parse_json_object(payload: bytes) -> dict | str:
    """Return the parsed JSON object, or the rejection reason if the payload is invalid."""
    try:
        value = json.loads(payload.decode())
    except UnicodeDecodeError:
        return "encoding"
    except ValueError:
        return "corrupt"
    return value if isinstance(value, dict) else "corrupt"


def coerce_tweet_fields(fields: dict) -> tuple | None:
    def parse_int64(value) -> int:
        if (
            not re.fullmatch("-?[0-9]+", str(value))
            or not -(2**63) <= int(value) < 2**63
        ):
            raise ValueError(value)
        return int(value)

    def parse_timestamp(value) -> datetime.datetime:
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-][\d:]+)", value
        ):
            raise ValueError(value)
        return datetime.datetime.fromisoformat(value)

    def parse_edit_history(value) -> list[int]:
        if not isinstance(value, list):
            raise ValueError(value)
        return [parse_int64(item) for item in value]

    casts = {
        "created_at": parse_timestamp,
        "edit_history_tweet_ids": parse_edit_history,
        "id": parse_int64,
    }
    try:
        created_at, history_ids, tweet_id = (
            None if fields.get(name) is None else cast(fields[name])
            for name, cast in casts.items()
        )
    except (ValueError, TypeError):
        return None
    return created_at, history_ids or [], tweet_id


@pytest.fixture(scope="module")
def deliveries(spark):
    payloads = [SEED_PAYLOAD, *MALFORMED_PAYLOADS, *generate_mutated_payloads(4_000)]
    return make_df(
        spark,
        [make_delivery(i, 0, 0, payload) for i, payload in enumerate(payloads)],
        DELIVERY,
    )


def test_decode_tweets_matches_python_json(deliveries):
    reason_counts = Counter()
    for row in collect_dicts(decode_tweets(deliveries, require_source=True)):
        parsed = parse_json_object(row["payload"])
        reason_counts[row["reason"]] += 1
        if isinstance(parsed, str):
            assert row["reason"] == parsed, row
        elif "source" not in parsed:
            assert row["reason"] == "missing_source", row
        elif (typed_fields := coerce_tweet_fields(parsed)) is None:
            assert row["reason"] == "cast", row
        else:
            assert row["reason"] is None, row
            assert (
                row["created_at"],
                row["edit_history_tweet_ids"],
                row["id"],
            ) == typed_fields
            assert (row["source"], row["text"]) == (
                parsed["source"],
                parsed.get("text"),
            )
    assert min(reason_counts.values()) > 50 and len(reason_counts) == 5


def test_decode_sources_validates_only_source_field(deliveries):
    for row in collect_dicts(decode_sources(deliveries)):
        parsed = parse_json_object(row["payload"])
        assert (row["reason"] is None) == (
            isinstance(parsed, dict) and "source" in parsed
        ), row


def test_field_type_counts_match_python_json(deliveries):
    parsed_payloads = [
        parse_json_object(row["payload"]) for row in collect_dicts(deliveries)
    ]
    expected = Counter(
        (name, JSON_TYPES.get(type(value), "number"))
        for parsed in parsed_payloads
        if isinstance(parsed, dict)
        for name, value in parsed.items()
    )
    field_counts = collect_dicts(member_census(deliveries))
    assert {
        (row["member"], row["json_type"]): row["deliveries"] for row in field_counts
    } == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2023-04-27T10:00:00Z", "2023-04-27T10:00:00Z"),
        ("2023-04-27T10:00Z", "2023-04-27T10:00:00Z"),
        ("2023-04-27T10:00:00.1234567+05:30", "2023-04-27T04:30:00.123456Z"),
        ("2024-02-29T23:00:00-0200", "2024-03-01T01:00:00Z"),
        ("20230427T223000Z", "2023-04-27T22:30:00Z"),
        ("20230427T0905+0530", "2023-04-27T03:35:00Z"),
        ("2023-04-27T22:30:00,5Z", "2023-04-27T22:30:00.5Z"),
        ("2023-04-27T22-01:00", "2023-04-27T23:00:00Z"),
        ("2023-W17-4T22:30:00Z", "2023-04-27T22:30:00Z"),
        ("2020W537T0905+0530", "2021-01-03T03:35:00Z"),
        ("2025-W01-1T00:00Z", "2024-12-30T00:00:00Z"),
        ("2023-117T22:30:00Z", "2023-04-27T22:30:00Z"),
        ("2024366T2230Z", "2024-12-31T22:30:00Z"),
        ("2023-W53-1T22:30:00Z", None),
        ("2023-W00-7T22:30:00Z", None),
        ("2023-W17-8T22:30:00Z", None),
        ("2023-366T22:30:00Z", None),
        ("2023-000T22:30:00Z", None),
        ("2023-117T22:30:00", None),
        ("2023-0427T22:30:00Z", None),
        ("20230427T226000Z", None),
        ("2023-02-29T10:00:00Z", None),
        ("2023-04-27T25:00:00Z", None),
        ("2023-04-27T10:00:00", None),
        ("2023-04-27T10:00:00Z\n", None),
    ],
)
def test_created_at_requires_valid_timestamp_with_offset(spark, text, expected):
    [row] = collect_dicts(
        decode_tweets(
            make_df(spark, [make_delivery(1, 0, 0, {"created_at": text})], DELIVERY)
        )
    )
    assert row["created_at"] == (expected and datetime.datetime.fromisoformat(expected))
    assert row["reason"] == (None if expected else "cast")


def test_edge_case_payloads_get_expected_rejection_reasons(spark):
    expected = {
        '{"source":{"a":1,"a":2},"source":"Web"}': (None, "Web"),
        '{"source":{"a":1,"a":2},"source":null}': (None, None),
        '{"source":[{"a":1,"a":2}],"source":"1","edit_history_tweet_ids":[1]}': (
            None,
            "1",
        ),
        '{"source":"W","edit_history_tweet_ids":{"a":1,"a":2}}': ("cast", "W"),
        '{"edit_history_tweet_ids":[{"a":1,"a":2}]}': ("missing_source", None),
        '{"source":"a"},{"feedmill_end":""}]}': ("corrupt", None),
        '{"source":"W","x":+INF}': ("corrupt", None),
        '{"source":"+INF","x":-Infinity}': (None, "+INF"),
        '{"source":"W","created_at":"20230427T223000Z"}': (None, "W"),
        '{"source":"W","created_at":"2023-04-27T22:30:00,5Z"}': (None, "W"),
    }
    deliveries_df = make_df(
        spark, [make_delivery(0, 0, 0, payload) for payload in expected], DELIVERY
    )
    decoded = collect_dicts(decode_tweets(deliveries_df, require_source=True))
    assert {
        row["payload"].decode(): (row["reason"], row["source"]) for row in decoded
    } == expected


def test_tweet_id_accepts_only_strings_and_numbers(spark):
    values = ["true", True, "[1]", [1], 12, "12", 10**25, None, "", {}]
    rows = [make_delivery(i, 0, 0, {"id": value}) for i, value in enumerate(values)]
    actual = dict(
        row_multiset(
            with_tweet_id(make_df(spark, rows, DELIVERY)), "delivery_id", "id"
        ).keys()
    )
    assert actual == {0: "true", 2: "[1]", 4: "12", 5: "12", 6: str(10**25), 8: ""}


def test_published_messages_contain_exactly_the_feed_tweet_fields(spark):
    rows = [
        make_response(i, 0, text, author_id="9", edit_history_tweet_ids=[text])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    for message in collect_dicts(
        encode_feed_messages(make_df(spark, rows, FEED_RESPONSE))
    ):
        tweet = rows[message["message_id"]]["data"]
        assert json.loads(message["payload"]) == {
            name: tweet.get(name) for name in FEED_TWEET.names
        }


def serialize_original_payload(tweet: dict) -> str:
    def format_id(tweet_id: int | None) -> str | None:
        return None if tweet_id is None else str(tweet_id)

    created_at = tweet["created_at"]
    return json.dumps(
        {
            "created_at": created_at
            and created_at.isoformat(timespec="milliseconds").replace("+00:00", "Z"),
            "edit_history_tweet_ids": list(
                map(format_id, tweet["edit_history_tweet_ids"])
            ),
            "id": format_id(tweet["id"]),
            **{name: tweet[name] for name in ("lang", "source", "text")},
        }
    )


def test_encode_raw_tweets_matches_python_json_byte_for_byte(spark):
    # The second timestamp falls in a daylight saving gap in the test session's time zone.
    timestamps = [
        "1969-12-31T23:59:59.9999Z",
        "2023-03-12T02:30:00Z",
        "0999-01-01T00:00:00.001Z",
        None,
    ]
    rows = [
        (
            timestamp and datetime.datetime.fromisoformat(timestamp),
            [None, -(2**63)],
            None,
            text,
            "",
            text,
        )
        for timestamp in timestamps
        for text in EDGE_CASE_TEXTS
    ]
    for row in collect_dicts(encode_raw_tweets(make_df(spark, rows, RAW_TWEET))):
        assert row["payload"].decode() == serialize_original_payload(row)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_replay_publishes_every_archived_row(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = Counter(
        (row["id"], serialize_original_payload(row))
        for row in read_rows(ARCHIVE.path(data_dir))
    )
    assert row_multiset(replay_archive_messages(spark, data_dir)) == expected
