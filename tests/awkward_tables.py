"""Small edge-case input tables: boundary values, ties, nulls, duplicates and hot keys.

All data is synthetic, including the deliberately malformed payloads and files.
"""

import datetime
import json
import random

from feedmill.plans import inputs
from tests.helpers import at, make_delivery

NAN, INFINITY = float("nan"), float("inf")
MICROSECOND = 1e-6

SOURCES = ["Web"] * 5 + [
    "web",
    "Web ",
    "",
    None,
    'A, "B"',
    "ミラ",
    "\U0001f680",
    "\uffee",
]
LANGUAGES = ["en", "en", "EN", "", None, "de"]
WORDS = (
    "cloud Cloud #CLOUD cloudy cloud_9 rain market für #für ##a#b #c #d #1 # $MSFT $msft $AMZNé $ "
    '$FLAT $UNKNOWN $ß \U0001d41acloud ро \\N \\ " , \r\n \n \t \x7f'
).split(" ")
MALFORMED_PAYLOADS = [
    b"\xffA",
    b'{"source": "caf\xe9"}',
    "",
    "{}",
    "null",
    "[1, 2]",
    '[{"source": "Web"}]',
    '{"id":',
    "{'source': 'Web'}",
    '{"source": "Web"} trailing',
    '{"source": "Web"}{"source": "web"}',
    '{"Source": "Web", "client": {"source": "Web"}}',
    '{"source": "Web", "id": "9223372036854775808"}',
    '{"source": "Web", "id": true}',
    '{"source": "Web", "id": 1.5}',
    '{"source": "Web", "created_at": "2023-02-30T10:00:00Z"}',
    '{"source": "Web", "created_at": "2023-04-27T23:51:00"}',
    '{"source": "Web", "edit_history_tweet_ids": "[1]"}',
    '{"source": "Web", "edit_history_tweet_ids": ["1", null]}',
    '{"source": 1, "id": "x", "source": null, "id": 3, "score": NaN}',
]
CSV_HEADER = "Date,AMZN,GOOGL,MSFT\n"
CSV_BODIES = [
    "",
    "\n\r\n",
    CSV_HEADER,
    CSV_HEADER
    + "2023-01-03,1,2,3\n2023-01-03,4,,NaN\n\n,5,6,7\n1999-12-31,-1e3,+.5,5.",
    CSV_HEADER + "2023-01-03,9,9,9\n2023-01-04,1.25,2,3\n",
    '"Date","AMZN","GOOGL","MSFT"\r\n"2023-01-04","7","","NaN"\r\n\r\n',
    CSV_HEADER + '2023-01-05,"halted,\n\nsee ""note""",2,3\n2023-01-06,1,2,3\n',
    CSV_HEADER
    + "2023-02-30,1,2,3\n2023-1-3,1,2,3\n2023-01-03, 1,2,3\n"
    + '2023-01-03,1,2\n""\n2023-01-03,1,2,3,',
    CSV_HEADER + '2023-01-03,nan,Infinity,1d\n2023-01-03,1,2,"3',
    'Date,MSFT,"A,B",MSFT,\n2023-01-03,1,2,3,4\n2023-01-04,1,2,3\n',
    "2023-01-03,1,2,3\n2023-01-04,1,2,3\n",
    "Däte\n",
]


def generate_edge_case_rows(table: inputs.InputTable) -> list[dict]:
    """Generate deterministic edge-case rows for `table`, in shuffled order."""
    chance = random.Random(table.name)
    rows = _GENERATORS[table.name](chance)
    chance.shuffle(rows)
    return rows


def _random_text(chance: random.Random) -> str | None:
    if chance.random() < 0.05:
        return None
    return " ".join(chance.choices(WORDS, k=chance.randrange(9)))


def _random_offset_seconds(chance: random.Random) -> float:
    """Return an offset in seconds within half an hour, usually at or near a 30-second boundary."""
    return chance.randrange(60) * 30 + chance.choice(
        [0, 0, MICROSECOND, -MICROSECOND, 5, 7.25]
    )


def _random_feed_tweet(chance: random.Random) -> dict:
    tweet_id = chance.choice(
        ["7", "7", str(chance.randrange(150)), str(chance.randrange(150))]
    )
    timestamps = [
        "2023-04-27T23:51:00.000Z",
        "2023-04-28T02:00:30+02:00",
        "2023-03-12T06:00:00Z",
    ]
    edit_histories = [[tweet_id]] * 9 + [[], None, ["2", "1"], ["gone"]]
    return {
        "created_at": chance.choice(timestamps * 4 + [None, "soon"]),
        "edit_history_tweet_ids": chance.choice(edit_histories),
        "id": chance.choice([tweet_id] * 12 + [None, "pending", "true"]),
        "lang": chance.choice(LANGUAGES),
        "source": chance.choice(SOURCES),
        "text": _random_text(chance),
    }


def _generate_responses(chance: random.Random) -> list[dict]:
    return [
        {
            "response_id": i,
            "connection_id": chance.choice([1, 1, 2, chance.randrange(60)]),
            "received_at": at(
                _random_offset_seconds(chance) if i % 3 else chance.randrange(300)
            ),
            "data": _random_feed_tweet(chance) if chance.random() < 0.9 else None,
            "errors": chance.choice(
                [None] * 5 + [[], [{"title": "slow", "detail": None}]]
            ),
        }
        for i in range(500)
    ]


def _generate_deliveries(chance: random.Random) -> list[dict]:
    delays = [
        0,
        0,
        0,
        MICROSECOND,
        1,
        5,
        30,
        35,
        60,
        65,
        120,
        300,
        305,
        900,
        -0.0005,
        -400,
    ]
    rows = []
    for i in range(700):
        published = _random_offset_seconds(chance)
        payload = MALFORMED_PAYLOADS[i // 2] if i < 40 else _random_feed_tweet(chance)
        if isinstance(payload, dict):
            payload = json.dumps(payload, ensure_ascii=i % 2 == 0, indent=i % 3 or None)
        message_id = chance.choice([1, chance.randrange(400), chance.randrange(400)])
        delivered = published + chance.choice(delays)
        rows.append(make_delivery(i, published, delivered, payload, message_id))
    return rows


def _generate_rules(chance: random.Random) -> list[dict]:
    keywords = "cloud| CLOUD |#cloud|rain cloud|!!!|für|market market|nothing".split(
        "|"
    )
    added_offsets = [60, 300, 300, 600, 900, 1200, 1500, 1500 - MICROSECOND]
    rule_ids = chance.sample(range(100), len(keywords))
    return [
        {"rule_id": rule_id, "keyword": keyword, "added_at": at(seconds)}
        for rule_id, keyword, seconds in zip(rule_ids, keywords, added_offsets)
    ]


def _generate_archive(chance: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        tweet_id = chance.choice(
            [7, chance.randrange(-5, 300), chance.randrange(300), 2**63 - 1]
        )
        unrelated_id = chance.randrange(900)
        histories = [
            [],
            [tweet_id],
            [tweet_id - 1, tweet_id],
            [None, 7],
            [unrelated_id],
            [None],
        ]
        days_ago = chance.choice([0, 0, 0, 1, 2, chance.randrange(70)])
        rows.append(
            {
                "id": chance.choice([tweet_id] * 15 + [None]),
                "created_at": chance.choice(
                    [at(_random_offset_seconds(chance) * 2 - days_ago * 86_400)] * 15
                    + [None]
                ),
                "edit_history_tweet_ids": chance.choice(histories),
                "lang": chance.choice(LANGUAGES),
                "source": chance.choice(SOURCES),
                "text": _random_text(chance),
            }
        )
    tie_histories = [None], [3, None], [3, 4]
    tied_rows = [
        {**rows[0], "id": 555, "edit_history_tweet_ids": ids} for ids in tie_histories
    ]
    prefixes = [
        "",
        "",
        "RT @Ana: ",
        "RT @ana: ",
        "RT @b_2: ",
        "RT @é: ",
        "RT @ana:",
        "rt @ana: ",
    ]
    bodies = ["", "rain", "Rain", "a\nb", "RT @ana: rain"]
    retweets = [
        {
            **rows[2],
            "id": chance.randrange(1_000, 1_080),
            "created_at": at(chance.randrange(8) * -3_000),
            "edit_history_tweet_ids": [],
            "text": chance.choice(prefixes) + chance.choice(bodies),
        }
        for _ in range(100)
    ]
    return rows + tied_rows + retweets + rows[:20] + [rows[1]] * 100


def _generate_expressions(chance: random.Random) -> list[dict]:
    rules = ["cloud -rain", '"rain cloud" OR #c', "(a", None]
    return [
        {"rule_id": rule_id, "expression": rule} for rule_id, rule in enumerate(rules)
    ]


def _generate_notices(chance: random.Random) -> list[dict]:
    tweet_ids = [None, 1, 1, -3, 10**18, *chance.sample(range(1_100), 60)]
    return [
        {
            "notice_id": i,
            "tweet_id": tweet_id,
            "noticed_at": at(_random_offset_seconds(chance)),
        }
        for i, tweet_id in enumerate(tweet_ids)
    ]


def _generate_counts(chance: random.Random) -> list[dict]:
    rows, seconds = [], -2 * 86_400 + 630
    while seconds < 3_600:
        for _ in range(chance.randint(1, 2)):
            count = chance.choice([0, 1, 1, 2, 3, 40])
            source = chance.choice(SOURCES)
            rows.append(
                {"processing_time": at(seconds), "source": source, "tweet_count": count}
            )
        minute_aligned_gap = 1_200 - seconds % 60
        seconds += chance.choice(
            [0, 60, 600, 601, minute_aligned_gap, minute_aligned_gap, 4_000]
        )
    return rows


def _generate_quotes(chance: random.Random) -> list[dict]:
    days = [
        datetime.date(2022, 12, 29) + datetime.timedelta(days=3 * step)
        for step in range(42)
    ]
    symbols = ["AMZN", "GOOGL", "MSFT", "MSFT", "msft", "AMZN ", "", "FLAT"]
    keys = [
        (symbol, day) for symbol in symbols for day in days if chance.random() < 0.9
    ]

    def random_price() -> float | None:
        return chance.choice(
            [1.0, 2.0, 4.0, 0.1 + 0.2] * 8 + [None, NAN, INFINITY, 0.0, -1.0]
        )

    return [
        {
            "quote_id": quote_id,
            "symbol": symbol,
            "trade_date": day,
            **{
                f"{name}_price": random_price()
                for name in ("open", "high", "low", "close")
            },
            "adj_close": 5.0 if symbol in ("FLAT", "GOOGL") else random_price(),
            "volume": chance.choice([100, 7, 0, -1, None]),
            "fetched_at": at(600 - 43_200 * chance.randrange(50, 60)),
        }
        for quote_id, (symbol, day) in enumerate(keys + [("MSFT", days[20])] * 120)
    ]


def _generate_staged_objects(chance: random.Random) -> list[dict]:
    objects = [(f"the_demo_{i}", "stock_data.csv") for i in range(2 * len(CSV_BODIES))]
    objects += [("the_demo_0", f"notes-{i}.txt") for i in range(12)]
    objects += [
        (name, "stock_data.csv")
        for name in ("the-demo-1", "old_the_demo_1", "THE_DEMO_1")
    ]
    objects += [("the_demo_", "Stock_data.csv"), ("the_demo_é", "stock_data_csv")]
    return [
        {
            "object_id": object_id,
            "bucket_name": bucket,
            "object_name": name,
            "updated_at": at(chance.randrange(3)),
            "body": CSV_BODIES[object_id % len(CSV_BODIES)],
        }
        for object_id, (bucket, name) in enumerate(objects)
    ]


_GENERATORS = {
    inputs.FEED.name: _generate_responses,
    inputs.DELIVERIES.name: _generate_deliveries,
    inputs.RULES.name: _generate_rules,
    inputs.ARCHIVE.name: _generate_archive,
    inputs.COUNTS.name: _generate_counts,
    inputs.QUOTES.name: _generate_quotes,
    inputs.STAGED.name: _generate_staged_objects,
    inputs.EXPRESSIONS.name: _generate_expressions,
    inputs.NOTICES.name: _generate_notices,
}
