"""Round-trip tests for parsing CSV text stored in a column. All data is synthetic."""

import random

import pytest
from pyspark.sql.functions import lit, transform

from feedmill.functions import csv_text
from tests.helpers import collect_dicts, make_df


def serialize_with_random_formatting(
    records: list[list[str]], rng: random.Random
) -> str:
    """Serialize `records` as CSV with random optional quoting, line endings and blank lines."""

    def format_field(field: str, is_only_field: bool) -> str:
        must_quote = set(field) & set('",\r\n') or (is_only_field and not field)
        quoted = '"' + field.replace('"', '""') + '"'
        return quoted if must_quote or rng.random() < 0.2 else field

    lines = [
        ",".join(format_field(field, len(record) == 1) for field in record)
        for record in records
    ]
    line_end = rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
    return (
        rng.choice(["", line_end]) + line_end.join(lines) + rng.choice(["", line_end])
    )


def split(spark, bodies: list[str]) -> list[list[list[str]]]:
    records_col = transform(csv_text.split_records("body"), csv_text.fields).alias(
        "records"
    )
    parsed_df = make_df(spark, [(body,) for body in bodies], "body string").select(
        records_col
    )
    return [row["records"] for row in collect_dicts(parsed_df)]


def test_records_round_trip_with_random_formatting(spark):
    rng = random.Random(5)

    def generate_field() -> str:
        return "".join(rng.choices('a1 ",\r\n\\é \U0001f680', k=rng.randrange(4)))

    files = [
        [
            [generate_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(5))
        ]
        for _ in range(2_000)
    ]
    assert (
        split(
            spark, [serialize_with_random_formatting(records, rng) for records in files]
        )
        == files
    )


def test_long_fields_and_records_are_not_truncated(spark):
    files = [[['"\n' * 200_000]], [["x\r"] * 200_000]]
    assert (
        split(
            spark,
            [
                serialize_with_random_formatting(records, random.Random(6))
                for records in files
            ],
        )
        == files
    )


@pytest.mark.parametrize(
    ("record", "is_good"),
    [
        ('"2024-02-29",-1.5e-3,""', True),
        (",NaN,+.5", True),
        ("2023-02-29,1,2", False),
        ("2023-01-03,1, 2", False),
        ("2023-01-03,1,2\n", False),
        ("2023-01-03,1,Infinity", False),
        ('2023-01-03,"1,2"', False),
        ("2023-01-03,1,2,", False),
    ],
)
def test_is_price_record_validates_date_and_numeric_fields(spark, record, is_good):
    assert (
        spark.range(1).select(csv_text.is_price_record(lit(record), 2)).first()[0]
        == is_good
    )
