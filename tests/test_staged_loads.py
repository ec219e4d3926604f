"""Test staged CSV loads: retries, failure handling and isolation from other runs' files.

The prices and the deliberately malformed files are synthetic.
"""

import datetime
from pathlib import Path

import pytest

from feedmill.jobs import staged_loads
from feedmill.jobs.staged_files import (
    REJECTED_FILE,
    REJECTED_RECORD,
    load_files,
    validate_files,
)
from feedmill.jobs.staged_loads import load_prices, load_tweets
from feedmill.schemas import QUOTE, RAW_TWEET, wide_price_schema
from feedmill.sources.staging import read_staged_files
from feedmill.sources.tables import read_table
from tests.awkward_tables import CSV_HEADER
from tests.helpers import at, row_multiset, snapshot_files, make_df, make_quote

JANUARY = datetime.date(2023, 1, 3)
FEBRUARY = datetime.date(2023, 2, 1)


@pytest.fixture
def load(spark, tmp_path):
    def run_load(*quotes: dict, **options):
        quotes_df = make_df(spark, list(quotes), QUOTE)
        table_path = f"{tmp_path}/table"
        staging_path = f"{tmp_path}/staging"
        return row_multiset(
            load_prices(
                quotes_df, table_path, staging_path, retry_delay_seconds=0, **options
            )
        )

    return run_load


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_loads_start_date_through_yesterday_at_full_precision(load):
    today = datetime.datetime.now(datetime.UTC).date()
    loaded = load(
        make_quote(1, "MSFT", datetime.date(2022, 12, 31), 1.0),
        make_quote(2, "MSFT", datetime.date(2023, 1, 1), 0.1 + 0.2),
        make_quote(3, "AMZN", today - datetime.timedelta(days=1), 5e-324),
        make_quote(4, "AMZN", today, 2.0),
    )
    assert set(loaded) == {
        (datetime.date(2023, 1, 1), None, None, 0.1 + 0.2),
        (today - datetime.timedelta(days=1), 5e-324, None, None),
    }


def test_pivots_tickers_to_columns_in_given_order(load):
    quotes = make_quote(1, "BRK.B", JANUARY, 1.0), make_quote(2, "A", JANUARY, 2.0)
    assert load(*quotes, tickers=("BRK.B", "A")) == {(JANUARY, 1.0, 2.0): 1}


def test_reload_overwrites_table_and_preserves_files_from_other_runs(load, tmp_path):
    write_file(
        tmp_path / "staging/the_demo_0/stock_data.csv",
        CSV_HEADER + "2023-03-01,9,9,9\n",
    )
    existing_files = snapshot_files(tmp_path / "staging")
    quotes = make_quote(1, "AMZN", JANUARY, 1.0), make_quote(2, "AMZN", FEBRUARY, 2.0)
    assert load(*quotes).total() == 2
    assert load(*quotes, start=FEBRUARY) == {(FEBRUARY, 2.0, None, None): 1}
    assert snapshot_files(tmp_path / "staging") == existing_files
    assert [folder.name for folder in (tmp_path / "staging").iterdir()] == [
        "the_demo_0"
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Date,MSFT,AMZN,GOOGL\n2023-02-01,1,2,3\n",
        CSV_HEADER + "2023-02-30,1,2,3\n",
        CSV_HEADER + "2023-02-01,1,two,3\n",
        CSV_HEADER + "2023-02-01,1,2\n",
    ],
)
def test_malformed_file_fails_load_and_rerun_succeeds(
    spark, load, tmp_path, monkeypatch, text
):
    def write_malformed_csv(df, folder, name):
        write_file(Path(folder.path, name), text)

    old_rows = load(make_quote(1, "AMZN", JANUARY, 1.0))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="FAILED_READ_FILE"
    ):
        patch.setattr(staged_loads, "write_csv", write_malformed_csv)
        load(make_quote(2, "AMZN", FEBRUARY, 2.0))
    assert (
        row_multiset(read_table(spark, f"{tmp_path}/table", wide_price_schema()))
        == old_rows
    )

    assert load(make_quote(2, "AMZN", FEBRUARY, 2.0)) == {
        (FEBRUARY, 2.0, None, None): 1
    }
    assert list(snapshot_files(tmp_path / "staging").values()) == [text.encode()]


@pytest.mark.parametrize("failures", [1, 2])
def test_failed_step_is_retried_once(load, monkeypatch, failures):
    attempts, write_csv = [], staged_loads.write_csv

    def flaky_write_csv(*args):
        write_csv(*args)
        attempts.append(args)
        if len(attempts) <= failures:
            raise OSError("storage is away")

    monkeypatch.setattr(staged_loads, "write_csv", flaky_write_csv)
    if failures == 1:
        assert load(make_quote(1, "AMZN", JANUARY, 1.0)) == {
            (JANUARY, 1.0, None, None): 1
        }
    else:
        with pytest.raises(OSError, match="storage is away"):
            load(make_quote(1, "AMZN", JANUARY, 1.0))
    assert len(attempts) == 2


def test_tweets_round_trip_through_csv(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\N",
        "\\",
        '\\"',
        "a\r\nb\r",
        "\n",
        "#x",
        "\ufeffé,\0",
    ]
    rows = [
        (at(0.000001), [None, 2**63 - 1], -(2**63), text, text, text) for text in texts
    ]
    tweets_df = make_df(
        spark, [*rows, rows[0], (None, [], None, None, None, None)], RAW_TWEET
    )
    loaded_df = load_tweets(
        tweets_df, f"{tmp_path}/table", f"{tmp_path}/staging", retry_delay_seconds=0
    )
    assert row_multiset(loaded_df) == row_multiset(tweets_df)
    assert list((tmp_path / "staging").iterdir()) == []


def test_files_on_disk_are_fully_loaded_or_rejected(spark, tmp_path):
    files = {
        "the_demo_a/stock_data.csv": CSV_HEADER + "2023-01-03,1,2,3\n",
        "the_demo_a/notes.txt": CSV_HEADER + "2023-01-03,7,7,7\n",
        "the_demo_b/stock_data.csv/part-0.csv": CSV_HEADER + "2023-02-01,4,,6\n",
        "the_demo_c/stock_data.csv": CSV_HEADER + "2023-01-03,8,8,8\n2023-01-04,8\n",
        "the-demo-d/stock_data.csv": CSV_HEADER + "2023-01-03,9,9,9\n",
    }
    for name, text in files.items():
        write_file(tmp_path / "staging" / name, text)
    staged_df = read_staged_files(spark, f"{tmp_path}/staging/the*")

    for _ in range(2):
        loaded_df = load_files(staged_df, f"{tmp_path}/table", f"{tmp_path}/refused")
    assert row_multiset(loaded_df) == {
        ("the_demo_a", JANUARY, 1.0, 2.0, 3.0): 1,
        ("the_demo_b", FEBRUARY, 4.0, None, 6.0): 1,
    }
    rejected_files_df = read_table(spark, f"{tmp_path}/refused", REJECTED_FILE)
    assert row_multiset(rejected_files_df, "bucket_name", "reason") == {
        ("the_demo_c", "bad_records"): 1
    }

    validate_files(staged_df, f"{tmp_path}/rejects")
    rejected_records_df = read_table(spark, f"{tmp_path}/rejects", REJECTED_RECORD)
    assert row_multiset(rejected_records_df, "record_no", "record") == {
        (2, "2023-01-04,8"): 1
    }
