"""Tests for catalog tables, date partition pruning and erasure. All rows are synthetic."""

import datetime
import re
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

from feedmill.jobs import count_tables, current_tweets, raw_table
from feedmill.jobs.erasure import erase_tweets
from feedmill.jobs.staged_loads import load_prices
from feedmill.plans.inputs import DELIVERIES, QUOTES
from feedmill.plans.warehouse import warehouse_named_tables
from feedmill.schemas import (
    DEAD_LETTER,
    DELETION_NOTICE,
    DELIVERY,
    QUOTE,
    RAW_TWEET,
    SOURCE_COUNT,
)
from feedmill.sources import rewriting
from feedmill.sources.storage import Location
from feedmill.sources.tables import (
    AppendTable,
    SchemaMismatchError,
    SnapshotTable,
    read_days,
    read_table,
)
from feedmill.streaming.export import export_tweets
from feedmill.streaming.running import StreamRun, Until
from tests.helpers import (
    at,
    row_multiset,
    make_delivery,
    snapshot_files,
    make_df,
    make_quote,
    read_rows,
    write_rows,
)


def make_tweet_delivery(
    delivery_id: int, tweet_id: int | None, *edit_history_ids: int
) -> dict:
    return make_delivery(
        delivery_id,
        delivery_id,
        delivery_id,
        {"id": tweet_id, "edit_history_tweet_ids": edit_history_ids},
    )


def create_deletion_notices_df(spark, *tweet_ids: int | None):
    return make_df(
        spark, [(0, tweet_id, at(0)) for tweet_id in tweet_ids], DELETION_NOTICE
    )


def read_stored_ids(folder) -> set[int | None]:
    """Return the IDs from all Parquet files under a folder, including hidden files."""
    files = (file for file in folder.rglob("*.parquet") if file.is_file())
    return {row["id"] for file in files for row in read_rows(file)}


def test_reload_is_atomic_for_sql_readers(spark, tmp_path):
    days = [datetime.date(2023, 3, day) for day in (1, 2)]
    quotes_df = make_df(spark, [make_quote(1, "MSFT", day, 1.5) for day in days], QUOTE)

    def run_load(df, **options) -> None:
        load_prices(
            df, "stocks.prices", str(tmp_path), retry_delay_seconds=0, **options
        )

    run_load(quotes_df)
    spark.sql("CREATE VIEW stocks.days AS SELECT Date FROM stocks.prices")
    assert spark.table("stocks.days").count() == 2
    run_load(quotes_df, start=days[1])
    with pytest.raises(Exception, match="lost the disk"):
        run_load(
            quotes_df.withColumn(
                "adj_close", raise_error("lost the disk").cast("double")
            )
        )
    with pytest.raises(SchemaMismatchError):
        run_load(quotes_df, tickers=("MSFT",))
    for session in (spark, spark.newSession()):
        assert row_multiset(session.table("stocks.days")) == {(days[1],): 1}
        assert row_multiset(session.table("stocks.prices")) == {
            (days[1], None, None, 1.5): 1
        }


@pytest.mark.parametrize(
    ("address", "name"),
    [
        ("my-demo:tweets.raw", "my_demo__tweets.raw"),
        ("spark_catalog:tweets.raw", "tweets.raw"),
    ],
)
def test_resumed_export_appends_to_catalog_table(spark, tmp_path, address, name):
    run = StreamRun(f"{tmp_path}/checkpoint", Until.CAUGHT_UP)
    for i in range(2):
        write_rows(
            tmp_path / "topic" / f"{i}.parquet", [make_tweet_delivery(i, i)], DELIVERY
        )
        export_tweets(
            spark, f"{tmp_path}/topic", address, f"{tmp_path}/aside", run
        ).wait()
        assert row_multiset(spark.table(name), "id") == {
            (tweet_id,): 1 for tweet_id in range(i + 1)
        }
    assert spark.table(name).columns == RAW_TWEET.names


def test_both_price_loads_share_single_quotes_scan(
    spark, tmp_path, monkeypatch, writes_reading
):
    january, march, april = (datetime.date(2023, month, 2) for month in (1, 3, 4))
    quotes = [
        make_quote(1, "AMZN", january, 1.0),
        make_quote(2, "MSFT", march, 2.0, fetched=9),
        make_quote(3, "MSFT", march, 3.0, fetched=8),
        make_quote(4, "GOOGL", april, None),
        make_quote(5, "IBM", march, 5.0),
        make_quote(6, None, march, 6.0),
        make_quote(7, "AMZN", None, 7.0),
    ]
    write_rows(QUOTES.path(tmp_path), quotes * 2, QUOTE)
    write_rows(DELIVERIES.path(tmp_path), [], DELIVERY)
    snapshots = []

    def replace_and_record(table, df, original_replace=SnapshotTable.replace):
        original_replace(table, df)
        snapshots.append(row_multiset(table.read()))

    monkeypatch.setattr(SnapshotTable, "replace", replace_and_record)
    warehouse_named_tables(spark, str(tmp_path))
    reloaded_rows = [(march, None, None, 2.0), (april, None, None, None)]
    assert snapshots == [
        Counter([(january, 1.0, None, None), *reloaded_rows]),
        Counter(reloaded_rows),
    ]
    assert writes_reading(QUOTES.path(tmp_path)) == 1


def test_writes_to_existing_parquet_tables_and_rejects_partitioned_tables(spark):
    old_df, new_df = (
        make_df(spark, [{"id": tweet_id, "lang": "en"}], RAW_TWEET)
        for tweet_id in (1, 2)
    )
    for name in ("grown", "replaced"):
        old_df.write.saveAsTable(name)
    AppendTable(spark, "default.grown", RAW_TWEET).create_if_absent().append(new_df)
    for _ in range(2):
        SnapshotTable(spark, "default.replaced", RAW_TWEET).replace(new_df)
    assert row_multiset(spark.table("grown")) == row_multiset(old_df) + row_multiset(
        new_df
    )
    assert row_multiset(spark.table("replaced")) == row_multiset(new_df)

    old_df.write.partitionBy("lang").saveAsTable("partitioned")
    with pytest.raises(ValueError, match="not an unpartitioned Parquet table"):
        AppendTable(spark, "default.partitioned", RAW_TWEET)


@pytest.mark.parametrize("kind", ["raw", "compacted", "rollup"])
def test_reading_one_day_prunes_other_partitions(spark, tmp_path, capsys, kind):
    table_path = f"{tmp_path}/table"
    timestamps = [at(0), at(900), None]
    schema = RAW_TWEET
    if kind == "raw":
        rows = [
            make_delivery(0, 0, 0, {"created_at": ts and ts.isoformat()})
            for ts in timestamps
        ]
        raw_table.append_backlog(
            make_df(spark, rows, DELIVERY), table_path, f"{tmp_path}/aside"
        )
    elif kind == "compacted":
        raw_table.compact_tweets(
            make_df(spark, [(ts,) for ts in timestamps], RAW_TWEET), table_path
        )
    else:
        counts_df = make_df(
            spark, [(ts, "Web", 1) for ts in timestamps[:2]], SOURCE_COUNT
        )
        schema = count_tables.roll_up_counts(counts_df, table_path).schema
    one_day_df = read_days(spark, table_path, schema, at(0).date(), at(0).date())
    assert one_day_df.count() == (2 if kind == "rollup" else 1)
    one_day_df.explain(mode="formatted")
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2023-04-27", capsys.readouterr().out
    )


def test_retry_completes_interrupted_erasure_in_all_files(spark, tmp_path, monkeypatch):
    raw_path, keyed_path, dead_letter_path, ledger_path = (
        f"{tmp_path}/{name}" for name in ("raw", "keyed", "aside", "ledger")
    )
    malformed_payloads = ['{"id": 13'.encode("utf-16"), "{113", "{013"]
    first_batch = [
        make_tweet_delivery(1, 11),
        make_tweet_delivery(2, 12, 11, 12),
        make_tweet_delivery(3, 20),
        make_tweet_delivery(4, None),
    ]
    second_batch = [
        make_tweet_delivery(5, None, 12, 13),
        make_tweet_delivery(6, 13),
        make_tweet_delivery(7, 20),
    ]
    second_batch += [
        make_delivery(delivery_id, 0, 0, payload)
        for delivery_id, payload in enumerate(malformed_payloads, 8)
    ]
    for load_id, rows in (("first", first_batch), ("second", second_batch)):
        raw_table.append_backlog(
            make_df(spark, rows, DELIVERY), raw_path, dead_letter_path, load_id
        )
        current_tweets.upsert_tweets(
            make_df(spark, rows, DELIVERY), keyed_path, f"{tmp_path}/unkeyed"
        )

    def fail_between_two_renames(
        source: Location, target: Location, original_move_to=Location.move_to
    ):
        if target.path.startswith(f"{keyed_path}/version="):
            raise OSError("power cut")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Location, "move_to", fail_between_two_renames)
        erase_tweets(
            create_deletion_notices_df(spark, 11, None),
            [raw_path, keyed_path],
            [dead_letter_path],
            ledger_path,
        )
    assert (20,) in row_multiset(read_table(spark, keyed_path, RAW_TWEET), "id")

    assert (
        erase_tweets(
            create_deletion_notices_df(spark, 11, 11),
            [raw_path, keyed_path],
            [dead_letter_path],
            ledger_path,
        )
        == []
    )
    assert row_multiset(read_table(spark, raw_path, RAW_TWEET), "id") == {
        (20,): 2,
        (None,): 1,
    }
    assert row_multiset(
        read_table(spark, dead_letter_path, DEAD_LETTER), "delivery_id"
    ) == Counter([(9,), (10,)])
    assert (read_stored_ids(tmp_path / "raw"), read_stored_ids(tmp_path / "keyed")) == (
        {20, None},
        {20},
    )

    files_before = snapshot_files(tmp_path)
    erase_tweets(
        create_deletion_notices_df(spark, 11),
        [raw_path, keyed_path],
        [dead_letter_path],
        ledger_path,
    )
    raw_table.append_backlog(
        make_df(spark, first_batch, DELIVERY), raw_path, dead_letter_path, "first"
    )
    assert snapshot_files(tmp_path) == files_before


def test_erasure_quarantines_and_reports_files_from_other_runs(spark, tmp_path):
    write_rows(tmp_path / "raw" / "old.parquet", [{"id": 1}, {"id": 2}], RAW_TWEET)
    write_rows(tmp_path / "raw" / "untouched.parquet", [{"id": 3}], RAW_TWEET)
    original_bytes = (tmp_path / "raw" / "old.parquet").read_bytes()
    [quarantine_path] = erase_tweets(
        create_deletion_notices_df(spark, 1),
        [f"{tmp_path}/raw"],
        [],
        f"{tmp_path}/ledger",
    )
    assert row_multiset(read_table(spark, f"{tmp_path}/raw", RAW_TWEET), "id") == {
        (2,): 1,
        (3,): 1,
    }
    assert list(snapshot_files(quarantine_path).values()) == [original_bytes]
    assert (tmp_path / "raw" / "untouched.parquet").is_file()


def test_erasure_scans_table_once_per_link_search_and_rewrite_step(
    spark, tmp_path, writes_reading
):
    raw_path = f"{tmp_path}/raw"
    write_rows(f"{raw_path}/load=a/rows.parquet", [{"id": 1}, {"id": 2}], RAW_TWEET)
    erase_tweets(
        create_deletion_notices_df(spark, 1), [raw_path], [], f"{tmp_path}/ledger"
    )
    assert writes_reading(raw_path) == 3
    assert row_multiset(read_table(spark, raw_path, RAW_TWEET), "id") == {(2,): 1}


def test_erasure_rewrite_skips_unaffected_partitions(spark, tmp_path, monkeypatch):
    raw_path = tmp_path / "raw"
    unaffected_file = tmp_path / "raw" / "load=b" / "rows.parquet"
    write_rows(raw_path / "load=a" / "rows.parquet", [{"id": 1}, {"id": 2}], RAW_TWEET)
    write_rows(unaffected_file, [{"id": 3}], RAW_TWEET)
    original_bytes = unaffected_file.read_bytes()

    def corrupt_file_after_search(
        parent: Location, original_draft_folder=rewriting.draft_folder
    ):
        # Deliberately corrupt the file so that any later read of it fails.
        unaffected_file.write_bytes(bytes(len(original_bytes)))
        return original_draft_folder(parent)

    monkeypatch.setattr(rewriting, "draft_folder", corrupt_file_after_search)
    erase_tweets(
        create_deletion_notices_df(spark, 1), [str(raw_path)], [], f"{tmp_path}/ledger"
    )
    unaffected_file.write_bytes(original_bytes)
    assert row_multiset(read_table(spark, str(raw_path), RAW_TWEET), "id") == {
        (2,): 1,
        (3,): 1,
    }


def test_erasure_handles_nulls_duplicates_and_special_characters_in_paths(
    spark, tmp_path, either_size
):
    raw_path, dead_letter_path, empty_path = (
        f"{tmp_path}/{name}" for name in ("raw", "aside", "empty")
    )
    retained_rows = [
        (None, None, None),
        (None, [], None),
        (None, [None], None),
        (None, [5, 5], 5),
    ]
    erased_rows = [
        (None, None, 1),
        (None, [1, None, 1, 2], None),
        (None, [2], 2),
        (None, [], 2),
    ]
    write_rows(
        f"{raw_path}/load=a b%20é+/rows.parquet",
        (retained_rows + erased_rows) * 9,
        RAW_TWEET,
    )
    write_rows(f"{raw_path}/load=emptied/rows.parquet", erased_rows, RAW_TWEET)
    write_rows(f"{empty_path}/rows.parquet", [], RAW_TWEET)
    # These payloads are synthetic and deliberately malformed.
    payloads = [None, b"", b"{5 5", b"9" * 30, b"{2 5 2", b"9" * 30 + b" 1"]
    dead_letters = [
        {"delivery_id": delivery_id, "payload": payload}
        for delivery_id, payload in enumerate(payloads)
    ]
    write_rows(f"{dead_letter_path}/load=a/rows.parquet", dead_letters * 2, DEAD_LETTER)

    erase_tweets(
        create_deletion_notices_df(spark, 1, 1, None),
        [raw_path, empty_path],
        [dead_letter_path],
        f"{tmp_path}/ledger",
    )
    assert row_multiset(read_table(spark, raw_path, RAW_TWEET)) == row_multiset(
        make_df(spark, retained_rows * 9, RAW_TWEET)
    )
    remaining_ids = row_multiset(
        read_table(spark, dead_letter_path, DEAD_LETTER), "delivery_id"
    )
    assert remaining_ids == {(delivery_id,): 2 for delivery_id in range(4)}
    assert read_table(spark, empty_path, RAW_TWEET).isEmpty()
