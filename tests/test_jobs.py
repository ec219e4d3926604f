"""Tests for the side outputs and idempotency of batch jobs.

All rows are synthetic, including the deliberately malformed payloads.
"""

import datetime
import json
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from feedmill.jobs import (
    count_tables,
    current_tweets,
    quote_tables,
    raw_table,
    topic_repair,
)
from feedmill.jobs.distinct_sketches import write_daily_sketches
from feedmill.plans.inputs import ARCHIVE, COUNTS, DELIVERIES, QUOTES
from feedmill.plans.topic import dead_letter_replay
from feedmill.schemas import (
    DEAD_LETTER,
    DELIVERY,
    FEED_RESPONSE,
    FEED_TWEET,
    QUOTE,
    RAW_TWEET,
    SOURCE_COUNT,
    WINDOW_COUNT,
)
from feedmill.sources import tables
from feedmill.sources.tables import AppendTable, SchemaMismatchError, read_table
from feedmill.sources.topics import FolderTopic
from feedmill.streaming.counts import read_counts
from tests.helpers import (
    at,
    row_multiset,
    make_delivery,
    collect_dicts,
    snapshot_files,
    make_df,
    make_quote,
    read_rows,
    make_response,
    write_rows,
)

WEB_SOURCE_FIELDS = {"source": "Web"}
NEXT_DAY_OFFSET = 900
TWEET = {
    "created_at": "2023-04-27T10:00:00.000Z",
    "edit_history_tweet_ids": ["4", "5"],
    "id": "5",
    "lang": "en",
    "source": "Web",
    "text": "café \U0001f680",
}


def read_published_messages(spark, topic_path) -> list[tuple[int, dict]]:
    messages = collect_dicts(
        FolderTopic(spark, str(topic_path)).read().orderBy("message_id")
    )
    return [
        (message["message_id"], json.loads(message["payload"])) for message in messages
    ]


def test_backlog_is_split_between_raw_and_dead_letter_tables(
    spark, tmp_path, awkward_dir
):
    write_rows(tmp_path / "raw" / "old.parquet", [{"id": -99}], RAW_TWEET)
    files_before = snapshot_files(tmp_path / "raw")
    backlog_df = DELIVERIES.read(spark, awkward_dir)
    for _ in range(2):
        raw_df = raw_table.append_backlog(
            backlog_df, f"{tmp_path}/raw", f"{tmp_path}/aside", "monday"
        )
    dead_letters_df = read_table(spark, f"{tmp_path}/aside", DEAD_LETTER)
    assert raw_df.count() - 1 + dead_letters_df.count() == backlog_df.count()
    assert (
        Counter()
        < row_multiset(dead_letters_df.drop("reason"))
        < row_multiset(backlog_df)
    )
    assert files_before.items() <= snapshot_files(tmp_path / "raw").items()


def test_backlog_is_read_once_for_both_tables(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("binary")
    def count_reads(payload):
        rows_read.add(1)
        return payload

    backlog_df = make_df(
        spark,
        [make_delivery(1, 0, 0, WEB_SOURCE_FIELDS), make_delivery(2, 0, 0, "{")],
        DELIVERY,
    )
    backlog_df = backlog_df.withColumn(
        "payload", count_reads.asNondeterministic()("payload")
    )
    raw_table.append_backlog(backlog_df, f"{tmp_path}/raw", f"{tmp_path}/aside")
    assert rows_read.value == 2


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("machine lost")

    rows = [make_delivery(i, 0, 0, {"id": i} if i % 9 else "{") for i in range(90)]
    backlog_df = make_df(spark, rows, DELIVERY).mapInArrow(
        fail_on_first_attempt, DELIVERY
    )
    raw_df = raw_table.append_backlog(
        backlog_df, f"{tmp_path}/raw", f"{tmp_path}/aside"
    )
    dead_letters_df = read_table(spark, f"{tmp_path}/aside", DEAD_LETTER)
    assert row_multiset(raw_df, "id") + row_multiset(
        dead_letters_df, "delivery_id"
    ) == {(i,): 1 for i in range(90)}


def test_backlog_is_not_appended_on_schema_mismatch(spark, tmp_path):
    write_rows(tmp_path / "counts" / "rows.parquet", [(at(0), "Web", 1)], SOURCE_COUNT)
    files_before = snapshot_files(tmp_path)
    backlog_df = make_df(spark, [make_delivery(1, 0, 0, WEB_SOURCE_FIELDS)], DELIVERY)
    with pytest.raises(SchemaMismatchError):
        raw_table.append_backlog(backlog_df, f"{tmp_path}/counts", f"{tmp_path}/aside")
    assert snapshot_files(tmp_path) == files_before


def test_compaction_is_idempotent_partitions_by_day_and_validates_row_count(
    spark, tmp_path, monkeypatch
):
    rows = [{"id": 1, "created_at": at(0)}] * 3 + [{"id": 2}, {"id": 2, "text": ""}]
    compacted_df = raw_table.compact_tweets(
        make_df(spark, rows, RAW_TWEET), str(tmp_path)
    )
    partitions = {path.name for path in tmp_path.glob("version=*/day=*")}
    assert partitions == {"day=2023-04-27", "day=__HIVE_DEFAULT_PARTITION__"}
    assert row_multiset(
        raw_table.compact_tweets(compacted_df, str(tmp_path)), "id"
    ) == {(1,): 1, (2,): 2}

    def write_partial_output(df, *args, original_write=tables.write_parquet, **kwargs):
        original_write(df.filter("id = 1"), *args, **kwargs)

    monkeypatch.setattr(tables, "write_parquet", write_partial_output)
    with pytest.raises(raw_table.RowCountError):
        raw_table.compact_tweets(compacted_df, str(tmp_path))
    assert row_multiset(read_table(spark, str(tmp_path), RAW_TWEET)) == row_multiset(
        compacted_df
    )


def test_compaction_reads_its_source_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tweets_df = make_df(spark, [{"id": 1, "created_at": at(0)}] * 3, RAW_TWEET)
    raw_table.compact_tweets(
        tweets_df.mapInArrow(count_reads, tweets_df.schema), str(tmp_path)
    )
    assert rows_read.value == 3


def test_seeding_reads_its_source_once(spark, tmp_path, writes_reading):
    write_rows(ARCHIVE.path(tmp_path), [{"id": 1}, {"id": None}], RAW_TWEET)
    archive_df = ARCHIVE.read(spark, tmp_path)
    current_tweets.seed_keyed_tweets(
        archive_df, f"{tmp_path}/table", f"{tmp_path}/no_id"
    )
    assert writes_reading(ARCHIVE.path(tmp_path)) == 1


@pytest.mark.parametrize(("with_id", "without_id"), [(2, 9), (1, 0), (0, 1), (0, 0)])
def test_seeding_keeps_min_row_per_id_and_quarantines_null_ids(
    spark, tmp_path, with_id, without_id
):
    min_rows = [(at(1), [2, 1], 1, "en", None, ""), (None, None, 2), (None, [], -3)]
    duplicate_id_rows = [
        (None, [], 1, "de", "Web", ""),
        (at(1), [2, None], 1, "en", None, ""),
    ]
    duplicate_id_rows += [(at(1), [], 1, "en", None, None), (None, [], 2)]
    null_id_rows = [
        (None, None),
        (None, []),
        (None, [None]),
        (at(0), [1], None, "en", "Web", "a"),
    ]
    rows = (duplicate_id_rows + min_rows) * with_id + null_id_rows * without_id
    table_path = f"{tmp_path}/table"
    null_id_path = f"{tmp_path}/no_id"
    seeded_df = current_tweets.seed_keyed_tweets(
        make_df(spark, rows, RAW_TWEET), table_path, null_id_path
    )
    assert row_multiset(seeded_df, *RAW_TWEET.names) == row_multiset(
        make_df(spark, min_rows if with_id else [], RAW_TWEET)
    )
    quarantined_rows = row_multiset(read_table(spark, null_id_path, RAW_TWEET))
    assert quarantined_rows == row_multiset(
        make_df(spark, null_id_rows * without_id, RAW_TWEET)
    )


def test_upsert_tweets_is_idempotent(spark, tmp_path, awkward_dir):
    table_path, dead_letter_path, null_id_path = (
        f"{tmp_path}/{name}" for name in ("table", "aside", "no_id")
    )
    archive_df = ARCHIVE.read(spark, awkward_dir)
    backlog_df = DELIVERIES.read(spark, awkward_dir)
    current_tweets.seed_keyed_tweets(archive_df, table_path, null_id_path)
    first_run, second_run = (
        row_multiset(
            current_tweets.upsert_tweets(
                backlog_df, table_path, dead_letter_path, "monday"
            ),
            *RAW_TWEET.names,
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert row_multiset(read_table(spark, null_id_path, RAW_TWEET)) == row_multiset(
        archive_df.filter("id IS NULL")
    )
    reasons = {
        reason
        for (reason,) in row_multiset(
            read_table(spark, dead_letter_path, DEAD_LETTER), "reason"
        )
    }
    assert reasons == {"encoding", "corrupt", "cast", "missing_id"}


def test_upsert_ignores_stale_and_duplicate_quotes(spark, tmp_path):
    day = datetime.date(2023, 1, 3)
    newer = make_quote(1, "MSFT", day, None, fetched=9)
    older = make_quote(2, "MSFT", day, 1.0, fetched=8)
    for quote in (older, newer, older, newer):
        current_df = quote_tables.upsert_quotes(
            make_df(spark, [quote], QUOTE), str(tmp_path)
        )
    assert row_multiset(current_df, "quote_id", "adj_close") == {(1, None): 1}


def test_screening_writes_every_quote_exactly_once(spark, tmp_path, awkward_dir):
    quotes_df = QUOTES.read(spark, awkward_dir)
    quarantined_df = quote_tables.screen_quotes(
        quotes_df, f"{tmp_path}/clean", f"{tmp_path}/aside"
    )
    clean_ids = row_multiset(read_table(spark, f"{tmp_path}/clean", QUOTE), "quote_id")
    assert clean_ids and clean_ids + row_multiset(
        quarantined_df, "quote_id"
    ) == row_multiset(quotes_df, "quote_id")


def test_recount_overwrites_only_days_in_input(spark, tmp_path):
    def recount(*times: int) -> Counter:
        rows = [
            make_delivery(i, time, time, WEB_SOURCE_FIELDS)
            for i, time in enumerate(times)
        ]
        counts_df = count_tables.recount_windows(
            make_df(spark, rows, DELIVERY), str(tmp_path)
        )
        return row_multiset(counts_df, "window_start", "tweet_count")

    recount(0, NEXT_DAY_OFFSET, NEXT_DAY_OFFSET + 60)
    assert recount(NEXT_DAY_OFFSET, NEXT_DAY_OFFSET + 1) == {
        (at(0), 1): 1,
        (at(NEXT_DAY_OFFSET), 2): 1,
    }


def test_rollup_overwrites_only_days_in_input(spark, tmp_path):
    for rows in (
        [(at(0), "a", 1), (at(NEXT_DAY_OFFSET), "b", 2)],
        [(at(NEXT_DAY_OFFSET), "c", 0)],
    ):
        rollup_df = count_tables.roll_up_counts(
            make_df(spark, rows, SOURCE_COUNT), str(tmp_path)
        )
    assert row_multiset(rollup_df, "source", "share") == {("a", 1.0): 2, ("c", None): 2}


def test_outage_backfill_is_idempotent(spark, tmp_path, awkward_dir):
    history_df = COUNTS.read(spark, awkward_dir)
    tweets_df = ARCHIVE.read(spark, awkward_dir)
    table = AppendTable(spark, str(tmp_path), SOURCE_COUNT)
    table.append(history_df)
    backfilled_rows = row_multiset(count_tables.fill_outages(tweets_df, table.path))
    assert (
        backfilled_rows and count_tables.fill_outages(tweets_df, table.path).isEmpty()
    )
    assert row_multiset(table.read()) == row_multiset(history_df) + backfilled_rows


def test_corrections_are_idempotent_and_only_increase_finalized_window_counts(
    spark, tmp_path
):
    written = [(at(66), "Web", 1, at(0), at(60)), (at(126), "Web", 9, at(60), at(120))]
    write_rows(tmp_path / "rows.parquet", written, WINDOW_COUNT)
    rows = [
        make_delivery(i, time, 999, WEB_SOURCE_FIELDS)
        for i, time in enumerate([0, 1, 59, 60, 120])
    ]
    backlog_df = make_df(
        spark, [*rows, make_delivery(9, 0, 999, {"source": None})], DELIVERY
    )
    corrections_df = count_tables.correct_counts(
        backlog_df, str(tmp_path), settled_until=at(179)
    )
    assert row_multiset(corrections_df, "window_start", "source", "tweet_count") == {
        (at(0), "Web", 2): 1,
        (at(0), None, 1): 1,
    }
    assert count_tables.correct_counts(
        backlog_df, str(tmp_path), settled_until=at(179)
    ).isEmpty()


@pytest.mark.parametrize("written", [[], [(at(66), "Web", 1, at(0), at(60))]])
def test_corrected_counts_match_full_recount_for_any_late_windows(
    spark, tmp_path, written
):
    write_rows(tmp_path / "rows.parquet", written, WINDOW_COUNT)
    backlog_df = make_df(
        spark,
        [make_delivery(time, time, 999, WEB_SOURCE_FIELDS) for time in (0, 1, 600)],
        DELIVERY,
    )
    count_tables.correct_counts(backlog_df, str(tmp_path))
    totals = row_multiset(
        read_counts(spark, str(tmp_path)), "window_start", "tweet_count"
    )
    assert totals == {(at(0), 2): 1, (at(600), 1): 1}


def test_overwriting_daily_sketch_preserves_other_days(spark, tmp_path):
    for times in ([0, NEXT_DAY_OFFSET], [NEXT_DAY_OFFSET, NEXT_DAY_OFFSET]):
        tweets_df = make_df(
            spark, [{"id": 1, "created_at": at(time)} for time in times], RAW_TWEET
        )
        sketches_df = write_daily_sketches(tweets_df, str(tmp_path))
    actual = row_multiset(sketches_df, "created_day", "row_count")
    assert actual == {(at(0).date(), 1): 1, (at(NEXT_DAY_OFFSET).date(), 2): 1}


def test_retry_does_not_publish_duplicates_to_repair_topic(spark, tmp_path):
    responses_df = make_df(spark, [make_response(1, 0, "lost")], FEED_RESPONSE)
    for _ in range(2):
        topic_repair.republish_lost(
            responses_df, make_df(spark, [], DELIVERY), str(tmp_path)
        )
    assert len(read_published_messages(spark, tmp_path)) == 1


def test_lateness_audit_saves_dropped_deliveries_with_payloads(spark, tmp_path):
    rows = [
        make_delivery(1, 0, 64.999, WEB_SOURCE_FIELDS),
        make_delivery(2, 0, 65, WEB_SOURCE_FIELDS),
        make_delivery(3, 0, 65, "{"),
    ]
    topic_repair.audit_lateness(make_df(spark, rows, DELIVERY), str(tmp_path))
    assert collect_dicts(read_table(spark, str(tmp_path), DELIVERY)) == [rows[1]]


def test_lost_tweets_are_republished_exactly_once(spark, tmp_path):
    write_rows(tmp_path / "old.parquet", [make_delivery(0, 0, 0, {"id": 1})], DELIVERY)
    rows = [
        make_response(1, 0, "there"),
        make_response(2, 5, "again", id="x"),
        make_response(3, 4, "é", id="x"),
    ]
    responses_df = make_df(spark, rows, FEED_RESPONSE)
    topic = FolderTopic(spark, str(tmp_path))
    assert (
        topic_repair.republish_lost(responses_df, topic.read(), str(tmp_path)).count()
        == 1
    )
    assert topic_repair.republish_lost(
        responses_df, topic.read(), str(tmp_path)
    ).isEmpty()
    lost_tweet = dict.fromkeys(FEED_TWEET.names) | {"id": "x", "text": "é"}
    assert read_published_messages(spark, tmp_path) == [(0, {"id": 1}), (3, lost_tweet)]


def test_dead_letters_are_repaired_without_fabricating_values(spark, tmp_path):
    text = json.dumps(TWEET, ensure_ascii=False)
    recoverable_cases = [
        (text.encode("utf-16"), {}),
        (b"\xfe\xff" + text.encode("utf-16-be"), {}),
        (text.encode("utf-8-sig"), {}),
        (repr(TWEET), {}),
        ([TWEET], {}),
        (TWEET | {"id": "pending"}, {}),
        (
            text.encode().replace("é".encode(), b"\xe9"),
            {"text": "caf\ufffd \U0001f680"},
        ),
        (TWEET | {"created_at": "soon"}, {"created_at": None}),
        (
            TWEET | {"edit_history_tweet_ids": ["gone", 5]},
            {"edit_history_tweet_ids": ["5"]},
        ),
        (text.replace('"source"', '"app"'), {"source": None}),
    ]
    unrecoverable = [
        text[:-9],
        "",
        [TWEET, TWEET],
        {"id": "x"},
        b"\xff\xfe\x00\xd8",
        b"\xff\xfe{",
    ]
    payloads = [payload for payload, _ in recoverable_cases] + unrecoverable
    rows = [make_delivery(i, 0, 0, payload) for i, payload in enumerate(payloads)]
    rows.append(make_delivery(99, 0, 1, payloads[0], message=0))

    dead_letters_df = topic_repair.quarantine_deliveries(
        make_df(spark, rows, DELIVERY), f"{tmp_path}/aside"
    )
    for _ in range(2):
        result_df = topic_repair.replay_dead_letters(
            dead_letters_df, f"{tmp_path}/topic", "monday"
        )
    assert row_multiset(result_df, "id") == {
        (5,): len(recoverable_cases) + 1,
        (None,): len(unrecoverable),
    }
    assert read_published_messages(spark, tmp_path / "topic") == [
        (i, TWEET | expected_changes)
        for i, (_, expected_changes) in enumerate(recoverable_cases)
    ]
    replayed_df = FolderTopic(spark, f"{tmp_path}/topic").read()
    assert topic_repair.quarantine_deliveries(
        replayed_df, f"{tmp_path}/aside"
    ).isEmpty()


def test_recovered_ids_appear_in_original_payloads(spark, sample_dir):
    original_payloads = {
        row["delivery_id"]: row["payload"]
        for row in read_rows(DELIVERIES.path(sample_dir))
    }
    recovered = collect_dicts(dead_letter_replay(spark, sample_dir).dropna(subset="id"))
    assert {row["reason"] for row in recovered} == {
        "encoding",
        "corrupt",
        "missing_source",
        "cast",
    }
    for row in recovered:
        assert str(row["id"]).encode() in original_payloads[row["delivery_id"]].replace(
            b"\0", b""
        )
