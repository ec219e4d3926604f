"""Tests for streaming jobs across micro-batches, restarts and crashes. All input is synthetic."""

import json
import os
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, octet_length

from feedmill.operators.messages import with_decoded_tweet
from feedmill.plans.catalog import plan_sql, with_shared_views
from feedmill.plans.inputs import DELIVERIES, FEED, RULES, STAGED, InputTable
from feedmill.reports.counts import flow_summary
from feedmill.schemas import (
    DEAD_LETTER,
    DELIVERY,
    FEED_RESPONSE,
    RAW_TWEET,
    WINDOW_COUNT,
)
from feedmill.sources.storage import Location
from feedmill.sources.tables import AppendTable, read_table
from feedmill.sources.topics import FolderTopic
from feedmill.streaming import counts, export, feed, monitoring, staged_prices
from feedmill.streaming.running import StreamJob, StreamRun, Until
from feedmill.streaming.template import CountTemplate, ParameterError
from feedmill.streaming.warehouse import Warehouse, run_tweet_flow
from feedmill.streaming.windowed import read_latest_revisions
from tests.awkward_tables import CSV_HEADER, generate_edge_case_rows
from tests.comparison import assert_matches_sql, connect
from tests.helpers import (
    at,
    row_multiset,
    make_delivery,
    collect_dicts,
    make_df,
    make_response,
    write_rows,
)

ARRIVAL_TIME_COLUMNS = {
    FEED.name: "received_at",
    DELIVERIES.name: "delivered_at",
    STAGED.name: "updated_at",
}
SUBSCRIPTION = "projects/demo/subscriptions/tweets"
WEB_SOURCE_FIELDS = {"source": "Web"}


class StreamingCase(NamedTuple):
    """A streaming job, the plan whose SQL defines its expected output, and an output reader."""

    plan: str
    job: Callable
    arguments: tuple
    read: Callable


def make_table_reader(schema) -> Callable:
    return lambda spark, path: read_table(spark, path, schema)


def make_revised_reader(schema) -> Callable:
    return lambda spark, path: read_latest_revisions(spark, path, schema)


def read_panes(spark, path):
    return counts.read_counts(spark, path, counts.PANE_COUNT)


def read_topic(spark, path):
    messages_df = with_decoded_tweet(FolderTopic(spark, path).read())
    return messages_df.select("publish_time", "tweet.*", lit(6).alias("member_count"))


def read_kept_messages(spark, path):
    payload_size = octet_length("payload").cast("bigint")
    return export.read_deduplicated(spark, path).withColumn(
        "payload_bytes", payload_size
    )


def read_totals(spark, path):
    return counts.totals_table(spark, path).read()


def read_merged_prices(spark, path):
    return staged_prices.merged_price_table(spark, path).read()


OUT, ASIDE = "{root}/out", "{root}/aside"
CASES = [
    StreamingCase(
        "publish_filtered_tweets", feed.publish_feed, (FEED, "cloud", OUT), read_topic
    ),
    StreamingCase(
        "stream_rule_routing", feed.route_feed, (FEED, RULES, OUT), feed.read_routed
    ),
    StreamingCase(
        "stream_rule_changes",
        feed.publish_under_changing_rule,
        (FEED, RULES, OUT),
        feed.read_tagged,
    ),
    StreamingCase(
        "export_raw_tweets",
        export.export_tweets,
        (DELIVERIES, OUT, ASIDE),
        make_table_reader(RAW_TWEET),
    ),
    StreamingCase(
        "stream_dedup_deliveries",
        export.deduplicate_messages,
        (DELIVERIES, OUT),
        read_kept_messages,
    ),
    StreamingCase(
        "stream_source_counts",
        counts.count_sources,
        (DELIVERIES, OUT, ASIDE),
        counts.read_counts,
    ),
    StreamingCase(
        "window_count_panes", counts.count_panes, (DELIVERIES, OUT), read_panes
    ),
    StreamingCase(
        "stream_sliding_counts",
        counts.count_sliding,
        (DELIVERIES, OUT),
        counts.read_counts,
    ),
    StreamingCase(
        "stream_top_sources",
        counts.rank_sources,
        (DELIVERIES, OUT),
        make_revised_reader(counts.LEADERBOARD),
    ),
    StreamingCase(
        "stream_source_sessions",
        counts.find_sessions,
        (DELIVERIES, OUT),
        counts.read_sessions,
    ),
    StreamingCase(
        "stream_running_totals", counts.total_sources, (DELIVERIES, OUT), read_totals
    ),
    StreamingCase(
        "stream_trending_hashtags",
        monitoring.find_trends,
        (FEED, OUT),
        make_revised_reader(monitoring.TREND),
    ),
    StreamingCase(
        "stream_publish_delay",
        monitoring.measure_publish_delay,
        (FEED, DELIVERIES, OUT),
        make_revised_reader(monitoring.PUBLISH_DELAY),
    ),
    StreamingCase(
        "stream_staged_upsert",
        staged_prices.merge_staged_files,
        (STAGED, OUT, ASIDE),
        read_merged_prices,
    ),
]
parametrize_cases = pytest.mark.parametrize("case", CASES, ids=lambda case: case.plan)
WINDOWED_JOBS = (
    counts.count_sources,
    counts.rank_sources,
    counts.find_sessions,
    monitoring.find_trends,
    monitoring.measure_publish_delay,
)
parametrize_windowed_cases = pytest.mark.parametrize(
    "case",
    [case for case in CASES if case.job in WINDOWED_JOBS],
    ids=lambda case: case.plan,
)


def release(
    root, table: InputTable, part: int, num_parts: int, in_arrival_order: bool = True
) -> None:
    """Write one part of a table's edge-case rows as input. Rules are always written in full."""
    rows = generate_edge_case_rows(table)
    if table is RULES:
        write_rows(table.path(root), rows, table.schema)
        return
    if in_arrival_order:
        rows.sort(key=lambda row: row[ARRIVAL_TIME_COLUMNS[table.name]])
    part_rows = rows[
        len(rows) * part // num_parts : len(rows) * (part + 1) // num_parts
    ]
    write_rows(f"{table.path(root)}/part-{part}.parquet", part_rows, table.schema)


def release_inputs(case: StreamingCase, root, *args, **kwargs) -> None:
    for table in case.arguments:
        if isinstance(table, InputTable):
            release(root, table, *args, **kwargs)


def start_case(spark, case: StreamingCase, root, run: StreamRun) -> StreamJob:
    job_args = [
        value.path(root) if isinstance(value, InputTable) else value.format(root=root)
        for value in case.arguments
    ]
    return case.job(spark, *job_args, run)


def run_case(spark, case: StreamingCase, root, run: StreamRun) -> StreamJob:
    job = start_case(spark, case, root, run)
    job.wait()
    return job


def assert_result(spark, case: StreamingCase, root, awkward_dir: str) -> None:
    sql = plan_sql(case.plan)
    with connect(awkward_dir) as connection:
        column_names = connection.sql(sql).columns
    result_df = case.read(spark, OUT.format(root=root)).select(*column_names)
    assert_matches_sql(result_df, sql, awkward_dir, may_be_empty=False)


@parametrize_cases
def test_output_is_unaffected_by_restarts_and_crash_after_write(
    spark, tmp_path, awkward_dir, monkeypatch, case
):
    run = StreamRun(f"{tmp_path}/checkpoint", Until.CAUGHT_UP, disorder_seconds=0)
    release_inputs(case, tmp_path, 0, 2)
    original_init = StreamJob.__init__

    def init_with_failing_writer(job, stream_df, write, *args, **kwargs):
        def write_and_crash(batch_df, load):
            write(batch_df, load)
            raise OSError("power cut")

        original_init(job, stream_df, write_and_crash, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StreamJob, "__init__", init_with_failing_writer)
        run_case(spark, case, tmp_path, run)
    run_case(spark, case, tmp_path, run)
    release_inputs(case, tmp_path, 1, 2)
    run_case(spark, case, tmp_path, replace(run, until=Until.END_OF_INPUT))
    assert_result(spark, case, tmp_path, awkward_dir)


@parametrize_cases
def test_bounded_input_result_is_independent_of_order_and_batching(
    spark, tmp_path, awkward_dir, case
):
    for part in range(3):
        release_inputs(case, tmp_path, part, 3, in_arrival_order=False)
    run = StreamRun(f"{tmp_path}/checkpoint", Until.END_OF_INPUT, batch_limit=1)
    run_case(spark, case, tmp_path, run)
    assert_result(spark, case, tmp_path, awkward_dir)


@parametrize_windowed_cases
def test_late_rows_update_emitted_windows_without_streaming_state(
    spark, tmp_path, awkward_dir, monkeypatch, case
):
    def append_and_crash(table, df, load=None, original_append=AppendTable.append):
        original_append(table, df, load)
        if table.path == OUT.format(root=tmp_path):
            raise OSError("power cut")

    run = StreamRun(f"{tmp_path}/checkpoint", Until.CAUGHT_UP)
    release_inputs(case, tmp_path, 0, 2, in_arrival_order=False)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(AppendTable, "append", append_and_crash)
        run_case(spark, case, tmp_path, run)
    assert not case.read(spark, OUT.format(root=tmp_path)).isEmpty()

    release_inputs(case, tmp_path, 1, 2, in_arrival_order=False)
    job = run_case(spark, case, tmp_path, replace(run, until=Until.END_OF_INPUT))
    assert job.query.lastProgress.stateOperators == []
    assert_result(spark, case, tmp_path, awkward_dir)


@parametrize_windowed_cases
def test_long_running_job_processes_unordered_backlog_without_data_loss(
    spark, tmp_path, awkward_dir, case
):
    for part in range(2):
        release_inputs(case, tmp_path, part, 2, in_arrival_order=False)
    run = StreamRun(f"{tmp_path}/checkpoint", batch_limit=1, trigger_seconds=0)
    job = start_case(spark, case, tmp_path, run)
    try:
        job.query.processAllAvailable()
    finally:
        job.stop()
    run_case(spark, case, tmp_path, replace(run, until=Until.END_OF_INPUT))
    assert_result(spark, case, tmp_path, awkward_dir)


def test_count_sources_tracks_watermark_without_extra_spark_job(spark, tmp_path):
    write_rows(
        tmp_path / "topic" / "0.parquet",
        [make_delivery(1, 1, 1, WEB_SOURCE_FIELDS)],
        DELIVERY,
    )
    run = StreamRun(f"{tmp_path}/checkpoint", Until.CAUGHT_UP)
    job = counts.count_sources(
        spark, *(f"{tmp_path}/{name}" for name in ("topic", "out", "bad")), run
    )
    job.wait()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    # One Spark job decodes the batch, two compute the counts, and one writes the dead letters.
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(job.query.runId)) == 4
    )


def test_uncounted_deliveries_advance_watermark_unless_delivery_time_is_null(
    spark, tmp_path
):
    topic_path, output_path, dead_letter_path = (
        f"{tmp_path}/{name}" for name in ("topic", "out", "aside")
    )
    run = StreamRun(f"{tmp_path}/checkpoint", Until.CAUGHT_UP, disorder_seconds=0)
    batches = [
        [make_delivery(1, 1, 1, WEB_SOURCE_FIELDS)] * 2,
        [],
        [make_delivery(2, 90, 90, WEB_SOURCE_FIELDS) | {"delivered_at": None}],
        [make_delivery(3, 90, 90, {})],
    ]
    counts_after_batch = []
    for batch_index, rows in enumerate(batches):
        write_rows(f"{topic_path}/{batch_index}.parquet", rows, DELIVERY)
        counts.count_sources(
            spark, topic_path, output_path, dead_letter_path, run
        ).wait()
        counts_after_batch.append(
            row_multiset(
                counts.read_counts(spark, output_path), "source", "tweet_count"
            )
        )
    assert counts_after_batch == [{}, {}, {}, {("Web", 2): 1}]


def test_count_sources_writes_dead_letters_exactly_once(
    spark, tmp_path, awkward_dir, monkeypatch
):
    def append_and_crash(table, df, load=None, original_append=AppendTable.append):
        original_append(table, df, load)
        if table.path.endswith("aside") and load.endswith("1"):
            raise OSError("power cut")

    for part in range(4):
        release(tmp_path, DELIVERIES, part, 4, in_arrival_order=False)
    run = StreamRun(f"{tmp_path}/checkpoint", Until.END_OF_INPUT, batch_limit=1)
    job_args = (
        spark,
        DELIVERIES.path(tmp_path),
        f"{tmp_path}/out",
        f"{tmp_path}/aside",
        run,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(AppendTable, "append", append_and_crash)
        counts.count_sources(*job_args).wait()
    counts.count_sources(*job_args).wait()
    dead_letters_df = read_table(spark, f"{tmp_path}/aside", DEAD_LETTER).select(
        "delivery_id"
    )
    expected_sql = with_shared_views(
        "SELECT delivery_id FROM payloads WHERE NOT is_countable"
    )
    assert_matches_sql(dead_letters_df, expected_sql, awkward_dir, may_be_empty=False)


def test_tweet_flow_resumes_and_accounts_for_every_message(
    spark, tmp_path, awkward_dir
):
    warehouse = Warehouse(f"{tmp_path}/warehouse")
    topic_path = f"{tmp_path}/topic"
    for part, stop_condition in enumerate([Until.CAUGHT_UP, Until.END_OF_INPUT]):
        release(tmp_path, FEED, part, 2, in_arrival_order=False)
        run = StreamRun(f"{tmp_path}/checkpoint", stop_condition)
        run_tweet_flow(
            spark, FEED.path(tmp_path), "cloud", topic_path, warehouse.root, run
        )
    tweets_df = read_table(spark, warehouse.raw_tweets, RAW_TWEET)
    summary_df = flow_summary(
        tweets_df, counts.read_counts(spark, warehouse.source_counts)
    )
    assert_matches_sql(summary_df, plan_sql("feed_to_warehouse"), awkward_dir)
    rejected_count = read_table(
        spark, warehouse.dead_letters("export"), DEAD_LETTER
    ).count()
    assert (
        0
        < rejected_count
        == FolderTopic(spark, topic_path).read().count() - tweets_df.count()
    )


def test_panes_are_emitted_as_delivery_watermark_advances(spark, tmp_path):
    run = StreamRun(f"{tmp_path}/checkpoint", Until.CAUGHT_UP, disorder_seconds=0)

    def deliver_and_read_first_window(
        delivery_id: int, published: float, delivered: float
    ) -> dict:
        rows = [make_delivery(delivery_id, published, delivered, WEB_SOURCE_FIELDS)]
        write_rows(tmp_path / "topic" / f"{delivery_id}.parquet", rows, DELIVERY)
        counts.count_panes(spark, f"{tmp_path}/topic", f"{tmp_path}/panes", run).wait()
        panes = collect_dicts(read_table(spark, f"{tmp_path}/panes", counts.PANE_COUNT))
        return {
            row["pane"]: row["tweet_count"]
            for row in panes
            if row["window_start"] == at(0)
        }

    assert deliver_and_read_first_window(1, published=9_000, delivered=10) == {}
    assert deliver_and_read_first_window(2, published=30, delivered=59.999) == {}
    assert deliver_and_read_first_window(3, published=31, delivered=60) == {
        "on_time": 1
    }
    assert deliver_and_read_first_window(4, published=32, delivered=64.999) == {
        "on_time": 1
    }
    assert deliver_and_read_first_window(5, published=33, delivered=65) == {
        "on_time": 1,
        "late": 2,
    }


def test_long_running_count_writes_timestamped_windows_and_dead_letters(
    spark, tmp_path
):
    topic_path, table_path, dead_letter_path = (
        f"{tmp_path}/{name}" for name in ("topic", "table", "aside")
    )
    FolderTopic(spark, topic_path).create_if_absent()
    run = StreamRun(f"{tmp_path}/checkpoint", trigger_seconds=0, disorder_seconds=0)
    start_time = int(time.time())
    job = counts.count_sources(spark, topic_path, table_path, dead_letter_path, run)
    try:
        rows = [
            make_delivery(1, 1, 2, WEB_SOURCE_FIELDS),
            make_delivery(2, 1, 99, b"\xff"),
            make_delivery(3, 100, 101, WEB_SOURCE_FIELDS),
        ]
        write_rows(
            f"{topic_path}/1.parquet", [*rows, make_delivery(4, 1, 2, {})], DELIVERY
        )
        job.query.processAllAvailable()
        assert not job.wait(timeout_seconds=1)
    finally:
        job.stop()
    [row] = collect_dicts(read_table(spark, table_path, WINDOW_COUNT))
    assert (row["window_start"], row["window_end"], row["tweet_count"]) == (
        at(0),
        at(60),
        1,
    )
    assert row["processing_time"].microsecond == 0
    assert start_time <= row["processing_time"].timestamp() <= time.time()
    dead_letters = row_multiset(
        read_table(spark, dead_letter_path, DEAD_LETTER), "payload", "reason"
    )
    assert dead_letters == Counter([(b"\xff", "encoding"), (b"{}", "missing_source")])


def test_data_added_after_end_of_input_is_processed_incrementally(spark, tmp_path):
    def run_and_count_panes():
        run = StreamRun.over_stored_input(f"{tmp_path}/checkpoint")
        counts.count_panes(spark, f"{tmp_path}/topic", f"{tmp_path}/panes", run).wait()
        return read_table(spark, f"{tmp_path}/panes", counts.PANE_COUNT).count()

    write_rows(
        tmp_path / "topic" / "1.parquet",
        [make_delivery(1, 0, 0, WEB_SOURCE_FIELDS)],
        DELIVERY,
    )
    assert run_and_count_panes() == run_and_count_panes() == 1
    write_rows(
        tmp_path / "topic" / "2.parquet",
        [make_delivery(2, 0, 0, WEB_SOURCE_FIELDS)],
        DELIVERY,
    )
    assert run_and_count_panes() == 2


def test_deduplication_reads_only_key_partitions_matching_batch(spark, tmp_path):
    rows = [
        make_delivery(i, 0, 0, WEB_SOURCE_FIELDS, message=i * 2**18) for i in range(5)
    ]
    write_rows(tmp_path / "topic" / "1.parquet", rows, DELIVERY)
    run = StreamRun(f"{tmp_path}/checkpoint", Until.CAUGHT_UP)
    export.deduplicate_messages(
        spark, f"{tmp_path}/topic", f"{tmp_path}/kept", run
    ).wait()
    batch_df = make_df(spark, [rows[0], rows[4]], DELIVERY)
    input_files = export.read_existing_keys(
        Location(spark, f"{tmp_path}/kept/_keys"), batch_df
    ).inputFiles()
    assert sorted(file.split("/")[-3] for file in input_files) == ["shelf=0", "shelf=4"]


def test_second_export_appends_and_failed_strict_export_writes_nothing(spark, tmp_path):
    topic_path, table_path, dead_letter_path = (
        f"{tmp_path}/{name}" for name in ("topic", "table", "aside")
    )
    write_rows(
        f"{topic_path}/1.parquet",
        [make_delivery(1, 0, 0, {}), make_delivery(2, 0, 0, "{")],
        DELIVERY,
    )

    def run_export(checkpoint_name: str, strict: bool = False) -> None:
        run = StreamRun(f"{tmp_path}/{checkpoint_name}", Until.CAUGHT_UP)
        export.export_tweets(
            spark, topic_path, table_path, dead_letter_path, run, strict
        ).wait()

    with pytest.raises(StreamingQueryException, match="invalid delivery 2: corrupt"):
        run_export("strict", strict=True)
    run_export("first")
    run_export("second")
    assert row_multiset(read_table(spark, table_path, RAW_TWEET)) == {
        (None, (), None, None, None, None): 2
    }
    assert row_multiset(
        read_table(spark, dead_letter_path, DEAD_LETTER), "payload", "reason"
    ) == {(b"{", "corrupt"): 2}


def read_reported_tweet_ids(stdout: str) -> list[str]:
    """Return the tweet IDs from the folders listed in stdout, verifying each reported count."""
    tweet_ids = []
    for report in stdout.splitlines():
        reported_count, folder = report.split(" matching tweets in ")
        lines = b"".join(
            part.read_bytes() for part in Path(folder).glob("part-*")
        ).splitlines()
        assert len(lines) == int(reported_count)
        tweet_ids += [json.loads(line)["id"] for line in lines]
    return tweet_ids


def test_watch_feed_writes_matches_and_skips_keep_alives(spark, tmp_path, capsys):
    keep_alive = {**make_response(3, 0, None), "data": None}
    rows = [
        make_response(1, 0, "#Cloud, rain"),
        make_response(2, 0, "cloudy rain"),
        keep_alive,
    ]
    write_rows(tmp_path / "feed" / "1.parquet", rows, FEED_RESPONSE)
    run = StreamRun(f"{tmp_path}/checkpoint", Until.CAUGHT_UP)
    feed.watch_feed(spark, f"{tmp_path}/feed", "RAIN cloud", run).wait()
    assert read_reported_tweet_ids(capsys.readouterr().out) == ["1"]


@pytest.mark.parametrize("with_table", [False, True])
def test_watch_feed_writes_all_rows_of_large_batch(
    spark, tmp_path, capsys, monkeypatch, with_table
):
    # Executors must write the lines directly, without fetching them to the driver.
    monkeypatch.setattr(type(spark.range(0)), "toLocalIterator", None)
    rows = [make_response(i, 0, "cloud") for i in range(1_000)]
    write_rows(tmp_path / "feed" / "1.parquet", rows, FEED_RESPONSE)
    run = StreamRun(f"{tmp_path}/checkpoint", Until.CAUGHT_UP)
    table_path = f"{tmp_path}/table" if with_table else None
    feed.watch_feed(spark, f"{tmp_path}/feed", "cloud", run, table_path).wait()
    assert sorted(map(int, read_reported_tweet_ids(capsys.readouterr().out))) == list(
        range(1_000)
    )


def test_write_lines_is_idempotent_on_batch_replay(spark, tmp_path):
    lines_df = make_df(spark, [('{"id": "1"}',)], "line string")
    for _ in range(2):
        feed._write_lines(lines_df, Location(spark, f"{tmp_path}/matches"), "first")
    assert spark.read.text(f"{tmp_path}/matches").count() == 1


def test_route_feed_writes_topic_per_rule_and_loads_new_rules_without_restart(
    spark, tmp_path
):
    feed_path, rules_path, topics_path = (
        f"{tmp_path}/{name}" for name in ("feed", "rules", "topics")
    )
    write_rows(f"{rules_path}/1.parquet", [(1, "cloud", at(0))], RULES.schema)
    write_rows(
        f"{feed_path}/1.parquet", [make_response(1, 1, "rain cloud")], FEED_RESPONSE
    )
    run = StreamRun(f"{tmp_path}/checkpoint", trigger_seconds=0)
    job = feed.route_feed(spark, feed_path, rules_path, topics_path, run)
    try:
        job.query.processAllAvailable()
        write_rows(f"{rules_path}/2.parquet", [(2, "rain", at(2))], RULES.schema)
        write_rows(
            f"{feed_path}/2.parquet", [make_response(2, 3, "rain cloud")], FEED_RESPONSE
        )
        job.query.processAllAvailable()
    finally:
        job.stop()
    rule_topics = [
        FolderTopic(spark, f"{topics_path}/rule_id={rule_id}") for rule_id in (1, 2)
    ]
    received = [row_multiset(topic.read(), "message_id") for topic in rule_topics]
    assert received == [{(1,): 1, (2,): 1}, {(2,): 1}]


def test_price_files_on_disk_are_merged_by_modification_time(spark, tmp_path):
    def stage_and_merge(bucket: str, mtime: int, *records: str) -> Counter:
        file = tmp_path / f"the_demo_{bucket}" / "stock_data.csv"
        file.parent.mkdir()
        file.write_text(CSV_HEADER + "\n".join(records))
        os.utime(file, (mtime, mtime))
        run = StreamRun(f"{tmp_path}/checkpoint", Until.CAUGHT_UP)
        input_glob, table_path, rejected_path = (
            f"{tmp_path}/{name}" for name in ("the_demo_*", "table", "aside")
        )
        staged_prices.merge_staged_files(
            spark, input_glob, table_path, rejected_path, run
        ).wait()
        return row_multiset(read_merged_prices(spark, table_path), "AMZN")

    assert stage_and_merge("new", 2_000_000, "2023-01-03,1,,") == {(1.0,): 1}
    assert stage_and_merge("old", 1_000, "2023-01-03,2,,", "2023-01-04,3,,") == {
        (1.0,): 1,
        (3.0,): 1,
    }


@pytest.mark.parametrize(
    ("subscription", "table", "seconds"),
    [
        ("tweets", "data.counts", 60),
        ("projects/demo/subscriptions/1st", "data.counts", 60),
        (SUBSCRIPTION + "/more", "data.counts", 60),
        (SUBSCRIPTION + "-unknown", "data.counts", 60),
        (SUBSCRIPTION, "counts", 60),
        (SUBSCRIPTION, None, 60),
        (SUBSCRIPTION, "data./../../counts", 60),
        (SUBSCRIPTION, "data.counts", 0),
        (SUBSCRIPTION, "data.counts", 1.5),
        (SUBSCRIPTION, "data.counts", True),
    ],
)
def test_template_rejects_invalid_parameters_and_writes_nothing(
    spark, tmp_path, subscription, table, seconds
):
    run = StreamRun(f"{tmp_path}/checkpoints")
    template = CountTemplate(
        {SUBSCRIPTION: f"{tmp_path}/topic"}, f"{tmp_path}/warehouse", run
    )
    with pytest.raises(ParameterError):
        template.launch(spark, subscription, table, seconds)
    assert list(tmp_path.iterdir()) == []


def test_template_launches_resume_independently_and_write_catalog_tables(
    spark, tmp_path
):
    def launch(table: str, window_seconds: int, stop_condition: Until) -> Counter:
        run = StreamRun(f"{tmp_path}/checkpoints", stop_condition)
        template = CountTemplate(
            {SUBSCRIPTION: f"{tmp_path}/topic"}, f"{tmp_path}/warehouse", run
        )
        template.launch(spark, SUBSCRIPTION, table, window_seconds).wait()
        return row_multiset(spark.table(table.replace(":", "__")), "tweet_count")

    write_rows(
        tmp_path / "topic" / "1.parquet",
        [make_delivery(1, 1, 1, WEB_SOURCE_FIELDS)],
        DELIVERY,
    )
    assert launch("demo:data.slow", 60, Until.CAUGHT_UP) == {}
    write_rows(
        tmp_path / "topic" / "2.parquet",
        [make_delivery(2, 31, 31, WEB_SOURCE_FIELDS)],
        DELIVERY,
    )
    assert launch("data.fast", 30, Until.END_OF_INPUT) == {(1,): 2}
    assert launch("demo:data.slow", 60, Until.END_OF_INPUT) == {(2,): 1}
    assert {path.name for path in tmp_path.iterdir()} == {
        "topic",
        "warehouse",
        "checkpoints",
    }
