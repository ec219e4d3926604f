"""Streaming jobs that count a subscription's tweets per source.

All jobs pre-aggregate before the shuffle to handle skew: even a source with a third of the traffic
produces only one row per task and window. Sources are compared as exact strings, and null forms its
own group. A window's count may be split across several table rows, which `read_counts` sums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lit,
    make_interval,
    pmod,
    session_window,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedmill.functions.times import (
    MICROS_PER_SECOND,
    period_number,
    add_seconds,
    processing_time,
)
from feedmill.operators.messages import filter_countable, decode_sources
from feedmill.operators.ordering import top_per_group
from feedmill.operators.windows import (
    LATENESS_SECONDS,
    WINDOW_SECONDS,
    is_counted,
    classify_deliveries,
)
from feedmill.schemas import (
    BIGINT,
    DEAD_LETTER,
    INT,
    STRING,
    TIMESTAMP,
    WINDOW_COUNT,
    columns,
)
from feedmill.sources.tables import AppendTable, KeyedTable, read_table
from feedmill.sources.topics import open_topic
from feedmill.streaming.running import BatchWriter, StreamJob, StreamRun
from feedmill.streaming.windowed import MergingJob, RevisingJob

PANE_COUNT = columns(WINDOW_COUNT, pane=STRING)
SESSION = columns(
    source=STRING, session_start=TIMESTAMP, session_last=TIMESTAMP, tweet_count=BIGINT
)
LEADERBOARD = columns(
    window_start=TIMESTAMP, place=INT, source=STRING, message_count=BIGINT
)
SOURCE_TOTAL = columns(
    source=STRING,
    tweet_count=BIGINT,
    first_published=TIMESTAMP,
    last_published=TIMESTAMP,
)

_COUNT_KEY = ("window_start", "window_end", "source")
_TOTALS_SHARDS = 8


def count_sources(
    spark: SparkSession,
    subscription: str,
    table: str,
    dead_letters: str,
    run: StreamRun,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamJob:
    """Append per-source tumbling window counts to `table` once the allowed lateness has passed.

    Deliveries without a parseable `source` field go to `dead_letters`, regardless of lateness.
    """
    counts_table = AppendTable(spark, table, WINDOW_COUNT).create_if_absent()
    dead_letter_table = AppendTable(spark, dead_letters, DEAD_LETTER).create_if_absent()
    classified = classify_deliveries(
        _stream_deliveries(spark, subscription, run), window_seconds, lateness_seconds
    )
    is_rejected = col("reason").isNotNull()
    rows = classified.withColumn("payload", when(is_rejected, col("payload")))

    def write_dead_letters(batch: DataFrame, load: str) -> None:
        dead_letter_table.append(batch.filter(is_rejected), load)

    return _start_count_job(rows, counts_table, run, set_aside=write_dead_letters)


def count_panes(
    spark: SparkSession,
    subscription: str,
    table: str,
    run: StreamRun,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamJob:
    """Append 'on_time' counts when each window ends, followed by incremental 'late' counts."""
    panes_table = AppendTable(spark, table, PANE_COUNT).create_if_absent()
    deliveries = _stream_deliveries(spark, subscription, run)
    is_on_time = col("timing") == "on_time"
    closes_at = when(is_on_time, col("window_end")).otherwise(col("closes_at"))
    rows = classify_deliveries(
        deliveries, window_seconds, lateness_seconds
    ).withColumns({"pane": col("timing"), "closes_at": closes_at})
    return _start_count_job(rows.drop("payload"), panes_table, run, "pane")


def count_sliding(
    spark: SparkSession,
    subscription: str,
    table: str,
    run: StreamRun,
    window_seconds: int = 300,
    slide_seconds: int = 60,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamJob:
    """Append sliding window counts. A late delivery counts only in windows that are still open."""
    counts_table = AppendTable(spark, table, WINDOW_COUNT).create_if_absent()
    deliveries = _stream_deliveries(spark, subscription, run)
    rows = classify_deliveries(
        deliveries, window_seconds, lateness_seconds, slide_seconds
    )
    return _start_count_job(rows.drop("payload"), counts_table, run)


def read_counts(
    spark: SparkSession, table: str, schema: StructType = WINDOW_COUNT
) -> DataFrame:
    """Read a window or pane count table, summing the increments for each window and source."""
    group_keys = [
        name for name in schema.names if name not in ("processing_time", "tweet_count")
    ]
    increments = read_table(spark, table, schema)
    return increments.groupBy(*group_keys).agg(
        F.sum("tweet_count").alias("tweet_count")
    )


def rank_sources(
    spark: SparkSession,
    subscription: str,
    table: str,
    run: StreamRun,
    window_seconds: int = 600,
    places: int = 5,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamJob:
    """Append the top `places` sources by distinct message count for each closed window.

    Read `table` with `read_latest_revisions`.
    """
    rows = classify_deliveries(
        _stream_deliveries(spark, subscription, run), window_seconds, lateness_seconds
    )
    group_keys = ["closes_at", "window_start", "source"]

    def select_distinct_messages(batch: DataFrame) -> DataFrame:
        return batch.filter(is_counted()).select(*group_keys, "message_id").distinct()

    def rank(messages: DataFrame) -> DataFrame:
        totals = messages.groupBy(*group_keys).agg(
            count_distinct("message_id").alias("message_count")
        )
        sort_order = [desc("message_count"), asc_nulls_last("source")]
        return top_per_group(totals, ["window_start"], sort_order, places)

    return RevisingJob(
        rows.drop("payload"),
        ["delivered_at"],
        select_distinct_messages,
        rank,
        table,
        LEADERBOARD,
        run,
    )


def find_sessions(
    spark: SparkSession,
    subscription: str,
    table: str,
    run: StreamRun,
    gap_seconds: int = 60,
    delay_limit_seconds: int = 300,
) -> StreamJob:
    """Append per-source sessions, which end after more than `gap_seconds` of inactivity.

    Deliveries delayed by `delay_limit_seconds` or more are dropped so that sessions can close.
    Read `table` with `read_sessions`.
    """
    sessions_table = AppendTable(spark, table, SESSION).create_if_absent()
    is_within_delay_limit = col("delivered_at") < add_seconds(
        "publish_time", delay_limit_seconds
    )
    closes_at = add_seconds("session_last", gap_seconds + delay_limit_seconds)

    def merge(partial_sessions: DataFrame) -> DataFrame:
        return _merge_sessions(partial_sessions, gap_seconds).withColumn(
            "closes_at", closes_at
        )

    def sessionize(batch: DataFrame) -> DataFrame:
        valid_rows = batch.filter(is_within_delay_limit & col("reason").isNull())
        per_event_sessions = valid_rows.select(
            "source", "publish_time", "publish_time", lit(1)
        )
        return merge(per_event_sessions.toDF(*SESSION.names))

    rows = decode_sources(_stream_deliveries(spark, subscription, run)).drop("payload")
    return MergingJob(
        rows, "delivered_at", sessionize, merge, sessions_table.append, run
    )


def read_sessions(spark: SparkSession, table: str, gap_seconds: int = 60) -> DataFrame:
    """Read the output of `find_sessions`, merging in rows processed after their session closed."""
    return _merge_sessions(read_table(spark, table, SESSION), gap_seconds)


def total_sources(
    spark: SparkSession, subscription: str, table: str, run: StreamRun
) -> StreamJob:
    """Maintain a running total per source in `table` by upserting the sources that changed.

    The job writes totals rather than increments, so replaying a batch is idempotent.
    """
    target_table = totals_table(spark, table)
    running_totals = (
        filter_countable(_stream_deliveries(spark, subscription, run))
        .groupBy("source")
        .agg(
            count("*").alias("tweet_count"),
            F.min("publish_time").alias("first_published"),
            F.max("publish_time").alias("last_published"),
        )
    )
    return StreamJob(
        running_totals, lambda batch, _: target_table.merge(batch), run, updates=True
    )


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that `total_sources` writes to."""
    shard = pmod(xxhash64("source"), lit(_TOTALS_SHARDS))
    return KeyedTable(spark, path, SOURCE_TOTAL, ["source"], col("tweet_count"), shard)


def _stream_deliveries(
    spark: SparkSession, subscription: str, run: StreamRun
) -> DataFrame:
    return open_topic(spark, subscription).subscribe(run.batch_limit)


def _start_count_job(
    classified: DataFrame,
    table: AppendTable,
    run: StreamRun,
    *extra_keys: str,
    set_aside: BatchWriter | None = None,
) -> StreamJob:
    """Append counts per window and source once delivery time reaches their `closes_at`."""
    group_keys = ["closes_at", *_COUNT_KEY, *extra_keys]

    def count_batch(batch: DataFrame) -> DataFrame:
        return (
            batch.filter(is_counted())
            .groupBy(*group_keys)
            .agg(count("*").alias("tweet_count"))
        )

    def sum_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy(*group_keys).agg(
            F.sum("tweet_count").alias("tweet_count")
        )

    def write(closed_windows: DataFrame, load: str) -> None:
        table.append(
            closed_windows.withColumn("processing_time", processing_time()), load
        )

    return MergingJob(
        classified, "delivered_at", count_batch, sum_counts, write, run, set_aside
    )


def _merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge sessions of the same source that are at most `gap_seconds` apart."""
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_last").alias("session_last"),
        F.sum("tweet_count").alias("tweet_count"),
    ]
    # Sessions that start in the same `gap_seconds` time bucket always merge. Pre-aggregating them
    # limits skew by reducing even the busiest source to one row per bucket.
    bucketed = sessions.groupBy(
        "source", period_number("session_start", gap_seconds)
    ).agg(*aggregations)
    duration_micros = unix_micros("session_last") - unix_micros("session_start")
    dynamic_gap = make_interval(
        secs=duration_micros.cast("decimal(18)") / MICROS_PER_SECOND + gap_seconds
    )
    windows = bucketed.groupBy("source", session_window("session_start", dynamic_gap))
    return windows.agg(*aggregations).select(*SESSION.names)
