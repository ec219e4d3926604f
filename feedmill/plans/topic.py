"""Plans that process topic deliveries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from feedmill.jobs import count_tables, topic_repair
from feedmill.plans.inputs import DELIVERIES, FEED
from feedmill.reports import deliveries
from feedmill.schemas import RAW_TWEET
from feedmill.sources.scratch import create_scratch_dataset, create_scratch_folder
from feedmill.sources.tables import read_table
from feedmill.streaming import counts, export
from feedmill.streaming.running import StreamRun
from feedmill.streaming.template import CountTemplate
from feedmill.streaming.windowed import read_latest_revisions


def export_raw_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the valid deliveries into a new raw tweet table and return it."""
    output_dir = create_scratch_folder(spark, "export")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    subscription = DELIVERIES.path(data_dir)
    export.export_tweets(
        spark, subscription, f"{output_dir}/table", f"{output_dir}/dead_letters", run
    ).wait()
    return read_table(spark, f"{output_dir}/table", RAW_TWEET)


def stream_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets per source and minute as a stream, with 5 seconds of allowed lateness."""
    output_dir = create_scratch_folder(spark, "counts")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    subscription = DELIVERIES.path(data_dir)
    counts.count_sources(
        spark, subscription, f"{output_dir}/table", f"{output_dir}/dead_letters", run
    ).wait()
    window_counts = counts.read_counts(spark, f"{output_dir}/table")
    return window_counts.select("window_start", "window_end", "source", "tweet_count")


def templated_source_counts(
    spark: SparkSession, data_dir: str, window_sizes: tuple[int, ...] = (7, 3600)
) -> DataFrame:
    """Run the count template concurrently for each window size and union the results."""
    output_dir = create_scratch_folder(spark, "template")
    subscription = "projects/feedmill/subscriptions/tweets"
    template = CountTemplate(
        {subscription: DELIVERIES.path(data_dir)},
        f"{output_dir}/dead_letters",
        StreamRun.over_stored_input(f"{output_dir}/checkpoints"),
    )
    dataset = create_scratch_dataset(spark, "template_dataset")
    tables = {size: f"{dataset}.counts_{size}s" for size in window_sizes}
    jobs = [
        template.launch(spark, subscription, table, size)
        for size, table in tables.items()
    ]
    for job in jobs:
        job.wait()
    count_dfs = (
        counts.read_counts(spark, table).select(
            lit(size).alias("window_interval_sec"),
            "window_start",
            "source",
            "tweet_count",
        )
        for size, table in tables.items()
    )
    return reduce(DataFrame.union, count_dfs)


def window_count_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each minute's on-time counts, then late increments within the allowed lateness."""
    output_dir = create_scratch_folder(spark, "panes")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    counts.count_panes(
        spark, DELIVERIES.path(data_dir), f"{output_dir}/table", run
    ).wait()
    pane_counts = counts.read_counts(spark, f"{output_dir}/table", counts.PANE_COUNT)
    return pane_counts.select("window_start", "source", "pane", "tweet_count")


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets per source over five-minute windows that slide every minute."""
    output_dir = create_scratch_folder(spark, "sliding")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    counts.count_sliding(
        spark, DELIVERIES.path(data_dir), f"{output_dir}/table", run
    ).wait()
    window_counts = counts.read_counts(spark, f"{output_dir}/table")
    return window_counts.select("window_start", "source", "tweet_count")


def stream_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each source's traffic into session windows at inactivity gaps of over a minute."""
    output_dir = create_scratch_folder(spark, "sessions")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    counts.find_sessions(
        spark, DELIVERIES.path(data_dir), f"{output_dir}/table", run
    ).wait()
    return counts.read_sessions(spark, f"{output_dir}/table")


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a running total per source and return the totals."""
    output_dir = create_scratch_folder(spark, "totals")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    counts.total_sources(
        spark, DELIVERIES.path(data_dir), f"{output_dir}/table", run
    ).wait()
    return counts.totals_table(spark, f"{output_dir}/table").read().drop("outcome")


def stream_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five sources by tweet count in each ten-minute window."""
    output_dir = create_scratch_folder(spark, "leaderboard")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    counts.rank_sources(
        spark, DELIVERIES.path(data_dir), f"{output_dir}/table", run
    ).wait()
    return read_latest_revisions(spark, f"{output_dir}/table", counts.LEADERBOARD)


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, keeping the first delivery of each."""
    output_dir = create_scratch_folder(spark, "dedup")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    export.deduplicate_messages(
        spark, DELIVERIES.path(data_dir), f"{output_dir}/table", run
    ).wait()
    return export.read_deduplicated(spark, f"{output_dir}/table").select(
        "message_id",
        "delivery_id",
        "publish_time",
        "delivered_at",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
    )


def backfill_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount all retained deliveries per source and minute in one batch, including late data."""
    table_path = f"{create_scratch_folder(spark, 'recount')}/table"
    return count_tables.recount_windows(DELIVERIES.read(spark, data_dir), table_path)


def late_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming count, then append and return corrections for dropped late data."""
    output_dir = create_scratch_folder(spark, "corrections")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    subscription = DELIVERIES.path(data_dir)
    counts.count_sources(
        spark, subscription, f"{output_dir}/table", f"{output_dir}/dead_letters", run
    ).wait()
    corrections = count_tables.correct_counts(
        DELIVERIES.read(spark, data_dir), f"{output_dir}/table"
    )
    return corrections.select("window_start", "source", "tweet_count")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries that would fail the export or count job and report the reasons."""
    table_path = f"{create_scratch_folder(spark, 'quarantine')}/table"
    return topic_repair.quarantine_deliveries(
        DELIVERIES.read(spark, data_dir), table_path
    ).select(
        "delivery_id",
        "message_id",
        "publish_time",
        "reason",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid deliveries, then republish and list those that can be repaired."""
    output_dir = create_scratch_folder(spark, "mend")
    backlog = DELIVERIES.read(spark, data_dir)
    dead_letters = topic_repair.quarantine_deliveries(
        backlog, f"{output_dir}/dead_letters"
    )
    return topic_repair.replay_dead_letters(dead_letters, f"{output_dir}/topic")


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all deliveries per minute and store those that the count job drops as late."""
    table_path = f"{create_scratch_folder(spark, 'late')}/table"
    return topic_repair.audit_lateness(DELIVERIES.read(spark, data_dir), table_path)


def republish_lost_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and list the feed tweets that have no decodable message on the topic."""
    topic = f"{create_scratch_folder(spark, 'repair')}/topic"
    responses = FEED.read(spark, data_dir)
    return topic_repair.republish_lost(
        responses, DELIVERIES.read(spark, data_dir), topic
    )


def lateness_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many deliveries would be dropped under each allowed lateness setting."""
    return deliveries.lateness_losses(DELIVERIES.read(spark, data_dir))


def window_clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare windowing by publish time with windowing by each tweet's creation time."""
    return deliveries.compare_clocks(DELIVERIES.read(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in payloads."""
    return deliveries.member_census(DELIVERIES.read(spark, data_dir))


def subscription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog size and the age of the oldest pending message at each minute."""
    return deliveries.backlog_by_minute(DELIVERIES.read(spark, data_dir))


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery latency per ten-minute window."""
    return deliveries.latency_quantiles(DELIVERIES.read(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivery counts and delays per ten-minute window."""
    return deliveries.redeliveries(DELIVERIES.read(spark, data_dir))


def tweet_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets reaching each stage from feed to consumer, per ten-minute window."""
    return deliveries.loss_funnel(
        FEED.read(spark, data_dir), DELIVERIES.read(spark, data_dir)
    )
