"""Jobs that recompute, backfill and roll up the count table."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide

from feedmill.functions.times import (
    DAY,
    HOUR,
    period_end,
    period_start,
    add_seconds,
    processing_time,
    utc_day,
)
from feedmill.operators.evaluation import materialize, measure
from feedmill.operators.joins import lookup_join
from feedmill.operators.messages import filter_countable
from feedmill.operators.windows import WINDOW_SECONDS, window_counts, with_windows
from feedmill.reports.counts import OUTAGE_SECONDS, join_outages_by_hour, find_outages
from feedmill.schemas import (
    BIGINT,
    DOUBLE,
    SOURCE_COUNT,
    STRING,
    TIMESTAMP,
    WINDOW_COUNT,
    columns,
)
from feedmill.sources.tables import AppendTable, DailyTable

RECOUNT = columns(
    window_start=TIMESTAMP, source=STRING, tweet_count=BIGINT, message_count=BIGINT
)
ROLLUP = columns(
    grain=STRING,
    period_start=TIMESTAMP,
    source=STRING,
    tweet_count=BIGINT,
    share=DOUBLE,
)


def recount_windows(
    deliveries: DataFrame, table: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Recompute window counts from all `deliveries`, including late arrivals.

    Overwrites the affected daily partitions of `table` and returns the full table.
    """
    counts = DailyTable(deliveries.sparkSession, table, RECOUNT)
    counts.replace_days(
        window_counts(deliveries, window_seconds), utc_day("window_start")
    )
    return counts.read()


def correct_counts(
    deliveries: DataFrame,
    table: str,
    window_seconds: int = WINDOW_SECONDS,
    settled_until: datetime.datetime | None = None,
) -> DataFrame:
    """Append count corrections to `table` for `deliveries` the stream missed, such as late data.

    Returns the appended rows. The job is idempotent and never decreases a count. All windows are
    final once the input has ended. If the streaming job is still running, pass `settled_until` to
    skip windows that end after that time, since they may still be open.
    """
    counts = AppendTable(
        deliveries.sparkSession, table, WINDOW_COUNT
    ).create_if_absent()
    matches_window_size = col("window_end") == add_seconds(
        "window_start", window_seconds
    )
    existing_df = counts.read().filter(matches_window_size)
    windowed_df = with_windows(filter_countable(deliveries), window_seconds)
    if settled_until is not None:
        windowed_df = windowed_df.filter(col("window_end") <= lit(settled_until))

    group_keys = ["window_start", "window_end", "source"]
    expected_df = windowed_df.select(*group_keys, lit(1).alias("tweets"))
    corrections_df = materialize(
        expected_df.union(existing_df.select(*group_keys, -col("tweet_count")))
        .groupBy(*group_keys)
        .agg(F.sum("tweets").alias("tweet_count"))
        .filter(col("tweet_count") > 0)
        .withColumn("processing_time", processing_time())
    ).rows
    counts.append(corrections_df)
    return corrections_df


def fill_outages(
    tweets: DataFrame,
    table: str,
    window_seconds: int = WINDOW_SECONDS,
    outage_seconds: int = OUTAGE_SECONDS,
) -> DataFrame:
    """Backfill the count table from raw `tweets` for windows missed during outages.

    Returns the appended rows, with `processing_time` set to the window end. Afterwards no outage
    contains a window with tweets, so the job is idempotent.
    """
    spark = tweets.sparkSession
    stored_schema = (
        AppendTable(spark, table, SOURCE_COUNT).stored_schema() or SOURCE_COUNT
    )
    schema = WINDOW_COUNT if "window_end" in stored_schema.names else SOURCE_COUNT
    counts = AppendTable(spark, table, schema).create_if_absent()

    # A window that ends within the last `window_seconds` of an outage is covered by the next write.
    was_missed = (col("window_end") > col("gap_start")) & (
        add_seconds("window_end", window_seconds) <= col("gap_end")
    )
    windowed_df = tweets.select(
        period_end("created_at", window_seconds).alias("window_end"), "source"
    )
    backfill_df = materialize(
        join_outages_by_hour(
            windowed_df, "window_end", find_outages(counts.read(), outage_seconds)
        )
        .filter(was_missed)
        .groupBy("window_end", "source")
        .agg(F.sum("rows").alias("tweet_count"))
        .withColumn("window_start", add_seconds("window_end", -window_seconds))
        .withColumn("processing_time", col("window_end"))
    ).rows
    counts.append(backfill_df)
    return backfill_df.select(*SOURCE_COUNT.names)


def roll_up_counts(counts: DataFrame, table: str) -> DataFrame:
    """Aggregate `counts` by hour and by day, with each source's share of the period total.

    Overwrites the affected daily partitions of `table` and returns the full table.
    """
    periods = array(
        *(
            struct(
                lit(grain).alias("grain"),
                period_start("processing_time", seconds).alias("period_start"),
            )
            for grain, seconds in (("hour", HOUR), ("day", DAY))
        )
    )
    period_keys = ["grain", "period_start"]
    source_counts_df = materialize(
        counts.select(inline(periods), "source", "tweet_count")
        .groupBy(*period_keys, "source")
        .agg(F.sum("tweet_count").alias("tweet_count"))
    ).rows
    totals = measure(
        source_counts_df.groupBy(*period_keys).agg(F.sum("tweet_count").alias("total"))
    )
    shares_df = lookup_join(source_counts_df, totals, period_keys).withColumn(
        "share", try_divide("tweet_count", "total")
    )
    rollup = DailyTable(counts.sparkSession, table, ROLLUP)
    rollup.replace_days(shares_df, utc_day("period_start"))
    return rollup.read()
