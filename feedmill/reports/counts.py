"""Count table checks: reconciliation with the raw table, outage detection and spike detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
)

from feedmill.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_div,
    period_number,
    add_seconds,
    utc_day,
)
from feedmill.operators.evaluation import materialize, measure
from feedmill.operators.joins import lookup_join
from feedmill.operators.ordering import with_exclusive_running_aggregate
from feedmill.operators.windows import WINDOW_SECONDS

# A gap between consecutive count table writes that exceeds this threshold is an outage.
OUTAGE_SECONDS = 600

_PERIODS_PER_BUCKET = 100_000


def reconcile_counts(
    counts: DataFrame, tweets: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compare tweet counts with raw row counts by day and source over the count table's date range.

    Counts are written after their window ends, so the report day is derived from the processing
    time minus one window.
    """
    adjusted_time = add_seconds("processing_time", -window_seconds)
    day_number = period_number(adjusted_time, DAY)
    first_day, last_day = counts.agg(F.min(day_number), F.max(day_number)).first()
    # Literal bounds allow predicate pushdown to the Parquet scan of the much larger raw table.
    start = timestamp_seconds(lit(first_day).cast("bigint") * DAY)
    end = timestamp_seconds((lit(last_day).cast("bigint") + 1) * DAY)

    count_rows = counts.select(utc_day(adjusted_time), "source", "tweet_count", lit(0))
    raw_rows = tweets.filter(
        (col("created_at") >= start) & (col("created_at") < end)
    ).select(utc_day("created_at"), "source", lit(0), lit(1))
    return (
        count_rows.union(raw_rows)
        .toDF("report_day", "source", "counted", "raw_rows")
        .groupBy("report_day", "source")
        .agg(F.sum("counted").alias("counted"), F.sum("raw_rows").alias("raw_rows"))
        .withColumn("difference", col("counted") - col("raw_rows"))
    )


def flow_summary(tweets: DataFrame, window_counts: DataFrame) -> DataFrame:
    """Return each source's raw row count and its count table total, window count and peak."""
    return (
        window_counts.select("source", "tweet_count")
        .unionByName(tweets.select("source"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            count_if(col("tweet_count").isNull()).alias("raw_rows"),
            F.sum("tweet_count").alias("tweet_count"),
            count("tweet_count").alias("window_count"),
            F.max("tweet_count").alias("peak_count"),
        )
    )


def find_outages(counts: DataFrame, outage_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """Return `gap_start` and `gap_end` for each gap between writes that exceeds `outage_seconds`.

    Such a gap cannot fit within a period of `outage_seconds`, so only the first and last write
    of each period are needed.
    """
    periods = counts.groupBy(
        period_number("processing_time", outage_seconds).alias("period")
    ).agg(
        F.min("processing_time").alias("gap_end"),
        F.max("processing_time").alias("last_write"),
    )
    gaps = with_exclusive_running_aggregate(
        periods,
        "gap_start",
        F.max,
        col("last_write"),
        col("period"),
        [_PERIODS_PER_BUCKET],
    )
    is_outage = col("gap_end") > add_seconds("gap_start", outage_seconds)
    return materialize(gaps.filter(is_outage).select("gap_start", "gap_end")).rows


def join_outages_by_hour(df: DataFrame, time_col: str, gaps: DataFrame) -> DataFrame:
    """Join each distinct row to the gaps overlapping its hour, with its row count in `rows`.

    Most rows fall in hours with no outage and are filtered out before the shuffle.
    """
    hour_range = sequence(
        period_number("gap_start", HOUR), period_number("gap_end", HOUR)
    )
    gap_hours = measure(gaps.withColumn("hour", explode(hour_range)))
    joined = lookup_join(
        df.withColumn("hour", period_number(time_col, HOUR)), gap_hours, ["hour"]
    )
    return joined.groupBy(*df.columns, *gaps.columns).agg(count("*").alias("rows"))


def outage_report(
    counts: DataFrame,
    tweets: DataFrame,
    outage_seconds: int = OUTAGE_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return each outage with its duration and the number of raw rows created during it.

    Zero rows indicates an idle period. The last window before the gap ends is excluded because it
    belongs to the next write.
    """
    gaps = find_outages(counts, outage_seconds)
    was_missed = (col("created_at") >= col("gap_start")) & (
        add_seconds("created_at", window_seconds) < col("gap_end")
    )
    missed = join_outages_by_hour(
        tweets.select("created_at"), "created_at", gaps
    ).filter(was_missed)
    duration = floor_div(
        unix_micros("gap_end") - unix_micros("gap_start"), MICROS_PER_SECOND
    )
    return (
        gaps.withColumn("rows", lit(0))
        .unionByName(missed.drop("created_at"))
        .groupBy("gap_start", "gap_end")
        .agg(duration.alias("gap_seconds"), F.sum("rows").alias("raw_rows"))
    )


def volume_spikes(
    counts: DataFrame, baseline_hours: int = 24, factor: int = 6, min_tweets: int = 3
) -> DataFrame:
    """Find hours in which a source's tweet count exceeds `factor` times its trailing average.

    An hour is evaluated only once the table covers a full baseline. Pre-aggregating limits even
    the highest-volume source to one row per hour.
    """
    hour = period_number("processing_time", HOUR)
    first_hour = counts.agg(F.min(hour)).scalar()
    baseline = (
        Window.partitionBy("source").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    return (
        counts.groupBy("source", hour.alias("hour"))
        .agg(F.sum("tweet_count").alias("tweet_count"))
        .withColumn(
            "previous_total", coalesce(F.sum("tweet_count").over(baseline), lit(0))
        )
        .filter(
            (col("hour") >= first_hour + baseline_hours)
            & (col("tweet_count") >= min_tweets)
            & (col("tweet_count") * baseline_hours > col("previous_total") * factor)
        )
        .select(
            "source",
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            "tweet_count",
            "previous_total",
        )
    )
