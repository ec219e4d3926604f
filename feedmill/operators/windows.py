"""Event-time windowing of deliveries, shared by the streaming and batch counts.

Windows are based on `publish_time`, epoch-aligned and end-exclusive. Lateness is determined by
each row's `delivered_at` rather than by the stream's watermark, so counts are deterministic
regardless of batch boundaries and restarts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from feedmill.functions.times import add_seconds
from feedmill.operators.messages import filter_countable, decode_sources

# The count job's default window size and its allowed lateness.
WINDOW_SECONDS = 60
LATENESS_SECONDS = 5


def with_windows(
    df: DataFrame,
    window_seconds: int,
    slide_seconds: int | None = None,
    time_col: str = "publish_time",
) -> DataFrame:
    """Add `window_start` and `window_end`. With sliding windows, a row appears once per window."""
    slide_seconds = slide_seconds or window_seconds
    window = F.window(time_col, f"{window_seconds} seconds", f"{slide_seconds} seconds")
    return df.withColumn("_window", window).select(
        *df.columns,
        col("_window.start").alias("window_start"),
        col("_window.end").alias("window_end"),
    )


def with_lateness_status(windowed: DataFrame, lateness_seconds: int) -> DataFrame:
    """Add `closes_at` (window end plus allowed lateness) and `timing`: on_time, late or dropped."""
    closes_at = add_seconds("window_end", lateness_seconds)
    lateness_status = (
        when(col("delivered_at") < col("window_end"), "on_time")
        .when(col("delivered_at") < closes_at, "late")
        .otherwise("dropped")
    )
    return windowed.withColumns({"closes_at": closes_at, "timing": lateness_status})


def classify_deliveries(
    deliveries: DataFrame,
    window_seconds: int,
    lateness_seconds: int,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Return one row per delivery and window, with `source`, rejection `reason` and `timing`."""
    windowed = with_windows(decode_sources(deliveries), window_seconds, slide_seconds)
    return with_lateness_status(windowed, lateness_seconds)


def is_counted() -> Column:
    """Return whether a classified delivery is valid and arrived before its window closed."""
    return col("reason").isNull() & (col("delivered_at") < col("closes_at"))


def window_counts(
    deliveries: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count deliveries and distinct messages per window and source, regardless of lateness."""
    return (
        with_windows(filter_countable(deliveries), window_seconds)
        .groupBy("window_start", "source")
        .agg(
            count("*").alias("tweet_count"),
            count_distinct("message_id").alias("message_count"),
        )
    )
