"""Message delivery reports: lateness, backlog, redeliveries, data loss and payload schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_keys,
    map_values,
    percentile_approx,
    posexplode,
    sequence,
    size,
    struct,
    substr,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType

from feedmill.functions.json_reading import (
    STRING_MARKER,
    parse_int64,
    json_type,
    mark_strings,
)
from feedmill.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    millis_between,
    period_number,
    period_start,
)
from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import lookup_join
from feedmill.operators.messages import (
    decode_tweets,
    payload_text,
    with_created_at,
    with_json_object,
)
from feedmill.operators.ordering import with_exclusive_running_aggregate
from feedmill.operators.windows import (
    LATENESS_SECONDS,
    WINDOW_SECONDS,
    with_lateness_status,
    with_windows,
)
from feedmill.schemas import RAW_TWEET, STRING

LATENESS_CHOICES = (0, 5, 30, 120, 600, 3600)

# The quantile rank error is at most 1 / QUANTILE_ACCURACY of the window's delivery count.
QUANTILE_ACCURACY = 2_000

_WINDOWS_PER_BUCKET = 100_000
_MINUTES_PER_DAY = DAY // MINUTE


def lateness_losses(
    deliveries: DataFrame,
    choices: Sequence[int] = LATENESS_CHOICES,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count the deliveries that would be dropped under each allowed lateness setting.

    Assumes the watermark tracks the maximum publish time. Replaying it would require a global sort
    of the deliveries, so window close times are derived from one row per second of publish time
    instead. A window closes on the first arrival of a message published at or after the window end
    plus the allowed lateness. Deliveries that arrive after their window closes are dropped.
    """
    per_second = materialize(
        deliveries.groupBy(period_number("publish_time", 1).alias("second")).agg(
            F.min("delivered_at").alias("first_arrival")
        )
    ).rows
    windows = per_second.select(
        floor_div(col("second"), window_seconds).alias("window")
    ).distinct()
    lateness_col = explode(lit(list(choices))).alias("lateness_sec")

    # The watermark (publish second minus lateness) closes all windows before the one containing it.
    watermarks = per_second.select("*", lateness_col).select(
        "lateness_sec",
        floor_div(col("second") - col("lateness_sec"), window_seconds).alias("window"),
        "first_arrival",
    )
    per_window = (
        watermarks.unionByName(
            windows.select("*", lateness_col), allowMissingColumns=True
        )
        .groupBy("lateness_sec", "window")
        .agg(F.min("first_arrival").alias("first_arrival"))
    )
    close_times = with_exclusive_running_aggregate(
        per_window,
        "closed_at",
        F.min,
        col("first_arrival"),
        position=-col("window"),
        block_sizes=[_WINDOWS_PER_BUCKET],
        group=["lateness_sec"],
    ).drop("first_arrival")

    arrivals = deliveries.select(
        period_number("publish_time", window_seconds).alias("window"),
        "delivered_at",
        "delivery_id",
    )
    window_losses = (
        lookup_join(arrivals, materialize(close_times), ["window"])
        .groupBy("lateness_sec", "window")
        .agg(
            count_if(col("delivered_at") > col("closed_at")).alias("lost"),
            count("*").alias("deliveries"),
        )
    )
    zero_losses = deliveries.sparkSession.range(1).select(
        lateness_col, lit(0).alias("lost")
    )
    return (
        window_losses.unionByName(zero_losses, allowMissingColumns=True)
        .groupBy("lateness_sec")
        .agg(
            F.sum("lost").alias("lost"),
            count_if(col("lost") > 0).alias("windows_hit"),
            try_divide(F.sum("lost"), F.sum("deliveries")).alias("lost_share"),
        )
    )


def compare_clocks(
    deliveries: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count the deliveries assigned to each window by publish time, creation time and both."""
    publish_window = period_start("publish_time", window_seconds)
    creation_window = period_start("created_at", window_seconds)
    is_publish_time = col("clock") == 0
    return (
        with_created_at(deliveries)
        .select(
            posexplode(array(publish_window, creation_window)).alias(
                "clock", "window_start"
            ),
            (publish_window == creation_window).alias("agree"),
        )
        .groupBy("window_start")
        .agg(
            count_if(is_publish_time).alias("by_publish"),
            count_if(~is_publish_time).alias("by_created"),
            count_if(is_publish_time & col("agree")).alias("by_both"),
        )
    )


def member_census(deliveries: DataFrame) -> DataFrame:
    """Profile top-level payload fields: JSON types, delivery counts and first and last seen times.

    Payloads have few distinct schemas, so they are aggregated by schema before exploding fields.
    """
    schema_counts = (
        with_json_object(
            deliveries, "members", mark_strings(payload_text()), MapType(STRING, STRING)
        )
        .groupBy(
            map_keys("members").alias("names"),
            transform(map_values("members"), json_type).alias("types"),
        )
        .agg(
            count("*").alias("deliveries"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )
    later_names = F.slice("names", col("index") + 2, size("names"))
    return (
        schema_counts.select("*", posexplode("names").alias("index", "name"))
        .filter(~array_contains(later_names, col("name")))
        .groupBy(
            substr("name", lit(len(STRING_MARKER) + 1)).alias("member"),
            get("types", "index").alias("json_type"),
        )
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("in_schema", col("member").isin(*RAW_TWEET.names))
    )


def backlog_by_minute(deliveries: DataFrame) -> DataFrame:
    """Return the backlog size and the age of the oldest pending message at each minute boundary.

    Each message emits deltas only at the start and end of its pending interval. A running sum over
    each day's minutes gives the backlog, so a long stall produces one row per minute rather than
    one per message per minute.
    """
    micros_per_minute = MINUTE * MICROS_PER_SECOND
    first_minute = floor_div(unix_micros("published") - 1, micros_per_minute) + 1
    last_minute = floor_div(unix_micros("received") - 1, micros_per_minute)
    days = sequence(
        floor_div(first_minute, _MINUTES_PER_DAY),
        floor_div(last_minute, _MINUTES_PER_DAY),
    )
    pending_intervals = (
        deliveries.groupBy("message_id")
        .agg(
            F.min("publish_time").alias("published"),
            F.min("delivered_at").alias("received"),
        )
        .filter(first_minute <= last_minute)
        .withColumn("day", explode(days))
    )

    def make_delta(minute: Column, change: int) -> Column:
        return struct(minute.alias("mark"), lit(change).alias("change"))

    # Scan minutes in descending order so that the oldest message seen so far is still pending.
    day_start = col("day") * _MINUTES_PER_DAY
    increment = make_delta(least(last_minute, day_start + _MINUTES_PER_DAY - 1), 1)
    decrement = make_delta(greatest(first_minute, day_start) - 1, -1)
    descending_window = Window.partitionBy("day").orderBy(desc("mark"))
    backlog_intervals = (
        pending_intervals.select(
            "day", "published", inline(array(increment, decrement))
        )
        .groupBy("day", "mark")
        .agg(F.sum("change").alias("change"), F.min("published").alias("published"))
        .select(
            (lead("mark").over(descending_window) + 1).alias("since"),
            "mark",
            F.sum("change").over(descending_window).alias("waiting"),
            F.min("published").over(descending_window).alias("oldest"),
        )
        .filter(col("waiting") > 0)
    )
    minute_mark = timestamp_micros(col("mark") * micros_per_minute)
    return backlog_intervals.withColumn(
        "mark", explode(sequence("since", "mark"))
    ).select(
        minute_mark.alias("minute_mark"),
        "waiting",
        millis_between("oldest", minute_mark).alias("oldest_age_ms"),
    )


def latency_quantiles(deliveries: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency and the exact maximum per publish window."""
    latency_ms = millis_between("publish_time", "delivered_at")
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        latency_ms, list(quantiles.values()), QUANTILE_ACCURACY
    )
    window_start = period_start("publish_time", window_seconds).alias("window_start")
    return deliveries.groupBy(window_start).agg(
        count("*").alias("deliveries"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max(latency_ms).alias("max_ms"),
    )


def redeliveries(deliveries: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Summarise redelivery counts and delays, windowed by each message's first publish time.

    `longest_span_ms` is the longest time between a message's first and last delivery, which is how
    long a consumer must retain message ids for deduplication. `altered` counts messages whose
    payloads differ between deliveries, based on a 64-bit hash.
    """
    payload_hash = xxhash64("payload")
    messages = deliveries.groupBy("message_id").agg(
        period_start(F.min("publish_time"), window_seconds).alias("window_start"),
        (count("*") - 1).alias("repeats"),
        (F.min(payload_hash) != F.max(payload_hash)).alias("is_altered"),
        millis_between(F.min("delivered_at"), F.max("delivered_at")).alias("span_ms"),
    )
    is_redelivered = col("repeats") > 0
    return messages.groupBy("window_start").agg(
        count("*").alias("messages"),
        count_if(is_redelivered).alias("redelivered"),
        F.sum("repeats").alias("extra_deliveries"),
        count_if("is_altered").alias("altered"),
        F.max(when(is_redelivered, col("span_ms"))).alias("longest_span_ms"),
    )


def loss_funnel(
    responses: DataFrame,
    deliveries: DataFrame,
    period_seconds: int = 600,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Count distinct feed tweets reaching each pipeline stage, per period of first receipt.

    Of the 64-bit ids `received`, `published` counts those found in any delivery, `usable` those in
    a delivery valid for both the export and count jobs, and `in_time` those in a valid delivery
    that arrived before its window closed. Differences between stages show where tweets are lost.
    """
    classified = with_lateness_status(
        with_windows(decode_tweets(deliveries, require_source=True), window_seconds),
        lateness_seconds,
    )
    stages = ("received", "published", "usable", "in_time")
    stage = (
        when(col("reason").isNotNull(), stages.index("published"))
        .when(col("timing") == "dropped", stages.index("usable"))
        .otherwise(stages.index("in_time"))
    )
    received = responses.select(parse_int64(col("data.id")).alias("id"), "received_at")
    return (
        received.withColumn("stage", lit(stages.index("received")))
        .unionByName(
            classified.select("id", stage.alias("stage")), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.min("received_at").alias("received_at"), F.max("stage").alias("stage"))
        .dropna()
        .groupBy(period_start("received_at", period_seconds).alias("period_start"))
        .agg(
            *(
                count_if(col("stage") >= rank).alias(name)
                for rank, name in enumerate(stages)
            )
        )
    )
