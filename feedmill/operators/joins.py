"""Fact-to-dimension joins that handle skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from feedmill.operators.evaluation import MeasuredFrame, materialize

BROADCAST_LIMIT_SETTING = "spark.feedmill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

ROWS_PER_TASK_SETTING = "spark.feedmill.hotKeyRowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Only the N hottest keys are salted. Any key past this cap holds less than 1/N of the fact rows.
MAX_SALTED_KEYS = 10_000


def fits_broadcast(dimension: MeasuredFrame) -> bool:
    """Return whether the measured size of `dimension` is within the broadcast limit."""
    limit = dimension.rows.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
    return dimension.byte_count <= int(limit or DEFAULT_BROADCAST_LIMIT)


def rows_per_task(df: DataFrame) -> int:
    """Return the configured limit on rows per task for a single key."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, None) or DEFAULT_ROWS_PER_TASK
    )


def find_hot_keys(df: DataFrame, key_cols: Sequence[str], limit: int) -> MeasuredFrame:
    """Return the keys with more than `limit` rows, so `lookup_join` can isolate those rows."""
    return materialize(
        df.groupBy(*key_cols).count().filter(col("count") > limit).select(*key_cols)
    )


def lookup_join(
    facts: DataFrame,
    dimension: MeasuredFrame,
    on: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Equi-join `facts` to a dimension that has few rows per key.

    A small dimension is broadcast to avoid shuffling the facts. Otherwise both sides are
    shuffled, hot keys are salted across several tasks, and `facts` is scanned twice.
    The salt hashes the row's content and its input partition ID, which also spreads exact
    duplicates. Unlike a random number or a row's position, both are stable across retries.
    """
    on = list(on)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension.rows), on, how)

    hot_keys = materialize(
        facts.groupBy(*on)
        .agg(ceil(count("*") / rows_per_task(facts)).alias("_slices"))
        .filter(col("_slices") > 1)
        .orderBy(desc("_slices"))
        .limit(MAX_SALTED_KEYS)
    )
    if not hot_keys.row_count:
        return facts.join(dimension.rows.hint("merge"), on, how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_keys.rows), on, "left").fillna({"_slices": 1})

    salt = pmod(xxhash64(spark_partition_id(), *facts.columns), col("_slices"))
    all_salts = explode(sequence(lit(0), col("_slices") - 1))
    salted_facts = with_salt_count(facts).withColumn("_salt", salt).drop("_slices")
    replicated_dim = (
        with_salt_count(dimension.rows).withColumn("_salt", all_salts).drop("_slices")
    )
    return salted_facts.join(replicated_dim.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def asof_join_by_day(
    facts: DataFrame,
    series: DataFrame,
    key_col: str,
    fact_date_col: str,
    series_date_col: str,
    direction: Literal["before", "on_or_after"],
) -> DataFrame:
    """As-of join each fact to the nearest row of its key's daily `series`, or nulls if none.

    The lookup runs once per distinct key and day, so window size is bounded by the number of
    days regardless of how many facts a key has. `facts` is scanned twice.
    """
    value_cols = [name for name in series.columns if name != key_col]
    lookup_keys = (
        facts.select(key_col, fact_date_col).distinct().withColumn("_asked", lit(True))
    )
    series_rows = series.select(
        key_col,
        col(series_date_col).alias(fact_date_col),
        lit(False).alias("_asked"),
        struct(*value_cols).alias("_entry"),
    )
    # On equal dates, the lookup row sorts first to exclude a same-day match, or last to include it.
    sort_order = {
        "before": [asc(fact_date_col), desc("_asked")],
        "on_or_after": [desc(fact_date_col), asc("_asked")],
    }[direction]
    window = (
        Window.partitionBy(key_col)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        series_rows.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_entry", last("_entry", ignorenulls=True).over(window))
        .filter(col("_asked") & col("_entry").isNotNull())
        .select(key_col, fact_date_col, "_entry.*")
    )
    return lookup_join(facts, materialize(matches), [key_col, fact_date_col], "left")
