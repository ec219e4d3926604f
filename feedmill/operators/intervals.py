"""Compute the minimum value of the intervals covering each point, avoiding a full range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import find_hot_keys, lookup_join

# Keys whose combined point and interval count exceeds this use a bucketed sweep instead of a join.
DIRECT_JOIN_LIMIT = 64

# Buckets span 1, 128, 16,384 or about two million positions, which bounds each window's sort.
_BUCKET_BITS = (0, 7, 14, 21)


def with_min_covering_value(
    points: DataFrame, intervals: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add to `points` the minimum `value` of the same key's intervals with `low <= point <= high`.

    `points` must be distinct rows with an integer `point`; `intervals` must have `low`, `high` and
    `value`. Uncovered points get null. Both inputs are scanned several times.
    """
    key_cols = list(key_cols)
    intervals = intervals.filter(col("low") <= col("high"))
    all_keys = points.select(*key_cols).unionByName(intervals.select(*key_cols))
    hot_keys = find_hot_keys(all_keys, key_cols, DIRECT_JOIN_LIMIT)
    if not hot_keys.row_count:
        return _min_by_join(points, intervals, key_cols)
    sparse = (
        lookup_join(df, hot_keys, key_cols, "left_anti") for df in (points, intervals)
    )
    dense = (
        lookup_join(df, hot_keys, key_cols, "left_semi") for df in (points, intervals)
    )
    return (
        _min_by_join(*sparse, key_cols)
        .unionByName(_min_by_sweep(*dense, key_cols))
        .select(*points.columns, "value")
    )


def _min_by_join(
    points: DataFrame, intervals: DataFrame, key_cols: list[str]
) -> DataFrame:
    covering_value = when(col("point").between(col("low"), col("high")), col("value"))
    pairs = points.join(intervals, key_cols, "left")
    return pairs.groupBy(*points.columns).agg(F.min(covering_value).alias("value"))


def _min_by_sweep(
    points: DataFrame, intervals: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Compute each point's minimum from a forward and a backward running minimum per bucket."""
    query_points = points.select(
        *key_cols,
        "point",
        explode(lit(list(_BUCKET_BITS))).alias("bits"),
        lit(True).alias("asked"),
    )
    bucket_window = Window.partitionBy(*key_cols, "bits", "slice")
    min_value = least(
        F.min("onward").over(bucket_window.orderBy("point")),
        F.min("backward").over(bucket_window.orderBy(desc("point"))),
    )
    point_minimums = (
        _split_intervals_by_bucket(intervals, key_cols)
        .unionByName(query_points, allowMissingColumns=True)
        .groupBy(*key_cols, "bits", "point")
        .agg(*(F.min(name).alias(name) for name in ("onward", "backward", "asked")))
        .withColumn("slice", _bucket_index("point"))
        .withColumn("value", min_value)
        .filter(col("asked") & col("value").isNotNull())
        .groupBy(*key_cols, "point")
        .agg(F.min("value").alias("value"))
    )
    return lookup_join(
        points, materialize(point_minimums), [*key_cols, "point"], "left"
    )


def _split_intervals_by_bucket(intervals: DataFrame, key_cols: list[str]) -> DataFrame:
    """Split intervals into segments running `onward` or `backward` from `point` to a bucket boundary.

    Each interval is split at the largest bucket size whose boundaries it crosses, so every
    segment touches a boundary.
    """
    crossed_levels = (
        when(shiftright("low", bits) != shiftright("high", bits), bits)
        for bits in _BUCKET_BITS
    )
    bucketed = intervals.withColumn("bits", greatest(lit(0), *crossed_levels))
    starts = bucketed.select(
        *key_cols, "bits", col("low").alias("point"), col("value").alias("onward")
    )
    ends = bucketed.select(
        *key_cols, "bits", col("high").alias("point"), col("value").alias("backward")
    )
    full_buckets = (
        bucketed.withColumns(
            {"first": _bucket_index("low") + 1, "last": _bucket_index("high") - 1}
        )
        .filter(col("first") <= col("last"))
        .groupBy(*key_cols, "bits", "first", "last")
        .agg(F.min("value").alias("onward"))
        .withColumn("slice", explode(sequence("first", "last")))
        .select(
            *key_cols, "bits", expr("shiftleft(slice, bits)").alias("point"), "onward"
        )
    )
    return starts.union(full_buckets).unionByName(ends, allowMissingColumns=True)


def _bucket_index(position_col: str) -> Column:
    return expr(f"shiftright({position_col}, bits)")
