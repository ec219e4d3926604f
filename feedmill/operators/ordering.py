"""Order-dependent operators that avoid sorting an entire group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, max_by, row_number, struct

from feedmill.functions.times import floor_div


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return `value_cols` from each key's last row by `order_by`, using map-side aggregation."""
    latest = max_by(struct(*value_cols), struct(*order_by))
    return (
        df.groupBy(*key_cols)
        .agg(latest.alias("_latest"))
        .select(*key_cols, "_latest.*")
    )


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows of each group, with a 1-based rank in `place`.

    Spark also applies the rank limit before the shuffle, so each task emits at most `top_n`
    rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= top_n)


def with_exclusive_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    position: Column,
    block_sizes: Sequence[int],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`: the sum, min or max of `value` over the group's rows at lower positions.

    `position` must be an integer unique within the group; the first row gets null. Positions are
    bucketed into blocks of `block_sizes[0]`, those into blocks of `block_sizes[1]`, and so on.
    Each window sorts only one block, plus one carry-in row that aggregates the preceding blocks.
    `df` is scanned once per level.
    """
    positioned = df.withColumns({"_position": position, "_value": value})
    partition_cols = list(group)
    if block_sizes:
        positioned = positioned.withColumn(
            "_block", floor_div(col("_position"), block_sizes[0])
        )
        partition_cols.append("_block")
        block_totals = positioned.groupBy(*group, col("_block").alias("_number")).agg(
            agg_func("_value").alias("_total")
        )
        carry_in = with_exclusive_running_aggregate(
            block_totals,
            "_carried",
            agg_func,
            col("_total"),
            col("_number"),
            block_sizes[1:],
            group,
        ).select(
            *group, col("_number").alias("_block"), col("_carried").alias("_value")
        )
        positioned = positioned.unionByName(carry_in, allowMissingColumns=True)
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(asc_nulls_first("_position"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        positioned.withColumn(output_col, agg_func("_value").over(preceding_window))
        .filter(col("_position").isNotNull())
        .drop("_position", "_value", "_block")
    )
