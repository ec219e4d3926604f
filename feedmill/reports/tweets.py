"""Volume and edit history reports for the raw tweet table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    zeroifnull,
)

from feedmill.functions.times import utc_day
from feedmill.operators.components import find_connected_components
from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import lookup_join, rows_per_task
from feedmill.operators.ordering import with_exclusive_running_aggregate

# Two levels of blocks of this size reduce the 64-bit id space to at most 2^20 top-level blocks.
_IDS_PER_BUCKET = 2**22


def totals_by_source_and_language(tweets: DataFrame) -> DataFrame:
    """Count rows and exact distinct ids by source and language, by each alone, and overall."""

    def build_grouping_set(name: str, *group_cols: str) -> Column:
        keys = (
            key if key in group_cols else lit(None).alias(key)
            for key in ("source", "lang")
        )
        return struct(lit(name).alias("breakdown"), *keys)

    grouping_sets = array(
        build_grouping_set("source_lang", "source", "lang"),
        build_grouping_set("source", "source"),
        build_grouping_set("lang", "lang"),
        build_grouping_set("all"),
    )
    # After repartitioning by id, all four grouping sets are deduplicated without another shuffle.
    # A cube would shuffle every id four times.
    per_id = (
        tweets.groupBy("id", "source", "lang")
        .count()
        .repartition("id")
        .select("id", "count", inline(grouping_sets))
        .groupBy("breakdown", "source", "lang", "id")
        .agg(F.sum("count").alias("count"))
    )
    zero_total_row = tweets.sparkSession.range(1).select(
        lit("all").alias("breakdown"), lit(0).alias("count")
    )
    return (
        per_id.unionByName(zero_total_row, allowMissingColumns=True)
        .groupBy("breakdown", "source", "lang")
        .agg(F.sum("count").alias("tweet_count"), count("id").alias("distinct_tweets"))
    )


def daily_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count rows before and after a job, and distinct ids after it, per UTC creation day.

    `conflicting_ids` counts the ids that have more than one row within the day.
    """
    day = utc_day("created_at").alias("created_day")
    old_counts = before.groupBy(day).agg(
        count("*").alias("earlier"), lit(0).alias("later")
    )
    new_counts = after.groupBy(day, "id").agg(
        lit(0).alias("earlier"), count("*").alias("later")
    )
    return (
        new_counts.unionByName(old_counts, allowMissingColumns=True)
        .groupBy("created_day")
        .agg(
            F.sum("earlier").alias("rows_before"),
            F.sum("later").alias("rows_after"),
            count("id").alias("distinct_ids"),
            count_if(col("id").isNotNull() & (col("later") > 1)).alias(
                "conflicting_ids"
            ),
        )
    )


def version_families(tweets: DataFrame) -> DataFrame:
    """Assign each tweet id to a version family, a connected component of the edit history graph.

    A family is identified by its minimum id, and its versions are numbered in id order. Ids that
    appear only in edit histories count as members but get no output row. Only edited tweets are
    included in the connected components computation.
    """
    valid = tweets.filter(col("id").isNotNull())
    edges = valid.select(
        col("id").alias("a"), explode("edit_history_tweet_ids").alias("b")
    )
    edits = find_connected_components(edges).rows.select(
        col("node").alias("id"), col("root").alias("family_id")
    )
    families = materialize(
        edits.groupBy("family_id").agg((count("*") + 1).alias("family_size")),
        largest=F.max("family_size"),
    )
    # Number versions in blocks if any family is too large for a single task.
    has_oversized_family = (families.totals["largest"] or 0) > rows_per_task(tweets)
    numbered_edits = with_exclusive_running_aggregate(
        edits,
        "earlier_edits",
        F.sum,
        lit(1),
        col("id"),
        block_sizes=[_IDS_PER_BUCKET] * 2 if has_oversized_family else [],
        group=["family_id"],
    )
    members = lookup_join(numbered_edits, families, ["family_id"]).select(
        "id",
        "family_id",
        "family_size",
        (zeroifnull("earlier_edits") + 2).alias("version_no"),
    )
    roots = families.rows.select("family_id", "family_id", "family_size", lit(1))
    return (
        valid.select("id")
        .distinct()
        .join(members.union(roots), "id", "left")
        .select(
            "id",
            coalesce("family_id", "id").alias("family_id"),
            coalesce("family_size", lit(1)).alias("family_size"),
            coalesce("version_no", lit(1)).alias("version_no"),
        )
    )
