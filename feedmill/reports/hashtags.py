"""Hashtag popularity and co-occurrence centrality reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from feedmill.functions.text import hashtags
from feedmill.functions.times import utc_day
from feedmill.operators.centrality import page_rank
from feedmill.operators.evaluation import materialize, with_column_once
from feedmill.operators.joins import find_hot_keys, lookup_join
from feedmill.operators.ordering import top_per_group

# Tag sets larger than this are repartitioned so that pair generation is spread across tasks.
_TAGS_PER_TASK = 64


def top_hashtags(tweets: DataFrame, places: int = 10) -> DataFrame:
    """Return the top hashtags by distinct tweet count for each UTC day and language."""
    counts = (
        tweets.filter(col("text").contains("#"))
        .dropna(subset=["id", "created_at"])
        .withColumn("hashtag", explode(hashtags("text")))
        .groupBy(utc_day("created_at").alias("created_day"), "lang", "hashtag")
        .agg(count_distinct("id").alias("tweet_count"))
    )
    order_by = [desc("tweet_count"), asc("hashtag")]
    return top_per_group(counts, ["created_day", "lang"], order_by, places).select(
        "created_day", "lang", "place", "hashtag", "tweet_count"
    )


def central_hashtags(tweets: DataFrame) -> DataFrame:
    """Return the degree and PageRank of each hashtag in the co-occurrence graph."""
    return page_rank(build_hashtag_edges(tweets)).withColumnRenamed("node", "hashtag")


def build_hashtag_edges(tweets: DataFrame) -> DataFrame:
    """Build hashtag co-occurrence edges (`a < b`) with the distinct tweet count as `weight`.

    Pairs are generated only within a single text, and only once per distinct tag set, regardless
    of how many tweets share that set.
    """
    tagged_tweets = tweets.filter(col("id").isNotNull() & col("text").rlike("#[^#]*+#"))
    tag_sets = materialize(
        with_column_once(tagged_tweets, "tags", sort_array(hashtags("text")))
        .filter(size("tags") > 1)
        .select("id", "tags")
        .distinct()
    ).rows

    # An id with several different tag sets must count only once for an edge those sets share.
    multi_set_ids = find_hot_keys(tag_sets, ["id"], limit=1)
    multi_set_rows = lookup_join(tag_sets, multi_set_ids, ["id"], "left_semi")
    multi_set_pairs = _explode_tag_pairs(multi_set_rows, "id").distinct()
    set_counts = (
        lookup_join(tag_sets, multi_set_ids, ["id"], "left_anti")
        .groupBy("tags")
        .count()
    )
    return (
        _explode_tag_pairs(set_counts, "count")
        .union(multi_set_pairs.select("a", "b", lit(1)))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("weight"))
    )


def _explode_tag_pairs(tag_sets: DataFrame, keep_col: str) -> DataFrame:
    later_tags = F.slice("tags", col("index") + 2, size("tags"))
    tags = tag_sets.select("*", posexplode("tags").alias("index", "a"))
    is_large = size("tags") > _TAGS_PER_TASK
    balanced = tags.filter(~is_large).union(
        tags.filter(is_large).repartition("index", "a", keep_col)
    )
    return balanced.select("a", explode(later_tags).alias("b"), keep_col)
