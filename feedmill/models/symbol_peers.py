"""Cluster symbols by the similarity of their daily returns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
    zeroifnull,
)

from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import lookup_join
from feedmill.operators.ordering import with_exclusive_running_aggregate
from feedmill.operators.prices import daily_returns

_DAYS_PER_BLOCK = 4_096


def cluster_symbols(
    quotes: DataFrame, clusters: int = 8, min_days: int = 20, attempts: int = 2
) -> DataFrame:
    """Assign each symbol that has a return profile to one of at most `clusters` clusters.

    K-means can converge to a poor local optimum, so it is run with `attempts` different seeds and
    the model with the lowest training cost is used.
    """
    profiles = materialize(build_return_profiles(quotes, min_days))
    vectors = profiles.rows.withColumn("features", array_to_vector(col("profile")))
    if not profiles.row_count:
        return vectors.select("symbol", "return_days", lit(0).alias("cluster"))
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(k=clusters, solver="row", predictionCol="cluster")
    models = (k_means.setSeed(seed).fit(vectors) for seed in range(attempts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select("symbol", "return_days", "cluster")


def build_return_profiles(quotes: DataFrame, min_days: int = 20) -> DataFrame:
    """Build a `profile` for each symbol with at least `min_days` returns, not all of them zero.

    A profile is an L2-normalized vector with one return per trading day, with missing returns
    filled with 0. Its size is bounded by the trading calendar.
    """
    trading_days = with_exclusive_running_aggregate(
        quotes.select("trade_date").distinct(),
        "slot",
        F.sum,
        lit(1),
        unix_date("trade_date"),
        [_DAYS_PER_BLOCK],
    )
    calendar = materialize(
        trading_days.withColumn("slot", zeroifnull("slot").cast("int"))
    )
    returns = daily_returns(quotes).filter(col("daily_return").isNotNull())

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0.0), count)

    def normalize_and_pad(entry: Column, index: Column) -> Column:
        previous_slot = coalesce(get("entries", index - 1)["slot"], lit(-1))
        normalized = entry["daily_return"] / col("length")
        return array_append(zeros(entry["slot"] - previous_slot - 1), normalized)

    trailing_days = calendar.row_count - 1 - element_at("entries", -1)["slot"]
    profile = concat(
        flatten(transform("entries", normalize_and_pad)), zeros(trailing_days)
    )
    return (
        lookup_join(returns, calendar, ["trade_date"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_days"),
            sqrt(F.sum(col("daily_return") ** 2)).alias("length"),
            sort_array(collect_list(struct("slot", "daily_return"))).alias("entries"),
        )
        .filter((col("return_days") >= min_days) & (col("length") > 0))
        .select("symbol", "return_days", profile.alias("profile"))
    )
