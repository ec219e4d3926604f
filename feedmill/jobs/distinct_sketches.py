"""Daily HyperLogLog sketches of tweet ids for estimating distinct counts over longer periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    trunc,
)

from feedmill.functions.times import utc_day
from feedmill.schemas import BIGINT, BINARY, DATE, STRING, columns
from feedmill.sources.tables import DailyTable

DAILY_SKETCH = columns(created_day=DATE, source=STRING, row_count=BIGINT, ids=BINARY)

# 2^14 registers give a standard error of 0.8%. Small sets are stored sparsely and almost exactly.
SKETCH_PRECISION = 14


def write_daily_sketches(tweets: DataFrame, table: str) -> DataFrame:
    """Write a row count and an id sketch per UTC day and source to `table` and return it.

    Only the days present in `tweets` are overwritten.
    """
    sketch_table = DailyTable(tweets.sparkSession, table, DAILY_SKETCH)
    sketch_table.replace_days(
        tweets.filter(col("id").isNotNull() & col("created_at").isNotNull())
        .groupBy(utc_day("created_at").alias("created_day"), "source")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("id", SKETCH_PRECISION).alias("ids"),
        ),
        col("created_day"),
    )
    return sketch_table.read()


def estimate_distinct(
    sketches: DataFrame, grains: Sequence[str] = ("day", "month")
) -> DataFrame:
    """Count rows and estimate distinct tweets per source and day, week, month, quarter or year."""

    def build_period(grain: str):
        period_start = (
            col("created_day") if grain == "day" else trunc("created_day", grain)
        )
        return struct(lit(grain).alias("grain"), period_start.alias("period_start"))

    estimate = hll_sketch_estimate(hll_union_agg("ids"))
    return (
        sketches.select("*", inline(array(*map(build_period, grains))))
        .groupBy("grain", "period_start", "source")
        .agg(
            F.sum("row_count").alias("row_count"),
            least(estimate, F.sum("row_count")).alias("distinct_tweets"),
        )
    )
