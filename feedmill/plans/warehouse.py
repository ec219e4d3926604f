"""Plans that maintain multiple warehouse tables."""

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feedmill.functions.times import utc_day
from feedmill.jobs import current_tweets, erasure, raw_table, staged_loads
from feedmill.operators.evaluation import materialize
from feedmill.operators.prices import DOWNLOAD_ORDER, latest_quotes, select_quotes
from feedmill.plans.inputs import ARCHIVE, DELIVERIES, NOTICES, QUOTES
from feedmill.plans.prices import RUN_DATE
from feedmill.schemas import DEAD_LETTER, RAW_TWEET, TRACKED_TICKERS
from feedmill.sources.catalog import TableName
from feedmill.sources.scratch import create_scratch_dataset, create_scratch_folder
from feedmill.sources.tables import AppendTable, read_table
from feedmill.streaming import counts, export
from feedmill.streaming.running import StreamRun

FIRST_PRICE_DAYS = (datetime.date(2023, 1, 1), datetime.date(2023, 2, 1))


def warehouse_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three catalog tables twice and query their daily totals after each run.

    The tables are created in new scratch datasets.
    """
    output_dir = create_scratch_folder(spark, "warehouse")
    tweet_dataset = create_scratch_dataset(spark, "tweet_dataset")
    tweet_table = f"{tweet_dataset}.raw_tweets"
    count_table = f"{tweet_dataset}.source_counts"
    price_table = f"{create_scratch_dataset(spark, 'stock_dataset')}.stock_data_table"
    topic = DELIVERIES.path(data_dir)
    quotes = QUOTES.read(spark, data_dir)
    # The loads differ only in start date, so compute the latest closes once and reuse them.
    tracked_quotes = select_quotes(
        quotes, TRACKED_TICKERS, min(FIRST_PRICE_DAYS), RUN_DATE
    )
    closes = materialize(
        latest_quotes(tracked_quotes, ["adj_close", *DOWNLOAD_ORDER])
    ).rows

    def compute_daily_totals(table: str, day: Column, total: Column) -> DataFrame:
        table_name = lit(table.rpartition(".")[2]).alias("table_name")
        df = spark.table(TableName.parse(spark, table).sql)
        return df.groupBy(table_name, day.alias("report_day")).agg(total.alias("total"))

    def load_tables(run_no: int, start_date: datetime.date) -> DataFrame:
        run = StreamRun.over_stored_input(f"{output_dir}/checkpoint-{run_no}")
        jobs = [
            export.export_tweets(
                spark, topic, tweet_table, f"{output_dir}/unfit", run.for_part("export")
            ),
            counts.count_sources(
                spark,
                topic,
                count_table,
                f"{output_dir}/uncounted",
                run.for_part("count"),
            ),
        ]
        for job in jobs:
            job.wait()
        date_range = {"start": start_date, "run_date": RUN_DATE}
        staged_loads.load_prices(
            closes,
            price_table,
            f"{output_dir}/staging",
            **date_range,
            retry_delay_seconds=0,
        )
        daily_totals = (
            compute_daily_totals(tweet_table, utc_day("created_at"), count("*"))
            .union(
                compute_daily_totals(
                    count_table, utc_day("window_start"), F.sum("tweet_count")
                )
            )
            .union(compute_daily_totals(price_table, col("Date"), count("*")))
        )
        return materialize(daily_totals.select(lit(run_no).alias("run_no"), "*")).rows

    return reduce(
        DataFrame.union, [load_tables(*args) for args in enumerate(FIRST_PRICE_DAYS, 1)]
    )


def tweet_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build raw, keyed and dead-letter tables, erase deleted tweets and list remaining records."""
    output_dir = create_scratch_folder(spark, "erasure")
    raw_path, keyed_path, dead_letter_path = (
        f"{output_dir}/{name}" for name in ("raw", "keyed", "dead_letter")
    )
    AppendTable(spark, raw_path, RAW_TWEET).create_if_absent().append(
        ARCHIVE.read(spark, data_dir)
    )
    tweets = raw_table.append_backlog(
        DELIVERIES.read(spark, data_dir), raw_path, dead_letter_path
    )
    current_tweets.seed_keyed_tweets(tweets, keyed_path, f"{output_dir}/without_id")

    tweet_tables = [raw_path, keyed_path, f"{output_dir}/without_id"]
    erasure.erase_tweets(
        NOTICES.read(spark, data_dir),
        tweet_tables,
        [dead_letter_path],
        f"{output_dir}/ledger",
    )

    def count_by_key(table: str, df: DataFrame, key_col: str) -> DataFrame:
        group_cols = lit(table).alias("table_name"), col(key_col).alias("record_id")
        return df.groupBy(*group_cols).agg(count("*").alias("row_count"))

    return (
        count_by_key("raw", read_table(spark, raw_path, RAW_TWEET), "id")
        .union(count_by_key("keyed", read_table(spark, keyed_path, RAW_TWEET), "id"))
        .union(
            count_by_key(
                "dead_letter",
                read_table(spark, dead_letter_path, DEAD_LETTER),
                "delivery_id",
            )
        )
    )
