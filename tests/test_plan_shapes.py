"""Test the physical plan properties that job performance depends on at scale."""

import datetime
import re

import pytest
from pyspark.sql import DataFrame

from feedmill.operators import messages
from feedmill.operators.matching import filter_by_rule
from feedmill.operators.prices import pivot_prices, select_quotes
from feedmill.operators.windows import window_counts
from feedmill.plans.inputs import ARCHIVE, DELIVERIES, FEED, QUOTES, STAGED
from feedmill.reports.hashtags import top_hashtags
from feedmill.reports.staging import staging_buckets
from feedmill.schemas import TRACKED_TICKERS


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def get_scan_detail(plan: str, name: str) -> str:
    return re.search(rf"^{name}: (.*)", plan, re.MULTILINE)[1]


def test_price_load_pushes_down_filters_and_prunes_columns(spark, sample_dir, plan_of):
    date_range = datetime.date(2023, 1, 1), datetime.date(2023, 2, 1)
    quotes_df = select_quotes(
        QUOTES.read(spark, sample_dir), TRACKED_TICKERS, *date_range
    )
    plan = plan_of(pivot_prices(quotes_df, TRACKED_TICKERS))
    for predicate in (
        "In(symbol",
        "GreaterThanOrEqual(trade_date",
        "LessThan(trade_date",
    ):
        assert predicate in get_scan_detail(plan, "PushedFilters")
    assert "open_price" not in get_scan_detail(plan, "ReadSchema")
    assert plan.count(") Exchange") == 1


def test_publishing_prunes_unused_fields_and_does_not_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        messages.encode_feed_messages(
            filter_by_rule(FEED.read(spark, sample_dir), "cloud")
        )
    )
    assert not re.search("author_id|errors", get_scan_detail(plan, "ReadSchema"))
    assert "Exchange" not in plan


def test_bucket_prefix_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(staging_buckets(STAGED.read(spark, sample_dir)))
    assert "StringStartsWith(bucket_name,the_demo_)" in get_scan_detail(
        plan, "PushedFilters"
    )


@pytest.mark.parametrize(
    "decode",
    [messages.decode_tweets, messages.decode_sources, messages.with_created_at],
)
def test_filtering_decoded_rows_does_not_reparse_json(
    spark, sample_dir, plan_of, decode
):
    decoded_df = decode(DELIVERIES.read(spark, sample_dir))
    plan = plan_of(decoded_df.dropna())
    assert plan.count("from_json(") == plan_of(decoded_df).count("from_json(")
    # Any additional parse is a coalesce fallback, so it only runs when the first parse fails.
    assert re.sub(r"coalesce\(.*", "", plan).count("from_json(") == 1
    assert "EvalPython" not in plan


def test_window_counts_preaggregate_and_drop_payloads_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(window_counts(DELIVERIES.read(spark, sample_dir)), "simple")
    after_first_shuffle, before_first_shuffle = plan.rsplit("Exchange", 1)
    assert (
        "partial_count" in before_first_shuffle and "payload" not in after_first_shuffle
    )


def test_top_hashtags_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(top_hashtags(ARCHIVE.read(spark, sample_dir)), "simple")
    assert re.search("WindowGroupLimit .* Partial", plan)
