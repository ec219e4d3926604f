"""Tests that approximate aggregations match exact results within their error bounds."""

import datetime
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, format_string, lit

from feedmill.plans.archive import approx_distinct_tweets, approx_frequent_terms
from feedmill.plans.inputs import ARCHIVE, DELIVERIES
from feedmill.plans.topic import approx_delivery_latency
from feedmill.reports.keywords import frequent_terms
from tests.helpers import collect_dicts, read_rows, reference_tokenize

MILLISECOND = datetime.timedelta(milliseconds=1)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_latency_quantiles_are_within_rank_error_bound(spark, data_dir):
    latencies_by_window = defaultdict(list)
    for row in read_rows(DELIVERIES.path(data_dir)):
        publish_time = row["publish_time"]
        window_start = publish_time.replace(
            minute=publish_time.minute // 10 * 10, second=0, microsecond=0
        )
        latencies_by_window[window_start].append(
            (row["delivered_at"] - publish_time) // MILLISECOND
        )

    report = collect_dicts(approx_delivery_latency(spark, data_dir))
    assert sorted(row["window_start"] for row in report) == sorted(latencies_by_window)
    for row in report:
        exact = sorted(latencies_by_window[row["window_start"]])
        assert (row["deliveries"], row["max_ms"]) == (len(exact), exact[-1])
        tolerance = 0.002 * len(exact) + 1
        for name, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            min_rank = bisect_left(exact, row[name]) + 1
            max_rank = bisect_right(exact, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(exact)
                <= max_rank + tolerance
            )


def test_distinct_tweets_are_estimated_within_five_percent(spark, data_dir):
    ids_by_group = defaultdict(list)
    for row in read_rows(ARCHIVE.path(data_dir)):
        if row["id"] is not None and row["created_at"] is not None:
            day = row["created_at"].date()
            ids_by_group["day", day, row["source"]].append(row["id"])
            ids_by_group["month", day.replace(day=1), row["source"]].append(row["id"])

    for row in collect_dicts(approx_distinct_tweets(spark, data_dir)):
        group_ids = ids_by_group.pop((row["grain"], row["period_start"], row["source"]))
        assert row["row_count"] == len(group_ids)
        assert (
            1
            <= row["distinct_tweets"]
            == pytest.approx(len(set(group_ids)), rel=0.05, abs=2)
        )
    assert not ids_by_group


def assert_frequent_terms(report: list[dict], tweets: list[dict]) -> None:
    exact_counts = defaultdict(Counter)
    for tweet in tweets:
        exact_counts[tweet["lang"]].update(reference_tokenize(tweet["text"] or ""))
    totals = {lang: counts.total() for lang, counts in exact_counts.items()}

    for row in report:
        true_count = exact_counts[row["lang"]].pop(row["token"])
        total = totals[row["lang"]]
        assert row["total_tokens"] == total
        assert abs(row["occurrences"] - true_count) <= 0.001 * total <= true_count
    for lang, unreported in exact_counts.items():
        assert all(count < 0.002 * totals[lang] for count in unreported.values())


def test_frequent_terms_are_complete_and_within_error_bound(spark, data_dir):
    report = collect_dicts(approx_frequent_terms(spark, data_dir))
    assert_frequent_terms(report, read_rows(ARCHIVE.path(data_dir)))


def test_frequent_terms_are_found_when_vocabulary_exceeds_sketch_capacity(spark):
    row_id = col("id")
    text = format_string("once%d rank%d often", row_id, floor(60_000 / (row_id + 1)))
    tweets_df = spark.range(60_000, numPartitions=3).withColumns(
        {"lang": lit("en"), "text": text}
    )
    assert_frequent_terms(
        collect_dicts(frequent_terms(tweets_df)), collect_dicts(tweets_df)
    )
