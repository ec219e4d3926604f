"""Test models on held-out data and on synthetic data with known structure."""

import datetime
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from feedmill.models import term_mixture
from feedmill.models.source_classifier import predict_sources, train_source_model
from feedmill.models.symbol_peers import cluster_symbols, build_return_profiles
from feedmill.models.themes import daily_themes
from feedmill.models.volume_forecast import forecast_volume
from feedmill.operators.evaluation import materialize
from feedmill.plans import archive, prices
from feedmill.plans.catalog import plan_sql
from feedmill.plans.inputs import ARCHIVE, QUOTES
from feedmill.schemas import QUOTE, RAW_TWEET
from tests.comparison import connect
from tests.helpers import (
    at,
    row_multiset,
    collect_dicts,
    make_df,
    make_quote,
    read_rows,
)

HOUR = datetime.timedelta(hours=1)


def split_archive(
    data_dir: str, cutoff: datetime.datetime
) -> tuple[list[dict], list[dict]]:
    rows = [row for row in read_rows(ARCHIVE.path(data_dir)) if row["created_at"]]
    train_rows = [row for row in rows if row["created_at"] < cutoff]
    return train_rows, [row for row in rows if row["created_at"] >= cutoff]


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_source_classifier_beats_majority_class_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_rows, holdout_rows = split_archive(data_dir, archive.TRAINING_END)
    source_counts = Counter(
        row["source"] for row in train_rows if row["source"] is not None
    )
    [(majority_source, _)] = source_counts.most_common(1)

    rows = collect_dicts(archive.source_imputation(spark, data_dir))
    assert sorted(row["id"] for row in rows) == sorted(
        {row["id"] for row in holdout_rows} - {None}
    )
    assert {row["predicted_source"] for row in rows} <= set(source_counts)
    correct_count = sum(row["known_source"] == row["predicted_source"] for row in rows)
    assert correct_count >= 1.5 * sum(
        row["known_source"] == majority_source for row in rows
    )


@pytest.mark.usefixtures("either_size")
def test_predictions_use_text_and_language_only(spark, tmp_path):
    def make_tweets_df(*rows):
        return make_df(
            spark, list(rows), "id bigint, lang string, text string, source string"
        )

    train_rows = [(1, "en", "hello", "Web")] * 60 + [
        (2, "en", "price alert", "Bot")
    ] * 20
    train_rows += [(3, "ja", None, "")] * 20 + [(4, "en", "price alert", None)] * 90
    train_source_model(make_tweets_df(*train_rows), str(tmp_path))
    holdout_df = make_tweets_df(
        (5, "en", "PRICE alert!", "Web"), (6, "ja", "", None), (7, None, None, "Bot")
    )
    for df in (holdout_df, holdout_df.withColumn("source", lit("Other"))):
        predicted = row_multiset(
            predict_sources(df, str(tmp_path)), "id", "predicted_source"
        )
        assert predicted == {(5, "Bot"): 1, (6, ""): 1, (7, "Web"): 1}


@pytest.mark.parametrize(
    ("folder", "allowed"), [("sample_dir", 1.1), ("large_dir", 0.95)]
)
def test_forecast_error_is_within_allowed_ratio_of_source_mean_baseline(
    spark, request, folder, allowed
):
    data_dir = request.getfixturevalue(folder)
    train_rows, holdout_rows = split_archive(data_dir, archive.FORECAST_START)
    train_hours = -(
        (min(row["created_at"] for row in train_rows) - archive.FORECAST_START) // HOUR
    )
    source_counts = Counter(row["source"] for row in train_rows)
    hourly_counts = Counter(
        (row["source"], (row["created_at"] - archive.FORECAST_START) // HOUR)
        for row in holdout_rows
    )

    rows = collect_dicts(archive.source_volume_forecast(spark, data_dir))
    keys = [
        (row["source"], (row["hour_start"] - archive.FORECAST_START) / HOUR)
        for row in rows
    ]
    eligible_sources = [
        source for source, count in source_counts.items() if count >= 20
    ]
    assert Counter(keys) == Counter(
        (source, hour) for source in eligible_sources for hour in range(168)
    )
    assert [row["actual_count"] for row in rows] == [hourly_counts[key] for key in keys]
    assert min(row["forecast"] for row in rows) >= 0
    forecast_sse = sum((row["forecast"] - row["actual_count"]) ** 2 for row in rows)
    baseline_sse = sum(
        (source_counts[row["source"]] / train_hours - row["actual_count"]) ** 2
        for row in rows
    )
    assert forecast_sse <= allowed * baseline_sse


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    tweets_df = ARCHIVE.read(spark, awkward_dir)
    start = at(600)
    with_future, without_future = (
        row_multiset(forecast_volume(df, start), "source", "hour_start", "forecast")
        for df in (tweets_df, tweets_df.filter(col("created_at") < lit(start)))
    )
    assert with_future and with_future == without_future


def compute_exact_profiles(data_dir: str):
    """Compute each symbol's L2-normalized returns over all trading days, and its return count."""
    with connect(data_dir) as connection:
        returns = connection.sql(plan_sql("price_rolling_stats")).df()
        days = connection.sql(
            "SELECT DISTINCT trade_date FROM daily_quotes ORDER BY 1"
        ).df()
    wide = returns.pivot(index="symbol", columns="trade_date", values="daily_return")
    wide = wide[(wide.count(axis=1) >= 20) & (wide.abs().sum(axis=1) > 0)]
    filled = wide.reindex(columns=days["trade_date"]).fillna(0)
    return (
        filled.div(np.linalg.norm(filled, axis=1), axis=0),
        wide.count(axis=1).to_dict(),
    )


def test_profiles_are_normalized_returns_aligned_to_trading_calendar(
    spark, awkward_dir
):
    profiles, _ = compute_exact_profiles(awkward_dir)
    actual = collect_dicts(build_return_profiles(QUOTES.read(spark, awkward_dir)))
    assert {row["symbol"]: row["profile"] for row in actual} == {
        symbol: pytest.approx(list(profile)) for symbol, profile in profiles.iterrows()
    }


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_within_cluster_variance_is_well_below_total_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles, return_days = compute_exact_profiles(data_dir)
    rows = collect_dicts(prices.symbol_clusters(spark, data_dir))
    labels = {row["symbol"]: row["cluster"] for row in rows}
    assert {row["symbol"]: row["return_days"] for row in rows} == return_days
    assert set(labels.values()) <= set(range(8))
    within_cluster_sse = (
        ((profiles - profiles.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
    )
    assert (
        within_cluster_sse <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_identical_profiles_share_a_cluster_with_few_symbols(spark):
    price_patterns = {
        "A": [1, 2, 3],
        "DOUBLE A": [2, 4, 6],
        "B": [3, 2, 1],
        "FLAT": [1, 1, 1],
    }
    rows = [
        make_quote(0, symbol, datetime.date(2023, 1, day), float(pattern[day % 3]))
        for symbol, pattern in price_patterns.items()
        for day in range(1, 30)
    ]
    labels = dict(
        row_multiset(
            cluster_symbols(make_df(spark, rows, QUOTE)), "symbol", "cluster"
        ).keys()
    )
    assert labels["A"] == labels["DOUBLE A"] != labels["B"] and "FLAT" not in labels


def test_recovers_synthetic_theme_for_each_day(spark):
    rng = random.Random(4)
    themes = ["rain", "stock", "goal", "chip"]
    rows = [
        {
            "id": 1_000 * day + i,
            "created_at": at(day * 86_400),
            "lang": "en",
            "text": "the " + " ".join(f"{theme}{rng.randrange(30)}" for _ in range(6)),
        }
        for day, theme in enumerate(themes)
        for i in range(300)
    ]
    edge_case_rows = [rows[0], {"id": -1, "text": ""}, {"id": -2}, {"text": "rain1"}]
    report = collect_dicts(
        daily_themes(
            make_df(spark, rows + edge_case_rows, RAW_TWEET), themes=len(themes)
        )
    )

    assert sum(row["tweet_count"] for row in report) == len(rows) + 1
    for day, theme in enumerate(themes):
        day_rows = [
            row for row in report if row["created_day"] == at(day * 86_400).date()
        ]
        top_theme = max(day_rows, key=lambda row: row["share"])
        assert top_theme["share"] > 0.9
        assert all(term.startswith(theme) for term in top_theme["top_terms"].split())


def test_detects_rare_theme_among_thousands_of_more_frequent_terms(spark):
    rng = random.Random(5)
    tweet_specs = [("common", 5_500, 30, 0)] * 5_000 + [("rare", 300, 8, 86_400)] * 500
    rows = [
        {
            "id": i,
            "created_at": at(seconds),
            "text": " ".join(
                f"{theme}{rng.randrange(vocab_size)}" for _ in range(length)
            ),
        }
        for i, (theme, vocab_size, length, seconds) in enumerate(tweet_specs)
    ]
    report = collect_dicts(daily_themes(make_df(spark, rows, RAW_TWEET), themes=2))
    [rare_theme] = [row for row in report if row["created_day"] == at(86_400).date()]
    assert rare_theme["topic"] is not None and rare_theme["tweet_count"] == 500
    assert all(term.startswith("rare") for term in rare_theme["top_terms"].split())


def test_fitting_does_not_shuffle_tweets(spark, monkeypatch, capsys):
    plans = []

    def capture_plan_and_materialize(df, **aggregates):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df, **aggregates)

    monkeypatch.setattr(term_mixture, "materialize", capture_plan_and_materialize)
    rows = [{"id": i, "text": f"a{i % 20} b{i % 30}"} for i in range(300)]
    daily_themes(make_df(spark, rows, RAW_TWEET), themes=2)

    assert not any("hashpartitioning(document" in plan for plan in plans)
    cogroup_subplans = re.findall(
        "CoGroups(.*?)InMemoryTableScan", "".join(plans), re.DOTALL
    )
    assert len(cogroup_subplans) == term_mixture.SEARCH_ITERATIONS + 1
    assert not any(re.search("Exchange|Sort", subplan) for subplan in cogroup_subplans)


@pytest.mark.usefixtures("either_size")
def test_blockwise_em_step_matches_full_matrix_step(spark):
    rng = np.random.default_rng(6)
    doc_term_matrix = rng.random(
        (5 * term_mixture.SCORING_BATCH_SIZE, 30)
    ) < 0.7 ** np.arange(1, 31)
    terms = np.array([f"t{i:02}" for i in range(30)])
    weights = rng.random((30, 3))
    smoothed = weights + term_mixture.SMOOTHING
    scores = smoothed.sum(axis=0) * np.exp(
        doc_term_matrix @ np.log(smoothed / smoothed.sum(axis=0))
    )

    doc_ids, term_indices = doc_term_matrix.nonzero()
    doc_terms_df = spark.createDataFrame(
        pa.table({"document": doc_ids, "term": terms[term_indices]})
    )
    model = term_mixture._materialize_model(
        spark.createDataFrame(pa.table([terms, *weights.T], list("tabc")))
    )
    with term_mixture.in_blocks(materialize(doc_terms_df)) as blocks:
        updated_weights = (
            term_mixture._run_em_step(blocks, model)
            .table.rows.toArrow()
            .sort_by("term")
        )
        predictions = (
            term_mixture.predict_themes(blocks, model).toArrow().sort_by("document")
        )

    expected = doc_term_matrix.T @ (scores / scores.sum(axis=1, keepdims=True))
    assert np.array(updated_weights.columns[1:]).T == pytest.approx(expected, rel=1e-9)
    assert np.array_equal(predictions["document"], np.unique(doc_ids))
    assert np.array_equal(
        predictions["theme"], scores.argmax(axis=1)[np.unique(doc_ids)]
    )


def test_theme_shares_account_for_every_tweet(spark, sample_dir):
    tweets = {(row["id"], row["text"]) for row in read_rows(ARCHIVE.path(sample_dir))}
    report = collect_dicts(archive.tweet_topics(spark, sample_dir))
    assert sum(row["tweet_count"] for row in report) == sum(
        None not in pair for pair in tweets
    )
    shares = defaultdict(float)
    for row in report:
        shares[row["created_day"]] += row["share"]
    assert list(shares.values()) == pytest.approx([1] * len(shares))
