"""Test distributed operators against brute-force reference implementations."""

import datetime
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id

from feedmill.operators.centrality import page_rank
from feedmill.operators.components import find_connected_components
from feedmill.operators.evaluation import materialize, measure
from feedmill.operators.intervals import with_min_covering_value
from feedmill.operators.joins import lookup_join, asof_join_by_day
from feedmill.operators.ordering import with_exclusive_running_aggregate
from feedmill.plans.archive import hashtag_rank
from feedmill.plans.inputs import ARCHIVE
from feedmill.session import default_settings
from tests.helpers import row_multiset, collect_dicts, make_df, read_rows


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    keys = ["hot"] * 40 + ["unknown"] * 20 + [None] * 20 + ["a", "b", "twice"]
    facts_df = make_df(
        spark, [(key, i) for i, key in enumerate(keys)], "key string, n int"
    )
    dimension_rows = [
        ("hot", 1),
        ("a", 2),
        ("twice", 3),
        ("twice", 4),
        (None, 5),
        ("unused", 6),
    ]
    dimension_df = make_df(spark, dimension_rows, "key string, value int")
    joined_df = lookup_join(facts_df, measure(dimension_df), ["key"], how)
    assert row_multiset(joined_df) == row_multiset(
        facts_df.join(dimension_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "kept", [["id", "key"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_lookup_join_distributes_skewed_key_across_partitions(spark, kept):
    ids_df = spark.range(2_000, numPartitions=40)
    facts_df = ids_df.withColumn("key", least("id", lit(1))).select(*kept)
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(facts_df, measure(spark.range(5).toDF("key")), ["key"])
        partition_sizes = row_multiset(joined_df.select(spark_partition_id()))
    assert partition_sizes.total() == 2_000 and max(partition_sizes.values()) < 800


def test_measured_size_reflects_value_lengths(spark):
    rows = [("x" * 1_000, ["y" * 500], 1), (None, None, 2)]
    df = make_df(spark, rows, "a string, b array<string>, n int")
    materialized = materialize(df, largest=F.max("n"))
    assert (materialized.row_count, materialized.totals) == (2, {"largest": 2})
    assert 1_500 < materialized.byte_count == measure(df).byte_count < 1_700
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialized.rows.inputFiles()[0].startswith(f"file://{checkpoint_dir}")


@pytest.mark.parametrize("direction", ["before", "on_or_after"])
def test_asof_join_matches_nearest_day(spark, direction):
    days = [datetime.date(2023, 1, i) for i in range(1, 12)]
    series_days = [days[2], days[3], days[8]]
    facts_df = make_df(
        spark, [(key, day) for key in "ab" for day in days], "key string, day date"
    )
    series_df = make_df(
        spark, [("a", day) for day in series_days], "key string, found date"
    )

    def find_nearest_day(day):
        if direction == "before":
            return max(
                (candidate for candidate in series_days if candidate < day),
                default=None,
            )
        return min(
            (candidate for candidate in series_days if candidate >= day), default=None
        )

    expected = [("a", day, find_nearest_day(day)) for day in days] + [
        ("b", day, None) for day in days
    ]
    assert row_multiset(
        asof_join_by_day(facts_df, series_df, "key", "day", "found", direction)
    ) == Counter(expected)


@pytest.mark.parametrize("block_sizes", [[], [10], [4, 5]])
@pytest.mark.parametrize(("combine", "reduce"), [(F.sum, sum), (F.min, min)])
def test_exclusive_running_aggregate_matches_brute_force(
    spark, block_sizes, combine, reduce
):
    rng = random.Random(2)
    rows = [
        (group, position, rng.choice([None, rng.randrange(99)]))
        for group in ("a", None)
        for position in [-(2**62), 2**63 - 1, *rng.sample(range(-90, 90), 40)]
    ]

    def compute_expected(group, position):
        values = [
            v for g, p, v in rows if g == group and p < position and v is not None
        ]
        return reduce(values) if values else None

    df = make_df(spark, rows, "group string, position bigint, value bigint")
    result_df = with_exclusive_running_aggregate(
        df, "result", combine, col("value"), col("position"), block_sizes, ["group"]
    )
    assert row_multiset(result_df) == Counter(
        (*row, compute_expected(*row[:2])) for row in rows
    )


@pytest.mark.parametrize(
    ("longest", "unit"), [(15, 1), (16, 1), (37, 1), (37, 999), (37, 2**18)]
)
def test_min_covering_value_matches_brute_force(spark, longest, unit):
    rng = random.Random(longest)
    positions = {
        step * unit + offset for step in range(-150, 150) for offset in (-1, 0, 1)
    }
    points = [("crowded", point) for point in positions] + [("sparse", 3), ("alone", 3)]
    intervals = [("sparse", 3, 3, 9), ("sparse", 4, 9, 1), ("sparse", 5, 1, 0)]
    for value in range(40):
        low, length = rng.randrange(-140, 100), rng.choice(
            [0, longest, value % longest]
        )
        intervals.append(("crowded", low * unit, (low + length) * unit, value))

    def compute_expected(key, point):
        covering_values = [
            v for k, low, high, v in intervals if k == key and low <= point <= high
        ]
        return min(covering_values, default=None)

    result_df = with_min_covering_value(
        make_df(spark, points, "key string, point bigint"),
        make_df(spark, intervals, "key string, low bigint, high bigint, value int"),
        ["key"],
    )
    assert row_multiset(result_df) == Counter(
        (*point, compute_expected(*point)) for point in points
    )


@pytest.mark.usefixtures("either_size")
def test_connected_components_of_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(3).sample(range(100, 112), 12)
    cycle = [(1001, 1002), (1002, 1003), (1003, 1001)]
    components = {
        "chain": [(node, node + 1) for node in range(-20, 40)],
        "shuffled chain": list(zip(shuffled_nodes, shuffled_nodes[1:])),
        "star around its greatest node": [(299, leaf) for leaf in range(200, 240)],
        "cycle with repeats": [*cycle, (1002, 1001), (1001, 1001)],
    }
    expected = Counter()
    for edges in components.values():
        root, *other_nodes = sorted({node for edge in edges for node in edge})
        expected.update((node, root) for node in other_nodes)
    edges = [edge for component in components.values() for edge in component] + [
        (5000, 5000),
        (5001, None),
    ]
    assert (
        row_multiset(
            find_connected_components(make_df(spark, edges, "a bigint, b bigint")).rows
        )
        == expected
    )


def solve_page_rank(weights: dict[tuple, int]) -> dict:
    """Solve the PageRank linear system directly and return each node's degree and score."""
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return {
        node: (np.count_nonzero(adjacency[i]), pytest.approx(scores[i], rel=1e-8))
        for node, i in node_index.items()
    }


@pytest.mark.usefixtures("as_if_huge")
def test_page_rank_with_a_hub_and_a_slowly_mixing_path(spark):
    weights = {(0, leaf): leaf for leaf in range(1, 40)} | {
        (n, n + 1): 1 for n in range(100, 120)
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_df(spark, rows, "a int, b int, weight int")
    actual = {
        row["node"]: (row["neighbours"], row["score"])
        for row in collect_dicts(page_rank(edges_df))
    }
    assert actual == solve_page_rank(weights)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_hashtag_rank_matches_exact_page_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tweet_ids_by_edge = defaultdict(set)
    for row in read_rows(ARCHIVE.path(data_dir)):
        if row["id"] is not None and row["text"] is not None:
            tags = set(regex.findall(r"#([\p{L}\p{N}_]+)", row["text"].lower()))
            for edge in combinations(sorted(tags), 2):
                tweet_ids_by_edge[edge].add(row["id"])
    ranks = collect_dicts(hashtag_rank(spark, data_dir))
    actual = {row["hashtag"]: (row["neighbours"], row["score"]) for row in ranks}
    assert actual == solve_page_rank(
        {edge: len(ids) for edge, ids in tweet_ids_by_edge.items()}
    )
