"""Assign vectors to overlapping clusters (cells) using hierarchical k-means.

A level is added whenever a single split would need too many centroids. Each cell's centroids are
fitted in one task on a bounded sample, then cogrouped with the cell's vectors through a shuffle
rather than broadcast.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from feedmill.llm.ragged import to_list_array
from feedmill.llm.tasks import map_cogroups, map_groups
from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import lookup_join

SAMPLE_PER_CENTROID = 40
KMEANS_ITERATIONS = 8

_CENTROIDS_SCHEMA = "cell bigint, size bigint, centroids binary"
_VECTORS_PER_ROUTING_TASK = 8192


def normalize_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into rows of a float64 matrix."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    vectors = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    # Scaling by a power of two is exact and keeps the squares from overflowing or underflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_cells(
    vectors_df: DataFrame, num_cells: int, overlap: int, max_fanout: int
) -> DataFrame:
    """Add a `cells` column with each vector's `overlap` nearest cells out of about `num_cells`.

    The input must have `id`, `vector` and `copies` columns. Vectors of different dimensions never
    share a cell.
    """
    assigned_df = vectors_df.withColumn("cells", array(size("vector").cast("bigint")))
    num_levels = math.ceil(math.log(num_cells, max_fanout))
    for _ in range(num_levels):
        assigned_df = materialize(
            _split(assigned_df, math.ceil(num_cells ** (1 / num_levels)), overlap)
        ).rows
    return assigned_df


def with_cell_sizes(assigned_df: DataFrame) -> DataFrame:
    """Explode `cells` into one row per vector and `cell`, and add the cell's `size`."""
    members_df = assigned_df.withColumn("cell", explode("cells"))
    sizes_df = members_df.groupBy("cell").agg(count("*").alias("size"))
    return lookup_join(members_df, materialize(sizes_df), ["cell"])


def _split(assigned_df: DataFrame, fanout: int, overlap: int) -> DataFrame:
    """Split every cell and reassign each vector to the nearest children of its current cells."""
    members_df = with_cell_sizes(assigned_df).drop("cells")
    num_salts = ceil(col("size") / _VECTORS_PER_ROUTING_TASK)
    sample_df = members_df.filter(
        pmod(xxhash64("id", "cell"), "size") < SAMPLE_PER_CENTROID * fanout
    )
    centroids_df = materialize(
        map_groups(
            sample_df, ["cell"], partial(_fit_centroids, fanout), _CENTROIDS_SCHEMA
        )
    ).rows
    passthrough_schema = (
        members_df.select("cell", "id", "vector", "copies").schema.toNullable().toDDL()
    )
    routed_df = map_cogroups(
        members_df.withColumn("part", pmod(xxhash64("id"), num_salts)),
        centroids_df.withColumn("part", explode(sequence(lit(0), num_salts - 1))),
        ["cell", "part"],
        partial(_assign_nearest_centroids, overlap),
        f"{passthrough_schema}, nearest array<struct<distance: double, child: bigint>>",
    )
    candidates = transform(
        "nearest",
        lambda x: struct(x["distance"], xxhash64("cell", x["child"]).alias("cell")),
    )
    nearest = F.slice(sort_array(flatten(collect_list(candidates))), 1, overlap)
    return routed_df.groupBy("id").agg(
        first("vector").alias("vector"),
        first("copies").alias("copies"),
        nearest["cell"].alias("cells"),
    )


def _fit_centroids(fanout: int, sample: pa.Table) -> pa.Table:
    """Fit spherical k-means centroids on one cell's sample."""
    vectors = normalize_vectors(sample.sort_by("id")["vector"])
    centroids = np.random.default_rng(0).permutation(vectors)[:fanout]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return sample.select(["cell", "size"])[:1].append_column(
        "centroids", [[centroids.tobytes()]]
    )


def _assign_nearest_centroids(
    overlap: int, members: pa.Table, cell: pa.Table
) -> pa.Table:
    vectors = normalize_vectors(members["vector"])
    centroids = np.frombuffer(cell["centroids"][0].as_py()).reshape(
        -1, vectors.shape[1]
    )
    distances = 1 - vectors @ centroids.T
    child_indices = np.argsort(distances, axis=1)[:, :overlap]
    nearest = pa.StructArray.from_arrays(
        [
            np.take_along_axis(distances, child_indices, axis=1).ravel(),
            child_indices.ravel(),
        ],
        ["distance", "child"],
    )
    nearest_per_vector = to_list_array(
        nearest, np.arange(len(vectors) + 1) * child_indices.shape[1]
    )
    return members.select(["cell", "id", "vector", "copies"]).append_column(
        "nearest", nearest_per_vector
    )
