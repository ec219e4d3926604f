"""Find near-duplicate embeddings by range search on a robustly pruned graph.

Vectors are assigned to overlapping clusters, and oversized clusters are split into shards. A graph
is built per shard, and each vector's edges are merged across its shards. Each vector then queries
every shard of its clusters. Matches are verified in double precision, and recall is audited by
brute force; if it is below target, the search is retried with more overlap and a wider beam.
Searches never leave a shard, so only more overlap can find a pair with no cluster in common.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    first,
    flatten,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from feedmill.llm.links import (
    LINK_SUMMARY_SCHEMA,
    group_exact_duplicates,
    assign_connected_components,
    summarise_links,
)
from feedmill.llm.pruned_graph import (
    pair_cosine_similarities,
    range_search,
    robust_prune,
)
from feedmill.llm.ragged import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list_array,
)
from feedmill.llm.tasks import MEGABYTE, map_cogroups, map_groups
from feedmill.llm.vector_cells import assign_cells, normalize_vectors, with_cell_sizes
from feedmill.operators.evaluation import MeasuredFrame, materialize, measure
from feedmill.operators.joins import lookup_join

_ADJACENCY_SCHEMA = "id bigint, neighbours array<bigint>"
_NEIGHBOUR_COUNTS_SCHEMA = "id bigint, copies bigint, near bigint"
_BYTES_PER_AUDIT_BLOCK = 8 * MEGABYTE
_MATMUL_BATCH_ROWS = 512


@dataclass(frozen=True)
class GraphSearch:
    """Configuration for linking vectors with cosine similarity of at least `threshold`.

    Each vector belongs to `overlap` clusters, a split has at most `fanout` centroids, and a shard
    holds up to roughly `shard_size` vectors. See `pruned_graph` for `degree`, `slack` and `beam`.

    The audit samples a fraction `audit_share` of the vectors (at least about `audit_size`) and
    compares them with all others. The sample doubles until it has `audit_linked` linked vectors or
    covers the whole table, so a table with few links gets an all-pairs comparison. The search runs
    up to `attempts` times, until it reaches the target `recall` on the audited links.
    """

    threshold: float = 0.9
    recall: float = 0.95
    overlap: int = 3
    fanout: int = 256
    shard_size: int = 1500
    degree: int = 24
    slack: float = 1.2
    beam: int = 12
    audit_size: int = 4000
    attempts: int = 5
    audit_share: float = 0.05
    audit_linked: int = 1000


def find_embedding_duplicates(
    embeddings_df: DataFrame, search: GraphSearch = GraphSearch()
) -> DataFrame:
    """Return `n_links`, `component_id`, `kept` and `recall` for each `vec_id` and `embedding`.

    `n_links` counts the other directly linked vectors. `component_id` is the minimum id in the
    connected component, and that vector is marked `kept`. `recall` is the audited recall. No link
    is below the threshold. Raises `RuntimeError` if the target recall is not reached.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked;
    neither are vectors of different dimensions. Rows with a null id are dropped; rows that share an
    id are deduplicated to one of their embeddings.
    """
    duplicate_groups = group_exact_duplicates(_fingerprint_embeddings(embeddings_df))
    originals = duplicate_groups.originals._replace(
        rows=duplicate_groups.originals.rows.drop("fingerprint")
    )
    exact = _compute_exact_link_counts(originals, search)
    # Size cells to be half full on average, leaving headroom for skew.
    num_shards = originals.row_count / search.shard_size
    num_cells = math.ceil(2 * search.overlap * num_shards) if num_shards > 1 else 1
    for _ in range(search.attempts):
        summaries_df = _find_links(originals.rows, num_cells, search)
        if (recall := _audit(exact, summaries_df)) >= search.recall:
            return assign_connected_components(duplicate_groups, summaries_df).select(
                col("id").alias("vec_id"),
                "n_links",
                col("class_id").alias("component_id"),
                (col("id") == col("class_id")).alias("kept"),
                lit(recall).alias("recall"),
            )
        search = replace(search, overlap=2 * search.overlap, beam=2 * search.beam)
    raise RuntimeError(
        f"{search.attempts} searches did not reach a recall of {search.recall}"
    )


def _fingerprint_embeddings(embeddings_df: DataFrame) -> DataFrame:
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists(embedding, lambda x: x != 0)
    hashes = [F.hex(xxhash64(lit(salt), embedding)) for salt in range(2)]
    return embeddings_df.select(
        col("vec_id").cast("bigint").alias("id"),
        when(is_valid, concat_ws("-", *hashes)).alias("fingerprint"),
        when(is_valid, embedding).alias("vector"),
    )


def _find_links(
    vectors_df: DataFrame, num_cells: int, search: GraphSearch
) -> DataFrame:
    num_shards = ceil(col("size") / search.shard_size)
    assigned_df = assign_cells(vectors_df, num_cells, search.overlap, search.fanout)
    sharded_df = with_cell_sizes(assigned_df).withColumn(
        "shard", pmod(xxhash64("id"), num_shards)
    )
    points_df = sharded_df.select("cell", "shard", "id", "vector")
    graph_df = (
        map_groups(
            points_df,
            ["cell", "shard"],
            partial(_build_shard_graph, search),
            _ADJACENCY_SCHEMA,
        )
        .groupBy("id")
        .agg(array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"))
    )
    # In each tile, the vectors of shard `high` query the graph of shard `low`.
    tiles_df = (
        sharded_df.join(graph_df, "id")
        .withColumn("met", explode(sequence(lit(0), num_shards - 1)))
        .withColumns({"low": least("shard", "met"), "high": greatest("shard", "met")})
    )
    summaries_df = map_groups(
        tiles_df,
        ["cell", "low", "high"],
        partial(_find_tile_links, search),
        LINK_SUMMARY_SCHEMA,
    )
    return materialize(summaries_df).rows


def _build_shard_graph(search: GraphSearch, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("id")
    adjacency = robust_prune(
        normalize_vectors(shard["vector"]), search.degree, search.slack
    )
    neighbours = shard["id"].to_numpy()[np.nonzero(adjacency)[1]]
    neighbour_lists = to_list_array(
        neighbours, lengths_to_offsets(adjacency.sum(axis=1))
    )
    return pa.table({"id": shard["id"], "neighbours": neighbour_lists})


def _find_tile_links(search: GraphSearch, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("shard", "ascending"), ("id", "ascending")])
    shard, low, high = (tile[name].to_numpy() for name in ("shard", "low", "high"))
    num_indexed = np.count_nonzero(shard == low)
    query_start = np.count_nonzero(shard != high)
    matches = np.zeros((len(tile), len(tile)), bool)
    vectors = normalize_vectors(tile["vector"])
    if num_indexed and query_start < len(tile):
        adjacency = _get_shard_edges(tile[:num_indexed])
        queries = vectors[query_start:]
        matches[query_start:, :num_indexed] = range_search(
            vectors[:num_indexed], adjacency, queries, search.threshold, search.beam
        )
    left, right = np.nonzero(
        np.triu(matches | matches.T, 1) & ~_shares_earlier_cell(tile)
    )
    verified = (
        pair_cosine_similarities(vectors, vectors, left, right) >= search.threshold
    )
    return summarise_links(tile, left[verified], right[verified])


def _get_shard_edges(shard: pa.Table) -> np.ndarray:
    """Return the adjacency matrix of the merged graph, restricted to one shard's vectors."""
    neighbours, offsets = from_list_array(shard["neighbours"].combine_chunks())
    indices = pd.Index(shard["id"].to_numpy()).get_indexer(neighbours)
    adjacency = np.zeros((len(shard), len(shard)), bool)
    adjacency[offsets_to_row_indices(offsets)[indices >= 0], indices[indices >= 0]] = (
        True
    )
    return adjacency


def _shares_earlier_cell(tile: pa.Table) -> np.ndarray:
    """Flag pairs that also share a lower-numbered cell, so that their link is counted only there."""
    cells, offsets = from_list_array(tile["cells"].combine_chunks())
    is_earlier = cells < tile["cell"][0].as_py()
    columns, distinct_cells = pd.factorize(cells[is_earlier])
    membership = np.zeros((len(tile), len(distinct_cells)), np.float32)
    membership[offsets_to_row_indices(offsets)[is_earlier], columns] = 1
    return membership @ membership.T > 0


def _compute_exact_link_counts(
    originals: MeasuredFrame, search: GraphSearch
) -> MeasuredFrame:
    """Return the brute-force `exact` link count of each sampled vector that has links.

    The result is empty only if every vector was audited and the table has no links.
    """
    total = originals.row_count
    sample_key = pmod(xxhash64("id", lit("audit")), lit(max(total, 1)))
    sample_size = max(search.audit_size, math.ceil(search.audit_share * total), 1)
    exact = materialize(
        _count_links(originals.rows.where(sample_key < sample_size), originals, search)
    )
    while exact.row_count < max(search.audit_linked, 1) and sample_size < total:
        next_sample_df = originals.rows.where(
            sample_key.between(sample_size, 2 * sample_size - 1)
        )
        exact = materialize(
            exact.rows.unionByName(_count_links(next_sample_df, originals, search))
        )
        sample_size *= 2
    return exact


def _count_links(
    audited: DataFrame, originals: MeasuredFrame, search: GraphSearch
) -> DataFrame:
    """Count links by comparing every block of `audited` vectors with every block of `originals`."""
    num_row_blocks = measure(audited).byte_count // _BYTES_PER_AUDIT_BLOCK + 1
    parallelism = audited.sparkSession.sparkContext.defaultParallelism
    num_column_blocks = max(
        originals.byte_count // _BYTES_PER_AUDIT_BLOCK + 1,
        parallelism // num_row_blocks,
    )
    block_counts = {"row": num_row_blocks, "column": num_column_blocks}

    def assign_tiles(vectors_df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        block = pmod(xxhash64("id"), lit(block_counts[axis])).cast("int")
        other_blocks = explode(sequence(lit(0), lit(block_counts[other_axis] - 1)))
        # Alias the columns to avoid ambiguous references, since both sides come from one table.
        columns = (col(name).alias(name) for name in ("id", "copies", "vector"))
        return vectors_df.select(
            *columns, block.alias(axis), other_blocks.alias(other_axis)
        )

    counts_df = map_cogroups(
        assign_tiles(audited, "row", "column"),
        assign_tiles(originals.rows, "column", "row"),
        list(block_counts),
        partial(_count_neighbours, search.threshold),
        _NEIGHBOUR_COUNTS_SCHEMA,
    )
    exact_df = counts_df.groupBy("id").agg(
        (F.sum("near") - first("copies")).alias("exact")
    )
    return exact_df.where(col("exact") > 0)


def _count_neighbours(
    threshold: float, audited: pa.Table, others: pa.Table
) -> pa.Table:
    """Count the `others` within range of each audited vector, including their exact duplicates."""
    dims, other_dims = (
        pc.list_value_length(table["vector"]).to_numpy() for table in (audited, others)
    )
    counts = np.zeros(len(audited), np.int64)
    for dim in np.intersect1d(dims, other_dims):
        rows = np.flatnonzero(dims == dim)
        candidates = others.filter(other_dims == dim)
        queries = normalize_vectors(audited["vector"].take(rows))
        for start in range(0, len(candidates), _MATMUL_BATCH_ROWS):
            block = candidates[start : start + _MATMUL_BATCH_ROWS]
            matches = queries @ normalize_vectors(block["vector"]).T >= threshold
            has_match = matches.any(axis=1)
            counts[rows[has_match]] += matches[has_match] @ block["copies"].to_numpy()
    return (
        audited.select(["id", "copies"])
        .append_column("near", [counts])
        .filter(counts > 0)
    )


def _audit(exact: MeasuredFrame, summaries: DataFrame) -> float:
    """Return the lower of micro-averaged (per link) and macro-averaged (per vector) audit recall."""
    if not exact.row_count:
        # The audit compared every pair and found no links, so none can be missed.
        return 1.0
    found_df = (
        lookup_join(summaries, exact, ["id"], "left_semi")
        .groupBy("id")
        .agg(F.sum("n_links").alias("found"))
    )
    hits = least(zeroifnull("found"), "exact")
    recall = least(F.sum(hits) / F.sum("exact"), avg(hits / col("exact")))
    return exact.rows.join(found_df, "id", "left").agg(recall).first()[0]
