"""Aggregate per-task similarity links into a link count and connected component for each item.

Exact duplicates are collapsed before the search, and each task emits counts and a spanning forest
instead of pairs. This keeps the row count for a group of similar items from growing quadratically.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, zeroifnull

from feedmill.operators.components import find_connected_components
from feedmill.operators.evaluation import MeasuredFrame, materialize
from feedmill.operators.joins import lookup_join
from feedmill.operators.ordering import latest_per_key

# A representative's id, its link count within one task, and a representative in its component.
LINK_SUMMARY_SCHEMA = "id bigint, n_links bigint, peer bigint"


class DuplicateGroups(NamedTuple):
    """Items grouped by fingerprint.

    `members` holds all items. `originals` holds one representative per fingerprint (the row with
    the lowest id), with the group size in `copies`.
    """

    members: MeasuredFrame
    originals: MeasuredFrame


def group_exact_duplicates(items: DataFrame) -> DuplicateGroups:
    """Group rows with `id`, `fingerprint` and any other columns by fingerprint.

    Null fingerprints never match. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the greatest fingerprint.
    """
    value_columns = [name for name in items.columns if name != "id"]
    valid_items = items.filter(col("id").isNotNull())
    members = materialize(
        latest_per_key(valid_items, ["id"], ["fingerprint"], value_columns)
    )
    representatives = (
        members.rows.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            min_by(struct("id", *value_columns), "id").alias("first"),
            count("*").alias("copies"),
        )
        .select("first.*", "copies")
    )
    return DuplicateGroups(members, materialize(representatives))


def summarise_links(
    representatives: pa.Table, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Summarise the links between row indices `src` and `dst` as LINK_SUMMARY_SCHEMA rows.

    Each link must appear only once.
    """
    ids = representatives["id"].to_numpy()
    group_sizes = representatives["copies"].to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, group_sizes[dst])
    np.add.at(n_links, dst, group_sizes[src])

    roots = np.arange(len(ids))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return pa.table({"id": ids, "n_links": n_links, "peer": ids[roots]}).filter(
        n_links > 0
    )


def assign_connected_components(
    duplicates: DuplicateGroups, summaries: DataFrame
) -> DataFrame:
    """Return `id`, `n_links` and `class_id` (the lowest id in its component) for each member."""
    roots = find_connected_components(
        summaries.select(col("id").alias("a"), col("peer").alias("b"))
    )
    link_totals = (
        summaries.select("id", "n_links")
        .unionByName(
            roots.rows.withColumnRenamed("node", "id"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"), F.min("root").alias("root"))
    )
    linked_groups = (
        duplicates.originals.rows.join(link_totals, "id", "left")
        .select(
            "fingerprint",
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
            coalesce("root", "id").alias("class_id"),
        )
        .filter(col("n_links") > 0)
    )
    members = duplicates.members.rows.select("id", "fingerprint")
    return lookup_join(
        members, materialize(linked_groups), ["fingerprint"], "left"
    ).select(
        "id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("class_id", "id").alias("class_id"),
    )
