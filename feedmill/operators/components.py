"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least

from feedmill.operators.evaluation import MeasuredFrame, materialize
from feedmill.operators.joins import fits_broadcast, lookup_join

# Following broadcast parent pointers needs no shuffle, so each pass takes several hops.
_BROADCAST_HOPS = 6


def find_connected_components(edges: DataFrame) -> MeasuredFrame:
    """Map each `node` of the undirected edges `(a, b)` to `root`, its component's smallest node.

    Root nodes themselves have no row. Each iteration points every node at its smallest neighbour,
    if smaller than itself, follows the pointers to their roots, and contracts each resulting tree
    into one node. Two iterations at least halve a component, and rows are never collected per
    component.
    """
    active_edges = _canonicalize_edges(edges)
    roots = tree_roots = _find_tree_roots(active_edges)
    while True:
        contracted = _canonicalize_edges(
            _relabel(_relabel(active_edges.rows, "a", tree_roots), "b", tree_roots)
        )
        active_edges = _replace_materialized(active_edges, contracted)
        if tree_roots is not roots:
            tree_roots.release()
        if not active_edges.row_count:
            return roots
        tree_roots = _find_tree_roots(active_edges)
        updated_roots = _relabel(roots.rows, "root", tree_roots).unionByName(
            tree_roots.rows
        )
        roots = _replace_materialized(roots, materialize(updated_roots))


def _replace_materialized(old: MeasuredFrame, new: MeasuredFrame) -> MeasuredFrame:
    old.release()
    return new


def _canonicalize_edges(edges: DataFrame) -> MeasuredFrame:
    ordered = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _find_tree_roots(edges: MeasuredFrame) -> MeasuredFrame:
    """Find each node's tree root by pointer jumping.

    A node's initial parent is its smallest neighbour, if that is smaller than the node itself.
    """
    by_node = edges.rows.groupBy(col("a").alias("node"))
    parents = materialize(by_node.agg(F.min("b").alias("root")))
    while True:
        ancestors = parents.rows
        for _ in range(_BROADCAST_HOPS if fits_broadcast(parents) else 1):
            ancestors = _relabel(
                ancestors.withColumn("before", col("root")), "root", parents
            )
        updated = materialize(ancestors, moving=count_if(col("root") != col("before")))
        parents = _replace_materialized(
            parents, updated._replace(rows=updated.rows.select("node", "root"))
        )
        if not parents.totals["moving"]:
            return parents


def _relabel(df: DataFrame, column: str, mapping: MeasuredFrame) -> DataFrame:
    """Replace each node in `column` with its `root` in `mapping`, leaving unmapped nodes as is."""
    lookup_df = mapping.rows.select(
        col("node").alias(column), col("root").alias("_target")
    )
    joined_df = lookup_join(df, mapping._replace(rows=lookup_df), [column], "left")
    return joined_df.withColumn(column, coalesce("_target", column)).select(*df.columns)
