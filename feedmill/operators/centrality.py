"""PageRank on an undirected, weighted graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedmill.operators.evaluation import MeasuredFrame, materialize
from feedmill.operators.joins import fits_broadcast, lookup_join, rows_per_task

STEPS_PER_CHECKPOINT = 10
MAX_CHECKPOINTS = 50


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` with its degree (`neighbours`) and PageRank `score`. Scores sum to 1.

    `edges` holds each undirected edge once as `a`, `b` and a positive `weight`. Iteration stops
    when the relative change in every score is at most `tolerance`.
    """
    both_directions = array(
        struct(col("a").alias("node"), col("b").alias("target")),
        struct(col("b").alias("node"), col("a").alias("target")),
    )
    directed_edges = materialize(edges.select(inline(both_directions), "weight")).rows
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            count("*").alias("neighbours"), F.sum("weight").alias("strength")
        ),
        strength=F.sum("strength"),
    )
    if not nodes.row_count:
        return nodes.rows.select("node", "neighbours", lit(0.0).alias("score"))

    transitions = _transition_weights(directed_edges, nodes, damping)
    teleport_prob = (1 - damping) / nodes.row_count
    salt_buckets = explode(sequence(lit(0), _salt_bucket_count(edges) - 1)).alias(
        "slice"
    )
    update_exprs = _chebyshev_step(teleport_prob, damping)
    unconverged = count_if(
        F.abs(col("score") - col("previous")) > tolerance * col("score")
    )

    initial = teleport_prob + damping * col("strength") / nodes.totals["strength"]
    state = nodes.rows.withColumns(
        {"score": initial, "previous": initial, "boost": lit(1.0)}
    )
    checkpoint = None
    for _ in range(MAX_CHECKPOINTS):
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions = state.select("*", salt_buckets).join(
                transitions, ["node", "slice"]
            )
            state = contributions.groupBy(col("target").alias("node")).agg(
                *update_exprs
            )
        previous_checkpoint = checkpoint
        checkpoint = materialize(state, unsettled=unconverged)
        if previous_checkpoint:
            previous_checkpoint.release()
        state = checkpoint.rows
        if not checkpoint.totals["unsettled"]:
            return state.select("node", "neighbours", "score")
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _transition_weights(
    edges: DataFrame, nodes: MeasuredFrame, damping: float
) -> DataFrame:
    """Compute the `share` of its score that each `node` contributes to each `target`.

    The edges of high-degree nodes are salted, and the node's score is replicated to each bucket.
    Every node also gets a zero-weight self-loop, which carries its state into the next iteration.
    """
    salted_edges = lookup_join(edges, nodes, ["node"]).select(
        "node",
        pmod(xxhash64("target"), _salt_bucket_count(edges)).alias("slice"),
        "target",
        (damping * col("weight") / col("strength")).alias("share"),
    )
    self_loops = nodes.rows.select("node", lit(0), col("node"), lit(0.0))
    weights = materialize(salted_edges.union(self_loops))
    return (
        broadcast(weights.rows)
        if fits_broadcast(weights)
        else weights.rows.hint("merge")
    )


def _salt_bucket_count(df: DataFrame) -> Column:
    return ceil(col("neighbours") / rows_per_task(df))


def _chebyshev_step(teleport_prob: float, damping: float) -> list[Column]:
    """Build per-target aggregates for one step of Chebyshev semi-iteration (Golub and Varga, 1961).

    An undirected graph has real eigenvalues, so the error shrinks by a factor of about 0.56 per
    step at a damping of 0.85. A given accuracy takes under a third of power iteration's shuffles.
    """

    def self_loop_value(name: str) -> Column:
        return F.max(when(col("node") == col("target"), col(name)))

    relaxation = self_loop_value("boost")
    raw_score = teleport_prob + F.sum(col("share") * col("score"))
    next_relaxation = 1 / (
        1 - damping**2 * when(relaxation == 1, 2.0).otherwise(relaxation) / 4
    )
    return [
        self_loop_value("neighbours").alias("neighbours"),
        (relaxation * raw_score + (1 - relaxation) * self_loop_value("previous")).alias(
            "score"
        ),
        self_loop_value("score").alias("previous"),
        next_relaxation.alias("boost"),
    ]
