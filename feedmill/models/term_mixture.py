"""A mixture of term distributions, fitted by expectation maximization (Nigam et al., 2000).

Each document is assumed to have one theme. This suits short texts and, unlike latent Dirichlet
allocation, needs no per-document iteration, so a full pass over the corpus per step is affordable.

The input is `uses`, the term occurrences, with one row per `document` and `term`. The model is a
table with one row per term, so the vocabulary can be any size. Only per-theme statistics are
collected to the driver.

Documents are partitioned into blocks once. In each step, a block receives the model rows for its
terms and emits one row per term, so per-document statistics are never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    collect_list,
    desc,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedmill.operators.evaluation import MeasuredFrame, materialize
from feedmill.operators.joins import lookup_join
from feedmill.operators.ordering import top_per_group
from feedmill.sources.shipping import ship_package

# Random initialization conflates some themes and splits others. To compensate, fit this multiple
# of the requested number of themes, then merge the most similar ones.
OVERCLUSTERING_FACTOR = 3
SEARCH_ITERATIONS = 7

# Additive smoothing pseudocount for each (theme, term) pair.
SMOOTHING = 0.1

# A task holds one block in memory at a time. Larger blocks mean less replication of model rows.
OCCURRENCES_PER_BLOCK = 2_000_000
SCORING_BATCH_SIZE = 20_000


class DocumentBlocks(NamedTuple):
    """A corpus partitioned into blocks.

    `documents` has each document's `block` and `terms`. `terms` has one row per `block` and `term`.
    """

    block_count: int
    documents: DataFrame
    terms: DataFrame


class MixtureModel(NamedTuple):
    """Expected term counts, with one row per `term` and one column per entry in `themes`."""

    table: MeasuredFrame
    themes: list[str]

    def for_each(self, template: str) -> list[str]:
        """Render a SQL expression for each theme column, substituting `{theme}` and `{number}`."""
        return [
            f"{template.format(theme=theme, number=index)} AS {theme}"
            for index, theme in enumerate(self.themes)
        ]

    def sizes(self) -> np.ndarray:
        """Return the total smoothed term count of each theme."""
        counts = np.array([self.table.totals[theme] for theme in self.themes])
        return counts + SMOOTHING * self.table.row_count


@contextmanager
def in_blocks(uses: MeasuredFrame) -> Iterator[DocumentBlocks]:
    """Yield the documents in similarly sized blocks, cached on executors and recomputed if lost."""
    parallelism = uses.rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(uses.row_count / OCCURRENCES_PER_BLOCK))
    documents = (
        uses.rows.withColumn(
            "block", pmod(xxhash64("document"), lit(num_blocks)).cast("int")
        )
        .repartitionById(num_blocks, "block")
        .groupBy("block", *uses.rows.drop("term").columns)
        .agg(collect_list("term").alias("terms"))
        # Unlike a materialized table, the cache preserves the partitioning and sort order by block.
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        terms = documents.select("block", explode("terms").alias("term")).distinct()
        yield DocumentBlocks(num_blocks, documents, materialize(terms).rows)
    finally:
        documents.unpersist()


def fit_mixture(blocks: DocumentBlocks, themes: int, seed: int) -> MixtureModel:
    """Fit a mixture model, ordering its themes by descending size. `blocks` must not be empty."""

    def random_weight(theme: int) -> Column:
        term_hash = pmod(xxhash64("term", lit(theme), lit(seed)), lit(2**30))
        return -log((term_hash + 0.5) / 2**30)

    weights = [random_weight(theme) for theme in range(OVERCLUSTERING_FACTOR * themes)]
    model = _materialize_model(
        blocks.terms.select("term").distinct().select("term", *weights)
    )
    for _ in range(SEARCH_ITERATIONS):
        model = _run_em_step(blocks, model)
    model = _run_em_step(blocks, _merge_themes(model, _cluster_themes(model, themes)))
    return model._replace(
        themes=[model.themes[index] for index in np.argsort(-model.sizes())]
    )


def predict_themes(blocks: DocumentBlocks, model: MixtureModel) -> DataFrame:
    """Return each document's input columns, except `term`, and its most likely `theme` index."""
    sizes = model.sizes()

    def assign_themes(documents: pa.Table, weights: pa.Table) -> pa.Table:
        best = [
            scores.argmax(axis=0)
            for scores, _, _ in _score_documents(documents, weights, sizes)
        ]
        themes = pa.array(np.concatenate(best), pa.int32())
        return documents.drop_columns(["block", "terms"]).append_column("theme", themes)

    schema = StructType(list(blocks.documents.drop("block", "terms").schema))
    return _map_blocks(blocks, model, assign_themes, schema.add("theme", "integer"))


def build_theme_labels(model: MixtureModel, terms: int) -> DataFrame:
    """Build a `label` for each `theme` from its highest-weighted terms."""
    weights = model.table.rows.select(
        "term", posexplode(array(*model.themes)).alias("theme", "weight")
    )
    top_terms = top_per_group(weights, ["theme"], [desc("weight"), asc("term")], terms)
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms.groupBy("theme").agg(array_join(sorted_terms, " ").alias("label"))


def _materialize_model(weights: DataFrame) -> MixtureModel:
    themes = [f"theme_{index}" for index in range(len(weights.columns) - 1)]
    totals = {theme: F.sum(theme) for theme in themes}
    return MixtureModel(materialize(weights.toDF("term", *themes), **totals), themes)


def _map_blocks(
    blocks: DocumentBlocks,
    model: MixtureModel,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup each block's documents with the model rows for their terms and apply `func`."""
    ship_package(blocks.documents.sparkSession)
    weights = lookup_join(blocks.terms, model.table, ["term"]).select(
        "block", "term", *model.themes
    )
    partitioned_weights = weights.repartitionById(blocks.block_count, "block")
    cogrouped = blocks.documents.groupBy("block").cogroup(
        partitioned_weights.groupBy("block")
    )
    return cogrouped.applyInArrow(func, schema)


def _score_documents(
    documents: pa.Table, weights: pa.Table, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield unnormalized per-theme log probabilities for each batch of a block's documents.

    Each batch also includes two arrays with one entry per term occurrence: the document's index in
    the batch and the term's row index in `weights`.
    """
    theme_columns = weights.drop_columns(["block", "term"]).columns
    log_counts = [np.log(column.to_numpy() + SMOOTHING) for column in theme_columns]
    doc_lengths = pc.list_value_length(documents["terms"]).to_numpy()
    all_term_indices = pc.index_in(pc.list_flatten(documents["terms"]), weights["term"])
    remaining_indices = all_term_indices.cast(pa.int64()).to_numpy()
    for start in range(0, len(documents), SCORING_BATCH_SIZE):
        batch_lengths = doc_lengths[start : start + SCORING_BATCH_SIZE]
        doc_indices = np.repeat(np.arange(len(batch_lengths)), batch_lengths)
        term_indices, remaining_indices = np.split(
            remaining_indices, [len(doc_indices)]
        )
        log_sums = np.array(
            [np.bincount(doc_indices, logs[term_indices]) for logs in log_counts]
        )
        yield log_sums + np.outer(
            np.log(sizes), 1 - batch_lengths
        ), doc_indices, term_indices


def _run_em_step(blocks: DocumentBlocks, model: MixtureModel) -> MixtureModel:
    """Run one EM step, weighting each document's terms by its posterior theme probabilities."""
    sizes = model.sizes()
    columns = ["term", *model.themes]

    def compute_expected_counts(documents: pa.Table, weights: pa.Table) -> pa.Table:
        expected_counts = np.zeros((len(sizes), len(weights)))
        for scores, doc_indices, term_indices in _score_documents(
            documents, weights, sizes
        ):
            odds = np.exp(scores - scores.max(axis=0))
            for theme_counts, posteriors in zip(
                expected_counts, odds / odds.sum(axis=0)
            ):
                theme_counts += np.bincount(
                    term_indices, posteriors[doc_indices], len(weights)
                )
        return pa.table([weights["term"], *expected_counts], names=columns)

    pruned = blocks._replace(documents=blocks.documents.select("block", "terms"))
    partials = _map_blocks(
        pruned, model, compute_expected_counts, model.table.rows.select(*columns).schema
    )
    return _materialize_model(partials.groupBy("term").sum(*model.themes))


def _merge_themes(model: MixtureModel, clusters: list[list[str]]) -> MixtureModel:
    return _materialize_model(
        model.table.rows.selectExpr("term", *map(" + ".join, clusters))
    )


def _cluster_themes(model: MixtureModel, num_clusters: int) -> list[list[str]]:
    """Group themes into `num_clusters` by Ward linkage on their square-root term probabilities."""
    sizes = model.sizes()
    theme_gram = _sqrt_count_gram_matrix(model) / np.sqrt(np.outer(sizes, sizes))
    clusters = np.diag(sizes)
    while len(clusters) > num_clusters:
        cluster_sizes = clusters.sum(axis=1, keepdims=True)
        centroid_gram = (
            (clusters / cluster_sizes) @ theme_gram @ (clusters / cluster_sizes).T
        )
        distances = (
            centroid_gram.diagonal()
            + centroid_gram.diagonal()[:, None]
            - 2 * centroid_gram
        )
        merge_cost = distances / (1 / cluster_sizes + 1 / cluster_sizes.T)
        np.fill_diagonal(merge_cost, np.inf)
        pair = list(np.unravel_index(merge_cost.argmin(), merge_cost.shape))
        clusters = np.vstack(
            [np.delete(clusters, pair, axis=0), clusters[pair].sum(axis=0)]
        )
    return [
        [model.themes[index] for index in np.flatnonzero(cluster)]
        for cluster in clusters
    ]


def _sqrt_count_gram_matrix(model: MixtureModel) -> np.ndarray:
    """Compute the theme-by-theme Gram matrix of the square roots of the smoothed term counts."""

    def partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sqrt_counts = np.sqrt(np.array(batch.columns) + SMOOTHING)
            products = (sqrt_counts @ sqrt_counts.T).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(products)), "product": products}
            )

    partials = model.table.rows.select(*model.themes).mapInArrow(
        partial_gram, "cell long, product double"
    )
    cells = partials.groupBy("cell").sum("product").toArrow().sort_by("cell")
    return cells.column(1).to_numpy().reshape(len(model.themes), -1)
