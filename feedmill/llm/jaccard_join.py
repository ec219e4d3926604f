"""Self-join documents on the Jaccard similarity of their word shingles.

An LSH forest generates candidates, which are verified against the full texts. Candidate pairs are
never materialized. Instead, candidates are partitioned into blocks of bounded size, so that similar
documents tend to share a block, and two blocks that share a forest node form a tile. One task
compares a tile's two sides with a matrix product. Each pair belongs to one tile, and a text is
shuffled once per block it is compared with, not once per tree or pair.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from feedmill.llm.links import (
    LINK_SUMMARY_SCHEMA,
    DuplicateGroups,
    group_exact_duplicates,
    assign_connected_components,
    summarise_links,
)
from feedmill.llm.minhash_forest import MinHashForest
from feedmill.llm.shingles import jaccard_matrix, shingle_hashes
from feedmill.llm.tasks import (
    MEGABYTE,
    BatchIterator,
    map_batches,
    map_groups,
    rebatch_by_text_size,
    sanitize_text,
)
from feedmill.operators.evaluation import MeasuredFrame, materialize
from feedmill.operators.joins import lookup_join

# Per-document overhead in block sizing, which keeps a block's matrix small when texts are short.
_BYTES_PER_MEMBER = 4096

_COMPARISON_SCHEMA = f"{LINK_SUMMARY_SCHEMA}, pairs bigint, unmatched bigint"


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for linking texts with Jaccard similarity of at least `threshold`.

    Texts are compared as sets of `shingle_words`-word shingles. `recall` is the minimum probability
    of finding a pair exactly at the threshold; more similar pairs are more likely to be found.
    Prefixes are shortened until the forest's theoretical recall meets this target, and further while
    observed recall is below it. Misses are observable because a tile also compares pairs that no
    tree matched. A task holds two blocks of about `block_bytes` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    forest: MinHashForest = MinHashForest()
    block_bytes: int = 4 * MEGABYTE


def cluster_near_duplicates(
    documents_df: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_links`, `class_id` and `kept` per document.

    `n_links` counts the other documents that meet the threshold, including exact duplicates.
    `class_id` is the minimum id in the connected component, and that document is marked `kept`. See
    `shingles` for word tokenization. Null texts and texts without words are never linked. Rows with
    a null id are dropped; rows that share an id are deduplicated to one of their texts.
    """
    clusters_df = _assign_clusters(*_find_similar_pairs(documents_df, join))
    return clusters_df.select(col("id").alias("doc_id"), "n_links", "class_id", "kept")


def drop_near_duplicates(
    documents_df: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return one row, with all input columns, per document kept by `cluster_near_duplicates`."""
    duplicate_groups, summaries_df = _find_similar_pairs(documents_df, join)
    dropped_ids = materialize(
        _assign_clusters(duplicate_groups, summaries_df)
        .filter(~col("kept"))
        .select("id")
    )
    df = documents_df.select(*_identity(), struct("*").alias("row")).filter(
        col("id").isNotNull()
    )
    has_duplicate_ids = df.count() > duplicate_groups.members.row_count
    df = lookup_join(df, dropped_ids, ["id"], "left_anti")
    if has_duplicate_ids:
        df = _select_member_rows(df, duplicate_groups.members.rows)
    return df.select("row.*")


def _assign_clusters(groups: DuplicateGroups, summaries_df: DataFrame) -> DataFrame:
    return assign_connected_components(groups, summaries_df).withColumn(
        "kept", col("id") == col("class_id")
    )


def _identity() -> list[Column]:
    """Return the `id` column and a `version` hash that distinguishes texts with the same id."""
    return [col("doc_id").cast("bigint").alias("id"), xxhash64("text").alias("version")]


def _select_member_rows(df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return one row of `df` for each (`id`, `version`) in `members_df`."""
    keys = ["id", "version"]
    return lookup_join(
        df, materialize(members_df.select(*keys)), keys, "left_semi"
    ).dropDuplicates(keys)


def _find_similar_pairs(
    documents_df: DataFrame, join: JaccardJoin
) -> tuple[DuplicateGroups, DataFrame]:
    depths = list(join.forest.depths(join.threshold, join.recall))
    texts_df = documents_df.select(*_identity(), sanitize_text())
    duplicate_groups = group_exact_duplicates(_compute_sketches(texts_df, join))
    was_below_target = False
    for depth in depths:
        tiles_df = _build_tiles(texts_df, duplicate_groups.originals.rows, join, depth)
        comparisons = materialize(
            map_groups(
                tiles_df,
                ["low", "high"],
                partial(_compare_tile, join, depth),
                _COMPARISON_SCHEMA,
            ),
            pairs=F.sum("pairs"),
            unmatched=F.sum("unmatched"),
        )
        num_pairs = comparisons.totals["pairs"]
        num_unmatched = comparisons.totals["unmatched"]
        is_below_target = (
            bool(num_unmatched) and 1 - num_unmatched / num_pairs < join.recall
        )
        # Tiles do not detect every missed pair, so search one extra level after a recall shortfall.
        if not (is_below_target or was_below_target):
            break
        was_below_target = is_below_target
    return duplicate_groups, comparisons.rows


def _compute_sketches(texts_df: DataFrame, join: JaccardJoin) -> DataFrame:
    def sketch_batches(batches: BatchIterator) -> BatchIterator:
        for batch in rebatch_by_text_size(batches, MEGABYTE):
            shingles, offsets = shingle_hashes(batch["text"], join.shingle_words)
            fingerprints = [
                xxhash.xxh3_128_digest(doc_shingles) if len(doc_shingles) else None
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "version": batch["version"],
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "signature": join.forest.signatures(shingles, offsets),
                }
            )

    schema = (
        "id bigint, version bigint, fingerprint binary, bytes bigint, signature binary"
    )
    return map_batches(texts_df, sketch_batches, schema)


def _assign_candidate_blocks(
    originals_df: DataFrame, join: JaccardJoin, depth: int
) -> MeasuredFrame:
    """Return the documents that share a forest node, with their `nodes` and assigned `block`.

    Documents are grouped by `leader`, the minimum id they share a node with. Each group is
    hash-partitioned evenly into as many blocks as its size requires.
    """
    leaves_df = materialize(join.forest.shared_nodes(originals_df, depth)).rows
    leaders_df = (
        leaves_df.groupBy("node")
        .agg(F.min("id").alias("leader"), count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    candidates_df = materialize(
        lookup_join(leaves_df, materialize(leaders_df), ["node"])
        .groupBy("id")
        .agg(F.min("leader").alias("leader"), collect_list("node").alias("nodes"))
        .join(originals_df, "id")
    ).rows
    num_blocks = ceil(F.sum(col("bytes") + _BYTES_PER_MEMBER) / join.block_bytes)
    oversized_df = (
        candidates_df.groupBy("leader")
        .agg(num_blocks.alias("blocks"))
        .filter(col("blocks") > 1)
    )
    salt = pmod(xxhash64("id"), coalesce("blocks", lit(1)))
    return materialize(
        lookup_join(candidates_df, materialize(oversized_df), ["leader"], "left")
        .withColumn("block", xxhash64("leader", salt))
        .select("id", "version", "copies", "signature", "nodes", "block")
    )


def _build_tiles(
    texts_df: DataFrame, originals_df: DataFrame, join: JaccardJoin, depth: int
) -> DataFrame:
    """Replicate each candidate and its text to every tile (`low`, `high`) that needs it."""
    candidates_df = _assign_candidate_blocks(originals_df, join, depth).rows
    leaves_df = candidates_df.select("id", "block", explode("nodes").alias("node"))
    node_blocks = materialize(
        leaves_df.select("node", col("block").alias("met")).distinct()
    )
    paired_blocks_df = (
        lookup_join(leaves_df, node_blocks, ["node"]).select("id", "met").distinct()
    )
    return (
        _select_member_rows(texts_df, candidates_df)
        .join(
            candidates_df.drop("nodes").join(paired_blocks_df, "id"), ["id", "version"]
        )
        .select(
            least("block", "met").alias("low"),
            greatest("block", "met").alias("high"),
            (col("block") > col("met")).alias("is_high"),
            *("id", "copies", "signature", "text"),
        )
    )


def _compare_tile(join: JaccardJoin, depth: int, tile: pa.Table) -> pa.Table:
    """Return a tile's link summary, with counts of all links and LSH misses in the first row."""
    tile = tile.sort_by([("is_high", "ascending"), ("id", "ascending")])
    num_low = len(tile) - pc.sum(tile["is_high"]).as_py()
    is_same_block = tile["low"][0] == tile["high"][0]
    rows = slice(0, num_low)
    columns = slice(0 if is_same_block else num_low, len(tile))
    similarity = jaccard_matrix(
        tile["text"].combine_chunks(), join.shingle_words, rows, columns
    )
    matches = similarity >= join.threshold
    left, right = np.nonzero(np.triu(matches, 1) if is_same_block else matches)
    right = right + columns.start

    summary = summarise_links(tile, left, right)
    signatures = tile["signature"].combine_chunks()
    num_unmatched = join.forest.count_unmatched(signatures, left, right, depth)
    is_first_row = np.arange(len(summary)) == 0
    summary = summary.append_column("pairs", [is_first_row * len(left)])
    return summary.append_column("unmatched", [is_first_row * num_unmatched])
