"""Sample distinct SentencePiece segmentations without replacement, and decode them.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples them
without replacement (Kool et al., 2019). An A* search finds those k without enumerating the rest
(Maddison et al., 2014). It runs backward from the end of a text, with the forward scores as an
exact heuristic. The priority of a branch (a set of segmentations) is its maximum perturbed score,
which is sampled directly from the branch's total probability.

The best child of a branch inherits its priority, so a branch popped from the priority queue can
always be expanded straight to a complete segmentation. This expansion is vectorized over all
pre-tokens in a batch; the alternatives along each path are then pushed onto that text's queue.
"""

import math
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from feedmill.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list_array,
)
from feedmill.llm.tasks import (
    MEGABYTE,
    BatchIterator,
    select_id_and_text,
    map_batches,
    prepare_workers,
    rebatch_by_text_size,
)
from feedmill.llm.unigram import ROOT, PrefixLattice, worker_model

SEGMENTATIONS_SCHEMA = (
    "doc_id bigint, rank int, ids array<int>, log_prob double, log_inclusion double, "
    "round_trips boolean"
)

_NO_EDGES = np.empty(0, np.int64)


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    samples: int = 3,
    sharpness: float = 0.5,
    seed: int = 0,
    lattice_bytes: int = MEGABYTE,
) -> DataFrame:
    """Sample `samples` distinct segmentations per document, one per row, with a 1-based `rank`.

    Segmentations are sampled in proportion to their probability raised to `sharpness`; see
    `UnigramModel`. `log_prob` is the log probability of drawing the segmentation first.
    `log_inclusion` is its log inclusion probability, given the highest perturbed score outside the
    sample, so importance weights of `exp(log_prob - log_inclusion)` give unbiased estimates.
    `round_trips` is true if `ids` decode to exactly the input text.

    The noise depends only on `seed` and `doc_id`, so retries, repartitioning and duplicate rows
    give the same samples. A null id is treated like any other key. A text with fewer than `samples`
    segmentations returns all of them, each with inclusion probability 1. A null or empty text has
    a single segmentation with no ids.
    """
    if samples < 1:
        raise ValueError("samples must be positive")
    model_file = Path(model_path).read_bytes()

    def sample_batches(batches: BatchIterator) -> BatchIterator:
        model = worker_model(model_file)
        for batch in rebatch_by_text_size(batches, lattice_bytes):
            lattice = PrefixLattice(model, batch["text"], sharpness)
            searches = _search_segmentations(
                lattice, batch["key"].to_numpy().view(np.uint64), samples
            )
            row_indices, ranks, paths, log_probs, log_inclusions = zip(
                *(
                    (row_idx, rank, path, log_prob, search.log_inclusion(log_prob))
                    for row_idx, search in enumerate(searches)
                    for rank, (path, log_prob) in enumerate(search.found, 1)
                )
            )
            edges = np.concatenate([path[::-1] for path in paths])
            ids = to_list_array(
                lattice.piece[edges],
                lengths_to_offsets(np.array(list(map(len, paths)))),
            )
            source_rows = batch.take(list(row_indices))
            yield pa.record_batch(
                {
                    "doc_id": source_rows["doc_id"],
                    "rank": pa.array(ranks, pa.int32()),
                    "ids": ids,
                    "log_prob": pa.array(log_probs, pa.float64()),
                    "log_inclusion": pa.array(log_inclusions, pa.float64()),
                    "round_trips": pc.equal(
                        model.decode(ids), source_rows["text"].cast(pa.binary())
                    ),
                }
            )

    keyed_df = select_id_and_text(documents).withColumn(
        "key", xxhash64(lit(seed), "doc_id")
    )
    return map_batches(keyed_df, sample_batches, SEGMENTATIONS_SCHEMA)


def decode_segmentations(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing any existing one.

    Null `ids` produce a null text, and null elements are skipped. Byte pieces that are not valid
    UTF-8 decode to U+FFFD. An out-of-vocabulary id raises an error.
    """
    model_file = Path(model_path).read_bytes()
    prepare_workers(df.sparkSession)

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return worker_model(model_file).decode(ids)

    text = make_valid_utf8(decode_ids(array_compact("ids")).cast("string"))
    return df.withColumn("text", when(col("ids").isNotNull(), text))


class _EdgeSampler:
    """Samples lattice paths backward, using each edge's probability given its target node."""

    def __init__(self, lattice: PrefixLattice):
        self.lattice = lattice
        forward, target = lattice.forward, lattice.target
        self.log_chance = forward[lattice.source] + lattice.score - forward[target]
        self.chance = np.exp(self.log_chance)

        # For a dominant edge, sum the alternatives directly, since 1 - p would lose precision.
        is_dominant = self.chance > 0.75
        residual_mass = np.bincount(
            target, np.where(is_dominant, 0, self.chance), len(forward)
        )
        with np.errstate(divide="ignore"):
            self.log_rivals = np.log(
                np.where(is_dominant, residual_mass[target], 1 - self.chance)
            )

        self._running_chance = self.chance.copy()
        is_last = np.zeros(len(target), bool)
        is_last[lattice.first_edge[2:] - 1] = True
        edges = lattice.first_edge[1:-1]
        while len(edges := edges[~is_last[edges]] + 1):
            self._running_chance[edges] += self._running_chance[edges - 1]
        self._running_chance[is_last] = np.inf

        # Positions are symbol offsets from the start of the batch.
        offsets = lengths_to_offsets(
            offsets_to_row_indices(lattice.level_offsets)[lattice.terminals]
        )
        self._pre_token_ends = offsets[1:]
        self.text_places = offsets[lattice.offsets]

    def walk(
        self, lengths: np.ndarray, nodes: np.ndarray, draws: np.ndarray
    ) -> list[np.ndarray]:
        """Segment the first `lengths` symbols of each text and return its edges in reverse order.

        `nodes` holds the trie node for each prefix that ends inside a pre-token, and ROOT
        otherwise. `draws` holds one uniform random number per symbol position.
        """
        lattice = self.lattice
        prefix_ends = self.text_places[:-1] + lengths
        is_complete = self._pre_token_ends <= np.repeat(
            prefix_ends, np.diff(lattice.offsets)
        )
        positions = (
            np.concatenate(
                [self._pre_token_ends[is_complete], prefix_ends[nodes != ROOT]]
            )
            - 1
        )
        nodes = np.concatenate([lattice.terminals[is_complete], nodes[nodes != ROOT]])
        sampled_edges = np.full(len(draws), -1)
        while len(nodes):
            edges, node_draws = lattice.first_edge[nodes], draws[positions]
            pending = np.flatnonzero(node_draws >= self._running_chance[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    node_draws[pending] >= self._running_chance[edges[pending]]
                ]
            sampled_edges[positions] = edges
            nodes = lattice.source[edges]
            active = np.flatnonzero(nodes != ROOT)
            positions = positions[active] - lattice.length[edges[active]]
            nodes = nodes[active]
        ends = np.flatnonzero(sampled_edges >= 0)
        edges_per_text = np.split(
            sampled_edges[ends], np.searchsorted(ends, self.text_places[1:-1])
        )
        return [edges[::-1] for edges in edges_per_text]


class _Branch(NamedTuple):
    """The set of segmentations that follow `path` backward and whose next edge is not in `tried`."""

    priority: float
    path: np.ndarray
    tried: tuple[int, ...]


class _SearchState:
    """A* search state for one text. Each `begin`/`finish` pair produces one segmentation."""

    def __init__(self, choices: _EdgeSampler, size: int, key: int):
        self._choices, self._size = choices, size
        self._random = np.random.default_rng(key)
        self._agenda = [_Branch(self._random.gumbel(), _NO_EDGES, ())]
        self._current: _Branch | None = None
        self.found: list[tuple[np.ndarray, float]] = []

    def begin(self, draws: np.ndarray) -> tuple[int, int]:
        """Pop the best branch, fill `draws`, and return (remaining symbol count, current node)."""
        self._current = self._agenda.pop(0) if self._agenda else None
        if self._current is None:
            return 0, ROOT
        self._random.random(out=draws)
        priority, path, tried = self._current
        if not tried:
            return self._size, ROOT
        lattice = self._choices.lattice
        log_probs = self._choices.log_chance
        edge = max(
            self._untried(tried),
            key=lambda edge: log_probs[edge] + self._random.gumbel(),
        )
        self._current = _Branch(priority, np.append(path, edge), (*tried, edge))
        return (
            self._size - lattice.length[self._current.path].sum(),
            lattice.source[edge],
        )

    def finish(self, tail: np.ndarray, top_k: int) -> None:
        """Record the segmentation completed by `tail` and prune the queue to `top_k` branches."""
        if self._current is None:
            return
        priority, head, tried = self._current
        path = np.concatenate([head, tail])
        cum_log_probs = np.concatenate([[0.0], self._choices.log_chance[path].cumsum()])
        self.found.append((path, cum_log_probs[-1]))

        log_masses = cum_log_probs[len(head) : -1] + self._choices.log_rivals[tail]
        scores = log_masses - np.log(self._random.standard_exponential(len(tail)))
        top_steps = (
            np.argpartition(-scores, top_k)[:top_k]
            if len(tail) > top_k
            else range(len(tail))
        )
        candidates = [
            (scores[step], path[: len(head) + step], (tail[step],))
            for step in top_steps
        ]
        if tried and (untried := self._untried(tried)):
            log_mass = cum_log_probs[len(head) - 1] + np.logaddexp.reduce(
                self._choices.log_chance[untried]
            )
            candidates.append((log_mass + self._random.gumbel(), head[:-1], tried))

        # Truncated Gumbel: condition each score on being below that of the segmentation just found.
        self._agenda += [
            _Branch(-np.logaddexp(-priority, -score), *branch_args)
            for score, *branch_args in candidates
            if score > -math.inf
        ]
        self._agenda = sorted(self._agenda, key=lambda branch: -branch.priority)[:top_k]

    def log_inclusion(self, log_prob: float) -> float:
        """Return the log probability that the perturbed score exceeds the best unsampled score."""
        margin = log_prob - self._agenda[0].priority if self._agenda else math.inf
        return (
            margin
            if margin < -40
            else math.log(-math.expm1(-math.exp(min(margin, 40))))
        )

    def _untried(self, tried: tuple[int, ...]) -> list[int]:
        lattice = self._choices.lattice
        node = lattice.target[tried[0]]
        return [
            edge
            for edge in range(*lattice.first_edge[node : node + 2])
            if edge not in tried
        ]


def _search_segmentations(
    lattice: PrefixLattice, keys: np.ndarray, samples: int
) -> list[_SearchState]:
    sampler = _EdgeSampler(lattice)
    draws = np.empty(sampler.text_places[-1])
    draw_views = np.split(draws, sampler.text_places[1:-1])
    searches = [
        _SearchState(sampler, len(view), key)
        for view, key in zip(draw_views, keys.tolist())
    ]
    # Keep one more branch than will be expanded; its priority is the inclusion threshold.
    for top_k in range(samples, 0, -1):
        lengths, nodes = np.array(
            [search.begin(view) for search, view in zip(searches, draw_views)]
        ).T
        for search, tail in zip(searches, sampler.walk(lengths, nodes, draws)):
            search.finish(tail, top_k)
    return searches
