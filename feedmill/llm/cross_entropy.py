"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models of the same form are fitted: one on the target documents and one on all documents.
They share a vocabulary of lowercased words that meet a minimum count in the target; all other words
map to the unknown token. Each document ends in a boundary token, which is also its first context.

    P(w | v) = (count(v w) + prior_weight * P(w)) / (count(v) + prior_weight)
    P(w) = (count(w) + 1) / (tokens + vocabulary size)

Both models stay distributed. Documents are hash-partitioned into chunks, and two `count_exchange`
rounds give each chunk the corpus-wide counts of its words and then of its bigrams.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from feedmill.llm.count_exchange import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    BucketTotals,
    ChunkKeys,
    decode_responses,
)
from feedmill.llm.ragged import offsets_to_row_indices
from feedmill.llm.tasks import MEGABYTE, map_cogroups, map_groups, sanitize_text
from feedmill.llm.words import split_words

SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double"

_MODELS = ("target", "background")
_UNKNOWN_ID = 0
_BOUNDARY_HASH = np.uint64(0)
_BYTES_PER_ROW = 64

# Per-bucket partial sums: vocabulary size, and each model's token and unknown token counts.
_SUM_COLUMNS = (
    "size",
    "target_tokens",
    "background_tokens",
    "target_unknown",
    "background_unknown",
)


def cross_entropy_difference(
    documents_df: DataFrame,
    is_target: Column,
    min_count: int = 2,
    prior_weight: float = 1000.0,
    chunk_bytes: int = 6 * MEGABYTE,
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, per-model loss in bits per token, and `score`.

    `score` is `target_loss - background_loss`; lower means more similar to the documents where
    `is_target` is true. Scoring is leave-one-out: a row's own counts are excluded from both models,
    so target documents gain no advantage from being in the training data. A word must occur at least
    `min_count` times in the target to be in the vocabulary. A task holds about `chunk_bytes` of text.

    A null or empty text has only its boundary token, and a null `is_target` is treated as false.
    Null ids and duplicate rows are scored normally. If there are no target documents, all scores are 0.
    """
    input_df = documents_df.select(
        col("doc_id").cast("bigint"),
        sanitize_text(),
        coalesce(is_target, lit(False)).alias("is_target"),
    )
    total_bytes = (
        input_df.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 1
    )
    stages = _ModelStages(math.ceil(total_bytes / chunk_bytes), min_count, prior_weight)
    chunk_id = pmod(xxhash64("doc_id", "text"), lit(stages.parts))
    chunks_df = input_df.withColumn("chunk", chunk_id)

    word_requests_df = map_groups(
        chunks_df, ["chunk"], stages.ask_for_words, REQUEST_SCHEMA
    )
    schema = ", ".join(f"{name} bigint" for name in (*_SUM_COLUMNS, "id_limit"))
    agg_exprs = [
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.max("id_limit").alias("id_limit"),
    ]
    vocab_stats_df = map_groups(
        word_requests_df, ["bucket"], stages.sum_vocabulary, schema
    )
    words_df = map_groups(
        word_requests_df, ["bucket"], stages.answer_for_words, RESPONSE_SCHEMA
    )
    words_df = words_df.withColumn(
        "vocabulary", vocab_stats_df.agg(struct(*agg_exprs)).scalar()
    )

    bigram_requests_df = map_cogroups(
        chunks_df, words_df, ["chunk"], stages.ask_for_bigrams, REQUEST_SCHEMA
    )
    bigrams_df = map_groups(
        bigram_requests_df, ["bucket"], stages.answer_for_bigrams, RESPONSE_SCHEMA
    )
    responses_df = words_df.unionByName(bigrams_df, allowMissingColumns=True)
    return map_cogroups(chunks_df, responses_df, ["chunk"], stages.score, SCORES_SCHEMA)


class _ChunkTokens:
    """The tokenized documents of one chunk, each ending in a boundary token."""

    def __init__(self, chunk: pa.Table, num_buckets: int):
        self.chunk_number = chunk["chunk"][0].as_py()
        self._buckets = num_buckets
        words = split_words(pc.utf8_lower(chunk["text"].combine_chunks()))
        self.offsets = words.offsets + np.arange(len(chunk) + 1)
        self.documents = offsets_to_row_indices(self.offsets)
        self.in_target = chunk["is_target"].to_numpy()[self.documents]
        self.words = ChunkKeys(np.append(words.hashes(), _BOUNDARY_HASH), num_buckets)
        codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
        self.slots = self.words.slots[codes]

    def counts(self, slots: np.ndarray, size: int) -> np.ndarray:
        """Count occurrences of each of `size` keys per model, given each token's key index."""
        slots_by_model = (slots[self.in_target], slots)
        return np.stack(
            [np.bincount(indices, minlength=size) for indices in slots_by_model], axis=1
        )

    def of_contexts(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one token, using the boundary's value for each document's first token."""
        lagged = np.roll(values, 1)
        lagged[self.offsets[:-1]] = values[self.offsets[1:] - 1]
        return lagged

    def bigrams(self, ids: np.ndarray, id_limit: int) -> ChunkKeys:
        ids = ids.astype(np.uint64)
        return ChunkKeys(
            self.of_contexts(ids) * np.uint64(id_limit) + ids, self._buckets
        )

    def own_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the within-document frequency of each token's key."""
        slots = pd.factorize(
            keys.astype(np.int64) * len(self.offsets) + self.documents
        )[0]
        return np.bincount(slots).astype(np.int32)[slots]


@dataclass(frozen=True)
class _ModelStages:
    """Executor-side stages for counting and scoring, over `parts` chunks and `parts` buckets."""

    parts: int
    min_count: int
    prior_weight: float

    def ask_for_words(self, chunk: pa.Table) -> pa.Table:
        tokens = _ChunkTokens(chunk, self.parts)
        counts = tokens.counts(tokens.slots, len(tokens.words.keys))
        return tokens.words.questions(tokens.chunk_number, counts)

    def answer_for_words(self, requests: pa.Table) -> pa.Table:
        bucket = BucketTotals(requests, len(_MODELS))
        return bucket.answers(np.column_stack([self._word_ids(bucket), bucket.totals]))

    def sum_vocabulary(self, requests: pa.Table) -> pa.Table:
        bucket = BucketTotals(requests, len(_MODELS))
        ids = self._word_ids(bucket)
        unknown_counts = bucket.totals[ids == _UNKNOWN_ID].sum(axis=0)
        stats = [
            np.count_nonzero(ids),
            *bucket.totals.sum(axis=0),
            *unknown_counts,
            ids.max() + 1,
        ]
        return pa.table([[int(value)] for value in stats], [*_SUM_COLUMNS, "id_limit"])

    def ask_for_bigrams(self, chunk: pa.Table, word_responses: pa.Table) -> pa.Table:
        tokens = _ChunkTokens(chunk, self.parts)
        ids = decode_responses(word_responses, 1 + len(_MODELS))[tokens.slots, 0]
        bigrams = tokens.bigrams(
            ids, word_responses["vocabulary"][0]["id_limit"].as_py()
        )
        counts = tokens.counts(bigrams.slots, len(bigrams.keys))
        return bigrams.questions(tokens.chunk_number, counts)

    def answer_for_bigrams(self, requests: pa.Table) -> pa.Table:
        bucket = BucketTotals(requests, len(_MODELS))
        return bucket.answers(bucket.totals)

    def score(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        word_responses = responses.filter(responses["vocabulary"].is_valid())
        vocab_stats = word_responses["vocabulary"][0].as_py()
        words = decode_responses(word_responses, 1 + len(_MODELS))
        words[words[:, 0] == _UNKNOWN_ID, 1:] = [
            vocab_stats[f"{name}_unknown"] for name in _MODELS
        ]
        bigram_totals = decode_responses(
            responses.filter(responses["vocabulary"].is_null()), len(_MODELS)
        )

        tokens = _ChunkTokens(chunk, self.parts)
        ids = words[tokens.slots, 0]
        lengths = np.diff(tokens.offsets)
        bigram_slots = tokens.bigrams(ids, vocab_stats["id_limit"]).slots
        doc_word_counts = tokens.own_counts(ids)
        doc_bigram_counts = tokens.own_counts(bigram_slots)

        def compute_loss(model_idx: int, in_training: np.ndarray | bool) -> np.ndarray:
            word_counts = (
                words[tokens.slots, 1 + model_idx] - in_training * doc_word_counts
            )
            total = (
                vocab_stats[f"{_MODELS[model_idx]}_tokens"]
                - in_training * lengths[tokens.documents]
            )
            probs = (
                self.prior_weight
                * (word_counts + 1)
                / (total + vocab_stats["size"] + 1)
            )
            probs += (
                bigram_totals[bigram_slots, model_idx] - in_training * doc_bigram_counts
            )
            probs /= tokens.of_contexts(word_counts) + self.prior_weight
            return -np.bincount(tokens.documents, np.log2(probs)) / lengths

        target_loss = compute_loss(0, tokens.in_target)
        background_loss = compute_loss(1, True)
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": lengths,
                "target_loss": target_loss,
                "background_loss": background_loss,
                "score": target_loss - background_loss,
            }
        )

    def _word_ids(self, bucket: BucketTotals) -> np.ndarray:
        """Assign globally unique ids to the bucket's in-vocabulary words."""
        in_vocab = bucket.totals[:, 0] >= self.min_count
        return np.where(
            in_vocab,
            (np.cumsum(in_vocab) - 1) * self.parts + bucket.number + 1,
            _UNKNOWN_ID,
        )
