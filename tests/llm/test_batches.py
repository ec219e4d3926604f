"""Tests for the array and batching helpers shared by the operators."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat

from feedmill.llm.ragged import lengths_to_offsets, encode_varints, decode_varints
from feedmill.llm.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    map_batches,
    rebatch_by_text_size,
)
from feedmill.llm.words import split_words

fast_settings = settings(deadline=None, database=None, max_examples=100)


@fast_settings
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_varints_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.uint64)
    offsets = lengths_to_offsets(np.array([len(row) for row in rows], int))
    actual_values, actual_offsets = decode_varints(encode_varints(values, offsets))
    assert (actual_values.tolist(), actual_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@fast_settings
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c "), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(texts))
    actual = [
        words.distinct.take(ids).to_pylist()
        for ids in np.split(words.codes, words.offsets[1:-1])
    ]
    assert actual == [re.findall(r"[^ \t-\r]+", text) for text in texts]


@fast_settings
@given(st.lists(st.lists(st.integers(0, 900))), st.integers(1, 1_000))
def test_rebatching_by_size_preserves_all_rows(sizes, limit):
    batches = [
        pa.record_batch({"text": pa.array(["x" * n for n in lengths], pa.string())})
        for lengths in sizes
    ]
    actual = [
        list(map(len, batch["text"].to_pylist()))
        for batch in rebatch_by_text_size(batches, limit)
    ]
    assert sum(actual, []) == sum(sizes, [])
    assert all(lengths and sum(lengths[:-1]) < limit for lengths in actual)


@pytest.mark.parametrize("own_bound", [None, 300_000, 3 * BATCH_BYTES])
def test_map_batches_limits_batch_bytes_for_long_texts(spark, own_bound):
    def count_rows(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)]})

    session, text_bytes = spark.newSession(), 100_000
    if own_bound:
        session.conf.set(BATCH_BYTES_SETTING, own_bound)
    texts_df = session.range(200, numPartitions=1).select(repeat(lit("x"), text_bytes))
    sizes = [
        row.n_rows
        for row in map_batches(texts_df, count_rows, "n_rows bigint").collect()
    ]
    assert sum(sizes) == 200
    assert max(sizes) * text_bytes == pytest.approx(
        own_bound or BATCH_BYTES, abs=text_bytes
    )
