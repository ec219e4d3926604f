"""Tests for the corpus pipeline, using synthetic documents and a fake credential."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from feedmill.llm.tasks import get_tokenizer_path
from tests.helpers import row_multiset, collect_dicts, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    base = generate_text(1, 200)
    text_with_secret = f"{generate_text(2, 40)} password = made-up-value-123 end"
    texts = {
        0: base + " #" * 25,
        1: base,
        2: base,
        3: f"{base} more",
        4: text_with_secret,
        5: generate_text(3, 60_000),
    }
    rows = [
        *texts.items(),
        (1, base),
        (None, generate_text(4, 50)),
        *enumerate(EDGE_CASE_TEXTS[:6], 10),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [(*row, None, None, 7) for row in rows], DOCUMENTS_SCHEMA)
    )
    input_dtypes, outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        outputs.append(docs_df := spark.read.parquet(f"{tmp_path}/{name}"))
    filtered_df, deduped_df, redacted_df, packed_df = outputs

    assert filtered_df.dtypes == deduped_df.dtypes == redacted_df.dtypes == input_dtypes
    assert row_multiset(filtered_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 1, 2, 3, 4, 5, None)
    )
    assert row_multiset(deduped_df, "doc_id") == Counter([(1,), (4,), (5,)])
    redacted_text = text_with_secret.replace("made-up-value-123", "[REDACTED]")
    assert row_multiset(redacted_df, "text", "n_chars") == Counter(
        [(base, 7), (redacted_text, len(redacted_text)), (texts[5], 7)]
    )
    ids = b"".join(
        row["ids"]
        for row in collect_dicts(packed_df.filter("doc_id = 4").orderBy("start"))
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = [*tokenizer.encode(redacted_text, add_special_tokens=False).ids, 2]
    assert np.frombuffer(ids, "<u4").tolist() == expected


def test_empty_input_returns_no_pieces(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
