"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from pathlib import Path

import pytest

from feedmill.llm.chat import (
    ChatCodec,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    decode_conversations,
)
from feedmill.llm.tasks import get_tokenizer_path
from tests.helpers import row_multiset, collect_dicts, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

TURN = 50257
TEXT = 50258
END = 50259
END_OF_TEXT = 50256
ADVERSARIAL_FRAGMENTS = [
    "<turn>",
    "<text>",
    "</turn>",
    "<|endoftext|>",
    "\\",
    "<",
    "/turn>",
    "\n",
    " ",
    "é",
]


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path("byte_bpe_50k.json")


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "conv_id long, turn long, role string, text string")
    )


@pytest.mark.parametrize("learn_end", [False, True])
def test_markers_are_inserted_and_loss_mask_selects_assistant_tokens(path, learn_end):
    codec = ChatCodec(
        Path(path).read_text(encoding="utf-8"), ChatTemplate(learn_end=learn_end)
    )
    turns = [
        {"role": "user", "text": "Hi"},
        {"role": "assistant", "text": "Hello world"},
    ]
    _, row = codec.assemble([turns[1:], turns])
    assert (
        row["text"]
        == "<turn>user<text>Hi</turn><turn>assistant<text>Hello world</turn>"
    )
    prompt = [TURN, 7220, TEXT, 17250, END]
    response = [TURN, 562, 10167, TEXT, 15496, 995, END]
    assert row["input_ids"].tolist() == prompt + response
    assert row["loss_mask"].tolist() == [False] * 9 + [True, True, learn_end]


def test_content_cannot_inject_special_tokens(path):
    codec = ChatCodec(Path(path).read_text(encoding="utf-8"), ChatTemplate())
    rng = random.Random(1)
    for _ in range(300):
        texts = [
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))
            for _ in range(4)
        ]
        roles = ["assistant", texts.pop(), "assistant"]
        turns = [{"role": role, "text": text} for role, text in zip(roles, texts)]
        [row] = codec.assemble([turns])
        assert (
            row["input_ids"][row["input_ids"] >= END_OF_TEXT].tolist()
            == [TURN, TEXT, END] * 3
        )
        assert [row["text"].count(token) for token in ADVERSARIAL_FRAGMENTS[:4]] == [
            3,
            3,
            3,
            0,
        ]
        decoded = codec.read(row["input_ids"], row["loss_mask"])
        assert decoded == {"turns": turns, "loss_text": texts[0] + texts[2]}


def test_conversations_round_trip_regardless_of_splitting(spark, path):
    conversations = {
        1: [(i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS, -3)],
        2: [
            (0, None, "z"),
            (0, "user", "a"),
            (0, "user", "a"),
            (0, "user", "b"),
            (None, "a", "last"),
        ],
        3: [(i, ["user", "assistant"][i % 2], f"{i}") for i in range(3_000)],
        4: [(2**63 - 1, "assistant", generate_text(1, 50_000))],
        5: [(i, "user", generate_text(i, 300)) for i in range(4)],
        6: [(0, "user", "short"), (499, "assistant", "and whole")],
        None: [(0, "user", "first"), (None, None, None)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    random.Random(1).shuffle(rows)
    formatted_df = format_conversations(
        create_turns_df(spark, rows), path, block_turns=500, part_chars=4_000
    )
    assert (
        max(
            len(row["text"])
            for row in collect_dicts(formatted_df.filter("conv_id = 3"))
        )
        <= 4_000
    )

    assert row_multiset(formatted_df.filter("is_whole"), "conv_id") == {
        (4,): 1,
        (6,): 1,
    }

    def compute_expected_digests(turns: list[tuple]) -> tuple:
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return len(turns), hashes[0], len(loss_text), hashes[1]

    digests_df = compute_conversation_digests(decode_conversations(formatted_df, path))
    assert row_multiset(digests_df.drop("formatted_chars", "n_tokens")) == {
        (conv_id, *compute_expected_digests(turns)): 1
        for conv_id, turns in conversations.items()
    }


def test_empty_input_returns_no_rows_and_invalid_marker_raises(spark, path):
    formatted_df = format_conversations(create_turns_df(spark, []), path)
    assert (
        compute_conversation_digests(decode_conversations(formatted_df, path)).collect()
        == []
    )
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(markers=("<a>", "\\b", "<c>"))
