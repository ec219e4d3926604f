"""Format conversations for training by assembling them at the token level.

A turn is `<turn>` role `<text>` content `</turn>`. Roles and contents are encoded separately and
the markers are inserted as reserved ids, so no token spans a boundary and content cannot inject a
marker. Markers inside content are also escaped, which keeps the plain text unambiguous.

A typical conversation fits in one row, flagged `is_whole`. A longer one is split into several rows,
ordered by `block` and `part`, which are assembled by different tasks.
"""

import functools
import hashlib
import itertools
import operator
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, length, lit, xxhash64

from feedmill.llm.ragged import lengths_to_offsets
from feedmill.llm.tasks import MEGABYTE, map_records, batch_by_weight, sanitize_text
from feedmill.llm.tokenizing import TextEncoder
from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import lookup_join

_PART_FIELDS = "conv_id bigint, block bigint, part int, is_whole boolean"
FORMATTED_SCHEMA = (
    f"{_PART_FIELDS}, text string, input_ids array<int>, loss_mask array<boolean>"
)
DECODED_SCHEMA = (
    f"{_PART_FIELDS}, turns array<struct<role: string, text: string>>, loss_text string, "
    "formatted_chars bigint, n_tokens bigint"
)
DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint"
)

_LAST_BLOCK = 2**63 - 1
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")

# The segments of a turn, in order.
_OPENING, _ROLE, _DIVIDER, _CONTENT, _CLOSING = _SEGMENTS = range(5)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and the roles whose content is included in the loss.

    The markers go before the role, before the content and after the content, and use the three ids
    after the tokenizer's vocabulary. With `learn_end`, the loss also covers the closing marker of
    turns from `learned_roles`.
    """

    markers: tuple[str, str, str] = ("<turn>", "<text>", "</turn>")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("a marker has two or more characters and no backslash")


class ChatCodec:
    """Encodes and decodes turns using a template and a lossless tokenizer's JSON definition."""

    def __init__(self, definition: str, template: ChatTemplate):
        self._template = template
        self._encoder = TextEncoder(definition)
        self._tokenizer = self._encoder.tokenizer
        self._first_marker_id = self._tokenizer.get_vocab_size()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        control_strings = [
            *template.markers,
            *(token.content for token in added_tokens if token.special),
        ]
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in control_strings
        )
        self._opens_control = re.compile("|".join(patterns))

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._opens_control.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def assemble(self, conversations: list[list[dict]]) -> Iterator[dict]:
        """Yield `text`, `input_ids` and `loss_mask` for each list of `role`/`text` turns."""
        turns = list(itertools.chain.from_iterable(conversations))
        escaped = [
            self.escape(turn[field]) for turn in turns for field in ("role", "text")
        ]
        encoded, offsets = self._encoder.encode(pa.array(escaped))
        lengths = np.ones((len(turns), len(_SEGMENTS)), np.int64)
        lengths[:, [_ROLE, _CONTENT]] = np.diff(offsets).reshape(-1, 2)
        starts = lengths_to_offsets(lengths.ravel())[:-1].reshape(lengths.shape)

        ids = np.full(lengths.sum(), -1, np.int32)
        ids[starts[:, [_OPENING, _DIVIDER, _CLOSING]]] = (
            self._first_marker_id + np.arange(3)
        )
        ids[ids < 0] = encoded

        # Build the mask as a cumulative sum of +1 at the start of each loss span and -1 at its end.
        loss_turn_starts = starts[
            [turn["role"] in self._template.learned_roles for turn in turns]
        ]
        deltas = np.zeros(len(ids) + 1, np.int8)
        deltas[loss_turn_starts[:, _CONTENT]] += 1
        deltas[loss_turn_starts[:, _CLOSING] + self._template.learn_end] -= 1
        mask = deltas[:-1].cumsum(dtype=np.int8) > 0

        opening, divider, closing = self._template.markers
        for first, end in itertools.pairwise(
            lengths_to_offsets(np.array(list(map(len, conversations))))
        ):
            span = slice(starts[first, _OPENING], starts[end - 1, _CLOSING] + 1)
            fields = itertools.batched(escaped[2 * first : 2 * end], 2)
            text = "".join(
                f"{opening}{role}{divider}{content}{closing}"
                for role, content in fields
            )
            yield {"text": text, "input_ids": ids[span], "loss_mask": mask[span]}

    def read(self, ids: np.ndarray, loss_mask: np.ndarray) -> dict:
        """Decode token ids into unescaped `turns` and `loss_text`."""
        is_marker = ids >= self._first_marker_id
        turns = [
            {
                "role": self._decode(ids[opening + 1 : divider]),
                "text": self._decode(ids[divider + 1 : closing]),
            }
            for opening, divider, closing in np.flatnonzero(is_marker)
            .reshape(-1, 3)
            .tolist()
        ]
        return {"turns": turns, "loss_text": self._decode(ids[loss_mask & ~is_marker])}

    def _decode(self, ids: np.ndarray) -> str:
        return self.unescape(
            self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        )


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = 1024,
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into `FORMATTED_SCHEMA` rows.

    A block covers `block_turns` consecutive turn numbers. It is split at turn boundaries into parts
    of at most `part_chars` characters; a longer turn gets its own part. Nothing is truncated.

    Null roles and texts are treated as empty strings. Turns with a null number go in a final block,
    ties are ordered by role and text, and duplicate rows are kept as separate turns. Rows with a
    null id form one conversation.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    block = coalesce(floor(col("turn") / block_turns), lit(_LAST_BLOCK)).alias("block")
    conv_id = col("conv_id").cast("bigint")
    blocks_df = turns_df.select(
        conv_id, block, "turn", sanitize_text("role"), sanitize_text()
    )
    sorted_df = (
        _flag_multi_block_conversations(blocks_df)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    )
    marker_chars = len("".join(template.markers))

    def count_chars(turn: dict) -> int:
        return len(turn["role"]) + len(turn["text"]) + marker_chars

    def split_into_parts(
        rows: Iterator[dict],
    ) -> Iterator[tuple[dict, list[dict], int]]:
        """Yield the metadata, turns and character count of each part."""
        for (key, block_id), group in itertools.groupby(
            rows, operator.itemgetter("conv_id", "block")
        ):
            batches = itertools.chain(
                batch_by_weight(group, count_chars, part_chars), [None]
            )
            for part, (turns, next_turns) in enumerate(itertools.pairwise(batches)):
                is_whole = not (part or next_turns or turns[0]["is_spread"])
                metadata = {
                    "conv_id": key,
                    "block": block_id,
                    "part": part,
                    "is_whole": is_whole,
                }
                yield metadata, turns, sum(map(count_chars, turns))

    def format_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for batch in batch_by_weight(
            split_into_parts(rows), operator.itemgetter(2), 4 * MEGABYTE
        ):
            metadata, conversations, _ = zip(*batch)
            assembled = _get_worker_codec(definition, template).assemble(conversations)
            yield from map(operator.or_, metadata, assembled)

    return map_records(
        sorted_df, format_rows, FORMATTED_SCHEMA, lambda row: 8 * len(row["text"])
    )


def decode_conversations(
    formatted_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each formatted row into its turns and loss text, returning `DECODED_SCHEMA` rows."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def decode_rows(rows: Iterator[dict]) -> Iterator[dict]:
        codec = _get_worker_codec(definition, template)
        for row in rows:
            ids = row.pop("input_ids")
            mask = row.pop("loss_mask")
            yield {**row, **codec.read(ids, mask), "n_tokens": len(ids)}

    tokens_df = formatted_df.select(
        *("conv_id", "block", "part", "is_whole", "input_ids", "loss_mask"),
        length("text").alias("formatted_chars"),
    )
    return map_records(
        tokens_df, decode_rows, DECODED_SCHEMA, lambda row: 2 * row["formatted_chars"]
    )


def compute_conversation_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests to verify lossless formatting and correct loss masking.

    Returns `DIGESTS_SCHEMA` rows. `turns_sha256` hashes each turn's role and text, each followed by
    a newline. `loss_sha256` hashes the text selected by the loss mask. Single-row conversations are
    hashed before the shuffle. Multi-part conversations are sorted and hashed incrementally, so
    their parts are never all held in memory.
    """

    def digest_single_part(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield (
                {"conv_id": row["conv_id"], "done": _compute_digest([row])}
                if row["is_whole"]
                else row
            )

    def finalize_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for _, parts in itertools.groupby(rows, operator.itemgetter("conv_id")):
            first = next(parts)
            yield first["done"] or _compute_digest(itertools.chain([first], parts))

    partial_df = map_records(
        decoded_df,
        digest_single_part,
        f"{DECODED_SCHEMA}, done struct<{DIGESTS_SCHEMA}>",
        lambda row: 1024 + 2 * row.get("formatted_chars", 0),
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return map_records(sorted_df, finalize_digests, DIGESTS_SCHEMA)


def _compute_digest(parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash, totals = (
        hashlib.sha256(),
        hashlib.sha256(),
        dict.fromkeys(_SUM_COLUMNS, 0),
    )
    for part in parts:
        for turn in part["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(part["loss_text"].encode())
        sizes = {
            **part,
            "n_turns": len(part["turns"]),
            "loss_chars": len(part["loss_text"]),
        }
        totals = {
            "conv_id": part["conv_id"],
            **{name: totals[name] + sizes[name] for name in _SUM_COLUMNS},
        }
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _flag_multi_block_conversations(turns_df: DataFrame) -> DataFrame:
    """Add `is_spread`, which is true for conversations that span multiple blocks."""
    # Use the hash of the id as the join key so that null ids also match.
    keyed_df = turns_df.withColumn("key", xxhash64("conv_id"))
    flags_df = keyed_df.groupBy("key").agg(
        (F.min("block") < F.max("block")).alias("is_spread")
    )
    return lookup_join(
        keyed_df, materialize(flags_df.filter("is_spread")), ["key"], "left"
    ).drop("key")


@functools.lru_cache(maxsize=1)
def _get_worker_codec(definition: str, template: ChatTemplate) -> ChatCodec:
    return ChatCodec(definition, template)
