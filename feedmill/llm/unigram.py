"""SentencePiece unigram model and the segmentation lattice for a batch of texts.

Texts are split into pre-tokens at boundaries that no piece can span, so each pre-token can be
segmented independently. The distinct pre-tokens are inserted into a trie. The pieces that can end
at a node depend only on the node's prefix, so the lattice and its scores are computed once per
prefix, regardless of how many pre-tokens share it or how often they occur.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from feedmill.llm.ragged import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    to_binary_array,
)

ROOT = 0

# An unbroken run such as `aaaa...` is split into pre-tokens of this many characters to bound the
# trie depth. The whole run is still encoded, but no piece spans a forced split.
MAX_PRE_TOKEN_LENGTH = 16_384

# A symbol is a character's code point if the character is a piece, or else one of its UTF-8 bytes.
_FIRST_BYTE_SYMBOL = 0x110000
_NUM_SYMBOLS = _FIRST_BYTE_SYMBOL + 256


class UnigramModel:
    """A SentencePiece vocabulary with a log probability for each piece.

    Scores from a unigram model are used as is. A BPE model has only ranks, which are converted to
    probabilities using Zipf's law. Texts are prefixed with one space and not otherwise normalized,
    so with byte fallback every text round-trips exactly.
    """

    def __init__(self, model_file: bytes):
        processor = SentencePieceProcessor(model_proto=model_file)
        vocab_size = processor.get_piece_size()
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self.pieces = {
            piece_id: processor.id_to_piece(piece_id).replace("▁", " ")
            for piece_id in range(vocab_size)
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]

        scores = np.array([processor.get_score(piece_id) for piece_id in self.pieces])
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(weights / weights.sum())
        self.log_probs = np.full(vocab_size, scores.min())
        self.log_probs[list(self.pieces)] = scores

        id_to_bytes = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        id_to_bytes |= {
            piece_id: piece.encode() for piece_id, piece in self.pieces.items()
        }
        id_to_bytes[processor.unk_id()] = "�".encode()
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(vocab_size)]
        )

        self._is_piece = np.zeros(_FIRST_BYTE_SYMBOL, bool)
        self._is_piece[
            [ord(piece) for piece in self.pieces.values() if len(piece) == 1]
        ] = True
        self._can_cut = self._cuts_between_bytes()
        self._suffix_steps, self._suffix_pieces = self._suffix_trie()

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode lists of ids to UTF-8 bytes, stripping the leading space and skipping control ids."""
        values, offsets = from_list_array(ids)
        data, piece_offsets = from_binary_array(self._spellings.take(values))
        decoded = to_binary_array(data, piece_offsets[offsets])
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the flattened pre-tokens of `texts` and the per-text offsets."""
        data, offsets = from_binary_array(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for run_idx in np.flatnonzero(np.diff(boundaries) > MAX_PRE_TOKEN_LENGTH):
            char_starts = np.flatnonzero(
                data[boundaries[run_idx] : boundaries[run_idx + 1]] & 0xC0 != 0x80
            )
            is_boundary[boundaries[run_idx] + char_starts[::MAX_PRE_TOKEN_LENGTH]] = (
                True
            )
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def symbols(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened symbols of `pre_tokens` and the offset of each pre-token."""
        data, offsets = from_binary_array(pre_tokens)
        is_char_start = data & 0xC0 != 0x80
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        code_point_per_byte = code_points[np.cumsum(is_char_start) - 1]
        in_vocab = self._is_piece[code_point_per_byte]
        is_symbol_start = is_char_start | ~in_vocab
        symbols = np.where(
            in_vocab, code_point_per_byte, data.astype(np.int32) + _FIRST_BYTE_SYMBOL
        )
        return symbols[is_symbol_start], lengths_to_offsets(is_symbol_start)[offsets]

    def extend_suffixes(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Advance each suffix trie state by prepending a symbol.

        Return the new states (ROOT if there is no transition) and their piece ids (-1 if the
        suffix is not a complete piece).
        """
        states = self._suffix_steps.get_indexer(states * _NUM_SYMBOLS + symbols) + 1
        return states, self._suffix_pieces[states]

    def _cuts_between_bytes(self) -> np.ndarray:
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        pairs = {
            pair
            for piece in self.pieces.values()
            for pair in itertools.pairwise(piece.encode())
        }
        for pair in pairs:
            can_split[pair] = False
        return can_split.ravel()

    def _suffix_trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the reversed pieces, in which transition `n` leads to state `n + 1`."""
        entries = [
            (piece_id, map(ord, piece[::-1])) for piece_id, piece in self.pieces.items()
        ]
        entries += [
            (id_, [_FIRST_BYTE_SYMBOL + byte]) for byte, id_ in enumerate(self.byte_ids)
        ]
        transitions, state_to_piece = {}, {}
        for piece_id, symbols in entries:
            state = ROOT
            for symbol in symbols:
                state = transitions.setdefault(
                    state * _NUM_SYMBOLS + symbol, len(transitions) + 1
                )
            state_to_piece[state] = piece_id
        pieces = np.full(len(transitions) + 1, -1, np.int32)
        pieces[list(state_to_piece)] = list(state_to_piece.values())
        return pd.Index(list(transitions)), pieces


@functools.lru_cache(maxsize=1)
def worker_model(model_file: bytes) -> UnigramModel:
    """Return a cached model that is reused across tasks in the same Python worker."""
    return UnigramModel(model_file)


class PrefixLattice:
    """Segmentation lattice for a batch of texts, built on a trie of their distinct pre-tokens.

    Text `i` consists of the pre-tokens ending at the nodes `terminals[offsets[i]:offsets[i + 1]]`.
    Edge `e` represents piece `piece[e]` and spans `length[e]` symbols from the ancestor `source[e]`
    to `target[e]`. A node's incoming edges start at `first_edge[node]`, longest first.
    `forward[node]` is the log of the sum, over all segmentations of the node's prefix, of each
    segmentation's probability raised to `sharpness`.
    """

    def __init__(self, model: UnigramModel, texts: pa.Array, sharpness: float = 1.0):
        pre_tokens, self.offsets = model.pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        parents, symbols, terminal_nodes = self._insert(
            *model.symbols(encoded.dictionary)
        )
        self.terminals = terminal_nodes[encoded.indices.to_numpy()]
        self._match_pieces(model, parents, symbols)

        self.score = sharpness * model.log_probs[self.piece]
        self.forward = np.zeros(len(parents))
        for nodes, edges, edge_offsets in self.levels():
            incoming_scores = self.forward[self.source[edges]] + self.score[edges]
            self.forward[nodes] = np.logaddexp.reduceat(incoming_scores, edge_offsets)

    def levels(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield (nodes, edges, per-node edge offsets) for each level below the root, top down."""
        for start, end in itertools.pairwise(self.level_offsets[1:].tolist()):
            offsets = self.first_edge[start : end + 1]
            yield slice(start, end), slice(offsets[0], offsets[-1]), offsets[
                :-1
            ] - offsets[0]

    def _insert(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build the trie level by level.

        Return each node's parent and symbol, and each pre-token's terminal node.
        """
        lengths = np.diff(offsets)
        current_nodes = np.full(len(lengths), ROOT)
        active = np.arange(len(lengths))
        transitions = [np.zeros(1, np.int64)]
        num_nodes = 1
        for depth in range(lengths.max(initial=0)):
            active = active[lengths[active] > depth]
            codes, uniques = pd.factorize(
                current_nodes[active] * _NUM_SYMBOLS + symbols[offsets[active] + depth]
            )
            current_nodes[active] = num_nodes + codes
            transitions.append(uniques)
            num_nodes += len(uniques)
        self.level_offsets = lengths_to_offsets(
            np.array([len(level) for level in transitions])
        )
        return *np.divmod(np.concatenate(transitions), _NUM_SYMBOLS), current_nodes

    def _match_pieces(
        self, model: UnigramModel, parents: np.ndarray, symbols: np.ndarray
    ) -> None:
        """Build the edges by walking up from all nodes at once while the path is a piece suffix."""
        targets = ancestors = np.arange(1, len(parents))
        states = np.full(len(targets), ROOT)
        edge_chunks = []
        for length in itertools.count(1):
            states, pieces = model.extend_suffixes(states, symbols[ancestors])
            ancestors = parents[ancestors]
            matches = np.flatnonzero(pieces >= 0)
            edge_chunks.append(
                (
                    targets[matches],
                    ancestors[matches],
                    pieces[matches],
                    np.full(len(matches), length),
                )
            )
            active = np.flatnonzero((states != ROOT) & (ancestors != ROOT))
            if not len(active):
                break
            targets = targets[active]
            ancestors = ancestors[active]
            states = states[active]
        columns = [np.concatenate(column) for column in zip(*reversed(edge_chunks))]
        order = np.argsort(columns[0], kind="stable")
        self.target, self.source, self.piece, self.length = (
            column[order] for column in columns
        )
        self.first_edge = lengths_to_offsets(
            np.bincount(self.target, minlength=len(parents))
        )
