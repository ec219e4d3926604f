"""Ragged arrays: variable-length rows stored as flat values and row offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column, treating nulls as empty lists."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (as a zero-copy view) and offsets of a string or binary column."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode rows of non-negative integers as LEB128 varints (seven bits per byte)."""
    remaining = values.astype(np.uint64)
    widths = np.ones(len(remaining), np.int8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        data[positions] = (
            remaining.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        )
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` back into values and offsets."""
    data, offsets = from_binary_array(column)
    last_positions = np.flatnonzero(data <= 0x7F)
    widths = np.diff(last_positions, prepend=-1)
    values = data[last_positions].astype(np.uint64)
    pending = np.flatnonzero(widths > 1)
    for n_read in range(1, widths.max(initial=0)):
        values[pending] = (
            values[pending] << 7 | data[last_positions[pending] - n_read] & 0x7F
        )
        pending = pending[widths[pending] > n_read + 1]
    return values, np.searchsorted(last_positions, offsets)
