"""Base-128 varint encoding of non-negative integers, for storing many of them compactly in a Spark row.

The first four bytes of each varint are encoded and decoded as one 32-bit word. Longer varints are rare.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from erario.llm.batches import sizes_to_offsets
from erario.llm.words import get_utf8_buffer

_CONTINUATION_BIT = 0x80
_WORD_BYTES, _WORD_BITS = 4, 28
# Values encoded per chunk (decoding reads twice as many bytes), sized so intermediate arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated varint bytes of all values, and the byte length of each."""
    overflow_indices = np.flatnonzero(values >= 1 << _WORD_BITS)
    words = values.astype("<u4")
    words = words & 0x3FFF | words << 2 & 0x3FFF0000
    words += words & 0x3F803F80
    words[overflow_indices] |= 1 << 31
    # After the first byte, a byte is written only if it or a higher-order byte is non-zero.
    higher_bytes = words >> 8
    higher_bytes |= higher_bytes >> 8
    higher_bytes |= words >> 24
    continuation_bits = (higher_bytes | (higher_bytes & 0x7F7F7F) + 0x7F7F7F) & 0x808080
    data = (
        (words | continuation_bits)
        .view(np.uint8)
        .compress((continuation_bits << 1 | 1).view(bool))
    )
    sizes = np.bitwise_count(continuation_bits) + 1
    if len(overflow_indices):
        overflow_data, overflow_sizes = _encode(values[overflow_indices] >> _WORD_BITS)
        data = np.insert(
            data,
            np.repeat(sizes_to_offsets(sizes)[overflow_indices + 1], overflow_sizes),
            overflow_data,
        )
        sizes[overflow_indices] += overflow_sizes
    return data, sizes


def pack(values: np.ndarray, counts: np.ndarray | None = None) -> pa.Array:
    """Encode each group of ``counts`` integers (or matrix rows) as one binary value. Defaults to a single group."""
    value_offsets = sizes_to_offsets([len(values)] if counts is None else counts)
    chunks = []
    n_bytes = 0
    byte_offsets = np.empty_like(value_offsets)
    width = math.prod(values.shape[1:])
    for start in range(0, len(values) + 1, step := _CHUNK_SIZE // width):
        chunk, sizes = _encode(values[start : start + step].ravel())
        in_chunk = slice(*np.searchsorted(value_offsets, [start, start + step]))
        segment_offsets = np.append(0, value_offsets[in_chunk] - start) * width
        segment_sizes = np.add.reduceat(
            np.append(sizes, np.uint8(0)), segment_offsets, dtype=np.int32
        )[:-1] * (np.diff(segment_offsets) > 0)
        byte_offsets[in_chunk] = n_bytes + np.cumsum(segment_sizes)
        chunks.append(chunk)
        n_bytes += len(chunk)
    data = np.concatenate(chunks)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def _decode(words_by_offset: np.ndarray, starts: np.ndarray) -> np.ndarray:
    words = words_by_offset.take(starts)
    stop_bits = ~words & 0x80808080
    words &= (stop_bits ^ (stop_bits - 1)) & 0x7F7F7F7F
    words -= (words & 0x7F007F00) >> 1
    values = words & 0x3FFF | words >> 16 << 14
    if len(overflow_indices := np.flatnonzero(stop_bits == 0)):
        values = values.astype(np.int64)
        values[overflow_indices] |= (
            _decode(words_by_offset, starts[overflow_indices] + _WORD_BYTES).astype(
                np.int64
            )
            << _WORD_BITS
        )
    return values


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat array of integers, and return it with the integer count of each value."""
    (data, byte_offsets), chunks, n_values = get_utf8_buffer(packed), [], 0
    padded = np.concatenate(
        [np.zeros(1, np.uint8), data, np.zeros(4 * _WORD_BYTES, np.uint8)]
    )
    value_offsets = byte_offsets.copy()
    words_by_offset = np.ndarray(
        len(padded) - _WORD_BYTES, "<u4", padded, offset=1, strides=1
    )
    for start in range(0, len(data) + 1, 2 * _CHUNK_SIZE):
        stop = start + 2 * _CHUNK_SIZE
        starts = np.flatnonzero(
            padded[start : min(stop, len(data))] < _CONTINUATION_BIT
        )
        chunks.append(
            _decode(words_by_offset[start : stop + 3 * _WORD_BYTES].copy(), starts)
        )
        in_chunk = slice(*np.searchsorted(byte_offsets, [start, stop]))
        value_offsets[in_chunk] = n_values + np.searchsorted(
            starts, byte_offsets[in_chunk] - start
        )
        n_values += len(starts)
    return np.concatenate(chunks, dtype=np.int64), np.diff(value_offsets)
