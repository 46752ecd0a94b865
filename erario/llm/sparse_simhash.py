"""1,024-bit SimHash fingerprints of the character n-grams of lines, in 32 blocks of 32 bits.

Each bit is the sign of a random projection of a line's distinct n-grams. The projections are sparse (Li et al.,
"Very Sparse Random Projections", 2006): an n-gram contributes to a block only with probability ``2**-scale``.
An edit therefore changes a few blocks and leaves the rest intact, while unrelated lines rarely match on all
32 bits of a block. The scale is derived from the line length so that each block samples only a few features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.batches import sizes_to_offsets
from erario.llm.words import get_utf8_buffer

N_BLOCKS = 32
SKETCH_BITS = 128

# At a line's native scale, its blocks average between one and two times this many features.
_TARGET_FEATURES_PER_BLOCK = 2.5
# Per scale, starting at 1: the n-gram size in bytes and the minimum features for a block to be informative. Longer
# lines share more n-grams by chance, so both increase with scale. The last value applies to all higher scales.
_NGRAM_BYTES = (2, 3, 4, 4, 5, 5, 6)
_MIN_FEATURES_PER_BLOCK = (3, 3, 4, 4, 5)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Bit counts are stored in single bytes. Only adversarial input exceeds this limit.
_MAX_FEATURES_PER_BLOCK = 127
_LOW_BITS = np.uint64(0x0101010101010101)


class Fingerprints(NamedTuple):
    """Fingerprint ``blocks`` of the lines at ``rows``, at one ``scale``. ``quorum`` flags blocks with enough features."""

    scale: int
    rows: np.ndarray
    blocks: np.ndarray
    quorum: np.ndarray

    def sketches(self) -> np.ndarray:
        """Pack four bits of each block into two 64-bit words per line, enough to estimate Hamming distance."""
        return (
            (self.blocks[:, ::2] << 4 | self.blocks[:, 1::2] & 0xF)
            .astype(np.uint8)
            .view(np.int64)
        )


def _distinct_values(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values.compress(is_first)


def _extract_ngrams(lines: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all lines' n-grams, zero-padded at both ends of each line, and the per-line offsets."""
    ngram_size, (data, offsets) = _NGRAM_BYTES[:scale][-1], get_utf8_buffer(lines)
    padded = np.insert(
        data,
        np.append(np.repeat(offsets[:-1], ngram_size - 1), np.full(8, offsets[-1])),
        0,
    )
    offsets = offsets + (ngram_size - 1) * np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], "<u8", padded, strides=1) & np.uint64(
        256**ngram_size - 1
    )
    if 2**scale < N_BLOCKS:
        # Each n-gram contributes to several blocks at this scale, so deduplicating first saves work.
        line_tags = np.arange(len(offsets), dtype=np.uint64) << 8 * ngram_size
        tagged_ngrams = _distinct_values(
            np.repeat(line_tags[:-1], np.diff(offsets)) | ngrams
        )
        return tagged_ngrams & np.uint64(256**ngram_size - 1), np.searchsorted(
            tagged_ngrams, line_tags
        )
    return ngrams, offsets


def _hash_block_features(lines: pa.Array, scale: int) -> np.ndarray:
    """Return sorted distinct features: the block index across all lines in the high 32 bits, the hash in the low 32."""
    (ngrams, offsets), feature_arrays = _extract_ngrams(lines, scale), []
    is_char_start = ngrams.astype(np.uint8) & 0xC0 != 0x80
    for first_block in range(0, N_BLOCKS, 2**scale):
        hashes = ngrams * np.uint64(pow(_HASH_MULTIPLIER, first_block + 1, 2**64))
        sampled_indices = np.flatnonzero(
            is_char_start
            & (hashes <= np.uint64(min(N_BLOCKS << (64 - scale), 2**64) - 1))
        )
        hashes = hashes.take(sampled_indices)
        line_base_blocks = np.arange(
            first_block, len(lines) * N_BLOCKS, N_BLOCKS, dtype=np.uint32
        )
        base_blocks = np.repeat(
            line_base_blocks, np.diff(np.searchsorted(sampled_indices, offsets))
        )
        lower = hashes.astype(np.uint32)
        upper = hashes.view(np.uint32)[1::2].copy()
        lower ^= upper
        lower *= _HASH_MULTIPLIER >> 32
        hashes.view(np.uint32)[::2], hashes.view(np.uint32)[1::2] = (
            lower ^ lower >> 16,
            base_blocks + (upper >> 32 - scale),
        )
        feature_arrays.append(hashes)
    return _distinct_values(np.concatenate(feature_arrays))


def _majority_vote_bits(features: np.ndarray, n_features: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each group of ``n_features`` hashes. A group's first hash breaks ties."""
    offsets = sizes_to_offsets(n_features)
    hashes = np.append(features.astype(np.uint32), np.uint32(0))
    tie_breakers = hashes.take(offsets[:-1]) * (n_features > 0)
    # After adding this bias, a byte's high bit is set when its score exceeds the number of features.
    bias = (
        np.maximum(_MAX_FEATURES_PER_BLOCK - n_features, 0).view(np.uint64) * _LOW_BITS
    )
    blocks = np.zeros(len(n_features), np.uint64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    hashes, tie_breakers = (
        values | values.astype(np.uint64) >> 4 << 32
        for values in (hashes, tie_breakers)
    )
    for bit in range(4):
        # Count eight bit positions at once. The prefix sums may overflow, but their differences remain correct.
        np.cumsum(hashes >> bit & _LOW_BITS, out=prefix_sums[1:])
        scores = 2 * np.diff(prefix_sums.take(offsets)) + (
            tie_breakers >> bit & _LOW_BITS
        )
        blocks |= ((scores + bias) >> 7 & _LOW_BITS) << bit
    return (blocks | blocks >> 28).astype(np.uint32)


def _length_to_scale(lengths: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(lengths / _TARGET_FEATURES_PER_BLOCK, 2)).astype(np.int64)


def compute_line_fingerprints(
    lines: pa.Array, min_length_ratio: float
) -> Iterator[Fingerprints]:
    """Fingerprint each line at every scale from its native one down to that of ``min_length_ratio`` times its length.

    This ensures that two lines whose lengths are within that ratio share a scale. A repetitive line has fewer
    distinct n-grams than its length suggests, so it is also fingerprinted at lower scales until it has enough features.
    """
    lengths = pc.utf8_length(lines).to_numpy()
    max_scales = _length_to_scale(lengths)
    min_scales = _length_to_scale(np.floor(lengths * min_length_ratio))
    for scale in range(max_scales.max(initial=0), 0, -1):
        if len(rows := np.flatnonzero((min_scales <= scale) & (scale <= max_scales))):
            features = _hash_block_features(lines.take(rows), scale)
            n_features = np.bincount(
                (features >> 32).view(np.int64), minlength=len(rows) * N_BLOCKS
            )
            blocks = _majority_vote_bits(features, n_features).reshape(-1, N_BLOCKS)
            n_features = n_features.reshape(-1, N_BLOCKS)
            yield Fingerprints(
                scale, rows, blocks, n_features >= _MIN_FEATURES_PER_BLOCK[:scale][-1]
            )
            sparse_rows = rows[n_features.mean(axis=1) < _TARGET_FEATURES_PER_BLOCK]
            min_scales[sparse_rows] = np.minimum(min_scales[sparse_rows], scale - 1)
